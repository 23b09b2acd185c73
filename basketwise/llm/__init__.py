"""Text preprocessing for language model training: cleaning, scoring, formatting and storing a corpus.

Operators take a DataFrame with ``doc_id`` (integer) and ``text`` columns, and follow these conventions:

* Null text is treated as an empty string, and input text is never truncated.
* Reports have one row per input row, even for null or duplicate ids. Empty input produces an empty report.
* Extra columns have no effect, regardless of their names. Reports drop them; filters pass them through unchanged.
* Intermediate tables are stored under ``spark.checkpoint.dir``, so they survive executor loss.
* Unless the session sets ``spark.sql.execution.arrow.maxBytesPerBatch``, operators that use Python lower it to 4 MiB.
"""
