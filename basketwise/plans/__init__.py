"""Predefined queries. Each takes a SparkSession and a directory containing the standard tables as ``<name>.parquet``.

Queries never write to the input directory: output tables and models go to a new path under
``spark.checkpoint.dir``. Use ``basketwise.jobs`` to set the output paths explicitly.

Each ``<module>_sql`` companion holds equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
