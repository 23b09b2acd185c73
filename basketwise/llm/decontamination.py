"""Detect and remove benchmark contamination in a corpus, using only built-in Spark functions.

The hashes of the benchmark's word windows (n-grams) are broadcast as a set. Every document window is probed against it
during the scan, so documents are not shuffled. Only candidate matches go on to exact word-by-word verification.

A-Z are lowercased, and every non-alphanumeric ASCII character is a word separator. A window is ``n`` consecutive words
of an item; a shorter item is one window, and an item without words has none. Rows sharing an ``item_id`` belong to one
item. An item with a null id still produces hits, but is excluded from item lists and counts.
"""

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from basketwise.llm.rows import join_narrow, with_row_key, row_key, text_or_empty
from basketwise.operators.skew import join_lookup
from basketwise.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_HASHES = 4_000_000

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{SEPARATORS}]+"


def find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    n: int = WINDOW_WORDS,
    max_set_size: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return every verified benchmark window match: document ``key``, ``first`` word index, ``length``, ``items``.

    At most about ``max_set_size`` hashes are broadcast at once. A benchmark with more windows is split into chunks,
    and the corpus is scanned once per chunk.
    """
    windows = materialize(_benchmark_windows(benchmark, n))
    n_windows, lengths = windows.agg(count("*"), collect_set("length")).first()
    n_chunks = max(1, ceil(n_windows / max_set_size))
    chunks = (
        windows.filter(pmod("hash", lit(n_chunks)) == chunk_id).select("hash")
        for chunk_id in range(n_chunks)
    )
    candidates = reduce(
        DataFrame.union,
        (
            materialize(_find_candidate_windows(docs, chunk, lengths or [n]))
            for chunk in chunks
        ),
    )
    verified = join_lookup(
        candidates,
        windows.select("phrase", "items"),
        "phrase",
        spread_by=["key", "first"],
    )
    return verified.drop("phrase")


def contamination_report(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by a hit), ``item_ids`` and ``spans`` for every row.

    Item ids are sorted as strings. A span is a maximal run of matched words, from ``first`` (inclusive) to ``end``
    (exclusive). A null text has no words.
    """
    word_counts = docs.select(
        row_key(),
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("n_words"),
    )
    positions = coalesce("hit", array())
    shifted = transform(positions, lambda position: position + 1)
    spans = arrays_zip(
        array_except(positions, shifted).alias("first"),
        array_except(shifted, positions).alias("end"),
    )
    return word_counts.join(_aggregate_hits_by_document(hits), "key", "left").select(
        "key.doc_id",
        "n_words",
        size(positions).cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the rows that have no hits, unchanged."""
    contaminated_keys = materialize(hits.select("key").distinct())
    return join_narrow(
        with_row_key(docs), contaminated_keys, "key", "left_anti"
    ).select("doc.*")


def remove_spans(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and other content."""
    keyed_docs = with_row_key(docs)
    contaminated_keys = materialize(hits.select("key").distinct())
    with_hits = join_narrow(keyed_docs, contaminated_keys, "key", "left_semi").join(
        _aggregate_hits_by_document(hits), "key"
    )
    tokenized = with_hits.withColumn(
        "units",
        regexp_extract_all("doc.text", lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0),
    )
    unmatched_positions = array_except(sequence(lit(0), size("units") - 1), "hit")
    remaining_text = array_join(
        transform(unmatched_positions, lambda position: col("units")[position]), ""
    )
    cleaned_doc = col("doc").withField(
        "text",
        concat(regexp_extract("doc.text", f"^[{SEPARATORS}]*", 0), remaining_text),
    )
    uncontaminated = join_narrow(keyed_docs, contaminated_keys, "key", "left_anti")
    return (
        uncontaminated.select("doc")
        .union(tokenized.select(cleaned_doc))
        .select("doc.*")
    )


def _tokenize_and_hash(texts: DataFrame, name: Column) -> DataFrame:
    """Return each text's id column (``name``), its original-case ``words`` and the ``hashes`` of the lowercased words."""
    tokenized = texts.select(
        name, regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words")
    )
    return tokenized.withColumn(
        "hashes", transform("words", lambda word: xxhash64(_ascii_lower(word)))
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is many times faster than ``translate``, but only correct for pure ASCII."""
    is_ascii = F.length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _window_hash(length: int) -> Column:
    """Hash ``length`` words starting at ``first``. Positions past the last word are null, which ``xxhash64`` skips."""
    return xxhash64(*(get("hashes", col("first") + offset) for offset in range(length)))


def _window_phrase() -> Column:
    return _ascii_lower(
        array_join(F.slice("words", col("first") + 1, col("length")), " ")
    ).alias("phrase")


def _benchmark_windows(benchmark: DataFrame, n: int) -> DataFrame:
    items = _tokenize_and_hash(benchmark, col("item_id").cast("string")).filter(
        size("words") > 0
    )
    with_length = items.withColumn("length", least(size("words"), lit(n)))
    exploded = with_length.withColumn(
        "first", explode(sequence(lit(0), size("words") - col("length")))
    )
    windows = exploded.select(
        "item_id", "length", _window_phrase(), _window_hash(n).alias("hash")
    )
    return windows.groupBy("phrase", "length", "hash").agg(
        collect_set("item_id").alias("items")
    )


def _find_candidate_windows(
    docs: DataFrame, hashes: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return document windows whose hash is in ``hashes``. Outer generators stop Spark tokenizing each text twice."""
    exploded = _tokenize_and_hash(docs, row_key()).select(
        "*", posexplode_outer("hashes").alias("first", "word_hash")
    )
    probes = (
        struct(lit(length).alias("length"), _window_hash(length).alias("hash"))
        for length in lengths
    )
    windows = exploded.select("key", "words", "first", inline_outer(array(*probes)))
    in_bounds = windows.filter(col("first") + col("length") <= size("words"))
    return in_bounds.join(broadcast(hashes), "hash", "left_semi").select(
        "key", "first", "length", _window_phrase()
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    """Collect matched word positions (bounded by text length) and item ids (bounded by item count) per document."""
    positions = sequence("first", col("first") + col("length") - 1)
    return hits.groupBy("key").agg(
        _sorted_union(positions).alias("hit"), _sorted_union("items").alias("item_ids")
    )


def _sorted_union(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
