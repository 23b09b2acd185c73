"""Archive web pages as WARC with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    when,
)

from basketwise.llm.rows import limit_arrow_batch_size, join_narrow
from basketwise.llm.warc import read_warc, write_warc
from basketwise.sources.scratch import materialize, scratch_scope

# A revisit record saves no space for payloads below this size.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_PREFIX = "sha256:"
PAGE_ID = "Page-ID"
ORIGINAL_PAGE_ID = "Refers-To-Page-ID"


@scratch_scope()
def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    captured_at: str,
    smallest_revisited: int = MIN_REVISIT_BYTES
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, using ``captured_at`` as the WARC date.

    Payloads of at least ``smallest_revisited`` bytes are deduplicated: the page with the smallest id (nulls last) is
    written as a response record, and the others as revisit records referring to it. Rows tied for the smallest id are
    all written as responses. Null html becomes an empty payload and a null url becomes ``about:blank``. Other columns
    are ignored, and empty input produces an empty directory.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed = (
        limit_arrow_batch_size(pages)
        .select(
            col("page_id").cast("bigint"),
            coalesce(
                make_valid_utf8(col("url").cast("string")), lit("about:blank")
            ).alias("url"),
            payload.alias("payload"),
            sha2(payload, 256).alias("digest"),
        )
        .withColumn("record_id", _record_id("page_id", "url", "digest"))
    )

    by_digest = hashed.filter(length("payload") >= smallest_revisited).groupBy("digest")
    original = F.min(when(col("page_id").isNotNull(), struct("page_id", "record_id")))
    duplicates = by_digest.agg(
        original.alias("original"), count("*").alias("n")
    ).filter(col("n") > 1)
    joined = join_narrow(
        hashed,
        materialize(duplicates.drop("n")),
        "digest",
        "left",
        spread_by=["record_id"],
    )
    write_warc(_as_records(joined, captured_at), path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archives written by ``archive_pages``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``. Size and
    digest are computed from the payload for response records, and taken from the headers for revisit records. Other
    record types are skipped without being read.
    """
    records = read_warc(spark, path, col("record_type").isin("response", "revisit"))
    payload = when(col("record_type") == "response", col("payload"))
    content_length = col("http_headers")["content-length"].cast("bigint")
    return records.select(
        col("other_headers")[PAGE_ID.lower()].cast("bigint").alias("page_id"),
        coalesce(length(payload), content_length).alias("payload_bytes"),
        coalesce(
            sha2(payload, 256), replace("payload_digest", lit(DIGEST_PREFIX))
        ).alias("payload_digest"),
        "record_type",
        col("other_headers")[ORIGINAL_PAGE_ID.lower()]
        .cast("bigint")
        .alias("refers_to"),
        col("target_uri").alias("url"),
    )


def _as_records(pages: DataFrame, captured_at: str) -> DataFrame:
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    headers = {
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        PAGE_ID: col("page_id"),
        ORIGINAL_PAGE_ID: when(is_revisit, col("original.page_id")),
    }
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    return pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(captured_at).alias("date"),
        col("url").alias("target_uri"),
        concat(lit(DIGEST_PREFIX), "digest").alias("payload_digest"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        _as_map(headers).alias("other_headers"),
        lit(200).alias("http_status"),
        _as_map(http_headers).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    hex_digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _as_map(values: dict[str, Column]) -> Column:
    return create_map(
        *(
            part
            for name, value in values.items()
            for part in (lit(name), value.cast("string"))
        )
    )
