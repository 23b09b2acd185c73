import gzip

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema

from basketwise.llm import queries, queries_sql
from basketwise.llm.page_archive import archive_pages
from basketwise.llm.tables import load
from basketwise.llm.warc import SCHEMA, WarcReader, read_warc, write_warc
from basketwise.llm.warc_records import WarcError, encode_record, gzip_member
from basketwise.sources.local import as_schema
from tests.comparing import assert_same_rows
from tests.llm.comparing import assert_matches_sql
from tests.llm.samples import generate_text


def build_warc_record(record_type, block, *extra_headers):
    """Build a synthetic WARC record that mimics the output of a third-party writer."""
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *extra_headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


@pytest.fixture
def read(spark):
    """Return a function that calls ``WarcReader`` directly and collects the rows of each partition."""

    def read_partitions(path, *filters, **options):
        reader = WarcReader(
            {"path": str(path), **options}, to_arrow_schema(as_schema(SCHEMA))
        )
        assert reader.pushFilters(list(filters)) == []
        return [
            [row for batch in reader.read(partition) for row in batch.to_pylist()]
            for partition in reader.partitions()
        ]

    return read_partitions


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.archived_page_records(spark, corpus_dir),
        corpus_dir,
        queries_sql.PAGE_RECORDS,
    )


def test_revisits_reference_responses_and_filters_do_not_leak_between_queries(
    spark, odd_dir, tmp_path, no_broadcast
):
    archive_pages(
        load(spark, odd_dir, "pages"), str(tmp_path), captured_at="2025-01-01T00:00:00Z"
    )
    records_df = read_warc(spark, str(tmp_path))
    revisits_df, responses_df = (
        records_df.where(f"record_type = '{record_type}'").alias(record_type)
        for record_type in ("revisit", "response")
    )
    joined_df = revisits_df.join(responses_df, "payload_digest").where(
        "revisit.refers_to = response.record_id"
    )
    assert_same_rows(
        joined_df.select("revisit.record_id", "revisit.payload")
        .distinct()
        .select("payload"),
        [(b"",)] * 3,
    )
    assert records_df.count() == 11


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_large_file_is_split_into_multiple_partitions(
    spark, tmp_path, read, compression
):
    rows = [
        (
            "resource",
            f"<urn:x:{i}>",
            "2025-01-01T00:00:00Z",
            generate_text(i, 10 * i).encode(),
        )
        for i in range(50)
    ]
    records_df = spark.createDataFrame(
        rows, "record_type string, record_id string, date string, payload binary"
    )
    write_warc(
        records_df.coalesce(1), str(tmp_path), compression=compression, splitBytes=2000
    )
    partitions = read(tmp_path, partitionBytes="5000")
    assert len(partitions) > 4
    assert [
        tuple(row[name] for name in records_df.columns)
        for partition in partitions
        for row in partition
    ] == rows
    for archive in tmp_path.glob("*.gz"):
        assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 50


@pytest.mark.parametrize(
    ("each", "whole"), [(bytes, bytes), (gzip.compress, bytes), (bytes, gzip.compress)]
)
def test_third_party_archives_are_decoded_and_filtered(tmp_path, read, each, whole):
    body = gzip.compress(b"<p>hello</p>")
    http_template = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n%x\r\n%s\r\n0\r\n\r\n"
    response_record = build_warc_record(
        "response",
        http_template % (len(body), body),
        "Content-Type: application/http",
        "WARC-Target-URI: a:b",
    )
    warcinfo_record = build_warc_record(
        "warcinfo", generate_text(0, 9000).encode(), "Note: a", " b"
    )
    (tmp_path / "x.warc.gz").write_bytes(
        whole(each(warcinfo_record) + each(response_record))
    )
    ((warcinfo_row, response_row),) = read(tmp_path)
    assert (
        warcinfo_row["other_headers"] == [("note", "a b")]
        and warcinfo_row["payload"] == generate_text(0, 9000).encode()
    )
    assert (response_row["http_status"], response_row["payload"]) == (
        404,
        b"<p>hello</p>",
    )
    assert read(tmp_path, ds.Not(ds.StringStartsWith(("target_uri",), "z"))) == [
        [response_row]
    ]
    assert read(
        tmp_path, ds.IsNull(("target_uri",)), ds.GreaterThan(("content_length",), 10)
    ) == [[warcinfo_row]]
    assert read(tmp_path, ds.Not(ds.In(("record_type",), ("response", None)))) == [[]]


def test_skipped_payloads_are_not_decoded(spark, tmp_path, read):
    matching_member, skipped_member = (
        gzip_member(
            encode_record(
                {"WARC-Type": record_type}, generate_text(0, 20_000).encode()
            ),
            1,
        )
        for record_type in "ab"
    )
    # Deliberately corrupt the second half of one payload so that decoding it fails.
    (tmp_path / "x.warc.gz").write_bytes(
        skipped_member[: len(skipped_member) // 2].ljust(len(skipped_member), b"\xff")
        + matching_member
    )
    assert (
        read_warc(
            spark, str(tmp_path), "record_type = 'a' AND length(payload) > 5"
        ).count()
        == 1
    )
    assert [row["record_type"] for row in read(tmp_path, payloads="false")[0]] == [
        "b",
        "a",
    ]
    with pytest.raises(WarcError, match="x.warc.gz"):
        read(tmp_path)


@pytest.mark.parametrize(
    "content",
    [
        build_warc_record("a", b"123")[:-6],
        gzip.compress(build_warc_record("a", b"123"))[:-9],
        b"<html>\n",
    ],
)
def test_corrupt_archive_raises_warc_error(tmp_path, read, content):
    (tmp_path / "x.warc").write_bytes(content)
    with pytest.raises(WarcError):
        read(tmp_path)
