from collections import defaultdict

from basketwise.llm import exact_dedup, queries, queries_sql
from basketwise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_first_occurrences,
    mark_exact_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.comparing import assert_matches_sql
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, corpus_dir),
        corpus_dir,
        queries_sql.EXACT_DUPLICATES,
    )


def test_hash_collisions_do_not_merge_distinct_texts():
    texts = [b"a", b"b", b"a", b"", b"ab", b"b"]
    assert find_first_occurrences(texts, [12] * 6, range(6)).tolist() == [
        0,
        1,
        0,
        3,
        4,
        1,
    ]


def test_hot_key_is_merged_hierarchically_in_bounded_buckets(
    spark, setting, monkeypatch, no_broadcast
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    original_merge = exact_dedup._merge_copies

    def bounded_merge(records):
        assert len(records) <= 20
        return original_merge(records)

    monkeypatch.setattr(exact_dedup, "_merge_copies", bounded_merge)
    rows = [
        (i, generate_text(0, 500) if i % 3 == 0 else generate_text(1 + i % 50, 5))
        for i in range(150)
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    expected = [
        (i, max(ids), len(ids), i == max(ids))
        for ids in ids_by_text.values()
        for i in ids
    ]
    docs = create_documents_df(spark, rows)
    assert_same_rows(
        mark_exact_duplicates(docs, bucket_bytes=2400).drop("text_sha256"), expected
    )
    deduped_df = drop_exact_duplicates(docs, bucket_bytes=2400).select("doc_id", "text")
    assert_same_rows(
        deduped_df, [(max(ids), text) for text, ids in ids_by_text.items()]
    )


def test_dedup_keeps_one_unchanged_row_per_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    rows = deduped_df.collect()
    assert deduped_df.dtypes == odd_docs.dtypes and set(rows) <= set(odd_docs.collect())
    assert sorted(row.text or "" for row in rows) == sorted(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert {2, 6} <= {row.doc_id for row in rows} and not {1, 5} & {
        row.doc_id for row in rows
    }


def test_dedup_preserves_null_text_in_retained_row(spark):
    deduped_df = drop_exact_duplicates(create_documents_df(spark, [(1, ""), (2, None)]))
    assert_same_rows(deduped_df.select("doc_id", "text"), [(2, None)])
