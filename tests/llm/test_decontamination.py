import pytest

from basketwise.llm import decontamination, queries, queries_sql
from basketwise.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_hits,
    remove_spans,
)
from basketwise.llm.tables import load
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.comparing import assert_matches_sql, get_executed_plan, runs_python
from tests.llm.samples import create_documents_df

# Synthetic benchmark items and documents, some of which are contaminated.
BENCHMARK_ITEMS = [(9, "a b c d e"), (10, "D, e; f!"), (11, "Solo")]
DOCUMENT_ROWS = [
    (1, "... x A-b c\nd e f. Y solo"),
    (2, "a b x c d é"),
    (3, None),
    (4, "b c d"),
    (4, "clean"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, DOCUMENT_ROWS)


@pytest.fixture(scope="module")
def hits(spark, docs):
    return find_hits(
        docs, spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string"), n=3
    )


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.benchmark_overlaps(spark, corpus_dir),
        corpus_dir,
        queries_sql.BENCHMARK_OVERLAPS,
    )


def test_merges_overlapping_hits_into_one_span(docs, hits):
    row = contamination_report(docs, hits).filter("doc_id = 1").first()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (
        9,
        7,
        ["10", "11", "9"],
        [(1, 7), (8, 9)],
    )


def test_removes_contaminated_spans_or_documents_and_preserves_clean_rows(
    docs, hits, either_way
):
    clean_rows = [DOCUMENT_ROWS[1], DOCUMENT_ROWS[2], DOCUMENT_ROWS[4]]
    assert_same_rows(drop_contaminated(docs, hits).select("doc_id", "text"), clean_rows)
    assert_same_rows(
        remove_spans(docs, hits).select("doc_id", "text"),
        [(1, "... x Y "), (4, ""), *clean_rows],
    )


def test_removes_many_spans_from_long_text(spark):
    docs = create_documents_df(spark, [(1, "keep this. A b c! " * 20_000)])
    hits = find_hits(
        docs, spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string"), n=3
    )
    assert remove_spans(docs, hits).first().text == "keep this. " * 20_000


def test_hits_are_unchanged_when_benchmark_exceeds_max_set_size(
    spark, odd_dir, odd_docs, no_broadcast
):
    benchmark = load(spark, odd_dir, "benchmark")
    assert (
        collect_sorted_rows(find_hits(odd_docs, benchmark, max_set_size=3))
        == collect_sorted_rows(find_hits(odd_docs, benchmark))
        != []
    )


def test_hash_collisions_do_not_cause_false_positives(spark, docs, hits, monkeypatch):
    window_hash = decontamination._window_hash
    monkeypatch.setattr(
        decontamination, "_window_hash", lambda length: window_hash(length) % 2
    )
    assert collect_sorted_rows(
        find_hits(
            docs,
            spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string"),
            n=3,
        )
    ) == collect_sorted_rows(hits)


def test_scan_avoids_python_udfs_and_shuffles(spark, small_dir, monkeypatch):
    captured_dfs = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    captured_dfs.append(queries.benchmark_overlaps(spark, small_dir))
    assert not any(map(runs_python, captured_dfs))
    assert "BroadcastHashJoin" in get_executed_plan(
        captured_dfs[1]
    ) and "hashpartitioning" not in get_executed_plan(captured_dfs[1])
    assert get_executed_plan(captured_dfs[1]).count("regexp_extract_all") == 1
