import pytest
from pyspark import TaskContext

import corpus_pipeline
from basketwise.llm import queries, token_records, warc
from basketwise.llm.__main__ import main
from basketwise.llm.tables import load
from tests.comparing import collect_sorted_rows
from tests.llm.samples import create_documents_df, apply_random_edits, generate_text


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The low-quality documents, duplicates and benchmark contamination are synthetic.
    clean_rows = [(i, generate_text(i, 200)) for i in range(60)]
    low_quality_rows = [
        (i, generate_text(i, 200).replace(" ", "### ")) for i in range(60, 80)
    ]
    injected_rows = [
        (80, generate_text(0, 200)),
        (81, apply_random_edits(generate_text(1, 200), 1, 2)),
        (82, f"{generate_text(82, 180)} {generate_text(999, 12)}"),
    ]
    create_documents_df(
        spark, clean_rows + low_quality_rows + injected_rows
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(i, int(i < 60)) for i in range(30, 75)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(999, 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df = load(spark, str(tmp_path), "documents")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(60, 80), [0], [81], [82]], strict=False
    ):
        expected = [
            row for row in collect_sorted_rows(docs_df) if row[0] not in removed_ids
        ]
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert collect_sorted_rows(docs_df) == expected
    assert {
        row.doc_id
        for row in corpus_pipeline.pack(spark, docs_df, str(tmp_path)).collect()
    } == {*range(1, 60), 80}


def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_dir, no_rows_dir):
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, odd_dir).filter("start = 0").collect()
    ]
    assert [packed_ids.count(doc_id) for doc_id in (1, 2, 3, 4, 8, 9, 11)] == [
        0,
        1,
        0,
        0,
        0,
        0,
        1,
    ]
    assert corpus_pipeline.run(spark, no_rows_dir).count() == 0


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (token_records, queries.stored_token_records),
        (warc, queries.archived_page_records),
    ],
)
def test_partial_files_from_failed_task_attempts_are_ignored(
    spark, small_dir, monkeypatch, module, query
):
    expected = collect_sorted_rows(query(spark, small_dir))
    original_each_row = module.each_row

    def fail_on_first_attempt(batches):
        for index, row in enumerate(original_each_row(batches)):
            if index == 20 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a made-up loss of the executor")
            yield row

    monkeypatch.setattr(module, "each_row", fail_on_first_attempt)
    assert collect_sorted_rows(query(spark, small_dir)) == expected


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["exact_duplicates", small_dir, f"{tmp_path}/result"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result")
    ) == collect_sorted_rows(queries.exact_duplicates(spark, small_dir))
