"""Tests that streaming output matches batch output regardless of arrival order, restarts and batch replays."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from basketwise.sources import merged_table
from basketwise.streaming import sales
from tests.comparing import query, collect_sorted_rows

SOURCES = {
    "sales": "receipt_lines",
    "export": "export_lines",
    "dictionary": "product_dict",
    "requests": "checkout_requests",
    "offers": "offer_log",
}


def test_compaction_preserves_rows_and_limits_directories_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "FEW_BATCHES", 3)
    table = merged_table.MergeOnReadTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        ["id"],
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 6, 7]:
        table.add(
            spark.range(0, 2, 1, 1).withColumn("n", lit(10**batch_id).cast("bigint")),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(0, 11_111_111), (1, 11_111_111)]
    assert collect_sorted_rows(table.read(before=7)) == [(0, 1_111_111), (1, 1_111_111)]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
