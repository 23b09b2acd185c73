"""Tests for the helpers that avoid data skew and single-partition operations."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)
from basketwise.operators.ordering import number_rows, running_totals
from basketwise.operators.skew import hot_key_hashes, join_lookup
from basketwise.sources.merged_table import MergeOnReadTable
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def facts(spark, setting):
    """Return a skewed fact table where half of the rows have key 0 and some have a null key."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = when(col("id") % 2 == 0, 0).when(col("id") % 21 != 1, col("id") % 997)
    return spark.range(6000).select(xxhash64("id").alias("line_id"), key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, facts, how):
    lookup_df = spark.range(900).select(
        (col("id") % 600).cast("int").alias("key"), col("id").alias("value")
    )
    assert_same_rows(
        join_lookup(facts, lookup_df, "key", how, spread_by=["line_id"]),
        collect_sorted_rows(facts.join(lookup_df, "key", how)),
    )


def test_hot_key_is_distributed_across_partitions(spark, no_broadcast, setting, facts):
    setting("spark.sql.shuffle.partitions", "16")
    joined_df = join_lookup(
        facts, spark.range(997).toDF("key"), "key", spread_by=["line_id"]
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_number_rows_matches_global_row_number(facts):
    order_by = [desc("key"), "line_id"]
    expected_df = facts.withColumn("n", row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(
        number_rows(facts, order_by, "n"), collect_sorted_rows(expected_df)
    )
    assert number_rows(facts.filter("key < 0"), order_by, "n").count() == 0


def test_running_totals_match_partitioned_window_sum(facts):
    df = facts.fillna(-1)
    sum_exprs = {"position": lit(1), "total": col("line_id") % 5}
    window = Window.partitionBy("key").orderBy("line_id")
    expected_df = df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sum_exprs.items()}
    )
    assert_same_rows(
        running_totals(df, ["key"], "line_id", sum_exprs),
        collect_sorted_rows(expected_df),
    )


def test_more_shuffle_partitions_lower_hot_key_threshold(spark, setting):
    facts_df = spark.range(100_000).selectExpr("if(id < 2000, id % 10, id) AS key")
    assert not hot_key_hashes(facts_df, ["key"])
    setting("spark.sql.shuffle.partitions", "1000")
    hot_hashes = hot_key_hashes(facts_df, ["key"])
    assert sum(map(len, hot_hashes.values())) == 10 and hot_hashes.keys() <= {8, 16}


def test_scan_for_batch_with_late_row_stays_bounded_as_table_grows(spark, tmp_path):
    def count_scanned_rows(n_stored):
        table = MergeOnReadTable(spark, f"{tmp_path}/{n_stored}", "id bigint", ["id"])
        table.add(spark.range(n_stored), 0)
        batch_df = spark.range(n_stored - 500, n_stored + 500).union(spark.range(7, 8))
        pruned_df = table.read_near(batch_df)
        assert len(pruned_df.collect()) == 501
        return (
            pruned_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert count_scanned_rows(2_000_000) <= 1.5 * count_scanned_rows(20_000) < 10_000
