"""Tests for the coverage report when the input exceeds the per-task row limit for aggregation."""

from pyspark.sql.functions import spark_partition_id

from basketwise.operators import profiling
from basketwise.operators.skew import join_lookup
from basketwise.plans.profiling import model_coverage_report
from basketwise.plans.profiling_sql import WEEKLY_COVERAGE
from tests.comparing import assert_matches_sql


def test_rows_aggregated_per_task_are_bounded(
    spark, either_way, monkeypatch, medium_dir
):
    joined_dfs = []

    def spy_on_join_lookup(*args, **kwargs):
        joined_dfs.append(join_lookup(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(profiling, "join_lookup", spy_on_join_lookup)
    monkeypatch.setattr(profiling, "MOST_TASK_LINES", 3000, raising=False)
    assert_matches_sql(
        model_coverage_report(spark, medium_dir), medium_dir, WEEKLY_COVERAGE
    )
    assert (
        max(
            row[1]
            for row in joined_dfs[0].groupBy(spark_partition_id()).count().collect()
        )
        < 6000
    )
