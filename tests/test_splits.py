"""Tests for time-based splits and holdout sets."""

import json
from datetime import datetime
from math import sqrt

from pyspark.sql.functions import trunc

from basketwise.jobs.exploring import split_lines
from basketwise.operators import splits
from basketwise.plans import preparing
from basketwise.sources.local import create_small_dataframe
from basketwise.sources.tables import load
from tests.comparing import assert_same_rows, query, collect_sorted_rows


def create_lines_from_timestamps(spark, *timestamps):
    rows = enumerate(
        timestamp and datetime.fromisoformat(timestamp) for timestamp in timestamps
    )
    return create_small_dataframe(
        spark, rows, "line_id bigint, sale_date_date timestamp_ntz"
    )


def ids(lines_df):
    return sorted(row.line_id for row in lines_df.collect())


def assert_ten_percent_holdout(split_labels):
    assert abs((split_labels != "train").sum() - len(split_labels) / 10) <= 2 * sqrt(
        len(split_labels)
    )


def test_week_numbers_ignore_year_but_calendar_weeks_do_not(spark):
    lines_df = create_lines_from_timestamps(
        spark,
        "2017-10-01",
        "2018-09-09",
        "2018-09-10",
        "2018-09-23 23:59",
        "2018-09-24",
        "2018-12-30",
        "2018-12-31 12:00",
        None,
    )
    assert ids(splits.recent_lines(lines_df)) == [0, 2, 3, 4, 5]
    assert ids(splits.last_calendar_weeks(lines_df)) == [4, 5, 6]
    assert ids(splits.label_by_calendar_week(lines_df).where("period = 'after'")) == [
        4,
        5,
        6,
    ]


def test_training_ends_the_day_before_the_test_period(spark):
    lines_df = create_lines_from_timestamps(
        spark,
        "2024-01-05 23:59",
        "2024-01-06",
        "2024-01-08 23:59:59.999999",
        "2024-01-09",
        "2024-01-10 08:00",
        None,
    )
    assert [
        ids(split_df)
        for split_df in splits.split_by_time(lines_df, train_days=3, test_days=2)
    ] == [[1, 2], [3, 4]]
    assert [
        ids(split_df)
        for split_df in splits.split_by_time(
            create_lines_from_timestamps(spark, None), 3, 2
        )
    ] == [[], []]


def test_row_holdout_is_ten_percent_overall_and_per_subset(spark, medium_dir):
    sales_df = load(spark, medium_dir, "receipt_lines")
    months_df = sales_df.select(
        "line_id", trunc("sale_date_date", "month").alias("month")
    )
    splits_pdf = (
        preparing.split_rows_holdout(spark, medium_dir)
        .join(months_df, "line_id")
        .toArrow()
        .to_pandas()
    )
    assert len(splits_pdf) == sales_df.count()
    top_customer_pdf = splits_pdf[
        splits_pdf.contact_id == splits_pdf.contact_id.mode()[0]
    ]
    for subset in (
        splits_pdf,
        top_customer_pdf,
        *(month_pdf for _, month_pdf in splits_pdf.groupby("month")),
    ):
        assert_ten_percent_holdout(subset.side)


def test_customer_holdout_selects_ten_percent_with_all_their_lines(spark, medium_dir):
    customers = (
        preparing.split_customers_holdout(spark, medium_dir)
        .toArrow()
        .sort_by("contact_id")
    )
    assert_same_rows(
        customers.drop_columns("side"),
        query(medium_dir, "SELECT contact_id, count(*) FROM receipt_lines GROUP BY 1"),
    )
    split_labels = customers["side"].to_numpy()
    for subset in (
        split_labels,
        split_labels[: len(split_labels) // 2],
        split_labels[len(split_labels) // 2 :],
    ):
        assert_ten_percent_holdout(subset)


def test_holdouts_depend_on_seed_but_not_partitioning(spark, small_dir):
    sales_df = load(spark, small_dir, "receipt_lines").select("line_id", "contact_id")
    for hold_out in (splits.hold_out_lines, splits.hold_out_customers):
        assert (
            collect_sorted_rows(hold_out(sales_df))
            == collect_sorted_rows(hold_out(sales_df.repartition(7)))
            != collect_sorted_rows(hold_out(sales_df, seed=99))
        )
