"""Time-based splits and reproducible random holdouts of sales data."""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    datediff,
    lit,
    trunc,
    unix_date,
    weekofyear,
    when,
)

from basketwise.functions.dates import day_of, week_number, week_start
from basketwise.functions.hashing import hash_uniform

# The service's default training window, holdout fraction and seeds.
TRAINING_WEEKS = 15
HOLDOUT_SHARE = 0.1
LINE_SEED = 3
CUSTOMER_SEED = 5

EPOCH = date(1970, 1, 1)
# Keep this many recent yearly date ranges and merge older ones into a single range, to limit predicate size.
MAX_DATE_RANGES = 50


def is_recent(sales: DataFrame, weeks: int = TRAINING_WEEKS) -> Column:
    """Return whether a line's week number is at least the maximum in ``sales`` minus ``weeks``; null if undated.

    The year is ignored, so this matches the same season of every year, covering up to ``weeks`` + 1 week numbers.
    """
    return week_number() >= sales.select(F.max(week_number())).scalar() - weeks


def recent_lines(sales: DataFrame, weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Return the lines matching ``is_recent``, using one date range per year to allow predicate pushdown."""
    monday = _week_start(sales).alias("monday")
    calendar = (
        sales.select(monday)
        .dropna()
        .distinct()
        .select(unix_date("monday"), weekofyear("monday"))
        .collect()
    )
    min_week = max((week_num for _, week_num in calendar), default=0) - weeks
    # Group by year: all weeks of a year share the same week-0 Monday.
    years = groupby(
        sorted(week for week in calendar if week[1] >= min_week),
        lambda week: week[0] - 7 * week[1],
    )
    date_ranges = [
        (mondays[0], mondays[-1] + 6)
        for mondays in ([day for day, _ in year] for _, year in years)
    ]
    if len(date_ranges) > MAX_DATE_RANGES:
        date_ranges[:-MAX_DATE_RANGES] = [
            (date_ranges[0][0], date_ranges[-MAX_DATE_RANGES - 1][1])
        ]
    return _filter_date_ranges(sales, date_ranges).filter(week_number() >= min_week)


def label_by_week_number(sales: DataFrame, weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Add ``period``: 'after' in the training weeks, 'before' outside them and null for undated lines."""
    return sales.withColumn("period", _period_label(is_recent(sales, weeks)))


def label_by_calendar_week(sales: DataFrame, weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Drop undated lines and add ``week_start``, ``weeks_back`` (from the latest week, across years) and ``period``."""
    latest_week = sales.select(F.max(week_start())).scalar()
    return (
        sales.filter(col("sale_date_date").isNotNull())
        .withColumn("week_start", week_start())
        .withColumn("weeks_back", (datediff(latest_week, "week_start") / 7).cast("int"))
        .withColumn("period", _period_label(col("weeks_back") < weeks))
    )


def lines_between(
    sales: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter to an inclusive date range with Parquet predicate pushdown. Return no rows if either bound is None."""
    has_bounds = first_day is not None and last_day is not None
    return _filter_date_ranges(
        sales,
        [((first_day - EPOCH).days, (last_day - EPOCH).days)] if has_bounds else [],
    )


def last_calendar_weeks(sales: DataFrame, weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Return the lines in the last ``weeks`` Monday-based weeks, ending with the week of the latest sale."""
    last_day = _latest_day(sales)
    first_day = last_day and last_day - timedelta(
        weeks=weeks - 1, days=last_day.weekday()
    )
    return lines_between(sales, first_day, last_day)


def split_by_time(
    sales: DataFrame, train_days: int, test_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, test)``: test covers the last ``test_days`` days and train the preceding ``train_days``."""
    last_day = _latest_day(sales)

    def subtract_days(n: int) -> date | None:
        return last_day and last_day - timedelta(days=n)

    return (
        lines_between(
            sales, subtract_days(train_days + test_days - 1), subtract_days(test_days)
        ),
        lines_between(sales, subtract_days(test_days - 1), last_day),
    )


def hold_out_lines(
    sales: DataFrame, share: float = HOLDOUT_SHARE, seed: int = LINE_SEED
) -> DataFrame:
    """Add ``side``: 'test' for a random ``share`` of the lines, else 'train'."""
    return sales.withColumn(
        "side", when(hash_uniform(seed, "line_id") < share, "test").otherwise("train")
    )


def hold_out_customers(
    sales: DataFrame, share: float = HOLDOUT_SHARE, seed: int = CUSTOMER_SEED
) -> DataFrame:
    """Add ``side``: 'validation' for all rows of a random ``share`` of the customers, else 'train'."""
    return sales.withColumn(
        "side",
        when(hash_uniform(seed, "contact_id") < share, "validation").otherwise("train"),
    )


def count_lines_by_customer_and_split(labelled_sales: DataFrame) -> DataFrame:
    """Return the line count ``n_lines`` for each customer and split."""
    return labelled_sales.groupBy("contact_id", "side").agg(count("*").alias("n_lines"))


def summarize_splits(labelled_sales: DataFrame) -> DataFrame:
    """Return the customer and line counts for each split."""
    counts = count("*").alias("n_customers"), F.sum("n_lines").alias("n_lines")
    return (
        count_lines_by_customer_and_split(labelled_sales).groupBy("side").agg(*counts)
    )


def _week_start(sales: DataFrame) -> Column:
    """Return the week's Monday, using the partition column if present to avoid reading data columns."""
    return col("week_start") if "week_start" in sales.columns else week_start()


def _filter_date_ranges(
    sales: DataFrame, date_ranges: list[tuple[int, int]]
) -> DataFrame:
    """Filter to inclusive ranges of epoch days, also pruning ``week_start`` partitions if that column exists."""
    date_filter = partition_filter = lit(False)
    for first_day, last_day in date_ranges:
        start, end = (
            date_from_unix_date(lit(day)) for day in (first_day, last_day + 1)
        )
        sold_at = col("sale_date_date")
        date_filter |= (sold_at >= start.cast("timestamp_ntz")) & (
            sold_at < end.cast("timestamp_ntz")
        )
        partition_filter |= (col("week_start") >= trunc(start, "week")) & (
            col("week_start") < end
        )
    return sales.filter(
        date_filter & partition_filter if "week_start" in sales.columns else date_filter
    )


def _latest_day(sales: DataFrame) -> date | None:
    if "week_start" in sales.columns:
        sales = sales.filter(
            col("week_start") == lit(sales.agg(F.max("week_start")).first()[0])
        )
    return sales.agg(F.max(day_of())).first()[0]


def _period_label(recent: Column) -> Column:
    return when(recent, "after").when(~recent, "before")
