"""Date expressions. Timestamps are local and timezone-naive, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc, weekofyear


def day_of(column: str = "sale_date_date") -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def week_start(column: str = "sale_date_date") -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day_of(column), "week")


def week_number(column: str = "sale_date_date") -> Column:
    """Return the ISO week number. The last days of December may fall in week 1."""
    return weekofyear(day_of(column))
