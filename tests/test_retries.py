"""Tests that results are unaffected by mid-task failures and loss of cached data."""

import numpy as np
from pyspark import TaskContext
from basketwise.operators.ordering import number_rows
from basketwise.plans.loading_sql import CLEANED_EXPORT_LINES
from basketwise.sources.tables import load
from tests.comparing import assert_same_rows


def inject_task_failures(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_rows_are_numbered_and_written_exactly_once_with_task_retries(spark):
    numbered_df = number_rows(
        inject_task_failures(spark.range(0, 1000, 1, 4)), ["id"], "n"
    )
    assert_same_rows(numbered_df, [(n, n + 1) for n in range(1000)])
