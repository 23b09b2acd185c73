"""Tests for profiling report text and the accuracy of approximate statistics."""

import numpy as np
from basketwise.operators.profiling import profile_columns
from basketwise.plans.profiling_sql import COLUMN_PROFILE
from basketwise.sources.local import create_small_dataframe
from tests.comparing import assert_same_rows, query


def assert_within_five_percent(estimates, exact_values):
    assert all(
        abs(estimate - exact) <= max(2, 0.05 * exact)
        for estimate, exact in zip(estimates, exact_values, strict=True)
    )


def test_profile_columns_supports_primitive_types(spark):
    df = create_small_dataframe(
        spark,
        [("-1", True, -1.0), ("a", None, None), ("a", True, None)],
        "s string, b boolean, x double",
    )
    null_stats = (None,) * 4
    expected = [
        ("s", 1, "string", 3, 0, 1, 2, *null_stats),
        ("b", 2, "boolean", 3, 1, 0, 1, *null_stats),
        ("x", 3, "double", 3, 2, 1, 1, -1.0, None, -1.0, -1.0),
    ]
    assert_same_rows(profile_columns(df, summarize=["x"]), expected)
