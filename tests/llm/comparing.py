"""Helpers for comparing corpus results against DuckDB and inspecting physical plans."""

from pathlib import Path

import duckdb

from tests.comparing import assert_same_rows


def assert_matches_sql(result, data_dir, sql):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def get_executed_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def runs_python(result):
    return any(
        name in get_executed_plan(result) for name in ("Python", "Pandas", "Arrow")
    )
