"""Look up and run predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketwise.plans import (
    checkout,
    clusters,
    loading,
    preparing,
    products,
    profiling,
    recommender,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loading,
        profiling,
        preparing,
        recommender,
        products,
        clusters,
        checkout,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def query(spark: SparkSession, *, name: str, data: str) -> DataFrame:
    """Run one of the predefined queries.

    name: the query name; use list-queries to see all available queries
    data: the directory containing the standard tables
    """
    if name not in QUERIES:
        raise ValueError(
            f"there is no query named {name}; choose from {', '.join(QUERIES)}"
        )
    return QUERIES[name](spark, data)


def describe_queries() -> str:
    """Return each query's name and description, one per line."""
    return "\n".join(
        f"{name}: {inspect.getdoc(function)}" for name, function in QUERIES.items()
    )
