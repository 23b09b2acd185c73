import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write synthetic corpus tables with edge cases: nulls, duplicates, very long text and column name collisions."""
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    html = f"<p>{generate_text(20, 30)} é</p>"
    tables = {
        "documents": create_documents_df(spark, EDGE_CASE_ROWS),
        "labels": spark.createDataFrame(
            [
                (2, 1, 0),
                (2, 1, None),
                (11, 1, 0),
                (12, 0, 0),
                (5, None, 0),
                (None, 0, 0),
                (99, 0, 0),
            ],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            [
                (9, generate_text(12, 14)),
                (10, generate_text(12, 11).upper()),
                (10, "One!"),
                (3, None),
                (4, "?!"),
                (None, "an id"),
            ],
            "item_id bigint, text string",
        ),
        "pages": spark.createDataFrame(
            [
                (7, "http://a.example/", html),
                (3, None, html),
                (3, None, html),
                (None, "http://b.example/", html),
            ]
            + [
                (4, "http://c.example/\r\nWARC-Type: x", None),
                (5, "", ""),
                (6, "u", "é" * 50),
                (8, "u", "é" * 50),
            ]
            + [
                (9, "u", "x" * 99),
                (10, "u", "x" * 99),
                (11, "u", "\r\n\r\nWARC/1.1\r\n" * 30_000),
            ],
            "page_id bigint, url string, html string",
        ),
    }
    for name, df in tables.items():
        df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra"))).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def no_rows_dir(spark, odd_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def odd_docs(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(params=["small_dir", "odd_dir", "no_rows_dir"])
def corpus_dir(request):
    """Run a test on realistic, edge-case and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus_rows(spark, corpus_dir):
    """Return ``(doc_id, text)`` for every document in ``corpus_dir``."""
    return [
        (row.doc_id, row.text)
        for row in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    ]
