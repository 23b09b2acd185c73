"""Tests for the data shuffled and stored when preparing baskets for training."""

from basketwise.jobs import embeddings as jobs
from basketwise.operators.baskets import BASKET_KEYS
from basketwise.sources.tables import table_path
from tests.samples import generate_clustered_baskets, build_sales_rows, write_tables


def generate_lines_df(spark, n_lines: int, customer_expr: str):
    lines_df = spark.range(n_lines).selectExpr(
        f"xxhash64({customer_expr}) contact_id", "id line_id", "id % 97 product_id"
    )
    return lines_df.selectExpr(
        "*",
        "date_from_unix_date(int(contact_id % 9)) sale_day",
        "contact_id % 4 shop_id",
    )


def test_keys_are_stored_only_for_validation_baskets(spark, tmp_path, monkeypatch):
    stored_keys = set()
    original_learn = jobs.learn_from_sentences

    def spy_learn_from_sentences(sentences_df, settings):
        stored_keys.update(sentences_df.select(*BASKET_KEYS).collect())
        return original_learn(sentences_df, settings)

    monkeypatch.setattr(jobs, "learn_from_sentences", spy_learn_from_sentences)
    sales_path = table_path(
        write_tables(
            tmp_path, {"receipt_lines": build_sales_rows(generate_clustered_baskets())}
        ),
        "receipt_lines",
    )
    jobs.train_embeddings(
        spark,
        sales=sales_path,
        model=str(tmp_path / "model"),
        validation_baskets=str(tmp_path / "held"),
    )
    validation_df = spark.read.parquet(str(tmp_path / "held"))
    assert 0 < validation_df.count() == validation_df.dropna().count()
    assert stored_keys == {(None, None, None)}
