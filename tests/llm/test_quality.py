import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from basketwise.llm import quality, queries
from basketwise.llm.quality import (
    QualityModel,
    QualitySettings,
    fit_quality,
    gradient,
    filter_by_quality,
    logits,
    score_quality,
)
from basketwise.llm.quality_features import SparseRows
from basketwise.llm.rows import in_fold
from basketwise.llm.saved_models import load_model, save_model
from basketwise.llm.tables import load
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.samples import generate_text

SPARSE_ROWS = SparseRows(
    np.array([0, 2, 3, 1, 2]), np.array([1.0, 0.5, 2.0, 0.3, 1.5]), np.array([0, 3, 5])
)
PARAMETERS = np.random.default_rng(0).normal(size=(4, 3))


def test_every_row_is_scored(spark, corpus_dir, corpus_rows):
    scores = queries.quality_scores(spark, corpus_dir).toArrow()
    expected_holdout = [
        (i, i is not None and zlib.crc32(str(i).encode()) % 3 == 1)
        for i, _ in corpus_rows
    ]
    assert_same_rows(scores.select(["doc_id", "held_out"]), expected_holdout)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scores.to_pylist()
    )


def test_holdout_predictions_are_accurate_and_depend_only_on_text(
    spark, medium_dir, tmp_path
):
    docs_df = load(spark, medium_dir, "documents")
    labels_df = load(spark, medium_dir, "labels")
    scores_df = queries.quality_scores(spark, medium_dir)
    positive_rate_by_label = dict(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.1

    flipped_label = when(
        in_fold(*queries.QUALITY_HOLDOUT), 1 - col("quality")
    ).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.drop("lang", "source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)), collect_sorted_rows(scores_df)
    )


def test_linear_time_logit_matches_explicit_pairwise_sum():
    terms = PARAMETERS[SPARSE_ROWS.features[:3]] * SPARSE_ROWS.values[:3, None]
    expected = terms[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in combinations(terms, 2)
    )
    assert logits(PARAMETERS, SPARSE_ROWS)[0][0] == pytest.approx(expected)


def test_log_loss_gradient_matches_finite_differences():
    def compute_log_loss(parameters):
        return np.logaddexp(0, logits(parameters, SPARSE_ROWS)[0] * [-1, 1]).mean()

    perturbations = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (compute_log_loss(PARAMETERS + delta) - compute_log_loss(PARAMETERS - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert gradient(PARAMETERS, SPARSE_ROWS, np.array([1.0, 0.0]))[
        1
    ].ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_sharded_training_learns_nonlinear_word_metadata_interaction(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(quality, "SHARD_ROWS", 150)
    prefixes = ["east " * 8, "west " * 8]
    rows = [
        (i, prefixes[i % 2] + generate_text(i, 2), "ab"[i // 2 % 2], (i + i // 2) % 2)
        for i in range(400)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, shelf string, quality int"
    )
    fitted_model = fit_quality(
        docs_df,
        docs_df.filter("doc_id < 300"),
        QualitySettings(metadata=("shelf",), rounds=6),
    )
    save_model(spark, fitted_model, str(tmp_path))
    loaded_model = load_model(spark, QualityModel, str(tmp_path))
    assert_same_rows(
        filter_by_quality(docs_df.filter("doc_id >= 300"), loaded_model),
        [row for row in rows[300:] if row[3]],
    )


def test_filter_keeps_all_rows_without_training_labels(odd_docs):
    model = fit_quality(odd_docs, odd_docs.select("doc_id", lit(None).alias("quality")))
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
    assert collect_sorted_rows(
        filter_by_quality(odd_docs, model)
    ) == collect_sorted_rows(odd_docs)
