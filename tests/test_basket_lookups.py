"""Tests for shuffle volume when baskets are joined with a model too large for Spark to broadcast."""

import numpy as np
import pytest
from basketwise.operators.similarity import neighbour_hit_rates
from basketwise.sources.local import create_small_dataframe
from tests.comparing import collect_sorted_rows
from tests.traffic import measure_io


@pytest.fixture
def vectors(spark):
    matrix = np.float32(
        np.random.default_rng(0).integers(-999, 999, size=(500, 8)) / 64
    )
    matrix[::50] = 0
    return create_small_dataframe(
        spark, enumerate(matrix), "product_id bigint, vector array<float>"
    )


@pytest.fixture
def sales(spark):
    """Return sales with 20 lines per basket. Two products below the vector ID range and three above have no vector."""
    return spark.range(40_000).selectExpr(
        "id AS line_id",
        "timestamp_ntz'2024-03-01 12:00:00' AS sale_date_date",
        "id div 20 AS contact_id",
        "1L AS shop_id",
        "pmod(xxhash64(id), 505) - 2 AS product_id",
    )


@pytest.mark.parametrize("n_vectors", [2, 500], ids=["no neighbours", "many"])
def test_shuffle_does_not_replicate_basket_per_product(
    spark, setting, sales, vectors, n_vectors
):
    vectors = vectors.filter(f"product_id < {n_vectors}")
    with_broadcast = measure_io(
        spark, lambda: collect_sorted_rows(neighbour_hit_rates(sales, vectors, 3))
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    without_broadcast = measure_io(
        spark, lambda: collect_sorted_rows(neighbour_hit_rates(sales, vectors, 3))
    )
    assert (
        without_broadcast.result and without_broadcast.result == with_broadcast.result
    )
    assert 0 < without_broadcast.shuffled < 1.2 * with_broadcast.shuffled
