"""The three models, represented as plain DataFrames, and their hyperparameters.

The defaults are the service's standard settings.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import size


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters for the customer recommender. ``confidence`` is the additional weight per purchase."""

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    confidence: float = 1.0
    seed: int = 3

    def __post_init__(self):
        if (
            self.rank < 1
            or self.iterations < 1
            or self.regularisation <= 0
            or self.confidence < 0
        ):
            raise ValueError(
                f"rank, iterations and regularisation must be positive, confidence not negative: {self}"
            )


@dataclass(frozen=True)
class EmbeddingSettings:
    """Hyperparameters for skip-gram product embeddings. Products with fewer than ``min_lines`` lines are excluded.

    Updates from different shards are summed for rare products and averaged for those with at least ``settled_lines``
    lines. Within a gradient step, a product's updates are scaled to the equivalent of at most ``max_updates`` updates,
    which keeps frequent products from diverging. Neither setting drops any training lines.
    """

    dimensions: int = 100
    window: int = 3
    min_lines: int = 5
    passes: int = 1
    step_size: float = 0.025
    seed: int = 33
    settled_lines: int = 50
    max_updates: int = 16


@dataclass(frozen=True)
class ClusterSettings:
    """Hyperparameters for Euclidean k-means."""

    n_clusters: int = 21
    max_iterations: int = 20
    seed: int = 3


@dataclass(frozen=True)
class FactorModel:
    """Latent factors of the customer recommender: ``contact_id, features`` and ``product_id, features``.

    The dot product of a customer's and a product's factors is the customer's predicted preference for the product.
    """

    customers: DataFrame
    products: DataFrame

    @cached_property
    def rank(self) -> int:
        """The number of latent factors."""
        return vector_width(self.products, "features")


def vector_width(df: DataFrame, column: str) -> int:
    """Return the length of the vectors in a column, or 0 if the DataFrame is empty."""
    row = df.select(size(column)).first()
    return row[0] if row else 0
