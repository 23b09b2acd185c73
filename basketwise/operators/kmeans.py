"""K-means that trains multiple models in shared passes over one table of vectors.

Each iteration is one Spark job that updates all unconverged models: a sweep over 195 cluster counts, or a fit
within each of 21 clusters, takes no more passes than a single fit. Tasks return per-centroid sums, never vectors.

MLlib's KMeans is unsuitable here. It fits one model per call, can't warm-start from saved centroids, and fails on a
cluster with fewer distinct vectors than the requested number of subclusters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from basketwise.functions.geometry import VectorBatch
from basketwise.functions.hashing import hash_bucket, every_bucket, hash_uniform
from basketwise.functions.matrices import squared_norms, to_matrix, normalize_rows
from basketwise.models import ClusterSettings
from basketwise.operators.ordering import top_per_group
from basketwise.session import task_count
from basketwise.sources.scratch import checkpoint

# Size limit for the centroids broadcast to every task. Their number depends on the settings, not on the data.
MAX_CENTER_BYTES = 256 * 2**20
LEAST_TASK_ROWS, MOST_TASK_ROWS = 1_000, 1_000_000
# Each seeding round samples twice as many candidates as centroids, with a minimum of FEWEST_DRAWS.
SEEDING_ROUNDS, FEWEST_DRAWS = 3, 64
SUMS_PER_TASK, SUMS_COLLECTED = 64, 8
# Partial sums per model and task: an array of doubles serialized to bytes, which are opaque to Spark.
SUMS_SCHEMA = "model int, part int, sums binary"


@dataclass(frozen=True)
class KMeansFit:
    """Centroids for one group of vectors, with the size, cost and mean of each cluster."""

    group: int
    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    @property
    def has_settled(self) -> bool:
        """Whether the fit has converged, so another iteration would leave the centroids unchanged."""
        return np.array_equal(self.means, self.centers)

    @property
    def variances(self) -> np.ndarray:
        """Each cluster's mean squared distance to its own mean."""
        return np.maximum(
            self.costs / np.maximum(self.sizes, 1)
            - squared_norms(self.means - self.centers),
            0.0,
        )


class VectorPasses:
    """Context manager that partitions and caches ``id, group, vector`` rows for repeated passes.

    ``lanes`` replicates the rows into groups 0 .. ``lanes`` - 1, each with its own partitions, so that many models
    on a small dataset can be parallelized by model. ``unit`` normalizes vectors to unit length. ``in_place`` reads
    a materialized table without repartitioning it, which is cheaper for a single pass without replication.
    """

    def __init__(
        self,
        points: DataFrame,
        n_rows: int,
        *,
        lanes: int = 1,
        unit: bool = False,
        in_place: bool = False,
    ):
        self.spark, self.unit = points.sparkSession, unit
        if in_place and lanes == 1:
            self.n_parts = points.rdd.getNumPartitions()
            self.points = self._each_once = points.withColumn(
                "part", spark_partition_id()
            )
            return
        n_tasks = task_count(
            self.spark,
            n_rows * lanes,
            least_rows=LEAST_TASK_ROWS,
            most_rows=MOST_TASK_ROWS,
        )
        self.n_parts = ceil(n_tasks / lanes)
        points = points.withColumn("part", hash_bucket(self.n_parts, "id"))
        if lanes > 1:
            points = points.withColumn("group", every_bucket(lanes))
        partition_id = (
            col("part") + col("group") * self.n_parts if lanes > 1 else col("part")
        )
        self.points = checkpoint(
            points.repartitionById(self.n_parts * lanes, partition_id)
        )
        self._each_once = (
            self.points.filter(col("group") == 0) if lanes > 1 else self.points
        )

    def __enter__(self) -> "VectorPasses":
        self.points.persist()
        return self

    def __exit__(self, *_) -> None:
        self.points.unpersist()

    def seed(self, n_centers: int, seed: int) -> dict[int, np.ndarray]:
        """Return initial centroids for each group: ``n_centers`` distinct vectors, or all if there are fewer.

        Uses k-means|| (Bahmani et al., 2012). Each round samples from all rows, weighted by squared distance to the
        nearest candidate, so small outlying clusters are not missed. The candidates are then weighted by cluster size
        and reduced with k-means++, which makes every prefix of the centroids a good initialization too.
        """
        candidates: dict[int, np.ndarray] = {}
        for n_rounds in count(1):
            samples = self._draw(
                candidates,
                max(FEWEST_DRAWS, 2 * n_centers),
                hash_uniform(seed, lit(n_rounds), "id"),
            )
            for group, vectors in samples.items():
                candidates[group] = np.unique(
                    np.vstack([vectors, *candidates.get(group, ())]), axis=0
                )
            if (
                not samples
                or n_rounds >= SEEDING_ROUNDS
                and all(len(candidates[group]) >= n_centers for group in samples)
            ):
                break
        weights = self._sum(_member_counts, list(candidates.items()))
        return {
            group: _greedy_kmeans_plus_plus(
                vectors, weight, n_centers, np.random.default_rng(seed)
            )
            for (group, vectors), weight in zip(
                candidates.items(), weights, strict=True
            )
        }

    def fit(
        self, initial_centers: Sequence[tuple[int, np.ndarray]], max_iterations: int
    ) -> list[KMeansFit]:
        """Run Lloyd's algorithm from each ``(group, centers)`` pair. Empty clusters keep their centroids."""
        fits: dict[int, KMeansFit] = {}
        unconverged = dict(enumerate(initial_centers))
        for _ in range(max_iterations + 1):
            if not unconverged:
                break
            totals = self._sum(VectorBatch.cluster_totals, list(unconverged.values()))
            for (model_id, (group, centers)), total in zip(
                unconverged.items(), totals, strict=True
            ):
                total = total.reshape(len(centers), -1)
                means = np.divide(
                    total[:, 2:],
                    total[:, :1],
                    out=centers.copy(),
                    where=total[:, :1] > 0,
                )
                fits[model_id] = KMeansFit(
                    group, centers, total[:, 0].astype(np.int64), total[:, 1], means
                )
            unconverged = {
                model_id: (fit.group, fit.means)
                for model_id, fit in fits.items()
                if not fit.has_settled
            }
        return list(fits.values())

    def mean_silhouettes(self, fits: Sequence[KMeansFit]) -> list[float]:
        """Compute the mean silhouette score of every fit in one pass."""
        totals = self._sum(
            _silhouette_total,
            [(f.group, f.centers, f.sizes, f.means, f.variances) for f in fits],
        )
        return [
            float(total[0] / fit.sizes.sum())
            for fit, total in zip(fits, totals, strict=True)
        ]

    def _draw(
        self, candidates: dict[int, np.ndarray], n_samples: int, uniform_col: Column
    ) -> dict[int, np.ndarray]:
        """Sample up to ``n_samples`` rows per group, weighted by squared distance, using exponential sort keys."""
        broadcast_candidates = self._broadcast(list(candidates.items()))

        def sample_partition(batches):
            centers = dict(broadcast_candidates.value)
            for batch in batches:
                groups = np.asarray(batch["group"])
                for group in np.unique(groups).tolist():
                    rows = batch.filter(groups == group)
                    points = VectorBatch(to_matrix(rows["vector"]))
                    weights = (
                        points.nearest(centers[group])[1]
                        if group in centers
                        else np.ones(len(rows))
                    )
                    eligible = np.flatnonzero(weights > 0)
                    sort_keys = (
                        -np.log1p(-np.asarray(rows["lot"])[eligible])
                        / weights[eligible]
                    )
                    selected = np.argsort(sort_keys)[:n_samples]
                    yield rows.take(eligible[selected]).append_column(
                        "time", pa.array(sort_keys[selected])
                    )

        population = self._each_once.select("group", "vector", uniform_col.alias("lot"))
        batch_samples = population.mapInArrow(
            sample_partition, f"{population.schema.toDDL()}, time double"
        )
        samples = top_per_group(batch_samples, ["group"], ["time"], n_samples).toArrow()
        broadcast_candidates.destroy()
        groups = samples["group"].to_numpy()
        vectors = to_matrix(samples["vector"])
        return {group: vectors[groups == group] for group in np.unique(groups).tolist()}

    def _broadcast(self, models: list[tuple]) -> Broadcast:
        if sum(model[1].nbytes for model in models) > MAX_CENTER_BYTES:
            raise ValueError(
                "too many centres for one pass; fit fewer models at a time"
            )
        return self.spark.sparkContext.broadcast(models)

    def _sum(self, agg_fn: Callable, models: list[tuple]) -> list[np.ndarray]:
        """For each ``(group, centers, ...)``, sum ``agg_fn(points, centers, ...)`` over the group."""
        broadcast_models = self._broadcast(models)
        unit = self.unit

        def aggregate_partition(batches):
            sums = {}
            for batch in batches:
                part, groups, points = (
                    batch["part"][0].as_py(),
                    np.asarray(batch["group"]),
                    to_matrix(batch["vector"]),
                )
                points = normalize_rows(points) if unit else points
                points_by_group = {
                    group: VectorBatch(points[groups == group])
                    for group in np.unique(groups).tolist()
                }
                for model_id, (group, *args) in enumerate(broadcast_models.value):
                    if group in points_by_group:
                        sums[model_id] = sums.get(model_id, 0) + agg_fn(
                            points_by_group[group], *args
                        )
            for model_id, total in sums.items():
                yield _sums_row(model_id, part, total)

        partial_sums = self.points.mapInArrow(aggregate_partition, SUMS_SCHEMA)
        n_parts = self.n_parts
        while n_parts > SUMS_COLLECTED:
            grouped = partial_sums.withColumn(
                "team", floor(col("part") / SUMS_PER_TASK)
            ).groupBy("model", "team")
            partial_sums = grouped.applyInArrow(_merge_partial_sums, SUMS_SCHEMA)
            n_parts = ceil(n_parts / SUMS_PER_TASK)
        rows = partial_sums.toArrow().sort_by("part")
        broadcast_models.destroy()

        totals = [0] * len(models)
        for model_id, sums in zip(rows["model"].to_pylist(), rows["sums"], strict=True):
            totals[model_id] = totals[model_id] + np.frombuffer(sums.as_buffer())
        return totals


def fit_groups(points: DataFrame, settings: ClusterSettings) -> list[KMeansFit]:
    """Fit one model to each group of a table of ``id, group, vector``."""
    with VectorPasses(points, points.count()) as passes:
        return passes.fit(
            list(passes.seed(settings.n_clusters, settings.seed).items()),
            settings.max_iterations,
        )


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray,
    weights: np.ndarray,
    n_centers: int,
    rng: np.random.Generator,
    n_trials: int = 5,
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample candidates by cost and keep the one that minimizes total cost."""
    selected = [rng.choice(len(candidates), p=weights / weights.sum())]
    costs = weights * squared_norms(candidates - candidates[selected[0]])
    while len(selected) < n_centers and costs.sum() > 0:
        sampled = rng.choice(len(candidates), n_trials, p=costs / costs.sum())
        trial_costs = {
            i: np.minimum(costs, weights * squared_norms(candidates - candidates[i]))
            for i in sampled
        }
        index, costs = min(trial_costs.items(), key=lambda trial: trial[1].sum())
        selected.append(index)
    return candidates[selected]


def _member_counts(points: VectorBatch, centers: np.ndarray) -> np.ndarray:
    return np.bincount(points.nearest(centers)[0], minlength=len(centers)).astype(
        np.float64
    )


def _silhouette_total(
    points: VectorBatch, centers: np.ndarray, *clusters: np.ndarray
) -> np.ndarray:
    return points.silhouettes(points.nearest(centers)[0], *clusters).sum(keepdims=True)


def _sums_row(model_id: int, part: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "model": np.int32([model_id]),
            "part": np.int32([part]),
            "sums": [total.tobytes()],
        }
    )


def _merge_partial_sums(rows: pa.Table) -> pa.Table:
    """Add partial sums in a fixed order, so that converged centroids are bitwise identical across iterations."""
    total = sum(
        np.frombuffer(sums.as_buffer()) for sums in rows.sort_by("part")["sums"]
    )
    return pa.Table.from_batches(
        [_sums_row(rows["model"][0].as_py(), rows["team"][0].as_py(), total)]
    )
