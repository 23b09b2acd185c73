"""Cluster products or customers with Euclidean k-means on their unnormalised vectors.

Vector DataFrames have an id as their first column. Centre DataFrames have the columns ``cluster_id, center``.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, inline, lit, struct

from basketwise.functions.geometry import VectorBatch
from basketwise.functions.matrices import to_matrix
from basketwise.models import ClusterSettings
from basketwise.operators.kmeans import KMeansFit, VectorPasses, fit_groups
from basketwise.sources.local import create_small_dataframe
from basketwise.sources.saved_models import center_table
from basketwise.sources.scratch import materialize

MAX_CENTERS = 65_536
# In a sweep, a task should process this many vectors per model, or its partial sums would be larger than its input.
SWEEP_TASK_ROWS = 20_000
CLUSTER_FIELDS = "cluster_id bigint, center array<double>, n_products bigint"
SWEEP_SCHEMA = f"n_clusters int, {CLUSTER_FIELDS}, score double, score_rank int"


def fit_centers(
    vectors: DataFrame, settings: ClusterSettings, vector_col: str = "vector"
) -> DataFrame:
    """Fit one k-means model and return its centres, at most one per distinct vector."""
    fits = fit_groups(_as_single_group(vectors, vector_col), settings)
    return center_table(vectors.sparkSession, fits[0].centers if fits else [])


def assign_clusters(
    vectors: DataFrame,
    centers: DataFrame,
    vector_col: str = "vector",
    keep_vector: bool = False,
) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and the ``squared_distance`` to it, breaking ties by lowest id."""
    assignments = _assign_nearest_center(
        vectors.withColumn("group", lit(0)),
        {0: _collect_centers(centers)},
        vector_col,
        keep_vector,
    )
    return assignments.drop("group")


def refine_centers(
    vectors: DataFrame, centers: DataFrame, max_iterations: int
) -> DataFrame:
    """Warm-start k-means from saved centres, preserving their ids and adding ``n_products`` and ``cost``."""
    ids, fit = _fit_from_centers(vectors, centers, max_iterations)
    rows = zip(ids, fit.centers, fit.sizes, fit.costs, strict=True)
    return create_small_dataframe(
        vectors.sparkSession, rows, f"{CLUSTER_FIELDS}, cost double"
    )


def silhouette_by_cluster(vectors: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute the mean silhouette per non-empty cluster and overall; both are null with only one such cluster."""
    ids, fit = _fit_from_centers(vectors, centers, max_iterations=0)
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(
        (ids, fit.centers, fit.sizes, fit.means, fit.variances)
    )

    def compute_silhouettes(batches):
        cluster_ids, center_matrix, sizes, means, variances = broadcast_model.value
        for batch in batches:
            points = VectorBatch(to_matrix(batch["vector"]))
            labels, _ = points.nearest(center_matrix)
            if np.count_nonzero(sizes) > 1:
                scores = points.silhouettes(labels, sizes, means, variances)
            else:
                scores = pa.nulls(len(labels), pa.float64())
            yield pa.record_batch(
                {"cluster_id": cluster_ids[labels], "silhouette": scores}
            )

    cluster_scores = (
        vectors.select("vector")
        .filter(lit(len(ids) > 0))
        .mapInArrow(compute_silhouettes, "cluster_id bigint, silhouette double")
        .groupBy("cluster_id")
        .agg(count("*").alias("n_products"), avg("silhouette").alias("silhouette"))
    )
    summary = cluster_scores.agg(
        collect_list(struct(*cluster_scores.columns)).alias("clusters"),
        (F.sum(col("silhouette") * col("n_products")) / F.sum("n_products")).alias(
            "overall_silhouette"
        ),
    )
    return summary.select(inline("clusters"), "overall_silhouette")


def sweep_cluster_counts(
    vectors: DataFrame, k_values: Iterable[int], max_iterations: int, seed: int
) -> DataFrame:
    """Fit and score a model for each cluster count, up to the number of distinct vectors.

    Returns one row per non-empty cluster. ``score`` is the model's mean silhouette, and ``score_rank`` 1 marks the
    best model, with ties broken by lowest cluster count.
    """
    spark, k_values = vectors.sparkSession, sorted(set(k_values))
    if not k_values or k_values[0] < 2:
        raise ValueError("give at least one cluster count, and none below 2")
    n_rows = vectors.count()
    n_replicas = max(
        1,
        min(
            len(k_values),
            spark.sparkContext.defaultParallelism // (1 + n_rows // SWEEP_TASK_ROWS),
        ),
    )
    with VectorPasses(_as_single_group(vectors), n_rows, lanes=n_replicas) as passes:
        initial_centers = passes.seed(k_values[-1], seed).get(0, [])
        k_values = [k for k in k_values if k <= len(initial_centers)]
        fits = passes.fit(
            [
                (index % n_replicas, initial_centers[:k])
                for index, k in enumerate(k_values)
            ],
            max_iterations,
        )
        scores = passes.mean_silhouettes(fits)

    ranking = sorted(
        zip(scores, k_values, fits, strict=True),
        key=lambda entry: (-entry[0], entry[1]),
    )
    rows = (
        (k, cluster_id, fit.centers[cluster_id], fit.sizes[cluster_id], score, rank)
        for rank, (score, k, fit) in enumerate(ranking, 1)
        for cluster_id in np.flatnonzero(fit.sizes)
    )
    return create_small_dataframe(spark, rows, SWEEP_SCHEMA)


def best_cluster_counts(sweep: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` cluster counts of a sweep with their scores, best first."""
    return (
        sweep.select("score_rank", "n_clusters", "score")
        .distinct()
        .orderBy("score_rank")
        .limit(n)
    )


def cluster_members(
    vectors: DataFrame, centers: DataFrame, cluster_id: int
) -> DataFrame:
    """Return the rows of ``vectors`` assigned to ``cluster_id``."""
    assignments = assign_clusters(vectors, centers, keep_vector=True)
    return assignments.filter(col("cluster_id") == cluster_id).select(vectors.columns)


def split_one_cluster(
    vectors: DataFrame,
    centers: DataFrame,
    parent_id: int,
    settings: ClusterSettings,
    label_all: bool = False,
) -> DataFrame:
    """Assign all vectors to clusters, then fit subclusters within the cluster ``parent_id``.

    ``subcluster_id`` is null outside that cluster, unless ``label_all`` assigns every row to its nearest subcluster.
    """
    id_col = vectors.columns[0]
    assignments = materialize(
        assign_clusters(vectors.select(id_col, "vector"), centers, keep_vector=True)
    )
    assignments = assignments.select(
        id_col, "vector", col("cluster_id").alias("parent")
    )
    in_parent = col("parent") == parent_id
    subcenters = fit_centers(assignments.filter(in_parent), settings)
    should_label = (in_parent | lit(label_all)) & lit(not subcenters.isEmpty())
    labelled = assign_clusters(assignments.filter(should_label), subcenters).select(
        id_col, "parent", "cluster_id"
    )
    unlabelled = assignments.filter(~should_label).select(id_col, "parent", lit(None))
    return labelled.union(unlabelled).toDF(id_col, "cluster_id", "subcluster_id")


def split_all_clusters(
    vectors: DataFrame, centers: DataFrame, settings: ClusterSettings
) -> DataFrame:
    """Fit subclusters within all clusters at once. Large clusters stay distributed across tasks."""
    id_col = vectors.columns[0]
    assignments = assign_clusters(
        vectors.select(id_col, "vector"), centers, keep_vector=True
    )
    points = materialize(
        assignments.select(
            col(id_col).alias("id"), col("cluster_id").alias("group"), "vector"
        )
    )
    subcenters = {
        fit.group: (np.arange(len(fit.centers)), fit.centers)
        for fit in fit_groups(points, settings)
    }
    labelled = _assign_nearest_center(points, subcenters, "vector", keep_vector=False)
    return labelled.select("id", "group", "cluster_id").toDF(
        id_col, "cluster_id", "subcluster_id"
    )


def _collect_centers(centers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = (
        centers.select("cluster_id", "center")
        .orderBy("cluster_id")
        .limit(MAX_CENTERS + 1)
        .toArrow()
    )
    if len(table) > MAX_CENTERS:
        raise ValueError(f"a cluster model may have at most {MAX_CENTERS} centres")
    return table["cluster_id"].to_numpy(), to_matrix(table["center"])


def _as_single_group(vectors: DataFrame, vector_col: str = "vector") -> DataFrame:
    return vectors.select(vectors[0], lit(0), vector_col).toDF("id", "group", "vector")


def _fit_from_centers(
    vectors: DataFrame, centers: DataFrame, max_iterations: int
) -> tuple[np.ndarray, KMeansFit]:
    (ids, initial_centers), n_rows = _collect_centers(centers), vectors.count()
    if n_rows == 0 or len(ids) == 0:
        return ids, KMeansFit(
            0,
            initial_centers,
            np.zeros(len(ids), np.int64),
            np.zeros(len(ids)),
            initial_centers,
        )
    with VectorPasses(_as_single_group(vectors), n_rows) as passes:
        return ids, passes.fit([(0, initial_centers)], max_iterations)[0]


def _assign_nearest_center(
    points: DataFrame,
    models: dict[int, tuple[np.ndarray, np.ndarray]],
    vector_col: str,
    keep_vector: bool,
) -> DataFrame:
    """Assign each row to the nearest centre of its ``group``; ``models`` maps each group to ``(ids, centers)``."""
    passthrough = points if keep_vector else points.drop(vector_col)
    passthrough_cols = passthrough.columns
    non_empty_models = {
        group: (ids, centers) for group, (ids, centers) in models.items() if len(ids)
    }
    broadcast_models = points.sparkSession.sparkContext.broadcast(non_empty_models)

    def assign_batches(batches):
        for batch in batches:
            groups = np.asarray(batch["group"])
            for group in broadcast_models.value.keys() & set(groups.tolist()):
                members = batch.filter(groups == group)
                ids, centers = broadcast_models.value[group]
                labels, distances = VectorBatch(to_matrix(members[vector_col])).nearest(
                    centers
                )
                columns = {name: members[name] for name in passthrough_cols}
                yield pa.record_batch(
                    {
                        **columns,
                        "cluster_id": ids[labels],
                        "squared_distance": distances,
                    }
                )

    return points.mapInArrow(
        assign_batches,
        f"{passthrough.schema.toDDL()}, cluster_id bigint, squared_distance double",
    )
