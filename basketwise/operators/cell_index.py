"""Inverted file (IVF) index that clusters candidate vectors into cells, so a query only needs to probe a few of them.

The vectors stay in a DataFrame. Only the directory, one row for each of at most ``MAX_CELLS`` cells, is broadcast.
To handle skew, a large cell is salted into shards and a hot cell's queries into buckets (the ``lane`` column), which
bounds the size of each cogroup of one shard and one query bucket.

An exact search may probe most cells for every query, so replicating a large query set per cell is too expensive.
Instead, queries and candidates are each stored once in packs (serialized Arrow batches of nearby rows), and a task
reads one pack of each.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import accumulate
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    broadcast,
    col,
    count,
    lit,
    posexplode,
)

from basketwise.functions.geometry import VectorBatch
from basketwise.functions.hashing import hash_bucket, every_bucket, hash_uniform
from basketwise.functions.matrices import (
    row_slices,
    squared_norms,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from basketwise.functions.top_matches import (
    Block,
    cosine_upper_bound,
    prepare_block,
    prepare_cell,
    score_tolerance,
)
from basketwise.operators.kmeans import VectorPasses
from basketwise.operators.matching import match_queries, match_schema
from basketwise.session import shuffle_partitions, task_count
from basketwise.sources.local import create_small_dataframe
from basketwise.sources.scratch import checkpoint, materialize

MAX_CELLS = 16_384
CELL_SEED, SPARE_LOTS = 0, 1000
SHARD_ROWS = 50_000
LEAST_LANE_ROWS, LANE_ROWS = 100, 20_000
COGROUP_KEYS = ("cell", "shard", "lane")
# Packs hold more rows when vectors are narrower than PACKED_WIDTH. ROW_OVERHEAD is the approximate size of a row's
# other columns, in vector elements.
PACKED_WIDTH, ROW_OVERHEAD = 100, 10
# A serialized Arrow batch, opaque to Spark, plus the cells that its rows belong to or need to probe.
PACK_SCHEMA = "cells array<bigint>, rows binary"

# Per-cell metadata: ``axis``, maximum member ``angle`` to it, maximum norm (``longest``), ``size`` and ``lowest_id``.
CellDirectory = dict[str, np.ndarray]


class CellIndex:
    """IVF index over a non-empty DataFrame of ``match_id, vector``."""

    def __init__(self, candidates: DataFrame, cosine: bool):
        self.spark = candidates.sparkSession
        self.cosine = cosine
        centers = _fit_cell_centers(candidates, cosine)
        self._pack_scale = max(1, PACKED_WIDTH // (centers.shape[1] + ROW_OVERHEAD))
        self.members = materialize(_assign_cells(candidates, centers, cosine))
        cell_stats = self.members.groupBy("cell").agg(
            F.max("angle").alias("angle"),
            F.max("length").alias("longest"),
            count("*").alias("size"),
            F.min("match_id").alias("lowest_id"),
        )
        cell_stats = cell_stats.toArrow().sort_by("cell")
        directory = {
            name: cell_stats[name].to_numpy() for name in cell_stats.column_names
        }
        self.sizes = dict(
            zip(directory["cell"].tolist(), directory["size"].tolist(), strict=True)
        )
        self.directory = self.spark.sparkContext.broadcast(
            {**directory, "axis": normalize_rows(centers)[directory["cell"]]}
        )

    def route_to_nearest(self, queries: DataFrame, n_cells: int) -> DataFrame:
        """Set ``_cells`` to each query's top ``n_cells`` cells, best first, plus any needed to fill its results."""
        return materialize(
            self._route(queries, partial(_nearest_cells, n_cells=n_cells))
        )

    def route_to_reachable(self, queries: DataFrame) -> DataFrame:
        """Replace ``_cells`` with all other cells whose score upper bound is at least the query's ``_floor``."""
        return materialize(
            self._route(queries, partial(_reachable_cells, cosine=self.cosine))
        )

    def visit(self, routed_queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each query's top matches per shard of its ``_cells``; ``_probe`` is the cell's index in that list."""
        probes = routed_queries.select(
            "*", posexplode("_cells").alias("_probe", "cell")
        ).drop("_cells")
        passthrough_cols = [*keys, "_probe"]
        cosine = self.cosine

        def search_shard(query_bucket: pa.Table, shard: pa.Table) -> pa.Table:
            block = prepare_block(
                shard["match_id"].to_numpy(), to_matrix(shard["vector"]), cosine
            )
            batches = query_bucket.combine_chunks().to_batches()
            results = [
                matches
                for batch in batches
                for matches in match_queries(batch, passthrough_cols, block, cosine)
            ]
            return pa.Table.from_batches(results) if results else pa.table({})

        cogrouped = self._meetings(
            probes, keys, every_bucket, shuffle_partitions(self.spark)
        )
        return cogrouped.applyInArrow(
            search_shard, match_schema(probes, passthrough_cols)
        )

    def search_in_packs(self, queries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a superset of each query's exact top matches. ``queries`` must be materialized."""
        broadcast_directory = self.directory
        cosine = self.cosine
        rows_per_pack = LANE_ROWS * self._pack_scale

        def pack_queries(batches):
            cells = broadcast_directory.value["cell"]
            for batch in _rebatch_evenly(batches, rows_per_pack):
                masks = (
                    _reachability_mask(
                        batch[row_slice], broadcast_directory.value, cosine
                    )
                    for row_slice in row_slices(len(batch), len(cells))
                )
                yield _serialize_pack(
                    batch, cells[sum(mask.sum(axis=0) for mask in masks) > 0]
                )

        def search_packs(batches):
            for probe_cells, query_pack, candidate_pack in (
                row for batch in batches for row in zip(*batch.columns, strict=True)
            ):
                block = _build_block(
                    _deserialize_pack(candidate_pack),
                    probe_cells.values,
                    broadcast_directory.value,
                    cosine,
                )
                yield from match_queries(
                    _deserialize_pack(query_pack), keys, block, cosine
                )

        bounded_queries = self._with_floors(queries, keys, rows_per_pack)
        query_packs = checkpoint(
            bounded_queries.mapInArrow(pack_queries, PACK_SCHEMA)
        ).toDF("reachable", "lane")
        pack_pairs = query_packs.hint("shuffle_replicate_nl").join(
            self._packs, arrays_overlap("reachable", "cells")
        )
        pack_pairs = pack_pairs.select(
            array_intersect("reachable", "cells").alias("wanted"), "lane", "rows"
        )
        return pack_pairs.mapInArrow(search_packs, match_schema(queries, keys))

    @cached_property
    def _packs(self) -> DataFrame:
        """Indexed vectors, range-partitioned by cell, with each bounded-size partition serialized into one row."""
        sizes = self.sizes.values()
        n_members = sum(self.sizes.values())
        cell_ranges = zip(self.sizes, accumulate(sizes, initial=0), sizes, strict=False)
        cell_ranges = broadcast(
            create_small_dataframe(
                self.spark, cell_ranges, "cell bigint, start bigint, size bigint"
            )
        )
        n_packs = ceil(n_members / (SHARD_ROWS * self._pack_scale))
        position = col("start") + hash_bucket(col("size"), "match_id")
        assigned = self.members.join(cell_ranges, "cell").withColumn(
            "pack", (position * n_packs / n_members).cast("int")
        )
        partitioned = assigned.repartitionById(n_packs, "pack").select(
            "cell", "match_id", "vector", "angle"
        )

        def pack_partition(batches):
            if batches := list(batches):
                members = pa.concat_batches(batches).sort_by("cell")
                yield _serialize_pack(members, np.unique(members["cell"]))

        return checkpoint(partitioned.mapInArrow(pack_partition, PACK_SCHEMA))

    def _with_floors(
        self, queries: DataFrame, keys: Sequence[str], max_rows_per_task: int
    ) -> DataFrame:
        """Set ``_floor`` to the score at rank ``_depth`` in the nearest cell, if any, to prune most other cells."""
        columns, cosine = queries.columns, self.cosine

        def compute_lower_bounds(query_bucket: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(query_bucket):
                return pa.table({})
            block = prepare_block(
                shard["match_id"].to_numpy(), to_matrix(shard["vector"]), cosine
            )
            lower_bounds = query_bucket["_floor"].to_numpy().copy()
            depths = np.asarray(query_bucket["_depth"])
            (indexed_queries,) = (
                query_bucket.append_column("_row", [np.arange(len(query_bucket))])
                .combine_chunks()
                .to_batches()
            )
            for matches in match_queries(indexed_queries, ["_row"], block, cosine):
                row_indices, ranks, scores = (
                    np.asarray(matches[name]) for name in ("_row", "rank", "score")
                )
                is_last_rank = ranks == depths[row_indices]
                lower_bounds[row_indices[is_last_rank]] = scores[is_last_rank]
            return (
                query_bucket.drop_columns("_floor")
                .append_column("_floor", [lower_bounds])
                .select(columns)
            )

        probes = self._route(queries, partial(_nearest_cells, n_cells=1))
        probes = probes.select(*columns, col("_cells")[0].alias("cell"))
        n_tasks = task_count(
            self.spark,
            queries.count(),
            least_rows=LEAST_LANE_ROWS,
            most_rows=max_rows_per_task,
        )
        # Any single shard of a large cell gives a valid lower bound.
        cogrouped = self._meetings(
            probes, keys, lambda n_shards: hash_bucket(n_shards, lit(0), *keys), n_tasks
        )
        return cogrouped.applyInArrow(compute_lower_bounds, queries.schema)

    def _meetings(
        self,
        probes: DataFrame,
        keys: Sequence[str],
        select_shards: Callable[[Column], Column],
        n_tasks: int,
    ) -> PandasCogroupedOps:
        """Cogroup query buckets with the shards of their ``cell``.

        ``select_shards`` maps a cell's shard count to the shards that a query probes.
        """
        probe_counts = probes.groupBy("cell").count().collect()
        salt_counts = [
            (cell, ceil(self.sizes[cell] / SHARD_ROWS), ceil(n / LANE_ROWS))
            for cell, n in probe_counts
        ]
        salt_counts = broadcast(
            create_small_dataframe(
                self.spark, salt_counts, "cell bigint, n_shards int, n_lanes int"
            )
        )

        def salt_and_group(df: DataFrame, shard: Column, bucket: Column) -> GroupedData:
            salted = df.join(salt_counts, "cell").select(
                *df.columns, shard.alias("shard"), bucket.alias("lane")
            )
            # Set the partition count explicitly: scoring costs far more than the shuffle size suggests.
            return salted.repartition(n_tasks, *COGROUP_KEYS).groupBy(*COGROUP_KEYS)

        n_shards = col("n_shards")
        n_buckets = col("n_lanes")
        query_groups = salt_and_group(
            probes, select_shards(n_shards), hash_bucket(n_buckets, *keys)
        )
        candidate_groups = salt_and_group(
            self.members.drop("angle", "length"),
            hash_bucket(n_shards, "match_id"),
            every_bucket(n_buckets),
        )
        return query_groups.cogroup(candidate_groups)

    def _route(self, queries: DataFrame, select_cells: Callable) -> DataFrame:
        """Set ``_cells`` to the cells that each query should probe.

        ``select_cells`` returns, per query, ordered directory indices and a boolean mask of the ones to probe.
        """
        passthrough = queries.drop("_cells")
        broadcast_directory = self.directory
        columns = passthrough.columns

        def route_batches(batches):
            cells = broadcast_directory.value["cell"]
            for batch in batches:
                for row_slice in row_slices(len(batch), len(cells)):
                    order, probe_mask = select_cells(
                        batch[row_slice], broadcast_directory.value
                    )
                    offsets = np.concatenate([[0], probe_mask.sum(axis=1).cumsum()])
                    probe_cells = pa.ListArray.from_arrays(
                        np.int32(offsets), cells[order[probe_mask]]
                    )
                    yield batch[row_slice].select(columns).append_column(
                        "_cells", probe_cells
                    )

        return queries.mapInArrow(
            route_batches, f"{passthrough.schema.toDDL()}, _cells array<bigint>"
        )


def _fit_cell_centers(candidates: DataFrame, cosine: bool) -> np.ndarray:
    """Fit cell centres with one k-means update from randomly sampled candidates. More iterations gain little."""
    n_candidates = candidates.count()
    n_cells = min(MAX_CELLS, ceil(sqrt(n_candidates) / 2))
    # Sample the rows with the lowest hashes. Filter out clearly higher ones first, so few rows reach a single task.
    sample_key = hash_uniform(CELL_SEED, "match_id")
    sample = (
        candidates.where(sample_key * n_candidates < n_cells + SPARE_LOTS)
        .orderBy(sample_key)
        .limit(n_cells)
    )
    sample = to_matrix(sample.toArrow()["vector"])
    initial_centers = np.unique(normalize_rows(sample) if cosine else sample, axis=0)
    points = candidates.select(
        col("match_id").alias("id"), lit(0).alias("group"), "vector"
    )
    return (
        VectorPasses(points, n_candidates, unit=cosine, in_place=True)
        .fit([(0, initial_centers)], max_iterations=0)[0]
        .means
    )


def _assign_cells(
    candidates: DataFrame, centers: np.ndarray, cosine: bool
) -> DataFrame:
    """Add each candidate's ``cell``, its ``angle`` to the cell's axis and its norm (``length``)."""
    broadcast_centers = candidates.sparkSession.sparkContext.broadcast(centers)

    def assign_batches(batches):
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            unit_vectors = normalize_rows(vectors)
            vectors = unit_vectors if cosine else vectors
            cells = VectorBatch(vectors).nearest(broadcast_centers.value)[0]
            cosines = np.einsum(
                "ij,ij->i", unit_vectors, normalize_rows(broadcast_centers.value[cells])
            )
            angles = np.arccos(cosines.clip(-1, 1))
            norms = np.sqrt(squared_norms(vectors))
            yield pa.record_batch(
                [*batch.columns, cells, angles, norms],
                [*batch.column_names, "cell", "angle", "length"],
            )

    return candidates.mapInArrow(
        assign_batches,
        f"{candidates.schema.toDDL()}, cell bigint, angle double, length double",
    )


def _nearest_cells(
    queries: pa.RecordBatch, directory: CellDirectory, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    estimated_scores = (
        to_matrix(queries["_vector"]) @ directory["axis"].T * directory["longest"]
    )
    order = np.argsort(-estimated_scores, axis=1)
    sizes = directory["size"][order]
    needs_more_candidates = (
        sizes.cumsum(axis=1) - sizes <= np.asarray(queries["_depth"])[:, None]
    )
    return order, needs_more_candidates | (np.arange(order.shape[1]) < n_cells)


def _reachable_cells(
    queries: pa.RecordBatch, directory: CellDirectory, cosine: bool
) -> tuple[np.ndarray, np.ndarray]:
    reachable = _reachability_mask(queries, directory, cosine)
    probed_cells = queries["_cells"]
    row_indices = np.repeat(
        np.arange(len(queries)), np.asarray(probed_cells.value_lengths())
    )
    reachable[
        row_indices,
        np.searchsorted(directory["cell"], np.asarray(probed_cells.flatten())),
    ] = False
    return np.broadcast_to(np.arange(reachable.shape[1]), reachable.shape), reachable


def _reachability_mask(
    queries: pa.RecordBatch, directory: CellDirectory, cosine: bool
) -> np.ndarray:
    """Return a query-by-cell mask of the cells whose score upper bound is at least the query's ``_floor``.

    A member's angle to a query is at least the query's angle to the cell's axis minus the cell's angular radius,
    which bounds its score.
    """
    vectors = to_matrix(queries["_vector"])
    norms = 1.0 if cosine else np.sqrt(squared_norms(vectors))[:, None]
    max_cosines = cosine_upper_bound(
        normalize_rows(vectors) @ directory["axis"].T, directory["angle"]
    )
    upper_bounds = (
        norms * directory["longest"] * (max_cosines + score_tolerance(vectors.shape[1]))
    )
    reachable = upper_bounds >= np.asarray(queries["_floor"])[:, None]

    # All scores tie for a zero query vector, and the n lowest ids are in the n cells with the smallest ``lowest_id``.
    has_lowest_ids = (
        np.argsort(np.argsort(directory["lowest_id"]))
        <= np.asarray(queries["_depth"])[:, None]
    )
    return reachable & ((norms > 0) | has_lowest_ids)


def _build_block(
    members: pa.RecordBatch, cells: pa.Array, directory: CellDirectory, cosine: bool
) -> Block:
    """Build a block from a pack's ``cells``, tiled for pruning: by angle for cosine, by norm for dot product."""
    if not cosine:
        cell_members = members.filter(np.isin(members["cell"], cells))
        return prepare_block(
            np.asarray(cell_members["match_id"]),
            to_matrix(cell_members["vector"]),
            cosine,
        )
    block = []
    for cell in cells.to_pylist():
        cell_members = members[
            slice(*np.searchsorted(members["cell"], [cell, cell + 1]))
        ]
        axis = directory["axis"][np.searchsorted(directory["cell"], cell)]
        block += prepare_cell(
            np.asarray(cell_members["match_id"]),
            to_matrix(cell_members["vector"]),
            axis,
            np.asarray(cell_members["angle"]),
        )
    return block


def _rebatch_evenly(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's rows into evenly sized batches, as close to ``target_rows`` as possible."""
    if batches := list(batches):
        rows = pa.concat_batches(batches)
        batch_size = ceil(len(rows) / max(1, round(len(rows) / target_rows)))
        yield from (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )


def _serialize_pack(rows: pa.RecordBatch, cells: np.ndarray) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return pa.record_batch(
        {"cells": to_list_array(cells[None]), "rows": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_pack(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()
