"""Top-k vector search by dot product or cosine similarity, without a cross join.

Candidates within the broadcast limit are broadcast, and each task searches its own partition of the queries. Larger
candidate sets are clustered into cells: a query probes its nearest cell, then only the cells whose score upper bound
could improve its results. Both strategies are exact and return the same rows. Approximate search skips the second pass.

Results are ordered by score descending, then id ascending. Cosine similarities are rounded to 6 decimals before
comparison, and zero vectors are excluded from cosine search.
"""

import logging
from dataclasses import dataclass
from math import inf

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    percentile_approx,
    size,
    when,
    zeroifnull,
)

from basketwise.functions.hashing import fingerprint, hash_uniform
from basketwise.functions.matrices import to_matrix
from basketwise.functions.top_matches import prepare_block
from basketwise.functions.vectors import is_nonzero
from basketwise.operators.cell_index import MAX_CELLS, CellIndex
from basketwise.operators.excluding import match_in_shards
from basketwise.operators.matching import match_queries, match_schema, prepare_queries
from basketwise.operators.ordering import top_per_group
from basketwise.operators.skew import is_broadcastable
from basketwise.session import matrix_fits_broadcast, shuffle_partitions
from basketwise.sources.scratch import materialize

log = logging.getLogger(__name__)

TRIAL_QUERIES, TRIAL_SEED = 500, 1
DEFAULT_RECALL = 0.98
# Searches below this depth use an index with excess duplicate vectors removed.
LONG_LIST = 1000
# Maximum number of matches a query over-fetches to compensate for its excluded ids.
EXTRA_MATCHES = 256
# Route queries to cells only if the worst-case number of query-cell pairs is within this limit; otherwise batch them.
MOST_VISITS = 250_000


@dataclass(frozen=True)
class _TopKSpec:
    """Top-k specification: ``length`` matches for each value of ``keys``."""

    keys: list[str]
    length: Column

    def best_of(self, matches: DataFrame) -> DataFrame:
        matches = matches.select(*self.keys, "match_id", "score")
        ranked = top_per_group(
            matches, self.keys, [desc("score"), "match_id"], self.length
        )
        return ranked.select(*self.keys, "rank", "match_id", "score")


class VectorSearch:
    """Reusable search index over a materialized two-column table of ids and vectors.

    In ``queries``, all columns except the vector column form a unique, non-null key. Results contain the key
    columns, a 1-based ``rank``, the candidate's ``match_id`` and its ``score``.
    """

    def __init__(self, candidates: DataFrame, *, cosine: bool):
        self.spark = candidates.sparkSession
        self.cosine = cosine
        self.candidates = self._usable(candidates.toDF("match_id", "vector"), "vector")
        self.n_candidates, n_dims = self.candidates.agg(
            count("*"), F.max(size("vector"))
        ).first()
        self.is_small = self.n_candidates == 0 or matrix_fits_broadcast(
            self.spark, self.n_candidates, n_dims
        )
        self._block: Broadcast | None = None
        self._indexes: dict[float, CellIndex] = {}

    def prepare(self, k: int) -> None:
        """Eagerly build the broadcast or cell index that the first top-``k`` search would otherwise build."""
        if self.is_small:
            self._shared_block()
        else:
            self._index(k)

    def top_k(
        self,
        queries: DataFrame,
        vector_col: str,
        k: int | str,
        *,
        own_id: str | None = None,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        """Return the exact top ``k`` candidates for each query.

        ``k`` is an integer or the name of a key column. ``own_id`` names a key column holding a candidate id to
        exclude for that query. ``exclude`` has one row of keys and ``match_id`` per additional excluded pair. Queries
        over-fetch to compensate, and fall back to a sharded search only if too few matches remain.
        """
        spec = _TopKSpec(
            queries.drop(vector_col).columns, col(k) if isinstance(k, str) else lit(k)
        )
        if exclude is not None:
            return self._top_k_without(exclude, queries, vector_col, spec, own_id)
        queries = prepare_queries(
            self._usable(queries, vector_col),
            spec.keys,
            vector_col,
            spec.length,
            own_id,
        )
        if self.is_small:
            return self._match_everywhere(self._spread(queries, spec), spec.keys)

        queries = materialize(queries)
        is_deep = col("_depth") >= LONG_LIST
        shallow_depth, n_deep = queries.agg(
            F.max(when(~is_deep, col("_depth"))), count_if(is_deep)
        ).first()
        matches = _search_cells(
            self._index(shallow_depth or 0), queries.filter(~is_deep), spec
        )
        return (
            matches.union(
                _search_cells(self._index(inf), queries.filter(is_deep), spec)
            )
            if n_deep
            else matches
        )

    def approximate_top_k(
        self,
        queries: DataFrame,
        vector_col: str,
        k: int,
        *,
        own_id: str | None = None,
        recall: float = DEFAULT_RECALL,
    ) -> DataFrame:
        """Return the approximate top ``k`` candidates for each query, with exact scores, targeting ``recall``.

        The number of cells to probe depends on the data, so it is calibrated first: a random sample of queries
        probes all cells and records the probe rank of each true match.
        """
        if self.n_candidates == 0:
            return self.top_k(queries, vector_col, k, own_id=own_id)
        spec = _TopKSpec(queries.drop(vector_col).columns, lit(k))
        index = self._index(k)
        queries = prepare_queries(
            self._usable(queries, vector_col),
            spec.keys,
            vector_col,
            spec.length,
            own_id,
        )

        sample = queries.orderBy(hash_uniform(TRIAL_SEED, *spec.keys)).limit(
            TRIAL_QUERIES
        )
        sample_matches = index.visit(
            index.route_to_nearest(sample, MAX_CELLS), spec.keys
        )
        ground_truth = top_per_group(
            sample_matches, spec.keys, [desc("score"), "_probe"], k
        )
        n_probes = 1 + (
            ground_truth.agg(percentile_approx("_probe", recall)).first()[0] or 0
        )
        log.info("each query visits %d of %d cells", n_probes, len(index.sizes))

        routed = index.route_to_nearest(self._spread(queries, spec), n_probes)
        return spec.best_of(index.visit(routed, spec.keys))

    def _top_k_without(
        self,
        exclude: DataFrame,
        queries: DataFrame,
        vector_col: str,
        spec: _TopKSpec,
        own_id: str | None,
    ) -> DataFrame:
        """Over-fetch exact matches and anti-join the excluded ids, which keeps the remaining ranking exact."""
        counts = materialize(
            exclude.groupBy(spec.keys).agg(count("*").alias("_n_excluded"))
        )
        fetch_size = spec.length + least(zeroifnull("_n_excluded"), lit(EXTRA_MATCHES))
        sized_queries = queries.join(counts, spec.keys, "left").select(
            *queries.columns, fetch_size.alias("_fetched")
        )
        overfetched = self.top_k(sized_queries, vector_col, "_fetched", own_id=own_id)
        matches = spec.best_of(
            overfetched.join(exclude, [*spec.keys, "match_id"], "left_anti")
        )
        over_limit = counts.filter(col("_n_excluded") > EXTRA_MATCHES)
        if over_limit.isEmpty():
            return matches

        matches = materialize(matches)
        incomplete = over_limit.join(
            matches.filter(col("rank") == spec.length), spec.keys, "left_anti"
        )
        retries = self._usable(queries, vector_col).join(
            materialize(incomplete), spec.keys
        )
        retries = materialize(
            prepare_queries(retries, spec.keys, vector_col, spec.length, own_id)
        )
        retry_matches = match_in_shards(
            retries, spec.keys, exclude, self.candidates, self.n_candidates, self.cosine
        )
        return matches.join(retries, spec.keys, "left_anti").union(
            spec.best_of(retry_matches)
        )

    def _usable(self, rows: DataFrame, vector_col: str) -> DataFrame:
        return rows.filter(is_nonzero(vector_col)) if self.cosine else rows

    def _spread(self, queries: DataFrame, spec: _TopKSpec) -> DataFrame:
        """Repartition queries: scoring costs far more than a shuffle, and a small input file may not be split."""
        return queries.repartition(shuffle_partitions(self.spark), *spec.keys)

    def _shared_block(self) -> Broadcast:
        if self._block is None:
            table = self.candidates.toArrow()
            block = prepare_block(
                table["match_id"].to_numpy(), to_matrix(table["vector"]), self.cosine
            )
            self._block = self.spark.sparkContext.broadcast(block)
        return self._block

    def _match_everywhere(self, queries: DataFrame, keys: list[str]) -> DataFrame:
        block, cosine = self._shared_block(), self.cosine

        def match_batches(batches):
            for batch in batches:
                yield from match_queries(batch, keys, block.value, cosine)

        return queries.mapInArrow(match_batches, match_schema(queries, keys))

    def _index(self, depth: float) -> CellIndex:
        """Get or build an index for up to ``depth`` matches. Among duplicate vectors, only the lowest ids qualify."""
        if usable_depths := [
            cached_depth for cached_depth in self._indexes if cached_depth >= depth
        ]:
            return self._indexes[min(usable_depths)]
        candidates = (
            _limit_duplicate_vectors(self.candidates, depth + 1)
            if depth < LONG_LIST
            else self.candidates
        )
        self._indexes[depth] = CellIndex(candidates, self.cosine)
        return self._indexes[depth]


def _limit_duplicate_vectors(candidates: DataFrame, n: int) -> DataFrame:
    """Keep the ``n`` lowest ids per distinct vector. If few vectors exceed the limit, only their rows are shuffled."""
    hash_cols = ["_high", "_low"]
    hashed = candidates.withColumns(
        dict(zip(hash_cols, fingerprint("vector"), strict=True))
    )
    over_limit = materialize(
        hashed.groupBy(hash_cols).count().filter(col("count") > n).select(hash_cols)
    )

    def keep_lowest_ids(rows: DataFrame) -> DataFrame:
        return materialize(
            top_per_group(rows, hash_cols, ["match_id"], n).select(candidates.columns)
        )

    if over_limit.isEmpty():
        return candidates
    if not is_broadcastable(over_limit):
        return keep_lowest_ids(hashed)
    within_limit = hashed.join(over_limit, hash_cols, "left_anti").select(
        candidates.columns
    )
    return within_limit.union(
        keep_lowest_ids(hashed.join(over_limit, hash_cols, "left_semi"))
    )


def _search_cells(index: CellIndex, queries: DataFrame, spec: _TopKSpec) -> DataFrame:
    """Run an exact search, using the k-th score in the nearest cell as a lower bound to prune other cells."""
    if queries.count() * len(index.sizes) > MOST_VISITS:
        return spec.best_of(index.search_in_packs(queries, spec.keys))
    routed = index.route_to_nearest(queries, 1)
    first_pass = materialize(spec.best_of(index.visit(routed, spec.keys)))
    lower_bounds = first_pass.filter(col("rank") == spec.length).select(
        *spec.keys, col("score").alias("_floor")
    )
    bounded = (
        routed.drop("_floor")
        .join(lower_bounds, spec.keys, "left")
        .fillna({"_floor": -inf})
    )
    second_pass = index.visit(index.route_to_reachable(bounded), spec.keys)
    return spec.best_of(first_pass.unionByName(second_pass.select(first_pass.columns)))
