"""Vector search for queries with large exclusion lists, such as a store's own card that bought most products.

Candidates and excluded ids are hash-partitioned into the same shards. Each task filters a query's excluded ids out
of its shard and emits only the top matches, so no task holds the full exclusion list or a ranking of all candidates.
"""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, size

from basketwise.functions.hashing import hash_bucket, every_bucket
from basketwise.functions.matrices import to_matrix
from basketwise.functions.top_matches import prepare_block
from basketwise.operators.matching import match_queries, match_schema

SHARD_ROWS = 20_000
QUERIES_PER_LANE = 256


def match_in_shards(
    queries: DataFrame,
    keys: Sequence[str],
    exclude: DataFrame,
    candidates: DataFrame,
    n_candidates: int,
    cosine: bool,
) -> DataFrame:
    """Return each query's top ``_depth`` candidates per shard, omitting those in ``exclude``.

    ``queries`` must be materialized.
    """
    n_shards = max(1, ceil(n_candidates / SHARD_ROWS))
    n_buckets = max(1, ceil(queries.count() / QUERIES_PER_LANE))
    sharded_exclusions = exclude.withColumn(
        "shard", hash_bucket(n_shards, col("match_id").cast("bigint"))
    )
    probes = queries.withColumn("shard", every_bucket(n_shards))
    grouped_exclusions = sharded_exclusions.join(
        probes, [*keys, "shard"], "left_semi"
    ).groupBy(*keys, "shard")
    probes = probes.join(
        grouped_exclusions.agg(collect_list("match_id").alias("_excluded")),
        [*keys, "shard"],
        "left",
    )
    salted_queries = probes.withColumns(
        {
            "lane": hash_bucket(n_buckets, *keys),
            "_excluded": coalesce("_excluded", array()),
        }
    )
    salted_queries = salted_queries.withColumns(
        {"_length": col("_depth"), "_depth": col("_depth") + size("_excluded")}
    )
    sharded_candidates = candidates.withColumn(
        "shard", hash_bucket(n_shards, col("match_id").cast("bigint"))
    )
    sharded_candidates = sharded_candidates.withColumn("lane", every_bucket(n_buckets))

    def search_shard(query_bucket: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_bucket) or not len(shard):
            return pa.table({})
        block = prepare_block(
            shard["match_id"].to_numpy(), to_matrix(shard["vector"]), cosine
        )
        results = []
        for query in query_bucket.to_batches(max_chunksize=1):
            (ranked,) = match_queries(query, keys, block, cosine)
            allowed = ranked.filter(
                pc.invert(pc.is_in(ranked["match_id"], query["_excluded"].flatten()))
            )
            results.append(allowed[: query["_length"][0].as_py()])
        return pa.Table.from_batches(results)

    cogrouped = salted_queries.groupBy("shard", "lane").cogroup(
        sharded_candidates.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(search_shard, match_schema(queries, keys))
