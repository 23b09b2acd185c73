"""Connected components of a graph stored as an edge list."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from basketwise.functions.hashing import hash_bucket
from basketwise.operators.skew import join_lookup
from basketwise.sources.scratch import materialize

LINK_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, *, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` holds edges ``(node, root)`` with ``node > root``. Each iteration contracts the edges within each
    partition, then applies pointer jumping, until convergence. Edges are partitioned by their larger endpoint, so the
    root of a giant component does not become a hot key.
    """
    links = materialize(links)
    while True:
        n_partitions = max(1, ceil(links.count() / links_per_task))
        partitioned = links.withColumn(
            "share", hash_bucket(n_partitions, "node")
        ).repartitionById(n_partitions, "share")
        links = materialize(
            partitioned.groupBy("share").applyInArrow(_contract, LINK_SCHEMA)
        )
        if n_partitions == 1:
            return links
        min_roots = materialize(
            links.groupBy("node")
            .agg(F.min("root").alias("next"))
            .withColumnRenamed("node", "root")
        )
        with_next_root = materialize(
            join_lookup(links, min_roots, "root", "left", spread_by=["node"])
        )
        n_links, n_jumps = with_next_root.agg(count("*"), count("next")).first()
        if not n_jumps and n_links == min_roots.count():
            return links
        links = with_next_root.select("node", coalesce("next", "root").alias("root"))


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star, with one edge to its smallest node from every other node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract(links: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        [contract_to_stars(links["node"].to_numpy(), links["root"].to_numpy())]
    )
