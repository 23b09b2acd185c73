"""Query and result formats for vector search, independent of how candidates are distributed to tasks.

In addition to the caller's key columns, a query row has:

``_vector``  the query vector
``_depth``   the number of matches to return
``_own_id``  a candidate id to exclude, or null
``_floor``   the minimum score for a match
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from basketwise.functions.matrices import to_matrix
from basketwise.functions.top_matches import Block, find_top_matches

# Queries that request many results are processed in smaller batches of roughly this many matches.
MAX_MATCHES_PER_BATCH = 2_000_000


def prepare_queries(
    queries: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    depth: Column,
    exclude_col: str | None,
) -> DataFrame:
    """Convert queries to the format above, dropping those that request no matches."""
    return queries.filter(depth > 0).select(
        *keys,
        col(vector_col).alias("_vector"),
        depth.cast("bigint").alias("_depth"),
        (col(exclude_col) if exclude_col else lit(None))
        .cast("bigint")
        .alias("_own_id"),
        lit(-np.inf).alias("_floor"),
    )


def match_schema(queries: DataFrame, keys: Sequence[str]) -> str:
    """Return the output schema of ``match_queries`` as a DDL string."""
    return f"{queries.select(*keys).schema.toDDL()}, rank int, match_id bigint, score double"


def match_queries(
    queries: pa.RecordBatch, keys: Sequence[str], block: Block, cosine: bool
) -> Iterator[pa.RecordBatch]:
    """Rank one block of candidates for a batch of queries. Runs on the executors."""
    depths = np.minimum(
        np.asarray(queries["_depth"]), sum(len(tile["ids"]) for tile in block)
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(depths) // MAX_MATCHES_PER_BATCH, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(queries)], strict=False):
        yield _match(queries[start:end], depths[start:end], keys, block, cosine)


def _match(
    queries: pa.RecordBatch,
    depths: np.ndarray,
    keys: Sequence[str],
    block: Block,
    cosine: bool,
) -> pa.RecordBatch:
    has_exclusion = np.asarray(queries["_own_id"].is_valid())
    excluded_ids = np.asarray(queries["_own_id"].fill_null(0))
    matches = find_top_matches(
        to_matrix(queries["_vector"]),
        depths + has_exclusion,
        np.asarray(queries["_floor"]),
        block,
        cosine,
    )
    matches = matches.take(
        ~has_exclusion[matches.rows] | (matches.ids != excluded_ids[matches.rows])
    )
    matches = matches.take(matches.ranks() <= depths[matches.rows])
    columns = {key: queries[key].take(matches.rows) for key in keys}
    return pa.record_batch(
        {
            **columns,
            "rank": np.int32(matches.ranks()),
            "match_id": matches.ids,
            "score": matches.scores,
        }
    )
