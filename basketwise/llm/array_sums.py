"""Distributed element-wise sum of model-sized arrays, sharded into pages so that no single task holds them all."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketwise.llm.batches import each_row

PAGE_SCHEMA = "page int, numbers binary"
PAGE_SIZE = 2**15


def array_to_pages(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a flat array into ``PAGE_SCHEMA`` rows, skipping all-zero pages."""
    for page, start in enumerate(range(0, len(values), PAGE_SIZE)):
        if (chunk := values[start : start + PAGE_SIZE]).any():
            yield _build_page_batch(page, chunk.astype(np.float64))


def sum_pages(pages_df: DataFrame, size: int) -> np.ndarray:
    """Return the element-wise sum of the paged arrays, accumulated in float64 and returned as float32."""
    total = np.zeros(size, np.float32)
    for page, buffer in (
        pages_df.groupBy("page").applyInArrow(_sum_page_group, PAGE_SCHEMA).collect()
    ):
        total[page * PAGE_SIZE : (page + 1) * PAGE_SIZE] = np.frombuffer(
            buffer, np.float32
        )
    return total


def _sum_page_group(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _build_page_batch(
        key[0].as_py(),
        sum(np.frombuffer(row["numbers"]) for row in each_row(batches)).astype(
            np.float32
        ),
    )


def _build_page_batch(page: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"page": pa.array([page], pa.int32()), "numbers": [values.tobytes()]}
    )
