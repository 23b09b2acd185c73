"""Cutting and building the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts for besides its text, so that a block of empty texts is bounded too.
ROW_BYTES = 256
BATCH_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... through each of the consecutive stretches."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in one array, and the offsets of the values in it. No value is null."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``data``; offsets count elements."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a block has at most ``block_bytes`` of text besides its first row."""
    for batch in filter(len, batches):
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, dtype=np.int64
        )
        cuts = np.flatnonzero(np.diff(ends // block_bytes)) + 1
        for start, stop in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, stop - start)
        release_memory()


def release_memory() -> None:
    """Give back what Arrow has freed. It would otherwise keep that for as long as the worker lives."""
    pa.default_memory_pool().release_unused()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The groups of a partition that is sorted by a numeric key. For many small groups it beats a grouped map."""
    parts, current = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        ):
            if parts and keys[start] != current:
                yield pa.concat_batches(parts)
                parts = []
            current = keys[start]
            parts.append(batch.slice(start, stop - start))
    if parts:
        yield pa.concat_batches(parts)


def each_row(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """All rows, one batch in memory at a time."""
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def iter_bounded_batches(
    rows: Iterable[dict], schema: pa.Schema, large_column: str
) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of about ``BATCH_BYTES``, going by the one column whose values may be large."""
    gathered, size = [], 0
    for row in rows:
        gathered.append(row)
        size += ROW_BYTES + len(row.get(large_column) or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(gathered, schema)
            gathered, size = [], 0
    if gathered:
        yield pa.RecordBatch.from_pylist(gathered, schema)
