"""Map-side aggregation of counts before a shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

from basketwise.llm.batches import release_memory

MAX_PARTIAL_COUNT_BYTES = 12 * 2**20


def merge_partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the count ``n`` by key across batches in bounded memory. A key may still be emitted more than once."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes > MAX_PARTIAL_COUNT_BYTES:
            buffer = _sum_by_key(buffer)
            buffer_bytes = sum(merged_batch.nbytes for merged_batch in buffer)
            if buffer_bytes > MAX_PARTIAL_COUNT_BYTES / 2:
                yield from buffer
                buffer, buffer_bytes = [], 0
    if buffer:
        yield from _sum_by_key(buffer)
    release_memory()


def _sum_by_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    key = batches[0].schema.names[0]
    sums = (
        pa.Table.from_batches(batches)
        .group_by(key, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.select([key, "n_sum"]).rename_columns([key, "n"]).to_batches()
