"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory of shards and a manifest. All numbers are little-endian.

``NAME.rec``       records: length (8 bytes), its masked checksum (4), the payload, its masked checksum (4)
payload            has-id flag (1 byte), the document id (8), the token ids (2 or 4 bytes each)
``NAME.idx``       for each record, its byte offset (8 bytes) and its token offset (8) within the shard
``manifest.json``  the token id width, and the ordered list of shards with their counts

The checksum is CRC-32, masked by a rotation and an added constant so that data with embedded checksums can't pass by
accident. Each task attempt writes to a unique file name. The manifest is written last and lists only the attempts that
Spark accepted, so orphaned files from a lost executor are never read.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter
from struct import calcsize, pack, unpack, unpack_from
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from basketwise.llm.batches import iter_bounded_batches, each_row
from basketwise.llm.files import BUFFER_BYTES, create_file, open_seekable, qualify_path
from basketwise.llm.repeats import salt_duplicates
from basketwise.llm.rows import limit_arrow_batch_size, long_id
from basketwise.llm.tokens import (
    BatchFunction,
    Vocabulary,
    batch_encoder,
    encodable_text,
)
from basketwise.sources.folders import Location
from basketwise.sources.local import create_small_dataframe
from basketwise.sources.scratch import scratch_scope

MANIFEST = "manifest.json"
MASK_DELTA = 0xA282EAD8
LENGTH_FORMAT = "<Q"
CHECKSUM_FORMAT = "<I"
DOCUMENT_HEADER_FORMAT = "<?q"
INDEX_ENTRY_FORMAT = "<qq"

RECORD_SCHEMA = "doc_id bigint, start bigint, ids binary"
SEEK_BUFFER_BYTES = 4096


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


@scratch_scope()
def write_token_records(
    docs: DataFrame, path: str, vocabulary: Vocabulary, *, n_shards: int | None = None
) -> None:
    """Tokenize every row and write it to the new directory ``path``, sorted by ascending ``doc_id`` across shards.

    Null ids sort first, and ties are broken by text hash. An empty or null text yields only the end-of-document id,
    and an empty table yields a dataset with no shards. Duplicate rows each get a record, and large duplicate groups
    can span shards. By default Spark chooses the number of shards.
    """
    spark = docs.sparkSession
    folder = Location(spark, path)
    folder.create_folder()
    salted_df = salt_duplicates(
        limit_arrow_batch_size(docs).select(long_id(), encodable_text())
    )
    hashed_df = salted_df.withColumn("tie", xxhash64("text"))
    partitioned_df = hashed_df.repartitionByRange(
        *([n_shards] if n_shards else []), "doc_id", "tie", "copy"
    )
    write = partial(
        _write_shard,
        qualify_path(spark, path),
        batch_encoder(spark, vocabulary),
        vocabulary.id_bytes,
    )
    shards_df = partitioned_df.sortWithinPartitions("doc_id", "tie").mapInArrow(
        write, "number bigint, name string, n_records bigint, n_tokens bigint"
    )
    shards = [
        shard.asDict() for shard in sorted(shards_df.collect())
    ]  # One row per non-empty partition
    (folder / MANIFEST).write_json(
        {"id_bytes": vocabulary.id_bytes, "end_id": vocabulary.end_id, "shards": shards}
    )


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Scan a dataset and verify all checksums.

    Returns ``doc_id``, ``start`` (the token count of all earlier records) and ``ids`` as little-endian 32-bit integers.
    """
    shards_df, dtype = _load_shards(spark, path)

    def scan_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for shard in each_row(batches):
            start = shard["start"]
            with open_seekable(f"{shard['uri']}.rec") as stream:
                for _ in range(shard["n_records"]):
                    doc_id, ids = _parse_payload(read_frame(stream), dtype)
                    yield doc_id, start, ids
                    start += len(ids)

    return shards_df.mapInArrow(
        lambda batches: _as_batches(scan_shards(batches)), RECORD_SCHEMA
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Return the rows of ``read_token_records`` in a random order determined only by ``seed``.

    Only index entries are shuffled; each record is then fetched from its offset.
    """
    shards_df, dtype = _load_shards(spark, path)

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for uri, entries in groupby(each_row(batches), itemgetter("uri")):
            with open_seekable(f"{uri}.rec", SEEK_BUFFER_BYTES) as stream:
                for entry in entries:
                    stream.seek(entry["offset"])
                    doc_id, ids = _parse_payload(read_frame(stream), dtype)
                    yield doc_id, entry["start"], ids

    index_df = shards_df.mapInArrow(
        _read_index_entries, "uri string, offset bigint, start bigint"
    )
    shuffled_df = index_df.orderBy(xxhash64(lit(seed), "start"), "start")
    return shuffled_df.mapInArrow(
        lambda batches: _as_batches(fetch_records(batches)), RECORD_SCHEMA
    )


def masked_checksum(data: bytes) -> bytes:
    """Return the four-byte masked CRC-32 of ``data``."""
    crc = zlib.crc32(data)
    return pack(CHECKSUM_FORMAT, ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF)


def encode_frame(payload: bytes) -> bytes:
    """Encode a payload as a length-prefixed record with checksums."""
    length = pack(LENGTH_FORMAT, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_frame(stream: BinaryIO) -> bytes:
    """Read the payload of the record at the current stream position, verifying the length prefix before using it."""
    (length,) = unpack(LENGTH_FORMAT, _read_verified(stream, calcsize(LENGTH_FORMAT)))
    return _read_verified(stream, length)


def _read_verified(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if stream.read(calcsize(CHECKSUM_FORMAT)) != masked_checksum(data):
        raise CorruptRecordError(f"damaged record before byte {stream.tell()}")
    return data


def _parse_payload(payload: bytes, dtype: str) -> tuple[int | None, np.ndarray]:
    has_id, doc_id = unpack_from(DOCUMENT_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, dtype, offset=calcsize(DOCUMENT_HEADER_FORMAT)
    )


def _write_shard(
    folder: str, encode: BatchFunction, id_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    documents = each_row(encode(batches))
    first_document = next(documents, None)
    if first_document is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"part-{shard_id:06}-{uuid.uuid4().hex}"
    offset = n_records = n_tokens = 0
    with create_file(f"{folder}/{name}.rec") as data_file, create_file(
        f"{folder}/{name}.idx"
    ) as index_file:
        for doc_id, ids in map(
            itemgetter("doc_id", "ids"), chain([first_document], documents)
        ):
            index_file.write(pack(INDEX_ENTRY_FORMAT, offset, n_tokens))
            offset += data_file.write(
                encode_frame(
                    pack(DOCUMENT_HEADER_FORMAT, doc_id is not None, doc_id or 0) + ids
                )
            )
            n_records += 1
            n_tokens += len(ids) // id_bytes
    yield pa.RecordBatch.from_pylist(
        [
            {
                "number": shard_id,
                "name": name,
                "n_records": n_records,
                "n_tokens": n_tokens,
            }
        ]
    )


def _load_shards(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the manifest's shards, one per partition, and the dtype of their token ids."""
    manifest = (Location(spark, path) / MANIFEST).read_json()
    folder = qualify_path(spark, path)
    shards = manifest["shards"]
    starts = accumulate((shard["n_tokens"] for shard in shards), initial=0)
    rows = [
        (partition_id, f"{folder}/{shard['name']}", shard["n_records"], start)
        for partition_id, (shard, start) in enumerate(zip(shards, starts, strict=False))
    ]
    shards_df = create_small_dataframe(
        spark, rows, "place int, uri string, n_records bigint, start bigint"
    )
    return (
        shards_df.repartitionById(max(1, len(rows)), "place"),
        f"<u{manifest['id_bytes']}",
    )


def _read_index_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in each_row(batches):
        with open_seekable(f"{shard['uri']}.idx") as stream:
            while data := stream.read(BUFFER_BYTES):
                byte_offsets, token_offsets = (
                    np.frombuffer(data, "<i8").reshape(-1, 2).T
                )
                uris = pa.repeat(shard["uri"], len(byte_offsets))
                yield pa.record_batch(
                    {
                        "uri": uris,
                        "offset": byte_offsets,
                        "start": shard["start"] + token_offsets,
                    }
                )
            if stream.tell() != shard["n_records"] * calcsize(INDEX_ENTRY_FORMAT):
                raise CorruptRecordError(f"the index of {shard['uri']} is cut short")


def _as_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})
    rows = (
        {"doc_id": doc_id, "start": start, "ids": ids.astype("<u4").tobytes()}
        for doc_id, start, ids in records
    )
    return iter_bounded_batches(rows, schema, "ids")
