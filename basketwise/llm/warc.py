"""Spark data source for reading and writing WARC archives.

The reader packs files into partitions of roughly equal size. Large files with a ``.splits`` sidecar file are split
into byte ranges first. Predicates on header columns are pushed down and evaluated on each record's headers, so only
the content blocks of matching records are read and decoded.

Write tasks create hidden staging files, which are renamed when the job commits. Files orphaned by a lost executor
are never read.

Read options: ``payloads`` (false skips all content blocks) and ``partitionBytes``.
Write options: ``compression`` (gzip or none), ``level`` and ``splitBytes``.
"""

import io
import json
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketwise.llm.batches import iter_bounded_batches, each_row
from basketwise.llm.files import BUFFER_BYTES, qualify_path
from basketwise.llm.warc_records import (
    Record,
    WarcError,
    encode_record,
    gzip_member,
    encode_http_response,
    read_records,
    parse_http_response,
)

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
FILTERABLE_COLUMNS = (*HEADER_COLUMNS, "content_length", "file", "offset")
BLOCK_COLUMNS = ("http_status", "http_headers", "payload")
SCHEMA = (
    f"{' string, '.join(HEADER_COLUMNS)} string, content_length bigint, file string, offset bigint, "
    "other_headers map<string, string>, http_status int, http_headers map<string, string>, payload binary"
)
HTTP_RESPONSE = "application/http; msgtype=response"
SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
SPLITS_SUFFIX = ".splits"
SPLIT_BYTES = 8 * 2**20
PARTITION_BYTES = 128 * 2**20

COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    payloads: bool = True,
) -> DataFrame:
    """Read an archive, or all archives under a directory, into one row per record matching ``where``.

    HTTP responses are parsed into ``http_status``, ``http_headers`` and the decoded ``payload``. For other records,
    the payload is the whole content block. A corrupt archive fails the read with an error that names the file.

    Only the predicates in ``where`` are pushed down. Spark 4.1 shares one pushed-down plan across all uses of a loaded
    Python source, so pushdown of later filters is blocked: they would leak into other queries on the same DataFrame.
    """
    _register_data_source(spark)
    reader = spark.read.format(WarcSource.name()).option("payloads", payloads)
    records = reader.option(
        "partitionBytes", spark._jconf.filesMaxPartitionBytes()
    ).load(qualify_path(spark, path))
    # Pushdown barrier: Spark never pushes a predicate past one that it considers non-deterministic.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append rows with the columns of ``read_warc`` to a directory as WARC archives.

    ``record_type``, ``record_id`` and ``date`` are required; other headers are omitted when null. A row with an
    ``http_status`` is written as an HTTP response with the payload as its body.
    """
    spark = records.sparkSession
    _register_data_source(spark)
    records.write.format(WarcSource.name()).options(**options).mode("append").save(
        qualify_path(spark, path)
    )


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added; write to a new folder instead of overwriting"
            )
        return WarcWriter(self.options)


@dataclass
class WarcPartition(ds.InputPartition):
    """The ``(path, start, stop)`` byte ranges read by one task."""

    ranges: list[tuple[str, int, int]]


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: pa.Schema):
        self.uri = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        has_block_columns = any(column in schema.names for column in BLOCK_COLUMNS)
        self.payloads = (
            has_block_columns and options.get("payloads", "true").lower() == "true"
        )
        self.schema = schema
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[WarcPartition]:
        partitions, size = [WarcPartition([])], 0
        for path, start, stop in self._ranges():
            if size and size + stop - start > self.partition_bytes:
                partitions.append(WarcPartition([]))
                size = 0
            partitions[-1].ranges.append((path, start, stop))
            size += stop - start
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            self._rows(*file_range) for file_range in partition.ranges
        )
        return iter_bounded_batches(rows, self.schema, "payload")

    def _ranges(self) -> Iterator[tuple[str, int, int]]:
        fs, root = FileSystem.from_uri(self.uri)
        root_info = fs.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else fs.get_file_info(FileSelector(root, recursive=True))
        )
        sizes = {entry.path: entry.size for entry in entries if entry.is_file}
        file_filters = [
            condition
            for condition in self.filters
            if _filter_column(condition) == "file"
        ]
        for path, size in sorted(sizes.items()):
            if (root_info.is_file or path.endswith(SUFFIXES)) and all(
                evaluate_filter(f, {"file": path}) for f in file_filters
            ):
                split_offsets = []
                if size > self.partition_bytes and path + SPLITS_SUFFIX in sizes:
                    with fs.open_input_file(path + SPLITS_SUFFIX) as splits_file:
                        split_offsets = json.loads(splits_file.read())
                yield from (
                    (path, start, stop)
                    for start, stop in pairwise([0, *split_offsets, size])
                )

    def _rows(self, path: str, start: int, stop: int) -> Iterator[dict]:
        fs, _ = FileSystem.from_uri(self.uri)
        with io.BufferedReader(fs.open_input_file(path), BUFFER_BYTES) as stream:
            try:
                for offset, record in read_records(stream, start, stop):
                    row = _header_row(record) | {"file": path, "offset": offset}
                    if all(
                        evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield row | _parse_content(record) if self.payloads else row
            except WarcError as error:
                raise WarcError(
                    f"{path}, near byte {stream.tell()}: {error}"
                ) from error


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The ``(staging path, final path)`` pairs for the files written by one task attempt."""

    renames: list[tuple[str, str]]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: Mapping[str, str]):
        self.uri = options["path"]
        self.compressed = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self.level = int(options.get("level", 3))
        self.split_bytes = int(options.get("splitBytes", SPLIT_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        records = map(_encode_row, each_row(iterator))
        if (first := next(records, None)) is None:
            return WarcCommitMessage([])
        fs, folder = FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        name = f"part-{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}.warc{'.gz' if self.compressed else ''}"
        archive, splits = (
            (f"{folder}/.{file}.pending", f"{folder}/{file}")
            for file in (name, name + SPLITS_SUFFIX)
        )
        split_offsets, size = [0], 0
        with fs.open_output_stream(
            archive[0], compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for record in chain([first], records):
                if size - split_offsets[-1] >= self.split_bytes:
                    split_offsets.append(size)
                size += stream.write(
                    gzip_member(record, self.level) if self.compressed else record
                )
        if len(split_offsets) == 1:
            return WarcCommitMessage([archive])
        with fs.open_output_stream(splits[0]) as stream:
            stream.write(json.dumps(split_offsets[1:]).encode())
        return WarcCommitMessage([splits, archive])

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        fs, folder = FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        for staging_path, final_path in chain.from_iterable(
            message.renames for message in messages
        ):
            fs.move(staging_path, final_path)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        fs, _ = FileSystem.from_uri(self.uri)
        for staging_path, _ in chain.from_iterable(
            message.renames for message in messages if message
        ):
            if fs.get_file_info(staging_path).is_file:
                fs.delete_file(staging_path)


def evaluate_filter(condition: ds.Filter, row: Mapping[str, object]) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic, where a comparison with null is unknown (``None``)."""
    if isinstance(condition, ds.Not):
        child_result = evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[_filter_column(condition)]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else COMPARISONS[type(condition)](value, condition.value)
    )


def _filter_column(condition: ds.Filter) -> str:
    return (
        _filter_column(condition.child)
        if isinstance(condition, ds.Not)
        else ".".join(condition.attribute)
    )


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (
        *COMPARISONS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return is_supported and _filter_column(condition) in FILTERABLE_COLUMNS


def _header_row(record: Record) -> dict:
    other_headers = dict(record.headers)
    row = {
        column: other_headers.pop(name.lower(), None)
        for column, name in HEADER_COLUMNS.items()
    }
    return row | {
        "content_length": int(other_headers.pop("content-length")),
        "other_headers": other_headers,
    }


def _parse_content(record: Record) -> dict:
    block = record.read_block()
    if record.headers.get("content-type", "").lower().startswith(
        "application/http"
    ) and block.startswith(b"HTTP/"):
        return dict(zip(BLOCK_COLUMNS, parse_http_response(block), strict=True))
    return {"payload": block}


def _encode_row(row: dict) -> bytes:
    if missing := [
        column for column in ("record_type", "record_id", "date") if not row.get(column)
    ]:
        raise WarcError(f"a record needs {' and '.join(missing)}")
    headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
    block = row.get("payload") or b""
    if status := row.get("http_status"):
        headers["Content-Type"] = HTTP_RESPONSE
        block = encode_http_response(status, dict(row.get("http_headers") or ()), block)
    return encode_record(headers | dict(row.get("other_headers") or ()), block)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
