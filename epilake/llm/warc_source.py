"""The ``warc`` Python data source.

The reader plans partitions from file sizes, pushes down predicates on header columns, and reads a
record's block only if the record matches them and the schema requires it. The writer stores an
index of record offsets next to each archive. Indexed archives can be split across tasks; an
archive without an index is read by a single task.
"""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epilake.llm.fetch import resolve_filesystem
from epilake.llm.warc_format import (
    CorruptArchiveError,
    Headers,
    encode_record,
    payload_digest,
    read_records,
    split_http,
)

Record = dict[str, Any]

# Maps column names to WARC header fields.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "file": "string",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
}
_PUSHDOWN_COLUMNS = {*HEADER_COLUMNS, "content_length", "file"}

_INDEX_SUFFIX = ".offsets"
_IN_PROGRESS_SUFFIX = ".open"
_OFFSET_TYPE = "<i8"
_BATCH_BYTES = 4 << 20

_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcDataSource(api.DataSource):
    """Read options: ``split_bytes``, ``verify``. Write options: ``file_bytes``, ``compress``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        split_bytes = int(self.options.get("split_bytes", 128 << 20))
        return WarcReader(
            self.options["path"], schema, split_bytes, self._is_on("verify", False)
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to a folder; use the mode append"
            )
        file_bytes = int(self.options.get("file_bytes", 1 << 30))
        return WarcWriter(
            self.options["path"], file_bytes, self._is_on("compress", True)
        )

    def _is_on(self, option: str, default: bool) -> bool:
        return str(self.options.get(option, default)).lower() == "true"


class FileSplit(NamedTuple):
    """A byte range of a file, covering the records that start within it."""

    path: str
    start: int
    stop: int
    indexed: bool


class WarcReader(api.DataSourceReader):
    def __init__(
        self, location: str, schema: StructType, split_bytes: int, verify: bool
    ) -> None:
        self._location = location
        self._schema = to_arrow_schema(schema)
        self._split_bytes = split_bytes
        self._verify = verify
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_supported_filter(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_supported_filter(predicate)
        ]

    def partitions(self) -> list[api.InputPartition]:
        """Split large indexed archives and pack small archives into shared partitions."""
        split_groups: list[list[FileSplit]] = [[]]
        group_bytes = 0
        for split in self._splits():
            if (
                group_bytes
                and group_bytes + split.stop - split.start > self._split_bytes
            ):
                split_groups.append([])
                group_bytes = 0
            split_groups[-1].append(split)
            group_bytes += split.stop - split.start
        return [api.InputPartition(group) for group in split_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for record in chain.from_iterable(map(self._records, partition.value)):
            rows.append(record)
            batch_bytes += 1024 + len(record.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _splits(self) -> Iterator[FileSplit]:
        fs, path = resolve_filesystem(self._location)
        if fs.get_file_info(path).is_file:
            entries = fs.get_file_info([path, path + _INDEX_SUFFIX])
        else:
            entries = fs.get_file_info(pa.fs.FileSelector(path, recursive=True))
        file_sizes = {entry.path: entry.size for entry in entries if entry.is_file}
        for file_path, size in sorted(file_sizes.items()):
            if size and file_path.endswith((".warc", ".warc.gz", ".wet", ".wet.gz")):
                indexed = file_path + _INDEX_SUFFIX in file_sizes
                step = self._split_bytes if indexed else size
                for start in range(0, size, step):
                    yield FileSplit(file_path, start, min(start + step, size), indexed)

    def _records(self, split: FileSplit) -> Iterator[Record]:
        fs, _ = resolve_filesystem(self._location)
        offsets = _read_offsets(fs, split) if split.indexed else None
        needs_block = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        with io.BufferedReader(fs.open_input_file(split.path), 1 << 20) as stream:
            for headers, read_block in read_records(
                stream, split.path.endswith(".gz"), offsets
            ):
                record = _build_header_record(headers, split.path)
                if all(
                    _evaluate_filter(predicate, record) for predicate in self._filters
                ):
                    if needs_block:
                        record["http_head"], record["payload"] = split_http(
                            headers, read_block()
                        )
                        if self._verify:
                            _check_digest(record)
                    yield record


def _read_offsets(fs: pa.fs.FileSystem, split: FileSplit) -> list[int]:
    with fs.open_input_file(split.path + _INDEX_SUFFIX) as index_file:
        offsets = np.frombuffer(index_file.read(), _OFFSET_TYPE)
    return offsets[(offsets >= split.start) & (offsets < split.stop)].tolist()


def _build_header_record(headers: Headers, path: str) -> Record:
    record = {
        column: headers.get(field.lower()) for column, field in HEADER_COLUMNS.items()
    }
    length = int(headers["content-length"])
    return {**record, "content_length": length, "file": path, "headers": headers}


def _check_digest(record: Record) -> None:
    expected_digest = record["payload_digest"] or ""
    is_verifiable = record["record_type"] != "revisit" and expected_digest.startswith(
        "sha1:"
    )
    if is_verifiable and expected_digest != payload_digest(record["payload"]):
        raise CorruptArchiveError(
            f"{record['file']}: {record['record_id']} does not match its digest"
        )


def _is_supported_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_supported_filter(predicate.child)
    if len(predicate.attribute) != 1 or predicate.attribute[0] not in _PUSHDOWN_COLUMNS:
        return False
    if type(predicate) in _COMPARISONS:
        return None not in (
            predicate.value if isinstance(predicate, api.In) else [predicate.value]
        )
    return isinstance(predicate, (api.IsNull, api.IsNotNull))


def _evaluate_filter(predicate: api.Filter, record: Record) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic: comparing a null field returns None."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, record)
        return None if child_result is None else not child_result
    value = record[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes archives under temporary names that readers ignore, and renames them on commit.

    This ensures that leftover output from failed or retried tasks is never read.
    """

    def __init__(self, location: str, file_bytes: int, compress: bool) -> None:
        self._location = location
        self._file_bytes = file_bytes
        self._compress = compress

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        fs, output_dir = resolve_filesystem(self._location)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encoded(row) for chunk in chunks for row in chunk.to_pylist())
        paths = []
        for first_record in records:
            fs.create_dir(output_dir)
            paths.append(
                f"{output_dir}/{uuid.uuid4().hex}.warc"
                + (".gz" if self._compress else "")
            )
            self._fill(fs, paths[-1], chain([first_record], records))
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles]) -> None:
        fs, output_dir = resolve_filesystem(self._location)
        fs.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            fs.move(path + _IN_PROGRESS_SUFFIX, path)

    def _fill(self, fs: pa.fs.FileSystem, path: str, records: Iterator[bytes]) -> None:
        offsets = [0]
        with fs.open_output_stream(
            path + _IN_PROGRESS_SUFFIX, None, 1 << 20
        ) as archive:
            for record in records:
                offsets.append(offsets[-1] + archive.write(record))
                if offsets[-1] >= self._file_bytes:
                    break
        with fs.open_output_stream(path + _INDEX_SUFFIX, None) as index_file:
            index_file.write(np.array(offsets[:-1], _OFFSET_TYPE).tobytes())

    def _encoded(self, row: Record) -> bytes:
        """Encode a row as a WARC record. Revisit records keep the digest but omit the payload."""
        payload = row.get("payload") or b""
        http_head = row.get("http_head")
        row["payload_digest"] = row.get("payload_digest") or payload_digest(payload)
        fields = {field: row.get(column) for column, field in HEADER_COLUMNS.items()}
        reserved = {"content-length", *map(str.lower, fields)}
        fields.update(
            item for item in row.get("headers") or [] if item[0].lower() not in reserved
        )
        block = b"" if http_head is None else http_head.encode("latin-1") + b"\r\n\r\n"
        block += b"" if row["record_type"] == "revisit" else payload
        non_null_fields = {
            field: value for field, value in fields.items() if value is not None
        }
        return encode_record(non_null_fields, block, self._compress)
