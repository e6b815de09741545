"""``warc``: a Python data source that reads and writes web archives.

Every column maps to a WARC header, except ``file`` and the columns derived from the record block.
:data:`HEADERS` lists the standard headers; any other column maps to a header by name, such as
``page_id`` to ``Page-Id``. Paths must be URIs supported by ``pyarrow.fs``.
"""

import io
import operator
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakemarts.llm import warc_format
from lakemarts.llm.warc_format import Record, WarcError

# Maps column names to the standard WARC header fields.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
SCHEMA = (
    "record_type string, record_id string, date timestamp, target_uri string, ip_address string,"
    " payload_digest string, profile string, refers_to string, content_type string,"
    " content_length long, headers map<string, string>, file string,"
    " http_status int, http_headers map<string, string>, payload binary"
)
PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20

_BLOCK_COLUMNS = {"block", "http_status", "http_headers", "payload"}
_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, options: value in options,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


class WarcDataSource(source.DataSource):
    """Read option: ``partitionBytes``. Write options: ``fileBytes``, ``level`` (0: no gzip)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only added to; use the mode 'append'")
        return WarcWriter(self.options)


@dataclass
class WarcFileGroup(source.InputPartition, source.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(source.DataSourceReader):
    """Filters on headers first, and reads a matching record's block only if the schema needs it."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._schema = schema
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self._needs_block = not _BLOCK_COLUMNS.isdisjoint(schema.names)
        self._getters = {
            field.name: _header_getter(field)
            for field in schema
            if field.name not in {*_BLOCK_COLUMNS, "headers", "file"}
        }
        self._tests: list[Callable[[Mapping[str, str]], bool]] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        predicates = list(map(self._as_test, filters))
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def partitions(self) -> Sequence[WarcFileGroup]:
        """Pack whole files into partitions of up to ``partitionBytes``, largest first.

        Files are not splittable: a block may contain embedded records, so the start of the file is
        the only reliable record boundary.
        """
        fs, root = _file_system(self._uri)
        file_infos = [fs.get_file_info(root)]
        if file_infos[0].type != FileType.File:
            entries = fs.get_file_info(FileSelector(root, recursive=True))
            file_infos = [
                info
                for info in entries
                if info.is_file and _is_archive(info.path, root)
            ]
        partitions, current_bytes = [WarcFileGroup([])], 0
        for info in sorted(file_infos, key=lambda info: (-info.size, info.path)):
            if current_bytes and current_bytes + info.size > self._partition_bytes:
                partitions.append(WarcFileGroup([]))
                current_bytes = 0
            partitions[-1].paths.append(info.path)
            current_bytes += info.size
        return partitions

    def read(self, partition: WarcFileGroup) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows_of, partition.paths)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("block", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows_of(self, path: str) -> Iterator[dict[str, Any]]:
        with io.BufferedReader(
            _file_system(self._uri)[0].open_input_file(path), 1 << 20
        ) as file:
            try:
                for record in warc_format.read_records(file):
                    if all(predicate(record.headers) for predicate in self._tests):
                        yield self._row(record) | {"file": path}
            except (WarcError, EOFError, zlib.error) as error:
                raise WarcError(f"{path}: {error}") from error

    def _row(self, record: Record) -> dict[str, Any]:
        row = {name: getter(record.headers) for name, getter in self._getters.items()}
        row["headers"] = record.headers
        if self._needs_block:
            block = row["block"] = row["payload"] = record.read_block()
            if record.headers.get("content-type", "").startswith("application/http"):
                status, headers, body = warc_format.split_http(block)
                row |= {"http_status": status, "http_headers": headers, "payload": body}
        return row

    def _as_test(
        self, condition: source.Filter
    ) -> Callable[[Mapping[str, str]], bool] | None:
        """Convert a filter to a header predicate, or return None if it cannot be pushed down."""
        expected = not isinstance(condition, source.Not)
        condition = condition if expected else condition.child
        getter = self._getters.get(".".join(getattr(condition, "attribute", ())))
        if getter and isinstance(condition, source.IsNull | source.IsNotNull):
            expect_null = isinstance(condition, source.IsNull) == expected
            return lambda headers: (getter(headers) is None) == expect_null
        if not getter or not (compare := _COMPARISONS.get(type(condition))):
            return None
        operand = condition.value
        literals = operand if isinstance(operand, tuple) else [operand]
        if not all(isinstance(literal, str | int) for literal in literals):
            return None

        def predicate(headers: Mapping[str, str]) -> bool:
            return (value := getter(headers)) is not None and compare(
                value, operand
            ) == expected

        return predicate


class WarcWriter(source.DataSourceArrowWriter):
    """Writes one record per row from ``block`` and header columns, staging files until commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self._level = int(options.get("level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcFileGroup:
        fs, root = _file_system(self._uri)
        fs.create_dir(root)
        records = (
            self._encoded(row) for batch in iterator for row in batch.to_pylist()
        )
        staged_paths = []
        for first_record in records:
            # The underscore prefix hides staged files, including those orphaned by a lost executor.
            staged_path = (
                f"{root}/_{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
            )
            staged_paths.append(staged_path)
            with fs.open_output_stream(
                staged_path, compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcFileGroup(staged_paths)

    def commit(self, messages: list[WarcFileGroup | None]) -> None:
        fs, root = _file_system(self._uri)
        fs.create_dir(root)
        for staged_path in _staged_paths(messages):
            fs.move(
                staged_path,
                f"{root}/{posixpath.basename(staged_path).removeprefix('_')}",
            )

    def abort(self, messages: list[WarcFileGroup | None]) -> None:
        fs, _ = _file_system(self._uri)
        for staged_path in _staged_paths(messages):
            fs.delete_file(staged_path)

    def _encoded(self, row: dict[str, Any]) -> bytes:
        block = row.pop("block") or b""
        headers = {
            _header_name(name): _as_text(row[name])
            for name in row
            if row[name] is not None
        }
        record = warc_format.encode_record(headers, block)
        return warc_format.gzip_member(record, self._level) if self._level else record


def _file_system(uri: str) -> tuple[FileSystem, str]:
    # Hadoop formats local URIs with a single slash and no percent-encoding.
    is_local = uri.startswith("file:")
    return FileSystem.from_uri(
        "/" + uri.removeprefix("file:").lstrip("/") if is_local else uri
    )


def _is_archive(path: str, root: str) -> bool:
    parts = posixpath.relpath(path, root).split("/")
    return path.endswith(_SUFFIXES) and not any(
        part.startswith(("_", ".")) for part in parts
    )


def _staged_paths(messages: list[WarcFileGroup | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _header_name(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _as_text(value: Any) -> str:
    if isinstance(value, datetime):
        return _to_utc(value).isoformat().replace("+00:00", "Z")
    return str(value)


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _header_getter(field: StructField) -> Callable[[Mapping[str, str]], Any]:
    """Build a getter for a header column. Missing or malformed values become null."""
    name = _header_name(field.name).lower()
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return operator.methodcaller("get", name)
    if not isinstance(data_type, IntegralType | TimestampType):
        raise ValueError(
            f"the header column {field.name} must be text, an integer or a timestamp"
        )

    def parse_header(headers: Mapping[str, str]) -> int | datetime | None:
        try:
            if isinstance(data_type, IntegralType):
                return int(headers[name])
            return _to_utc(datetime.fromisoformat(headers[name]))
        except (KeyError, ValueError):
            return None

    return parse_header
