"""Reading and writing web archives in the WARC format (ISO 28500), plain or gzip per record."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscope.llm.batches import Batches, split_text_batches
from shelfscope.plans.compose import union_all
from shelfscope.plans.scratch import materialize
from shelfscope.sources.files import Folder

FILE_BYTES = 64 * 2**20
# Spark loads files up to this size fully into memory. Larger files are streamed through a buffer.
WHOLE_FILE_BYTES = 2 * FILE_BYTES
WINDOW_BYTES = 8 * 2**20

_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_HEADER_BYTES = 2**16
_RECORD_START = re.compile(_GZIP_MAGIC + rb"|WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "intact": pa.bool_(),
        "type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


class Record(NamedTuple):
    """A WARC record, or a corrupt byte range that extends to the next record.

    It occupies ``length`` stored bytes starting at ``offset``. ``fields`` holds the header fields
    that could be parsed, keyed by lowercase name.
    """

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes | None


class StreamedFile:
    """An open file that can be sliced like ``bytes`` while buffering only one window in memory."""

    def __init__(self, stream: pa.NativeFile, window_bytes: int = WINDOW_BYTES):
        self._stream = stream
        self._size = stream.size()
        self._window_bytes = window_bytes
        self._start, self._window = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, end, _ = byte_range.indices(self._size)
        if start < self._start or end > self._start + len(self._window):
            length = min(max(end - start, self._window_bytes), self._size - start)
            self._start, self._window = start, self._stream.read_at(length, start)
        return self._window[start - self._start : end - self._start]


Content = bytes | StreamedFile


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime,
    target_file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows to ``.warc.gz`` files in a new folder without a shuffle.

    Returns ``(file, records, bytes)``. Every row becomes one resource record, with no truncation
    or deduplication. Null HTML is written as an empty payload, a null URL is omitted, and
    whitespace and control characters in a URL are percent-encoded. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.entries():
        raise FileExistsError(folder)
    target.create()
    uri = target.uri()
    date = f"{crawled_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in split_text_batches(batches, "html")
            for row in batch.to_pylist()
        )
        members = (_build_gzip_member(date, **row) for row in rows)
        for file_index, file_members in enumerate(
            _batch_by_size(members, target_file_bytes)
        ):
            name = f"{TaskContext.get().partitionId():06d}-{file_index:05d}.warc.gz"
            write_file_atomically(uri, name, file_members)
            size = sum(map(len, file_members))
            yield pa.record_batch(
                {"file": [name], "records": [len(file_members)], "bytes": [size]}
            )

    rows = pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS html")
    return materialize(
        rows.mapInArrow(write_partition, "file string, records long, bytes long"),
        "archives",
    )


def write_file_atomically(folder_uri: str, name: str, pieces: Iterable[bytes]) -> None:
    """Write a file atomically from a task. A retried task overwrites it."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for piece in pieces:
            stream.write(piece)
    filesystem.move(temp_path, f"{folder}/{name}")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive, named by its relative path, to open with :func:`iter_files`.

    Files larger than ``WHOLE_FILE_BYTES`` have null ``content``; tasks stream them through PyArrow.
    """
    root = Folder(spark, folder)
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    ).select(
        lit(root.uri()).alias("folder"),
        expr(f"substring(path, {len(root.path()) + 2}) AS file"),
        "length",
        "content",
    )
    is_large = col("length") > WHOLE_FILE_BYTES
    large_files = files.where(is_large).drop("content")
    return (
        union_all([files.where(~is_large), large_files])
        if large_files.count()
        else files
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per record. Corrupt byte ranges have ``intact`` false and a null payload."""

    def read_partition(batches: Batches) -> Batches:
        rows = (
            record_metadata(name, record)
            | {"type": record.fields.get("warc-type"), "payload": record.payload}
            for name, content in iter_files(batches)
            for record in records(content)
        )
        while batch_rows := list(islice(rows, 500)):
            yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)

    return archive_files(spark, folder).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def iter_files(batches: Batches) -> Iterator[tuple[str, Content]]:
    """Yield ``(name, content)`` for each row of :func:`archive_files`.

    Streamed content is only readable until the iterator advances.
    """
    for batch in batches:
        for row, name in enumerate(batch["file"].to_pylist()):
            if batch["content"][row].is_valid:
                yield name, batch["content"][row].as_py()
            else:
                filesystem, folder = FileSystem.from_uri(batch["folder"][row].as_py())
                with filesystem.open_input_file(f"{folder}/{name}") as stream:
                    yield name, StreamedFile(stream)


def record_metadata(file: str, record: Record) -> dict:
    return {
        "file": file,
        "offset": record.offset,
        "length": record.length,
        "intact": record.payload is not None,
        "record_id": record.fields.get("warc-record-id"),
        "url": record.fields.get("warc-target-uri"),
    }


def records(content: Content) -> Iterator[Record]:
    """Yield records covering every byte of a file, resynchronising after corrupt data."""
    offset = 0
    while offset < len(content):
        fields, payload, end = _read_record(content, offset)
        end = end or _find_next_record(content, offset + 1)
        yield Record(offset, end - offset, fields, payload)
        offset = end


def _read_record(
    content: Content, offset: int
) -> tuple[dict[str, str], bytes | None, int | None]:
    """Return the header fields, payload (None if corrupt) and end offset (None if unreliable)."""
    if content[offset : offset + len(_GZIP_MAGIC)] == _GZIP_MAGIC:
        decompressed, end = _inflate(content, offset)
        fields, payload, _ = _read_plain(decompressed, 0)
        return fields, payload if end else None, end
    fields, payload, end = _read_plain(content, offset)
    digest = fields.get("warc-block-digest", "")
    if (
        end
        and re.fullmatch("sha256:[0-9a-f]{64}", digest)
        and digest != _block_digest(payload)
    ):
        return fields, None, end
    return fields, payload, end


def _read_plain(
    content: Content, offset: int
) -> tuple[dict[str, str], bytes | None, int | None]:
    head = content[offset : offset + _HEADER_BYTES]
    header_length = head.find(_BLANK_LINE)
    if header_length < 0 or not head.startswith(b"WARC/"):
        return {}, None, None
    raw_fields = _FIELD.findall(head, 0, header_length)
    fields = {
        name.decode().lower(): value.decode(errors="replace")
        for name, value in raw_fields
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return fields, None, None
    start = offset + header_length + len(_BLANK_LINE)
    end = start + int(fields["content-length"])
    if content[end : end + len(_BLANK_LINE)] != _BLANK_LINE:
        return fields, None, None
    return fields, content[start:end], end + len(_BLANK_LINE)


def _inflate(content: Content, offset: int) -> tuple[bytes, int | None]:
    """Return the recoverable data of a gzip member, and its end offset if the checksum is valid."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    chunks = []
    read_size = 512
    while not decompressor.eof and offset < len(content):
        try:
            chunks.append(decompressor.decompress(content[offset : offset + read_size]))
        except zlib.error:
            break
        offset = min(offset + read_size, len(content))
        read_size = min(8 * read_size, 2**20)
    return b"".join(chunks), (
        offset - len(decompressor.unused_data) if decompressor.eof else None
    )


def _find_next_record(content: Content, offset: int) -> int:
    """Return the offset of the next parseable header, or the file length if there is none.

    Search windows overlap so that a marker spanning a window boundary is not missed.
    """
    for start in range(offset, len(content), _HEADER_BYTES):
        for match in _RECORD_START.finditer(
            content[start : start + _HEADER_BYTES + 16]
        ):
            if _read_record(content, start + match.start())[0]:
                return start + match.start()
    return len(content)


def _build_gzip_member(
    date: str, page_id: int | None, url: str | None, html: bytes
) -> bytes:
    digest = _block_digest(html)
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": digest,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(1, wbits=_GZIP_WINDOW)
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + html + _BLANK_LINE
    return compressor.compress(record) + compressor.flush()


def _block_digest(payload: bytes) -> str:
    return f"sha256:{hashlib.sha256(payload).hexdigest()}"


def _batch_by_size(
    members: Iterable[bytes], target_bytes: int
) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for member in members:
        batch.append(member)
        size += len(member)
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
