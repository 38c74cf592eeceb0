"""Read and write web archive files: sequences of records, each usually compressed as a separate gzip member."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.schemas import columns
from cratewise.sources.hadoop import HadoopPath, escape_glob_path
from cratewise.sources.tasks import (
    READ_CHUNK_BYTES,
    describe_error,
    open_source,
    read_each,
)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 31
_MAX_LINE_BYTES = 16 << 20
_UNREADABLE = (OSError, EOFError, zlib.error)

# A corrupt length may span the rest of a huge file, so validate the end of any larger block before reading it.
_MAX_UNPROBED_BYTES = 32 << 20


class RecordStream:
    """Reader for lines and blocks of a declared length that tracks its ``offset`` in the decompressed stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._returned = io.BytesIO()
        self.offset = 0

    def line(self) -> bytes:
        """Read the next line, including its newline. Corrupt data without newlines is returned in chunks."""
        line = self._returned.readline()
        if not line.endswith(b"\n"):
            line += self._stream.readline(_MAX_LINE_BYTES)
        self.offset += len(line)
        return line

    def block(self, length: int, ends_line: bool = True) -> bytes:
        """Read ``length`` bytes. Raise ``ValueError`` without advancing on a short read or a missing line ending."""
        error_message = f"The record doesn't have its declared length of {length} bytes"
        if length > _MAX_UNPROBED_BYTES and not self._has_end(length, ends_line):
            raise ValueError(error_message)
        chunks = [self._returned.read(length)]
        remaining = length - len(chunks[0])
        while remaining and (
            chunk := self._stream.read(min(remaining, READ_CHUNK_BYTES))
        ):
            chunks.append(chunk)
            remaining -= len(chunk)
        rest_of_line = self.line() if ends_line else b""
        if remaining or rest_of_line.strip():
            self._returned = io.BytesIO(
                b"".join([*chunks, rest_of_line, self._returned.read()])
            )
            self.offset -= len(rest_of_line)
            raise ValueError(error_message)
        self.offset += length
        return b"".join(chunks)

    def _has_end(self, length: int, ends_line: bool) -> bool:
        position = self._stream.tell()
        try:
            self._stream.seek(self.offset + length - 1)
            return bool(self._stream.read(1)) and not (
                ends_line and self._stream.readline(_MAX_LINE_BYTES).strip()
            )
        except _UNREADABLE:
            # After a failed read, only a rewind resets the decompressor to a known state.
            self._stream.seek(0)
            return False
        finally:
            self._stream.seek(position)


# Takes the stream, a record's first line and the previous record. Raises ``ValueError`` if the record is malformed.
RecordParser = Callable[[RecordStream, bytes, dict], dict]


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``full_path`` and ``content`` of all files under ``path``, on any file system that Spark supports.

    Each task holds one raw file in memory, which is fine for typical 100 MB archives. To stream files of any size
    instead, pass the readers a listing from ``sources.tree.scan_tree``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob_path(str(path)))
    )
    return files.select(F.col("path").alias("full_path"), "content")


def read_records(
    files: DataFrame, parse: RecordParser, fields: StructType
) -> DataFrame:
    """Return one row of ``full_path``, ``offset``, ``error`` and ``fields`` per record that ``parse`` finds in a file.

    Gzip is detected by its magic bytes. Each corrupt region produces one row with an ``error`` and NULL fields, as
    does an unrecoverable read error.
    """
    schema = StructType([*columns(offset="long", error="string"), *fields])
    column_names = schema.names

    def read(_: str, source: str | bytes | None) -> Iterator[tuple]:
        stream = RecordStream(io.BytesIO())
        try:
            with open_source(source or b"") as raw_file:
                is_gzipped = raw_file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
                raw_file.seek(0)
                stream = RecordStream(
                    gzip.GzipFile(fileobj=raw_file) if is_gzipped else raw_file
                )
                for record in _iter_records(stream, parse):
                    yield tuple(map(record.get, column_names))
        except _UNREADABLE as error:
            yield stream.offset, describe_error(error), *(None for _ in fields)

    return read_each(
        files.select(
            "full_path", "content" if "content" in files.columns else "local_path"
        ),
        read,
        schema,
    )


def _iter_records(stream: RecordStream, parse: RecordParser) -> Iterator[dict]:
    record, is_resyncing = {}, False
    while line := stream.line():
        offset = stream.offset - len(line)
        try:
            if not line.isspace():
                record, is_resyncing = parse(stream, line, record), False
                yield {**record, "offset": offset}
        except ValueError as error:
            if not is_resyncing:
                yield {"offset": offset, "error": str(error)}
            is_resyncing = True


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line, headers and trailing blank line) and its payload.

    A block without a status line, as sent by HTTP/0.9 servers, is treated entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    lines = io.BytesIO(block)
    while lines.readline().strip(b"\r\n"):
        pass
    return block[: lines.tell()], block[lines.tell() :]


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record for ``write_gzip_members``, omitting the final zero byte of the gzip trailer's length field.

    For records of 16 MiB or more that byte is nonzero, so an empty member is appended first.
    """
    member = zlib.compress(record, level, _GZIP_FORMAT)
    return (member + zlib.compress(b"", level, _GZIP_FORMAT) if member[-1] else member)[
        :-1
    ]


def write_gzip_members(members: DataFrame, path: str, suffix: str) -> None:
    """Write the ``member`` values from ``gzip_member`` to the new directory ``path``, one file per partition.

    Spark's text writer passes bytes through unchanged and uses the normal commit protocol, so a lost executor leaves
    no partial files. It requires a separator after each row, which supplies the zero byte omitted from each member.
    """
    members.select(F.col("member").cast("string")).write.options(
        lineSep="\0", compression="none"
    ).text(str(path))
    for part_file in HadoopPath(members.sparkSession, str(path)).children():
        if part_file.endswith(".txt"):
            HadoopPath(members.sparkSession, part_file).rename(
                part_file.removesuffix(".txt") + suffix
            )
