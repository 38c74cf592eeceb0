"""List archive members on the executors. Nothing is extracted to disk, and a corrupt archive doesn't fail the job.

ZIP, TAR and gzipped TAR are read directly. For RAR and 7z, see ``sources.listings``.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.paths import file_name, has_extension
from cratewise.schemas import columns
from cratewise.sources.archive_formats import (
    READABLE_EXTENSIONS,
    Member,
    member_reader,
    iter_page_members,
)
from cratewise.sources.digests import DigestingReader, check_algorithms, digest_stream
from cratewise.sources.tasks import describe_error, open_source, read_each
from cratewise.sources.tree import get_range_bytes, repartition_by_size
from cratewise.sources.zip_directory import ZipDirectory
from cratewise.workspace import materialize

MEMBER_ROW = columns(
    member_no="int",
    listing_status="string",
    listing_error="string",
    member_path="string",
    member_size="long",
    member_mtime="double",
    is_dir="int",
    is_encrypted="int",
    method="string",
    member_hash="string",
)
_NO_MEMBER = (None,) * 7
_NO_LISTING = (None,) * len(MEMBER_ROW)
_HASHED_ROW = StructType(
    [*columns(read_error="string", hash_value="string"), *MEMBER_ROW]
)
_NESTED_ROW = columns(
    inner_path="string", nesting_level="int", member_size="long", opened="int"
)

# A contiguous range of ZIP members: its central directory page, the members ``skipped`` on that page, the first
# member's number in the archive, the member count and the total bytes. All NULL for an archive read by a single task.
_RUN = columns(
    page_start="long",
    page_stop="long",
    skipped="int",
    first_no="int",
    members="int",
    run_bytes="long",
)

# Separates the member paths of successive nesting levels.
NESTING_SEPARATOR = "!/"

# A nested archive up to this size is decompressed into memory. A larger one is read in place, which is slower.
_MAX_BUFFERED_BYTES = 64 << 20

# A file below this size is read in full and listed in memory, which is cheaper than seeking to each header.
_SMALL_FILE_BYTES = 32 << 10

# Members are emitted only after the archive's full listing has been validated. Up to this many are buffered in memory
# until then, and the rest are streamed in a second pass.
_MAX_HELD_MEMBERS = 100_000


def list_archive_members(
    archives: DataFrame, hash_algo: str | None = None
) -> DataFrame:
    """Explode each archive into one row per member, numbered from 1, with ``listing_status`` ``ok``.

    An archive in an unsupported format yields one row with the status ``unsupported``, and one with a corrupt or
    truncated listing yields one with ``damaged``. Nested archives are not expanded. With ``hash_algo``,
    ``member_hash`` is the digest of each file's decompressed bytes, or NULL if they can't be decompressed.
    """
    check_algorithms([hash_algo] if hash_algo else [])
    return read_each(
        archives, partial(_read_member_rows, hash_algo=hash_algo), MEMBER_ROW
    )


def hash_members_in_ranges(archives: DataFrame, hash_algo: str) -> DataFrame:
    """Return the rows of ``list_archive_members`` for a directory walk's archives, splitting large ZIPs across tasks.

    The central directory is streamed once and split into member ranges of about ``get_range_bytes`` uncompressed bytes.
    Each task then reads only its own range and that range's directory page. A TAR has no central directory and must be
    read sequentially, so it stays in one task.
    """
    check_algorithms([hash_algo])
    step = get_range_bytes(archives.sparkSession)
    should_split = F.coalesce(is_zip() & (F.col("size_bytes") > step), F.lit(False))
    if archives.filter(should_split).isEmpty():
        return materialize(
            list_archive_members(repartition_by_size(archives), hash_algo)
        )
    ranges = materialize(
        read_each(
            repartition_by_size(archives.filter(should_split)),
            partial(_split_zip_into_ranges, step=step),
            _RUN,
        )
    )
    ranges = ranges.unionByName(
        archives.filter(~should_split), allowMissingColumns=True
    )
    # Member sizes in the central directory are untrusted, so cap them before they determine the number of tasks.
    repartitioned = repartition_by_size(
        ranges.withColumn("run_bytes", F.least("run_bytes", "size_bytes")), "run_bytes"
    )
    member_rows = read_each(
        repartitioned,
        partial(_read_range_rows, hash_algo),
        MEMBER_ROW,
        *map(F.col, _RUN.names),
    )
    member_rows = materialize(member_rows.drop(*_RUN.names))
    # If any task fails to list an archive, report the failure once and drop all of that archive's members.
    failed = materialize(
        member_rows.filter("member_no = 0").dropDuplicates(archives.columns)
    )
    return lookup_join(
        member_rows, failed.select("local_path"), ["local_path"], "left_anti"
    ).union(failed)


def is_zip() -> Column:
    return has_extension(file_name(F.col("full_path")), ["zip"])


def archive_format() -> Column:
    """Return the archive extension that selects the reader for ``full_path``, or an empty string if unsupported."""
    extensions = "|".join(map(re.escape, READABLE_EXTENSIONS))
    return F.regexp_extract(F.lower("full_path"), rf"[^/]\.({extensions})\z", 1)


def hash_and_list(
    files: DataFrame,
    is_listed: Column,
    hash_algo: str,
    member_hash_algo: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``files`` with ``hash_algo`` and ``hash_value``, and the members of the files matching ``is_listed``.

    Equivalent to ``add_content_hashes`` followed by ``list_archive_members``, but in a single pass over each file.
    This halves the I/O for a gzipped TAR, which has to be read in full just to be listed.
    """
    check_algorithms([hash_algo, member_hash_algo or hash_algo])
    reader = partial(
        _hash_and_list_file, hash_algo=hash_algo, member_hash_algo=member_hash_algo
    )
    result_columns = {
        "status": F.when(F.isnull("read_error"), F.col("status")).otherwise("error"),
        "error": F.coalesce("read_error", "error"),
        "hash_algo": F.when(F.isnotnull("hash_value"), hash_algo),
    }
    rows = materialize(
        read_each(files, reader, _HASHED_ROW, F.col("status"), is_listed)
    )
    rows = rows.withColumns(result_columns).drop("read_error")
    return rows.filter("member_no IS NULL").drop(*MEMBER_ROW.names), rows.filter(
        "member_no IS NOT NULL"
    )


def list_nested_members(archives: DataFrame) -> DataFrame:
    """Explode each archive into one row per file, recursing into nested archives to any depth.

    ``opened`` indicates whether a member was itself listed. A member with the same content as an enclosing archive
    is not opened, which prevents infinite recursion on an archive that contains itself.
    """
    return read_each(archives, _iter_nested_rows, _NESTED_ROW)


def _hash_and_list_file(
    path: str,
    source: str | bytes,
    status: str,
    is_listed: bool,
    hash_algo: str,
    member_hash_algo: str | None,
) -> Iterator[tuple]:
    """Yield one row for the file itself and one for each of its members."""
    error, digest, members = None, None, []
    if status != "error":
        try:
            with open_source(source) as stream:
                opened, finalize_digest = (
                    _wrap_with_hasher(stream, hash_algo)
                    if status == "file"
                    else (stream, lambda: None)
                )
                members = (
                    _read_member_rows(path, source, member_hash_algo, opened)
                    if is_listed
                    else []
                )
                digest = finalize_digest()
        except OSError as exc:
            error, members = describe_error(exc), []
    for member in chain([_NO_LISTING], members):
        yield error, digest, *member


def _wrap_with_hasher(
    stream: BinaryIO, hash_algo: str
) -> tuple[BinaryIO, Callable[[], str]]:
    """Return a stream for listing the file, and a function to call afterwards for the whole file's hex digest."""
    if len(head := stream.read(_SMALL_FILE_BYTES)) < _SMALL_FILE_BYTES:
        return io.BytesIO(head), hashlib.new(hash_algo, head).hexdigest
    stream.seek(0)
    hashing_reader = DigestingReader(stream, hash_algo, head)
    return hashing_reader, hashing_reader.finish


def _read_member_rows(
    path: str,
    source: str | bytes,
    hash_algo: str | None,
    opened: BinaryIO | None = None,
) -> Iterable[tuple]:
    """Return one row per archive member. The first pass reads from ``opened`` if provided."""
    reader = member_reader(path)
    if reader is None:
        return [
            (
                0,
                "unsupported",
                "This archive format needs an external lister",
                *_NO_MEMBER,
            )
        ]

    def iter_overflow_rows() -> Iterator[tuple]:
        # An archive corrupted since the first pass fails the task, and the retry then reports it as damaged.
        with open_source(source) as stream:
            members = islice(
                map(_validate_member, reader(stream)), _MAX_HELD_MEMBERS, None
            )
            yield from _members_to_rows(members, _MAX_HELD_MEMBERS + 1, hash_algo)

    try:
        with open_source(source) if opened is None else nullcontext(opened) as stream:
            members = map(_validate_member, reader(stream))
            buffered = list(
                _members_to_rows(islice(members, _MAX_HELD_MEMBERS), 1, hash_algo)
            )
            overflow_count = sum(1 for _ in members)
    except Exception as error:
        # The format readers and their decompressors can raise almost any exception on corrupt input.
        return [_build_damaged_row(error)]
    return chain(buffered, iter_overflow_rows()) if overflow_count else buffered


def _split_zip_into_ranges(_: str, source: str | bytes, step: int) -> list[tuple]:
    """Split a ZIP into member ranges. If its directory is unreadable, leave it unsplit so its task reports the error."""
    ranges, member_offset = [], 0
    try:
        with open_source(source) as stream:
            directory = ZipDirectory(stream)
            for page in directory.pages():
                sizes, start, range_bytes = (
                    [
                        _validate_member(member).size
                        for member in iter_page_members(directory, page)
                    ],
                    0,
                    0,
                )
                for stop, size in enumerate(sizes, 1):
                    if (range_bytes := range_bytes + size) >= step or stop == len(
                        sizes
                    ):
                        ranges.append(
                            (
                                page.start,
                                page.stop,
                                start,
                                member_offset + start + 1,
                                stop - start,
                                min(range_bytes, 2**62),
                            )
                        )
                        start, range_bytes = stop, 0
                member_offset += len(sizes)
    except Exception:
        return [(None,) * len(_RUN)]
    return ranges


def _read_range_rows(
    hash_algo: str, path: str, source: str | bytes, *run: int | None
) -> Iterable[tuple]:
    page_start, page_stop, skipped, first_no, count, _ = run
    if count is None:
        return _read_member_rows(path, source, hash_algo)
    try:
        with open_source(source) as stream:
            members = iter_page_members(
                ZipDirectory(stream), range(page_start, page_stop)
            )
            return list(
                _members_to_rows(
                    map(_validate_member, islice(members, skipped, skipped + count)),
                    first_no,
                    hash_algo,
                )
            )
    except Exception as error:
        return [_build_damaged_row(error)]


def _members_to_rows(
    members: Iterable[Member], first_no: int, hash_algo: str | None
) -> Iterator[tuple]:
    for member_no, member in enumerate(members, first_no):
        yield member_no, "ok", None, *member[:-1], _hash_member(member, hash_algo)


def _build_damaged_row(error: Exception) -> tuple:
    return 0, "damaged", describe_error(error), *_NO_MEMBER


def _validate_member(member: Member) -> Member:
    if not 0 <= member.size < 1 << 63:
        raise ValueError(f"impossible member size {member.size}")
    return member


def _hash_member(member: Member, hash_algo: str | None) -> str | None:
    if not hash_algo or member.is_dir or member.is_encrypted:
        return None
    try:
        with member.open() as stream:
            return digest_stream(stream, [hash_algo])[0]
    except Exception:
        return None


class _NestingLevel(NamedTuple):
    """An archive on the traversal stack, with its path prefix and the files still to be visited."""

    stream: BinaryIO
    size: int
    prefix: str
    remaining: Iterator[Member]


def _iter_nested_rows(path: str, source: str | bytes) -> Iterator[tuple]:
    try:
        root_stream = open_source(source)
    except OSError:
        return
    with root_stream:
        size = root_stream.seek(0, io.SEEK_END)
        root_stream.seek(0)
        stack = [
            _NestingLevel(
                root_stream,
                size,
                "",
                _list_archive_files(path, root_stream) or iter([]),
            )
        ]
        while stack:
            if (member := next(stack[-1].remaining, None)) is None:
                stack.pop()
                continue
            inner_path, inner_stream = stack[
                -1
            ].prefix + member.path, _open_nested_archive(member, stack)
            files = (
                None
                if inner_stream is None
                else _list_archive_files(member.path, inner_stream)
            )
            yield inner_path, len(stack), member.size, int(files is not None)
            if files is not None:
                stack.append(
                    _NestingLevel(
                        inner_stream, member.size, inner_path + NESTING_SEPARATOR, files
                    )
                )


def _list_archive_files(path: str, stream: BinaryIO) -> Iterator[Member] | None:
    """Return an archive's files, or None if it can't be fully listed. Re-read it if there are too many to buffer."""
    if (reader := member_reader(path)) is None:
        return None

    def iter_files() -> Iterator[Member]:
        stream.seek(0)
        yield from (
            _validate_member(member) for member in reader(stream) if not member.is_dir
        )

    try:
        members = iter_files()
        buffered = list(islice(members, _MAX_HELD_MEMBERS))
        overflow_count = sum(1 for _ in members)
    except Exception:
        return None
    return iter_files() if overflow_count else iter(buffered)


def _open_nested_archive(
    member: Member, ancestors: list[_NestingLevel]
) -> BinaryIO | None:
    """Return a seekable stream if the member should be opened as a nested archive, otherwise None."""
    if member.is_encrypted or member_reader(member.path) is None:
        return None
    try:
        inner_stream = member.open()
        if member.size <= _MAX_BUFFERED_BYTES:
            inner_stream = io.BytesIO(inner_stream.read())
        same_size_streams = (
            ancestor.stream for ancestor in ancestors if ancestor.size == member.size
        )
        return (
            None
            if any(
                _hash_full_stream(stream) == _hash_full_stream(inner_stream)
                for stream in same_size_streams
            )
            else inner_stream
        )
    except Exception:
        return None


def _hash_full_stream(stream: BinaryIO) -> list[str]:
    """Hash the entire stream, then restore its position because a decompressor may still be reading from it."""
    position = stream.tell()
    stream.seek(0)
    digest = digest_stream(stream, ["sha256"])
    stream.seek(position)
    return digest
