"""Stat and compare files on the executors using their catalog paths.

A file is available only if it is a readable regular file with no symlink in its path. Through a symlink, the keeper
(the retained file) could be the same file as the duplicate about to be deleted. A second mount poses the same risk, so
two paths to one physical file are never treated as a duplicate and its keeper.
"""

from __future__ import annotations

import errno
import os
import stat
from collections.abc import Iterator
from contextlib import closing
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.schemas import columns
from cratewise.sources import remote
from cratewise.sources.tasks import (
    READ_CHUNK_BYTES,
    describe_error,
    map_rows,
    open_source,
    read_each,
    ensure_min_partitions,
)


class _FileStat(NamedTuple):
    size: int
    mtime_ns: int
    identity: object


def stat_files(files: DataFrame, mount: str = "") -> DataFrame:
    """Add ``local_path``, ``status`` and ``error`` as in a listing, plus current ``disk_size`` and ``disk_mtime``."""
    mount_cache: dict[str, str] = {}

    def stat_file(path: str, _: str) -> Iterator[tuple]:
        if mount not in mount_cache:
            mount_cache[mount] = _resolve_mount(mount)
        try:
            size, mtime_ns, _ = _stat_regular_file(mount_cache[mount], path)
            yield "file", None, size, mtime_ns // 1_000_000_000
        except OSError as error:
            yield "error", describe_error(error), None, None

    with_paths = ensure_min_partitions(files).withColumn(
        "local_path", F.concat(F.lit(_normalize_mount(mount)), "full_path")
    )
    return read_each(
        with_paths,
        stat_file,
        columns(status="string", error="string", disk_size="long", disk_mtime="long"),
    )


def compare_with_keepers(pairs: DataFrame, mount: str = "") -> DataFrame:
    """Compare ``full_path`` with ``keeper_path``, adding a ``verdict`` and, for identical files, ``verified_bytes``.

    Both files are streamed chunk by chunk, so they may be larger than memory. Reading stops at the first difference.
    """
    copy = pairs.columns.index("full_path")
    keeper = pairs.columns.index("keeper_path")

    def compare_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        base = _resolve_mount(mount)
        return ((*row, *_compare_files(base, row[copy], row[keeper])) for row in rows)

    return map_rows(
        pairs,
        compare_partition,
        StructType([*pairs.schema, *columns(verdict="string", verified_bytes="long")]),
    )


def _compare_files(base: str, copy: str, keeper: str) -> tuple[str, int]:
    copy_stat = _try_stat_file(base, copy)
    keeper_stat = _try_stat_file(base, keeper)
    if copy_stat and keeper_stat and copy_stat.identity == keeper_stat.identity:
        return "same_file", 0
    verified_bytes = 0
    with closing(_read_chunks(base, copy, copy_stat)) as copy_chunks, closing(
        _read_chunks(base, keeper, keeper_stat)
    ) as keeper_chunks:
        for copy_chunk, keeper_chunk in zip_longest(
            copy_chunks, keeper_chunks, fillvalue=b""
        ):
            if copy_chunk is None or keeper_chunk is None:
                return (
                    "copy_unavailable" if copy_chunk is None else "keeper_unavailable"
                ), 0
            if copy_chunk != keeper_chunk:
                return "different", 0
            verified_bytes += len(copy_chunk)
    return "identical", verified_bytes


def _try_stat_file(base: str, path: str) -> _FileStat | None:
    try:
        return _stat_regular_file(base, path)
    except OSError:
        return None


def _read_chunks(
    base: str, path: str, file_stat: _FileStat | None
) -> Iterator[bytes | None]:
    """Yield a file's contents in chunks. Yield ``None`` and stop if the file is unavailable or a read fails."""
    if not file_stat:
        yield None
        return
    try:
        with open_source(base + path) as stream:
            while chunk := stream.read(READ_CHUNK_BYTES):
                yield chunk
    except OSError:
        yield None


def _stat_regular_file(base: str, path: str) -> _FileStat:
    if remote.is_uri(location := base + path):
        if not (remote_info := remote.describe(location)).is_file:
            raise OSError(errno.EINVAL, "Not a readable regular file")
        return _FileStat(
            remote_info.size,
            remote_info.mtime_ns or 0,
            remote.canonicalize_location(location),
        )
    local_path = base + path
    if (
        "\0" in path
        or not path.startswith("/")
        or os.path.realpath(local_path) != local_path
    ):
        raise OSError(errno.EINVAL, "Not a direct path on this machine")
    info = os.lstat(local_path)
    if not stat.S_ISREG(info.st_mode) or not os.access(local_path, os.R_OK):
        raise OSError(errno.EINVAL, "Not a readable regular file")
    return _FileStat(info.st_size, info.st_mtime_ns, (info.st_dev, info.st_ino or path))


def _normalize_mount(mount: str) -> str:
    return str(mount).rstrip("/")


def _resolve_mount(mount: str) -> str:
    """Resolve symlinks in the mount path on the current machine. One call per task is enough."""
    base = _normalize_mount(mount)
    return base if remote.is_uri(base) else os.path.realpath(base or "/").rstrip("/")
