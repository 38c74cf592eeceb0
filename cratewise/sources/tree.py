"""Distributed listing of directory trees.

Spark's ``binaryFile`` source silently skips empty files and anything whose name starts with a dot or an
underscore, so it can't produce a complete inventory. This module lists every file. Each task traverses its assigned
paths for a bounded number of steps and returns the unvisited ones, which the next pass redistributes across all
tasks. This spreads a huge root or directory over the cluster, and depth alone requires no extra pass.
"""

from __future__ import annotations

import errno
import os
import re
import stat
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.functions.catalog import is_file, total
from cratewise.functions.times import epoch_seconds
from cratewise.schemas import columns
from cratewise.sources import remote
from cratewise.sources.tasks import describe_error, map_rows, escape_invalid_utf8
from cratewise.workspace import materialize, create_small_df

# Absolute directory paths or URIs, or a DataFrame with them in a root_path column.
Roots = Sequence[str] | DataFrame

RANGE_BYTES_SETTING = "spark.cratewise.fileRangeBytes"
DEFAULT_RANGE_BYTES = 1 << 30

_WALK_ROW = columns(
    root_path="string",
    full_path="string",
    status="string",
    size_bytes="long",
    mtime_seconds="long",
    error="string",
    mtime_micros="long",
    file_id="string",
    link_count="long",
)
_FILE_SCHEME = r"\Afile:(?://(?:localhost)?)?(?=/)"
_PENDING = "pending"
_INVALID_NAME = "The name isn't valid UTF-8"
_IRREGULAR = "Not a regular file"

# Early passes are short so that the work fans out quickly; the step budget doubles with each pass.
FIRST_PASS_STEPS = 10_000
_MAX_PASS_STEPS = 500_000
# A task that has exhausted its budget still finishes a small directory, which is cheaper than redistributing its files.
_SMALL_FOLDER_STEPS = 256

_BYTES_PER_READ_TASK = 4 << 30
_FILES_PER_READ_TASK = 100_000

# Below this size, seek time exceeds read time, so small files are assigned to tasks in runs of adjacent paths.
_LARGE_FILE_BYTES = 256 << 10
_MAX_RUN_FILES = 1_024
_MIN_RUNS_PER_TASK = 32


def build_roots_table(spark: SparkSession, roots: Roots, mount: str = "") -> DataFrame:
    """Return the distinct roots as a DataFrame. ``file:`` URIs are converted to paths; other URIs are unchanged.

    Paths passed as strings are resolved first. Otherwise a root that is a symlink to another would make every file
    look like a duplicate of itself.
    """
    if not isinstance(roots, DataFrame):
        root_paths = [roots] if isinstance(roots, (str, os.PathLike)) else roots
        resolved = [_resolve_root(str(root), str(mount)) for root in root_paths]
        roots = create_small_df(spark, zip(resolved), columns(root_path="string"))
    root = F.col("root_path")
    path = F.regexp_replace(root, _FILE_SCHEME, "")
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return roots.select(
        F.when(path != root, decoded).otherwise(root).alias("root_path")
    ).distinct()


def _resolve_root(root: str, mount: str) -> str:
    if scheme := re.match(_FILE_SCHEME, root):
        root = unquote(root[scheme.end() :])
    if remote.is_uri(mount + root):
        return root
    base = os.path.realpath(mount or "/").rstrip("/")
    real_path = os.path.realpath(base + os.path.abspath(root))
    return (
        real_path.removeprefix(base)
        if real_path.startswith(f"{base}/")
        else os.path.abspath(root)
    )


def scan_tree(
    spark: SparkSession, roots: Roots, mount: str = "", steps: int = FIRST_PASS_STEPS
) -> DataFrame:
    """Return one row per file under the roots, with ``size_bytes`` and ``mtime_seconds``. No file is opened.

    ``status`` is ``file``, ``link`` for a symlink to a file, or ``error`` for an unreadable path, with the cause in
    the ``error`` column. Directory symlinks aren't followed. The roots must be accessible from every executor, under
    the directory ``mount`` if one is given. Reported paths exclude ``mount``, and ``local_path`` includes it. A root or
    the mount may also be a URI such as ``s3://bucket/music``; see ``sources.remote``.

    Paths with the same ``file_id`` refer to one physical file, which has ``link_count`` hard links. Both columns are
    NULL for remote URIs.
    """
    mount = str(mount).rstrip("/")
    pending_df = build_roots_table(spark, roots, mount).withColumn(
        "full_path", F.col("root_path")
    )
    pass_dfs = []
    while not pass_dfs or not pending_df.isEmpty():
        partitioned_df = pending_df.repartition(
            spark.sparkContext.defaultParallelism, "full_path"
        )
        scanned_df = materialize(
            map_rows(
                partitioned_df, partial(_walk, mount=mount, steps=steps), _WALK_ROW
            )
        )
        pass_dfs.append(scanned_df.filter(F.col("status") != _PENDING))
        pending_df = scanned_df.filter(F.col("status") == _PENDING).select(
            "root_path", "full_path"
        )
        steps = min(2 * steps, _MAX_PASS_STEPS)
    return reduce(DataFrame.union, pass_dfs).withColumn(
        "local_path", F.concat(F.lit(mount), "full_path")
    )


def files_from_table(disk_files_df: DataFrame) -> DataFrame:
    """Build a listing like ``scan_tree`` from a tree stored in a table, with ``content`` instead of ``local_path``."""
    is_readable = F.col("content").isNotNull()
    status = (
        F.when(~is_readable, "error")
        .when(F.col("link_target").isNotNull(), "link")
        .otherwise("file")
    )
    return disk_files_df.filter(is_file()).select(
        "root_path",
        "full_path",
        status.alias("status"),
        F.length("content").cast("long").alias("size_bytes"),
        F.when(is_readable, epoch_seconds(F.col("modified_at"))).alias("mtime_seconds"),
        F.when(~is_readable, "The file has no content").alias("error"),
        "content",
    )


def repartition_by_size(
    files_df: DataFrame, size_column: str = "size_bytes"
) -> DataFrame:
    """Repartition a file listing for reading, based on the number of files and their total size.

    A listing is tiny compared to the data it references, so Spark's own sizing would create far too few tasks.
    Large files are assigned round-robin by descending size to limit skew. Small files follow in runs of adjacent
    paths, so that a tree too large for the cache isn't fetched again for each file. Input with a ``content`` column
    is already partitioned by size and is returned unchanged. Tasks take about equally long, so their count is rounded
    up to a multiple of the parallelism to avoid idle cores in the last wave.
    """
    if "content" in files_df.columns:
        return files_df
    num_files, total_bytes = files_df.agg(F.count("*"), total(size_column)).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism,
        num_files // _FILES_PER_READ_TASK,
        total_bytes // _BYTES_PER_READ_TASK,
    )
    num_tasks += -num_tasks % parallelism
    is_large = F.col(size_column) >= _LARGE_FILE_BYTES
    files_per_run = min(
        max(num_files // (num_tasks * _MIN_RUNS_PER_TASK), 1), _MAX_RUN_FILES
    )
    run_id = F.call_function(
        "div",
        F.monotonically_increasing_id(),
        F.when(is_large, 1).otherwise(files_per_run),
    )
    partition_id = F.pmod(
        run_id + F.hash(F.spark_partition_id()), F.lit(num_tasks)
    ).cast("int")
    sort_cols = sorted(files_df.columns, key=lambda name: name != "full_path")
    sorted_df = files_df.sortWithinPartitions(
        F.when(is_large, F.col(size_column)).desc(), *sort_cols
    )
    return (
        sorted_df.withColumn("_task", partition_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def get_range_bytes(spark: SparkSession) -> int:
    """Return the size of the byte range that a task reads from a large, splittable file."""
    return int(spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))


def split_into_byte_ranges(files_df: DataFrame) -> DataFrame:
    """Split files into one row per byte range and distribute the rows with ``repartition_by_size``.

    Adds ``range_start`` and ``range_end``. ``range_end`` is NULL for the last range of a file.
    """
    step = get_range_bytes(files_df.sparkSession)
    last_start = F.expr(f"greatest(size_bytes - 1, 0) DIV {step} * {step}")
    start = F.col("range_start")
    ranges_df = files_df.withColumn(
        "range_start",
        F.explode(F.sequence(F.lit(0).cast("long"), last_start, F.lit(step))),
    )
    ranges_df = ranges_df.withColumn(
        "range_end", F.when(start < last_start, start + step)
    )
    sized_df = ranges_df.withColumn(
        "_bytes", F.coalesce("range_end", "size_bytes") - start
    )
    return repartition_by_size(sized_df, "_bytes").drop("_bytes")


def _walk(assigned: Iterator[tuple], mount: str, steps: int) -> Iterator[tuple]:
    """Traverse the assigned paths breadth-first, sharing a budget of ``steps`` descendants with a minimum per path."""
    visit_mounted = partial(_visit_mounted, volumes={})
    min_steps = min(steps, _SMALL_FOLDER_STEPS)
    for root, start_path in assigned:
        steps = max(steps, min_steps)
        visit = _visit_remote if remote.is_uri(mount + root) else visit_mounted
        queue = deque([start_path])
        while queue:
            path = queue.popleft()
            try:
                for row in visit(mount, path, path == root):
                    steps -= row[0] != path
                    if row[1] == _PENDING and steps >= 0:
                        queue.append(row[0])
                    else:
                        yield root, *row
            except OSError as error:
                yield root, *_make_status_row(path, "error", describe_error(error))


def _visit_mounted(
    mount: str, path: str, is_root: bool, volumes: dict[int, str]
) -> Iterator[tuple]:
    status, info = _stat_path(mount + path, is_root)
    if status in ("file", "link"):
        if info.st_dev not in volumes:
            volumes[info.st_dev] = _get_volume_id(mount + path)
        file_id = f"{volumes[info.st_dev]}:{info.st_ino}" if info.st_ino else None
        yield _make_file_row(
            path, status, info.st_size, info.st_mtime_ns, file_id, info.st_nlink
        )
    elif status == "folder":
        for child in _list_children(mount, path):
            is_valid = child == escape_invalid_utf8(child)
            yield (
                _make_status_row(child, _PENDING)
                if is_valid
                else _make_status_row(
                    escape_invalid_utf8(child), "error", _INVALID_NAME
                )
            )


def _visit_remote(mount: str, path: str, is_root: bool) -> Iterator[tuple]:
    def make_row(entry_path: str, info: FileInfo) -> tuple:
        if info.is_file:
            return _make_file_row(
                entry_path, "file", info.size, info.mtime_ns or 0, None, None
            )
        return (
            _make_status_row(entry_path, _PENDING)
            if remote.is_folder(info)
            else _make_status_row(entry_path, "error", _IRREGULAR)
        )

    if is_root and not remote.is_folder(root_info := remote.describe(mount + path)):
        return iter([make_row(path, root_info)])
    return (
        make_row(os.path.join(path, info.base_name), info)
        for info in remote.children(mount + path)
    )


def _make_file_row(
    path: str,
    status: str,
    size: int,
    mtime_ns: int,
    file_id: str | None,
    link_count: int | None,
) -> tuple:
    return (
        path,
        status,
        size,
        mtime_ns // 1_000_000_000,
        None,
        mtime_ns // 1_000,
        file_id,
        link_count,
    )


def _make_status_row(path: str, status: str, error: str | None = None) -> tuple:
    return path, status, None, None, error, None, None, None


def _get_volume_id(local_path: str) -> str:
    """Return the file system ID, falling back to the mount point. Device numbers would differ between executors."""
    if fsid := os.statvfs(local_path).f_fsid:
        return f"{fsid:x}"
    folder = os.path.realpath(local_path)
    while not os.path.ismount(folder):
        folder = os.path.dirname(folder)
    return folder


def _list_children(mount: str, folder: str) -> Iterator[str]:
    with os.scandir(mount + folder) as entries:
        for entry in entries:
            yield os.path.join(folder, entry.name)


def _stat_path(local_path: str, is_root: bool) -> tuple[str, os.stat_result]:
    info = os.lstat(local_path)
    is_link = stat.S_ISLNK(info.st_mode)
    if is_link:
        info = os.stat(local_path)
    if stat.S_ISDIR(info.st_mode):
        return "folder link" if is_link and not is_root else "folder", info
    if not stat.S_ISREG(info.st_mode):
        # Reading a pipe or a device could hang indefinitely.
        raise OSError(errno.EINVAL, _IRREGULAR)
    if not os.access(local_path, os.R_OK):
        raise PermissionError(errno.EACCES, os.strerror(errno.EACCES))
    return "link" if is_link else "file", info
