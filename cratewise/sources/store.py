"""A directory of Parquet and CSV tables with atomic multi-table commits.

Jobs write new files alongside the existing ones and then publish one small JSON commit that lists the files of every
table. A job that fails before committing has no effect, and readers never see a partial write::

    <store>/_commits/0000000007.json
    <store>/<table>/<version>-<random>/part-*

Files are never overwritten or deleted, so every earlier version stays readable. A store supports one writer at a time;
a stale writer fails instead of overwriting a concurrent commit.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.algorithms.reconciliation import split_by_keys
from cratewise.algorithms.skew import lookup_join
from cratewise.schemas import conform_to_schema
from cratewise.sources.csv_files import read_index_csv, write_index_csv
from cratewise.sources.hadoop import HadoopPath, escape_glob_path
from cratewise.workspace import run_concurrently, create_small_df

log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """The table doesn't exist because the job that writes it hasn't run yet."""


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store after this one had read it."""


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata recorded in a commit. ``version`` is the commit that last changed the table.

    If ``keys`` is set, rows in each of the ``paths`` supersede rows with the same keys in earlier paths.
    ``overlays`` counts the merge-on-read writes since the last full rewrite.
    """

    format: str
    schema_json: dict
    paths: list[str]
    version: int
    keys: list[str] | None = None
    overlays: int = 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)


class Store:
    """The tables under ``path`` as of one commit, by default the latest.

    ``marks`` are small JSON values committed with the tables, such as a stream's last applied batch ID.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = HadoopPath(spark, str(path)).qualified()
        self.version = 0
        self.tables: dict[str, TableMetadata] = {}
        self.marks: dict[str, Any] = {}
        self._load(self._latest_version() if version is None else version)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def refresh(self) -> None:
        """Load the latest commit."""
        self._load(self._latest_version())

    def describe(self, table: str) -> TableMetadata:
        if table not in self:
            raise MissingTableError(
                f"{self.path} has no table {table!r}; it holds {sorted(self.tables)}"
            )
        return self.tables[table]

    def read(self, table: str) -> DataFrame:
        metadata = self.describe(table)
        if metadata.format == "csv":
            return read_index_csv(self.spark, self.location(table), metadata.schema)
        return _read_latest(self.spark, metadata.paths, metadata.schema, metadata.keys)

    def register_views(self) -> None:
        """Register every table in this version as a temporary view with the same name."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table)

    def location(self, table: str) -> str:
        """Return the current data directory of an exported or replaced table."""
        (folder,) = self.describe(table).paths
        return folder

    def is_current(self, table: str, source: str) -> bool:
        """Return whether ``table`` exists and ``source`` hasn't changed since it was written."""
        return (
            table in self
            and self.tables[table].version >= self.describe(source).version
        )

    def obsolete_folders(self) -> list[str]:
        """List the data directories this version doesn't reference, left by earlier versions or aborted jobs.

        The caller decides how much history to retain. Only delete these directories while no job is running.
        """
        referenced = {
            path for metadata in self.tables.values() for path in metadata.paths
        }
        referenced |= {path.rpartition("/")[0] for path in referenced}
        folders = (
            HadoopPath(self.spark, f"{self.path}/{table}").children()
            for table in self.tables
        )
        return sorted(
            folder
            for folder in chain.from_iterable(folders)
            if folder not in referenced
        )

    def new_folder(self, table: str) -> str:
        """Return a unique directory path for files that the next commit will publish."""
        return f"{self.path}/{table}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def stage(self, table: str, df: DataFrame) -> Attach:
        """Write a table's new data without committing it, so other changes in the same commit can read it."""
        folder = self.new_folder(table)
        df.write.parquet(folder)
        return Attach(table, [folder], df.schema)

    def commit(self, *changes: Change, marks: Mapping[str, Any] | None = None) -> None:
        """Write the files of all ``changes``, at most one per table, and publish them atomically as one version."""
        names = [change.table for change in changes]
        if len(set(names)) < len(names):
            raise ValueError(f"A commit can change each table only once: {names}")
        writes = [change for change in changes if not isinstance(change, Snapshot)]
        new_metadata = run_concurrently(
            self.spark, [partial(change.write, self) for change in writes]
        )
        tables = self.tables | {
            change.table: metadata for change, metadata in zip(writes, new_metadata)
        }
        for snapshot in (
            change
            for change in changes
            if isinstance(change, Snapshot) and change.source in tables
        ):
            tables[snapshot.table] = replace(
                tables[snapshot.source], version=self.version + 1
            )
        marks = {**self.marks, **(marks or {})}
        manifest = {
            "tables": {name: asdict(metadata) for name, metadata in tables.items()},
            "marks": marks,
        }
        try:
            self._commit_file(self.version + 1).publish_text(json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.path} has changed since version {self.version}"
            ) from error
        self.version, self.tables, self.marks = self.version + 1, tables, marks
        for change in changes:
            if isinstance(change, Export):
                log.info("Wrote %s to %s", change.table, self.location(change.table))

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commits/{version:010d}.json")

    def _latest_version(self) -> int:
        """Binary search for the latest version without listing the commit log. Relies on consecutive versions."""
        step = 1
        while self._commit_file(self.version + step).exists():
            step *= 2
        candidates = range(self.version + 1, self.version + step)
        return self.version + bisect_left(
            candidates,
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def _load(self, version: int) -> None:
        if version != self.version:
            manifest = json.loads(self._commit_file(version).read_text())
            self.tables = {
                name: TableMetadata(**metadata)
                for name, metadata in manifest["tables"].items()
            }
            self.version, self.marks = version, manifest["marks"]


@dataclass(frozen=True)
class Replace:
    """Replace the contents of a Parquet table with ``rows``."""

    table: str
    rows: DataFrame

    def write(self, store: Store) -> TableMetadata:
        return store.stage(self.table, self.rows).write(store)


@dataclass(frozen=True)
class Export:
    """Replace the contents of a CSV table with ``rows``, partitioned by ``partition_by``.

    ``without_rows`` lists the directories of empty partitions, which each get a header-only file.
    """

    table: str
    rows: DataFrame
    partition_by: Sequence[str] = ()
    without_rows: Iterable[str] = ()

    def write(self, store: Store) -> TableMetadata:
        folder = store.new_folder(self.table)
        write_index_csv(self.rows, folder, self.partition_by)
        header = ",".join(
            name for name in self.rows.columns if name not in self.partition_by
        )
        for partition_dir in self.without_rows:
            HadoopPath(
                store.spark, f"{folder}/{partition_dir}/part-00000.csv"
            ).publish_text(f"{header}\n")
        return TableMetadata(
            "csv", self.rows.schema.jsonValue(), [folder], store.version + 1
        )


@dataclass(frozen=True)
class Attach:
    """Register existing Parquet files or unpartitioned directories as a table. The files are never modified."""

    table: str
    paths: Sequence[str]
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return _read_parquet(spark, self.paths, self.schema)

    def write(self, store: Store) -> TableMetadata:
        return TableMetadata(
            "parquet", self.schema.jsonValue(), list(self.paths), store.version + 1
        )


@dataclass(frozen=True)
class Merge:
    """Copy-on-write merge: delete the rows that match ``drop`` on all of its columns, then append ``add``.

    Only files that contain a deleted row are rewritten, so a small change to a large table stays cheap. A missing
    table is created with the schema of ``add``. Set ``sieved`` to avoid shuffling the retained rows even when ``drop``
    is too large to broadcast; ``drop`` must then be a stored table.
    """

    table: str
    add: DataFrame | None = None
    drop: DataFrame | None = None
    sieved: bool = False

    def write(self, store: Store) -> TableMetadata:
        if self.table not in store and self.add is not None:
            return Replace(self.table, self.add).write(store)
        metadata = store.describe(self.table)
        if metadata.keys and len(metadata.paths) > 1:
            raise ValueError(
                f"Compact {self.table} before merging into it, since it has overlays."
            )
        touched_paths, untouched_paths = self._split_files(store)
        if not touched_paths and self.add is None:
            return metadata
        df = _read_parquet(store.spark, touched_paths, metadata.schema)
        if touched_paths:
            _, df = self._split_rows(df)
        if self.add is not None:
            df = df.unionByName(conform_to_schema(self.add, metadata.schema))
        new_metadata = Replace(self.table, df).write(store)
        return Attach(
            self.table, untouched_paths + new_metadata.paths, metadata.schema
        ).write(store)

    def _split_rows(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        if self.sieved:
            return split_by_keys(df, self.drop)
        return tuple(
            lookup_join(df, self.drop, self.drop.columns, how)
            for how in ("left_semi", "left_anti")
        )

    def _split_files(self, store: Store) -> tuple[list[str], list[str]]:
        paths = store.tables[self.table].paths
        if self.drop is None or not paths:
            return [], paths
        df = store.read(self.table)
        keys = self.drop.columns
        matched_df, _ = self._split_rows(df.select(*keys, "_metadata.file_path"))
        touched_paths = {
            _uri_to_path(row.file_path)
            for row in matched_df.select("file_path").distinct().collect()
        }
        if not touched_paths:
            return [], paths
        return sorted(touched_paths), sorted(
            set(map(_uri_to_path, df.inputFiles())) - touched_paths
        )


@dataclass(frozen=True)
class MergeOnRead:
    """Upsert ``rows`` by ``keys``, writing only the new rows. Without keys, append.

    This suits frequent small updates whose keys span many files. Readers resolve the latest rows for each key.
    Existing files are never rewritten; run ``compact_table`` to drop superseded rows.
    """

    table: str
    rows: DataFrame
    keys: Sequence[str] = ()

    def write(self, store: Store) -> TableMetadata:
        metadata = store.tables.get(self.table) or Attach(
            self.table, [], self.rows.schema
        ).write(store)
        paths = (
            metadata.paths
            + store.stage(
                self.table, conform_to_schema(self.rows, metadata.schema)
            ).paths
        )
        return replace(
            metadata,
            paths=paths,
            version=store.version + 1,
            keys=[*self.keys],
            overlays=metadata.overlays + 1,
        )


@dataclass(frozen=True)
class Snapshot:
    """Create a zero-copy snapshot of ``source`` that includes this commit's changes. No-op if ``source`` is missing."""

    table: str
    source: str


Change = Replace | Export | Attach | Merge | MergeOnRead | Snapshot


def build_truncate(store: Store, table: str) -> Change:
    """Build a change that truncates a table and preserves its schema."""
    metadata = store.describe(table)
    if metadata.format == "csv":
        return Export(table, create_small_df(store.spark, [], metadata.schema))
    return Attach(table, [], metadata.schema)


def read_snapshot_diff(
    store: Store, snapshot: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Read the files unique to ``snapshot`` and the files unique to ``table``. A missing snapshot counts as empty."""
    file_lists = (
        store.read(name).inputFiles() if name in store else []
        for name in (snapshot, table)
    )
    old, new = (set(map(_uri_to_path, uris)) for uris in file_lists)
    schema = store.describe(table).schema
    return _read_parquet(store.spark, sorted(old - new), schema), _read_parquet(
        store.spark, sorted(new - old), schema
    )


def build_upsert(table: str, df: DataFrame, keys: Sequence[str]) -> Merge:
    """Build a change that upserts ``df`` into ``table`` by ``keys``."""
    return Merge(table, add=df, drop=df.select(*keys))


def rebuild_table(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Replace a table with ``df`` and read back the committed result."""
    store.commit(Replace(table, df))
    return store.read(table)


def compact_table(store: Store, table: str) -> DataFrame:
    """Compact a Parquet table fragmented by many small commits into well-sized files."""
    return rebuild_table(store, table, store.read(table).hint("rebalance"))


def export_table(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Replace a CSV report with ``df`` and read back the committed result."""
    store.commit(Export(table, df))
    return store.read(table)


def _read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    if not paths:
        return create_small_df(spark, [], schema.toNullable())
    return spark.read.schema(schema).parquet(*map(escape_glob_path, paths))


def _read_latest(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    keys: list[str] | None,
) -> DataFrame:
    """Read the rows from the latest batch for each key. The base path (``paths[0]``) may be large and isn't aggregated."""
    if not keys or len(paths) < 2:
        return _read_parquet(spark, paths, schema)
    folder = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-2))
    version = F.substring_index(folder, "-", 1).cast("long")
    overlays_df = _read_parquet(spark, paths[1:], schema).withColumn(
        "_batch_id", version
    )
    df = (
        _read_parquet(spark, paths[:1], schema)
        .withColumn("_batch_id", F.lit(0))
        .union(overlays_df)
    )
    latest_df = overlays_df.groupBy(*keys).agg(F.max("_batch_id").alias("_latest_id"))
    return (
        lookup_join(df, latest_df, keys, "left")
        .filter("_batch_id = coalesce(_latest_id, 0)")
        .select(*schema.names)
    )


def _uri_to_path(uri: str) -> str:
    """Normalize a file URI to a decoded Hadoop path, since Spark reports URIs in several formats."""
    parts = urlsplit(uri)
    return f"{parts.scheme}:{'//' if parts.netloc else ''}{parts.netloc}{unquote(parts.path)}"
