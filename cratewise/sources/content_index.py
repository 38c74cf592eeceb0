"""An index of the catalog's hashed files, bucketed by hash, for catalogs that are planned repeatedly.

Duplicate detection, ranking and planning all start by shuffling the files by hash. A bucketed table pays that cost once,
so trying another policy or looking up a new drive's files doesn't reshuffle them. Files with hot hashes would skew
their buckets, so they are stored separately with their existing partitioning and processed as hot groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.algorithms.skew import (
    Groups,
    HotGroups,
    SmallGroups,
    build_hot_key_condition,
    lookup_join,
)
from cratewise.functions.catalog import CONTENT_KEY, is_hashed_file
from cratewise.sources.catalog import Catalog
from cratewise.sources.store import Attach, Replace

_ORDINARY = "files_by_hash"
_HOT = "files_of_hot_hashes"
_BUCKETS = "hash_buckets"
_KEYS = ["hash_value"]
_FILES_PER_BUCKET = 1_000_000
# A table uses the same path for writes and reads, so glob characters such as brackets can't be escaped in it.
_EXPAND_WILDCARDS = "__globPaths__"


@dataclass(frozen=True)
class ContentIndex:
    """The hashed files, split into bucketed ``ordinary`` rows and ``hot`` rows with skewed hashes, if any."""

    ordinary: DataFrame
    hot: DataFrame | None

    def per_hash(
        self, transform: Callable[[DataFrame, Groups], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` like ``apply_per_group`` on ``hash_value``, without the hot-key detection or shuffle."""
        result = transform(self.ordinary, SmallGroups(_KEYS))
        return (
            result
            if self.hot is None
            else result.unionByName(transform(self.hot, HotGroups(_KEYS)))
        )

    def duplicate_keys(self) -> DataFrame:
        """Return the (size, hash) keys shared by multiple files, with their number of ``copies``."""
        return self.per_hash(
            lambda files, _: _aggregate_by_content(files).drop("first_entry_id")
        ).filter("copies > 1")

    def duplicate_files(self) -> DataFrame:
        """Return every entry that has an exact duplicate, with its number of ``copies``."""
        with_counts = self.per_hash(
            lambda files, groups: groups.aggregate(
                files, ["size_bytes"], copies=F.count("*")
            )
        )
        return with_counts.filter("copies > 1")

    def known_copies(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` that match the catalog on size and hash, with its ``copies`` and ``first_entry_id``."""
        lookup_keys = files.select(*_KEYS).distinct()
        return lookup_join(
            files,
            self.per_hash(
                lambda indexed, _: _aggregate_by_content(indexed).join(
                    lookup_keys, _KEYS, "left_semi"
                )
            ),
            CONTENT_KEY,
        )


def build_content_index(catalog: Catalog, buckets: int | None = None) -> ContentIndex:
    """Build and store the index in the catalog. Defaults to one bucket per million files, and at least one per core."""
    spark = catalog.spark
    files = catalog.entries.filter(is_hashed_file())
    buckets = buckets or max(
        spark.sparkContext.defaultParallelism, files.count() // _FILES_PER_BUCKET
    )
    is_hot = build_hot_key_condition(files, _KEYS)
    folder = catalog.new_folder(_ORDINARY)
    non_hot_files = (files if is_hot is None else files.filter(~is_hot)).repartition(
        buckets, *_KEYS
    )
    with _temp_table_name(spark) as name:
        writer = (
            non_hot_files.write.bucketBy(buckets, *_KEYS)
            .sortBy(*_KEYS)
            .option(_EXPAND_WILDCARDS, False)
        )
        writer.saveAsTable(name, "parquet", path=folder)
    hot_table_change = (
        Attach(_HOT, [], files.schema)
        if is_hot is None
        else Replace(_HOT, files.filter(is_hot))
    )
    catalog.commit(
        Attach(_ORDINARY, [folder], files.schema),
        hot_table_change,
        marks={_BUCKETS: buckets},
    )
    return current_content_index(catalog)


def current_content_index(catalog: Catalog) -> ContentIndex | None:
    """Return the stored index, or None if it is missing or the files have changed since it was built."""
    if not catalog.is_current(_ORDINARY, "file_entries"):
        return None
    spark = catalog.spark
    location = catalog.location(_ORDINARY).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({catalog.describe(_ORDINARY).schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY (hash_value) SORTED BY (hash_value) INTO {catalog.marks[_BUCKETS]} BUCKETS
            OPTIONS ({_EXPAND_WILDCARDS} false) LOCATION '{location}'"""
        )
        return ContentIndex(
            spark.table(name),
            catalog.read(_HOT) if catalog.describe(_HOT).paths else None,
        )


def _aggregate_by_content(files: DataFrame) -> DataFrame:
    return files.groupBy(*CONTENT_KEY).agg(
        F.count("*").alias("copies"), F.min("id").alias("first_entry_id")
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, which bucketing requires. The table is external, so dropping it keeps the files."""
    name = f"cratewise_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
