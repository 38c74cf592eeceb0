"""Queries that compare the catalog with later scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.functions.catalog import FILE_KEY
from cratewise.operators import rescans
from cratewise.plans import refreshing
from cratewise.queries.collection import (
    SEP,
    read_table,
    read_tables,
    create_scratch_store,
    create_working_catalog,
)
from cratewise.workspace import materialize


def rescan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path in the rescanned libraries with its change type relative to the catalog."""
    entries, sightings = read_tables(spark, data_dir, "file_entries", "scan_sightings")
    return rescans.build_change_report(
        rescans.detect_rescan_changes(entries, sightings)
    )


def reconciled_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``rescan_changes`` result, joining only folders whose catalog and latest-scan digests differ."""
    entries, sightings = read_tables(spark, data_dir, "file_entries", "scan_sightings")
    libraries, latest_sightings = rescans.get_latest_scans(sightings)
    return rescans.ChangedFolders(
        entries, libraries, materialize(latest_sightings)
    ).labels()


def rescan_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest rescans into the catalog and return each entry with its merge action."""
    catalog = create_working_catalog(spark, data_dir)
    refreshing.merge_rescans(
        catalog, read_table(spark, data_dir, "scan_sightings"), SEP
    )
    actions = catalog.read("entry_changes").select("id", "merge_action")
    old_id = F.when(F.col("merge_action") != "inserted", F.col("id"))
    merged = catalog.entries.join(actions, "id", "left").fillna("kept", "merge_action")
    return merged.select(
        old_id.alias("old_id"), *FILE_KEY, *rescans.OBSERVED_COLUMNS, "merge_action"
    )


def moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were moved or renamed since they were catalogued and so don't need rehashing."""
    return rescans.detect_moved_files(
        rescans.detect_rescan_changes(
            *read_tables(spark, data_dir, "file_entries", "scan_sightings")
        )
    )


def file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each rescanned file with its validity interval (SCD Type 2)."""
    return refreshing.update_file_history(
        create_scratch_store(spark), read_table(spark, data_dir, "scan_sightings")
    )


def silent_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose hash changed while size and mtime didn't, and count the copies to restore them from."""
    return rescans.detect_silent_corruption(
        *read_tables(spark, data_dir, "file_entries", "scan_sightings")
    )
