"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.plans.loading import build_import_report
from cratewise.queries.collection import read_table, create_scratch_store, table_path
from cratewise.schemas import TABLES
from cratewise.sources.catalog import create_catalog
from cratewise.streaming import deletions, imports, scans
from cratewise.streaming.runner import read_stream
from cratewise.workspace import new_scratch_path


def stream_csv_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream import requests into a new catalog and report what was loaded for each."""
    catalog = create_catalog(spark, new_scratch_path(spark, "catalog"))
    imports.load_arriving_imports(
        _stream(spark, data_dir, "csv_imports"), catalog
    ).awaitTermination()
    return build_import_report(catalog).drop("library_name", "root_path")


def stream_file_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of every successfully scanned file."""
    store = create_scratch_store(spark)
    scans.track_file_state(
        _stream(spark, data_dir, "scan_sightings"), store
    ).awaitTermination()
    return store.read("file_state")


def stream_scan_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, byte and error counts for each scan in 10-minute tumbling windows."""
    store = create_scratch_store(spark)
    scans.track_scan_progress(
        _stream(spark, data_dir, "scan_sightings"), store
    ).awaitTermination()
    return store.read("scan_progress")


def stream_new_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every new file that duplicates content already in the catalog."""
    store = create_scratch_store(spark)
    entries = read_table(spark, data_dir, "file_entries")
    scans.alert_new_duplicates(
        _stream(spark, data_dir, "scan_sightings"), entries, store
    ).awaitTermination()
    return store.read("duplicate_alerts")


def stream_freed_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the space freed by successful deletions, per library and day."""
    store = create_scratch_store(spark)
    entries = read_table(spark, data_dir, "file_entries")
    deletions.track_freed_space(
        _stream(spark, data_dir, "deletion_log"), entries, store
    ).awaitTermination()
    return store.read("freed_space")


def stream_approval_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the file was deleted within a week of each manual approval."""
    store = create_scratch_store(spark)
    actions = _stream(spark, data_dir, "review_actions")
    log = _stream(spark, data_dir, "deletion_log")
    deletions.track_approvals(actions, log, store).awaitTermination()
    return store.read("approval_outcomes")


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), TABLES[table])
