"""Reporting queries on the contents of the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.operators import folders, indexes, names, statistics
from cratewise.queries.collection import (
    SEP,
    read_table,
    read_tables,
    create_scratch_store,
)
from cratewise.sources.store import Export

SEARCH_TERMS = ("rain", "door", "theme", "雨")


def storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts and bytes by extension, folder, device and overall, and export them as a CSV report."""
    store = create_scratch_store(spark)
    stats = store.stage(
        "storage_stats",
        statistics.compute_storage_stats(read_table(spark, data_dir, "file_entries")),
    )
    store.commit(stats, Export("storage_report", stats.read(spark)))
    return store.read("storage_stats")


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loose and archived audio files by library and format."""
    return statistics.summarize_collection(
        *read_tables(spark, data_dir, "file_entries", "archive_members")
    )


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and sizes through the folder tree to show disk usage."""
    return folders.compute_folder_sizes(
        read_table(spark, data_dir, "file_entries"), SEP
    )


def hash_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each library can't be checked for duplicates because of missing or malformed hashes."""
    return statistics.compute_hash_coverage(read_table(spark, data_dir, "file_entries"))


def largest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest files in each library with their copy counts."""
    return statistics.get_largest_files(read_table(spark, data_dir, "file_entries"))


def compression_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unpacked size, encryption and compression status of each archive in the legacy flat indexes."""
    return indexes.summarize_compression(read_table(spark, data_dir, "flat_index_rows"))


def growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each library's monthly growth over three years and forecast its size one year ahead."""
    return statistics.forecast_growth(
        *read_tables(spark, data_dir, "file_entries", "libraries")
    )


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate loose files and archive members whose names contain any of ``SEARCH_TERMS``."""
    return names.search_catalog(
        *read_tables(spark, data_dir, "file_entries", "archive_members"), SEARCH_TERMS
    )


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by different files, which would overwrite each other if folders were merged."""
    return names.find_name_conflicts(read_table(spark, data_dir, "file_entries"))


def lossy_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lossy audio files that appear to have a lossless version."""
    return names.find_lossy_variants(read_table(spark, data_dir, "file_entries"), SEP)
