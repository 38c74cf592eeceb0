"""Queries that measure content overlap between folders, libraries and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.operators import devices, folders, members
from cratewise.queries.collection import SEP, read_table, read_tables


def identical_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folder trees that are exact duplicates and can be reviewed as a unit."""
    return folders.find_identical_folders(
        read_table(spark, data_dir, "file_entries"), SEP
    )


def folder_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folder pairs with high content overlap."""
    return folders.find_overlapping_folders(read_table(spark, data_dir, "file_entries"))


def folder_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster overlapping folders and compute the savings from merging each cluster."""
    return folders.cluster_similar_folders(read_table(spark, data_dir, "file_entries"))


def library_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise content overlap between libraries."""
    return devices.compute_library_overlap(read_table(spark, data_dir, "file_entries"))


def sole_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the content exclusive to each library, which would be lost if its device failed."""
    return devices.summarize_exclusive_contents(
        read_table(spark, data_dir, "file_entries")
    )


def library_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order libraries for consolidation by greedy set cover, so that each adds the most new content."""
    return devices.compute_library_set_cover(
        read_table(spark, data_dir, "file_entries")
    )


def extracted_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each archive has already been extracted."""
    return members.find_extracted_archives(
        *read_tables(spark, data_dir, "archive_members", "file_entries")
    )


def redundant_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each archive matches loose files by hash, to identify deletion candidates."""
    return members.find_redundant_archives(
        *read_tables(spark, data_dir, "archive_members", "file_entries")
    )


def repacked_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives that contain the same files regardless of format, compression or internal folder layout."""
    return members.find_repacked_archives(
        read_table(spark, data_dir, "archive_members")
    )


def closest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each archive's closest near-duplicate by member overlap, excluding exact matches."""
    return members.find_most_similar_archives(
        read_table(spark, data_dir, "archive_members")
    )


def loose_files_in_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loose files that have an exact duplicate inside an archive."""
    return members.find_loose_files_in_archives(
        *read_tables(spark, data_dir, "file_entries", "archive_members")
    )
