"""Queries that find and rank exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.functions.catalog import CONTENT_KEY, FILE_KEY
from cratewise.operators import duplicates, ranking
from cratewise.plans import cleanup
from cratewise.queries.collection import (
    SEP,
    load_cleanup_policy,
    read_table,
    read_tables,
    create_scratch_store,
    create_working_catalog,
)
from cratewise.sources.content_index import build_content_index
from cratewise.sources.store import export_table

_RANKING_INPUTS = ("file_entries", "libraries", "folder_preferences")


def dup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of exact duplicate files and export it as a sorted report."""
    catalog = create_working_catalog(spark, data_dir)
    duplicates_df = cleanup.rebuild_duplicates(
        catalog, load_cleanup_policy(spark, data_dir)
    )
    cleanup.export_duplicate_report(catalog)
    return duplicates_df


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (size, hash) keys shared by multiple files. This is the cheapest duplicate query."""
    return duplicates.duplicate_keys(read_table(spark, data_dir, "file_entries"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every duplicate entry with its ID and copy count, including entries in unknown libraries."""
    duplicates_df = duplicates.duplicate_files(
        read_table(spark, data_dir, "file_entries")
    )
    return duplicates_df.select(
        F.col("id").alias("entry_id"), *FILE_KEY, *CONTENT_KEY, "copies"
    )


def dup_ranked_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored duplicates by folder preference for manual review."""
    catalog = create_working_catalog(spark, data_dir)
    policy = load_cleanup_policy(spark, data_dir)
    cleanup.rebuild_duplicates(catalog, policy)
    return cleanup.rebuild_name_ranking(catalog, policy)


def dup_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ranking within each duplicate group, including entry IDs. Rank 1 is the copy to keep."""
    return cleanup.rebuild_ranking(
        create_working_catalog(spark, data_dir), load_cleanup_policy(spark, data_dir)
    )


def top_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hashes by copy count."""
    return duplicates.get_most_duplicated_hashes(
        *read_tables(spark, data_dir, "file_entries", "libraries")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copy count and redundant bytes for each duplicate group."""
    return duplicates.summarize_duplicate_groups(
        read_table(spark, data_dir, "file_entries")
    )


def duplicate_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of files and bytes that full deduplication would save."""
    return duplicates.compute_duplicate_savings(
        read_table(spark, data_dir, "file_entries")
    )


def within_library_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank duplicates within each library."""
    return ranking.rank_within_library_duplicates(
        *read_tables(spark, data_dir, *_RANKING_INPUTS), sep=SEP
    )


def cross_library_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank duplicates in groups that span multiple libraries and identify each keeper's library."""
    return ranking.rank_cross_library_duplicates(
        *read_tables(spark, data_dir, *_RANKING_INPUTS), sep=SEP
    )


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a report of duplicate archives, sorted by content key to keep each group's rows together."""
    duplicates_df = duplicates.find_duplicate_archives(
        read_table(spark, data_dir, "file_entries")
    )
    return export_table(
        create_scratch_store(spark),
        "duplicate_archives",
        duplicates_df.orderBy(*CONTENT_KEY, "entry_id"),
    )


def candidate_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with matching size and extension, and flag those that still need hashing."""
    return duplicates.find_candidate_duplicates(
        read_table(spark, data_dir, "file_entries")
    )


def relink_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the duplicate report rows back to their catalog entries."""
    entries, libraries = read_tables(spark, data_dir, "file_entries", "libraries")
    return duplicates.relink_entries(
        duplicates.find_duplicate_files(entries, libraries, sep=SEP), entries, SEP
    )


def indexed_known_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scanned files whose content is already in the catalog, using the index bucketed by hash."""
    scanned_files = (
        read_table(spark, data_dir, "scan_sightings")
        .select(*FILE_KEY, *CONTENT_KEY)
        .distinct()
    )
    return build_content_index(create_working_catalog(spark, data_dir)).known_copies(
        scanned_files
    )
