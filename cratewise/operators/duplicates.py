"""Find exact duplicate files by size and hash.

Hashes are compared exactly, ignoring the hash algorithm. Empty files are duplicates of one another, and files
with a missing size or hash never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import CountDistinct, lookup_join, apply_per_group
from cratewise.functions.catalog import (
    CONTENT_KEY,
    flag,
    has_hash,
    is_file,
    is_hashed_file,
    total,
)
from cratewise.functions.paths import folder_path, join_path, resolve_separator
from cratewise.workspace import materialize

DUP_CHECK_COLUMNS = ["filename", "folder_path", "size_bytes", "hash_value"]


def filter_eligible_files(
    entries: DataFrame,
    library_ids: Sequence[int] | None = None,
    min_size: int | None = None,
) -> DataFrame:
    """Return the hashed files eligible for comparison, optionally filtered by library and minimum size."""
    files = entries.filter(is_hashed_file())
    if library_ids is not None:
        files = files.filter(F.col("library_id").isin(list(library_ids)))
    if min_size is not None:
        files = files.filter(F.col("size_bytes") >= min_size)
    return files


def count_copies_by_content(
    entries: DataFrame, library_ids: Sequence[int] | None = None
) -> DataFrame:
    """Count the ``copies`` of each content key (size and hash)."""
    return (
        filter_eligible_files(entries, library_ids)
        .groupBy(*CONTENT_KEY)
        .agg(F.count("*").alias("copies"))
    )


def duplicate_keys(
    entries: DataFrame, library_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the content keys shared by more than one file, with their number of ``copies``."""
    return count_copies_by_content(entries, library_ids).filter(F.col("copies") > 1)


def filter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str, **aggs: Column | CountDistinct
) -> DataFrame:
    """Keep rows with duplicate ``keys``, adding the group size as ``count_col`` and any aggregates in ``aggs``."""
    counted = apply_per_group(
        df,
        keys,
        lambda part, groups: groups.aggregate(
            part, **{count_col: F.count("*")}, **aggs
        ),
    )
    return counted.filter(F.col(count_col) > 1)


def duplicate_files(
    entries: DataFrame, library_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return every entry that has an exact duplicate, including the keeper, with its number of ``copies``."""
    return filter_duplicate_keys(
        filter_eligible_files(entries, library_ids), CONTENT_KEY, "copies"
    )


def with_file_location(
    files: DataFrame, libraries: DataFrame, sep: str | None = None
) -> DataFrame:
    """Add ``filename`` and the absolute ``folder_path``. Files in unknown libraries are dropped."""
    files_with_root = lookup_join(
        files,
        libraries.select(F.col("id").alias("library_id"), "root_path"),
        ["library_id"],
    )
    folder = folder_path(
        F.col("root_path"),
        F.col("parent_path"),
        resolve_separator(F.col("root_path"), sep),
    )
    return files_with_root.withColumns(
        {"filename": F.col("name"), "folder_path": folder}
    )


def find_duplicate_files(
    entries: DataFrame,
    libraries: DataFrame,
    library_ids: Sequence[int] | None = None,
    sep: str | None = None,
) -> DataFrame:
    """Build the duplicate list: the name, absolute folder, size and hash of every file with an exact duplicate."""
    return with_file_location(
        duplicate_files(entries, library_ids), libraries, sep
    ).select(*DUP_CHECK_COLUMNS)


def duplicate_report(duplicates: DataFrame) -> DataFrame:
    """Sort the duplicate list by hash, filename and folder so that copies appear together."""
    # The partition id is only a tiebreaker that lets the sort split many identical rows across partitions.
    return duplicates.orderBy(
        "hash_value", "filename", "folder_path", F.spark_partition_id()
    )


def get_top_duplicate_groups(duplicates: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` hashes with the most rows in a duplicate list, breaking ties by lowest hash."""
    counts = duplicates.groupBy("hash_value").agg(F.count("*").alias("dup_count"))
    return counts.orderBy(F.desc("dup_count"), "hash_value").limit(k)


def get_most_duplicated_hashes(
    entries: DataFrame, libraries: DataFrame, k: int = 10
) -> DataFrame:
    """Compute the result of ``get_top_duplicate_groups`` from catalog counts, without building the duplicate list."""
    counts = filter_eligible_files(entries).groupBy(*CONTENT_KEY, "library_id").count()
    known_libraries = libraries.select(
        F.col("id").alias("library_id"), F.lit(True).alias("is_known")
    )
    by_content = lookup_join(counts, known_libraries, ["library_id"], "left").groupBy(
        *CONTENT_KEY
    )
    content_counts = by_content.agg(
        F.sum("count").alias("copies"),
        F.expr("sum(count) FILTER (WHERE is_known) AS rows"),
    )
    hash_counts = (
        content_counts.filter("copies > 1 AND rows > 0")
        .groupBy("hash_value")
        .agg(F.sum("rows").alias("dup_count"))
    )
    return hash_counts.orderBy(F.desc("dup_count"), "hash_value").limit(k)


def summarize_duplicate_groups(entries: DataFrame) -> DataFrame:
    """Return the copy, path and library counts and the redundant bytes for each duplicated content key.

    Duplicate keys are identified first, so distinct paths are only counted for those keys.
    """
    files = filter_eligible_files(entries)
    by_content = files.groupBy(*CONTENT_KEY, "library_id").count().groupBy(*CONTENT_KEY)
    counts = by_content.agg(
        F.sum("count").alias("copies"), F.count("*").alias("library_count")
    )
    copies = lookup_join(
        files.select(*CONTENT_KEY, "full_path"),
        materialize(counts.filter("copies > 1")),
        CONTENT_KEY,
    )
    groups = copies.groupBy(*counts.columns).agg(
        F.count_distinct("full_path").alias("path_count")
    )
    redundant_bytes = (F.col("size_bytes") * (F.col("copies") - 1)).alias(
        "redundant_bytes"
    )
    return groups.select(
        *CONTENT_KEY, "copies", "path_count", "library_count", redundant_bytes
    )


def compute_duplicate_savings(entries: DataFrame) -> DataFrame:
    """Return one row with the files and bytes that full deduplication would save, as totals and ratios."""
    copies = F.col("copies")
    size = F.col("size_bytes")
    totals = count_copies_by_content(entries).agg(
        total(copies).alias("file_count"),
        total(copies * size).alias("total_bytes"),
        total(copies - 1).alias("redundant_files"),
        total((copies - 1) * size).alias("redundant_bytes"),
    )
    return totals.withColumns(
        {
            "file_ratio": F.try_divide("redundant_files", "file_count"),
            "byte_ratio": F.try_divide("redundant_bytes", "total_bytes"),
        }
    )


def find_duplicate_archives(entries: DataFrame) -> DataFrame:
    """Find archives with an exact duplicate. A ``place_count`` of 1 means one file was catalogued repeatedly."""
    archives = filter_eligible_files(entries).filter(F.col("is_archive") == 1)
    projected = archives.select(
        F.col("id").alias("entry_id"), "library_id", "full_path", *CONTENT_KEY
    )
    return filter_duplicate_keys(
        projected, CONTENT_KEY, "copies", place_count=CountDistinct("full_path")
    )


def find_candidate_duplicates(
    entries: DataFrame, keys: Sequence[str] = ("size_bytes", "ext")
) -> DataFrame:
    """Find files that share the cheap blocking ``keys`` with another file. Only these are worth hashing.

    Blocking on size alone also catches copies whose extension was changed.
    """
    files = entries.filter(is_file() & F.col("size_bytes").isNotNull())
    projected = files.select(
        F.col("id").alias("entry_id"), *keys, flag(~has_hash()).alias("needs_hash")
    )
    return filter_duplicate_keys(projected, keys, "candidates").select(
        "entry_id", *keys, "candidates", "needs_hash"
    )


def relink_entries(
    duplicates: DataFrame, entries: DataFrame, sep: str | None = None
) -> DataFrame:
    """Join a duplicate list, which has no ids, back to entries on path, size and hash.

    Each distinct line produces one row per matching entry, or one row with a null entry. ``match_count`` identifies
    ambiguous and unmatched lines. A line can be unmatched if a root is spelled differently from its files' paths.
    """
    join_keys = ["full_path", *CONTENT_KEY]
    files = entries.filter(has_hash()).select(
        F.col("id").alias("entry_id"), "library_id", *join_keys
    )
    folder = F.col("folder_path")
    lines = (
        duplicates.groupBy("folder_path", "filename", *CONTENT_KEY)
        .agg(F.count("*").alias("line_count"))
        .withColumn(
            "full_path",
            join_path(folder, F.col("filename"), resolve_separator(folder, sep)),
        )
    )
    matches = files.groupBy(*join_keys).agg(
        F.min("entry_id").alias("entry_id"),
        F.min("library_id").alias("library_id"),
        F.count("*").alias("match_count"),
    )
    joined = materialize(
        lines.join(matches, join_keys, "left").fillna(0, "match_count")
    )
    # The aggregate already resolves unique matches. Rejoin only the few ambiguous lines to get all their matches.
    is_ambiguous = F.col("match_count") > 1
    ambiguous = lookup_join(
        files,
        materialize(joined.filter(is_ambiguous).drop("entry_id", "library_id")),
        join_keys,
    )
    linked = joined.filter(~is_ambiguous).unionByName(ambiguous)
    return linked.withColumn(
        "full_path", F.when(F.col("match_count") > 0, F.col("full_path"))
    ).select(
        "folder_path",
        "filename",
        *CONTENT_KEY,
        "line_count",
        "entry_id",
        "library_id",
        "full_path",
        "match_count",
    )
