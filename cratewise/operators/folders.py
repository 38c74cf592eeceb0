"""Compute folder sizes and find duplicate folders and merge candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sets import (
    DistinctSets,
    deduplicate_sets,
    compute_fingerprints,
    find_duplicate_fingerprints,
)
from cratewise.algorithms.similarity import SetSimilarity
from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import (
    CONTENT_KEY,
    FOLDER_KEY,
    flag,
    has_content,
    is_file,
    is_hashed_file,
    total,
)
from cratewise.functions.paths import ROOT_FOLDER, ancestor_folders, separator_count
from cratewise.operators.planning import is_approved, is_flagged
from cratewise.workspace import materialize

_FOLDER_KEYS = ["library_id", "folder"]


def compute_folder_sizes(entries: DataFrame, sep: str = "/") -> DataFrame:
    """Compute recursive file and byte totals per folder, pre-aggregating by parent folder before rolling up."""
    files = entries.filter(is_file())
    direct_totals = files.groupBy(*FOLDER_KEY).agg(
        F.count("*").alias("files"), total("size_bytes").alias("bytes")
    )
    folder = F.col("folder")
    depth = F.when(folder == ROOT_FOLDER, 0).otherwise(separator_count(folder, sep) + 1)
    return (
        direct_totals.withColumn(
            "folder", F.explode(ancestor_folders(F.col("parent_path"), sep))
        )
        .groupBy(*_FOLDER_KEYS)
        .agg(
            depth.alias("depth"),
            total(F.when(folder == F.col("parent_path"), F.col("files"))).alias(
                "direct_files"
            ),
            F.sum("files").alias("total_files"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def compute_savings_by_folder(entries: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the planned savings for each folder with flagged files.

    ``emptied`` is 1 if every file directly in the folder is flagged.
    """
    flagged = plan.filter(is_flagged()).select(
        F.col("entry_id").alias("id"), is_approved().alias("approved"), "bytes_to_free"
    )
    folders = (
        entries.filter(is_file())
        .join(flagged, "id", "left")
        .groupBy(*FOLDER_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.count("approved").alias("flagged_files"),
            total("bytes_to_free").alias("bytes_to_free"),
            F.count_if("approved").alias("approved_files"),
            total(F.when(F.col("approved"), F.col("bytes_to_free"))).alias(
                "approved_bytes"
            ),
        )
    )
    affected_folders = folders.filter(F.col("flagged_files") > 0)
    return affected_folders.withColumn(
        "emptied", flag(F.col("flagged_files") == F.col("file_count"))
    )


def find_identical_folders(entries: DataFrame, sep: str = "/") -> DataFrame:
    """Find folders whose subtrees contain the same files at the same relative paths, ignoring the folder's own name.

    Each subtree's fingerprint is derived from those of its folders. Library roots, zero-byte subtrees and subtrees
    containing a file that cannot be compared are excluded.
    """
    files = (
        entries.filter(is_file())
        .select(*FOLDER_KEY, "name", *CONTENT_KEY, is_hashed_file().alias("comparable"))
        .distinct()
    )
    all_comparable = F.bool_and("comparable")
    folder_fingerprints = compute_fingerprints(
        files,
        FOLDER_KEY,
        ["name", *CONTENT_KEY],
        files=F.count("*"),
        bytes=total("size_bytes"),
        comparable=all_comparable,
    )
    ancestors = F.array_remove(ancestor_folders(F.col("parent_path"), sep), ROOT_FOLDER)
    relative_path = F.substr("parent_path", F.length("folder") + 1)
    subtrees = compute_fingerprints(
        folder_fingerprints.withColumn("folder", F.explode(ancestors)),
        _FOLDER_KEYS,
        [relative_path, "fingerprint"],
        file_count=F.sum("files"),
        total_bytes=F.sum("bytes"),
        comparable=all_comparable,
    )
    return find_duplicate_fingerprints(
        subtrees.filter(F.col("comparable") & (F.col("total_bytes") != 0)), _FOLDER_KEYS
    ).select(
        *_FOLDER_KEYS,
        "file_count",
        "total_bytes",
        "copies",
        F.col("first.library_id").alias("first_library_id"),
        F.col("first.folder").alias("first_folder"),
    )


def find_overlapping_folders(
    entries: DataFrame, threshold: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find folder pairs with similar content sets (by Jaccard similarity), such as partial copies or later versions."""
    pairs = SetSimilarity(
        _build_content_sets(entries, min_shared), threshold, min_shared
    ).pairs()
    return pairs.select(
        F.col("owner_a.library_id").alias("library_a"),
        F.col("owner_a.parent_path").alias("folder_a"),
        F.col("owner_b.library_id").alias("library_b"),
        F.col("owner_b.parent_path").alias("folder_b"),
        F.col("shared").alias("shared_contents"),
        F.col("shared_weight").alias("shared_bytes"),
        "jaccard",
    )


def cluster_similar_folders(
    entries: DataFrame, threshold: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Cluster similar folders into connected components, with each cluster's current and merged size in bytes."""
    content_sets = _build_content_sets(entries, min_shared)
    folders = SetSimilarity(content_sets, threshold, min_shared).clusters()
    contents = lookup_join(
        content_sets.items, folders.select("set_id", "cluster").distinct(), ["set_id"]
    )
    distinct_contents = contents.select("cluster", "item", "weight").distinct()
    merged_sizes = distinct_contents.groupBy("cluster").agg(
        F.sum("weight").alias("merged_bytes")
    )
    cluster_stats = folders.groupBy("cluster").agg(
        F.min("owner").alias("first"),
        F.count("*").alias("folder_count"),
        F.sum("set_weight").alias("stored_bytes"),
    )
    return lookup_join(
        folders, cluster_stats.join(merged_sizes, "cluster"), ["cluster"]
    ).select(
        "owner.*",
        F.col("first.library_id").alias("family_library_id"),
        F.col("first.parent_path").alias("family_folder"),
        "folder_count",
        "stored_bytes",
        "merged_bytes",
    )


def _build_content_sets(entries: DataFrame, min_size: int) -> DistinctSets:
    """Build the set of non-empty contents directly in each folder, weighted by size."""
    folder_contents = materialize(
        entries.filter(has_content()).select(*FOLDER_KEY, *CONTENT_KEY).distinct()
    )
    item_columns = {
        "item": F.concat_ws(":", *CONTENT_KEY),
        "weight": F.col("size_bytes"),
    }
    return deduplicate_sets(
        folder_contents, FOLDER_KEY, lambda df: df.withColumns(item_columns), min_size
    )
