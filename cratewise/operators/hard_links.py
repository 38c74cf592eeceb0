"""Distinguish hard links from physical duplicates.

Two paths refer to the same physical file if they are hard links, or if a volume is mounted twice. They have the same
size and hash, so they look like duplicates, but deleting a hard link frees no space, and deleting through a second
mount removes both paths. Only a scan can detect this. It records such paths in a *links* table: ``library_id``,
``full_path``, the file system's ``file_id``, and the ``link_count``, which includes links outside the scan roots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratewise.algorithms.reconciliation import split_by_keys
from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import FILE_KEY, flag, total
from cratewise.functions.paths import folder_hash
from cratewise.operators.planning import OK
from cratewise.workspace import materialize

FILE_IDENTITY_COLUMNS = ["file_id", "link_count"]
KEEPER_LINK_REASON = "auto: another name of the kept file"

_PHYSICAL_FILE_KEYS = ["hash_value", "file_id"]
_FILE_VERSION_KEYS = ["file_id", "size_bytes", "mtime_micros"]


def find_linked_files(listing: DataFrame, owner_col: str = "root_path") -> DataFrame:
    """Return the ``owner_col``, path and identity columns of listed files that have more than one path.

    A second mount doesn't increase the link count, but it duplicates whole folders, so comparing one row per folder
    is enough to detect it.
    """
    files = listing.filter("status = 'file' AND file_id IS NOT NULL").select(
        owner_col, "full_path", *FILE_IDENTITY_COLUMNS
    )
    single_link_files = files.filter("link_count < 2").withColumn(
        "folder", folder_hash(F.col("full_path"))
    )
    folders = single_link_files.groupBy("folder").agg(
        F.min(F.xxhash64("file_id")).alias("witness")
    )
    multi_mount_folders = folders.withColumn(
        "mounts", F.count("*").over(Window.partitionBy("witness"))
    ).filter("mounts > 1")
    return files.filter("link_count > 1").union(
        lookup_join(
            single_link_files, materialize(multi_mount_folders), ["folder"], "semi"
        ).drop("folder")
    )


def split_hard_links(
    listing: DataFrame, kind: Column | str = ""
) -> tuple[DataFrame, DataFrame]:
    """Split a listing into rows to read and their extra hard links of the same ``kind``, which can be skipped.

    A backup tree can have a hundred links per file. Use ``propagate_results_to_links`` to copy the results to the
    skipped rows.
    """
    is_linked = F.expr("status = 'file' AND file_id IS NOT NULL AND link_count > 1")
    linked = listing.filter(is_linked).withColumn("_kind", F.lit(kind))
    group_keys = [*_FILE_VERSION_KEYS, "_kind"]
    if linked.isEmpty():
        return listing, listing.limit(0).withColumn("_first_path", F.col("full_path"))
    first_paths = linked.groupBy(*group_keys).agg(
        F.min("full_path").alias("_first_path")
    )
    with_first_path = materialize(
        lookup_join(linked, first_paths, group_keys).drop("_kind")
    )
    first_links = with_first_path.filter("full_path = _first_path").select(
        *listing.columns
    )
    return listing.filter(~is_linked).union(first_links), with_first_path.filter(
        "full_path != _first_path"
    )


def propagate_results_to_links(
    processed: DataFrame,
    skipped_links: DataFrame,
    result_cols: Sequence[str],
    sequence_cols: Sequence[str] = (),
) -> DataFrame:
    """Union the stored ``processed`` rows with their ``skipped_links``, copying ``result_cols`` to each link.

    If a file yields multiple rows, such as the members of an archive, ``sequence_cols`` must distinguish them.
    """
    results = processed.filter("link_count > 1").select(
        F.col("full_path").alias("_first_path"), *result_cols
    )
    results = results.dropDuplicates(["_first_path", *sequence_cols])
    return processed.unionByName(
        lookup_join(skipped_links.drop(*result_cols), results, ["_first_path"]).drop(
            "_first_path"
        )
    )


def deduplicate_hard_links(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Keep the entry with the lowest id per physical file, so that reports count its bytes only once."""
    linked = entries.select("id", "hash_value", *FILE_KEY).join(links, FILE_KEY)
    first_ids = linked.groupBy(*_PHYSICAL_FILE_KEYS).agg(F.min("id").alias("first_id"))
    duplicate_ids = (
        lookup_join(linked, first_ids, _PHYSICAL_FILE_KEYS)
        .filter("id != first_id")
        .select("id")
    )
    return split_by_keys(entries, materialize(duplicate_ids))[1]


def with_physical_roles(plan: DataFrame, links: DataFrame) -> DataFrame:
    """Add physical file metadata to each plan row. Only rows of files with multiple paths are shuffled.

    ``role`` is ``keeper`` for rank 1, ``keeper_link`` for other links to the keeper, and ``copy`` otherwise.
    ``first_path`` is the top-ranked path of the row's physical file, and ``is_first`` marks that row. ``link_count`` is
    the file's total number of paths, and ``outside_links`` is the number that aren't in the plan.
    """
    linked, unlinked = split_by_keys(plan, links.select(*FILE_KEY))
    linked = materialize(linked.join(links, FILE_KEY))
    path_count = F.count_distinct("full_path")
    physical_files = linked.groupBy(*_PHYSICAL_FILE_KEYS).agg(
        F.min(F.struct("rn", "entry_id", "full_path")).alias("first"),
        F.bool_or(F.col("rn") == 1).alias("is_kept"),
        F.greatest(F.max("link_count"), path_count).alias("link_count"),
        F.greatest(F.max("link_count") - path_count, F.lit(0)).alias("outside_links"),
    )
    linked_roles = lookup_join(
        linked.drop("link_count"), physical_files, _PHYSICAL_FILE_KEYS
    ).selectExpr(
        *plan.columns,
        "CASE WHEN rn = 1 THEN 'keeper' WHEN is_kept THEN 'keeper_link' ELSE 'copy' END AS role",
        "first.full_path AS first_path",
        "entry_id = first.entry_id AS is_first",
        "link_count",
        "outside_links",
    )
    return linked_roles.union(
        unlinked.selectExpr(
            "*", "IF(rn = 1, 'keeper', 'copy')", "full_path", "true", "1L", "0L"
        )
    )


def protect_keeper_links(plan: DataFrame, links: DataFrame) -> DataFrame:
    """Return the plan with links to kept files unflagged and ``bytes_to_free`` adjusted to the reclaimable bytes.

    All links to a duplicate stay flagged, since its space is only freed when the last one is deleted. Its bytes are
    counted once, on its first path, or not at all if it has a link outside the plan.
    """
    is_keeper_link = F.col("role") == "keeper_link"
    frees_bytes = ~is_keeper_link & F.col("is_first") & (F.col("outside_links") == 0)
    column_updates = {
        "delete_flag": F.col("delete_flag") * flag(~is_keeper_link),
        "verify_flag": F.col("verify_flag") * flag(~is_keeper_link),
        "decided_by": F.when(~is_keeper_link, F.col("decided_by")),
        "reason": F.when(is_keeper_link, KEEPER_LINK_REASON).otherwise(F.col("reason")),
        "bytes_to_free": F.col("bytes_to_free") * flag(frees_bytes),
    }
    return (
        with_physical_roles(plan, links)
        .withColumns(column_updates)
        .select(*plan.columns)
    )


def with_physical_copies(roles: DataFrame) -> DataFrame:
    """Add ``physical_copies``, the number of physical files per hash, to the output of ``with_physical_roles``."""
    counts = roles.groupBy("hash_value").agg(
        F.count_if("is_first").alias("physical_copies")
    )
    return lookup_join(roles, counts, ["hash_value"])


def physical_savings(roles: DataFrame) -> DataFrame:
    """Return one row reconciling the ``apparent_bytes`` of all duplicate paths with the ``real_bytes`` deletion frees.

    The difference is ``linked_bytes`` (extra links) plus ``pinned_bytes`` (duplicates with a link outside the plan).
    ``approved_bytes`` includes a duplicate only if all of its paths are approved.
    """
    duplicates = roles.filter((F.col("rn") > 1) & (F.col("safety_status") == OK))
    size = F.col("size_bytes")
    file_totals = duplicates.groupBy("hash_value", "first_path").agg(
        total(size).alias("apparent_bytes"),
        total(F.when(~F.col("is_first"), size)).alias("linked_bytes"),
        total(F.when(F.col("is_first") & (F.col("outside_links") > 0), size)).alias(
            "pinned_bytes"
        ),
        total("bytes_to_free").alias("real_bytes"),
        (total("bytes_to_free") * F.min("verify_flag")).alias("approved_bytes"),
    )
    return file_totals.agg(
        *(total(name).alias(name) for name in file_totals.columns[2:])
    )
