"""Plan the replacement of duplicates with hard links, reclaiming space while preserving every path.

Sample libraries and projects break if a file they reference is deleted, whereas a hard link keeps the path valid. Hard
links can't cross volumes, and file systems limit the links per file, so the same content may need several targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import Groups, lookup_join, apply_per_group
from cratewise.functions.catalog import CONTENT_KEY, has_hash, total
from cratewise.workspace import materialize

# The maximum number of hard links per file on NTFS. Other common file systems allow more.
DEFAULT_MAX_LINKS = 1024

_VOLUME_CONTENT_KEYS = ["volume", *CONTENT_KEY]
_PHYSICAL_FILE_KEYS = ["file_id", *CONTENT_KEY]


def build_link_plan(
    files: DataFrame, max_links: int = DEFAULT_MAX_LINKS, min_size: int = 1
) -> DataFrame:
    """Return each ``full_path`` in a stored, hashed scan that can be hard-linked to an identical ``target_path``.

    Physical files with the same content and volume are sorted: pinned files first (those with a link outside the scan,
    which can't be freed), then by descending link count, then by lowest path. Their links are split into batches of
    ``max_links``. The first file in a batch is its target, and all paths of the other files are relinked. Pinned files
    and files that span a batch boundary are left unchanged. A target is therefore never relinked itself, and ends up
    with ``target_links`` links, at most ``max_links``.

    ``bytes_to_free`` counts each file once, on its lowest path. Files smaller than ``min_size``, symbolic links, and
    files without a hash or a ``file_id`` are excluded. A path under two roots appears only once.
    """
    if max_links < 2:
        raise ValueError(f"A file must be allowed at least two names, not {max_links}.")
    eligible = files.filter(has_hash()).filter(
        f"status = 'file' AND file_id IS NOT NULL AND size_bytes >= {min_size}"
    )
    paths = materialize(
        eligible.groupBy(*_PHYSICAL_FILE_KEYS, "full_path").agg(
            F.max("link_count").alias("link_count")
        )
    )
    physical_files = paths.groupBy(*_PHYSICAL_FILE_KEYS).agg(
        F.min("full_path").alias("first_path"),
        F.greatest(F.max("link_count"), F.count("*")).alias("links"),
        (F.max("link_count") > F.count("*")).alias("is_pinned"),
    )
    physical_files = materialize(
        physical_files.withColumn(
            "volume", F.regexp_replace("file_id", r":[0-9]+\z", "")
        )
    )
    duplicate_groups = (
        physical_files.groupBy(*_VOLUME_CONTENT_KEYS).count().filter("count > 1")
    )
    batched = _assign_batches(
        materialize(
            lookup_join(
                physical_files, duplicate_groups, _VOLUME_CONTENT_KEYS, "left_semi"
            )
        ),
        max_links,
    )

    first_file = F.min(F.struct("end", "first_path", "links", "is_pinned"))
    unpinned_links = total(F.when(~F.col("is_pinned"), F.col("links")))
    targets = batched.groupBy(*_VOLUME_CONTENT_KEYS, "batch").agg(
        first_file["first_path"].alias("target_path"),
        (
            unpinned_links
            + F.when(first_file["is_pinned"], first_file["links"]).otherwise(0)
        ).alias("target_links"),
    )
    files_to_relink = lookup_join(
        batched, targets, [*_VOLUME_CONTENT_KEYS, "batch"]
    ).filter("NOT is_pinned AND first_path != target_path")
    return lookup_join(paths, files_to_relink, _PHYSICAL_FILE_KEYS).selectExpr(
        "volume",
        "full_path",
        "target_path",
        "hash_value",
        "size_bytes",
        "target_links",
        "IF(full_path = first_path, size_bytes, 0) AS bytes_to_free",
    )


def link_savings(plan: DataFrame) -> DataFrame:
    """Count the paths to relink, link targets and bytes to free per ``volume`` in the output of ``build_link_plan``."""
    return plan.groupBy("volume").agg(
        F.count("*").alias("paths"),
        F.count_distinct("target_path").alias("targets"),
        total("bytes_to_free").alias("bytes_to_free"),
    )


def _assign_batches(physical_files: DataFrame, max_links: int) -> DataFrame:
    """Add the cumulative link count ``end`` and a ``batch`` number, dropping files that span a batch boundary."""
    order_by = [F.desc("is_pinned"), F.desc("links"), "first_path"]
    with_totals = apply_per_group(
        physical_files,
        _VOLUME_CONTENT_KEYS,
        lambda df, groups: groups.running_totals(df, order_by, end=F.col("links")),
    )
    batched = with_totals.withColumn("batch", F.expr(f"(`end` - 1) DIV {max_links}"))
    return materialize(batched.filter(f"(`end` - links) DIV {max_links} = batch"))
