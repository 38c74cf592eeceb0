"""Analyze and compare catalogued archives by their members.

Most members have no hash, so archives are compared by their *items*: the distinct (file name, size) pairs
of their non-empty members. Folder structure, member order and archive format are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sets import (
    deduplicate_sets,
    compute_fingerprints,
    find_duplicate_fingerprints,
)
from cratewise.algorithms.similarity import SetSimilarity
from cratewise.algorithms.skew import latest_per_key, lookup_join, skewed_lookup_join
from cratewise.functions.catalog import (
    ARCHIVE_KEY,
    CONTENT_KEY,
    FILE_KEY,
    flag,
    has_content,
    has_hash,
    is_file,
    is_real_member,
    total,
)
from cratewise.functions.paths import member_name
from cratewise.sources.listings import listing_succeeded
from cratewise.workspace import materialize

_ITEM_KEYS = ["name", "size_bytes"]


def link_members(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Set ``archive_entry_id`` to the lowest entry id that matches the archive's library and path.

    ``link_state`` records the outcome for the stored id: ``filled``, ``confirmed``, ``corrected`` or ``unmatched``.
    """
    # Most files aren't archives. Filtering them out first keeps their paths out of the aggregation.
    archive_paths = materialize(members.select(*ARCHIVE_KEY).distinct().toDF(*FILE_KEY))
    archive_entries = lookup_join(
        entries.filter(is_file()), archive_paths, FILE_KEY, "left_semi"
    )
    archive_ids = (
        archive_entries.groupBy(*FILE_KEY)
        .agg(F.min("id"))
        .toDF(*ARCHIVE_KEY, "found_id")
    )
    stored_id = F.col("archive_entry_id")
    found_id = F.col("found_id")
    link_state = (
        F.when(found_id.isNull(), "unmatched")
        .when(stored_id.isNull(), "filled")
        .when(stored_id == found_id, "confirmed")
        .otherwise("corrected")
    )
    joined = skewed_lookup_join(members, archive_ids, ARCHIVE_KEY, "left")
    return joined.withColumns(
        {"archive_entry_id": found_id, "link_state": link_state}
    ).drop("found_id")


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the ``listing_id`` of each archive's latest successful listing."""
    order_by = ["listed_at", "listing_id"]
    return latest_per_key(
        listings.filter(listing_succeeded()).select(*ARCHIVE_KEY, *order_by),
        ARCHIVE_KEY,
        order_by,
    )


def get_archive_items(members: DataFrame) -> DataFrame:
    """Return one row per archive and distinct item (file name and size)."""
    files = members.filter(is_real_member() & (F.col("member_size") > 0))
    return (
        files.select(*ARCHIVE_KEY, member_name(F.col("member_path")), "member_size")
        .toDF(*ARCHIVE_KEY, *_ITEM_KEYS)
        .distinct()
    )


def find_extracted_archives(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the items of each archive that also exist as loose files, which suggests it has been extracted."""
    loose_items = (
        entries.filter(is_file() & (F.col("size_bytes") > 0))
        .select(*_ITEM_KEYS)
        .distinct()
    )
    items = lookup_join(
        get_archive_items(members),
        loose_items.withColumn("found_size", F.col("size_bytes")),
        _ITEM_KEYS,
        "left",
    )
    return items.groupBy(*ARCHIVE_KEY).agg(
        F.count("*").alias("item_count"),
        F.count("found_size").alias("found_items"),
        total("found_size").alias("found_bytes"),
        flag(F.count("*") == F.count("found_size")).alias("fully_extracted"),
    )


def find_redundant_archives(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the members of each archive that match a loose file by size and hash. ``is_redundant`` is 1 if all do.

    Members without a hash or a size can't be verified and count as ``unchecked``. Empty members are ignored.
    """
    files = members.filter(is_real_member() & ~F.col("member_size").eqNullSafe(0))
    member_contents = files.select(
        *ARCHIVE_KEY, F.col("member_size").alias("size_bytes"), "hash_value"
    )
    is_checkable = has_hash() & F.col("size_bytes").isNotNull()
    loose_contents = (
        entries.filter(has_content())
        .select(*CONTENT_KEY)
        .distinct()
        .withColumn("loose_size", F.col("size_bytes"))
    )
    checked = skewed_lookup_join(
        member_contents.filter(is_checkable), loose_contents, CONTENT_KEY, "left"
    )
    return (
        checked.unionByName(
            member_contents.filter(~is_checkable), allowMissingColumns=True
        )
        .groupBy(*ARCHIVE_KEY)
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(~is_checkable).alias("unchecked"),
            F.count("loose_size").alias("loose_members"),
            total("loose_size").alias("loose_bytes"),
            flag(F.count("*") == F.count("loose_size")).alias("is_redundant"),
        )
    )


def find_repacked_archives(members: DataFrame) -> DataFrame:
    """Find archives that have exactly the same items as another archive."""
    fingerprints = compute_fingerprints(
        get_archive_items(members),
        ARCHIVE_KEY,
        _ITEM_KEYS,
        item_count=F.count("*"),
        unpacked_bytes=F.sum("size_bytes"),
    )
    return find_duplicate_fingerprints(fingerprints, ARCHIVE_KEY).select(
        *ARCHIVE_KEY,
        "item_count",
        "unpacked_bytes",
        "copies",
        F.col("first.library_id").alias("first_library_id"),
        F.col("first.archive_full_path").alias("first_archive"),
    )


def find_most_similar_archives(
    members: DataFrame, threshold: float = 0.7, min_items: int = 3
) -> DataFrame:
    """Match each archive with at least ``min_items`` items to its most similar other release, if any meets ``threshold``."""
    item_cols = {
        "item": F.concat_ws(":", "size_bytes", "name"),
        "weight": F.col("size_bytes"),
    }
    item_sets = deduplicate_sets(
        materialize(get_archive_items(members)),
        ARCHIVE_KEY,
        lambda df: df.withColumns(item_cols),
        min_items,
    )
    return (
        SetSimilarity(item_sets, threshold)
        .nearest()
        .select(
            "owner.*",
            F.col("set_size").alias("item_count"),
            F.col("match.library_id").alias("match_library_id"),
            F.col("match.archive_full_path").alias("match_archive"),
            "jaccard",
        )
    )


def find_loose_files_in_archives(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Find non-empty files that match an archive member by size and hash."""
    archived_contents = (
        members.filter(has_hash() & (F.col("member_size") > 0))
        .groupBy(F.col("member_size").alias("size_bytes"), "hash_value")
        .agg(
            F.count("*").alias("member_count"),
            F.count_distinct(*ARCHIVE_KEY).alias("archive_count"),
            F.min("id").alias("first_member_id"),
        )
    )
    files = entries.filter(has_content()).select(
        F.col("id").alias("entry_id"), "full_path", *CONTENT_KEY
    )
    return skewed_lookup_join(files, archived_contents, CONTENT_KEY).drop("hash_value")
