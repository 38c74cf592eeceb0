"""List and hash archive members in checkpointed batches, so an interrupted run doesn't lose days of progress.

``listed_archives`` has one row per processed archive, with its size and modification time when it was read, and
``listed_members`` holds its members. Each batch appends to both tables in a single commit. As with the hashes in
``plans.portions``, the pending work is whatever appears in a new file listing but not in these tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.algorithms.skew import lookup_join
from cratewise.operators import indexes
from cratewise.operators.hard_links import propagate_results_to_links, split_hard_links
from cratewise.plans.portions import (
    DEFAULT_BATCH_BYTES,
    PATH_KEY,
    compare_with_stored,
    split_into_batches,
)
from cratewise.schemas import columns, conform_to_schema
from cratewise.sources.archives import (
    MEMBER_ROW,
    archive_format,
    hash_members_in_ranges,
    list_archive_members,
)
from cratewise.sources.digests import check_algorithms
from cratewise.sources.store import Attach, Merge, Store
from cratewise.sources.tree import Roots, scan_tree, repartition_by_size
from cratewise.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

LISTED_ARCHIVES = columns(
    root_path="string",
    full_path="string",
    size_bytes="long",
    mtime_micros="long",
    hash_algo="string",
    is_sound="boolean",
)
LISTED_MEMBERS = StructType(
    [*columns(root_path="string", full_path="string"), *MEMBER_ROW]
)

_ARCHIVES = "listed_archives"
_MEMBERS = "listed_members"
_LEFT = "archive_portions_left"


def hash_members_in_batches(
    spark: SparkSession,
    roots: Roots,
    output: str,
    hash_algo: str = "sha256",
    portion_bytes: int = DEFAULT_BATCH_BYTES,
    mount: str = "",
    max_portions: int | None = None,
) -> Store:
    """Start or resume hashing the members of all archives under the roots, writing to the store at ``output``.

    Stored archives with an unchanged size and modification time are skipped. New and modified archives are read, as
    are those hashed with a different algorithm. Missing archives are dropped, unless an ancestor directory is
    unreadable. Archives that failed to list are retried only after a completed run, so they never block the others.

    Each batch holds less than ``portion_bytes`` of archives, plus one more archive. ``max_portions`` limits the number
    of batches per run, and the ``archive_portions_left`` mark records how many remain.
    """
    check_algorithms([hash_algo])
    store = Store(spark, output)
    archive_filter = indexes.is_readable() & (F.col("is_archive") == 1)
    with scratch_scope(spark):
        listing = indexes.classify_archives(
            indexes.with_path_parts(scan_tree(spark, roots, mount))
        )
        list_members_in_batches(
            store, listing, archive_filter, hash_algo, portion_bytes, max_portions
        )
    return store


def list_members_in_batches(
    store: Store,
    listing: DataFrame,
    archive_filter: Column,
    hash_algo: str | None,
    portion_bytes: int,
    max_portions: int | None = None,
) -> DataFrame:
    """List and optionally hash the members of the archives in ``listing`` that match ``archive_filter``.

    Batches and resumes like ``hash_members_in_batches``. Returns one row per stored member, joined to its archive.
    """
    archives = listing.filter(archive_filter)
    current = archives.select(
        *PATH_KEY,
        "local_path",
        "status",
        "size_bytes",
        "mtime_micros",
        "link_count",
        "file_id",
    )
    current = materialize(current).withColumns(
        {
            "hash_algo": F.lit(hash_algo).cast("string"),
            "is_sound": F.lit(True),
            "file_id": F.expr("IF(link_count > 1, file_id, NULL)"),
        }
    )
    if _ARCHIVES in store:
        stored = store.read(_ARCHIVES).withColumn(
            "is_sound", F.col("is_sound") | F.lit(store.marks[_LEFT] > 0)
        )
        pending, outdated = compare_with_stored(
            stored, current, LISTED_ARCHIVES.names, listing
        )
        changes = [Merge(table, drop=outdated) for table in (_ARCHIVES, _MEMBERS)]
    else:
        pending = current
        changes = [
            Attach(_ARCHIVES, [], LISTED_ARCHIVES),
            Attach(_MEMBERS, [], LISTED_MEMBERS),
        ]
    batches = split_into_batches(pending, portion_bytes, ["file_id", *PATH_KEY])
    store.commit(*changes, marks={_LEFT: len(batches)})
    for batch in batches[:max_portions]:
        _store_batch(store, batch, hash_algo)
    return lookup_join(store.read(_MEMBERS), archives, PATH_KEY).select(
        *archives.columns, *MEMBER_ROW.names
    )


def read_members(archives: DataFrame, hash_algo: str | None) -> DataFrame:
    """Return materialized ``list_archive_members`` rows for scanned archives. Hard-linked archives are read once."""
    archives, extra_links = split_hard_links(archives, archive_format())
    if hash_algo:
        members = hash_members_in_ranges(archives, hash_algo)
    else:
        members = materialize(list_archive_members(repartition_by_size(archives)))
    return propagate_results_to_links(
        members, extra_links, MEMBER_ROW.names, ["member_no"]
    )


def _store_batch(store: Store, archives: DataFrame, hash_algo: str | None) -> None:
    remaining_batches = store.marks[_LEFT] - 1
    with scratch_scope(store.spark):
        members = read_members(archives, hash_algo)
        failed = members.filter(~indexes.is_listed()).select(
            *PATH_KEY, F.lit(False).alias("is_sound")
        )
        processed = (
            archives.drop("is_sound")
            .join(failed, PATH_KEY, "left")
            .fillna(True, "is_sound")
        )
        store.commit(
            Merge(
                _ARCHIVES,
                add=conform_to_schema(processed, LISTED_ARCHIVES).hint("rebalance"),
            ),
            Merge(
                _MEMBERS,
                add=conform_to_schema(members, LISTED_MEMBERS).hint("rebalance"),
            ),
            marks={_LEFT: remaining_batches},
        )
    log.info("Stored a portion of archives, and %d are left", remaining_batches)
