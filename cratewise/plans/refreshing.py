"""Incrementally update a catalog from rescans. Each job is a single commit and is safe to rerun."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sequences import assign_ids
from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import ARCHIVE_KEY, FILE_KEY
from cratewise.operators import indexes, rescans
from cratewise.operators.duplicates import filter_eligible_files
from cratewise.operators.hard_links import find_linked_files
from cratewise.plans.scanning import ScanOptions, find_files, read_files
from cratewise.sources.catalog import Catalog
from cratewise.sources.store import Change, Merge, MergeOnRead, Replace, Store
from cratewise.workspace import run_concurrently, materialize, scratch_scope


def merge_rescans(
    catalog: Catalog, sightings: DataFrame, sep: str | None = None
) -> None:
    """Merge each library's latest scan: insert new files, update changed ones and delete missing ones.

    Unchanged and unreadable files keep their hashes and members; those of changed and missing archives are discarded.
    ``entry_changes`` records the merge action applied to each affected entry.
    """
    with scratch_scope(catalog.spark):
        _merge_changes(
            catalog, rescans.detect_rescan_changes(catalog.entries, sightings), sep
        )


def refresh_libraries(
    catalog: Catalog,
    library_ids: Sequence[int] | None = None,
    options: ScanOptions = ScanOptions(),
    allow_emptying: bool = False,
) -> None:
    """Rescan some or all libraries and merge the changes. Only new and changed files are hashed and listed.

    Folder digests are compared first, and only files in changed folders are joined with the catalog.
    A library with an unreadable root is left unchanged and reported in ``detached_libraries``. The same applies to a root
    with no files, such as the mount point of a detached drive, unless ``allow_emptying`` is set. Entries
    under any other unreadable folder are also preserved.
    """
    with scratch_scope(catalog.spark):
        roots = catalog.libraries.select(F.col("id").alias("library_id"), "root_path")
        if library_ids is not None:
            roots = roots.filter(F.col("library_id").isin(list(library_ids)))
        scanned = materialize(
            lookup_join(find_files(catalog.spark, roots, options), roots, ["root_path"])
        )
        unreadable_roots = scanned.filter(
            ~indexes.is_readable() & (F.col("full_path") == F.col("root_path"))
        )
        attached_roots = roots.join(unreadable_roots, "library_id", "left_anti")
        if not allow_emptying:
            attached_roots = attached_roots.join(
                scanned.select("library_id").distinct(), "library_id", "left_semi"
            )
        attached_roots = materialize(attached_roots)
        links = materialize(find_linked_files(scanned, "library_id"))
        changed_folders = rescans.ChangedFolders(
            catalog.entries, attached_roots, rescans.to_observations(scanned)
        )
        existing, scanned = materialize(
            changed_folders.known_files()
        ), changed_folders.select(scanned)
        unchanged = materialize(
            rescans.diff_listings(existing, rescans.to_observations(scanned))
            .filter(F.col("change_type") == "unchanged")
            .select(*FILE_KEY)
        )
        files, listed_members = read_files(
            materialize(scanned.join(unchanged, FILE_KEY, "left_anti")), options
        )
        changes = rescans.diff_listings(
            existing.join(unchanged, FILE_KEY, "left_anti"),
            rescans.to_observations(files),
        )
        members = indexes.select_member_files(
            listed_members, options.member_hash_algo, owner="library_id"
        )
        extra_changes = [
            Replace(
                "detached_libraries",
                roots.join(attached_roots, "library_id", "left_anti"),
            )
        ]
        if "file_links" in catalog or not links.isEmpty():
            extra_changes.append(
                Merge("file_links", add=links, drop=attached_roots.select("library_id"))
            )
        _merge_changes(
            catalog,
            rescans.exclude_unreadable_folders(materialize(changes)),
            "/",
            members,
            *extra_changes,
        )


def get_most_common_hash_algo(
    catalog: Catalog, library_ids: Sequence[int] | None = None
) -> str | None:
    """Return the most common hash algorithm in these libraries, which new files should also use."""
    files = filter_eligible_files(catalog.entries, library_ids).filter(
        F.col("hash_algo").isin(*hashlib.algorithms_guaranteed)
    )
    most_common = (
        files.groupBy("hash_algo").count().orderBy(F.desc("count"), "hash_algo").first()
    )
    return most_common and most_common.hash_algo


def _merge_changes(
    catalog: Catalog,
    changes: DataFrame,
    sep: str | None,
    new_members: DataFrame | None = None,
    *extra_changes: Change,
) -> None:
    differences = changes.filter(F.col("change_type") != "unchanged")
    differences, last_ids = run_concurrently(
        catalog.spark, [partial(materialize, differences), catalog.last_ids]
    )

    def assign_table_ids(table: str, df: DataFrame, *order_by: str) -> DataFrame:
        df = assign_ids(df, order_by, last_ids[table] + 1)
        last_ids[table] += df.count()
        return df

    updates, inserts, members = run_concurrently(
        catalog.spark,
        [
            lambda: materialize(
                rescans.build_entry_updates(catalog.entries, differences)
            ),
            lambda: assign_table_ids(
                "file_entries",
                rescans.build_new_entries(differences, catalog.libraries, sep),
                *FILE_KEY,
            ),
            lambda: (
                None
                if new_members is None
                else assign_table_ids("archive_members", new_members)
            ),
        ],
    )
    entry_changes = updates.unionByName(inserts, allowMissingColumns=True)
    catalog.commit(
        Merge(
            "file_entries",
            add=entry_changes.filter(F.col("merge_action") != "deleted"),
            drop=updates.select("id"),
        ),
        Merge(
            "archive_members",
            add=members,
            drop=updates.select(*FILE_KEY).distinct().toDF(*ARCHIVE_KEY),
        ),
        Replace("entry_changes", entry_changes.select("id", *FILE_KEY, "merge_action")),
        *extra_changes,
        marks={"last_ids": last_ids},
    )


def update_file_history(store: Store, sightings: DataFrame) -> DataFrame:
    """Incrementally merge scan observations into ``file_history``, with the same result as a full rebuild.

    Only the paths in ``sightings`` are recomputed. Per-scan observations are stored in ``file_observations``,
    so late, duplicate and out-of-order observations are handled correctly.
    """
    with scratch_scope(store.spark):
        observations = materialize(rescans.get_latest_scan_observations(sightings))
        if "file_observations" in store:
            existing = lookup_join(
                store.read("file_observations"), observations, FILE_KEY, "left_semi"
            )
            observations = materialize(
                rescans.get_latest_scan_observations(observations.unionByName(existing))
            )
        versions = rescans.build_file_versions(observations)
        store.commit(
            MergeOnRead("file_observations", observations, FILE_KEY),
            MergeOnRead("file_history", versions, FILE_KEY),
        )
    return store.read("file_history")
