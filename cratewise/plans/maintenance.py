"""Catalog maintenance and integrity jobs. Each job is a single commit and is safe to rerun."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sequences import assign_ids
from cratewise.functions.catalog import ARCHIVE_KEY, is_file
from cratewise.operators import integrity, members
from cratewise.plans.cleanup import build_new_plan_marks
from cratewise.schemas import CATALOG_TABLES, columns
from cratewise.sources.catalog import PLAN_INPUTS, Catalog
from cratewise.sources.hadoop import escape_glob_path
from cratewise.sources.listings import get_failed_listings, parse_listing_members
from cratewise.sources.store import (
    Attach,
    Change,
    Merge,
    Replace,
    Store,
    build_truncate,
    rebuild_table,
    build_upsert,
)
from cratewise.sources.tasks import ensure_min_partitions
from cratewise.workspace import (
    run_concurrently,
    materialize,
    scratch_scope,
    create_small_df,
)


def reset_catalog(catalog: Catalog, library_ids: Sequence[int] | None = None) -> None:
    """Truncate the member, file and library tables, or delete only the given libraries. Ids are never reused.

    Import records are also deleted, so the libraries can be reloaded. The plan and its deletion lists are cleared, since a
    file the plan retains may have been removed.
    """
    plan_truncates = (
        [build_truncate(catalog, "delete_plan")] if "delete_plan" in catalog else []
    )
    related_tables = [
        table
        for table in ("imports", "merged_listings", "file_links")
        if table in catalog
    ]
    if library_ids is None:
        changes = [
            build_truncate(catalog, table)
            for table in (*CATALOG_TABLES, *related_tables)
        ]
    else:
        ids_to_delete = create_small_df(
            catalog.spark, zip(library_ids), columns(library_id="long")
        )
        changes = [
            *_build_library_deletes(ids_to_delete),
            *(Merge(table, drop=ids_to_delete) for table in related_tables),
        ]
    # Truncate the plan's input snapshots too, so the next plan update covers all remaining files.
    plan_truncates += [
        build_truncate(catalog, snapshot)
        for snapshot in PLAN_INPUTS.values()
        if snapshot in catalog
    ]
    marks = {
        "last_ids": catalog.last_ids(),
        "loaded_index": None,
        **build_new_plan_marks(catalog),
    }
    catalog.commit(*changes, *plan_truncates, marks=marks)


def drop_repeated_libraries(catalog: Catalog) -> DataFrame:
    """Delete libraries whose root was already imported, and return removed and remaining row counts per library."""
    libraries = integrity.flag_duplicate_libraries(catalog.libraries)
    counts_before = _row_counts(catalog, "entries_before", "members_before")
    duplicate_ids = libraries.filter(F.col("dropped") == 1).select("library_id")
    catalog.commit(
        *_build_library_deletes(duplicate_ids),
        marks={"last_ids": catalog.last_ids(), "loaded_index": None},
    )
    counts_after = _row_counts(catalog, "entries_left", "members_left")
    report = (
        libraries.join(counts_before, "library_id")
        .join(counts_after, "library_id", "left")
        .fillna(0)
    )
    return report.select(
        *libraries.columns,
        (F.col("entries_before") - F.col("entries_left")).alias("entries_removed"),
        (F.col("members_before") - F.col("members_left")).alias("members_removed"),
        "entries_left",
        "members_left",
    )


def _row_counts(catalog: Catalog, *count_cols: str) -> DataFrame:
    totals = integrity.compute_library_totals(
        catalog.libraries, catalog.entries, catalog.members
    )
    return totals.select("library_id", "entry_count", "member_count").toDF(
        "library_id", *count_cols
    )


def _build_library_deletes(ids_to_delete: DataFrame) -> list[Change]:
    child_deletes = [
        Merge(table, drop=ids_to_delete)
        for table in ("archive_members", "file_entries")
    ]
    return [*child_deletes, Merge("libraries", drop=ids_to_delete.toDF("id"))]


def audit_catalog(catalog: Catalog) -> DataFrame:
    """Write broken references, duplicate paths and stale plan rows to ``integrity_violations``.

    Raises ``CatalogError`` first if a table has a schema mismatch, a missing required value or a duplicate id.
    """
    run_concurrently(
        catalog.spark,
        [partial(_check_table, catalog, table) for table in CATALOG_TABLES],
    )
    with scratch_scope(catalog.spark):
        violations = integrity.find_integrity_violations(
            catalog.libraries, catalog.entries, catalog.members
        )
        if "delete_plan" in catalog:
            violations = violations.union(
                integrity.find_stale_plan_rows(catalog.plan, catalog.entries)
            )
        return rebuild_table(catalog, "integrity_violations", violations)


def _check_table(catalog: Catalog, table: str) -> None:
    if paths := catalog.tables[table].paths:
        stored_df = catalog.spark.read.option("mergeSchema", True).parquet(
            *map(escape_glob_path, paths)
        )
        integrity.check_schema(table, stored_df.schema, CATALOG_TABLES[table])
        integrity.check_rows(table, stored_df, CATALOG_TABLES[table])


def relink_members(catalog: Catalog) -> DataFrame:
    """Link each member to its archive's file entry, and return the members with their ``link_state``."""
    with scratch_scope(catalog.spark):
        staged = catalog.stage(
            "archive_members", members.link_members(catalog.members, catalog.entries)
        )
    catalog.commit(
        Attach("archive_members", staged.paths, CATALOG_TABLES["archive_members"])
    )
    return staged.read(catalog.spark)


def store_listing_members(store: Store, listings: DataFrame) -> DataFrame:
    """Write the members of successful listings to ``listing_members``, and the failures to ``failed_listings``."""
    store.commit(
        Replace(
            "listing_members", parse_listing_members(ensure_min_partitions(listings))
        ),
        Replace("failed_listings", get_failed_listings(listings)),
    )
    return store.read("listing_members")


def merge_listings(catalog: Catalog, listings: DataFrame) -> None:
    """Replace the members of each listed archive with the files in its latest successful listing.

    ``merged_listings`` tracks the last listing merged per archive. An archive is only updated again by a newer listing.
    """
    with scratch_scope(catalog.spark):
        latest = members.get_latest_listings(listings)
        if "merged_listings" in catalog:
            listing_version = F.struct("listed_at", "listing_id")
            merged_versions = catalog.read("merged_listings").select(
                *ARCHIVE_KEY, listing_version.alias("merged")
            )
            is_newer = F.isnull("merged") | (listing_version > F.col("merged"))
            latest = (
                latest.join(merged_versions, ARCHIVE_KEY, "left")
                .filter(is_newer)
                .drop("merged")
            )
        latest, last_ids = run_concurrently(
            catalog.spark, [partial(materialize, latest), catalog.last_ids]
        )
        files = parse_listing_members(
            ensure_min_partitions(listings).join(latest, "listing_id", "left_semi")
        ).filter(is_file())
        new_members = assign_ids(
            files.select(*ARCHIVE_KEY, "member_path", "member_size"),
            start=last_ids["archive_members"] + 1,
        )
        last_ids["archive_members"] += new_members.count()
        catalog.commit(
            Merge("archive_members", add=new_members, drop=latest.select(*ARCHIVE_KEY)),
            build_upsert("merged_listings", latest, ARCHIVE_KEY),
            marks={"last_ids": last_ids},
        )
