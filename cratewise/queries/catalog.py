"""Queries for catalog validation and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.functions.catalog import ARCHIVE_KEY
from cratewise.operators import integrity
from cratewise.plans import loading, maintenance
from cratewise.queries.collection import (
    read_table,
    read_tables,
    create_scratch_store,
    create_working_catalog,
)
from cratewise.schemas import CATALOG_TABLES


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each library with its file and member counts, as a post-load check."""
    overview = integrity.build_catalog_overview(
        *read_tables(spark, data_dir, *CATALOG_TABLES)
    )
    return overview.select(
        "library_id",
        "name",
        "root_path",
        "note",
        "created_at",
        "entry_count",
        "member_count",
    )


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the catalog for referential integrity violations and duplicate paths."""
    return maintenance.audit_catalog(create_working_catalog(spark, data_dir))


def import_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending CSV imports and quarantine every field that would cause a load to fail."""
    return loading.check_imports(
        create_scratch_store(spark), read_table(spark, data_dir, "csv_imports")
    )


def drop_repeated_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop libraries whose root path was already imported, along with their files and members."""
    return maintenance.drop_repeated_libraries(create_working_catalog(spark, data_dir))


def link_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate each member's foreign key to its archive's file entry."""
    linked = maintenance.relink_members(create_working_catalog(spark, data_dir))
    return linked.select("id", *ARCHIVE_KEY, "archive_entry_id", "link_state")


def listing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored text listings of archives into member rows and quarantine failed listings."""
    members = maintenance.store_listing_members(
        create_scratch_store(spark), read_table(spark, data_dir, "archive_listings")
    )
    member_cols = [
        "member_path",
        "member_ext",
        "member_size",
        "is_dir",
        "is_encrypted",
        "method",
    ]
    return members.select("listing_id", "member_no", "archive_full_path", *member_cols)


def listing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored listings into the member table and return every member with its source."""
    catalog = create_working_catalog(spark, data_dir)
    maintenance.merge_listings(catalog, read_table(spark, data_dir, "archive_listings"))
    old_id = F.when(F.col("listing_id").isNull(), F.col("id"))
    merged = catalog.members.join(catalog.read("merged_listings"), ARCHIVE_KEY, "left")
    return merged.select(
        old_id.alias("old_id"), "listing_id", *ARCHIVE_KEY, "member_path", "member_size"
    )
