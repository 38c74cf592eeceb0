"""Tests that catalog maintenance jobs are atomic, idempotent and keep related tables consistent."""

import pytest
from pyspark.sql import functions as F

from cratewise.operators.integrity import CatalogError
from cratewise.plans import maintenance, refreshing
from cratewise.queries.collection import read_table, create_working_catalog
from cratewise.schemas import CATALOG_TABLES
from cratewise.sources.catalog import Catalog
from cratewise.sources.store import Replace, Store
from tests.helpers import (
    NEW_YEAR,
    assert_same_rows,
    bag,
    make_entry,
    make_table_df,
    make_library,
    make_catalog,
    make_member,
    fail_before_commit,
    values,
)

JOBS = {
    "rescans": lambda catalog, read: refreshing.merge_rescans(
        catalog, read("scan_sightings"), "\\"
    ),
    "listings": lambda catalog, read: maintenance.merge_listings(
        catalog, read("archive_listings")
    ),
    "links": lambda catalog, read: maintenance.relink_members(catalog),
    "repeated libraries": lambda catalog, read: maintenance.drop_repeated_libraries(
        catalog
    ),
}


def content(catalog):
    return {
        table: bag(Catalog(catalog.spark, catalog.path).read(table))
        for table in CATALOG_TABLES
    }


@pytest.fixture
def catalog(spark, tmp_path):
    names = ["same.zip", "grown.zip", "gone.zip", "locked.zip"]
    return make_catalog(
        spark,
        tmp_path,
        libraries=[make_library(1, "/aa"), make_library(2, "/bb")],
        file_entries=[
            make_entry(entry_id, name, mtime=1.0)
            for entry_id, name in enumerate(names, 1)
        ]
        + [make_entry(9, "other.zip", library_id=2, root="/bb")],
        archive_members=[
            make_member(member_id, f"/aa/{name}", "x")
            for member_id, name in enumerate(names, 1)
        ]
        + [make_member(9, "/bb/other.zip", "x", library_id=2)],
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_is_atomic_and_idempotent(spark, odd_dir, job):
    def run_job():
        JOBS[job](catalog, lambda table: read_table(spark, odd_dir, table))

    catalog = create_working_catalog(spark, odd_dir)
    before = content(catalog)
    with fail_before_commit():
        run_job()
    assert content(catalog) == before
    run_job()
    after = content(catalog)
    assert after != before
    maintenance.audit_catalog(catalog)
    run_job()
    assert content(catalog) == after
    assert content(create_working_catalog(spark, odd_dir)) == before


def test_rescan_derives_columns_for_new_entries_and_drops_stale_members(spark, catalog):
    overrides_by_name = {
        "same.zip": {},
        "grown.zip": {"size_bytes": 2},
        "locked.zip": {"error_msg": ""},
        "new/N.RAR": {},
    }
    defaults = {
        "library_id": 1,
        "scan_no": 1,
        "sighting_id": 1,
        "seen_at": NEW_YEAR,
        "size_bytes": 1,
        "mtime": 1.0,
    }
    rows = [
        {**defaults, "full_path": f"/aa/{name}", **overrides}
        for name, overrides in overrides_by_name.items()
    ]
    refreshing.merge_rescans(catalog, make_table_df(spark, "scan_sightings", rows))
    assert values(catalog.entries, "id", "hash_value") == [
        (1, "h"),
        (2, None),
        (4, "h"),
        (9, "h"),
        (10, None),
    ]
    inserted_df = catalog.entries.filter("id = 10")
    assert values(
        inserted_df, "parent_path", "name", "ext", "is_dir", "is_archive"
    ) == [("new", "N.RAR", "rar", 0, 1)]
    assert values(catalog.members, "id") == [1, 4, 9]


def test_relink_members_updates_only_archive_entry_id(catalog):
    before_df = catalog.members
    maintenance.relink_members(catalog)
    assert_same_rows(
        catalog.members, before_df.withColumn("archive_entry_id", F.col("id"))
    )


def test_reset_preserves_schemas_and_id_high_water_marks(catalog):
    maintenance.reset_catalog(catalog, [2])
    assert [catalog.read(table).count() for table in CATALOG_TABLES] == [1, 4, 4]
    maintenance.reset_catalog(catalog)
    for table, schema in CATALOG_TABLES.items():
        assert (
            catalog.read(table).isEmpty()
            and catalog.read(table).schema == schema.toNullable()
        )
    assert catalog.last_ids() == {
        "libraries": 2,
        "file_entries": 9,
        "archive_members": 9,
    }


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda df: df.drop("name"), "lacks the columns name:string"),
        (
            lambda df: df.withColumn("size_bytes", F.lit("large")),
            "lacks the columns size_bytes:bigint",
        ),
        (lambda df: df.replace("gone.zip", None), "1 NULLs in name"),
        (lambda df: df.union(df.filter("id < 3")), "2 repeated ids"),
    ],
)
def test_audit_rejects_invalid_table(catalog, damage, complaint):
    catalog.commit(Replace("file_entries", damage(catalog.entries)))
    with pytest.raises(CatalogError, match=complaint):
        maintenance.audit_catalog(catalog)


def test_out_of_order_history_merges_match_full_rebuild(spark, odd_dir, tmp_path):
    sightings_df = read_table(spark, odd_dir, "scan_sightings")
    store = Store(spark, tmp_path / "merged")
    for batch_filter in (
        "scan_no < 5 AND sighting_id % 2 = 0",
        "scan_no > 2",
        "scan_no < 3",
    ):
        merged_df = refreshing.update_file_history(
            store, sightings_df.filter(batch_filter)
        )
    assert_same_rows(
        merged_df,
        refreshing.update_file_history(Store(spark, tmp_path / "whole"), sightings_df),
    )
