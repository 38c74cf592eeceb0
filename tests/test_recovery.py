"""Tests for file recovery planning, using simulated deletions and corruption."""

from cratewise.operators.approvals import ApprovalRule
from cratewise.plans import cleanup
from cratewise.plans.cleanup import CleanupPolicy
from tests.helpers import (
    make_entry,
    make_table_df,
    make_library,
    list_local_files,
    make_catalog,
    make_member,
    run_command,
    values,
)


def test_recovery_selects_nearest_intact_source_for_each_lost_file(spark, tmp_path):
    def make_other_drive_entry(*args):
        return make_entry(*args, library_id=2, root="/bb")

    files = [
        make_entry(1, "keeper", 1, "k"),
        make_other_drive_entry(2, "x/far copy", 1, "k"),
        make_entry(3, "x/near copy", 1, "k"),
        make_entry(4, "x/approved", 1, "k"),
        make_entry(5, "rotten", 2, "R", mtime=1.0, hash_algo="md5"),
        make_entry(6, "deleted.zip", 9, "z1"),
        make_other_drive_entry(7, "sound.zip", 9, "z2"),
        make_entry(8, "unhashed", 3, None),
    ]
    members = [
        make_member(1, "/aa/deleted.zip", "r", 2, hash_value="r"),
        make_member(2, "/bb/uncatalogued.zip", "r", 2, library_id=2, hash_value="r"),
        make_member(3, "/bb/sound.zip", "in/r", 2, library_id=2, hash_value="r"),
    ]
    files = [{"mtime": 1.0, **file} for file in files]
    tables = {
        "libraries": [make_library(1, "/aa"), make_library(2, "/bb")],
        "file_entries": files,
        "archive_members": members,
    }
    catalog = make_catalog(spark, tmp_path / "catalog", **tables)
    cleanup.rebuild_plan(
        catalog, CleanupPolicy(approval_rules=[ApprovalRule("spares", root="/aa")])
    )
    deletion_events = [
        {"event_id": entry_id, "entry_id": entry_id} for entry_id in (1, 4, 6, 8, 99)
    ]
    cleanup.merge_outcomes(
        catalog, make_table_df(spark, "deletion_log", deletion_events[:1])
    )
    sighting_rows = [
        {**files[2], "scan_no": 1},
        {**files[4], "scan_no": 1, "hash_value": "other"},
    ]
    for table, rows in (
        ("deletion_log", deletion_events[1:]),
        ("scan_sightings", sighting_rows),
    ):
        make_table_df(spark, table, rows).write.parquet(str(tmp_path / table))

    run_command(
        spark,
        "recover",
        catalog.path,
        tmp_path / "deletion_log",
        tmp_path / "scan_sightings",
    )
    catalog.refresh()
    assert values(
        catalog.read("restore_lists"),
        "source_library_id",
        "source_path",
        "member_path",
        "target_path",
    ) == [
        (1, "/aa/x/near copy", None, "/aa/keeper"),
        (2, "/bb/sound.zip", "in/r", "/aa/rotten"),
    ]
    assert (
        len(
            list_local_files(
                catalog.location("restore_lists"), "source_library_id=*/*.csv"
            )
        )
        == 2
    )
    assert values(catalog.read("unrecoverable_files"), "entry_id", "remedy") == [
        (6, "lost"),
        (8, "unknown"),
    ]
    assert values(
        catalog.read("endangered_sources"), "entry_id", "files_to_restore"
    ) == [(3, 1)]
