"""Tests that a stale plan never puts the last copy of a file on a deletion list."""

import random
import re
from datetime import timedelta

import pytest

from cratewise.operators import duplicates
from cratewise.operators.approvals import ApprovalRule
from cratewise.operators.preferences import Preference
from cratewise.plans import (
    cleanup,
    combining,
    hashing,
    maintenance,
    refreshing,
    updating,
)
from cratewise.plans.cleanup import CleanupPolicy
from cratewise.sources import known_files
from cratewise.sources.tasks import READ_CHUNK_BYTES
from tests.helpers import (
    NEW_YEAR,
    make_entry,
    make_table_df,
    make_library,
    make_catalog,
    make_member,
    values,
    write_files,
)

KEEPER = make_entry(1, "a", mtime=1.0)
COPY = make_entry(2, "b", mtime=1.0)


@pytest.fixture
def catalog(spark, tmp_path):
    catalog = make_catalog(
        spark,
        tmp_path / "catalog",
        libraries=[make_library(1, "/aa")],
        file_entries=[KEEPER, COPY],
    )
    cleanup.rebuild_plan(
        catalog, CleanupPolicy(approval_rules=[ApprovalRule("pair", group_size=2)])
    )
    return catalog


def sightings(spark, *files):
    return make_table_df(
        spark, "scan_sightings", [{**file, "scan_no": 1} for file in files]
    )


def make_deletion_event_df(spark, event_id, entry_id, error=None):
    row = {
        "event_id": event_id,
        "entry_id": entry_id,
        "ts": NEW_YEAR + timedelta(event_id),
        "error_msg": error,
    }
    return make_table_df(spark, "deletion_log", [row])


@pytest.mark.parametrize(
    "keeper_now, fate",
    [([{**KEEPER, "mtime": 2.0, "hash_value": "other"}], "changed"), ([], "gone")],
)
def test_deletion_lists_exclude_last_copy_after_rescan_merge(
    spark, catalog, keeper_now, fate
):
    sightings_df = sightings(spark, COPY, *keeper_now)
    refreshing.merge_rescans(catalog, sightings_df)
    assert values(cleanup.audit_plan(catalog), "entry_id", "violation") == [
        (1, f"entry_{fate}"),
        (2, f"keeper_{fate}"),
    ]
    assert values(cleanup.export_deletion_lists(catalog, sightings_df), "verdict") == [
        "unsafe"
    ]
    assert catalog.read("deletion_lists").isEmpty()


def test_deletion_lists_exclude_copy_of_deleted_keeper(spark, catalog):
    sightings_df = sightings(spark, KEEPER, COPY)
    assert values(cleanup.export_deletion_lists(catalog, sightings_df), "verdict") == [
        "safe"
    ]
    cleanup.merge_outcomes(catalog, make_deletion_event_df(spark, 1, entry_id=1))
    assert values(cleanup.release_deletions(catalog, sightings_df), "state") == [
        "keeper_deleted"
    ]
    assert (
        values(catalog.read("held_back"), "entry_id") == [2]
        and catalog.read("deletion_lists").isEmpty()
    )
    assert values(cleanup.export_deletion_lists(catalog, sightings_df), "verdict") == [
        "unsafe"
    ]


def test_deletion_lists_exclude_copy_that_differs_on_disk(spark, catalog, tmp_path):
    (tmp_path / "aa").mkdir()
    for name in "ab":
        (tmp_path / "aa" / name).write_text(name)
    assert values(hashing.verify_copies(catalog, str(tmp_path)), "verdict") == [
        "different"
    ]
    assert values(
        cleanup.release_deletions(catalog, sightings(spark, KEEPER, COPY)), "state"
    ) == ["unsafe"]


def make_folder_policy(folder):
    return CleanupPolicy(
        [Preference(1, f"/aa/{folder}")], [ApprovalRule("all", root="/aa")]
    )


def test_content_mismatch_persists_across_plans_until_entry_changes_or_is_reverified(
    spark, tmp_path
):
    files = [
        make_entry(entry_id, f"{folder}/f", mtime=1.0)
        for entry_id, folder in enumerate("xyz", 1)
    ]
    write_files(tmp_path / "aa", {"x/f": b"1", "y/f": b"1", "z/f": b"2"})
    catalog = make_catalog(
        spark,
        tmp_path / "catalog",
        libraries=[make_library(1, "/aa")],
        file_entries=files,
    )

    def export_and_get_verdicts():
        return values(
            cleanup.export_deletion_lists(catalog, sightings(spark, *files)),
            "entry_id",
            "verdict",
        )

    cleanup.rebuild_plan(catalog, make_folder_policy("x"))
    hashing.verify_copies(catalog, str(tmp_path))
    cleanup.rebuild_plan(catalog, make_folder_policy("x"))
    assert export_and_get_verdicts() == [(2, "safe"), (3, "unsafe")]
    cleanup.rebuild_plan(catalog, make_folder_policy("y"))
    assert export_and_get_verdicts() == [(1, "safe"), (3, "unsafe")]

    (tmp_path / "aa/z/f").write_bytes(b"1")
    hashing.verify_copies(catalog, str(tmp_path))
    assert catalog.read("deletion_lists").isEmpty() and export_and_get_verdicts() == [
        (1, "safe"),
        (3, "safe"),
    ]
    files[2]["mtime"] = 2.0
    refreshing.merge_rescans(catalog, sightings(spark, *files))
    cleanup.rebuild_plan(catalog, make_folder_policy("x"))
    assert export_and_get_verdicts() == [(2, "safe"), (3, "safe")]


def test_deletion_lists_contain_only_currently_approved_entries_after_each_job(
    spark, tmp_path
):
    rng = random.Random(4)
    files = [
        make_entry(i, f"{'xyz'[i % 3]}/{i}", digest=f"h{i // 3}", mtime=1.0)
        for i in range(24)
    ]
    catalog = make_catalog(
        spark, tmp_path, libraries=[make_library(1, "/aa")], file_entries=files
    )

    def reject_deletion(row):
        action = {
            "action_id": 1,
            "entry_id": row.entry_id,
            "verdict": "reject",
            "acted_at": NEW_YEAR,
        }
        cleanup.merge_decisions(
            catalog, make_table_df(spark, "review_actions", [action])
        )

    def rescan_without_keeper(row):
        files[:] = [file for file in files if file["id"] != row.keeper_entry_id]
        refreshing.merge_rescans(catalog, sightings(spark, *files))
        assert row.entry_id not in values(catalog.read("deletion_lists"), "entry_id")
        updating.update_plan(catalog, make_folder_policy("x"))

    def promote_to_keeper(row):
        cleanup.rebuild_plan(catalog, make_folder_policy(row.full_path.split("/")[2]))

    def delete_keeper(row):
        cleanup.merge_outcomes(
            catalog, make_deletion_event_df(spark, 1, row.keeper_entry_id)
        )

    cleanup.rebuild_plan(catalog, make_folder_policy("x"))
    for job in rng.sample(
        [reject_deletion, rescan_without_keeper, promote_to_keeper, delete_keeper], 4
    ):
        cleanup.export_deletion_lists(catalog, sightings(spark, *files))
        listed_ids = set(values(catalog.read("deletion_lists"), "entry_id"))
        approved_by_id = {
            row.entry_id: row
            for row in catalog.plan.filter("verify_flag = 1 AND is_keep = 0").collect()
        }
        assert listed_ids <= set(approved_by_id)
        job(row := approved_by_id[rng.choice(sorted(listed_ids))])
        assert row.entry_id not in values(catalog.read("deletion_lists"), "entry_id")


def test_reset_clears_deletion_lists_and_plan(spark, catalog):
    cleanup.export_deletion_lists(catalog, sightings(spark, KEEPER, COPY))
    maintenance.reset_catalog(catalog, [1])
    assert catalog.read("deletion_lists").isEmpty() and catalog.plan.isEmpty()


def test_incremental_log_merges_handle_replayed_and_out_of_order_events(spark, catalog):
    for batch_df in (
        make_deletion_event_df(spark, 1, 2),
        make_deletion_event_df(spark, 2, 2, "already gone"),
        make_deletion_event_df(spark, 1, 2),
    ):
        cleanup.merge_outcomes(catalog, batch_df)
    for action_id, verdict in ((2, "approve"), (1, "reject")):
        action = {
            "action_id": action_id,
            "entry_id": 2,
            "verdict": verdict,
            "acted_at": NEW_YEAR,
        }
        cleanup.merge_decisions(
            catalog, make_table_df(spark, "review_actions", [action])
        )
    copy_row = catalog.plan.filter("entry_id = 2").first()
    assert (copy_row.attempts, copy_row.error_msg, copy_row.verify_flag) == (
        2,
        "already gone",
        1,
    ) and copy_row.deleted_at


def test_combine_catalogs_ranks_with_source_separators_and_preserves_member_links(
    spark, catalog, tmp_path
):
    windows_catalog = make_catalog(
        spark,
        tmp_path / "windows",
        libraries=[make_library(1, "W:\\")],
        file_entries=[make_entry(1, "best/deep/c.zip", root="W:", sep="\\")],
        archive_members=[
            make_member(1, "W:\\best\\deep\\c.zip", "x", archive_entry_id=1)
        ],
    )
    policy = CleanupPolicy([Preference(1, subtree="w:\\best")])
    combined = combining.combine_catalogs(
        spark, {"posix": catalog, "windows": windows_catalog}, tmp_path / "both", policy
    )
    ranked_rows = values(
        combining.with_source_ids(combined.plan, combined), "rn", "catalog", "entry_id"
    )
    assert ranked_rows == [(1, "windows", 1), (2, "posix", 1), (3, "posix", 2)]
    assert values(combined.members, "library_id", "archive_entry_id") == [(2, 3)]


def test_consolidation_avoids_path_collisions_and_reports_skipped_files(
    spark, tmp_path
):
    target_files = [
        make_entry(1, "A.wav", root="/cc", library_id=2),
        make_entry(2, "a~3.wav", root="/cc", library_id=2),
    ]
    files = [
        *target_files,
        make_entry(3, "a.wav", 7, "new"),
        make_entry(4, "copy"),
        make_entry(5, "unhashed", digest=None),
    ]
    catalog = make_catalog(
        spark,
        tmp_path,
        libraries=[make_library(1, "/aa"), make_library(2, "/cc")],
        file_entries=files,
    )
    combining.plan_consolidation(catalog, "/cc")
    assert values(catalog.read("copy_lists"), "full_path", "target_path") == [
        ("/aa/a.wav", "/cc/a~~3.wav")
    ]
    assert [tuple(row) for row in catalog.read("consolidation_summary").collect()] == [
        (1, 1, 7, 1)
    ]
    assert combining.plan_consolidation(catalog, "/unknown").isEmpty()


def test_compare_files_reads_all_bytes_and_rejects_symlinks(tmp_path):
    body = b"x" * 2 * READ_CHUNK_BYTES
    for name, content in {
        "copy": body,
        "same": body,
        "late": body[:-1] + b"y",
        "longer": body + b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "link").symlink_to("copy")
    (tmp_path / "folder").symlink_to(".")
    keeper_paths = ["/same", "/late", "/longer", "/link", "/folder/copy", "/gone"]
    verdicts = [
        known_files._compare_files(str(tmp_path), "/copy", keeper_path)
        for keeper_path in keeper_paths
    ]
    assert verdicts == [
        ("identical", len(body)),
        *[("different", 0)] * 2,
        *[("keeper_unavailable", 0)] * 3,
    ]


def test_most_duplicated_hashes_uses_partial_aggregation_before_shuffle(catalog):
    physical_plan = (
        duplicates.get_most_duplicated_hashes(catalog.entries, catalog.libraries)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", physical_plan)
    assert (
        shuffle_inputs
        and all("partial_" in node for node in shuffle_inputs)
        and "full_path" not in physical_plan
    )
