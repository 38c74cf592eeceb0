"""Test that hard links to the same file add no savings and are never treated as a duplicate and its keeper."""

import hashlib
import os
from unittest import mock

import pytest

from cratewise.operators import duplicates, hard_links
from cratewise.operators.approvals import ApprovalRule
from cratewise.plans import (
    cleanup,
    combining,
    flows,
    hashing,
    refreshing,
    scanning,
    updating,
)
from cratewise.plans.cleanup import CleanupPolicy
from cratewise.plans.scanning import ScanOptions
from cratewise.schemas import columns
from cratewise.sources import tree
from cratewise.sources.store import Store
from cratewise.workspace import create_small_df
from tests.helpers import (
    make_entry,
    make_table_df,
    make_library,
    make_catalog,
    run_command,
    values,
    write_files,
)

POLICY = CleanupPolicy(
    approval_rules=[ApprovalRule("most", where="full_path != '/aa/d'")]
)

# Keeper a is hard-linked to b, duplicate c to d, and duplicate e to a path outside the root. f is a regular duplicate.
EXPECTED_PLAN = [
    ("a", 0, 0),
    ("b", 0, 0),
    ("c", 1, 5),
    ("d", 1, 0),
    ("e", 1, 0),
    ("f", 1, 5),
]


@pytest.fixture
def drive(tmp_path):
    drive = write_files(tmp_path / "drive", {f"aa/{name}": b"sound" for name in "acef"})
    for link, target in (("aa/b", "aa/a"), ("aa/d", "aa/c"), ("outside", "aa/e")):
        (drive / link).hardlink_to(drive / target)
    return drive


def collect_decisions(catalog):
    return [
        (path[4:], *rest)
        for path, *rest in values(
            catalog.plan, "full_path", "delete_flag", "bytes_to_free"
        )
    ]


def test_plan_counts_only_reclaimable_bytes(spark, drive, tmp_path):
    options = ScanOptions("md5", str(drive))
    catalog = flows.scan_and_plan(spark, ["/aa"], tmp_path / "flow", POLICY, options)
    assert collect_decisions(catalog) == EXPECTED_PLAN
    assert values(catalog.plan.filter("verify_flag = 1"), "full_path") == [
        "/aa/c",
        "/aa/e",
        "/aa/f",
    ]
    physical_files_df = hard_links.deduplicate_hard_links(
        catalog.entries, catalog.links
    )
    assert duplicates.compute_duplicate_savings(physical_files_df).first()[:4] == (
        4,
        20,
        3,
        15,
    )

    run_command(spark, "hard-links", catalog.path)
    catalog.refresh()
    assert values(
        catalog.read("physical_plan"),
        "rn",
        "role",
        "first_path",
        "link_count",
        "physical_copies",
    ) == [
        (1, "keeper", "/aa/a", 2, 4),
        (2, "keeper_link", "/aa/a", 2, 4),
        (3, "copy", "/aa/c", 2, 4),
        (4, "copy", "/aa/c", 2, 4),
        (5, "copy", "/aa/e", 2, 4),
        (6, "copy", "/aa/f", 1, 4),
    ]
    expected_savings = {
        "apparent_bytes": 25,
        "linked_bytes": 10,
        "pinned_bytes": 5,
        "real_bytes": 10,
        "approved_bytes": 5,
    }
    assert catalog.read("physical_savings").first().asDict() == expected_savings
    assert (
        collect_decisions(
            combining.combine_catalogs(spark, {"one": catalog}, tmp_path / "combined")
        )
        == EXPECTED_PLAN
    )

    (drive / "outside").unlink()
    (drive / "aa/g").hardlink_to(drive / "aa/f")
    refreshing.refresh_libraries(catalog, options=options)
    updating.update_plan(catalog, POLICY)
    assert collect_decisions(catalog) == [
        *EXPECTED_PLAN[:4],
        ("e", 1, 5),
        ("f", 1, 5),
        ("g", 1, 0),
    ]


def test_hard_linked_file_is_read_through_only_one_path(spark, drive, tmp_path):
    options = ScanOptions("md5", str(drive), portion_bytes=100)
    listing_df = scanning.find_files(spark, ["/aa"], options)
    for name in "bd":
        (drive / "aa" / name).unlink()
    for store in (None, Store(spark, tmp_path / "portions")):
        files_df, _ = scanning.read_files(listing_df, options, store)
        assert values(files_df, "name", "hash_value") == [
            (name, hashlib.md5(b"sound").hexdigest()) for name in "abcdef"
        ]


def test_verify_copies_detects_hard_link_cataloged_as_duplicate(spark, drive, tmp_path):
    entries = [
        make_entry(entry_id, name, 5, mtime=1.0)
        for entry_id, name in enumerate("abc", 1)
    ]
    catalog = make_catalog(
        spark,
        tmp_path / "catalog",
        libraries=[make_library(1, "/aa")],
        file_entries=entries,
    )
    cleanup.rebuild_plan(catalog, POLICY)
    verdicts_df = hashing.verify_copies(catalog, str(drive))
    assert values(verdicts_df, "entry_id", "verdict", "verified_bytes") == [
        (2, "same_file", 0),
        (3, "identical", 5),
    ]
    cleanup.export_deletion_lists(
        catalog,
        make_table_df(
            spark, "scan_sightings", [{**entry, "scan_no": 1} for entry in entries]
        ),
    )
    assert values(catalog.read("deletion_lists"), "full_path") == ["/aa/c"]


def test_find_linked_files_detects_volume_mounted_twice(spark):
    rows = [
        ("/m", "/m/a", "file", "v:1", 1),
        ("/n", "/n/a", "file", "v:1", 1),
        ("/m", "/m/in/b", "file", "v:2", 1),
        ("/m/in", "/m/in/b", "file", "v:2", 1),
        ("/m", "/m/to b", "link", "v:2", 1),
        ("/o", "/o/a", "file", "w:1", 1),
        *(("s3://x", f"s3://x/{name}", "file", None, None) for name in "ab"),
    ]
    schema = columns(
        root_path="string",
        full_path="string",
        status="string",
        file_id="string",
        link_count="long",
    )
    assert values(
        hard_links.find_linked_files(create_small_df(spark, rows, schema)), "full_path"
    ) == ["/m/a", "/n/a"]


def test_volume_id_falls_back_to_mount_point_without_fsid(drive):
    with mock.patch.object(os, "statvfs", return_value=mock.Mock(f_fsid=0)):
        volume_id = tree._get_volume_id(str(drive / "aa/a"))
    assert os.path.ismount(volume_id) and drive.is_relative_to(volume_id)
