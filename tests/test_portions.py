"""Tests for resumable batch hashing and scan roots specified as URIs."""

import hashlib
import os

import pytest

from cratewise.plans import flows, hashing, scanning
from cratewise.plans.portions import hash_in_batches
from cratewise.plans.scanning import ScanOptions
from cratewise.sources.store import Store
from cratewise.sources.tree import scan_tree
from tests.helpers import (
    assert_same_rows,
    make_entry,
    make_catalog,
    run_command,
    fail_before_commit,
    values,
    write_files,
)
from tests.packing import tar_bytes, zip_bytes

FILES = {
    ".hidden": b"h" * 60,
    "_d/a": b"a" * 60,
    "_d/empty": b"",
    "b %20+#?音": b"b" * 250,
    "c/c/c": b"c" * 30,
}


@pytest.fixture
def root(tmp_path):
    return write_files(tmp_path / "my root+", FILES)


def hashes(store):
    rows = values(
        store.read("file_hashes").filter("status = 'file'"),
        "root_path",
        "full_path",
        "hash_value",
    )
    return [(path[len(root) + 1 :], digest) for root, path, digest in rows]


def expected_hashes(files, algorithm="sha256"):
    return [
        (name, hashlib.new(algorithm, content).hexdigest())
        for name, content in sorted(files.items())
    ]


def modify_preserving_size_and_mtime(path):
    """Overwrite a file but keep its size and mtime, so the change is detectable only by rereading it."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize("commit, finished", [(1, 0), (2, 0), (3, 2), (4, 4)])
def test_resumed_run_reads_only_unhashed_files(spark, root, tmp_path, commit, finished):
    with fail_before_commit(commit):
        hash_in_batches(spark, [root], tmp_path / "out", portion_bytes=100)
    interrupted_store = Store(spark, tmp_path / "out")
    committed_hashes = (
        hashes(interrupted_store) if "file_hashes" in interrupted_store else []
    )
    assert committed_hashes == expected_hashes(FILES)[:finished]
    for name, _ in committed_hashes:
        modify_preserving_size_and_mtime(root / name)
    store = hash_in_batches(spark, [root.as_uri()], tmp_path / "out", portion_bytes=100)
    assert hashes(store) == expected_hashes(FILES) and store.marks["portions_left"] == 0
    assert values(store.read("file_hashes"), "portion_no") == [1, 1, 2, 2, 3]


def test_incremental_run_detects_added_modified_and_deleted_files(
    spark, root, tmp_path
):
    def run_hash_command(*options):
        run_command(spark, "hash", root, "--output", tmp_path / "out", *options)
        return Store(spark, tmp_path / "out")

    (root / "late").symlink_to("new")
    assert values(
        run_hash_command().read("file_hashes").filter("hash_value IS NULL"),
        "status",
        "portion_no",
    ) == [("error", None)]
    (root / ".hidden").unlink()
    changes = {"new": b"n", "_d/a": b"A" * 60}
    write_files(root, changes)
    store = run_hash_command()
    current_files = {
        name: content
        for name, content in (FILES | changes).items()
        if name != ".hidden"
    }
    assert hashes(store) == expected_hashes(current_files)
    expected_runs = [(None, "link"), *[(1, "file")] * 3, *[(2, "file")] * 2]
    assert values(store.read("file_hashes"), "run_no", "status") == expected_runs
    assert hashes(run_hash_command("--hash", "md5")) == expected_hashes(
        current_files, "md5"
    )

    root.rename(tmp_path / "unplugged")
    assert hashes(store := run_hash_command("--hash", "md5")) == expected_hashes(
        current_files, "md5"
    )
    assert values(
        store.read("file_hashes").filter("status = 'error'"), "full_path"
    ) == [str(root)]


def test_resumed_batched_scan_matches_unbatched_index(spark, root, tmp_path):
    write_files(root, {"p.zip": zip_bytes(("m", b"abc"))})
    unbatched_index = scanning.scan_index(
        spark, [root], tmp_path / "plain", ScanOptions("md5", hash_members=True)
    )
    options = ScanOptions("md5", hash_members=True, portion_bytes=300)
    with fail_before_commit(3):
        scanning.scan_index(spark, [root], tmp_path / "out", options)
    modify_preserving_size_and_mtime(root / ".hidden")
    resumed_index = scanning.scan_index(spark, [root], tmp_path / "out", options)
    for table in ("entries", "members", "scan_summary"):
        assert_same_rows(resumed_index.read(table), unbatched_index.read(table))


def test_interrupted_backfill_preserves_hashes_from_committed_batches(
    spark, root, tmp_path
):
    files = [
        make_entry(entry_id, name, len(FILES[name]), None, root=str(root))
        for entry_id, name in enumerate(FILES)
    ]
    catalog = make_catalog(spark, tmp_path / "catalog", file_entries=files)
    with fail_before_commit(2):
        hashing.backfill_hashes(catalog, all_files=True, portion_bytes=100)
    modify_preserving_size_and_mtime(root / ".hidden")
    report_df = hashing.backfill_hashes(catalog, all_files=True, portion_bytes=100)
    assert values(report_df, "id", "outcome") == list(
        enumerate(["present"] * 2 + ["hashed"] * 3)
    )
    assert values(catalog.entries, "hash_value") == sorted(
        digest for _, digest in expected_hashes(FILES, "md5")
    )


def test_uri_scan_matches_mounted_scan(spark, root):
    # PyArrow's "local" scheme exercises the cloud storage code path without requiring a server.
    metadata_cols = ["status", "size_bytes", "mtime_micros"]
    mounted_df = scan_tree(spark, [root]).selectExpr(
        "'local://' || root_path", "'local://' || full_path", *metadata_cols
    )
    assert_same_rows(
        scan_tree(spark, [f"local://{root}"], steps=1).select(
            "root_path", "full_path", *metadata_cols
        ),
        mounted_df,
    )
    expected_status_by_root = {
        f"local://{root}/.hidden": "file",
        f"local://{root}/gone": "error",
        "unknown://drive/a": "error",
    }
    assert (
        dict(
            values(
                scan_tree(spark, list(expected_status_by_root)), "full_path", "status"
            )
        )
        == expected_status_by_root
    )


def test_files_under_uri_are_hashed_listed_planned_and_compared(spark, root, tmp_path):
    large_content = os.urandom(9_000_000)
    archives = {
        "p.zip": zip_bytes(("m", b"abc")),
        "t.tgz": tar_bytes(("n", b"abc"), mode="w:gz"),
    }
    write_files(root, {"z": large_content, "c/y": large_content, **archives})
    catalog = flows.scan_and_plan(spark, [f"local://{root}"], tmp_path / "flow")
    assert (
        values(catalog.members, "member_path") == ["m", "n"]
        and catalog.entries.count() == len(FILES) + 4
    )
    assert set(values(catalog.plan, "hash_value")) == {
        hashlib.sha256(large_content).hexdigest()
    }
    assert values(hashing.verify_copies(catalog), "full_path", "verdict") == [
        (f"local://{root}/c/y", "identical")
    ]
