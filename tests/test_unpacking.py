"""Tests for resumable archive unpacking. The archives are synthetic, and some are deliberately corrupted."""

import hashlib
import os

import pytest

from cratewise.plans import scanning
from cratewise.plans.scanning import ScanOptions
from cratewise.plans.unpacking import hash_members_in_batches
from cratewise.sources.store import Store
from tests.helpers import run_command, fail_before_commit, values, write_files
from tests.packing import zip_bytes
from tests.test_portions import modify_preserving_size_and_mtime


def members(members_df):
    summary_df = members_df.selectExpr(
        "substring_index(full_path, '/', -1)", "coalesce(member_hash, listing_status)"
    )
    return sorted(map(tuple, summary_df.collect()))


def digest(content):
    return hashlib.sha256(content).hexdigest()


def test_interrupted_run_resumes_without_reopening_completed_archives(spark, tmp_path):
    contents = {f"{name}.zip": zip_bytes(("m", name.encode())) for name in "ab"}
    root = write_files(tmp_path / "root", {"0 empty.zip": zip_bytes(), **contents})
    with fail_before_commit(3):
        hash_members_in_batches(spark, [root], tmp_path / "out", portion_bytes=100)
    assert members(Store(spark, tmp_path / "out").read("listed_members")) == [
        ("a.zip", digest(b"a"))
    ]
    for name in ("0 empty.zip", "a.zip"):
        modify_preserving_size_and_mtime(root / name)
    store = hash_members_in_batches(spark, [root], tmp_path / "out", portion_bytes=100)
    assert members(store.read("listed_members")) == [
        ("a.zip", digest(b"a")),
        ("b.zip", digest(b"b")),
    ]
    assert (
        store.read("listed_archives").count() == 3
        and store.marks["archive_portions_left"] == 0
    )


def test_rerun_detects_changes_and_retries_failures(spark, tmp_path):
    def run_hash_members():
        run_command(spark, "hash-members", root, "--output", tmp_path / "out")
        return members(Store(spark, tmp_path / "out").read("listed_members"))

    archive_bytes = zip_bytes(("m", b"old"))
    root = write_files(
        tmp_path / "root",
        dict.fromkeys(["changed.zip", "flaky.zip", "gone.zip"], archive_bytes),
    )
    modify_preserving_size_and_mtime(root / "flaky.zip")
    assert ("flaky.zip", "damaged") in run_hash_members()

    mtime_ns = (root / "flaky.zip").stat().st_mtime_ns
    write_files(
        root, {"changed.zip": zip_bytes(("m", b"newer")), "flaky.zip": archive_bytes}
    )
    os.utime(root / "flaky.zip", ns=(mtime_ns, mtime_ns))
    (root / "gone.zip").unlink()
    expected = [("changed.zip", digest(b"newer")), ("flaky.zip", digest(b"old"))]
    assert run_hash_members() == expected
    root.rename(tmp_path / "unplugged")
    assert run_hash_members() == expected


@pytest.mark.parametrize(
    "hash_algo, portion_bytes", [(None, None), (None, 10**6), ("sha256", None)]
)
def test_hard_linked_archive_is_opened_once_per_format(
    spark, tmp_path, hash_algo, portion_bytes
):
    root = write_files(
        tmp_path / "root", {"b.zip": zip_bytes(("m", b"x"), ("n", b"x"))}
    )
    for name in ("a.bak", "a.tar", "c.ZIP"):
        (root / name).hardlink_to(root / "b.zip")
    options = ScanOptions(
        hash_algo, hash_members=bool(hash_algo), portion_bytes=portion_bytes
    )
    discovered_files = scanning.find_files(spark, [root], options)
    (root / "c.ZIP").unlink()
    files_df, members_df = scanning.read_files(
        discovered_files, options, Store(spark, tmp_path / "out")
    )
    hash_or_status = digest(b"x") if hash_algo else "ok"
    assert members(members_df) == [
        ("a.tar", "damaged"),
        *[("b.zip", hash_or_status)] * 2,
        *[("c.ZIP", hash_or_status)] * 2,
    ]
    assert values(files_df, "status") == ["file"] * 4
