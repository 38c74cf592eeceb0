"""End-to-end tests from directory scan to approved plan, using the Python API and the CLI."""

import json
from unittest import mock

import pytest

from cratewise import cli
from cratewise.operators.approvals import ApprovalRule
from cratewise.operators.preferences import Preference
from cratewise.plans import flows, maintenance, refreshing
from cratewise.plans.cleanup import CleanupPolicy
from cratewise.plans.scanning import ScanOptions, scan_index
from cratewise.sources.catalog import Catalog, create_catalog
from cratewise.sources.store import Store
from tests.helpers import (
    NEW_YEAR,
    make_entry,
    make_table_df,
    make_library,
    make_catalog,
    fail_before_commit,
    values,
)
from tests.packing import zip_bytes

FILES = {
    "aa/song.mp3": b"abc",
    "aa/x/1": b"",
    "aa/x/2": b"",
    "aa/p.zip": zip_bytes(("m", b"")),
    "cleaned/a/b/song": b"abc",
}
ROOTS = ["/aa", "/cleaned"]
POLICY = CleanupPolicy(
    [Preference(1, subtree="/cleaned")],
    [ApprovalRule("trusted", keeper_root="/cleaned")],
)
EXPECTED_DECISIONS = [
    ("/aa/song.mp3", 1, 1),
    ("/aa/x/1", 0, 0),
    ("/aa/x/2", 1, 0),
    ("/cleaned/a/b/song", 0, 0),
]


@pytest.fixture
def drive(tmp_path):
    for name, content in FILES.items():
        (tmp_path / "drive" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drive" / name).write_bytes(content)
    (tmp_path / "drive/cleaned/a/link").symlink_to("b/song")
    return tmp_path / "drive"


def collect_decisions(catalog):
    return values(catalog.plan, "full_path", "delete_flag", "verify_flag")


def test_scan_and_plan_resumes_after_each_failure_without_modifying_files(
    spark, drive, tmp_path
):
    def run_flow():
        return flows.scan_and_plan(
            spark, ROOTS, tmp_path / "flow", POLICY, ScanOptions("md5", str(drive))
        )

    def snapshot_files():
        return {
            path: (path.stat().st_mtime_ns, path.is_file() and path.read_bytes())
            for path in drive.rglob("*")
        }

    before = snapshot_files()
    for _ in range(4):
        with fail_before_commit(2):
            run_flow()
    catalog = run_flow()
    assert (
        Store(spark, tmp_path / "flow/index").version,
        catalog.version,
        run_flow().version,
    ) == (1, 4, 4)
    assert collect_decisions(catalog) == EXPECTED_DECISIONS
    assert values(catalog.read("review_list"), "full_path") == [
        "/aa/song.mp3",
        "/aa/x/2",
    ]
    assert tuple(catalog.read("approved_totals").first()) == (1, 3)
    assert snapshot_files() == before


def test_reindex_after_failure_yields_same_rows_with_new_ids(spark, drive, tmp_path):
    catalog = make_catalog(
        spark,
        tmp_path / "catalog",
        libraries=[make_library(7, "/old")],
        file_entries=[make_entry(50, "old")],
    )
    options = ScanOptions(mount=str(drive))
    with fail_before_commit(3):
        flows.reindex(catalog, ROOTS, options)
    for first_library_id, first_entry_id in ((8, 51), (10, 57)):
        flows.reindex(catalog, ROOTS, options)
        assert values(catalog.libraries, "id", "root_path") == list(
            enumerate(ROOTS, first_library_id)
        )
        assert values(catalog.entries, "id") == list(
            range(first_entry_id, first_entry_id + 6)
        )
        assert (
            catalog.members.count() == 1
            and catalog.entries.filter("mtime IS NULL").isEmpty()
        )


def test_refresh_reads_only_changed_files_and_preserves_offline_library(
    spark, drive, tmp_path
):
    catalog = flows.scan_and_plan(
        spark, ROOTS, tmp_path / "flow", POLICY, ScanOptions("md5", str(drive))
    )
    assert maintenance.audit_catalog(catalog).isEmpty()
    (drive / "aa/x/1").unlink()
    (drive / "aa/x/2").write_bytes(b"grown")
    (drive / "aa/p.zip").write_bytes(zip_bytes(("repacked", b"")))
    (drive / "aa/x/new.zip").write_bytes(zip_bytes(("fresh", b"")))
    (drive / "cleaned").rename(drive / "unplugged")
    for _ in range(2):
        refreshing.refresh_libraries(catalog, [1, 2], ScanOptions("sha1", str(drive)))
        assert values(catalog.entries, "full_path", "hash_algo") == [
            ("/aa/p.zip", "sha1"),
            ("/aa/song.mp3", "md5"),
            ("/aa/x/2", "sha1"),
            ("/aa/x/new.zip", "sha1"),
            ("/cleaned/a/b/song", "md5"),
            ("/cleaned/a/link", None),
        ]
        assert values(catalog.members, "member_path") == ["fresh", "repacked"]
        assert values(catalog.members, "id") == [2, 3]
    violations = values(maintenance.audit_catalog(catalog), "table_name", "violation")
    assert violations == [
        ("delete_plan", "changed_entry"),
        ("delete_plan", "unknown_entry"),
    ]


def test_refresh_preserves_entries_under_inaccessible_paths(spark, drive, tmp_path):
    (drive / "aa/unreadable").symlink_to("nowhere")
    entries = [
        make_entry(1, "unreadable/a/b"),
        make_entry(2, "unreadable too"),
        make_entry(3, "a/b", library_id=2, root="W:", sep="\\"),
    ]
    libraries = [make_library(1, "/aa"), make_library(2, "W:")]
    catalog = make_catalog(
        spark, tmp_path / "catalog", libraries=libraries, file_entries=entries
    )
    refreshing.refresh_libraries(catalog, options=ScanOptions(mount=str(drive)))
    assert values(catalog.entries, "id") == [1, 3, 4, 5, 6, 7]


def test_refresh_of_empty_mount_point_preserves_entries_unless_emptying_is_allowed(
    spark, tmp_path
):
    (tmp_path / "drive/aa").mkdir(parents=True)
    catalog = make_catalog(
        spark,
        tmp_path / "catalog",
        libraries=[make_library(1, "/aa")],
        file_entries=[make_entry(1, "a")],
    )
    options = ScanOptions(mount=str(tmp_path / "drive"))
    refreshing.refresh_libraries(catalog, options=options)
    assert (
        values(catalog.entries, "id")
        == [1]
        == values(catalog.read("detached_libraries"), "library_id")
    )
    refreshing.refresh_libraries(catalog, options=options, allow_emptying=True)
    assert catalog.entries.isEmpty()


def test_scan_and_plan_recomputes_when_policy_or_roots_change(spark, drive, tmp_path):
    def run_flow(roots, policy):
        return collect_decisions(
            flows.scan_and_plan(
                spark, roots, tmp_path / "flow", policy, ScanOptions("md5", str(drive))
            )
        )

    assert run_flow(ROOTS, POLICY) == EXPECTED_DECISIONS
    assert {("/aa/song.mp3", 0, 0), ("/cleaned/a/b/song", 1, 0)} < set(
        run_flow(ROOTS, CleanupPolicy())
    )
    assert run_flow(["/aa"], CleanupPolicy()) == [("/aa/x/1", 0, 0), ("/aa/x/2", 1, 0)]


def test_missing_lister_records_archive_error_without_failing_scan(
    spark, drive, tmp_path
):
    (drive / "aa/q.rar").write_bytes(b"Rar!")
    options = ScanOptions(mount=str(drive), lister=str(tmp_path / "no such program"))
    index = scan_index(spark, ["/aa"], tmp_path / "index", options)
    (error,) = index.read("scan_errors").collect()
    assert error.full_path == "/aa/q.rar" and "didn't start" in error.cause
    assert index.read("entries").count() == 5


@pytest.fixture
def run(spark):
    with mock.patch.object(cli, "get_session", return_value=spark):
        yield lambda *args: cli.main([str(arg) for arg in args])


def test_cli_writes_and_resumes_flat_index(spark, run, drive, tmp_path):
    common_args = ["/aa", "--mount", drive, "--output", tmp_path / "index"]
    assert (
        run("flat-index", *common_args, "--include-files", "--file-exts", ".mp3") == 0
    )
    index = Store(spark, tmp_path / "index")
    assert values(index.read("flat_index"), "archive_path") == [
        "/aa/p.zip",
        "/aa/song.mp3",
    ]
    assert run("resume", *common_args, "--earlier", index.location("flat_index")) == 0
    assert values(Store(spark, index.path).read("reused_archives"), "archive_path") == [
        "/aa/p.zip"
    ]


def test_cli_runs_pipeline_step_by_step(spark, run, drive, tmp_path, capsys):
    catalog_path = tmp_path / "catalog"
    policy_path = tmp_path / "policy.json"
    for root in ROOTS:
        assert (
            run(
                "scan",
                root,
                "--mount",
                drive,
                "--hash",
                "sha1",
                "--output",
                tmp_path / "index",
            )
            == 0
        )
        index = Store(spark, tmp_path / "index")
        file_args = [
            "--entries",
            index.location("entries"),
            "--members",
            index.location("members"),
        ]
        assert (
            run("load", catalog_path, "--name", "disk", "--root", root, *file_args) == 0
        )
    assert (
        run(
            "load",
            catalog_path,
            "--name",
            "disk",
            "--root",
            "/x",
            "--entries",
            tmp_path / "missing.csv",
        )
        == 1
    )
    assert run("review", catalog_path) == 1

    policy_path.write_text(
        json.dumps({"preferences": [{"rank": 1, "subtree": "/cleaned"}]})
    )
    assert run("plan", catalog_path, "--policy", policy_path) == 0
    policy_path.write_text(
        json.dumps(
            {"approval_rules": [{"label": "trusted", "keeper_root": "/cleaned"}]}
        )
    )
    assert run("approve", catalog_path, "--policy", policy_path) == 0
    assert collect_decisions(Catalog(spark, catalog_path)) == EXPECTED_DECISIONS
    for command, expected_column in (
        ("review", "bytes_to_free"),
        ("duplicates", "dup_count"),
        ("audit", "violation"),
    ):
        capsys.readouterr()
        assert (
            run(command, catalog_path) == 0
            and expected_column in capsys.readouterr().out
        )
    assert run("sql", catalog_path, "SELECT max(keeper_path) FROM delete_plan") == 0
    assert "/cleaned/a/b/song" in capsys.readouterr().out
    assert run("reset", catalog_path, "--library-ids", 1) == 0
    assert values(Catalog(spark, catalog_path).libraries, "root_path") == ["/cleaned"]


def test_cli_backfills_hashes_and_verifies_copies(spark, run, drive, tmp_path):
    catalog = create_catalog(spark, tmp_path / "catalog")
    flows.reindex(catalog, ROOTS, ScanOptions(mount=str(drive)))
    original_ids = values(catalog.entries, "full_path", "id")
    candidate_paths = ["/aa/x/1", "/aa/x/2", "/cleaned/a/b/song"]
    other_paths = ["/aa/p.zip", "/aa/song.mp3"]
    for extra_args, expected_paths in (
        ([], candidate_paths),
        (["--all-files"], other_paths),
    ):
        assert run("backfill", catalog.path, "--mount", drive, *extra_args) == 0
        catalog.refresh()
        assert (
            values(
                catalog.read("hash_backfill").filter("outcome = 'hashed'"), "full_path"
            )
            == expected_paths
        )
    assert values(catalog.entries, "full_path", "id") == original_ids

    (drive / "cleaned/a/b/song").write_bytes(b"abd")
    assert (
        run("plan", catalog.path) == run("verify", catalog.path, "--mount", drive) == 0
    )
    catalog.refresh()
    expected_verdicts = [("/aa/x/2", "identical"), ("/cleaned/a/b/song", "different")]
    assert (
        values(catalog.read("copy_verdicts"), "full_path", "verdict")
        == expected_verdicts
    )
    assert (
        values(catalog.read("unproven_copies"), "full_path", "verdict")
        == expected_verdicts[1:]
    )


def test_cli_applies_decisions_and_outcomes_then_exports_deletion_lists(
    spark, run, tmp_path
):
    entries = [
        make_entry(entry_id, name, mtime=1.0) for entry_id, name in enumerate("abc", 1)
    ]
    catalog = make_catalog(
        spark,
        tmp_path / "catalog",
        libraries=[make_library(1, "/aa")],
        file_entries=entries,
    )
    inputs_by_command = {
        "decide": (
            "review_actions",
            [
                {"entry_id": entry_id, "verdict": "approve", "acted_at": NEW_YEAR}
                for entry_id in (2, 3)
            ],
        ),
        "outcomes": ("deletion_log", [{"event_id": 1, "entry_id": 2, "ts": NEW_YEAR}]),
        "deletion-lists": (
            "scan_sightings",
            [{**entry, "scan_no": 1} for entry in entries],
        ),
    }
    assert run("plan", catalog.path) == run("check-plan", catalog.path) == 0
    for command, (table, rows) in inputs_by_command.items():
        make_table_df(spark, table, rows).write.parquet(str(tmp_path / table))
        assert run(command, catalog.path, tmp_path / table) == 0
    assert values(Catalog(spark, catalog.path).read("deletion_lists"), "full_path") == [
        "/aa/c"
    ]
    assert (
        run(
            "sql",
            catalog.path,
            "SELECT * FROM range(250)",
            "--save",
            tmp_path / "all.csv",
        )
        == 0
    )
    assert spark.read.csv(str(tmp_path / "all.csv"), header=True).count() == 250
