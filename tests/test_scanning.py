"""Tests for scanning folders on disk. The corrupt archives and the stub lister are synthetic."""

import hashlib
import os
import sys

import pytest

from cratewise.operators import texts
from cratewise.plans import scanning
from cratewise.plans.scanning import ScanOptions
from cratewise.schemas import ENTRIES_CSV, FLAT_INDEX_CSV, MEMBERS_CSV
from cratewise.sources.digests import add_content_hashes
from cratewise.sources.store import Store
from cratewise.sources.tree import RANGE_BYTES_SETTING, scan_tree, repartition_by_size
from tests.helpers import (
    assert_same_rows,
    list_local_files,
    override_conf,
    fail_before_commit,
    values,
)
from tests.packing import MEMBER_EPOCH, tar_bytes, zip_bytes

ABC_MD5 = "900150983cd24fb0d6963f7d28e17f72"
MTIME = 1_716_883_705.9
MTIME_ISO = "2024-05-28T08:08:25"

FILES = {
    "a.mp3": b"abc",
    "sub/B.MP3": b"abc",
    "empty.bin": b"",
    ".hidden": b"h",
    "_d/in.mp3": b"in",
    'sp ace/ 音%,"\n\\.wav': b"odd!",
    "p.zip": zip_bytes(
        ("disc/", b""),
        ("disc/1.WAV", b"abc"),
        ("notes", b""),
        ("inner.zip", zip_bytes(("x", b""))),
    ),
    "t.tar": tar_bytes(("in.flac", b"abc")),
    "t.tar.gz": tar_bytes(("in.flac", b"abc"), mode="w:gz"),
    "bad.zip": b"not a zip",
    "r.rar": b"opaque",
    "s.7z": b"also opaque",
}


@pytest.fixture
def root(tmp_path):
    root = tmp_path / "root"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (MTIME, MTIME))
    (root / "nothing here").mkdir()
    (root / "link.mp3").symlink_to("a.mp3")
    (root / "dangling.mp3").symlink_to("gone")
    (root / "sub" / "up").symlink_to("..")
    return root


def below(root, paths):
    return sorted(os.path.relpath(path, root) for path in paths)


def test_scan_tree_lists_all_files_and_reports_unreadable_paths(spark, root):
    os.mkfifo(root / "pipe")
    (root / "loop").symlink_to("loop")
    (root / os.fsdecode(b"latin-\xe9")).write_bytes(b"")
    listing = scan_tree(
        spark, [root, root / "sub" / "..", root / "sub" / "up", root / "missing"]
    )
    expected = {
        "file": sorted(FILES),
        "link": ["link.mp3"],
        "error": ["dangling.mp3", "latin-\\xe9", "loop", "missing", "pipe"],
    }
    for status, names in expected.items():
        assert (
            below(root, values(listing.filter(listing.status == status), "full_path"))
            == names
        )
    assert set(values(listing.filter("status <> 'error'"), "mtime_seconds")) == {
        int(MTIME)
    }


def test_scan_tree_splits_large_folder_across_tasks(spark, tmp_path):
    names = [f"wide/{number}" for number in range(300)] + ["/".join("d" * 40) + "/leaf"]
    for name in names:
        (tmp_path / "drive" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drive" / name).write_bytes(b"")
    listing = scan_tree(spark, ["/drive"], mount=str(tmp_path), steps=5)
    assert below("/drive", values(listing, "full_path")) == sorted(names)
    assert (
        max(
            values(
                listing.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 200
    )


def test_large_files_are_assigned_to_separate_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    files = spark.range(0, 500, 1, 1).selectExpr(
        "string(id) AS full_path", f"IF(id < {cores}, 1 << 30, 1) size_bytes"
    )
    assignments = (
        repartition_by_size(files)
        .selectExpr("size_bytes", "spark_partition_id() AS task")
        .collect()
    )
    assert len({row.task for row in assignments if row.size_bytes > 1}) == cores


def test_scan_writes_entries_members_and_reports(spark, root, tmp_path):
    index = scanning.scan_index(
        spark, [root, root / "nothing here"], tmp_path / "out", ScanOptions("md5")
    )
    entries = {row.name: row for row in index.read("entries").collect()}
    assert len(entries) == len(FILES) + 1
    expected = (
        str(root),
        f"{root}/sub/B.MP3",
        "sub",
        "B.MP3",
        "mp3",
        0,
        0,
        3,
        MTIME_ISO,
        "md5",
        ABC_MD5,
    )
    assert entries["B.MP3"] == expected
    assert (entries["link.mp3"].parent_path, entries["link.mp3"].size_bytes) == (".", 3)
    assert entries["link.mp3"].hash_value is None and entries[".hidden"].ext is None
    assert {name for name, row in entries.items() if row.is_archive} == {
        "p.zip",
        "t.tar",
        "bad.zip",
        "r.rar",
        "s.7z",
    }

    members = index.read("members")
    assert values(members, "member_path") == [
        "disc/1.WAV",
        "in.flac",
        "inner.zip",
        "notes",
    ]
    assert set(values(members, "member_mtime", "hash_algo", "hash_value")) == {
        (None, None, None)
    }
    for table, schema in (("entries", ENTRIES_CSV), ("members", MEMBERS_CSV)):
        for part in list_local_files(index.location(table)):
            assert part.read_text(encoding="utf-8").startswith(
                ",".join(schema.names) + "\n"
            )

    total_bytes = sum(map(len, FILES.values())) + 3
    summary = [
        (str(root), 8, 5, 1, 3, total_bytes),
        (f"{root}/nothing here", 0, 0, 0, 0, 0),
    ]
    assert_same_rows(index.read("scan_summary"), summary)
    errors = index.read("scan_errors")
    assert below(root, values(errors.filter("step = 'list'"), "full_path")) == [
        "bad.zip",
        "r.rar",
        "s.7z",
    ]
    assert values(errors.filter("step = 'read'"), "cause") == [
        "FileNotFoundError: No such file or directory"
    ]


def test_rescan_overwrites_index_and_can_hash_members(spark, root, tmp_path):
    scanning.scan_index(spark, [root / "sub"], tmp_path / "out")
    scanning.scan_index(
        spark,
        [root],
        tmp_path / "out",
        ScanOptions("md5", archive_exts=["tar.gz"], hash_members=True),
    )
    expected = (
        str(root),
        f"{root}/t.tar.gz",
        "in.flac",
        3,
        float(MEMBER_EPOCH),
        "md5",
        ABC_MD5,
    )
    assert_same_rows(Store(spark, tmp_path / "out").read("members"), [expected])
    assert Store(spark, tmp_path / "out").read("entries").count() == len(FILES) + 1


def test_large_zip_members_are_hashed_in_parallel(spark, root):
    members = [(f"{number % 150}.wav", os.urandom(300)) for number in range(200)]
    (root / "huge.zip").write_bytes(
        zip_bytes(("folder/", b""), *members, encrypted=["7.wav"])
    )
    (root / "huge but cut off.zip").write_bytes(zip_bytes(*members)[:-30])
    options = ScanOptions("md5", hash_members=True)
    files = scanning.find_files(spark, [root], options)
    _, unsplit_df = scanning.read_files(files, options)
    with override_conf(spark, {RANGE_BYTES_SETTING: "5000"}):
        _, split_df = scanning.read_files(files, options)
    assert_same_rows(split_df, unsplit_df)
    partition_ids = (
        split_df.filter("name = 'huge.zip'")
        .selectExpr("spark_partition_id() AS task")
        .distinct()
    )
    assert partition_ids.count() > 4


def test_external_lister_handles_other_archive_formats(spark, root, tmp_path):
    lister = tmp_path / "lister"
    lister.write_text(
        f"#!{sys.executable}\nimport sys\nassert sys.argv[1:3] == ['l', '-slt']\n"
        "print('----------\\nPath = from rar.ogg\\nSize = 8\\n')\nsys.exit(2 * sys.argv[3].endswith('7z'))\n"
    )
    lister.chmod(0o755)
    index = scanning.scan_index(
        spark, [root], tmp_path / "out", ScanOptions(lister=str(lister))
    )
    members = values(index.read("members"), "member_path")
    assert members == ["disc/1.WAV", "from rar.ogg", "in.flac", "inner.zip", "notes"]
    assert (f"{root}/s.7z", "The lister ended with code 2") in values(
        index.read("scan_errors"), "full_path", "cause"
    )


@pytest.mark.parametrize(
    "scope, plain_files",
    [
        ({}, 0),
        ({"include_files": True}, 8),
        ({"include_files": True, "file_exts": ".MP3, wav"}, 5),
    ],
)
def test_flat_index_contains_members_and_selected_plain_files(
    spark, root, tmp_path, scope, plain_files
):
    flat_index = scanning.scan_flat_index(
        spark, [root], tmp_path / "out", **scope
    ).read("flat_index")
    assert flat_index.filter("entry_path_in_archive IS NULL").count() == plain_files
    assert values(
        flat_index.dropna(subset="entry_path_in_archive"),
        "entry_path_in_archive",
        "entry_ext",
        "is_dir",
    ) == [
        ("disc", None, 1),
        ("disc/1.WAV", ".wav", 0),
        ("in.flac", ".flac", 0),
        ("inner.zip", ".zip", 0),
        ("notes", None, 0),
    ]


def test_resume_reuses_only_unchanged_fully_indexed_archives(spark, root, tmp_path):
    def make_line(name, size_delta, member):
        return f"{root}/{name},.x,{len(FILES[name]) + size_delta},{MTIME_ISO},,{member},,1,0,0,\r\n"

    previous_csv = tmp_path / "earlier.csv"
    lines = [
        make_line("bad.zip", 0, "remembered"),
        make_line("p.zip", 1, "stale"),
        make_line("t.tar", 0, "before the break"),
    ]
    previous_csv.write_text(
        "\ufeff"
        + ",".join(FLAT_INDEX_CSV.names)
        + "\r\n"
        + "".join(lines)
        + str(root)[:5],
        "utf-8",
    )
    original_bytes = previous_csv.read_bytes()
    with fail_before_commit():
        scanning.resume_flat_index(
            spark, [root], previous_csv, tmp_path / "out", ScanOptions("sha1")
        )
    index = scanning.resume_flat_index(
        spark, [root], previous_csv, tmp_path / "out", ScanOptions("sha1")
    )
    flat_index = index.read("flat_index")
    members = values(flat_index, "entry_path_in_archive")
    assert members == [
        "disc",
        "disc/1.WAV",
        "in.flac",
        "inner.zip",
        "notes",
        "remembered",
    ]
    assert values(flat_index.filter("archive_hash IS NULL"), "archive_path") == [
        f"{root}/bad.zip"
    ]
    assert f"{root}/bad.zip" not in values(index.read("scan_errors"), "full_path")
    assert previous_csv.read_bytes() == original_bytes

    rerun_index = scanning.resume_flat_index(
        spark, [root], index.location("flat_index"), tmp_path / "out"
    )
    assert_same_rows(rerun_index.read("flat_index"), flat_index)


def test_content_hashing_supports_multiple_algorithms_and_flags_missing_files(
    spark, tmp_path
):
    content = os.urandom(3_000_001)
    (tmp_path / "large").write_bytes(content)
    (tmp_path / "vanishing").write_bytes(b"x")
    listing = scan_tree(spark, [tmp_path])
    (tmp_path / "vanishing").unlink()
    assert values(
        add_content_hashes(listing, ["sha256", "blake2b"]),
        "status",
        "sha256_hex",
        "blake2b_hex",
    ) == [
        ("error", None, None),
        (
            "file",
            hashlib.sha256(content).hexdigest(),
            hashlib.blake2b(content).hexdigest(),
        ),
    ]


@pytest.mark.parametrize(
    "options",
    [{"hash_algo": "md6"}, {"hash_algo": "shake_128"}, {"hash_members": True}],
)
def test_invalid_options_are_rejected_before_scanning(options):
    with pytest.raises(ValueError):
        ScanOptions(**options)


def test_staged_scan_reads_only_files_with_duplicate_sizes(spark, root):
    duplicates = scanning.staged_duplicate_scan(scan_tree(spark, [root]), "md5")
    assert_same_rows(
        duplicates,
        [(f"{root}/a.mp3", 3, ABC_MD5, 2), (f"{root}/sub/B.MP3", 3, ABC_MD5, 2)],
    )


def test_finds_similar_text_files_on_disk(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one two three four five six")
    (tmp_path / "b.LRC").write_text("One two\nthree four five six seven")
    pairs = texts.find_similar_files(scan_tree(spark, [tmp_path]))
    assert_same_rows(pairs, [(f"{tmp_path}/a.txt", f"{tmp_path}/b.LRC", 4, 0.8)])


def test_clustering_reads_each_text_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    content_expr = "binary(array_join(sequence(0, 40 + id), ' ')) AS content"
    files = spark.range(3).selectExpr(
        "id || '.txt' AS full_path", "'file' AS status", content_expr
    )
    assert (
        values(
            texts.cluster_similar_files(files.mapInArrow(count_rows, files.schema)),
            "cluster_path",
        )
        == ["0.txt"] * 3
    )
    assert rows_read.value == 3
