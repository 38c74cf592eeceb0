"""Scans use all available cores and avoid redundant reads and recomputation."""

import hashlib
import os
from collections import Counter
from itertools import groupby
from unittest import mock

import pytest

from cratewise.plans import flows, refreshing, scanning, unpacking
from cratewise.plans.scanning import ScanOptions
from cratewise.sources.tasks import open_source
from cratewise.sources.tree import RANGE_BYTES_SETTING, scan_tree, repartition_by_size
from tests.helpers import make_library, make_catalog, override_conf, values, write_files
from tests.packing import zip_bytes

FILES = {"a.mp3": b"abc", "b.txt": b"de", "p.zip": zip_bytes(("in.wav", b"abc"))}


def with_read_counter(df, rows_read):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.mark.parametrize("further_tasks, waves", [(0, 1), (1, 2)])
def test_partition_count_is_a_multiple_of_core_count(spark, further_tasks, waves):
    cores = spark.sparkContext.defaultParallelism
    file_count = (cores + further_tasks) * 64
    files = spark.range(0, file_count, 1, 1).selectExpr(
        "string(id) AS full_path", "1L << 26 AS size_bytes"
    )
    partition_ids = [
        pid
        for (pid,) in repartition_by_size(files)
        .selectExpr("spark_partition_id()")
        .collect()
    ]
    assert len(partition_ids) == file_count and len(set(partition_ids)) == waves * cores


def test_each_scan_reads_roots_table_once(spark, tmp_path):
    root = write_files(tmp_path / "root", FILES)
    rows_read = spark.sparkContext.accumulator(0)
    roots = with_read_counter(
        spark.range(50).selectExpr(f"'{root}' AS root_path"), rows_read
    )
    normalized = scanning.scan_index(spark, roots, tmp_path / "index")
    flat = scanning.scan_flat_index(spark, roots, tmp_path / "flat")
    resumed = scanning.resume_flat_index(
        spark, roots, flat.location("flat_index"), tmp_path / "resumed"
    )
    assert rows_read.value == 3 * 50
    for store in (normalized, flat, resumed):
        assert values(store.read("scan_summary"), "root_path", "archive_count") == [
            (str(root), 1)
        ]


def test_refresh_materializes_changed_files_to_avoid_repeating_the_join(
    spark, tmp_path, capsys
):
    root = write_files(tmp_path / "root", FILES)
    catalog = make_catalog(
        spark, tmp_path / "catalog", libraries=[make_library(1, str(root))]
    )
    with mock.patch.object(
        refreshing, "read_files", wraps=scanning.read_files
    ) as read_files:
        refreshing.refresh_libraries(catalog, options=scanning.ScanOptions("md5"))
    read_files.call_args.args[0].explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "Join" not in plan
    assert values(catalog.entries, "name") == sorted(FILES)


@pytest.mark.parametrize(
    "scope, names",
    [
        ({}, ["p.zip"]),
        ({"include_files": True, "file_exts": ".mp3"}, ["a.mp3", "p.zip"]),
    ],
)
def test_filtered_flat_index_reads_listing_once(spark, tmp_path, scope, names):
    root = write_files(tmp_path / "root", FILES)
    rows_read = spark.sparkContext.accumulator(0)
    with mock.patch.object(
        scanning,
        "scan_tree",
        lambda *args: with_read_counter(scan_tree(*args), rows_read),
    ):
        store = scanning.scan_flat_index(spark, [root], tmp_path / "flat", **scope)
    assert values(store.read("flat_index"), "archive_path") == [
        f"{root}/{name}" for name in names
    ]
    assert rows_read.value == len(FILES)


def test_repartition_groups_small_files_by_folder_and_splits_large_folders(spark):
    cores = spark.sparkContext.defaultParallelism
    albums = 2_000
    tracks = 10
    file_count = 2 * albums * tracks
    files = spark.range(0, file_count, 1, 2).selectExpr(
        "id", f"least(id DIV {tracks}, {albums}) AS folder"
    )
    files = files.selectExpr(
        "hash(id) & 1023 AS size_bytes",
        "concat('/', folder, '/', id) AS full_path",
        "folder",
    )
    assignments = (
        repartition_by_size(files)
        .selectExpr("spark_partition_id() AS task", "folder")
        .collect()
    )
    assert (
        len(assignments) == file_count
        and len(list(groupby(assignments))) < 1.2 * albums
    )
    assert len({row.task for row in assignments if row.folder == albums}) == cores
    assert (
        max(Counter(row.task for row in assignments).values())
        < 1.1 * file_count / cores
    )


def test_scan_without_hashing_reads_listing_once(spark, tmp_path):
    root = write_files(tmp_path / "root", FILES)
    rows_read = spark.sparkContext.accumulator(0)
    _, members = scanning.read_files(
        with_read_counter(scanning.find_files(spark, [root], ScanOptions()), rows_read),
        ScanOptions(),
    )
    assert values(members, "name", "member_path") == [("p.zip", "in.wav")]
    assert rows_read.value == len(FILES)


def test_reindex_preserves_access_times(spark, tmp_path):
    root = write_files(tmp_path / "root", FILES)
    catalog = make_catalog(spark, tmp_path / "catalog")
    for name in FILES:
        os.utime(root / name, (1, 1))
    flows.reindex(catalog, [root])
    assert values(catalog.entries.dropna(subset="hash_value"), "name") == sorted(FILES)
    assert {(root / name).stat().st_atime for name in FILES} == {1}


def test_open_source_retries_without_noatime_on_permission_error(tmp_path):
    path = write_files(tmp_path, FILES) / "a.mp3"
    with mock.patch(
        "os.open", side_effect=[PermissionError, os.open(path, os.O_RDONLY)]
    ) as mock_open:
        with open_source(str(path)) as stream:
            assert stream.read() == FILES["a.mp3"]
    assert [call.args[1] & os.O_NOATIME for call in mock_open.call_args_list] == [
        os.O_NOATIME,
        0,
    ]


def test_flow_reads_roots_table_once(spark, tmp_path):
    root = write_files(tmp_path / "100%25", FILES)
    rows_read = spark.sparkContext.accumulator(0)
    roots = with_read_counter(
        spark.range(50).selectExpr(f"'{root.as_uri()}' AS root_path"), rows_read
    )
    catalog = flows.scan_and_plan(spark, roots, tmp_path / "flow")
    assert values(catalog.entries, "full_path") == [
        f"{root}/{name}" for name in sorted(FILES)
    ]
    assert rows_read.value == 50


def test_splitting_zips_reads_listing_once(spark, tmp_path):
    root = write_files(tmp_path / "root", FILES)
    rows_read = spark.sparkContext.accumulator(0)
    archives = with_read_counter(
        scanning.find_files(spark, [root], ScanOptions()), rows_read
    ).filter("is_archive = 1")
    with override_conf(spark, {RANGE_BYTES_SETTING: "1"}):
        members = scanning.hash_members(archives, "md5")
    assert values(members, "member_path", "hash_value") == [
        ("in.wav", hashlib.md5(b"abc").hexdigest())
    ]
    assert rows_read.value == len(FILES)


def test_batching_archives_reads_listing_once(spark, tmp_path):
    contents = FILES | {"q.zip": zip_bytes(("other.wav", b"de"))}
    root = write_files(tmp_path / "root", contents)
    rows_read = spark.sparkContext.accumulator(0)
    with mock.patch.object(
        unpacking,
        "scan_tree",
        lambda *args: with_read_counter(scan_tree(*args), rows_read),
    ):
        store = unpacking.hash_members_in_batches(
            spark, [root], tmp_path / "members", portion_bytes=1
        )
    assert values(store.read("listed_members"), "member_path") == [
        "in.wav",
        "other.wav",
    ]
    assert rows_read.value == len(contents)
