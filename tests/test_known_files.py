"""Test that accessing cataloged files avoids redundant filesystem calls."""

import os
from unittest import mock

from cratewise.schemas import columns
from cratewise.sources import known_files
from cratewise.workspace import create_small_df
from tests.helpers import write_files


def test_compare_with_keepers_resolves_each_path_once_per_pair(spark, tmp_path):
    write_files(tmp_path, {"a/kept": b"tune", "a/copy": b"tune", "a/other": b"song"})
    rows = [
        ("/a/copy", "/a/kept"),
        ("/a/other", "/a/kept"),
        ("/a/gone", "/a/kept"),
        ("/a/copy", "/a/gone"),
    ]
    pairs_df = create_small_df(
        spark, rows, columns(full_path="string", keeper_path="string")
    )
    with mock.patch.object(known_files, "map_rows", lambda _, map_fn, schema: map_fn):
        compare_pairs = known_files.compare_with_keepers(pairs_df, str(tmp_path))
    with mock.patch("os.path.realpath", wraps=os.path.realpath) as mock_realpath:
        verdicts = [row[2:] for row in compare_pairs(iter(rows))]
    assert verdicts == [
        ("identical", 4),
        ("different", 0),
        ("copy_unavailable", 0),
        ("keeper_unavailable", 0),
    ]
    assert mock_realpath.call_count == 1 + 2 * len(rows)


def test_stat_files_resolves_mount_once(spark, tmp_path):
    write_files(tmp_path, {"a/one": b"1", "a/two": b"22"})
    paths = ["/a/one", "/a/two", "/a/gone"]
    files_df = create_small_df(spark, zip(paths), columns(full_path="string"))
    with mock.patch.object(
        known_files, "read_each", lambda _, read_fn, schema: read_fn
    ):
        stat_file = known_files.stat_files(files_df, str(tmp_path))
    with mock.patch("os.path.realpath", wraps=os.path.realpath) as mock_realpath:
        actual = [
            (status, size)
            for path in paths
            for status, _, size, _ in stat_file(path, "")
        ]
    assert actual == [("file", 1), ("file", 2), ("error", None)]
    assert mock_realpath.call_count == 1 + len(paths)
