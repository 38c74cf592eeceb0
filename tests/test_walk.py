"""Tests for distributing directory traversal across tasks."""

from cratewise.sources import tree
from tests.helpers import write_files


def test_task_at_step_limit_finishes_small_folders_and_defers_large_ones(tmp_path):
    albums = [f"album {number}" for number in range(50)]
    tracks = [f"{album}/disc/{track}" for album in albums for track in range(4)]
    write_files(
        tmp_path,
        dict.fromkeys([*tracks, *(f"wide/{number}" for number in range(100))], b""),
    )
    rows = list(
        tree._walk(
            (("/", f"/{folder}") for folder in ["wide", *albums]),
            str(tmp_path),
            steps=10,
        )
    )
    small_folder_rows = sorted(
        (path, status) for _, path, status, *_ in rows if not path.startswith("/wide/")
    )
    assert small_folder_rows == sorted((f"/{track}", "file") for track in tracks)
    large_folder_statuses = sorted(
        status for _, path, status, *_ in rows if path.startswith("/wide/")
    )
    assert large_folder_statuses == ["file"] * 10 + ["pending"] * 90
