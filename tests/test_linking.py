"""Test hard-link deduplication plans against a brute-force reference and by applying one on disk."""

import random
from collections import defaultdict

import pytest

from cratewise.operators.linking import build_link_plan
from cratewise.schemas import columns
from cratewise.sources.store import Store
from cratewise.workspace import create_small_df
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    run_command,
    override_conf,
    values,
    write_files,
)

WALK_SCHEMA = columns(
    full_path="string",
    status="string",
    file_id="string",
    link_count="long",
    size_bytes="long",
    hash_value="string",
)


def brute_force_plan(files, max_links):
    duplicate_groups = defaultdict(list)
    for volume, digest, paths, external_links in files:
        duplicate_groups[volume, digest].append(
            (not external_links, -len(paths) - external_links, sorted(paths))
        )
    for (volume, digest), group in duplicate_groups.items():
        batches, offset = defaultdict(list), 0
        for is_reclaimable, negated_link_count, paths in sorted(group):
            if offset % max_links - negated_link_count <= max_links:
                batches[offset // max_links].append(
                    (is_reclaimable, -negated_link_count, paths)
                )
            offset -= negated_link_count
        for (_, existing_links, (target, *_)), *candidates in batches.values():
            reclaimable = [
                paths for is_reclaimable, _, paths in candidates if is_reclaimable
            ]
            target_links = existing_links + sum(map(len, reclaimable))
            for paths in reclaimable:
                yield from (
                    (
                        volume,
                        path,
                        target,
                        digest,
                        7,
                        target_links,
                        7 * (path == paths[0]),
                    )
                    for path in paths
                )


def test_link_plan_matches_brute_force_with_hot_key_on_two_volumes(spark):
    rng, files, rows = random.Random(4), [], []
    for inode in range(400):
        volume, digest = rng.choice(["/mnt/a:1", "b"]), rng.choice(
            ["hot", f"h{rng.randrange(40)}"]
        )
        paths, external_links = [
            f"/{rng.random()}" for _ in range(rng.choice([1, 1, 1, 2, 3, 9]))
        ], int(rng.random() < 0.1)
        files.append((volume, digest, paths, external_links))
        rows += [
            (path, "file", f"{volume}:{inode}", len(paths) + external_links, 7, digest)
            for path in paths
        ]
    edge_cases = [("link", "b:1", 1, 7, "hot"), ("file", None, None, 7, "hot")]
    for inode in (400, 401):
        edge_cases += [
            ("file", f"b:{inode}", 1, 0, "empty"),
            ("file", f"b:1{inode}", 1, 7, None),
        ]
    rows += rows[:50] + [
        (f"/odd {index}", *row) for index, row in enumerate(edge_cases)
    ]
    with override_conf(spark, LARGE_SCALE_CONF):
        plan = build_link_plan(
            create_small_df(spark, rows, WALK_SCHEMA), max_links=8
        ).collect()
    assert_same_rows(plan, list(brute_force_plan(files, 8)))
    assert max(row.target_links for row in plan) == 8
    assert not {row.full_path for row in plan} & {row.target_path for row in plan}


def test_link_plan_handles_empty_input_and_rejects_invalid_max_links(spark):
    assert build_link_plan(create_small_df(spark, [], WALK_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="two names"):
        build_link_plan(create_small_df(spark, [], WALK_SCHEMA), max_links=1)


def test_applying_link_plan_preserves_paths_and_frees_reported_bytes(spark, tmp_path):
    def snapshot_files():
        paths = [path for path in drive.rglob("*") if path.is_file()]
        size_by_inode = {path.stat().st_ino: path.stat().st_size for path in paths}
        return {path: path.read_bytes() for path in paths}, sum(size_by_inode.values())

    contents = {f"root/{name}": b"sound" for name in "acef"} | {
        "root/same size": b"noise",
        "root/single": b"x",
    }
    drive = write_files(tmp_path / "drive", contents)
    for link, link_target in (("root/b", "root/a"), ("outside", "root/e")):
        (drive / link).hardlink_to(drive / link_target)
    (drive / "root/to a").symlink_to("a")
    contents_before, used_bytes_before = snapshot_files()
    run_command(spark, "link-plan", drive / "root", "--output", tmp_path / "out")
    assert snapshot_files() == (contents_before, used_bytes_before)

    store = Store(spark, tmp_path / "out")
    for path, target in values(store.read("link_list"), "full_path", "target_path"):
        (drive / path).unlink()
        (drive / path).hardlink_to(target)
    assert values(store.read("link_savings"), "paths", "targets", "bytes_to_free") == [
        (4, 1, 15)
    ]
    assert (
        snapshot_files() == (contents_before, used_bytes_before - 15)
        and (drive / "outside").stat().st_nlink == 6
    )
