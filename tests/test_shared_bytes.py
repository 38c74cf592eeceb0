"""Tests for content-defined chunking and chunk-based file containment. All file contents are random bytes."""

import io
import random

import hypothesis
import pytest
from hypothesis import strategies as st

from cratewise.operators.shared_bytes import find_shared_byte_matches
from cratewise.sources import chunks
from cratewise.sources.chunks import ChunkRule
from cratewise.sources.store import Store
from cratewise.sources.tree import RANGE_BYTES_SETTING, files_from_table, scan_tree
from tests import brute_force
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_table_df,
    run_command,
    override_conf,
    assert_shuffle_rows_below,
    values,
    write_files,
)
from tests.packing import tar_bytes


class ShortReadStream(io.BytesIO):
    def __init__(self, content, block):
        super().__init__(content)
        self.block = block

    def read(self, _):
        return super().read(self.block)


def make_files_df(spark, contents):
    rows = [
        {"full_path": path, "is_dir": 0, "content": content}
        for path, content in contents.items()
    ]
    return files_from_table(make_table_df(spark, "disk_files", rows))


@hypothesis.settings(deadline=None, max_examples=500)
@hypothesis.given(
    st.binary(max_size=200), st.sampled_from([2, 5, 61]), *[st.integers(1, 40)] * 3
)
def test_chunking_is_independent_of_read_size_and_byte_ranges(
    content, divisor, max_bytes, block, range_bytes
):
    starts = range(0, len(content), range_bytes)
    rule = ChunkRule(divisor, max_bytes)
    ranges = zip(starts, [*starts[1:], None])
    arrays = (
        array
        for bounds in ranges
        for array in chunks.split_into_chunks(
            ShortReadStream(content, block), rule, *bounds
        )
    )
    actual = [chunk.as_py() for array in arrays for chunk in array]
    assert actual == list(brute_force.chunks(content, divisor, max_bytes))


def test_repeated_chunks_duplicate_files_and_ties_match_brute_force(spark):
    rng = random.Random(6)
    segments = [rng.randbytes(rng.randint(5, 60)) for _ in range(14)] + [bytes(40)]
    contents = {
        f"/{rng.choice('aé音')}{key}": b"".join(
            rng.choices(segments, k=rng.randrange(7))
        )
        + rng.randbytes(key % 3 * 9)
        for key in range(400)
    }
    with override_conf(spark, LARGE_SCALE_CONF):
        actual = find_shared_byte_matches(
            make_files_df(spark, {**contents, "/unreadable": None}),
            0.75,
            ChunkRule(7, 16),
        )
        assert_same_rows(
            actual,
            brute_force.expected_shared_byte_matches(
                contents, 0.75, divisor=7, max_bytes=16
            ),
        )


def test_detects_retagged_and_archived_copies_on_disk(spark, tmp_path):
    rng = random.Random(7)
    audio = rng.randbytes(1_500_000)
    other_audio = rng.randbytes(50_000)
    contents = {
        "a.mp3": audio,
        "b.mp3": b"ID3 new tags" + audio,
        "c.ogg": other_audio,
        "d.tar": tar_bytes(("c.ogg", other_audio)),
    }
    write_files(
        tmp_path / "aa",
        {**contents, "copy of a": audio, "alone": rng.randbytes(999), "empty": b""},
    )
    with override_conf(spark, {RANGE_BYTES_SETTING: "200000"}):
        run_command(
            spark,
            "shared-bytes",
            "/aa",
            "--mount",
            tmp_path,
            "--output",
            tmp_path / "out",
            "--divisor",
            509,
        )
    contents_by_path = {f"/aa/{name}": content for name, content in contents.items()}
    expected = list(
        brute_force.expected_shared_byte_matches(contents_by_path, divisor=509)
    )
    assert_same_rows(Store(spark, tmp_path / "out").read("byte_matches"), expected)
    assert sorted(path[4] + match[4] for path, *_, match, _ in expected) == [
        "ab",
        "ba",
        "cd",
        "dc",
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    rng, file_count = random.Random(8), 3000
    audio = rng.randbytes(1000)
    albums = [rng.randbytes(150) for _ in range(file_count // 2)]
    contents = {
        f"/{key}": albums[key // 2] + audio + albums[(key + 1) % file_count // 2]
        for key in range(file_count)
    }
    with assert_shuffle_rows_below(spark, 300 * file_count):
        assert all(
            row.match_bytes > 700
            for row in find_shared_byte_matches(
                make_files_df(spark, contents)
            ).collect()
        )


def test_handles_deleted_file_and_rejects_invalid_threshold(spark, tmp_path):
    listing = scan_tree(spark, [write_files(tmp_path, {"a": b"abc"})]).selectExpr(
        "*", "1L AS id"
    )
    (tmp_path / "a").unlink()
    assert values(chunks.read_chunks(listing), "id", "chunk") == [(1, None)]
    assert find_shared_byte_matches(listing).isEmpty()
    with pytest.raises(ValueError, match="share"):
        find_shared_byte_matches(listing, 0)
