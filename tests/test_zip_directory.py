"""Tests for paged reads of large ZIP central directories, using synthetic archives, some deliberately corrupted."""

import hashlib
import io
import random
import tracemalloc
import zipfile

import pytest

from cratewise.sources import archives, zip_directory
from tests.packing import tar_bytes, zip_bytes
from tests.test_archives import ByteCountingStream


@pytest.fixture(autouse=True)
def small_pages(monkeypatch):
    monkeypatch.setattr(zip_directory, "PAGE_BYTES", 700)


def random_zip(rng, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for number in range(120):
            info = zipfile.ZipInfo(f"{'雨' * rng.randrange(9)}PK\1\2{number}")
            info.comment = b"c" * rng.choice([0, 0, 5, 900])
            archive.writestr(
                info,
                rng.randbytes(rng.randrange(300)),
                rng.choice([0, zipfile.ZIP_DEFLATED]),
            )
        rng.shuffle(archive.filelist)
    return buffer.getvalue()


def read_with_zipfile(content):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = enumerate(archive.infolist(), 1)
        return [
            (number, info.filename, hashlib.md5(archive.read(info)).hexdigest())
            for number, info in members
        ]


def read_in_batches(content, step):
    member_ranges = archives._split_zip_into_ranges("/a.zip", content, step)
    return [
        row
        for member_range in member_ranges
        for row in archives._read_range_rows("md5", "/a.zip", content, *member_range)
    ]


def measure_peak_memory(rows):
    tracemalloc.start()
    try:
        return sum(1 for _ in rows), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("stub", [b"", b"a self-extractor" * 9])
@pytest.mark.parametrize("comment_bytes", [0, 3, 90, 65_535])
@pytest.mark.parametrize("is_zip64", [False, True])
def test_paged_and_range_reads_match_full_directory_read(
    monkeypatch, stub, comment_bytes, is_zip64
):
    with monkeypatch.context() as patch:
        if is_zip64:
            patch.setattr(zipfile, "ZIP64_LIMIT", 2000)
        content = stub + random_zip(random.Random(comment_bytes), b"#" * comment_bytes)
    assert (b"PK\6\6" in content) == is_zip64
    rows = archives._read_member_rows("/a.zip", content, "md5")
    assert [(row[0], row[3], row[-1]) for row in rows] == read_with_zipfile(content)
    for step in (1, 500, 10**9):
        assert read_in_batches(content, step) == rows


def test_corrupted_directory_is_marked_damaged_iff_zipfile_rejects_it():
    rng = random.Random(1)
    content = zip_bytes(*((f"track {number}", b"x") for number in range(60)))
    statuses = set()
    for offset in rng.sample(range(content.index(b"PK\1\2"), len(content)), 500):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]
        )
        try:
            expected = ["ok"] * len(zipfile.ZipFile(io.BytesIO(corrupted)).infolist())
        except (zipfile.BadZipFile, NotImplementedError):
            expected = ["damaged"]
        rows = archives._read_member_rows("/a.zip", corrupted, "md5")
        assert [row[1] for row in rows] == expected and read_in_batches(
            corrupted, 4
        ) == rows
        statuses.update(expected)
    assert statuses == {"ok", "damaged"}


@pytest.mark.parametrize(
    "content", [b"", b"PK\5\6", b"junk" * 30_000, zip_bytes(("a", b"x"))[:-1]], ids=len
)
def test_file_without_eocd_record_is_marked_damaged(content):
    assert [row[:2] for row in read_in_batches(content, 1)] == [(0, "damaged")]


def test_empty_zip_returns_no_rows():
    assert (
        read_in_batches(zip_bytes(), 1)
        == archives._read_member_rows("/a.zip", zip_bytes(), "md5")
        == []
    )


def test_task_reads_only_its_member_range_and_directory_page(monkeypatch):
    content = zip_bytes(*((f"track {number}", b"x" * 1000) for number in range(3000)))
    member_ranges = archives._split_zip_into_ranges("/a.zip", content, 5000)
    assert max(member_range[-1] for member_range in member_ranges) == 5000
    stream = ByteCountingStream(content)
    monkeypatch.setattr(archives, "open_source", lambda source: stream)
    assert [
        row[1]
        for row in archives._read_range_rows(
            "md5", "/a.zip", content, *member_ranges[0]
        )
    ] == ["ok"] * 5
    assert stream.bytes_read < len(content) / 100


def test_peak_memory_is_bounded_for_zip_with_many_members(monkeypatch):
    monkeypatch.setattr(archives, "_MAX_HELD_MEMBERS", 100)
    content = zip_bytes(*((f"track {number}", b"") for number in range(5000)))
    scan_rows = archives._hash_and_list_file(
        "/a.zip", content, "link", True, "md5", None
    )
    for rows, expected_count in (
        (scan_rows, 5001),
        (archives._iter_nested_rows("/a.zip", content), 5000),
    ):
        row_count, peak_bytes = measure_peak_memory(rows)
        assert row_count == expected_count and peak_bytes < 400_000


@pytest.mark.parametrize("buffered_bytes", [0, 1 << 20])
def test_nested_archives_exceeding_member_buffer_limit_return_same_rows(
    monkeypatch, buffered_bytes
):
    files = [(f"track {number}", b"%d" % number) for number in range(40)]
    inner_tar = tar_bytes(
        *files[:9], ("z.zip", zip_bytes(*files)), ("d/", b""), *files[9:], mode="w:gz"
    )
    content = zip_bytes(
        *files[:30],
        ("t.tgz", inner_tar),
        ("cut.tar", tar_bytes(*files)[:9000]),
        *files[30:],
    )
    expected = list(archives._iter_nested_rows("/a.zip", content))
    monkeypatch.setattr(archives, "_MAX_HELD_MEMBERS", 3)
    monkeypatch.setattr(archives, "_MAX_BUFFERED_BYTES", buffered_bytes)
    assert (
        len(expected) == 123
        and list(archives._iter_nested_rows("/a.zip", content)) == expected
    )
