"""Tests for reading archives and parsing listings. The corrupt archives and listing text are synthetic."""

import hashlib
import io
import random
import tarfile
import tracemalloc
from unittest import mock

import pytest
from pyspark.sql import functions as F
from cratewise.schemas import columns
from cratewise.sources import archives
from cratewise.sources.archive_formats import Member
from cratewise.sources.archives import (
    hash_and_list,
    list_archive_members,
    list_nested_members,
)
from cratewise.sources.listings import get_failed_listings, parse_listing_members
from cratewise.workspace import create_small_df
from tests.helpers import assert_same_rows, make_table_df, values
from tests.packing import MEMBER_EPOCH, tar_bytes, zip_bytes


def make_files_df(spark, contents):
    return create_small_df(
        spark, contents.items(), columns(full_path="string", content="binary")
    )


def test_corrupt_archive_returns_single_error_row(spark):
    members = ("a", b"x" * 600), ("b", b"y" * 600)
    valid_tar = tar_bytes(*members)
    second_header_offset = 512 + 1024
    corrupt_archives = {
        "/in data.tar": valid_tar[: second_header_offset + 700],
        "/in header.tar": valid_tar[: second_header_offset + 100],
        "/between.tar": valid_tar[:second_header_offset],
        "/garbled.tar": valid_tar[:second_header_offset]
        + b"?" * 512
        + valid_tar[second_header_offset + 512 :],
        "/cut.tgz": tar_bytes(*members, mode="w:gz")[:60],
        "/cut.zip": zip_bytes(*members)[:-5],
        "/nothing.tar": b"",
    }
    members_df = list_archive_members(make_files_df(spark, corrupt_archives))
    expected = [(path, 0, "damaged") for path in sorted(corrupt_archives)]
    assert values(members_df, "full_path", "member_no", "listing_status") == expected
    assert all(values(members_df, "listing_error"))


def test_exceeding_member_buffer_limit_returns_same_rows(spark, monkeypatch):
    members = [(f"track {i}", b"%d" % i * 300) for i in range(7)]
    contents = {
        "/a.zip": zip_bytes(*members),
        "/b.tgz": tar_bytes(*members, mode="w:gz"),
    }
    contents |= {f"/{count}.tar": tar_bytes(*members[:count]) for count in (2, 3, 4, 7)}
    files_df = make_files_df(
        spark, contents | {"/cut.tar": contents["/7.tar"][: 5 * 1024 + 100]}
    )
    expected = list_archive_members(files_df, "md5").collect()

    monkeypatch.setattr(archives, "_MAX_HELD_MEMBERS", 3)
    members_df = list_archive_members(files_df, "md5")
    assert_same_rows(members_df, expected)
    assert values(members_df.filter("full_path = '/cut.tar'"), "listing_status") == [
        "damaged"
    ]
    scanned_df = files_df.selectExpr("*", "'file' AS status", "string(NULL) AS error")
    assert_same_rows(
        hash_and_list(scanned_df, F.lit(True), "sha1", "md5")[1].select(
            *members_df.columns
        ),
        expected,
    )


def test_tar_listing_memory_does_not_grow_with_member_count(monkeypatch):
    monkeypatch.setattr(archives, "_MAX_HELD_MEMBERS", 100)
    content = tar_bytes(*((f"track {i}", b"") for i in range(5000)))
    tracemalloc.start()
    try:
        count = sum(1 for _ in archives._read_member_rows("/many.tar", content, None))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == 5000 and peak_bytes < 300_000


def test_corrupt_member_is_listed_without_hash(spark):
    content = zip_bytes(
        ("good", b"sound bytes"), ("bad", b"rotten bytes"), method=0
    ).replace(b"rotten", b"ROTTEN")
    members_df = list_archive_members(make_files_df(spark, {"/a.zip": content}), "md5")
    assert values(members_df, "member_path", "member_mtime", "member_hash") == [
        ("bad", MEMBER_EPOCH, None),
        ("good", MEMBER_EPOCH, hashlib.md5(b"sound bytes").hexdigest()),
    ]


class ByteCountingStream(io.BytesIO):
    """Stream that counts bytes read and simulates a disk error once the count exceeds ``limit``."""

    def __init__(self, content, limit=float("inf")):
        super().__init__(content)
        self.bytes_read, self.limit = 0, limit

    def read(self, size=-1):
        chunk = super().read(size)
        self.bytes_read += len(chunk)
        if self.bytes_read > self.limit:
            raise OSError("bad sector")
        return chunk


def collect_hashed_rows(path, stream, status="file", member_hash_algo=None):
    with mock.patch.object(archives, "open_source", lambda source: stream):
        return list(
            archives._hash_and_list_file(
                path, path, status, True, "md5", member_hash_algo
            )
        )


RANDOM_MEMBERS = [(f"{i}.wav", random.Random(i).randbytes(300_000)) for i in range(5)]
ARCHIVE_BYTES = {
    "/a.tgz": tar_bytes(*RANDOM_MEMBERS, mode="w:gz"),
    "/a.tar": tar_bytes(*RANDOM_MEMBERS),
    "/a.zip": zip_bytes(*RANDOM_MEMBERS),
}


@pytest.mark.parametrize("member_hash_algo", [None, "sha1"])
@pytest.mark.parametrize("end", [None, 700_000])
@pytest.mark.parametrize("path", ARCHIVE_BYTES)
def test_hashes_and_lists_archive_in_single_pass(path, end, member_hash_algo):
    content = ARCHIVE_BYTES[path][:end]
    stream = ByteCountingStream(content)
    rows = collect_hashed_rows(path, stream, member_hash_algo=member_hash_algo)
    assert {row[:2] for row in rows} == {(None, hashlib.md5(content).hexdigest())}
    assert [row[2:] for row in rows[1:]] == archives._read_member_rows(
        path, content, member_hash_algo
    )
    assert stream.bytes_read < 1.1 * len(content)


def test_read_error_returns_no_hash_or_members():
    (row,) = collect_hashed_rows(
        "/a.zip", ByteCountingStream(ARCHIVE_BYTES["/a.zip"], limit=100_000)
    )
    assert row[:3] == ("OSError: bad sector", None, None)


def test_symlinked_archive_is_listed_but_not_hashed():
    rows = collect_hashed_rows(
        "/a.zip", ByteCountingStream(ARCHIVE_BYTES["/a.zip"]), status="link"
    )
    assert [row[:3] for row in rows] == [
        (None, None, member_no) for member_no in (None, 1, 2, 3, 4, 5)
    ]


def test_decodes_zip_names_as_utf8_even_without_utf8_flag(spark):
    unflagged_utf8_zip = zip_bytes(("@@@.wav", b"")).replace(b"@@@", "雨".encode())
    cp437_zip = zip_bytes(("@.wav", b"")).replace(b"@.wav", b"\x82.wav")
    members_df = list_archive_members(
        make_files_df(spark, {"/a.zip": unflagged_utf8_zip, "/b.zip": cp437_zip})
    )
    assert values(members_df, "member_path") == ["é.wav", "雨.wav"]


def test_symlink_in_tar_is_not_hashed(spark):
    buffer = io.BytesIO(tar_bytes(("real", b"abc")))
    with tarfile.open(fileobj=buffer, mode="a") as archive:
        link = tarfile.TarInfo("link")
        link.type, link.linkname = tarfile.SYMTYPE, "real"
        archive.addfile(link)
    members_df = list_archive_members(
        make_files_df(spark, {"/a.tar": buffer.getvalue()}), "md5"
    )
    assert values(members_df, "member_path", "member_hash") == [
        ("link", None),
        ("real", hashlib.md5(b"abc").hexdigest()),
    ]


def test_nesting_has_no_depth_limit(spark):
    content = zip_bytes(("core", b"x"))
    for _ in range(1100):
        content = zip_bytes(("n.zip", content), method=0)
    nested_df = list_nested_members(make_files_df(spark, {"/deep.zip": content}))
    assert values(nested_df, "nesting_level", "opened") == [
        (level, int(level <= 1100)) for level in range(1, 1102)
    ]


def test_streams_nested_archives_too_large_to_buffer():
    inner_tgz = tar_bytes(
        ("z.zip", zip_bytes(("core", b"x"))), ("after", b"yy"), mode="w:gz"
    )
    content = zip_bytes(("t.tgz", inner_tgz), ("last", b""))
    with mock.patch.object(archives, "_MAX_BUFFERED_BYTES", 0):
        streamed_rows = list(archives._iter_nested_rows("/a.zip", content))
    assert streamed_rows == list(archives._iter_nested_rows("/a.zip", content))
    assert [row[0] for row in streamed_rows] == [
        "t.tgz",
        "t.tgz!/z.zip",
        "t.tgz!/z.zip!/core",
        "t.tgz!/after",
        "last",
    ]


def test_opens_every_nested_archive_in_large_tgz():
    inner_zips = [
        (f"{i}.zip", zip_bytes(("noise", random.Random(i).randbytes(400_000))))
        for i in range(4)
    ]
    rows = list(
        archives._iter_nested_rows("/a.tgz", tar_bytes(*inner_zips, mode="w:gz"))
    )
    assert [opened for _, level, _, opened in rows if level == 1] == [1, 1, 1, 1]


def test_does_not_recurse_into_self_containing_archive():
    content = b"stands for an archive whose only member has these same bytes"
    recursive_member = Member(
        "self.zip", len(content), 0.0, 0, 0, None, lambda: io.BytesIO(content)
    )
    with mock.patch.object(
        archives, "member_reader", lambda path: lambda stream: [recursive_member]
    ):
        assert list(archives._iter_nested_rows("/self.zip", content)) == [
            ("self.zip", 1, len(content), 0)
        ]


LISTING = """
Lister 1.0

Path = D:\\a.7z
Type = 7z

----------
Path = disc1
Size = 0
Attributes = D

Path = disc1/a=b.WAV
Size = 12
Encrypted = +
Method = Deflate

Path = x.mp3
Size =
Encrypted = -

Size = 5

Path = y.mp3
Size = 1
Size = 2"""


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_members_from_listing_text(spark, line_end):
    text = LISTING.replace("\n", line_end)
    runs = [(0, text), (2, text), (None, text), (0, None)]
    rows = [
        {"listing_id": i, "exit_code": exit_code, "listing": text}
        for i, (exit_code, text) in enumerate(runs)
    ]
    listings_df = make_table_df(spark, "archive_listings", rows)
    fields = [
        "member_no",
        "member_path",
        "member_ext",
        "member_size",
        "is_dir",
        "is_encrypted",
        "method",
    ]
    assert values(parse_listing_members(listings_df), *fields) == [
        (1, "disc1", None, 0, 1, 0, None),
        (2, "disc1/a=b.WAV", ".wav", 12, 0, 1, "Deflate"),
        (3, "x.mp3", ".mp3", 0, 0, 0, None),
        (4, "y.mp3", ".mp3", 2, 0, 0, None),
    ]
    assert values(get_failed_listings(listings_df), "listing_id", "exit_code") == [
        (1, 2),
        (2, None),
        (3, 0),
    ]


def test_parses_large_listing_across_multiple_partitions(spark):
    text = "".join(f"Path = {i}.wav\nSize = {i}\n\n" for i in range(1, 50_001))
    members_df = parse_listing_members(
        make_table_df(spark, "archive_listings", [{"exit_code": 0, "listing": text}])
    )
    assert values(members_df, "member_no", "member_size") == [
        (i, i) for i in range(1, 50_001)
    ]
    assert members_df.selectExpr("spark_partition_id()").distinct().count() > 1
