"""Pure Python reference implementations of the archive queries that can't be expressed in SQL."""

import hashlib
import io
import re
import tarfile
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow.parquet as pq


class Unpacked(NamedTuple):
    path: str
    size: int
    is_dir: int
    is_encrypted: int
    method: str | None
    mtime: float
    content: bytes | None


def archive_kind(path):
    match = re.search(r"[^/]\.(zip|rar|7z|tar|tgz)\Z", path, re.IGNORECASE)
    return match and match[1].lower()


def unpack_archive(path, content):
    """Return all members of an archive, or None if it can't be listed."""
    kind = archive_kind(path)
    try:
        if kind == "zip":
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                return [_read_zip_member(archive, info) for info in archive.infolist()]
        if kind in ("tar", "tgz"):
            with tarfile.open(
                fileobj=io.BytesIO(content), mode="r:gz" if kind == "tgz" else "r:"
            ) as archive:
                return [
                    _read_tar_member(archive, info) for info in archive.getmembers()
                ]
    except (zipfile.BadZipFile, tarfile.ReadError, EOFError):
        pass
    return None


def _read_zip_member(archive, info):
    method = {0: "Store", 8: "Deflate"}.get(info.compress_type, "Other")
    mtime = datetime(*info.date_time, tzinfo=timezone.utc).timestamp()
    is_encrypted = info.flag_bits % 2
    content = None if is_encrypted else archive.read(info)
    return Unpacked(
        info.filename.removesuffix("/"),
        info.file_size,
        int(info.is_dir()),
        is_encrypted,
        method,
        mtime,
        content,
    )


def _read_tar_member(archive, info):
    content = None if info.isdir() else archive.extractfile(info).read()
    return Unpacked(
        info.name, info.size, int(info.isdir()), 0, None, float(info.mtime), content
    )


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_readable_files(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "disk_files")
        if not row["is_dir"] and row["content"] is not None
    ]


def iter_archives(data_dir):
    """Return a (row, members) pair for each readable archive. Members is None if the archive can't be listed."""
    archive_rows = (
        row for row in get_readable_files(data_dir) if archive_kind(row["full_path"])
    )
    return [
        (row, unpack_archive(row["full_path"], row["content"])) for row in archive_rows
    ]


def expected_archive_contents(data_dir):
    for row, members in iter_archives(data_dir):
        if members is None:
            status = (
                "unsupported"
                if archive_kind(row["full_path"]) in ("rar", "7z")
                else "damaged"
            )
            yield row["full_path"], 0, status, None, None, None, None, None
        for member_no, member in enumerate(members or [], 1):
            yield row["full_path"], member_no, "ok", *member[:5]


def expected_member_digests(data_dir):
    for row, members in iter_archives(data_dir):
        for member_no, member in enumerate(members or [], 1):
            if not member.is_dir:
                digest = (
                    None
                    if member.content is None
                    else hashlib.sha256(member.content).hexdigest()
                )
                yield row[
                    "full_path"
                ], member_no, member.path, member.size, member.mtime, digest and "sha256", digest


def expected_nested_archive_members(data_dir):
    def walk_members(members, parent_paths):
        for member in (member for member in members or [] if not member.is_dir):
            nested_members = (
                None
                if member.content is None
                else unpack_archive(member.path, member.content)
            )
            yield "!/".join([*parent_paths, member.path]), len(
                parent_paths
            ) + 1, member.size, int(nested_members is not None)
            yield from walk_members(nested_members, [*parent_paths, member.path])

    for row, members in iter_archives(data_dir):
        for member_row in walk_members(members, []):
            yield row["full_path"], *member_row


def chunks(content, divisor=61, max_bytes=4096):
    start = 0
    for end in range(1, len(content) + 1):
        is_boundary = end >= 8 and int.from_bytes(content[end - 8 : end]) % divisor == 1
        if is_boundary or end in (start + max_bytes, len(content)):
            yield content[start:end]
            start = end


def expected_shared_byte_matches(files, min_overlap_ratio=0.5, **chunk_options):
    """Yield chunk overlap statistics and the best match per distinct file. ``files`` maps paths to contents."""
    path_by_content = {
        content: path
        for path, content in sorted(files.items(), reverse=True)
        if content
    }
    counts_by_path = {
        path: Counter(chunks(content, **chunk_options))
        for content, path in path_by_content.items()
    }
    paths_by_chunk = defaultdict(set)
    for path, chunk_counts in counts_by_path.items():
        for chunk in chunk_counts:
            paths_by_chunk[chunk].add(path)
    for path, chunk_counts in counts_by_path.items():
        overlaps, size = Counter(), len(files[path])
        for chunk, count in chunk_counts.items():
            overlaps.update(
                {
                    other: len(chunk) * min(count, counts_by_path[other][chunk])
                    for other in paths_by_chunk[chunk] - {path}
                }
            )
        candidates = (
            match
            for match in sorted(overlaps.items())
            if match[1] >= min_overlap_ratio * size
        )
        shared_bytes = sum(
            len(chunk) * count
            for chunk, count in chunk_counts.items()
            if len(paths_by_chunk[chunk]) > 1
        )
        yield path, size, chunk_counts.total(), shared_bytes, *max(
            candidates, key=lambda match: match[1], default=(None, None)
        )
