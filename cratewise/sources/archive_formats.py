"""Adapters that give archive tasks a common interface to the standard library's ZIP and TAR readers."""

from __future__ import annotations

import calendar
import tarfile
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

from cratewise.sources.zip_directory import ZipDirectory

READABLE_EXTENSIONS = ("zip", "tar", "tgz", "tar.gz")

_ZIP_METHODS = {zipfile.ZIP_STORED: "Store", zipfile.ZIP_DEFLATED: "Deflate"}
_ZIP_ENCRYPTED_BIT = 0x1
_ZIP_UTF8_BIT = 0x800


class Member(NamedTuple):
    path: str
    size: int
    mtime: float | None
    is_dir: int
    is_encrypted: int
    method: str | None
    open: Callable[[], BinaryIO]


def member_reader(path: str) -> Callable[[BinaryIO], Iterator[Member]] | None:
    """Return the reader for the file extension of ``path``, or None if the format is unsupported.

    A reader yields members in archive order and raises if the member list can't be read completely.
    """
    name = path.rpartition("/")[2][1:].lower()
    if name.endswith(".zip"):
        return _iter_zip_members
    if name.endswith((".tar", ".tgz", ".tar.gz")):
        return partial(
            _iter_tar_members, mode="r:" if name.endswith(".tar") else "r:gz"
        )
    return None


def _iter_zip_members(stream: BinaryIO) -> Iterator[Member]:
    directory = ZipDirectory(stream)
    for page in directory.pages():
        yield from iter_page_members(directory, page)


def iter_page_members(directory: ZipDirectory, page: range) -> Iterator[Member]:
    """Yield the members in one page of a ZIP central directory."""
    archive = directory.open(page)
    for info in archive.infolist():
        name = _decode_zip_name(info)
        yield Member(
            path=name.rstrip("/"),
            size=info.file_size,
            mtime=(
                float(calendar.timegm(info.date_time))
                if 1 <= info.date_time[1] <= 12
                else None
            ),
            is_dir=int(name.endswith("/")),
            is_encrypted=info.flag_bits & _ZIP_ENCRYPTED_BIT,
            method=_ZIP_METHODS.get(info.compress_type, "Other"),
            open=partial(archive.open, info),
        )


def _decode_zip_name(info: zipfile.ZipInfo) -> str:
    """Decode a member name as UTF-8 where possible.

    Many archivers write UTF-8 names without setting the UTF-8 flag, so ``zipfile`` decodes them as CP437.
    """
    if info.flag_bits & _ZIP_UTF8_BIT:
        return info.filename
    try:
        return info.filename.encode("cp437").decode()
    except UnicodeError:
        return info.filename


class _StrictTarInfo(tarfile.TarInfo):
    """A ``TarInfo`` that raises on corrupt or truncated headers, which ``tarfile`` treats as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (
            tarfile.InvalidHeaderError,
            tarfile.TruncatedHeaderError,
            tarfile.EmptyHeaderError,
        ) as error:
            raise tarfile.ReadError(str(error)) from error


def _iter_tar_members(stream: BinaryIO, mode: str) -> Iterator[Member]:
    archive = tarfile.open(
        fileobj=stream,
        mode=mode,
        tarinfo=_StrictTarInfo,
        encoding="utf-8",
        errors="replace",
    )
    while info := archive.next():
        # ``tarfile`` caches every header it reads, so clear the cache to bound memory usage.
        archive.members.clear()
        yield Member(
            path=info.name.rstrip("/"),
            size=info.size,
            mtime=float(info.mtime),
            is_dir=int(info.isdir()),
            is_encrypted=0,
            method=None,
            open=partial(_open_tar_member, archive, info),
        )


def _open_tar_member(archive: tarfile.TarFile, info: tarfile.TarInfo) -> BinaryIO:
    if not info.isreg():
        raise tarfile.ExtractError("links and devices have no bytes of their own")
    return archive.extractfile(info)
