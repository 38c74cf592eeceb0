"""Paginated reading of a ZIP's central directory, to limit each task's memory use and I/O.

``zipfile`` loads the whole directory, at about half a kilobyte of memory per member. A large directory is therefore
split into pages at entry boundaries, and each page is presented to ``zipfile`` as the archive's entire directory.
"""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

PAGE_BYTES = 1 << 20

# ZIP record signatures and struct formats. Only the fields needed to locate directory entries are unpacked.
_ENTRY_MARK, _ENTRY = b"PK\1\2", "<4s24x3H12x"
_END_MARK, _END = b"PK\5\6", "<4s8x2L2x"
_END64_MARK, _END64 = b"PK\6\6", "<4sQ28x2Q"
_LOCATOR_MARK, _LOCATOR = b"PK\6\7", "<4s4xQ4x"
_ENTRY_BYTES, _END_BYTES, _END64_BYTES, _LOCATOR_BYTES = map(
    struct.calcsize, (_ENTRY, _END, _END64, _LOCATOR)
)
_END64_BODY_BYTES = 44
_ZIP64_BYTES = _END64_BYTES + _LOCATOR_BYTES
_MAX_COMMENT_BYTES = 1 << 16


class ZipDirectory:
    """The central directory of a ZIP in a seekable stream. A page is a byte range covering whole entries."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        end, tail = _find_end_record(stream)
        _, size, self._declared_start = struct.unpack(_END, tail[-_END_BYTES:])
        if tail.startswith(_END64_MARK) and tail.startswith(
            _LOCATOR_MARK, _END64_BYTES
        ):
            end -= _ZIP64_BYTES
            *_, size, self._declared_start = struct.unpack_from(_END64, tail)
        if size > end:
            raise zipfile.BadZipFile("The directory is larger than the file")
        self._whole = range(end - size, end)

    def pages(self) -> Iterator[range]:
        start, end = self._whole.start, self._whole.stop
        while start < end:
            stop = min(self._page_end(start), end) if end - start > PAGE_BYTES else end
            yield range(start, stop)
            start = stop

    def open(self, page: range) -> zipfile.ZipFile:
        """Open a view of the archive that contains only the members in ``page``."""
        if page == self._whole:
            return zipfile.ZipFile(self._stream)
        self._stream.seek(page.start)
        records = [
            self._stream.read(len(page)),
            struct.pack(
                _END64, _END64_MARK, _END64_BODY_BYTES, len(page), self._declared_start
            ),
            struct.pack(_LOCATOR, _LOCATOR_MARK, self._declared_start + len(page)),
            struct.pack(_END, _END_MARK, 0, 0),
        ]
        return zipfile.ZipFile(
            _SplicedStream(self._stream, self._whole.start, b"".join(records))
        )

    def _page_end(self, start: int) -> int:
        self._stream.seek(start)
        buffer = self._stream.read(PAGE_BYTES + _ENTRY_BYTES)
        offset = 0
        while offset < PAGE_BYTES:
            signature, *field_lengths = struct.unpack_from(_ENTRY, buffer, offset)
            if signature != _ENTRY_MARK:
                raise zipfile.BadZipFile("An entry of the directory is garbled")
            offset += _ENTRY_BYTES + sum(field_lengths)
        return start + offset


def _find_end_record(stream: BinaryIO) -> tuple[int, bytes]:
    """Return the end-of-central-directory record's offset and bytes, including the preceding ZIP64 record region."""
    size = stream.seek(0, io.SEEK_END)
    for comment_bytes in (0, _MAX_COMMENT_BYTES):
        tail_start = stream.seek(
            max(size - _ZIP64_BYTES - _END_BYTES - comment_bytes, 0)
        )
        tail = stream.read()
        offset = tail.rfind(
            _END_MARK, 0, max(len(tail) - _END_BYTES + len(_END_MARK), 0)
        )
        if offset >= (_ZIP64_BYTES if tail_start else 0):
            return (
                tail_start + offset,
                tail[max(offset - _ZIP64_BYTES, 0) : offset + _END_BYTES],
            )
    raise zipfile.BadZipFile("File is not a zip file")


class _SplicedStream(io.RawIOBase):
    """A read-only view of ``stream`` up to ``splice_offset``, followed by the bytes in ``tail``."""

    def __init__(self, stream: BinaryIO, splice_offset: int, tail: bytes):
        self._stream = stream
        self._cut = splice_offset
        self._tail = tail
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset + (0, self._position, self._cut + len(self._tail))[whence]
        )
        return self._position

    def read(self, size: int = -1) -> bytes:
        start, data = self._position, b""
        stop = self._cut + len(self._tail) if size < 0 else start + size
        if start < self._cut:
            self._stream.seek(start)
            data = self._stream.read(min(stop, self._cut) - start)
        data += self._tail[max(start - self._cut, 0) : max(stop - self._cut, 0)]
        self._position += len(data)
        return data
