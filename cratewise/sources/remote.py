"""List and read files by URI on the executors, for roots that are not mounted on any machine.

A location is ``scheme://authority/path``, where the path is literal, not percent-encoded. PyArrow provides the file
systems, such as ``s3``, ``gs``, ``abfss`` and ``hdfs``, and reads credentials from the executor's environment. Unlike
Spark's file sources, they list empty and hidden files and can stream files of any size.
"""

from __future__ import annotations

import errno
import io
import os
import re
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

# Require at least two characters in the scheme to distinguish it from a Windows drive letter.
_LOCATION = re.compile(r"([a-z][a-z0-9+.-]+)://([^/]*)(.*)", re.DOTALL)
_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 4 << 20

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def is_uri(location: str) -> bool:
    return bool(_LOCATION.match(location))


def describe(location: str) -> fs.FileInfo:
    """Return the type, size and modification time of a file or directory. Raise ``OSError`` if it doesn't exist."""
    filesystem, path = _resolve_filesystem(location)
    info = filesystem.get_file_info(path)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(errno.ENOENT, os.strerror(errno.ENOENT))
    return info


def is_folder(info: fs.FileInfo) -> bool:
    return info.type == fs.FileType.Directory


def children(location: str) -> list[fs.FileInfo]:
    """List a directory's direct children. The listing includes their metadata, so no per-file request is made."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.get_file_info(fs.FileSelector(path))


def open_file(location: str) -> BinaryIO:
    """Open a buffered, seekable stream that fetches a few megabytes at a time."""
    filesystem, path = _resolve_filesystem(location)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def canonicalize_location(location: str) -> tuple[str, str]:
    """Split a location into its file system root URI and path, normalizing scheme aliases."""
    scheme, authority, path = _LOCATION.match(location).groups()
    return f"{_HADOOP_SCHEMES.get(scheme, scheme)}://{authority}/", path.rstrip("/")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    root_uri, path = canonicalize_location(location)
    if root_uri not in _connections:
        try:
            _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
        except pa.ArrowException as error:
            raise OSError(errno.EINVAL, str(error)) from error
    filesystem, base_path = _connections[root_uri]
    return filesystem, base_path.rstrip("/") + path or "/"
