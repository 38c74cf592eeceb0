"""Compute content digests of whole files."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.schemas import columns
from cratewise.sources.tasks import (
    READ_CHUNK_BYTES,
    describe_error,
    open_source,
    read_each,
)

_BUILT_IN = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}

# Archive readers skip padding and parts of headers. Read gaps up to this size anyway to keep hashing in a single pass.
_MAX_GAP_BYTES = 1 << 16


def check_algorithms(algorithms: Sequence[str]) -> None:
    """Fail fast unless every algorithm is available in ``hashlib`` and has a fixed digest length."""
    for algorithm in algorithms:
        if (
            algorithm not in hashlib.algorithms_available
            or not hashlib.new(algorithm).digest_size
        ):
            raise ValueError(
                f"Unsupported hash algorithm {algorithm!r}; try md5, sha1 or sha256."
            )


def has_digest(algorithm: str) -> Column:
    """Check that a row has a well-formed hash from exactly this algorithm, so it can be compared with others."""
    is_well_formed = F.col("hash_value").rlike(
        rf"\A[0-9a-f]{{{2 * hashlib.new(algorithm).digest_size}}}\z"
    )
    return F.coalesce((F.col("hash_algo") == algorithm) & is_well_formed, F.lit(False))


def digest_stream(stream: BinaryIO, algorithms: Sequence[str]) -> list[str]:
    """Compute the hex digests of a stream of any length in a single pass."""
    digests = [hashlib.new(algorithm) for algorithm in algorithms]
    while chunk := stream.read(READ_CHUNK_BYTES):
        for digest in digests:
            digest.update(chunk)
    return [digest.hexdigest() for digest in digests]


class DigestingReader(io.RawIOBase):
    """A wrapper that hashes a seekable stream as it is read. Only bytes read out of order are read a second time."""

    def __init__(self, stream: BinaryIO, algorithm: str, prefix: bytes = b""):
        """``prefix`` holds any bytes already read from the start of the stream."""
        self._stream = stream
        self._digest = hashlib.new(algorithm, prefix)
        self._hashed = len(prefix)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._stream.seek(offset, whence)

    def read(self, size: int = -1) -> bytes:
        position = self._stream.tell()
        if 0 < (gap := position - self._hashed) <= _MAX_GAP_BYTES:
            self.seek(self._hashed)
            self.read(gap)
            self.seek(position)
        chunk = self._stream.read(size)
        overlap = self._hashed - position
        if 0 <= overlap < len(chunk):
            self._digest.update(chunk[overlap:])
            self._hashed += len(chunk) - overlap
        return chunk

    def finish(self) -> str:
        """Hash any remaining bytes and return the hex digest of the whole stream."""
        self.seek(self._hashed)
        while self.read(READ_CHUNK_BYTES):
            pass
        return self._digest.hexdigest()


def add_content_hashes(files: DataFrame, algorithms: Sequence[str]) -> DataFrame:
    """Add a lowercase hex digest column ``<algorithm>_hex`` to a file listing for each algorithm.

    Links are not hashed: a hashed link would look like a duplicate of its target, and a plan could keep the link and
    delete the file. A read failure sets the file's status to ``error``. Files given by path are streamed, so they
    may be larger than memory.
    """
    check_algorithms(algorithms)
    is_regular = F.col("status") == "file"
    if "content" in files.columns and _BUILT_IN.issuperset(algorithms):
        digests = {
            f"{name}_hex": F.when(is_regular, _built_in_digest(name))
            for name in algorithms
        }
        return files.withColumns(digests).drop("content")

    def hash_file(_: str, source: str | bytes) -> Iterator[tuple]:
        try:
            with open_source(source) as stream:
                yield None, *digest_stream(stream, algorithms)
        except OSError as error:
            yield describe_error(error), *(None for _ in algorithms)

    hash_schema = columns(
        error="string", **{f"{name}_hex": "string" for name in algorithms}
    )
    hashed = read_each(files.filter(is_regular).drop("error"), hash_file, hash_schema)
    with_status = hashed.withColumn(
        "status", F.when(F.col("error").isNull(), "file").otherwise("error")
    )
    return with_status.unionByName(
        files.filter(~is_regular).drop("content"), allowMissingColumns=True
    )


def _built_in_digest(algorithm: str) -> Column:
    if algorithm in ("md5", "sha1"):
        return F.call_function(algorithm, F.col("content"))
    return F.sha2("content", int(algorithm.removeprefix("sha")))
