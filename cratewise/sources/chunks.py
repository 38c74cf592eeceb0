"""Content-defined chunking: split files at boundaries determined by their content rather than at fixed offsets.

A cut point depends only on the preceding eight bytes. Inserting or deleting bytes therefore changes the chunk that
contains the edit and leaves later chunks unchanged. For the same reason a task can begin in the middle of a file: it
starts at the first cut point in its byte range and stops at the first one past that range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.sources.tasks import READ_CHUNK_BYTES, open_source, ensure_min_partitions
from cratewise.sources.tree import split_into_byte_ranges

WINDOW_BYTES = 8

_DIGEST_BYTES = 16
_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class ChunkRule:
    """A chunk ends where the preceding eight bytes, read as a big-endian integer, equal 1 modulo ``divisor``.

    It also ends at ``max_bytes`` or at end of file. Chunks average about ``divisor`` bytes, and each is a row. The
    default suits small files. For terabytes, use a prime such as 65521, with ``max_bytes`` of about a megabyte.
    """

    divisor: int = 61
    max_bytes: int = 4096

    def __post_init__(self) -> None:
        if self.divisor < 2 or self.max_bytes < 1:
            raise ValueError(
                "The divisor must be at least 2, and a chunk needs at least one byte."
            )


def read_chunks(files: DataFrame, rule: ChunkRule = ChunkRule()) -> DataFrame:
    """Return one row of ``id``, ``chunk`` and ``length`` per chunk of the listed files, which must have an ``id``.

    ``chunk`` is the chunk's SHA-256 truncated to 128 bits. Files given by path are streamed, with large ones split
    across tasks. A failed read yields one row with a NULL ``chunk``.
    """
    if "content" in files.columns:
        splits = ensure_min_partitions(
            files.selectExpr("id", "content", "0 AS range_start", "NULL AS range_end")
        )
    else:
        ranges = split_into_byte_ranges(files.select("id", "local_path", "size_bytes"))
        splits = ranges.select("id", "local_path", "range_start", "range_end")
    chunks = splits.withColumn("range_end", F.col("range_end").cast("long"))
    chunks = chunks.mapInArrow(partial(_chunk_batches, rule), "id long, bytes binary")
    digest = F.substring(F.unhex(F.sha2("bytes", 256)), 1, _DIGEST_BYTES)
    return chunks.select(
        "id", digest.alias("chunk"), F.length("bytes").cast("long").alias("length")
    )


def split_into_chunks(
    stream: BinaryIO, rule: ChunkRule, start: int = 0, end: int | None = None
) -> Iterator[pa.Array]:
    """Yield the chunks from the first cut point at or after ``start`` up to the first at or after ``end``."""
    stream.seek(position := max(start - WINDOW_BYTES, 0))
    end = np.inf if end is None else end
    buffer, window, has_started = b"", b"", start == 0
    while (has_started or position < end) and (block := stream.read(READ_CHUNK_BYTES)):
        window = window[1 - WINDOW_BYTES :] + block
        position += len(block)
        cut_points = _find_cut_points(window, rule.divisor) + position - len(window)
        cut_points = cut_points[cut_points >= start]
        buffer = buffer + block
        if not has_started:
            if not len(cut_points) or cut_points[0] >= end:
                buffer = b""
                continue
            buffer = buffer[len(buffer) - (position - cut_points[0]) :]
            cut_points = cut_points[1:]
            has_started = True
        end_index = np.searchsorted(cut_points, end)
        buffer_offset = position - len(buffer)
        if end_index < len(cut_points):
            yield _to_arrow_array(
                buffer,
                _compute_chunk_bounds(
                    cut_points[: end_index + 1] - buffer_offset, rule.max_bytes
                ),
            )
            return
        # The last chunk may continue in the next block.
        bounds = _compute_chunk_bounds(
            np.append(cut_points - buffer_offset, len(buffer) + 1), rule.max_bytes
        )[:-1]
        yield _to_arrow_array(buffer, bounds)
        buffer = buffer[bounds[-1] :]
    if buffer:
        yield pa.array([buffer], pa.binary())


def _find_cut_points(data: bytes, divisor: int) -> np.ndarray:
    window_values = np.ndarray(
        max(len(data) - WINDOW_BYTES + 1, 0), ">u8", data, strides=(1,)
    )
    return np.flatnonzero(window_values % np.uint64(divisor) == 1) + WINDOW_BYTES


def _compute_chunk_bounds(cut_points: np.ndarray, max_bytes: int) -> np.ndarray:
    """Return chunk boundaries: 0, the ``cut_points``, and any others needed to keep chunks within ``max_bytes``."""
    starts = np.append(0, cut_points[:-1])
    counts = -((starts - cut_points) // max_bytes)
    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.append(np.repeat(starts, counts) + steps * max_bytes, cut_points[-1])


def _to_arrow_array(data: bytes, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _chunk_batches(
    rule: ChunkRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunks(
        source: str | bytes, start: int, end: int | None
    ) -> Iterator[pa.Array]:
        try:
            with open_source(source) as stream:
                yield from split_into_chunks(stream, rule, start, end)
        except OSError:
            yield pa.array([None], pa.binary())

    buffered, buffered_bytes = [], 0
    for batch in batches:
        for file_id, *split in zip(*(column.to_pylist() for column in batch.columns)):
            for chunks in iter_chunks(*split):
                buffered.append(
                    pa.record_batch(
                        {"id": np.full(len(chunks), file_id), "bytes": chunks}
                    )
                )
                if (
                    buffered_bytes := buffered_bytes + chunks.nbytes
                ) >= _BYTES_PER_BATCH:
                    yield pa.concat_batches(buffered)
                    buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
