"""Process blocks of texts as flat arrays of bytes, words and shingles.

Blocks are sized to fit the CPU cache and never split a text, so a task's memory use scales with its longest text
rather than its partition size. Words and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cratewise.llm.arrays import RollingHash, mix64, concat_ranges, runs, span_hashes
from cratewise.llm.frames import to_valid_utf8

BLOCK_BYTES = 1 << 19


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that split an array of texts into blocks of about ``block_bytes``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    for start, length in zip(*runs((np.cumsum(sizes) - sizes) // block_bytes)):
        yield slice(int(start), int(start + length))


def map_text_blocks(
    text: str | Column,
    func: Callable[[pa.Array], pa.Array],
    schema: DataType | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of whole texts in an Arrow UDF. Only the text column is sent to Python."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_block_slices(texts, block_bytes)]
        )

    # Mark as nondeterministic, or a filter on the result is pushed below the projection and the UDF runs twice.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(to_valid_utf8(text))


def to_struct_array(fields: Mapping[str, object]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_utf8_buffer(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of all texts, each followed by ``terminator``, and their offsets. NULL counts as empty."""
    empty = pa.scalar(b"", pa.large_binary())
    suffix = pa.scalar(terminator, pa.large_binary())
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(b""), empty, suffix
    )
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


@dataclass(frozen=True)
class Shingles:
    """All word shingles, in text order. ``counts`` holds the number of shingles per text."""

    hashes: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    counts: np.ndarray


class Words:
    """The words in a block of texts, stored as spans of ``data``. Each text in ``data`` has a newline appended."""

    def __init__(
        self, data: np.ndarray, text_bounds: np.ndarray, is_word_byte: np.ndarray
    ):
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.data, self.text_bounds = data, text_bounds
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, without normalization."""
        data, offsets = to_utf8_buffer(texts, b"\n")
        return cls(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def folded(cls, texts: pa.Array, digits: bool = True) -> Words:
        """Tokenize into case-folded runs of Unicode letters and, optionally, digits, ignoring punctuation."""
        texts = pc.utf8_lower(texts)
        for letter, folded_letter in (("ß", "ss"), ("ς", "σ")):
            texts = pc.replace_substring(texts, letter, folded_letter)
        data, offsets = to_utf8_buffer(
            pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " "), b"\n"
        )
        is_word_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
        if digits:
            is_word_byte |= (data >= ord("0")) & (data <= ord("9"))
        return cls(data, offsets, is_word_byte)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def characters(self) -> np.ndarray:
        """Return the number of code points in each word."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        word_indices = np.searchsorted(self.starts, continuations, "right") - 1
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.starts))
        )

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_bounds))

    def shingles(self, size: int) -> Shingles:
        """Return the shingles of ``size`` words. A shorter text produces one shingle, or none if it has no words."""
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        first_word = concat_ranges(self.bounds[:-1], counts)
        n_words = np.repeat(np.minimum(self.counts, size), counts)
        return Shingles(
            mix64(RollingHash(self.hashes()).of(first_word, n_words)),
            first_word,
            n_words,
            counts,
        )
