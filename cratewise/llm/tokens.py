"""Tokenize documents and split them into chunks of token IDs for sequence packing."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cratewise.llm.arrays import lengths_to_offsets, owners, concat_ranges
from cratewise.llm.frames import to_valid_utf8
from cratewise.llm.texts import byte_mask, iter_block_slices, to_utf8_buffer

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Words are deduplicated within blocks of this size, so each distinct word is tokenized once per block.
_VOCABULARY_BLOCK_BYTES = 32 << 20
_WORDS_PER_CALL = 256

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\xc2\x80\x81\x9a\xa0"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split into chunks of at most ``max_length`` tokens.

    Returns one row per chunk: ``doc_id``, the zero-based chunk index ``piece``, the token offset ``start``, ``length``,
    and ``ids`` as little-endian 32-bit integers. Only a document's first chunk can be shorter than ``max_length``.
    A NULL or empty text yields just ``end_id``, a NULL ``doc_id`` is preserved, duplicate rows are chunked
    independently, and other columns are ignored. Each text must fit in task memory, but output row size is bounded.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            for block in iter_block_slices(batch["text"], _VOCABULARY_BLOCK_BYTES):
                for text_slice, ids, counts in encoder.encode(batch["text"][block]):
                    ids_with_eos = np.insert(ids, np.cumsum(counts), end_id)
                    yield _build_chunk_batch(
                        batch["doc_id"][block][text_slice],
                        ids_with_eos,
                        counts + 1,
                        max_length,
                    )
                pa.default_memory_pool().release_unused()

    return docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    ).mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_chunks = -(-token_counts // max_length)
    doc_index = owners(n_chunks)
    chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    end = token_counts[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * max_length
    length = np.minimum(end, max_length)
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(length)).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    chunk_tokens = pa.Array.from_buffers(pa.binary(), len(doc_index), buffers)
    columns = [
        doc_ids.take(doc_index),
        chunk_index.astype(np.int32),
        end - length,
        length,
        chunk_tokens,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


class _Encoder:
    """Encode texts to exactly the IDs that the wrapped tokenizer would produce.

    Byte-level tokenizers never merge across word boundaries, so each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _byte_level_token_sizes(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, flattened token IDs and per-text token counts for each block of ``texts``."""
        slices = list(iter_block_slices(texts))
        if self._token_bytes is None:
            for text_slice in slices:
                encoded = self._ids(texts[text_slice].fill_null("").to_pylist())
                yield text_slice, np.fromiter(chain(*encoded), np.uint32), np.array(
                    [len(ids) for ids in encoded]
                )
            return
        word_arrays, text_offsets = zip(
            *(_pretokenize(texts[text_slice]) for text_slice in slices)
        )
        vocabulary = pa.concat_arrays(
            [words.dictionary for words in word_arrays]
        ).dictionary_encode()
        # Arrow would otherwise retain its hash table memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        ids, token_offsets = self._encode_words(vocabulary.dictionary)
        index_maps = np.split(
            vocabulary.indices.to_numpy(),
            np.cumsum([len(words.dictionary) for words in word_arrays]),
        )
        for text_slice, words, index_map, offsets in zip(
            slices, word_arrays, index_maps, text_offsets
        ):
            word_indices = index_map[words.indices.to_numpy()]
            starts = token_offsets[word_indices]
            lengths = token_offsets[word_indices + 1] - starts
            yield text_slice, ids[concat_ranges(starts, lengths)], np.diff(
                lengths_to_offsets(lengths)[offsets]
            )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and each word's offset into them, derived from the tokens' byte lengths."""
        batches = (
            words[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._ids([batch], is_pretokenized=True)[0] for batch in batches
            ),
            np.uint32,
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_utf8_buffer(words)[1]
        )

    def _ids(self, inputs: list, is_pretokenized: bool = False) -> list[list[int]]:
        encoded = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return [encoding.ids for encoding in encoded]


def _byte_level_token_sizes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token ID, or None unless the only preprocessing is standard byte-level word splitting."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_words = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in added_tokens
    )
    if not is_standard or spans_words or config["normalizer"]:
        return None
    vocabulary = config["model"]["vocab"] | {
        token["content"].encode(): token["id"] for token in added_tokens
    }
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded words and return them with each text's word offset.

    Splits occur only at boundaries that no token can span: before whitespace that follows non-whitespace, and between
    a letter and a period or comma.
    """
    data, text_offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[1:-1], data[2:]
    starts_space = (
        byte_mask(current, b" \n")
        & (previous > ord(" "))
        & ~byte_mask(data[:-2], _WIDE_SPACE_BYTES)
    )
    is_boundary[2:-1] = starts_space | (
        byte_mask(current, b".,") & (previous >= ord("a")) & (previous <= ord("z"))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer(word_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)
