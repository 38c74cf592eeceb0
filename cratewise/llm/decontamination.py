"""Detect benchmark items in training documents using SimHash over sliding windows of each item's length.

Each window's fingerprint (Charikar, STOC 2002) is looked up in a multi-index of item fingerprints (Norouzi et al.,
CVPR 2012). Candidates within the Hamming radius are then verified by exact weighted shingle similarity.
The index is broadcast, so the documents are read once and never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from cratewise.algorithms.sequences import running_totals
from cratewise.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    mix64,
    owners,
    concat_ranges,
)
from cratewise.llm.frames import PortableBroadcast, temp_column_name, to_valid_utf8
from cratewise.llm.texts import Words, map_text_blocks
from cratewise.schemas import columns
from cratewise.workspace import materialize

_WINDOWS_PER_PROBE = 1024
_FULL_WEIGHT = 4
# Scripts written without spaces, plus the Japanese prolonged sound marks, which Unicode assigns to no single script.
_UNSPACED_LETTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\x{30FC}\x{FF70}]"
_MATCH_FIELDS = columns(
    first_word="long", n_words="long", distance="int", similarity="double"
)


@dataclass(frozen=True)
class LeakRule:
    """Leak thresholds: a window matches an item if it is within the Hamming ``radius`` and reaches ``min_similarity``.

    Shingles are word unigrams and bigrams, ignoring case and punctuation. Each is weighted by its byte length, capped
    at four, to downweight short, common words. Similarity is the weight shared by the window and the item, divided by
    the larger of their total weights, regardless of item length. Changing a word affects three shingles, so 0.8
    tolerates about one changed word in eight. Reordered words retain half the weight.

    The index finds every fingerprint within the radius. An exact copy has distance 0. At a similarity of 0.8, the
    distance is about 13 and exceeds 23 in about 0.1% of cases.

    At most ``max_index_bytes`` of benchmark text, plus one item, is indexed and broadcast at a time. A larger
    benchmark is split into chunks, which gives the same result but takes one pass over the documents per chunk.
    """

    min_similarity: float = 0.8
    radius: int = 23
    blocks: int = 8
    max_index_bytes: int = 8 << 20


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Scan each full ``text`` and add ``contaminated`` and ``leaks``, replacing any columns with those names.

    ``benchmark_df`` has ``item_id`` and ``text``. Each leaked item is listed once, sorted by ID, with its most similar
    window (the first in case of a tie): ``first_word``, ``n_words``, Hamming ``distance`` and ``similarity``.

    Texts and items that are NULL or contain no words match nothing, as does an empty benchmark. Chinese, Japanese,
    Thai, Lao, Khmer and Burmese are tokenized by character. Duplicate documents get the same result, and benchmark
    rows are deduplicated. A task loads even a very long text in full, using tens of bytes of memory per input byte.
    """
    return _with_leaks(docs_df, benchmark_df, rule, "leaks").withColumn(
        "contaminated", F.size("leaks") > 0
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, preserving the input schema."""
    leaks_col = temp_column_name("leaks")
    return (
        _with_leaks(docs_df, benchmark_df, rule, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule, output_col: str
) -> DataFrame:
    items_df = (
        benchmark_df.select("item_id", to_valid_utf8("text").alias("text"))
        .where("text != ''")
        .distinct()
    )
    leaks_type = ArrayType(
        StructType(
            [StructField("item_id", items_df.schema[0].dataType), *_MATCH_FIELDS]
        )
    )
    arrow_type = to_arrow_type(leaks_type)
    docs_df = docs_df.withColumn(output_col, F.array().cast(leaks_type))
    for chunk_idx, chunk_df in enumerate(
        _split_by_size(items_df, rule.max_index_bytes)
    ):
        index = PortableBroadcast(
            docs_df.sparkSession, _ItemIndex(chunk_df.toArrow(), rule)
        )
        matches = map_text_blocks(
            "text",
            lambda texts, index=index: pa.array(index.value.leaks(texts), arrow_type),
            leaks_type,
        )
        docs_df = (materialize(docs_df) if chunk_idx else docs_df).withColumn(
            output_col, F.sort_array(F.concat(output_col, matches))
        )
    return docs_df


def _split_by_size(items_df: DataFrame, max_bytes: int) -> list[DataFrame]:
    text_bytes = F.octet_length("text").cast("long")
    total_bytes = items_df.agg(F.sum(text_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items_df]
    offsets_df = materialize(
        running_totals(items_df, [], ["item_id", "text"], end=text_bytes)
    )
    return [
        offsets_df.where(f"(end - 1) DIV {max_bytes} = {chunk}")
        for chunk in range(-(-total_bytes // max_bytes))
    ]


def _words(texts: pa.Array) -> Words:
    return Words.folded(pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \0 "))


class _WeightedShingles:
    """Weighted shingles for a batch of texts, stored as interleaved unigrams and bigrams.

    A window of n words spans 2n - 1 consecutive shingles. The bigram after a text's last word belongs to no window.
    """

    def __init__(self, texts: pa.Array):
        words = _words(texts)
        hashes = words.hashes()
        lengths = words.ends - words.starts
        self.hashes = np.column_stack(
            [hashes, mix64(mix64(hashes) + np.roll(hashes, -1))]
        ).ravel()
        self.weights = np.minimum(
            np.column_stack([lengths, lengths + np.roll(lengths, -1)]), _FULL_WEIGHT
        ).ravel()
        self.n_words = words.counts
        self.starts = 2 * words.bounds[:-1]
        self.ends = 2 * words.bounds[1:] - 1

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the indices of the shingles covered by at least one of the given windows."""
        size = len(self.hashes) + 1
        return np.flatnonzero(
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )
        )

    def simhashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash fingerprint using prefix sums over the covered shingles."""
        covered = self.covered(starts, ends)
        starts = np.searchsorted(covered, starts)
        ends = np.searchsorted(covered, ends)
        hashes = self.hashes[covered]
        weights = self.weights[covered]
        fingerprints = np.zeros(len(starts), np.uint64)
        for bit in np.uint64(1) << np.arange(64, dtype=np.uint64):
            prefix_sums = lengths_to_offsets(np.where(hashes & bit, weights, -weights))
            fingerprints[prefix_sums[ends] > prefix_sums[starts]] |= bit
        return fingerprints

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag: Counter = Counter()
        for shingle, weight in zip(
            self.hashes[start:end].tolist(), self.weights[start:end].tolist()
        ):
            bag[shingle] += weight
        return bag


class HammingIndex:
    """Multi-index for finding all fingerprints in the same group within a Hamming radius of a query.

    When split into ``blocks`` blocks, two such fingerprints differ by at most ``radius // blocks`` bits in at least
    one. Each block is therefore indexed and probed with every value within that distance of the query's block.
    """

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int, blocks: int
    ):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = blocks
        block_bits = [
            [1 << bit for bit in range(block, 64, blocks)] for block in range(blocks)
        ]
        variants = [
            (sum(bits), sum(flipped_bits))
            for bits in block_bits
            for n_flips in range(radius // blocks + 1)
            for flipped_bits in combinations(bits, n_flips)
        ]
        self._masks, self._flips = np.array(variants, np.uint64).T
        self._index = HashIndex(
            self._keys(fingerprints[:, None], groups, np.unique(self._masks))
        )

    def near(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the query index, fingerprint index and Hamming distance of each match within the radius."""
        for offset in range(0, len(queries), _WINDOWS_PER_PROBE):
            batch = slice(offset, offset + _WINDOWS_PER_PROBE)
            variant_idx, block_idx = self._index.find(
                self._keys(
                    queries[batch, None] ^ self._flips, groups[batch], self._masks
                )
            )
            query_idx = offset + variant_idx // len(self._masks)
            candidate_idx = block_idx // self._blocks
            distance = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[candidate_idx]
            )
            yield from np.unique(
                np.stack([query_idx, candidate_idx, distance], axis=1)[
                    distance <= self._radius
                ],
                axis=0,
            ).tolist()

    @staticmethod
    def _keys(
        fingerprints: np.ndarray, groups: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        return mix64(
            (mix64(groups)[:, None] ^ mix64(masks)) + (fingerprints & masks)
        ).ravel()


class _ItemIndex:
    """Index of benchmark item fingerprints, with a shingle lookup for each item size and each size bucket."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        items = items.filter(_words(items["text"].combine_chunks()).counts > 0)
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        shingles = self._items = _WeightedShingles(items["text"].combine_chunks())
        self._fingerprints = HammingIndex(
            shingles.simhashes(shingles.starts, shingles.ends),
            shingles.n_words,
            rule.radius,
            rule.blocks,
        )
        sizes = np.unique(shingles.n_words).tolist()
        item_size = np.repeat(shingles.n_words, 2 * shingles.n_words)
        self._classes = [tuple(bucket) for _, bucket in groupby(sizes, int.bit_length)]
        self._known = {
            key: HashIndex(shingles.hashes[np.isin(item_size, key)])
            for key in (*sizes, *self._classes)
        }

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the most similar window for each item found in each text, keeping the first in case of a tie."""
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        shingles = _WeightedShingles(texts)
        if windows := [
            batch
            for sizes in self._classes
            for batch in self._windows(shingles, sizes)
            if len(batch[0])
        ]:
            text_indices, starts, ends, sizes = map(np.concatenate, zip(*windows))
            for window_idx, item_idx, distance in self._fingerprints.near(
                shingles.simhashes(starts, ends), sizes
            ):
                text_idx = text_indices[window_idx]
                start = starts[window_idx]
                end = ends[window_idx]
                if (
                    best_similarity := best_matches[text_idx].get(item_idx, [0])[-1]
                ) == 1:
                    continue
                window_bag = shingles.bag(start, end)
                item_bag = self._items.bag(
                    self._items.starts[item_idx], self._items.ends[item_idx]
                )
                similarity = (window_bag & item_bag).total() / max(
                    window_bag.total(), item_bag.total()
                )
                if (
                    similarity >= self._rule.min_similarity
                    and similarity > best_similarity
                ):
                    word_span = (start - shingles.starts[text_idx]) // 2, (
                        end - start + 1
                    ) // 2
                    best_matches[text_idx][item_idx] = (
                        self._item_ids[item_idx],
                        *word_span,
                        distance,
                        similarity,
                    )
        return [list(matches.values()) for matches in best_matches]

    def _windows(
        self, shingles: _WeightedShingles, sizes: tuple[int, ...]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, starts, ends and sizes of the candidate windows for one size bucket.

        A window's similarity is bounded by the fraction of its weight that occurs in items of that size, so windows
        below the threshold are pruned before fingerprinting. Most start offsets are pruned for the whole bucket.
        A text shorter than the window size is treated as a single window.
        """
        window_counts = np.maximum(
            shingles.n_words - sizes[0] + 1, shingles.n_words > 0
        )
        text_indices, starts = owners(window_counts), 2 * concat_ranges(
            shingles.starts // 2, window_counts
        )

        def get_window_ends(size: int) -> np.ndarray:
            return np.minimum(starts + 2 * size - 1, shingles.ends[text_indices])

        surplus = self._surplus(sizes, shingles.hashes, shingles.weights)
        is_viable_start = (
            np.maximum.accumulate(surplus[::-1])[::-1][get_window_ends(sizes[0])]
            >= surplus[starts]
        )
        text_indices, starts = text_indices[is_viable_start], starts[is_viable_start]
        covered = shingles.covered(starts, get_window_ends(sizes[-1]))
        for size in sizes if len(starts) else ():
            surplus = self._surplus(
                size, shingles.hashes[covered], shingles.weights[covered]
            )
            ends = get_window_ends(size)
            is_candidate = (ends - starts == 2 * size - 1) | (
                starts == shingles.starts[text_indices]
            )
            is_candidate &= (
                surplus[np.searchsorted(covered, ends)]
                >= surplus[np.searchsorted(covered, starts)]
            )
            yield text_indices[is_candidate], starts[is_candidate], ends[
                is_candidate
            ], np.full(is_candidate.sum(), size)

    def _surplus(
        self, sizes: int | tuple[int, ...], hashes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return prefix sums of the weight that may match items of these sizes minus the required weight, times 1000."""
        return lengths_to_offsets(
            weights
            * (
                1000 * self._known[sizes].may_hold(hashes)
                - int(1000 * self._rule.min_similarity)
            )
        )
