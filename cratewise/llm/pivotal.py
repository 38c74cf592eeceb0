"""Find all word pairs at edit distance 1 using the pivotal prefix filter (Deng, Li and Feng, SIGMOD 2014).

Bigrams are globally ordered by ascending frequency, and a word's *prefix* is its three rarest. Dynamic programming
selects the two rarest non-overlapping ones as its *pivots*. An edit can change only one pivot, so in a matching pair,
the word whose prefix ends first has a pivot in the other's prefix, at most one position away. This allows an equi-join.

With only a few thousand bigrams, posting lists would grow linearly with the vocabulary and the join quadratically. The
join key therefore also includes the words' alignment around the gram. The text on each side of the gram is halved,
giving four segments. The edit falls in one, which determines the gram's position and leaves the other three equal.

Words that differ only within one segment, such as generated names, would still share a join key. A sampling pass
detects these hot alignments, and each is split into one key per code point in the segment. Words that share a split
key are nearly identical. Splitting never drops a pair, so sampling affects only performance, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.llm.arrays import (
    HashIndex,
    RollingHash,
    lengths_to_offsets,
    mix64,
    owners,
    concat_ranges,
)
from cratewise.llm.frames import PortableBroadcast, shuffle_partition_count
from cratewise.llm.texts import iter_block_slices, to_utf8_buffer
from cratewise.workspace import materialize

GRAM = 2
PIVOTS = 2
PREFIX = 3
MIN_LENGTH = GRAM * PIVOTS

# Bigrams are counted in this many hash slots to bound the broadcast size. Collisions only overestimate frequencies.
_SLOTS = 1 << 16
_CODE_POINT_BITS = 21
_KEY = ["gram", "position", "alignment"]
_ENTRY = "word string, prefix_end long, gram long, position long, alignment long"

# One in ``_PROBE_STEP`` words is sampled, and a join key is hot if it occurs at least ``_CROWDED_HITS`` times in the
# sample. Only the most frequent hot keys are broadcast.
_PROBE_STEP = 16
_CROWDED_HITS = 4
_MAX_CROWDED = 200_000

Batches = Iterator[pa.RecordBatch]


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return all pairs ``word`` < ``other`` that differ by one code point insertion, deletion or substitution.

    NULL words and words shorter than ``MIN_LENGTH`` code points are excluded, input words are deduplicated, and other
    columns are ignored. Time and memory per word are linear in its length.
    """
    candidates = candidate_pairs(words)
    return candidates.filter(
        F.arrow_udf(_one_edit_apart, "boolean")("word", "other")
    ).distinct()


def candidate_pairs(words: DataFrame) -> DataFrame:
    """Return candidate pairs ``word`` < ``other``, one row per match between a pivot and the other word's prefix."""
    eligible_words = words.select("word").filter(F.length("word") >= MIN_LENGTH)
    words = materialize(
        eligible_words.repartition(shuffle_partition_count(words), "word").distinct()
    )
    counts = (
        words.mapInArrow(_count_grams, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    frequencies = PortableBroadcast(
        words.sparkSession,
        np.bincount(*(column.to_numpy() for column in counts.columns), _SLOTS),
    )
    generate_rows = partial(
        _generate_join_rows, frequencies, _find_hot_alignments(words, frequencies)
    )
    pivots = words.mapInArrow(partial(generate_rows, True), _ENTRY)
    prefixes = words.mapInArrow(partial(generate_rows, False), _ENTRY).toDF(
        "other", "other_end", *_KEY
    )
    matches = pivots.join(prefixes.hint("merge"), _KEY).filter(
        "prefix_end <= other_end AND word != other"
    )
    return matches.select(
        F.least("word", "other").alias("word"),
        F.greatest("word", "other").alias("other"),
    )


def select_min_cost_disjoint_grams(
    positions: np.ndarray, costs: np.ndarray, count: int
) -> np.ndarray:
    """Return the column indices of each row's ``count`` non-overlapping grams with the lowest total cost."""
    precedes = positions[:, :, None] + GRAM <= positions[:, None, :]
    min_costs, predecessors = costs, []
    for _ in range(count - 1):
        candidate_costs = np.where(precedes, min_costs[:, :, None], np.inf)
        predecessors.append(candidate_costs.argmin(axis=1))
        min_costs = candidate_costs.min(axis=1) + costs
    selected = [min_costs.argmin(axis=1)]
    for predecessor in reversed(predecessors):
        selected.append(predecessor[np.arange(len(predecessor)), selected[-1]])
    return np.column_stack(selected[::-1])


class _WordCodePoints:
    """A batch of words stored as a flat code point array with per-word offsets and lengths."""

    def __init__(self, words: pa.Array):
        self.points = np.frombuffer(
            to_utf8_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every bigram with its word index and its position within that word."""
        counts = self.lengths - GRAM + 1
        word_idx = owners(counts)
        idx = concat_ranges(self.starts, counts)
        return (
            self.points[idx] << _CODE_POINT_BITS | self.points[idx + 1],
            word_idx,
            idx - self.starts[word_idx],
        )


def _hash_to_slots(grams: np.ndarray) -> np.ndarray:
    return (mix64(grams) % np.uint64(_SLOTS)).astype(np.int64)


def _blocks(batches: Batches) -> Iterator[pa.Array]:
    return (
        batch["word"][block]
        for batch in batches
        for block in iter_block_slices(batch["word"])
    )


def _count_grams(batches: Batches) -> Batches:
    counts = np.zeros(_SLOTS, np.int64)
    for words in _blocks(batches):
        counts += np.bincount(
            _hash_to_slots(_WordCodePoints(words).grams()[0]), minlength=_SLOTS
        )
    yield pa.record_batch({"slot": np.flatnonzero(counts), "count": counts[counts > 0]})


def _find_hot_alignments(
    words: DataFrame, frequencies: PortableBroadcast
) -> PortableBroadcast:
    def broadcast(alignments: np.ndarray) -> PortableBroadcast:
        return PortableBroadcast(
            words.sparkSession, HashIndex(np.unique(alignments).view(np.uint64))
        )

    sample = words.filter(F.xxhash64("word") % _PROBE_STEP == 0)
    rows = sample.mapInArrow(
        partial(
            _generate_join_rows, frequencies, broadcast(np.empty(0, np.int64)), False
        ),
        _ENTRY,
    )
    hot_keys = rows.groupBy(*_KEY).count().filter(F.col("count") >= _CROWDED_HITS)
    return broadcast(
        hot_keys.orderBy(F.desc("count"), *_KEY)
        .limit(_MAX_CROWDED)
        .toArrow()["alignment"]
        .to_numpy()
    )


def _generate_join_rows(
    frequencies: PortableBroadcast,
    crowded: PortableBroadcast,
    of_pivots: bool,
    batches: Batches,
) -> Batches:
    """Yield join rows for each word's pivots if ``of_pivots`` is true, otherwise for its prefix."""
    slot_ranks = np.argsort(np.argsort(frequencies.value, kind="stable"))
    for words in _blocks(batches):
        code_points = _WordCodePoints(words)
        grams, word_idx, position = code_points.grams()
        slots = _hash_to_slots(grams)
        sort_key = slot_ranks[slots] << GRAM * _CODE_POINT_BITS | grams
        order = np.lexsort([sort_key, word_idx])
        prefix = order[position < PREFIX].reshape(-1, PREFIX)
        prefix_end = sort_key[prefix[:, -1]]
        if of_pivots:
            pivot_idx = select_min_cost_disjoint_grams(
                position[prefix], frequencies.value[slots[prefix]], PIVOTS
            )
            selected = np.take_along_axis(prefix, pivot_idx, axis=1).ravel()
        else:
            # An edit creates up to two new grams, which can push a duplicate of the prefix's last gram up to two
            # positions past the prefix.
            selected = order[
                (position < PREFIX + GRAM) & (sort_key[order] <= prefix_end[word_idx])
            ]
        length_deltas = (-1, 0, 1) if of_pivots else (0,)
        for gram_idx, target_pos, alignment in _generate_alignments(
            code_points,
            word_idx[selected],
            position[selected],
            length_deltas,
            crowded.value,
        ):
            row_idx = word_idx[selected[gram_idx]]
            columns = [
                words.take(row_idx),
                prefix_end[row_idx],
                grams[selected[gram_idx]],
                target_pos,
                alignment,
            ]
            yield pa.record_batch(columns, names=["word", "prefix_end", *_KEY])


def _generate_alignments(
    code_points: _WordCodePoints,
    word: np.ndarray,
    position: np.ndarray,
    length_deltas: tuple[int, ...],
    crowded: HashIndex,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield alignments to a target word for each of ``length_deltas`` and each of the four possible edit segments.

    Each result holds the applicable gram indices, their positions in the target word, and hashes of the unedited text.
    """
    hasher = RollingHash(mix64(code_points.points))
    start = code_points.starts[word]
    source_length = code_points.lengths[word]

    def hash_unedited(
        gram_idx: np.ndarray, length: np.ndarray, head: np.ndarray, tail: np.ndarray
    ) -> np.ndarray:
        word_start = start[gram_idx]
        word_end = (start + source_length)[gram_idx]
        return mix64(hasher.of(word_start, head) + mix64(length[gram_idx])) + hasher.of(
            word_end - np.maximum(tail, 1), tail
        )

    def build_keys(
        gram_idx: np.ndarray, length: np.ndarray, head: np.ndarray, tail: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = hash_unedited(gram_idx, length, head, tail)
        hot_idx, _ = crowded.find(keys)
        widths = (length[gram_idx] - head - tail)[hot_idx]
        split_idx = np.repeat(gram_idx[hot_idx], widths)
        edit_pos = concat_ranges(head[hot_idx], widths)
        split_keys = hash_unedited(
            split_idx, length, edit_pos, length[split_idx] - edit_pos - 1
        )
        return np.append(np.delete(gram_idx, hot_idx), split_idx), np.append(
            np.delete(keys, hot_idx), split_keys
        )

    for delta in length_deltas:
        length, shifted = source_length + delta, position + delta
        for target_pos, begin, end in (
            (shifted, np.zeros_like(length), shifted),
            (position, position + GRAM, length),
        ):
            middle = (begin + end) // 2
            for head, tail, exists in (
                (begin, length - middle, middle > begin),
                (middle, length - end, end >= begin),
            ):
                gram_idx = np.flatnonzero(
                    exists & (head + tail < np.maximum(length, source_length))
                )
                gram_idx, keys = build_keys(
                    gram_idx, length, head[gram_idx], tail[gram_idx]
                )
                yield gram_idx, target_pos[gram_idx], keys.view(np.int64)


def _one_edit_apart(words: pa.Array, others: pa.Array) -> pa.Array:
    """Check whether the common prefix and suffix of two distinct words cover all but at most one code point of each."""
    pair = _WordCodePoints(words), _WordCodePoints(others)
    min_length, max_length = np.sort([side.lengths for side in pair], axis=0)
    row = owners(min_length)
    offset = concat_ranges(np.zeros_like(min_length), min_length)

    def get_match_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        match_length = min_length.copy()
        is_mismatch = left != right
        np.minimum.at(match_length, row[is_mismatch], offset[is_mismatch])
        return match_length

    prefix_length = get_match_length(
        *(side.points[side.starts[row] + offset] for side in pair)
    )
    suffix_length = get_match_length(
        *(side.points[(side.starts + side.lengths - 1)[row] - offset] for side in pair)
    )
    return pa.array(
        (max_length - min_length <= 1)
        & (prefix_length + suffix_length >= max_length - 1)
    )
