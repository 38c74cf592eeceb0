"""Adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012) over the weighted tokens from ``build_shingle_sets``.

Sets are sorted in a global order of ascending frequency. If two sets have the required overlap ``o``, their prefixes
of ``size - o + m`` shingles share at least ``m``. A longer prefix reads more posting list entries but leaves fewer
candidate pairs to verify. The overlap must cover a larger fraction of the smaller set, so each set has a long prefix
for matching smaller sets and a short prefix for matching larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cratewise.llm.arrays import mix64, owners, concat_ranges

PREFIX_FIELDS = "min_matches long, long_prefix long, short_prefix long, family long, centrality double"
LINK_FIELDS = "doc_a long, doc_b long, intersection long, similarity double"

_MAX_MATCHES = 16
_FAMILY_FREQUENCY_RATIO = 4
_TOKENS_PER_PRODUCT = 2048


def choose_prefixes(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append ``PREFIX_FIELDS`` to sets with ``n_shingles`` and ``tokens``. Prefix lengths are measured in tokens.

    ``family`` is a weighted MinHash that near-duplicates tend to share, and ``centrality`` is highest for the version
    the others derive from. Both only affect where and when sets are compared. All sets in a family are compared
    pairwise, so the MinHash uses only tokens about as rare as the short prefix. As a result, template text outside
    the prefixes doesn't group pages into a family. A set without a short prefix forms a singleton family.
    """
    names = [field.split()[0] for field in PREFIX_FIELDS.split(", ")]
    for batch in batches:
        frequency, token, weight = (
            field.to_numpy() for field in batch["tokens"].flatten().flatten()
        )
        weighted_hash = -np.log((mix64(token) + 1.0) / 2.0**64) / weight
        ends = np.cumsum(batch["tokens"].value_lengths().to_numpy())
        rows = []
        sets = zip(
            batch["doc_id"].to_pylist(),
            batch["n_shingles"].to_pylist(),
            map(slice, [0, *ends], ends),
        )
        for doc_id, size, span in sets:
            *_, n_short = prefix = _min_cost_prefix(
                size, frequency[span], weight[span], percent
            )
            n_rare = np.searchsorted(
                frequency[span],
                _FAMILY_FREQUENCY_RATIO * frequency[span][n_short - 1],
                "right",
            )
            family = (
                token[span][weighted_hash[span][:n_rare].argmin()]
                if n_short
                else doc_id
            )
            rows.append(
                (*prefix, family, weight[span] @ np.log(frequency[span]) / size)
            )
        yield pa.record_batch(
            [*batch.columns, *map(np.array, zip(*rows))],
            names=[*batch.schema.names, *names],
        )


def _min_cost_prefix(
    size: int, frequency: np.ndarray, weight: np.ndarray, percent: int
) -> tuple[int, int, int]:
    """Return the match count with the lowest estimated cost, and its long and short prefix lengths in tokens.

    The cost is the number of posting list entries read, plus ``size`` per candidate verified. The number of documents
    with ``m`` matches is bounded by both the entry count divided by ``m`` and the single-match prefix's entry count.
    Only short prefixes are indexed, so candidates are estimated from the short prefix if there is one.
    """
    n_shared = weight.sum()
    offsets = size - n_shared + np.append(0, np.cumsum(weight))
    cumulative_entries = np.append(0, np.cumsum(weight * (frequency - 1.0)))
    min_overlaps = np.array(
        [[-(-percent * size // 100)], [-(-2 * percent * size // (100 + percent))]]
    )
    matches = np.arange(1, min(_MAX_MATCHES, min_overlaps.min()) + 1)
    lengths = np.where(n_shared >= min_overlaps, size - min_overlaps + matches, 0)
    long_entries, short_entries = np.interp(lengths, offsets, cumulative_entries)
    index_entries = short_entries if short_entries.any() else long_entries
    best = np.argmin(
        long_entries
        + short_entries
        + size * np.minimum(index_entries[0], index_entries / matches)
    )
    return matches[best], *np.searchsorted(offsets[:-1], lengths[:, best])


def verify_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Return the pairs across a tile's two sides whose Jaccard similarity is at least ``percent`` / 100.

    Pairs are filtered by size and prefix matches, then verified by exact intersection.
    """
    sets = _Tile(tile)
    left_id, right_id = sets.sides("doc_id")
    left_size, right_size = sets.sides("n_shingles")
    # Pairs within a family appear in both orders, so keep only one.
    is_candidate = np.not_equal(*sets.sides("family")) | (left_id < right_id)
    is_candidate &= 100 * np.minimum(left_size, right_size) >= percent * np.maximum(
        left_size, right_size
    )
    in_long = sets.within("long_prefix")
    in_short = sets.within("short_prefix")
    matches = np.where(
        left_size >= right_size,
        sets.common(in_long, in_short),
        sets.common(in_short, in_long),
    )
    is_candidate &= matches >= np.minimum(*sets.sides("min_matches"))

    token_mask = sets.of(is_candidate.any(axis=1), is_candidate.any(axis=0))
    intersection = sets.common(token_mask, token_mask)
    union = left_size + right_size - intersection
    is_similar = is_candidate & (100 * intersection >= percent * union)
    columns = (
        np.minimum(left_id, right_id),
        np.maximum(left_id, right_id),
        intersection,
        intersection / union,
    )
    return pa.table(
        [values[is_similar] for values in columns],
        names=["doc_a", "doc_b", "intersection", "similarity"],
    )


class _Tile:
    """A block of a few hundred sets, compared as left-by-right matrices using token masks.

    Rows where ``is_guest`` is true form the right side; the rest form the left.
    """

    def __init__(self, tile: pa.Table):
        self._tile = tile.sort_by("is_guest")
        self._hosts = len(tile) - int(tile["is_guest"].to_numpy().sum())
        tokens = self._tile["tokens"].combine_chunks()
        lengths = tokens.value_lengths().to_numpy()
        _, token, self._weight = (
            field.to_numpy() for field in tokens.flatten().flatten()
        )
        self._row = owners(lengths)
        self._position = concat_ranges(np.zeros_like(lengths), lengths)
        self._code = np.unique(token, return_inverse=True)[1]

    def sides(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        values = self._tile[column].to_numpy()
        return values[: self._hosts, None], values[None, self._hosts :]

    def within(self, prefix_column: str) -> np.ndarray:
        return self._position < self._tile[prefix_column].to_numpy()[self._row]

    def of(self, left_values: np.ndarray, right_values: np.ndarray) -> np.ndarray:
        return np.append(left_values, right_values)[self._row]

    def common(self, left_mask: np.ndarray, right_mask: np.ndarray) -> np.ndarray:
        """Return the total weight of the selected tokens shared by each left-right pair."""
        is_right = self._row >= self._hosts
        selected = np.flatnonzero(np.where(is_right, right_mask, left_mask))
        on_side = np.zeros((2, len(self._code)), bool)
        on_side[is_right[selected].astype(int), self._code[selected]] = True
        is_shared = on_side.all(axis=0)
        selected = selected[is_shared[self._code[selected]]]
        chunk_ids, columns = np.divmod(
            np.cumsum(is_shared)[self._code[selected]] - 1, _TOKENS_PER_PRODUCT
        )
        overlap = np.zeros((self._hosts, len(self._tile) - self._hosts))
        for chunk_id in range(chunk_ids.max(initial=-1) + 1):
            entries = selected[chunk_ids == chunk_id]
            column = columns[chunk_ids == chunk_id]
            weights = np.zeros((len(self._tile), column.max() + 1))
            weights[self._row[entries], column] = self._weight[entries]
            overlap += weights[: self._hosts] @ np.sign(weights[self._hosts :]).T
        return overlap.astype(np.int64)
