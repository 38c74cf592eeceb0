"""Quality filters based on repetition coverage: the fraction of a text in duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cratewise.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    mix64,
    flag_duplicates,
    owners,
    span_hashes,
)
from cratewise.llm.frames import with_struct_fields
from cratewise.llm.texts import Words, byte_mask, map_text_blocks, to_struct_array

SYMBOLS = b"#*$%&|<>"
_BASE_WINDOW = 3
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet to be kept.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in 3-word windows
    that occur more than once. The coverage rules limit the fraction of word characters in second and later occurrences
    of lines, and of n-grams of each length. Short n-grams repeat in any prose, so their limits are higher.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.3
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.5, 5: 0.4, 7: 0.35, 10: 0.3}
    )


def apply_quality_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each full ``text``, without a shuffle.

    Words are split on ASCII whitespace. These columns are added, replacing any with the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in 3-word windows that occur more than once, including the first occurrence;
    - ``line_coverage`` and one ``ngram_coverage_<n>`` for each length in the rules;
    - ``base_failed``, and ``kept``, which is true if all base and coverage rules pass. Thresholds are inclusive.

    A NULL or empty text scores 0 on every metric, so it fails the minimum word count. Duplicate rows get the same
    result. Even a very long text is processed whole in one task, using about 20 bytes of memory per input byte.
    """
    return with_struct_fields(docs, _quality_column(rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, without adding any columns."""
    return docs.filter(_quality_column(rules)["kept"])


def _quality_column(rules: RepetitionRules) -> Column:
    coverage_names = [
        "line_coverage",
        *(f"ngram_coverage_{size}" for size in sorted(rules.max_ngram_coverage)),
    ]
    fields = [
        *(f"{name} long" for name in _COUNTS),
        *(f"{name} double" for name in coverage_names),
    ]
    schema = ", ".join([*fields, "base_failed boolean", "kept boolean"])
    return map_text_blocks("text", lambda texts: _evaluate_rules(texts, rules), schema)


def _evaluate_rules(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    stats = measure_repetition(
        Words.between_spaces(texts), sorted(rules.max_ngram_coverage)
    )
    n_words = stats["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * stats["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    passed = ~base_failed & (stats["line_coverage"] <= rules.max_line_coverage)
    for size, limit in rules.max_ngram_coverage.items():
        passed &= stats[f"ngram_coverage_{size}"] <= limit
    return to_struct_array({**stats, "base_failed": base_failed, "kept": passed})


def measure_repetition(words: Words, ngram_sizes: list[int]) -> dict[str, np.ndarray]:
    """Compute the count and coverage metrics of ``apply_quality_rules`` for a block of texts."""
    word_lengths = words.characters()
    char_offsets = lengths_to_offsets(word_lengths)
    word_chars = np.diff(char_offsets[words.bounds])
    divisor = np.maximum(word_chars, 1)
    line_text_ids, line_chars = _find_duplicate_lines(words, char_offsets)
    counts = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.count_bytes(byte_mask(words.data, SYMBOLS)),
        "n_dup_lines": np.bincount(line_text_ids, minlength=len(divisor)),
    }
    coverages = {
        "line_coverage": np.bincount(line_text_ids, line_chars, len(divisor)) / divisor
    }

    def count_covered(
        starts: np.ndarray, size: int, prefix_sums: np.ndarray
    ) -> np.ndarray:
        ends = np.minimum(starts + size, np.append(starts[1:], len(word_lengths)))
        running_totals = lengths_to_offsets(prefix_sums[ends] - prefix_sums[starts])
        return np.diff(running_totals[np.searchsorted(starts, words.bounds)])

    for size, dup_starts, is_first in _find_repeated_ngrams(
        words, sorted({_BASE_WINDOW, *ngram_sizes})
    ):
        if size == _BASE_WINDOW:
            counts["n_repeat_words"] = count_covered(
                dup_starts, size, np.arange(len(word_lengths) + 1)
            )
        if size in ngram_sizes:
            coverages[f"ngram_coverage_{size}"] = (
                count_covered(dup_starts[~is_first], size, char_offsets) / divisor
            )
    return counts | coverages


def _find_repeated_ngrams(
    words: Words, sizes: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size, the start indices of the n-grams repeated within a text, and a mask of first occurrences.

    An n-gram can only repeat if its prefix does, so each size checks only the matches from the previous size.
    """
    rolling = RollingHash(words.hashes())
    text_salt = mix64(np.arange(len(words.counts)))
    text_ids = owners(words.counts)
    starts = np.arange(len(text_ids))
    for size in sizes:
        starts = starts[starts + size <= words.bounds[1:][text_ids[starts]]]
        is_repeated, is_first = flag_duplicates(
            rolling.of(starts, size) + text_salt[text_ids[starts]]
        )
        starts = starts[is_repeated]
        yield size, starts, is_first[is_repeated]


def _find_duplicate_lines(
    words: Words, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word character count of each non-blank line already seen in the same text."""
    line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    line_chars = np.diff(char_offsets[np.searchsorted(words.starts, line_bounds)])
    nonblank_lines = np.flatnonzero(line_chars)
    starts = line_bounds[nonblank_lines]
    ends = line_bounds[nonblank_lines + 1]
    text_ids = np.searchsorted(words.text_bounds, starts, "right") - 1
    _, is_first = flag_duplicates(
        span_hashes(words.data, starts, ends) + mix64(text_ids)
    )
    return text_ids[~is_first], line_chars[nonblank_lines[~is_first]]
