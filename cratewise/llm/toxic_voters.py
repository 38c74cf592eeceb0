"""Lexicons and regex patterns used by the toxicity labeling functions.

The seed lexicons and patterns are hard-coded and English-only. Other lexicons are induced from labeled documents in
any language. They contain either whole words or stems, which also match word forms absent from the labeled data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join, top_per_group
from cratewise.llm.arrays import HashIndex, span_hashes
from cratewise.llm.linear import Vocabulary
from cratewise.llm.texts import Words, iter_block_slices
from cratewise.workspace import materialize

# Common abusive English terms, by category.
SEED_LEXICONS = {
    "insult": "clown cretin dumb fool idiot idiots imbecile jerk loser losers moron morons stupid",
    "contempt": "disgusting filth garbage parasite pathetic scum subhuman trash vermin vile worthless",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucking shit",
}

# Abusive phrases, in RE2 syntax.
SEED_PATTERNS = {
    "attack": r"\byou(?:'re| are)? (?:an? |such an? |so )?(?:idiot|moron|loser|fool|stupid|pathetic|worthless|trash)\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"\b(?:(?:kill|hurt|beat|destroy) (?:you|yourself)|you (?:should|deserve to) die)\b",
}

# Word prefix length in bytes for each induced lexicon; 0 means the whole word.
STEM_BYTES = (0, 4, 5, 7)

# Minimum lift (toxic vs. clean frequency) and likelihood-ratio statistic for a candidate term.
_MIN_LIFT = 5
_MIN_EVIDENCE = 15
# Each toxic text contributes only its top candidates, so a heavily duplicated text can't add all its words.
_MAX_TERMS_PER_EXAMPLE = 3


@dataclass(frozen=True)
class Lexicon:
    name: str
    stem_bytes: int
    terms: HashIndex

    def hits(self, vocabulary: Vocabulary) -> np.ndarray:
        """Count the distinct words in each text that match the lexicon."""
        word_indices, _ = self.terms.find(_hash_stems(vocabulary, self.stem_bytes))
        return np.bincount(
            vocabulary.text_of[word_indices], minlength=len(vocabulary.counts)
        )


@dataclass(frozen=True)
class Detectors:
    lexicons: tuple[Lexicon, ...]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*(lexicon.name for lexicon in self.lexicons), *self.patterns]

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, Vocabulary]:
        """Return the hit matrix and the vocabulary of ``texts``.

        The matrix has one row per text: a hit count for each lexicon, followed by a 0/1 flag for each pattern.
        """
        vocabulary = Vocabulary(Words.folded(texts))
        hit_counts = [lexicon.hits(vocabulary) for lexicon in self.lexicons]
        for pattern in self.patterns.values():
            hit_counts.append(
                pc.match_substring_regex(texts, pattern, ignore_case=True)
                .fill_null(False)
                .cast(pa.int64())
            )
        return np.column_stack(hit_counts), vocabulary


def build_lexicon(name: str, words: str) -> Lexicon:
    return Lexicon(
        name, 0, HashIndex(Vocabulary(Words.folded(pa.array([words]))).hashes)
    )


def induce_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Induce one lexicon per entry of ``STEM_BYTES`` from a bounded sample of ``text`` and 0/1 ``label``.

    Each toxic example adds at most three terms per lexicon, so the sample size also bounds the lexicon size.
    """
    deduplicated = materialize(
        examples.groupBy("text").agg(F.max("label").alias("label")).dropna()
    )
    deduplicated = deduplicated.withColumn("example", F.xxhash64("text"))
    schema = "example long, is_toxic boolean, stem_bytes int, term long, words long"
    term_stats = deduplicated.mapInArrow(_extract_terms, schema).groupBy(
        "stem_bytes", "term"
    )
    agg_exprs = (
        "sum(IF(is_toxic, words, 0)) AS toxic",
        "sum(words) AS total",
        "count_if(is_toxic) AS texts",
    )
    term_stats = materialize(term_stats.agg(*map(F.expr, agg_exprs)))
    toxic_words, total_words = (
        term_stats.filter("stem_bytes = 0").agg(F.sum("toxic"), F.sum("total")).first()
    )
    base_rate = ((toxic_words or 0) + 1) / ((total_words or 0) + 2)

    toxic = F.col("toxic")
    clean = F.col("total") - F.col("toxic")
    total = F.col("total")
    clean_llr = F.when(
        clean > 0, clean * F.log(clean / total / (1 - base_rate))
    ).otherwise(0)
    g_statistic = (2 * (toxic * F.log(toxic / total / base_rate) + clean_llr)).alias(
        "evidence"
    )
    is_candidate = (
        (F.col("texts") > 1)
        & (toxic * (1 - base_rate) >= _MIN_LIFT * base_rate * clean)
        & (g_statistic >= _MIN_EVIDENCE)
    )
    candidates = materialize(
        term_stats.filter(is_candidate).select("stem_bytes", "term", g_statistic)
    )

    matches = lookup_join(
        deduplicated.filter("label > 0").mapInArrow(_extract_terms, schema),
        candidates,
        ["stem_bytes", "term"],
    )
    order_by = [F.desc("evidence"), "term"]
    top_terms = top_per_group(
        matches, ["example", "stem_bytes"], order_by, _MAX_TERMS_PER_EXAMPLE, "rank"
    )
    term_table = top_terms.select(*candidates.columns).distinct().toArrow()
    stem_bytes = term_table["stem_bytes"].to_numpy()
    terms = term_table["term"].to_numpy().view(np.uint64)
    return [
        Lexicon(f"induced_{size or 'word'}", size, HashIndex(terms[stem_bytes == size]))
        for size in STEM_BYTES
    ]


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each example's terms, with the number of its distinct words that map to each term."""
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            vocabulary = Vocabulary(Words.folded(batch["text"][block]))
            example_ids = batch["example"][block].to_numpy()
            is_toxic = batch["label"][block].to_numpy() > 0
            for size in STEM_BYTES:
                terms = _hash_stems(vocabulary, size).view(np.int64)
                _, first_index, word_counts = np.unique(
                    terms + vocabulary.text_of, return_index=True, return_counts=True
                )
                text_index = vocabulary.text_of[first_index]
                columns = [
                    example_ids[text_index],
                    is_toxic[text_index],
                    np.full(len(text_index), size, np.int32),
                    terms[first_index],
                    word_counts,
                ]
                yield pa.record_batch(
                    columns,
                    names=["example", "is_toxic", "stem_bytes", "term", "words"],
                )


def _hash_stems(vocabulary: Vocabulary, stem_bytes: int) -> np.ndarray:
    if not stem_bytes:
        return vocabulary.hashes
    return span_hashes(
        vocabulary.data,
        vocabulary.starts,
        np.minimum(vocabulary.ends, vocabulary.starts + stem_bytes),
    )
