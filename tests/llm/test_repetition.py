import random
import re
from collections import Counter

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from cratewise.llm.repetition import (
    RepetitionRules,
    apply_quality_rules,
    drop_repetitive,
    measure_repetition,
)
from cratewise.llm.texts import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    collect_sorted,
    make_long_text,
    random_text,
    with_clashing_columns,
    split_words,
)


def brute_force_metrics(text, ngram_sizes=(3, 5, 7, 10)):
    words = split_words(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    repeated_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in line_counts.items()
    )

    def find_covered_positions(size, include_first):
        starts_by_ngram = {}
        for start in range(len(words) - size + 1):
            starts_by_ngram.setdefault(tuple(words[start : start + size]), []).append(
                start
            )
        repeated_starts = [
            start
            for starts in starts_by_ngram.values()
            if len(starts) > 1
            for start in starts[0 if include_first else 1 :]
        ]
        return {start + offset for start in repeated_starts for offset in range(size)}

    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(find_covered_positions(3, True)),
        "line_coverage": repeated_chars / (word_chars or 1),
        **{
            f"ngram_coverage_{n}": sum(
                len(words[i]) for i in find_covered_positions(n, False)
            )
            / (word_chars or 1)
            for n in ngram_sizes
        },
    }


TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "b ",
    "é#\n",
    "a b\n",
    "\n",
    "\r",
    "\u00a0",
    "😀",
    "\0",
    "eightbyt",
    "\t",
]


@hypothesis.settings(deadline=None, suppress_health_check=list(hypothesis.HealthCheck))
@hypothesis.given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        max_size=5,
    )
)
def test_metrics_match_brute_force(texts):
    metrics = measure_repetition(
        Words.between_spaces(pa.array(texts, pa.string())), [2, 5]
    )
    for i, text in enumerate(texts):
        assert {name: values[i] for name, values in metrics.items()} == pytest.approx(
            brute_force_metrics(text, [2, 5])
        )


def test_handles_edge_case_rows_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, make_long_text() + " the end of it" * 3]
    rows = [(None, "no id"), *enumerate(texts), (len(texts) - 1, texts[-1])]
    actual = collect_sorted(
        apply_quality_rules(with_clashing_columns(documents(spark, rows)))
    )
    assert [row.kept for row in actual] == [False] * len(texts) + [True] * 2
    for row, (_, text) in zip(actual[:-1], rows):
        expected = brute_force_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert actual[-1] == actual[-2]
    assert_passed_through(actual[0], "kept", "n_words")
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_coverage_rejects_texts_missed_by_base_rules_and_passes_at_threshold(spark):
    rng = random.Random(1)
    boilerplate_text = "".join(
        f"\nsubscribe-to-our newsletter-today\n{random_text(rng, 8)}" for _ in range(12)
    )
    repeated_passage = random_text(rng, 25)
    texts = [
        random_text(rng, 50),
        random_text(rng, 49),
        boilerplate_text,
        f"{repeated_passage} {random_text(rng, 50, 'bb')} {repeated_passage}",
        "la " * 60,
    ]
    docs_df = documents(spark, texts)
    flags = [
        (row.base_failed, row.kept)
        for row in collect_sorted(apply_quality_rules(docs_df))
    ]
    assert flags == [
        (False, True),
        (True, False),
        (False, False),
        (False, True),
        (True, False),
    ]
    filtered_df = drop_repetitive(docs_df, RepetitionRules(min_words=1))
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in collect_sorted(filtered_df)
    ] == [0, 1, 3]
