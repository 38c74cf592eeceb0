"""The words and misspellings in these tests are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from cratewise.llm import pivotal
from cratewise.llm.pivotal import (
    candidate_pairs,
    select_min_cost_disjoint_grams,
    find_one_edit_pairs,
)
from cratewise.llm.spelling import group_variants, explode_words
from cratewise.schemas import columns
from cratewise.workspace import create_small_df
from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, override_conf, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns


def make_words_df(spark, words):
    return create_small_df(spark, zip(words), columns(word="string"))


def brute_force_neighbours(words):
    """Find each word's neighbours at edit distance 1 by trying every deletion and substitution."""
    alphabet = set().union(*words)
    neighbours = defaultdict(set)
    for word in words:
        for candidate in {
            word[:i] + replacement + word[i + 1 :]
            for i in range(len(word))
            for replacement in ("", *alphabet)
        }:
            if candidate != word and candidate in words:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    return neighbours


def brute_force_corrections(occurrences):
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    neighbours = brute_force_neighbours(counts)
    top_neighbours = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
    }
    corrections = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


@pytest.mark.parametrize("count", [2, 3])
def test_pivots_are_min_cost_disjoint_grams(count):
    rng = np.random.default_rng(count)
    positions = np.array([rng.permutation(9)[:6] for _ in range(300)])
    costs = rng.integers(1, 9, (300, 6))
    for row_positions, row_costs, selected in zip(
        positions, costs, select_min_cost_disjoint_grams(positions, costs, count)
    ):
        disjoint_subsets = [
            list(subset)
            for subset in combinations(np.argsort(row_positions), count)
            if min(np.diff(row_positions[[*subset]])) > 1
        ]
        assert selected.tolist() in disjoint_subsets and row_costs[
            selected
        ].sum() == min(row_costs[subset].sum() for subset in disjoint_subsets)


@pytest.mark.parametrize(
    "alphabet, longest, kept", [("ab", 10, 1), ("aé😀", 7, 0.5), ("abcdefg", 5, 0.1)]
)
def test_one_edit_pairs_match_brute_force_with_repeated_grams(
    spark, alphabet, longest, kept
):
    rng = random.Random(longest)
    all_words = (
        "".join(letters)
        for length in range(4, longest + 1)
        for letters in product(alphabet, repeat=length)
    )
    words = {word for word in all_words if rng.random() < kept}
    expected = [
        (word, other)
        for word, neighbours in brute_force_neighbours(words).items()
        for other in neighbours
        if word < other
    ]
    assert_same_rows(
        find_one_edit_pairs(make_words_df(spark, [*words, *words, None, "", "aab"])),
        expected,
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abÉ", k=rng.randint(4, 7))) for _ in range(900)]
    occurrences = [word for word in words for _ in range(int(2 ** rng.uniform(0, 7)))]
    expected = brute_force_corrections(occurrences)
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    with override_conf(spark, LARGE_SCALE_CONF):
        assert_same_rows(group_variants(make_words_df(spark, occurrences)), expected)


def test_long_correction_chain_resolves_to_root(spark):
    occurrences = [
        word
        for n_edits in range(11)
        for word in ["b" * n_edits + "a" * (10 - n_edits)] * (3 << n_edits)
    ]
    assert set(values(group_variants(make_words_df(spark, occurrences)), "root")) == {
        "b" * 10
    }


def test_prunes_candidates_for_words_with_shared_grams_and_prefix(spark):
    rng = random.Random(2)
    words = {"unter" + "".join(rng.choices("abcd", k=16)) for _ in range(20_000)}
    assert candidate_pairs(make_words_df(spark, words)).count() < 2 * len(words)


def test_prunes_candidates_for_words_differing_in_one_segment(spark):
    rng = random.Random(3)
    words = {
        "xyzq" + "a" * 18 + "".join(rng.choices("ab", k=rng.randint(13, 15)))
        for _ in range(3000)
    }
    expected = [
        (word, other)
        for word, neighbours in brute_force_neighbours(words).items()
        for other in neighbours
        if word < other
    ]
    assert_same_rows(find_one_edit_pairs(make_words_df(spark, words)), expected)
    assert candidate_pairs(make_words_df(spark, words)).count() < 20 * len(expected)


@pytest.mark.parametrize("hits", [1, 3])
def test_narrowing_all_or_some_segments_preserves_pairs(spark, monkeypatch, hits):
    monkeypatch.setattr(pivotal, "_PROBE_STEP", 1)
    monkeypatch.setattr(pivotal, "_CROWDED_HITS", hits)
    rng = random.Random(hits)
    words = {
        "".join(rng.choices(rng.choice(["ab", "aé😀"]), k=rng.randint(4, 10)))
        for _ in range(5000)
    }
    expected = [
        (word, other)
        for word, neighbours in brute_force_neighbours(words).items()
        for other in neighbours
        if word < other
    ]
    assert_same_rows(find_one_edit_pairs(make_words_df(spark, words)), expected)


def test_handles_edge_case_rows_ties_and_long_words(spark):
    long_word = "ab" * 100_000
    texts = [
        *EDGE_CASE_TEXTS,
        "Hallo,HELLO;hullo " * 3,
        (9, "hallo hullo " * 2),
        (9, "hallo hullo " * 2),
        "ÉCLAT éclat " * 3,
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, f"{long_word} {long_word} {long_word}x " * 3])
    ).selectExpr("*", "0 AS word")
    assert_same_rows(
        group_variants(explode_words(docs_df).selectExpr("*", "0 AS n")),
        [
            ("hello", "hallo", "hallo", 3, 2, 7),
            *((word, None, word, 7, 2, None) for word in ("hallo", "hullo")),
            *((word, None, word, 3, 1, None) for word in ("Éclat", "éclat")),
            (long_word, None, long_word, 6, 1, None),
            (f"{long_word}x", long_word, long_word, 3, 1, 6),
        ],
    )
    assert group_variants(explode_words(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(explode_words(docs_df), ratio=1)
