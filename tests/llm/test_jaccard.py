import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from cratewise.llm import jaccard, prefixes, shingle_sets
from cratewise.llm.arrays import HashIndex
from cratewise.llm.jaccard import (
    JaccardRule,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tests.helpers import LARGE_SCALE_CONF, override_conf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    make_long_text,
    random_text,
    with_clashing_columns,
    split_words,
)


def shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_links(texts, rule):
    doc_shingles = [shingles(text, rule.shingle_words) for text in texts]
    return {
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(enumerate(doc_shingles), 2)
        if (overlap := len(shingles_a & shingles_b))
        and 100 * overlap
        >= rule.percent * (len(shingles_a) + len(shingles_b) - overlap)
    }


def brute_force_groups(texts, rule=JaccardRule()):
    edges = brute_force_links(texts, rule)
    labels = list(range(len(texts)))
    converged = False
    while not converged:
        converged = all(labels[a] == labels[b] for a, b in edges)
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (doc_id, len(shingles(text, rule.shingle_words)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    original = random_text(rng, 150)
    short_original = random_text(rng, 100)
    template = random_text(rng, 80)
    words = random_text(rng, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few  WORDS",
        "few\nwords",
        "few words é",
        "few words É",
    ]
    texts += [original] * 200 + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(330)
    ]
    texts += [apply_random_edits(rng, short_original, 2) for _ in range(40)]
    texts += [f"{template} {random_text(rng, rng.randrange(25))}" for _ in range(60)]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 200, 10)]
    texts += [" ".join(words[300 : 300 + size]) for size in (54, 44, 35)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(120)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("pivots, overrides", [(64, {}), (2, LARGE_SCALE_CONF)])
def test_groups_match_brute_force(spark, texts, pivots, overrides):
    with override_conf(spark, overrides):
        actual = collect_sorted(
            near_duplicate_groups(documents(spark, texts), pivots=pivots)
        )
    assert [tuple(row) for row in actual] == brute_force_groups(texts)


@pytest.mark.parametrize(
    "rule", [JaccardRule(), JaccardRule(shingle_words=3, percent=55)]
)
def test_join_classes_and_pairs_expand_to_all_similar_pairs(spark, texts, rule):
    join_result = jaccard_join(documents(spark, texts), rule)
    members_by_class = defaultdict(list)
    for row in collect_sorted(join_result.members):
        members_by_class[row.class_id].append(row.doc_id)
    edges = [
        pair
        for members in members_by_class.values()
        for pair in combinations(members, 2)
    ]
    for row in join_result.pairs.toArrow().to_pylist():
        edges += [
            (min(pair), max(pair))
            for pair in product(
                members_by_class[row["doc_a"]], members_by_class[row["doc_b"]]
            )
        ]
    assert sorted(edges) == sorted(brute_force_links(texts, rule))


def test_groups_match_brute_force_with_many_buckets_per_task_and_no_hot_shingles(
    spark, texts, monkeypatch
):
    for name, value in {
        "_MAX_HOT_SHINGLES": 0,
        "_COMMON_HOLDERS": 30,
        "_POSTINGS_PER_BUCKET": 400,
    }.items():
        monkeypatch.setattr(shingle_sets, name, value)
    docs_df = documents(spark, texts)
    shared_df = shingle_sets.build_shingle_sets(docs_df, 5).shared
    assert shared_df.selectExpr("max(array_max(tokens.frequency))").first()[0] == 30
    assert [
        tuple(row) for row in collect_sorted(near_duplicate_groups(docs_df))
    ] == brute_force_groups(texts)


def test_bucket_tokens_stream_common_shingles_and_are_order_independent(monkeypatch):
    monkeypatch.setattr(shingle_sets, "_COMMON_HOLDERS", 100)
    doc_frequencies = {1: 50_000, 2: 100, 3: 99, 4: 99, 5: 1}
    hash_high_bits = np.repeat(
        np.array([*doc_frequencies], np.uint32), [*doc_frequencies.values()]
    )
    doc_ids = np.concatenate([*map(np.arange, doc_frequencies.values())])
    empty_hot_shingles = np.empty(0, np.uint64)

    def collect_tokens(order):
        emitted = []

        def iter_batches():
            for start in range(0, len(order), 500):
                assert start - len(emitted) < 4 * 100
                indices = order[start : start + 500]
                yield [
                    doc_ids[indices],
                    hash_high_bits[indices],
                    np.zeros(len(indices), np.uint16),
                ]

        for batch in shingle_sets._build_bucket_tokens(
            HashIndex(empty_hot_shingles), empty_hot_shingles, iter_batches()
        ):
            emitted += zip(
                *(
                    batch[name].tolist()
                    for name in ("doc", "frequency", "weight", "token")
                )
            )
        return sorted(emitted)

    expected = collect_tokens(np.arange(len(doc_ids)))
    assert [token[1:3] for token in expected if token[0] == 0] == [
        (99, 2),
        (100, 1),
        (100, 1),
    ]
    assert len(expected) == 50_000 + 100 + 99
    assert (
        collect_tokens(np.random.default_rng(1).permutation(len(doc_ids))) == expected
    )


def test_handles_edge_case_rows_and_long_texts(spark):
    text = make_long_text()
    rows = [
        (None, text),
        (-5, text),
        (-5, text),
        (1, text + " more"),
        (2, text[: len(text) // 2]),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (3, None), (4, None), (6, "b"), (7, "a"), (7, "b")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in collect_sorted(deduplicated_df.select("doc_id"))] == [
        None,
        -5,
        2,
        3,
        4,
        6,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_prefix_is_extended_only_while_posting_lists_are_short():
    def required_matches(frequencies):
        return prefixes._min_cost_prefix(
            100, np.array(frequencies), np.ones(100, int), 80
        )[0]

    assert required_matches([2] * 21 + [10**6] * 79) == 1
    assert required_matches([2] * 25 + [10**6] * 75) == 5
    assert required_matches([50] * 100) > 5


def test_shared_template_does_not_inflate_candidates(spark):
    rng = random.Random(21)
    template = random_text(rng, 100)
    bodies = [random_text(rng, 14) for _ in range(1000)]
    docs_df = documents(
        spark,
        [
            f"{template} {body}{suffix}"
            for body in bodies
            for suffix in (" end", " end again")
        ],
    )
    _, sets_df = jaccard._select_representatives(docs_df, JaccardRule())
    tile_counts = (
        jaccard._group_into_tiles(sets_df, sets_df, JaccardRule()).count().collect()
    )
    assert (
        sets_df.count() == 2000
        and sum(tile["count"] for tile in tile_counts) < 3 * 2000
    )
    assert [
        row.component_id for row in collect_sorted(near_duplicate_groups(docs_df))
    ] == [doc_id - doc_id % 2 for doc_id in range(2000)]
