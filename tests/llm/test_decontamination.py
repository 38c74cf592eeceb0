import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cratewise.llm.decontamination import (
    HammingIndex,
    LeakRule,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    apply_random_edits,
    collect_sorted,
    make_long_text,
    random_text,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def best_similarity(text, item):
    def compute_shingle_weights(words):
        shingles = Counter([*zip(words), *pairwise(words)])
        return Counter(
            {
                shingle: count * min(len("".join(shingle)), 4)
                for shingle, count in shingles.items()
            }
        )

    words = text.split()
    window_size = len(item.split())
    item_weights = compute_shingle_weights(item.split())
    window_weights = (
        compute_shingle_weights(words[start : start + window_size])
        for start in range(max(len(words) - window_size, 0) + 1)
    )
    return max(
        (weights & item_weights).total() / max(weights.total(), item_weights.total())
        for weights in window_weights
    )


@pytest.mark.parametrize("radius, blocks", [(0, 1), (3, 4), (17, 6)])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + rng.randrange(2)))
        for _ in range(1500)
    ]
    probes = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    index = HammingIndex(
        np.array(fingerprints, np.uint64), np.arange(60) % 2, radius, blocks
    )
    assert list(index.near(np.array(probes, np.uint64), np.zeros(1500, int))) == [
        [probe_idx, item_idx, distance]
        for probe_idx in range(1500)
        for item_idx in range(0, 60, 2)
        if (distance := (probes[probe_idx] ^ fingerprints[item_idx]).bit_count())
        <= radius
    ]


def test_leaks_match_brute_force_regardless_of_benchmark_partitioning(spark):
    rng = random.Random(6)
    items = [random_text(rng, rng.randint(12, 90)) for _ in range(12)]
    texts = [random_text(rng, 100) for _ in range(10)] + [
        " ".join(item.split()[2:]) for item in items
    ]
    for _ in range(80):
        leaked_items = [
            apply_random_edits(rng, item, rng.randrange(3))
            for item in rng.sample(items, rng.randint(1, 2))
        ]
        texts.append(
            " ".join(
                [
                    random_text(rng, rng.randrange(30)),
                    *leaked_items,
                    random_text(rng, rng.randrange(30)),
                ]
            )
        )
    similarities = {
        (doc_id, item_id): best_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    assert sum(similarity < 1 for similarity in expected.values()) > 20
    for rule in (LeakRule(), LeakRule(max_index_bytes=1500)):
        rows = find_leaks(
            documents(spark, texts), make_benchmark_df(spark, items), rule
        ).collect()
        actual = {
            (row.doc_id, leak.item_id): leak.similarity
            for row in rows
            for leak in row.leaks
        }
        assert actual == pytest.approx(expected)


def test_detects_edited_short_items_but_not_scrambled_ones(spark):
    # The edited and scrambled variants are synthetic test data.
    rng = random.Random(2)
    items = [random_text(rng, size) for size in (10, 15, 24, 33, 48)]
    variants = []
    for item_id, item in enumerate(items):
        words = item.split()
        for position in range(len(words)):
            for replacement in (["somethingelse"], ["also", words[position]], []):
                variants.append(
                    (words[:position] + replacement + words[position + 1 :], [item_id])
                )
        if len(words) >= 18:
            variants.append(
                ([*words[:6], "one", *words[7:14], "two", *words[15:]], [item_id])
            )
        variants += [(words[::-1], []), (words[:5] + words[:4:-1], [])]
    texts = [
        " ".join([random_text(rng, 20), *words, random_text(rng, 20)])
        for words, _ in variants
    ]
    rows = collect_sorted(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, items))
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        expected_ids for _, expected_ids in variants
    ]


def test_detects_very_short_items_inside_longer_texts(spark):
    items = ["Zebra", "red fox", "one small step", "who goes there now"]
    texts = [f"It was said: {item.upper()}! And so it went on." for item in items] + [
        "fox red zebras one small"
    ]
    rows = collect_sorted(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, items))
    )
    assert [list(map(tuple, row.leaks)) for row in rows] == [
        *([(item_id, 3, item_id + 1, 0, 1.0)] for item_id in range(4)),
        [],
    ]


def test_detects_items_in_languages_without_word_delimiters(spark):
    items = ["天空为什么是蓝色的，请解释", "コーヒー", "ท้องฟ้าสีอะไร"]
    texts = [
        f"他问{items[0]}一下",
        f"朝の{items[1]}です",
        f"ถามว่า{items[2]}ครับ",
        "天空是灰色的",
    ]
    rows = collect_sorted(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, items))
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [[0], [1], [2], []]


def test_handles_edge_case_rows_and_long_texts(spark):
    item = "Weiß, the seventh émigré, asked: why not?"
    benchmark_df = make_benchmark_df(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, "?!"), (10, "x")]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "x and more",
        f"{make_long_text()} «{item.upper()}» {item}",
    ]
    docs_df = with_clashing_columns(documents(spark, [*texts, (7, texts[7])]))
    rows = collect_sorted(find_leaks(docs_df, benchmark_df))
    assert [row.doc_id for row in rows if row.contaminated] == [3, 6, 7, 7]
    assert [tuple(leak) for leak in rows[-1].leaks] == [
        (item_id, 120_000, 7, 0, 1.0) for item_id in (None, 7)
    ]
    assert_passed_through(rows[0], "leaks")
    assert drop_contaminated(docs_df, benchmark_df).columns == docs_df.columns
    assert (
        drop_contaminated(docs_df, make_benchmark_df(spark, [])).count()
        == len(texts) + 1
    )
    assert find_leaks(documents(spark, []), benchmark_df).isEmpty()
