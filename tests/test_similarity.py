"""Check set similarity and connected components against brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from cratewise.algorithms import components
from cratewise.algorithms.sets import deduplicate_sets
from cratewise.algorithms.similarity import SetSimilarity
from cratewise.operators.devices import compute_library_set_cover
from cratewise.schemas import columns
from cratewise.workspace import create_small_df
from tests.helpers import (
    assert_same_rows,
    make_entry,
    make_table_df,
    override_conf,
    values,
)


def make_sets_df(spark, sets):
    rows = [(name, item, item) for name, items in sets.items() for item in items]
    items = create_small_df(
        spark, rows, columns(name="long", item="long", weight="long")
    )
    return deduplicate_sets(items, ["name"], lambda x: x)


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def partition(labels):
    return {
        frozenset(node for node, label in labels.items() if label == target)
        for target in set(labels.values())
    }


def random_sets(seed):
    """Generate near-duplicate groups, unrelated sets drawn from a few items, and exact duplicates.

    Nearly all of the sets share one high-frequency item.
    """
    rng = random.Random(seed)
    sets = [set(rng.sample(range(1, 14), rng.randint(1, 7))) for _ in range(70)]
    for group in range(6):
        items = set(range(100 * group + 100, 100 * group + rng.randint(103, 125)))
        for _ in range(20):
            edited = {item for item in items if rng.random() > 0.1} | {
                rng.randrange(1000, 1060)
            }
            sets.append(edited)
            items = edited if rng.random() < 0.5 else items
    sets = [items | {0} if rng.random() < 0.9 else items for items in sets]
    return dict(enumerate(rng.sample(sets, len(sets)) + sets[::9]))


@pytest.mark.parametrize(
    "threshold, min_shared, crowd_size",
    [("0.5", 3, 1000), ("0.5", 3, 2), ("0.7", 1, 4), ("0.8", 1, 1)],
)
def test_pairs_clusters_and_nearest_neighbors_match_brute_force(
    spark, threshold, min_shared, crowd_size
):
    sets = random_sets(crowd_size)
    expected = [
        (a, b, len(shared), sum(shared), len(shared) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(shared := sets[a] & sets[b])
        >= max(min_shared, Fraction(threshold) * len(sets[a] | sets[b]))
    ]
    similarity = SetSimilarity(
        make_sets_df(spark, sets), float(threshold), min_shared, crowd_size
    )
    pairs = similarity.pairs().select(
        "owner_a.*", "owner_b.*", "shared", "shared_weight", "jaccard"
    )
    assert_same_rows(pairs, expected)

    clusters = dict(
        values(similarity.clusters().select("owner.name", "cluster"), "name", "cluster")
    )
    assert partition(clusters) == partition(
        find_connected_components(pair[:2] for pair in expected)
    )

    expected_nearest = dict.fromkeys(sets, (None, None))
    edges = [
        (jaccard, -dst, src)
        for a, b, *_, jaccard in expected
        if jaccard < 1
        for src, dst in ((a, b), (b, a))
    ]
    expected_nearest.update(
        {src: (-negated_dst, jaccard) for jaccard, negated_dst, src in sorted(edges)}
    )
    actual_nearest = similarity.nearest().select(
        "owner.name", F.col("match.name").alias("match"), "jaccard"
    )
    assert_same_rows(
        actual_nearest, [(name, *match) for name, match in expected_nearest.items()]
    )


def test_comparison_count_is_linear_for_large_near_duplicate_groups(spark):
    group_size = 3_000
    templates = [set(range(30)), set(range(20, 50))]
    sets = {name: templates[name % 2] | {100 + name} for name in range(2 * group_size)}
    candidate_counts = []
    original_verify = SetSimilarity._verify

    def counting_verify(self, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(self, candidates)

    similarity = SetSimilarity(make_sets_df(spark, sets), 0.8)
    with mock.patch.object(SetSimilarity, "_verify", counting_verify):
        assert values(similarity.clusters().groupBy("cluster").count(), "count") == [
            group_size,
            group_size,
        ]
        assert values(similarity.nearest(), "jaccard") == [30 / 32] * 2 * group_size
    assert max(candidate_counts) <= 4 * group_size


@pytest.mark.parametrize("switched_off", ["coalescePartitions.enabled", "enabled"])
def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, switched_off
):
    rng = random.Random(0)
    chain = rng.sample(range(5_000), 5_000)
    edges = list(zip(chain, chain[1:])) + [
        (20_000, leaf) for leaf in range(10_000, 15_000)
    ]
    edges += [(rng.randrange(-900, -450), rng.randrange(-450, 0)) for _ in range(400)]
    with (
        override_conf(spark, {f"spark.sql.adaptive.{switched_off}": "false"}),
        mock.patch.object(
            components, "_large_star", wraps=components._large_star
        ) as large_star,
    ):
        actual = components.connected_components(
            create_small_df(spark, edges, columns(a="long", b="long"))
        )
    assert dict(values(actual, "node", "component")) == find_connected_components(edges)
    assert 1 < large_star.call_count < 15


def test_library_set_cover_matches_sequential_greedy_algorithm(spark):
    rng = random.Random(0)
    library_items = {
        library_id: set(rng.sample(range(150), rng.choice([3, 3, 8])))
        for library_id in range(-5, 75)
    }
    rows = [
        make_entry(0, "f", 1 + item % 2, str(item), library_id)
        for library_id, items in library_items.items()
        for item in items
    ]
    expected, covered = [], set()
    while covered != set().union(*library_items.values()):
        gains = {
            library_id: sum(1 + item % 2 for item in items - covered)
            for library_id, items in library_items.items()
        }
        best = max(gains, key=gains.get)
        cumulative_bytes = gains[best] + (expected[-1][-1] if expected else 0)
        expected.append(
            (
                len(expected) + 1,
                best,
                len(library_items[best] - covered),
                gains[best],
                cumulative_bytes,
            )
        )
        covered |= library_items[best]
    assert_same_rows(
        compute_library_set_cover(make_table_df(spark, "file_entries", rows)), expected
    )
