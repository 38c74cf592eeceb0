"""Exact containment search: for each weighted multiset (bag), find the other bag with the largest overlap.

The overlap of two bags is the sum, over their common items, of the weight times the smaller count. Every item counts,
even one that occurs in all bags, but an all-pairs comparison is avoided:

1. Items with the same counts in the same bags are merged into one *token*. Items unique to one bag are only counted.
2. Bags with the same tokens form an *equivalence class*. They overlap on all their tokens, and the lowest id
   represents the class.
3. Tokens are ordered from rare to common, and a token's *tail* is the bag's suffix weight from that token onwards.
   The overlap of two bags is bounded by the smaller tail of their first common token.
4. Each bag is first compared with a few pivots. The best result sets a lower bound on the tail of other candidates, so
   the bag is then compared only with bags that share its rarest tokens and could still be a better match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sets import compute_fingerprints
from cratewise.algorithms.skew import (
    Groups,
    blocked_join,
    lookup_join,
    apply_per_group,
    top_per_group,
)
from cratewise.workspace import materialize


def find_best_containers(items: DataFrame, min_overlaps: DataFrame) -> DataFrame:
    """Return the ``id``, ``shared`` weight, best ``match`` and ``overlap`` of each bag that shares an item.

    ``items`` is a materialized table with one row per ``id`` and ``item``, with its ``weight`` and ``count``.
    ``min_overlaps`` holds the minimum required overlap for each ``id`` in the ``need`` column. If no match reaches it,
    ``match`` and ``overlap`` are NULL. Ties are broken by lowest id.
    """
    tokens = _shared_tokens(items)
    bags = compute_fingerprints(
        tokens,
        ["id"],
        ["token", "count"],
        shared=F.sum(F.col("weight") * F.col("count")),
    )
    bags = materialize(bags.join(min_overlaps, "id"))
    representatives = top_per_group(bags, ["fingerprint"], ["id"], 2, "place").groupBy(
        "fingerprint"
    )
    has_duplicates = F.count("*") > 1
    classes = materialize(
        representatives.agg(
            F.min("id").alias("first"),
            F.when(has_duplicates, F.max("id")).alias("second"),
            F.when(has_duplicates, F.max("shared"))
            .otherwise(F.max("need"))
            .alias("need"),
        )
    )
    cross_class_matches = _find_best_matches(
        lookup_join(tokens, classes.selectExpr("first AS id", "need"), ["id"])
    )
    matched_classes = classes.drop("need").join(
        cross_class_matches.toDF("first", "outside"), "first", "left"
    )
    duplicate_id = F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(
        F.col("first")
    )
    best_score = F.greatest(
        "outside",
        F.when(duplicate_id.isNotNull(), _match_score(F.col("shared"), duplicate_id)),
    )
    best_score = F.when(best_score["overlap"] >= F.col("need"), best_score)
    output_cols = [
        "id",
        "shared",
        (-best_score["lowness"]).alias("match"),
        best_score["overlap"].alias("overlap"),
    ]
    return lookup_join(bags, matched_classes, ["fingerprint"]).select(*output_cols)


def _match_score(overlap: Column, match_id: Column) -> Column:
    """Build a sortable score that favours the larger overlap, then the lower id."""
    return F.struct(overlap.alias("overlap"), (-match_id).alias("lowness"))


def _shared_tokens(items: DataFrame) -> DataFrame:
    shared_items = compute_fingerprints(
        items, ["item", "weight"], ["id", "count"], holders=F.count("*")
    ).filter("holders > 1")
    merged = shared_items.groupBy("fingerprint", "holders").agg(
        F.min("item").alias("item"), F.sum("weight").alias("weight")
    )
    dictionary = materialize(
        merged.drop("fingerprint").withColumn("token", F.monotonically_increasing_id())
    )
    return materialize(
        lookup_join(items.drop("weight"), dictionary, ["item"]).drop("item")
    )


def _find_best_matches(tokens: DataFrame) -> DataFrame:
    """Return the best match ``score`` found for each ``id``. It is guaranteed optimal if it reaches ``need``."""

    def add_suffix_weights(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.running_totals(
            df, [F.desc("holders"), "token"], tail=F.col("weight") * F.col("count")
        )

    postings = materialize(
        apply_per_group(materialize(tokens), ["id"], add_suffix_weights)
    )
    probes = postings.filter("tail >= need").select("token", "id", "tail", "need")
    max_tail = F.max(_match_score(F.col("tail"), F.col("id"))).alias("longest")
    token_stats = materialize(
        postings.groupBy("token").agg(F.min("id").alias("lowest"), max_tail)
    )

    token_pivots = F.struct(
        "tail", F.array("lowest", -F.col("longest.lowness")).alias("others")
    )
    pivot_ids = F.concat(
        F.min(token_pivots)["others"], F.max(token_pivots)["others"]
    ).alias("others")
    pivots = lookup_join(probes, token_stats, ["token"]).groupBy("id").agg(pivot_ids)
    pivot_scores = materialize(
        _verify(pivots.selectExpr("id", "explode(others) AS other"), postings)
    )

    def can_improve(other_tail: Column, other_id: Column) -> Column:
        upper_bound = F.least("tail", other_tail)
        return (upper_bound >= F.col("need")) & (
            F.isnull("score") | (_match_score(upper_bound, other_id) > F.col("score"))
        )

    scored_probes = lookup_join(
        lookup_join(probes, pivot_scores, ["id"], "left"), token_stats, ["token"]
    )
    unresolved = materialize(
        scored_probes.filter(
            can_improve(F.col("longest.overlap"), F.col("lowest"))
        ).drop("longest")
    )
    joined = blocked_join(
        postings.selectExpr("token", "id AS other", "tail AS other_tail"),
        unresolved,
        ["token"],
    )
    candidates = joined.filter(can_improve(F.col("other_tail"), F.col("other"))).select(
        "id", "other"
    )
    return (
        pivot_scores.union(_verify(candidates, postings))
        .groupBy("id")
        .agg(F.max("score").alias("score"))
    )


def _verify(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the best ``score`` per ``id`` among its ``other`` candidates. Uses joins to support bags of any size."""
    pairs = materialize(pairs.filter("id != other").distinct())
    expanded = blocked_join(
        pairs, postings.select("id", "token", "weight", "count"), ["id"]
    )
    common = expanded.join(
        postings.selectExpr("id AS other", "token", "count AS other_count"),
        ["other", "token"],
    )
    overlaps = common.groupBy("id", "other").agg(
        F.expr("sum(weight * least(count, other_count)) AS overlap")
    )
    return overlaps.groupBy("id").agg(
        F.max(_match_score(F.col("overlap"), F.col("other"))).alias("score")
    )
