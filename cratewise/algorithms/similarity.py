"""Exact Jaccard similarity between sets: all similar pairs, each set's nearest neighbour, and clusters.

Candidates come from prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008). The items of a set are ordered from rare to common, and an item's *tail* is the length of the
suffix starting at it. The overlap of two sets is bounded by the shorter tail of their first common item. A set is
therefore indexed only by its rare items, and an item that is in every set normally generates no candidates.

An item can still be *hot* (``crowded`` in member names), meaning its posting list is long, as in a large cluster of
near-duplicates. Pairing all those sets would be quadratic. Instead each is compared with a few pivots, which resolves
most of them, and then only pairs that could still change the result are generated. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.components import connected_components
from cratewise.algorithms.sets import DistinctSets, compute_fingerprints
from cratewise.algorithms.skew import (
    Groups,
    blocked_join,
    lookup_join,
    apply_per_group,
    top_per_group,
)
from cratewise.workspace import materialize

# An item is hot if its posting list contains more sets than this.
LARGE_GROUP_SIZE = 64


class SetSimilarity:
    """Similarity search for sets that share at least ``min_shared`` items and reach the Jaccard ``threshold``."""

    def __init__(
        self,
        sets: DistinctSets,
        threshold: float,
        min_shared: int = 1,
        large_group_size: int = LARGE_GROUP_SIZE,
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}."
            )
        self._sets = sets
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._min_shared = min_shared
        self._crowd_size = large_group_size
        self._tokens = _shared_tokens(sets.items)
        self._sparse, self._crowded = self._postings()

    def pairs(self) -> DataFrame:
        """Return all similar pairs (``owner_a`` < ``owner_b``) with ``shared``, ``shared_weight`` and ``jaccard``."""
        candidates = self._sparse_candidates()
        if self._crowded is not None:
            candidates = candidates.union(
                self._crowded_candidates(
                    self._crowded, _a("set_size") <= _col_b("set_size")
                )
            )
        duplicate_sets = self._sets.sets.filter(self._has_similar_copies())
        self_pairs = duplicate_sets.select(
            "set_id", "set_id", "set_size", "set_weight", F.lit(1.0)
        )
        set_pairs = materialize(self._verify(candidates).union(self_pairs))
        owners = materialize(self._sets.owners.select("set_id", "owner"))
        with_owner_a = blocked_join(
            _with_side_suffix(owners, "a"), set_pairs, ["set_id_a"]
        )
        owner_pairs = blocked_join(
            _with_side_suffix(owners, "b"), with_owner_a, ["set_id_b"]
        )
        return owner_pairs.filter(
            (_a("set_id") != _col_b("set_id")) | (_a("owner") < _col_b("owner"))
        ).select(
            F.least(_a("owner"), _col_b("owner")).alias("owner_a"),
            F.greatest(_a("owner"), _col_b("owner")).alias("owner_b"),
            "shared",
            "shared_weight",
            "jaccard",
        )

    def nearest(self) -> DataFrame:
        """Return every owner with its most similar non-identical ``match``. Ties are broken by lowest owner."""
        if self._crowded is None:
            return lookup_join(
                self._sets.owners,
                self._best(self._verify(self._sparse_candidates())),
                ["set_id"],
                "left",
            )
        representatives = self._stand_ins()
        hot_postings = materialize(
            lookup_join(
                self._crowded,
                representatives.filter("set_id = stand_in"),
                ["set_id"],
                "left_semi",
            )
        )
        initial_pairs = materialize(
            self._verify(
                self._sparse_candidates().union(self._pivot_candidates(hot_postings))
            )
        )
        probes = materialize(
            lookup_join(
                hot_postings, self._best(initial_pairs), ["set_id"], "left"
            ).fillna(0.0, "jaccard")
        )
        upper_bound = _jaccard(_overlap_upper_bound())
        can_improve = (upper_bound > _a("jaccard")) | (
            (upper_bound == _a("jaccard")) & (_col_b("lowest") < _a("match"))
        )
        best_matches = self._best(
            initial_pairs.union(
                self._verify(self._crowded_candidates(probes, can_improve))
            )
        )
        set_matches = lookup_join(
            representatives,
            best_matches.withColumnRenamed("set_id", "stand_in"),
            ["stand_in"],
        ).drop("stand_in")
        return lookup_join(self._sets.owners, set_matches, ["set_id"], "left")

    def clusters(self) -> DataFrame:
        """Return the owners that are similar to another owner, with their connected component id as ``cluster``."""
        endpoint_cols = ["set_id_a", "set_id_b"]
        if self._crowded is None:
            components = connected_components(
                self._verify(self._sparse_candidates()).select(*endpoint_cols)
            )
        else:
            initial_edges = self._verify(
                self._sparse_candidates().union(self._pivot_candidates(self._crowded))
            )
            components = connected_components(initial_edges.select(*endpoint_cols))
            sizes = components.groupBy("component").count()
            large_components = lookup_join(
                components,
                sizes.filter(F.col("count") > self._crowd_size),
                ["component"],
                "left_semi",
            )
            labelled = materialize(
                lookup_join(
                    self._crowded,
                    large_components.toDF("set_id", "component"),
                    ["set_id"],
                    "left",
                )
            )
            is_cross_component = F.coalesce(
                _a("component") != _col_b("component"), F.lit(True)
            ) & (_a("set_size") <= _col_b("set_size"))
            cross_edges = self._verify(
                self._crowded_candidates(labelled, is_cross_component, ["component"])
            )
            components = connected_components(
                components.union(cross_edges.select(*endpoint_cols))
            )
        owners = lookup_join(
            self._sets.owners, components.toDF("set_id", "cluster"), ["set_id"], "left"
        )
        clustered = owners.filter(
            F.col("cluster").isNotNull() | self._has_similar_copies()
        )
        return materialize(
            clustered.withColumn("cluster", F.coalesce("cluster", "set_id"))
        )

    def _has_similar_copies(self) -> Column:
        return (F.col("copies") > 1) & (F.col("set_size") >= self._min_shared)

    def _reaches_threshold(self, overlap: Column, union_size: Column) -> Column:
        """Check the thresholds in integer arithmetic, so a pair exactly at the threshold isn't lost to rounding."""
        scaled_overlap = overlap.cast("long") * self._threshold.denominator
        return (overlap >= self._min_shared) & (
            scaled_overlap >= union_size * self._threshold.numerator
        )

    def _are_similar(self, overlap: Column) -> Column:
        return self._reaches_threshold(
            overlap, _a("set_size") + _col_b("set_size") - overlap
        )

    def _postings(self) -> tuple[DataFrame, DataFrame | None]:
        """Build the inverted index of prefix tokens, split into sparse postings and hot postings (None if empty)."""

        def add_suffix_lengths(tokens: DataFrame, groups: Groups) -> DataFrame:
            return groups.running_totals(
                tokens, [F.desc("frequency"), F.desc("token")], tail=F.col("items")
            )

        with_tails = apply_per_group(self._tokens, ["set_id"], add_suffix_lengths)
        prefixes = with_tails.filter(
            self._reaches_threshold(F.col("tail"), F.col("set_size"))
        )
        postings = materialize(prefixes.select("token", "set_id", "set_size", "tail"))
        hot_tokens = (
            postings.groupBy("token").count().filter(F.col("count") > self._crowd_size)
        )
        if hot_tokens.isEmpty():
            return postings, None
        sparse_postings, hot_postings = (
            lookup_join(postings, hot_tokens, ["token"], how)
            for how in ("left_anti", "left_semi")
        )
        return materialize(sparse_postings), materialize(
            lookup_join(
                hot_postings, self._sets.sets.select("set_id", "owner"), ["set_id"]
            )
        )

    def _sparse_candidates(self) -> DataFrame:
        joined = _with_side_suffix(self._sparse, "a").join(
            _with_side_suffix(self._sparse, "b"), "token"
        )
        return _canonicalize_pairs(
            joined.filter(
                (_a("set_id") < _col_b("set_id"))
                & self._are_similar(_overlap_upper_bound())
            )
        )

    def _pivot_candidates(self, hot_postings: DataFrame) -> DataFrame:
        """Pair each set with the pivots of its rarest and most common hot tokens, giving at most four pairs per set.

        There is one pivot per token and another per token and MinHash, so that separate clusters within one
        posting list each get their own. The set with the fewest items outside its tail is chosen as the pivot.
        """
        min_hashes = self._tokens.groupBy("set_id").agg(
            F.min(F.xxhash64("token")).alias("min_hash")
        )
        hot_postings = materialize(lookup_join(hot_postings, min_hashes, ["set_id"]))
        posting = F.struct("tail", "token")
        probes = hot_postings.groupBy("set_id", "set_size", "min_hash").agg(
            F.inline(F.array_distinct(F.array(F.min(posting), F.max(posting))))
        )
        prefix_length = F.col("set_size") - F.col("tail")
        pivot = F.min_by(
            F.struct("set_id", "set_size"), F.struct(prefix_length, "set_size", "owner")
        )

        def pair_with_pivots(*keys: str) -> DataFrame:
            pivots = (
                hot_postings.groupBy(*keys)
                .agg(pivot.alias("pivot"))
                .select(*keys, "pivot.*")
            )
            return _canonicalize_pairs(
                lookup_join(
                    _with_side_suffix(probes, "a", keys),
                    _with_side_suffix(pivots, "b", keys),
                    keys,
                )
            )

        return pair_with_pivots("token").union(pair_with_pivots("token", "min_hash"))

    def _stand_ins(self) -> DataFrame:
        """Map each set that shares an item to a representative (``stand_in``) with the same nearest neighbour.

        Sets of equal size that differ only in items unique to them are equally similar to every other set. The two
        lowest in such an equivalence class represent themselves, and the second also represents all the rest.
        """
        fingerprints = compute_fingerprints(
            self._tokens, ["set_id", "set_size"], ["token"]
        )
        fingerprints = materialize(
            fingerprints.join(self._sets.sets.select("set_id", "owner"), "set_id")
        )
        class_keys = ["fingerprint", "set_size"]
        representatives = top_per_group(
            fingerprints, class_keys, ["owner"], 2, "place"
        ).groupBy(*class_keys)
        representatives = representatives.agg(
            F.min_by("set_id", "place").alias("first"),
            F.max_by("set_id", "place").alias("second"),
        )
        representative_id = F.when(
            F.col("set_id") == F.col("first"), F.col("first")
        ).otherwise(F.col("second"))
        return materialize(
            lookup_join(fingerprints, representatives, class_keys).select(
                "set_id", representative_id.alias("stand_in")
            )
        )

    def _crowded_candidates(
        self, postings: DataFrame, condition: Column, label_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Generate the candidate pairs that share a hot token and satisfy ``condition``.

        Each set is first joined to its token's classes: groups of sets with equal size, tail and ``label_cols``.
        Classes that fail ``condition`` or can't be similar are pruned, and only the rest are expanded into sets.
        """
        class_keys = ["token", "set_size", "tail", *label_cols]
        classes = postings.groupBy(*class_keys).agg(F.min("owner").alias("lowest"))
        joined = blocked_join(
            _with_side_suffix(postings, "a"), _with_side_suffix(classes, "b"), ["token"]
        )
        candidate_classes = joined.filter(
            self._are_similar(_overlap_upper_bound()) & condition
        )
        members = _with_side_suffix(postings.select(*class_keys, "set_id"), "b")
        return _canonicalize_pairs(
            blocked_join(members, candidate_classes, members.drop("set_id_b").columns)
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Count each candidate pair's shared items and keep similar pairs. Uses joins to support sets of any size."""
        items_a = self._tokens.select(F.col("set_id").alias("set_id_a"), "token")
        items_b = self._tokens.select(
            F.col("set_id").alias("set_id_b"), "token", "items", "weight"
        )
        if self._crowded is None:
            expanded = lookup_join(items_a, candidates.distinct(), ["set_id_a"])
        else:
            expanded = blocked_join(
                materialize(candidates.distinct()), items_a, ["set_id_a"]
            )
        pair_overlaps = (
            expanded.join(items_b, ["set_id_b", "token"])
            .groupBy(*candidates.columns)
            .agg(F.sum("items").alias("shared"), F.sum("weight").alias("shared_weight"))
        )
        overlap = F.col("shared")
        return pair_overlaps.filter(self._are_similar(overlap)).select(
            "set_id_a",
            "set_id_b",
            "shared",
            "shared_weight",
            _jaccard(overlap).alias("jaccard"),
        )

    def _best(self, similar_pairs: DataFrame) -> DataFrame:
        """For each set in the pairs, return the owner of its nearest neighbour as ``match``, and their ``jaccard``."""
        directions = [
            F.struct(src("set_id").alias("me"), dst("set_id").alias("set_id"))
            for src, dst in ((_a, _col_b), (_col_b, _a))
        ]
        directed_pairs = similar_pairs.select(F.inline(F.array(*directions)), "jaccard")
        with_owners = lookup_join(
            directed_pairs, self._sets.sets.select("set_id", "owner"), ["set_id"]
        )
        return with_owners.groupBy(F.col("me").alias("set_id")).agg(
            F.min_by("owner", F.struct(-F.col("jaccard"), "owner")).alias("match"),
            F.max("jaccard").alias("jaccard"),
        )


def _shared_tokens(items: DataFrame) -> DataFrame:
    """Encode the sets as token ids, each with its number of ``items`` and their ``weight``.

    Items that occur in exactly the same sets are merged into one token, so the common text of many near-duplicates
    costs one row per set. An item that occurs in a single set can't be shared and gets no token.
    """
    occurrences = compute_fingerprints(
        items, ["item", "weight"], ["set_id"], frequency=F.count("*")
    )
    dictionary = (
        occurrences.filter(F.col("frequency") > 1)
        .groupBy("fingerprint", "frequency")
        .agg(
            F.min("item").alias("item"),
            F.count("*").alias("items"),
            F.sum("weight").alias("weight"),
        )
        .select(
            F.monotonically_increasing_id().alias("token"),
            "item",
            "frequency",
            "items",
            "weight",
        )
    )
    return materialize(
        lookup_join(items.drop("weight"), materialize(dictionary), ["item"]).drop(
            "item"
        )
    )


def _with_side_suffix(
    df: DataFrame, side: str, join_keys: Sequence[str] = ("token",)
) -> DataFrame:
    """Suffix all columns except the join keys with ``side`` (``a`` or ``b``)."""
    return df.toDF(
        *(name if name in join_keys else f"{name}_{side}" for name in df.columns)
    )


def _a(name: str) -> Column:
    return F.col(f"{name}_a")


def _col_b(name: str) -> Column:
    return F.col(f"{name}_b")


def _overlap_upper_bound() -> Column:
    """Return the maximum possible overlap of two sets, assuming the joined token is their first common one."""
    return F.least(_a("tail"), _col_b("tail"))


def _jaccard(overlap: Column) -> Column:
    return overlap / (_a("set_size") + _col_b("set_size") - overlap)


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and order each pair with the smaller set first."""
    sides = [
        F.struct(side("set_size").alias("set_size"), side("set_id").alias("set_id"))
        for side in (_a, _col_b)
    ]
    ordered = pairs.filter(_a("set_id") != _col_b("set_id")).select(
        F.least(*sides).alias("a"), F.greatest(*sides).alias("b")
    )
    return ordered.select("a.*", "b.*").toDF(
        "set_size_a", "set_id_a", "set_size_b", "set_id_b"
    )
