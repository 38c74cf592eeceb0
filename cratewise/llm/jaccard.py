"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping built on it.

Documents that compare identically with every other document are first collapsed to one representative. These are
blocked into families of likely near-duplicates. Two families are compared only if their adaptive prefixes share enough
tokens, and their sets are then verified in tiles of bounded size. No family has to fit in a single task, and candidate
pairs are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.algorithms.components import connected_components, build_star_edges
from cratewise.algorithms.skew import blocked_join, lookup_join, top_per_group
from cratewise.llm.frames import temp_column_name, shuffle_partition_count
from cratewise.llm.prefixes import (
    LINK_FIELDS,
    PREFIX_FIELDS,
    choose_prefixes,
    verify_tile,
)
from cratewise.llm.shingle_sets import build_shingle_sets
from cratewise.workspace import materialize

# Approximate limits on the sets and tokens in one side of a tile; whichever is reached first applies.
_TILE_SETS = 256
_TILE_TOKENS = 250_000


@dataclass(frozen=True)
class JaccardRule:
    """Two documents match if their sets of ``shingle_words``-word shingles are at least ``percent`` percent similar."""

    shingle_words: int = 5
    percent: int = 80


@dataclass(frozen=True)
class JaccardJoin:
    """``members`` lists every ``doc_id`` with its ``n_shingles`` and ``class_id``. Members of an equivalence class all
    match each other and have identical matches outside it. ``pairs`` has one row per pair of matching classes: the
    class ids ``doc_a`` and ``doc_b``, with their ``intersection`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(docs: DataFrame, rule: JaccardRule = JaccardRule()) -> JaccardJoin:
    """Find all matching pairs in ``docs``, comparing full texts. The similarity threshold is inclusive.

    Only A-Z is lowercased, and words are split on ASCII whitespace. A text with too few words becomes one shingle; a
    NULL or blank text has no shingles and matches nothing. Rows with a NULL ``doc_id`` are ignored, duplicate ids are
    reduced to the row with the greatest text, and other columns are unused. Empty input gives empty output.

    A family of n distinct near-duplicates yields O(n^2) pairs; ``near_duplicate_groups`` avoids enumerating them.
    """
    members, sets = _select_representatives(_deduplicate_by_id(docs), rule)
    pairs = _group_into_tiles(sets, sets, rule).applyInArrow(
        lambda tile: verify_tile(rule.percent, tile), LINK_FIELDS
    )
    return JaccardJoin(members, pairs)


def near_duplicate_groups(
    docs: DataFrame, rule: JaccardRule = JaccardRule(), pivots: int = 64
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Sets are first compared with at most ``pivots`` central sets per family. This fully resolves small families and
    connects most of a very large one in linear time. Sets that remain unconnected are then compared exhaustively, so
    the result is exact for any value of ``pivots``. Matching and edge cases follow ``jaccard_join``.
    """
    return _assign_components(_deduplicate_by_id(docs), rule, pivots)


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule(), pivots: int = 64
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each of the ``near_duplicate_groups``, plus rows with a NULL id."""
    docs = _deduplicate_by_id(docs)
    dup_col = temp_column_name("copy")
    duplicates = (
        _assign_components(docs, rule, pivots)
        .filter("doc_id != component_id")
        .select(F.col("doc_id").alias(dup_col))
    )
    return docs.join(
        materialize(duplicates), F.col("doc_id") == F.col(dup_col), "left_anti"
    )


def _assign_components(docs: DataFrame, rule: JaccardRule, pivots: int) -> DataFrame:
    members, sets = _select_representatives(docs, rule)
    pivot_ids = materialize(_select_pivots(sets, pivots))
    hosts = lookup_join(
        sets.withColumn("slot", _pivot_slot(pivots)),
        pivot_ids,
        ["family", "slot"],
        "left",
    )
    hosts = hosts.filter("pivot_id IS NULL OR pivot_id = doc_id").select(*sets.columns)
    components = _compute_components(_find_spanning_links(sets, hosts, rule))
    if not pivot_ids.isEmpty():
        regrouped = materialize(_regroup_by_component(sets, hosts, components, pivots))
        components = _compute_components(
            _find_spanning_links(regrouped, regrouped, rule).union(components)
        )
    labelled = lookup_join(
        members, components.toDF("class_id", "component"), ["class_id"], "left"
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "class_id").alias("component_id"),
    )


def _select_representatives(
    docs: DataFrame, rule: JaccardRule
) -> tuple[DataFrame, DataFrame]:
    """Return each document's equivalence class, and one set with its prefixes per class that could match another."""
    shingled = build_shingle_sets(docs, rule.shingle_words)
    size = F.col("n_shingles")
    n_shared = F.col("n_shared")
    eligible = materialize(
        shingled.shared.join(shingled.sizes, "doc_id").filter(
            100 * n_shared >= rule.percent * size
        )
    )
    singleton_id = F.when(
        100 * n_shared < rule.percent * (2 * size - n_shared), F.col("doc_id")
    )
    fingerprint = F.struct(
        size, F.xxhash64("tokens"), F.xxhash64(size, "tokens"), singleton_id
    )
    keyed = eligible.select("doc_id", fingerprint.alias("likeness"))
    class_ids = keyed.groupBy("likeness").agg(F.min("doc_id").alias("class_id"))
    duplicates = materialize(
        lookup_join(keyed, class_ids, ["likeness"])
        .filter("doc_id != class_id")
        .drop("likeness")
    )
    members = shingled.sizes.join(duplicates, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )

    representatives = eligible.join(duplicates, "doc_id", "left_anti").select(
        "doc_id", "n_shingles", "tokens"
    )
    schema = StructType(
        [*representatives.schema.toNullable(), *StructType.fromDDL(PREFIX_FIELDS)]
    )
    sets = representatives.mapInArrow(partial(choose_prefixes, rule.percent), schema)
    return members, materialize(sets).withColumns(
        {"is_pending": F.lit(True), "is_connected": F.lit(False)}
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the greatest text. Documents aren't shuffled if ids are already unique."""
    if (
        docs.groupBy("doc_id")
        .count()
        .filter("doc_id IS NOT NULL AND count > 1")
        .isEmpty()
    ):
        return docs
    rank_col = temp_column_name("rank")
    deduped = top_per_group(
        docs.filter("doc_id IS NOT NULL"), ["doc_id"], [F.desc("text")], 1, rank_col
    ).drop(rank_col)
    return materialize(deduped.union(docs.filter("doc_id IS NULL")))


def _pivot_slot(pivots: int) -> Column:
    return F.pmod(F.hash("doc_id"), pivots).alias("slot")


def _select_pivots(sets: DataFrame, pivots: int) -> DataFrame:
    """Hash each family larger than ``pivots`` into that many buckets and select the most central set per bucket."""
    pivot_id = F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("pivot_id")
    buckets = sets.groupBy("family", _pivot_slot(pivots)).agg(
        pivot_id, F.count("*").alias("sets")
    )
    with_family_size = buckets.withColumn(
        "sets", F.sum("sets").over(Window.partitionBy("family"))
    )
    return with_family_size.filter(F.col("sets") > pivots).drop("sets")


def _regroup_by_component(
    sets: DataFrame, hosts: DataFrame, components: DataFrame, pivots: int
) -> DataFrame:
    """Turn each large component into a family, flagged to skip comparisons within it and between previous hosts."""
    large_components = (
        components.groupBy("component")
        .count()
        .filter(F.col("count") > pivots)
        .select("component")
    )
    members = lookup_join(components, large_components, ["component"])
    joined = sets.join(members, "doc_id", "left").join(
        hosts.selectExpr("doc_id", "true AS was_host"), "doc_id", "left"
    )
    updates = {
        "family": F.when(F.isnull("component"), F.col("family")).otherwise(
            F.xxhash64("component")
        ),
        "is_pending": F.isnull("was_host"),
        "is_connected": F.isnotnull("component"),
    }
    return joined.withColumns(updates).select(*sets.columns)


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges).toDF("doc_id", "component"))


def _find_spanning_links(
    sets: DataFrame, hosts: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Reduce each tile's matches to a minimal set of edges with the same connected components."""

    def build_spanning_edges(tile: pa.Table) -> pa.Table:
        links = verify_tile(rule.percent, tile)
        return pa.table(
            build_star_edges(
                np.stack([links["doc_a"].to_numpy(), links["doc_b"].to_numpy()])
            )
        )

    return _group_into_tiles(sets, hosts, rule).applyInArrow(
        build_spanning_edges, "node long, parent long"
    )


def _group_into_tiles(
    sets: DataFrame, hosts: DataFrame, rule: JaccardRule
) -> GroupedData:
    """Group ``hosts`` with the guest sets assigned to their family, salting both sides by load into a grid of tiles."""
    load = F.sum(
        F.greatest(F.size("tokens") / _TILE_TOKENS, F.lit(1 / _TILE_SETS))
    ).alias("load")
    status_flags = F.max("is_pending").alias("pending"), F.min("is_connected").alias(
        "whole"
    )
    family_stats = sets.groupBy("family").agg(
        F.struct(F.count("*").alias("sets"), load, *status_flags).alias("about")
    )
    assignments = materialize(
        _assign_host_families(family_stats, _find_neighbour_families(sets, rule))
    )
    guest_salt_counts = assignments.groupBy("host").agg(
        F.ceil(F.sum("load")).alias("columns")
    )
    host_salt_counts = hosts.groupBy(F.col("family").alias("host")).agg(
        F.ceil(load).alias("rows")
    )
    grid_sizes = host_salt_counts.join(guest_salt_counts, "host")

    host_side = hosts.withColumns({"host": F.col("family"), "is_guest": F.lit(False)})
    guest_side = lookup_join(sets, assignments.drop("load"), ["family"]).withColumn(
        "is_guest", F.lit(True)
    )
    combined = lookup_join(host_side.unionByName(guest_side), grid_sizes, ["host"])

    def explode_salts(count_col: str, use_single_salt: Column) -> Column:
        single_salt = F.array(F.pmod(F.xxhash64("doc_id"), count_col))
        return F.explode(
            F.when(use_single_salt, single_salt).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    salted = combined.withColumn("row", explode_salts("rows", ~F.col("is_guest")))
    salted = salted.withColumn("column", explode_salts("columns", F.col("is_guest")))
    return salted.repartition(
        shuffle_partition_count(sets), "host", "row", "column"
    ).groupBy("host", "row", "column")


def _find_neighbour_families(sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return the (``family``, ``other``) pairs whose prefixes overlap enough that some of their sets could match."""
    prefix_tokens = sets.select(
        "*", F.posexplode(F.slice("tokens", 1, F.col("long_prefix").cast("int")))
    )
    postings = materialize(
        prefix_tokens.groupBy("col.token", "col.weight", "family").agg(
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            F.min("min_matches").alias("min_matches"),
            F.max(F.col("pos") < F.col("short_prefix")).alias("in_short"),
        )
    )
    short_prefix_index = postings.filter("in_short").select(
        "token", F.struct("*").alias("small")
    )
    token_matches = blocked_join(postings, short_prefix_index, ["token"]).filter(
        f"family != small.family AND largest >= small.smallest AND 100 * small.largest >= {rule.percent} * smallest"
    )
    has_min_overlap = F.sum("weight") >= F.min(
        F.least("min_matches", "small.min_matches")
    )
    pair_key = F.least("family", "small.family").alias("family"), F.greatest(
        "family", "small.family"
    ).alias("other")
    return (
        token_matches.groupBy(*pair_key)
        .agg(has_min_overlap.alias("is_enough"))
        .filter("is_enough")
        .drop("is_enough")
    )


def _assign_host_families(families: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return ``family``, ``host`` and ``load``: the larger neighbour hosts, and unresolved families host themselves."""
    pairs = lookup_join(
        lookup_join(neighbours, families, ["family"]),
        families.toDF("other", "about_other"),
        ["other"],
    )
    sql = """IF(about.sets <= about_other.sets,
        struct(family, other AS host, about.load), struct(other AS family, family AS host, about_other.load))"""
    cross_family = (
        pairs.filter("about.pending OR about_other.pending")
        .select(F.expr(sql).alias("visit"))
        .select("visit.*")
    )
    within_family = families.filter(
        "about.pending AND about.sets > 1 AND NOT about.whole"
    )
    return cross_family.union(within_family.select("family", "family", "about.load"))
