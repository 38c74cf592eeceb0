"""Compare sets for equality by fingerprint, without collecting any set in a single task.

Folders, archives and texts are all compared as sets, and one of them may hold a large share of all items. A
set's fingerprint is the XOR of its items' hashes under three seeds, 192 bits in total. This is a plain aggregate,
so it is combined map-side and is order-independent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join, skewed_lookup_join
from cratewise.workspace import materialize

_SEEDS = (1, 2, 3)


def compute_fingerprints(
    df: DataFrame,
    keys: Sequence[str],
    item_cols: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Compute a ``fingerprint`` and the given aggregates per ``keys`` group. Items must be distinct within a group."""
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *item_cols)) for seed in _SEEDS)
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return df.groupBy(*keys).agg(fingerprint.alias("fingerprint"), *agg_exprs)


def find_duplicate_fingerprints(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a duplicate ``fingerprint``, adding the count of ``copies`` and the lowest keys as ``first``."""
    summaries = materialize(summaries)
    groups = summaries.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), F.min(F.struct(*keys)).alias("first")
    )
    return lookup_join(summaries, groups.filter(F.col("copies") > 1), ["fingerprint"])


class DistinctSets(NamedTuple):
    """Deduplicated sets with their owners and items."""

    owners: DataFrame
    """One row per owner: its keys as the struct ``owner``, ``set_id``, ``set_size``, ``set_weight`` and ``copies``."""
    sets: DataFrame
    """The same columns as ``owners``, for only the lowest owner of each set."""
    items: DataFrame
    """One row per set and item: ``set_id``, ``set_size``, ``item`` and ``weight``."""


def deduplicate_sets(
    df: DataFrame,
    keys: Sequence[str],
    extract_items: Callable[[DataFrame], DataFrame],
    min_size: int = 1,
) -> DistinctSets:
    """Deduplicate equal sets across owners, identified by ``keys``. Sets smaller than ``min_size`` are dropped.

    ``extract_items`` turns ``df`` into one row per owner and distinct ``item`` with its ``weight``, preserving the
    other columns. After deduplication, a thousand copies of one album cost no more to compare than a single copy.
    """
    set_stats = compute_fingerprints(
        extract_items(df),
        keys,
        ["item"],
        set_size=F.count("*"),
        set_weight=F.sum("weight"),
    )
    summaries = materialize(
        set_stats.filter(F.col("set_size") >= min_size)
        .withColumns(
            {"owner": F.struct(*keys), "owner_id": F.monotonically_increasing_id()}
        )
        .drop(*keys)
    )
    sets = summaries.groupBy("fingerprint", "set_size", "set_weight").agg(
        F.min("owner").alias("owner"),
        F.min("owner_id").alias("set_id"),
        F.count("*").alias("copies"),
    )
    owners = lookup_join(
        summaries.select("fingerprint", "owner"), sets.drop("owner"), ["fingerprint"]
    )
    items = extract_items(
        skewed_lookup_join(df, sets.select("owner.*", "set_id", "set_size"), keys)
    )
    return DistinctSets(
        owners, sets, items.select("set_id", "set_size", "item", "weight")
    )
