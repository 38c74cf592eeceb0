"""Folder preference rules for choosing which copy of a file to keep."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.paths import path_prefixes, infer_separator, resolve_separator
from cratewise.functions.text import lower_ascii, starts_with_ignore_case

# Rank assigned to folders that match no rule.
DEFAULT_RANK = 99

# Rule tables up to this size are inlined as a single expression. Larger tables are joined.
MAX_INLINE_RULES = 100


class Preference(NamedTuple):
    """A rule that assigns ``rank`` (lower is better) to ``folder`` and to every folder under ``subtree``.

    ``folder`` must match exactly. ``subtree`` matching is ASCII case-insensitive and doesn't support wildcards.
    """

    rank: int
    folder: str | None = None
    subtree: str | None = None


# Rules in evaluation order, or a DataFrame with columns rule_no, pref_rank, folder and subtree.
Preferences = Sequence[Preference] | DataFrame


def with_preference_rank(
    df: DataFrame, preferences: Preferences, sep: str | None = None
) -> DataFrame:
    """Add ``pref_rank``, the rank of the first rule that matches ``folder_path``."""
    if isinstance(preferences, DataFrame):
        rules = preferences.orderBy("rule_no").take(MAX_INLINE_RULES + 1)
        if len(rules) > MAX_INLINE_RULES:
            return _join_rules(df, preferences, sep)
        preferences = [
            Preference(rule.pref_rank, rule.folder, rule.subtree) for rule in rules
        ]
    rank_exprs = [F.when(_matches_rule(rule, sep), rule.rank) for rule in preferences]
    return df.withColumn("pref_rank", F.coalesce(*rank_exprs, F.lit(DEFAULT_RANK)))


def _matches_rule(rule: Preference, sep: str | None) -> Column:
    folder = F.col("folder_path")
    is_exact_match = folder == F.lit(rule.folder)
    if rule.subtree is None:
        return is_exact_match
    # A folder prefixed by the subtree uses the same separator. An empty subtree represents the root.
    return is_exact_match | starts_with_ignore_case(
        folder, rule.subtree + (sep or infer_separator(rule.subtree or "/"))
    )


def _join_rules(df: DataFrame, rules: DataFrame, sep: str | None) -> DataFrame:
    """Add ``pref_rank`` by joining the rules on each folder's own path and its ancestor paths."""

    def build_join_key(prefix: str, path: Column) -> Column:
        return F.concat(F.lit(prefix), path)

    rule_keys = F.array(
        build_join_key("=", F.col("folder")),
        build_join_key("<", lower_ascii(F.col("subtree"))),
    )
    first_rules = (
        rules.select(
            F.explode(rule_keys).alias("key"),
            F.struct("rule_no", "pref_rank").alias("rule"),
        )
        .groupBy("key")
        .agg(F.min("rule").alias("rule"))
    )
    folder = F.col("folder_path")
    ancestor_keys = path_prefixes(
        build_join_key("<", lower_ascii(folder)), resolve_separator(folder, sep)
    )
    folder_keys = F.array_append(ancestor_keys, build_join_key("=", folder))
    probes = df.select(folder).distinct().withColumn("key", F.explode(folder_keys))
    ranks = (
        lookup_join(probes, first_rules, ["key"])
        .groupBy(folder)
        .agg(F.min("rule")["pref_rank"].alias("pref_rank"))
    )
    return lookup_join(df, ranks, ["folder_path"], "left").fillna(
        DEFAULT_RANK, "pref_rank"
    )
