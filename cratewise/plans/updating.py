"""Incrementally update a reviewed plan to match its catalog while preserving review decisions.

Committing a plan also records a snapshot of its input tables' data files. Regardless of which jobs have changed those
tables since, only rewritten or added files are compared, and within them only folders whose digests differ. The hashes
of the changed entries identify the groups to replan. Only the plan's data files that contain such a group are
rewritten, and the other groups in those files are never shuffled.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.reconciliation import find_changed_rows, split_by_keys
from cratewise.algorithms.sequences import assign_ids
from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import FILE_KEY, FOLDER_KEY, has_hash
from cratewise.operators.planning import is_approved
from cratewise.plans.cleanup import (
    CleanupPolicy,
    belongs_to_plan,
    adjust_for_hard_links,
)
from cratewise.sources.catalog import PLAN_INPUTS, Catalog, build_plan_snapshots
from cratewise.sources.store import Export, Merge, Replace, read_snapshot_diff
from cratewise.workspace import run_concurrently, materialize, scratch_scope

_GROUP_MEMBER_KEY = ["hash_value", "entry_id"]
_WITHDRAWN_COLUMNS = [
    "entry_id",
    *FILE_KEY,
    "hash_value",
    "keeper_path",
    "decided_by",
    "reviewer",
    "deleted_at",
    "group_state",
]


class PolicyChangedError(ValueError):
    """Raised when an update uses a different ranking policy than the stored plan."""


def update_plan(catalog: Catalog, policy: CleanupPolicy = CleanupPolicy()) -> DataFrame:
    """Replan the groups whose entries have changed since the stored plan was built with the same ``policy``.

    The resulting ranks and flags match those of ``rebuild_plan``. A group is untouched if it has the same entries as
    before and none was updated. It keeps all stored values, including approvals, rejections and outcomes. Rows in
    other groups start unapproved, and no approval rules or previous decisions are applied to them.

    The ``changed_groups`` table records each affected hash's ``group_state``: ``new``, ``replanned``, or ``dissolved``
    if no duplicates remain. The ``withdrawn_approvals`` CSV lists the previously approved rows in those groups. All
    changes go in one commit, which also invalidates the deletion lists. Nothing is committed for an unchanged catalog.
    """
    plan = catalog.plan
    changed_tables = catalog.changed_since_planning()
    if catalog.marks.get("plan_ranking") not in (None, policy.ranking_digest()):
        raise PolicyChangedError(
            "The stored plan ranks by another policy. Give that one, or rebuild the plan."
        )
    if not changed_tables:
        return plan
    with scratch_scope(catalog.spark):
        changed_entries = materialize(_find_changed_entries(catalog, changed_tables))
        changed_hashes = materialize(changed_entries.select("hash_value").distinct())
        no_approval_policy = replace(policy, approval_rules=())

        def replan_groups() -> DataFrame:
            entries = materialize(split_by_keys(catalog.entries, changed_hashes)[0])
            return materialize(
                adjust_for_hard_links(
                    catalog, no_approval_policy.plan(entries, catalog.libraries)
                )
            )

        old_plan, _ = split_by_keys(plan, changed_hashes)
        steps = [
            replan_groups,
            lambda: materialize(old_plan),
            lambda: plan.agg(F.max("id")).first()[0] or 0,
        ]
        new_plan, old_plan, max_id = run_concurrently(catalog.spark, steps)
        staged = catalog.stage(
            "changed_groups", changed_groups(old_plan, new_plan, changed_entries)
        )
        groups = staged.read(catalog.spark)

        added = assign_ids(
            lookup_join(new_plan, groups, ["hash_value"], "left_semi").drop("id"),
            start=max_id + 1,
        )
        plan_merge = Merge(
            "delete_plan", add=added, drop=groups.select("hash_value"), sieved=True
        )
        dropped = lookup_join(old_plan, groups, ["hash_value"])
        withdrawn = dropped.filter(is_approved()).select(*_WITHDRAWN_COLUMNS)
        changes = [staged, plan_merge, Export("withdrawn_approvals", withdrawn)]
        if belongs_to_plan(catalog, "decisions"):
            changes.append(
                _invalidate_approvals(
                    catalog, dropped.select("entry_id").union(added.select("entry_id"))
                )
            )
        catalog.commit(
            *changes,
            *build_plan_snapshots(),
            marks={"plan_ranking": policy.ranking_digest()},
        )
    return catalog.plan


def with_group_states(plan: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each row's ``group_state`` from the latest plan update, defaulting to ``untouched``."""
    if not belongs_to_plan(catalog, "changed_groups"):
        return plan.withColumn("group_state", F.lit("untouched"))
    return lookup_join(
        plan, catalog.read("changed_groups"), ["hash_value"], "left"
    ).fillna("untouched", "group_state")


def changed_groups(
    old_plan: DataFrame, new_plan: DataFrame, changed_entries: DataFrame
) -> DataFrame:
    """Return the ``group_state`` of each hash whose entries differ between two plans or include a changed entry."""
    sources = (old_plan, new_plan, changed_entries)
    tagged_dfs = (
        df.select(*_GROUP_MEMBER_KEY, F.lit(source_id).alias("source"))
        for source_id, df in enumerate(sources)
    )
    presence_flags = (
        F.bool_or(F.col("source") == source_id) for source_id in range(len(sources))
    )
    members = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*_GROUP_MEMBER_KEY)
        .agg(*presence_flags)
        .toDF(*_GROUP_MEMBER_KEY, "in_old", "in_new", "changed")
    )
    state_sql = """CASE WHEN NOT any(in_old != in_new OR in_new AND changed) THEN NULL
        WHEN NOT any(in_old) THEN 'new' WHEN any(in_new) THEN 'replanned' ELSE 'dissolved' END AS group_state"""
    return members.groupBy("hash_value").agg(F.expr(state_sql)).dropna()


def _invalidate_approvals(catalog: Catalog, entries: DataFrame) -> Replace:
    """Invalidate manual approvals of these entries, so that merging the decision log again doesn't restore them."""
    approvals = (
        catalog.read("decisions")
        .filter("verdict = 'approve'")
        .join(entries, "entry_id", "left_semi")
    )
    if belongs_to_plan(catalog, "spent_approvals"):
        approvals = approvals.union(catalog.read("spent_approvals")).distinct()
    return Replace("spent_approvals", approvals)


def _find_changed_entries(catalog: Catalog, changed_tables: list[str]) -> DataFrame:
    """Return the entries affected by changes to these tables since planning, with both their old and new hashes."""

    def diff_table(table: str, bucket_keys: list[str], *compare_cols: str) -> DataFrame:
        snapshots = read_snapshot_diff(catalog, PLAN_INPUTS[table], table)
        return find_changed_rows(
            *(df.select(*compare_cols) for df in snapshots), bucket_keys
        )

    def lookup_entries(keys: DataFrame) -> DataFrame:
        return split_by_keys(catalog.entries, materialize(keys.distinct()))[0]

    affected_dfs = []
    if "file_entries" in changed_tables:
        affected_dfs.append(diff_table("file_entries", FOLDER_KEY, "*"))
    if "libraries" in changed_tables:
        affected_dfs.append(
            lookup_entries(
                diff_table("libraries", ["id"], "id", "root_path").selectExpr(
                    "id AS library_id"
                )
            )
        )
    if "file_links" in changed_tables:
        affected_dfs.append(
            lookup_entries(diff_table("file_links", ["file_id"], "*").select(*FILE_KEY))
        )
    if "entry_changes" in catalog and not catalog.is_current(
        PLAN_INPUTS["file_entries"], "entry_changes"
    ):
        # A rescan treats a file with an unknown size or modification time as updated, even if its row is unchanged.
        affected_dfs.append(
            lookup_entries(
                catalog.read("entry_changes")
                .filter("merge_action = 'updated'")
                .select("id")
            )
        )
    return (
        reduce(DataFrame.unionByName, affected_dfs)
        .filter(has_hash())
        .selectExpr("hash_value", "id AS entry_id")
    )
