"""Jobs that build and approve a cleanup plan from the catalog and track its execution by an external tool.

Each job commits atomically, so an interruption leaves either the previous tables or the new ones. No job deletes files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sets import compute_fingerprints
from cratewise.algorithms.skew import Groups, lookup_join
from cratewise.functions.catalog import ARCHIVE_KEY, FILE_KEY
from cratewise.operators import (
    approvals,
    duplicates,
    hard_links,
    integrity,
    outcomes,
    planning,
    ranking,
)
from cratewise.operators.approvals import ApprovalRule
from cratewise.operators.comparisons import unproven_copies
from cratewise.operators.preferences import Preferences
from cratewise.operators.rescans import detect_rescan_changes, detect_silent_corruption
from cratewise.plans.refreshing import merge_rescans
from cratewise.schemas import DELETION_LOG, conform_to_schema
from cratewise.sources.catalog import Catalog, build_plan_snapshots
from cratewise.sources.content_index import ContentIndex, current_content_index
from cratewise.sources.store import (
    Attach,
    Change,
    Export,
    Merge,
    Replace,
    export_table,
    rebuild_table,
)
from cratewise.workspace import materialize, scratch_scope, create_small_df


@dataclass(frozen=True, eq=False)
class CleanupPolicy:
    """Settings for duplicate detection, keeper selection and automatic approval of deletions."""

    preferences: Preferences = ()
    """Preferred locations for the keeper (the retained copy)."""
    approval_rules: Sequence[ApprovalRule] = ()
    """Applied, in order, to every newly built plan."""
    sep: str | None = None
    """Separator override for all paths. By default a library uses a slash if its root starts with one, else a backslash."""
    library_ids: Sequence[int] | None = None
    """The libraries to compare; all by default."""
    min_size: int | None = None
    """Minimum file size in bytes. Set to 1 to exclude empty files, which programs often use as markers."""

    def files(self, entries: DataFrame) -> DataFrame:
        return duplicates.filter_eligible_files(
            entries, self.library_ids, self.min_size
        )

    def ranking(self, entries: DataFrame, libraries: DataFrame) -> DataFrame:
        return ranking.rank_entries(
            self.files(entries), libraries, self.preferences, sep=self.sep
        )

    def plan(
        self, entries: DataFrame | ContentIndex, libraries: DataFrame
    ) -> DataFrame:
        def plan_groups(files: DataFrame, groups: Groups) -> DataFrame:
            return planning.plan_in_groups(
                self.files(files), groups, libraries, self.preferences, self.sep
            )

        if isinstance(entries, ContentIndex):
            plan = planning.build_plan_rows(entries.per_hash(plan_groups))
        else:
            plan = planning.plan_cleanup(
                self.files(entries), libraries, self.preferences, sep=self.sep
            )
        return self.approved(plan, libraries)

    def approved(self, plan: DataFrame, libraries: DataFrame) -> DataFrame:
        return approvals.apply_approvals(plan, libraries, self.approval_rules, self.sep)

    def digest(self) -> str:
        """Hash the policy for change detection, including the contents of a preferences DataFrame."""
        preferences = self.preferences
        if isinstance(preferences, DataFrame):
            preferences = compute_fingerprints(
                preferences, [], [F.to_json(F.struct("*"))]
            ).first()[0]
        return hashlib.sha256(
            repr(replace(self, preferences=preferences)).encode()
        ).hexdigest()

    def ranking_digest(self) -> str:
        """Hash only the settings that affect ranking, without reading a preferences DataFrame."""
        preferences = (
            None if isinstance(self.preferences, DataFrame) else list(self.preferences)
        )
        library_ids = None if self.library_ids is None else sorted(self.library_ids)
        return hashlib.sha256(
            repr((preferences, self.sep, library_ids, self.min_size)).encode()
        ).hexdigest()


def rebuild_duplicates(
    catalog: Catalog, policy: CleanupPolicy = CleanupPolicy()
) -> DataFrame:
    """Rebuild the duplicate list ``dup_check``."""
    with scratch_scope(catalog.spark):
        duplicate_files = duplicates.find_duplicate_files(
            policy.files(catalog.entries), catalog.libraries, sep=policy.sep
        )
        return rebuild_table(catalog, "dup_check", duplicate_files)


def export_duplicate_report(catalog: Catalog) -> DataFrame:
    """Export the stored duplicate list as the sorted CSV ``duplicate_report``."""
    return export_table(
        catalog,
        "duplicate_report",
        duplicates.duplicate_report(catalog.read("dup_check")),
    )


def rebuild_name_ranking(
    catalog: Catalog, policy: CleanupPolicy = CleanupPolicy()
) -> DataFrame:
    """Rebuild ``dup_ranked_by_name``, the ranking of the stored duplicate list."""
    with scratch_scope(catalog.spark):
        ranked = ranking.rank_duplicates(
            catalog.read("dup_check"), policy.preferences, policy.sep
        )
        return rebuild_table(catalog, "dup_ranked_by_name", ranked)


def rebuild_ranking(
    catalog: Catalog, policy: CleanupPolicy = CleanupPolicy()
) -> DataFrame:
    """Rebuild ``dup_ranked``, the ranking of the catalog's duplicates with their entry ids."""
    with scratch_scope(catalog.spark):
        return rebuild_table(
            catalog, "dup_ranked", policy.ranking(catalog.entries, catalog.libraries)
        )


def rebuild_plan(
    catalog: Catalog, policy: CleanupPolicy = CleanupPolicy()
) -> DataFrame:
    """Fully rebuild ``delete_plan``, discarding the previous plan's approvals and outcomes.

    Use ``updating.update_plan`` to preserve them. An up-to-date content index avoids shuffling the file entries.
    """
    return _commit_plan(catalog, policy, None)


def ensure_plan(catalog: Catalog, policy: CleanupPolicy = CleanupPolicy()) -> DataFrame:
    """Reuse the plan and its approvals if it is current and this job built it with the same policy; otherwise rebuild."""
    policy_digest = policy.digest()
    if (
        catalog.marks.get("plan_source") == policy_digest
        and not catalog.changed_since_planning()
    ):
        return catalog.plan
    return _commit_plan(catalog, policy, policy_digest)


def build_new_plan_marks(catalog: Catalog) -> dict[str, object]:
    """Return the commit metadata for a new plan, which prevents reuse of the previous plan's state."""
    return {
        "plan_source": None,
        "plan_ranking": None,
        "plan_version": catalog.version + 1,
    }


def commit_new_plan(
    catalog: Catalog, policy: CleanupPolicy, *changes: Change, **marks: object
) -> None:
    """Commit ``changes``, which include a new plan built with ``policy`` for the resulting catalog state."""
    marks = (
        build_new_plan_marks(catalog)
        | {"plan_ranking": policy.ranking_digest()}
        | marks
    )
    catalog.commit(*changes, *build_plan_snapshots(), marks=marks)


def belongs_to_plan(catalog: Catalog, table: str) -> bool:
    return table in catalog and catalog.describe(table).version > catalog.marks.get(
        "plan_version", 0
    )


def adjust_for_hard_links(catalog: Catalog, plan: DataFrame) -> DataFrame:
    """Adjust a new plan for any hard links recorded in the catalog."""
    return (
        hard_links.protect_keeper_links(materialize(plan), catalog.links)
        if "file_links" in catalog
        else plan
    )


def _commit_plan(
    catalog: Catalog, policy: CleanupPolicy, policy_digest: str | None
) -> DataFrame:
    with scratch_scope(catalog.spark):
        plan = policy.plan(
            current_content_index(catalog) or catalog.entries, catalog.libraries
        )
        commit_new_plan(
            catalog,
            policy,
            Replace("delete_plan", adjust_for_hard_links(catalog, plan)),
            plan_source=policy_digest,
        )
    return catalog.plan


def rebuild_plan_with_edits(
    catalog: Catalog, actions: DataFrame, policy: CleanupPolicy = CleanupPolicy()
) -> DataFrame:
    """Rebuild ``delete_plan`` with manual rank edits, and export the blocked groups as the CSV ``unsafe_groups``."""
    with scratch_scope(catalog.spark):
        edited_ranking = materialize(
            ranking.apply_rank_edits(
                policy.ranking(catalog.entries, catalog.libraries), actions
            )
        )
        plan = policy.approved(planning.delete_plan(edited_ranking), catalog.libraries)
        staged = catalog.stage("delete_plan", adjust_for_hard_links(catalog, plan))
    unsafe_export = Export(
        "unsafe_groups", planning.unsafe_groups(staged.read(catalog.spark))
    )
    commit_new_plan(catalog, policy, staged, unsafe_export)
    return catalog.plan


def report_physical_files(catalog: Catalog) -> DataFrame:
    """Publish the stored plan, annotated with each row's physical role on disk, as ``physical_plan``.

    The CSV ``physical_savings`` compares the plan's apparent and actual space savings.
    """
    with scratch_scope(catalog.spark):
        roles = hard_links.with_physical_roles(catalog.plan, catalog.links)
        staged = catalog.stage("physical_plan", hard_links.with_physical_copies(roles))
    catalog.commit(
        staged,
        Export(
            "physical_savings", hard_links.physical_savings(staged.read(catalog.spark))
        ),
    )
    return catalog.read("physical_plan")


def approve_plan(
    catalog: Catalog, rules: Sequence[ApprovalRule], sep: str | None = None
) -> DataFrame:
    """Apply approval rules, in order, to the stored plan."""
    return rebuild_table(
        catalog,
        "delete_plan",
        approvals.apply_approvals(catalog.plan, catalog.libraries, rules, sep),
    )


def merge_decisions(catalog: Catalog, actions: DataFrame) -> DataFrame:
    """Merge reviewer decisions into the stored plan, writing inapplicable ones to ``unusable_decisions``.

    ``decisions`` stores the latest decision per entry for this plan, so a log can be merged in arbitrary batches and
    in any order. Approvals revoked by a plan update stay revoked.
    """
    latest = approvals.get_latest_decisions(actions)
    if belongs_to_plan(catalog, "decisions"):
        latest = approvals.get_latest_decisions(
            latest.unionByName(catalog.read("decisions"))
        )
    staged_decisions = catalog.stage("decisions", latest)
    active_decisions = staged_decisions.read(catalog.spark)
    if belongs_to_plan(catalog, "spent_approvals"):
        active_decisions = lookup_join(
            active_decisions,
            catalog.read("spent_approvals"),
            ["entry_id", "action_id"],
            "left_anti",
        )
    catalog.commit(
        staged_decisions,
        Replace(
            "delete_plan", approvals.apply_decisions(catalog.plan, active_decisions)
        ),
        Replace(
            "unusable_decisions",
            approvals.unusable_decisions(catalog.plan, active_decisions),
        ),
    )
    return catalog.plan


def export_review_report(catalog: Catalog) -> DataFrame:
    """Export the planned deletions as the sorted CSV ``review_list``, along with the CSV ``approved_totals``."""
    catalog.commit(
        Export("review_list", planning.build_review_list(catalog.plan)),
        Export("approved_totals", planning.approved_totals(catalog.plan)),
    )
    return catalog.read("review_list")


def export_review_sample(
    catalog: Catalog, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Export a deterministic sample of each library's approved deletions as the CSV ``review_sample``."""
    with scratch_scope(catalog.spark):
        sample = approvals.sample_for_review(catalog.plan, sample_size, seed)
        return export_table(
            catalog,
            "review_sample",
            sample.sortWithinPartitions("library_id", "draw_no"),
        )


def audit_plan(catalog: Catalog) -> DataFrame:
    """Publish the stored plan's rows that are no longer consistent with the catalog as ``plan_violations``."""
    with scratch_scope(catalog.spark):
        return rebuild_table(
            catalog,
            "plan_violations",
            integrity.find_plan_violations(catalog.plan, catalog.entries),
        )


def export_deletion_lists(catalog: Catalog, rescans: DataFrame) -> DataFrame:
    """Recheck the approved deletions against the latest rescans, and export the safe ones as one CSV per library.

    Verdicts are written to ``plan_recheck`` and the lists to ``deletion_lists``. Catalog entries are not modified.
    A row is also unsafe if its file or keeper no longer matches the plan, or is known to have been deleted.
    """
    with scratch_scope(catalog.spark):
        plan = catalog.plan
        deleted_ids = outcomes.get_deleted_entries(get_deletion_events(catalog)).select(
            "entry_id"
        )
        orphaned_ids = lookup_join(
            plan, deleted_ids.toDF("keeper_entry_id"), ["keeper_entry_id"], "left_semi"
        ).select("entry_id")
        unsafe_ids = (
            _find_suspect_entries(
                catalog, integrity.find_plan_violations(plan, catalog.entries)
            )
            .union(deleted_ids)
            .union(orphaned_ids)
        )
        changes = detect_rescan_changes(catalog.entries, rescans)
        staged = catalog.stage(
            "plan_recheck", outcomes.recheck_plan(plan, changes, unsafe_ids)
        )
    catalog.commit(
        staged,
        _build_deletion_export(staged.read(catalog.spark).filter("verdict = 'safe'")),
    )
    return catalog.read("plan_recheck")


def release_deletions(
    catalog: Catalog, rescans: DataFrame, sep: str | None = None
) -> DataFrame:
    """Merge the rescans into the catalog without replanning, and export the deletions that are still safe.

    Each flagged row's state is written to ``deletion_states``. Listed rows overwrite ``deletion_lists``, and approved
    but blocked rows are exported as the CSV ``held_back``. This takes two commits, both of which are safe to retry.
    """
    plan = catalog.plan
    merge_rescans(catalog, rescans, sep)
    with scratch_scope(catalog.spark):
        staged_violations = catalog.stage(
            "plan_violations", integrity.find_plan_violations(plan, catalog.entries)
        )
        unreadable = (
            detect_rescan_changes(catalog.entries, rescans)
            .filter("change_type = 'unreadable'")
            .select(*FILE_KEY)
        )
        corrupted_ids = detect_silent_corruption(catalog.entries, rescans).select(
            "entry_id"
        )
        suspect_ids = (
            lookup_join(plan, unreadable, FILE_KEY, "left_semi")
            .select("entry_id")
            .union(corrupted_ids)
        )
        deleted = outcomes.get_deleted_entries(get_deletion_events(catalog))
        unsafe_ids = _find_suspect_entries(
            catalog, staged_violations.read(catalog.spark)
        )
        computed_states = outcomes.compute_deletion_states(
            plan, unsafe_ids, suspect_ids, deleted, rescans
        )
        staged_states = catalog.stage("deletion_states", computed_states)
    states = staged_states.read(catalog.spark)
    blocked_export = Export(
        "held_back",
        states.filter("state IN ('keeper_deleted', 'unsafe', 'unverified')"),
    )
    catalog.commit(
        staged_violations,
        staged_states,
        blocked_export,
        _build_deletion_export(states.filter("state = 'listed'")),
    )
    return catalog.read("deletion_states")


def _find_suspect_entries(catalog: Catalog, violations: DataFrame) -> DataFrame:
    """Return the ids of entries that have a violation or were flagged by an on-disk comparison under any plan."""
    entry_ids = violations.select("entry_id")
    if "comparisons" in catalog:
        entry_ids = entry_ids.union(
            unproven_copies(catalog.plan, catalog.read("comparisons"), catalog.entries)
        )
    return entry_ids


def _build_deletion_export(deletions: DataFrame) -> Export:
    deletion_lists = deletions.select(
        "entry_id", "full_path", "keeper_path", "bytes_to_free", "library_id"
    )
    return Export(
        "deletion_lists", deletion_lists.hint("rebalance", "library_id"), ["library_id"]
    )


def merge_outcomes(catalog: Catalog, deletion_log: DataFrame) -> DataFrame:
    """Merge the deletion log into the stored plan, writing unapproved attempts to ``stray_deletions``.

    ``deletion_events`` is deduplicated, so the merge is idempotent and accepts arbitrary batches in any order.
    """
    with scratch_scope(catalog.spark):
        staged_events = catalog.stage(
            "deletion_events", get_deletion_events(catalog, deletion_log).distinct()
        )
        catalog.commit(
            staged_events,
            Replace(
                "delete_plan",
                outcomes.record_outcomes(
                    catalog.plan, staged_events.read(catalog.spark)
                ),
            ),
            Replace(
                "stray_deletions",
                outcomes.find_unapproved_attempts(
                    catalog.plan, staged_events.read(catalog.spark)
                ),
            ),
        )
    return catalog.plan


def get_deletion_events(catalog: Catalog, *logs: DataFrame) -> DataFrame:
    """Return the union of the catalog's stored deletion attempts and any additional ``logs``."""
    is_stored = "deletion_events" in catalog
    stored_events = (
        catalog.read("deletion_events")
        if is_stored
        else create_small_df(catalog.spark, [], DELETION_LOG)
    )
    return reduce(
        DataFrame.union,
        (conform_to_schema(log, DELETION_LOG.toNullable()) for log in logs),
        stored_events,
    )


def replan_after_cleanup(
    catalog: Catalog, deletion_log: DataFrame, policy: CleanupPolicy = CleanupPolicy()
) -> DataFrame:
    """Remove deleted files and their archive members from the catalog, and replan from the remaining entries.

    The executed plan is retained as ``previous_plan``.
    """
    with scratch_scope(catalog.spark):
        deleted_ids = outcomes.get_deleted_entries(deletion_log).select(
            F.col("entry_id").alias("id")
        )
        deleted = materialize(
            catalog.entries.join(deleted_ids, "id", "left_semi").select("id", *FILE_KEY)
        )
        previous_plan = catalog.describe("delete_plan")
        plan = policy.plan(
            catalog.entries.join(deleted, "id", "left_anti"), catalog.libraries
        )
        commit_new_plan(
            catalog,
            policy,
            Merge("file_entries", drop=deleted.select("id")),
            Merge(
                "archive_members",
                drop=deleted.select(*FILE_KEY).distinct().toDF(*ARCHIVE_KEY),
            ),
            Attach("previous_plan", previous_plan.paths, previous_plan.schema),
            Replace("delete_plan", adjust_for_hard_links(catalog, plan)),
            last_ids=catalog.last_ids(),
        )
    return catalog.plan
