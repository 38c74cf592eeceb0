"""Queries that build, approve and audit the cleanup plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.operators import folders, outcomes, planning
from cratewise.operators.approvals import ApprovalRule, apply_decisions
from cratewise.operators.ranking import apply_rank_edits, with_keeper_criteria
from cratewise.plans import cleanup, combining, refreshing, restoring, updating
from cratewise.queries.collection import (
    APPROVAL_RULES,
    PAIR_RULE,
    SCRATCH_RULE,
    SEP,
    TRUSTED_KEEPER_RULE,
    TRUSTED_ROOT,
    build_approved_plan,
    load_cleanup_policy,
    create_planned_catalog,
    load_portable_policy,
    read_table,
    read_tables,
    create_tree_catalog,
    create_working_catalog,
)
from cratewise.sources.content_index import build_content_index
from cratewise.workspace import new_scratch_path

_FILE_COLUMNS = ["entry_id", "hash_value", "library_id", "full_path"]
_ROLE_COLUMNS = ["rn", "size_bytes", "is_keep", "delete_flag"]
_GROUP_COLUMNS = [
    "safety_status",
    "group_size",
    "group_has_rn1",
    "group_multi_rn1",
    "group_bytes_total",
]


def delete_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the delete plan for all duplicates, with group statistics and safety checks."""
    plan = create_planned_catalog(spark, data_dir).plan
    return plan.select(
        "id",
        *_FILE_COLUMNS,
        *_ROLE_COLUMNS,
        "verify_flag",
        "reason",
        *_GROUP_COLUMNS,
        "bytes_to_free",
    )


def delete_plan_edited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan with manual rank edits, blocking groups that do not have exactly one keeper."""
    catalog = create_working_catalog(spark, data_dir)
    actions = read_table(spark, data_dir, "review_actions")
    plan = cleanup.rebuild_plan_with_edits(
        catalog, actions, load_cleanup_policy(spark, data_dir)
    )
    return plan.select(
        *_FILE_COLUMNS, *_ROLE_COLUMNS, "edited", *_GROUP_COLUMNS, "bytes_to_free"
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total bytes and single-keeper checks for each group after manual rank edits."""
    entries, libraries, actions = read_tables(
        spark, data_dir, "file_entries", "libraries", "review_actions"
    )
    return planning.compute_group_stats(
        apply_rank_edits(
            load_cleanup_policy(spark, data_dir).ranking(entries, libraries), actions
        )
    )


def review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the planned deletions as a sorted CSV for manual review."""
    return cleanup.export_review_report(create_planned_catalog(spark, data_dir))


def apply_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three approval rules to the stored plan, recording which rule approved each deletion."""
    plan = cleanup.approve_plan(
        create_planned_catalog(spark, data_dir), APPROVAL_RULES, SEP
    )
    return plan.select(
        *_FILE_COLUMNS,
        "delete_flag",
        "verify_flag",
        "reason",
        "safety_status",
        "bytes_to_free",
    )


def approve_by_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve only deletions in the cleanup library whose duplicate group has exactly two files."""
    return _approve_by(spark, data_dir, PAIR_RULE)


def approve_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve only deletions under the cleanup library's scratch folder."""
    return _approve_by(spark, data_dir, SCRATCH_RULE)


def approve_by_keeper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve only deletions whose keeper is in the trusted library."""
    return _approve_by(spark, data_dir, TRUSTED_KEEPER_RULE)


def _approve_by(spark: SparkSession, data_dir: str, rule: ApprovalRule) -> DataFrame:
    plan = cleanup.approve_plan(create_planned_catalog(spark, data_dir), [rule], SEP)
    return plan.select(
        "entry_id",
        "hash_value",
        "library_id",
        "delete_flag",
        "verify_flag",
        "reason",
        "bytes_to_free",
    )


def approved_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and reclaimable bytes for rule-approved deletions."""
    return planning.approved_totals(build_approved_plan(spark, data_dir))


def savings_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate planned deletions by folder and flag folders that would have no files left."""
    return folders.compute_savings_by_folder(
        read_table(spark, data_dir, "file_entries"),
        build_approved_plan(spark, data_dir),
    )


def manual_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge manual approvals and rejections into the rule-approved plan."""
    catalog = create_planned_catalog(spark, data_dir, APPROVAL_RULES)
    return cleanup.merge_decisions(
        catalog, read_table(spark, data_dir, "review_actions")
    ).select(
        "entry_id",
        "hash_value",
        "delete_flag",
        "verify_flag",
        "decided_by",
        "reviewer",
        "decided_at",
        "bytes_to_free",
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic sample of 50 rule-approved deletions per library for spot checks."""
    return cleanup.export_review_sample(
        create_planned_catalog(spark, data_dir, APPROVAL_RULES)
    )


def plan_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each approved copy and its keeper against the latest rescans, and export lists of safe deletions."""
    catalog = create_planned_catalog(spark, data_dir, APPROVAL_RULES)
    rechecked_plan = cleanup.export_deletion_lists(
        catalog, read_table(spark, data_dir, "scan_sightings")
    )
    return rechecked_plan.select(
        "entry_id",
        "keeper_entry_id",
        "copy_state",
        "keeper_state",
        "verdict",
        "bytes_to_free",
    )


def plan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan rows whose entry or keeper is missing or changed after merging the latest rescans."""
    catalog = create_planned_catalog(spark, data_dir)
    refreshing.merge_rescans(
        catalog, read_table(spark, data_dir, "scan_sightings"), SEP
    )
    return cleanup.audit_plan(catalog)


def decisions_to_deletion_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge decisions, outcomes and rescans into the approved plan, and list the files still safe to delete."""
    catalog = create_planned_catalog(spark, data_dir, APPROVAL_RULES)
    actions, deletion_log, scan_records = read_tables(
        spark, data_dir, "review_actions", "deletion_log", "scan_sightings"
    )
    cleanup.merge_decisions(catalog, actions)
    cleanup.merge_outcomes(catalog, deletion_log)
    return cleanup.release_deletions(catalog, scan_records, SEP).drop("keeper_path")


def cross_platform_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one plan across the Windows and POSIX catalogs, with each entry's source IDs and ranking criteria."""
    source_catalogs = {
        "main": create_working_catalog(spark, data_dir),
        "tree": create_tree_catalog(spark, data_dir),
    }
    policy = load_portable_policy(spark, data_dir)
    combined_catalog = combining.combine_catalogs(
        spark, source_catalogs, new_scratch_path(spark, "catalog"), policy
    )
    criteria = with_keeper_criteria(
        combined_catalog.entries, combined_catalog.libraries, policy.preferences
    )
    plan = combined_catalog.plan.join(
        criteria.select("entry_id", "folder_path", "pref_rank", "depth"), "entry_id"
    )
    file_columns = [
        "catalog",
        "entry_id",
        "library_id",
        "full_path",
        "folder_path",
        "hash_value",
        "size_bytes",
    ]
    decision_columns = [
        "pref_rank",
        "depth",
        "rn",
        "group_size",
        "safety_status",
        "delete_flag",
        "bytes_to_free",
    ]
    return combining.with_source_ids(plan, combined_catalog).select(
        *file_columns, *decision_columns
    )


def consolidation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan to copy all missing content into the trusted library."""
    return combining.plan_consolidation(
        create_working_catalog(spark, data_dir),
        TRUSTED_ROOT,
        load_cleanup_policy(spark, data_dir),
    )


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deletion log into the plan, recording each approved file's deletion time or error."""
    catalog = create_planned_catalog(spark, data_dir, APPROVAL_RULES)
    actions, deletion_log = read_tables(
        spark, data_dir, "review_actions", "deletion_log"
    )
    cleanup.merge_decisions(catalog, actions)
    return cleanup.merge_outcomes(catalog, deletion_log).select(
        "entry_id", "verify_flag", "attempts", "deleted_at", "error_msg"
    )


def deletion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unapproved deletions with the number of remaining copies of each file."""
    catalog = create_planned_catalog(spark, data_dir, APPROVAL_RULES)
    actions, deletion_log = read_tables(
        spark, data_dir, "review_actions", "deletion_log"
    )
    return outcomes.find_unapproved_deletions(
        apply_decisions(catalog.plan, actions), catalog.entries, deletion_log
    )


def replan_after_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove deleted files from the catalog and rebuild the plan, including each entry's previous rank."""
    catalog = create_planned_catalog(spark, data_dir)
    deletion_log = read_table(spark, data_dir, "deletion_log")
    plan = cleanup.replan_after_cleanup(
        catalog, deletion_log, load_cleanup_policy(spark, data_dir)
    )
    previous_ranks = catalog.read("previous_plan").select(
        "entry_id", F.col("rn").alias("old_rn")
    )
    return plan.join(previous_ranks, "entry_id", "left").select(
        "entry_id",
        "hash_value",
        "old_rn",
        "rn",
        "group_size",
        "safety_status",
        "delete_flag",
        "bytes_to_free",
    )


def plan_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rescans into the catalog and incrementally update the reviewed plan, rebuilding only changed groups."""
    catalog = create_planned_catalog(spark, data_dir, APPROVAL_RULES)
    actions, scan_records = read_tables(
        spark, data_dir, "review_actions", "scan_sightings"
    )
    cleanup.merge_decisions(catalog, actions)
    previous_max_id = catalog.last_ids()["file_entries"]
    refreshing.merge_rescans(catalog, scan_records, SEP)
    plan = updating.update_plan(catalog, load_cleanup_policy(spark, data_dir))
    return updating.with_group_states(plan, catalog).select(
        "hash_value",
        "rn",
        F.when(F.col("entry_id") <= previous_max_id, F.col("entry_id")).alias("old_id"),
        *("library_id", "full_path", "size_bytes", "group_size", "safety_status"),
        *("delete_flag", "verify_flag", "bytes_to_free", "group_state"),
    )


def recovery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan to restore wrongly deleted and silently corrupted files from intact copies and archives."""
    catalog = create_planned_catalog(spark, data_dir, APPROVAL_RULES)
    actions, deletion_log, scan_records = read_tables(
        spark, data_dir, "review_actions", "deletion_log", "scan_sightings"
    )
    cleanup.merge_decisions(catalog, actions)
    return restoring.plan_recovery(catalog, deletion_log, scan_records).drop(
        "source_library_id", "member_path"
    )


def indexed_delete_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a content index bucketed by hash and build the plan from it to avoid another shuffle."""
    catalog = create_working_catalog(spark, data_dir)
    build_content_index(catalog)
    plan = cleanup.rebuild_plan(catalog, load_cleanup_policy(spark, data_dir))
    return plan.select(
        *_FILE_COLUMNS,
        *_ROLE_COLUMNS,
        "verify_flag",
        "reason",
        *_GROUP_COLUMNS,
        "bytes_to_free",
    )
