"""Pre-deletion validation, outcome tracking and auditing for a plan executed by an external tool."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import (
    Groups,
    lookup_join,
    apply_per_group,
    skewed_lookup_join,
)
from cratewise.functions.catalog import FILE_KEY, flag, succeeded
from cratewise.operators.planning import is_approved, is_flagged
from cratewise.workspace import materialize

_UNSAFE_STATES = ["removed", "changed", "unreadable"]


def recheck_plan(
    plan: DataFrame, changes: DataFrame, suspect_entries: DataFrame
) -> DataFrame:
    """Validate each approved copy and its keeper against the output of ``detect_rescan_changes``.

    A deletion is ``safe`` only if both files are unchanged, ``unsafe`` if either is removed, changed or unreadable,
    and otherwise ``unverified``. Change types are relative to the current catalog rather than the plan, so every
    ``entry_id`` in ``suspect_entries`` (e.g. from ``find_plan_violations``) is unsafe regardless of its change type.
    """
    states = materialize(changes.select(*FILE_KEY, "change_type"))
    keeper_key = ["keeper_library_id", "keeper_path"]
    joined = skewed_lookup_join(
        plan.filter(is_approved()),
        states.toDF(*keeper_key, "keeper_state"),
        keeper_key,
        "left",
    )
    joined = lookup_join(joined, states.toDF(*FILE_KEY, "copy_state"), FILE_KEY, "left")
    joined = _with_match_flag(joined, suspect_entries, "entry_id", "is_doubted")
    copy_state = F.col("copy_state")
    keeper_state = F.col("keeper_state")
    verdict = (
        F.when(
            F.col("is_doubted")
            | copy_state.isin(_UNSAFE_STATES)
            | keeper_state.isin(_UNSAFE_STATES),
            "unsafe",
        )
        .when((copy_state == "unchanged") & (keeper_state == "unchanged"), "safe")
        .otherwise("unverified")
    )
    validated = joined.fillna("not_scanned", ["copy_state", "keeper_state"]).withColumn(
        "verdict", verdict
    )
    return validated.select(
        "entry_id",
        *FILE_KEY,
        "keeper_entry_id",
        "keeper_path",
        "copy_state",
        "keeper_state",
        "verdict",
        "bytes_to_free",
    )


def compute_deletion_states(
    plan: DataFrame,
    violations: DataFrame,
    suspect_entries: DataFrame,
    deleted_entries: DataFrame,
    scanned_libraries: DataFrame,
) -> DataFrame:
    """Compute each flagged row's ``state``: the first reason blocking its deletion, or ``listed`` if there is none.

    The reasons, in order, are ``deleted``, ``unapproved``, ``keeper_deleted``, ``unsafe`` and ``unverified``.
    ``suspect_entries`` (files with suspect content) and ``deleted_entries`` are keyed by ``entry_id``.
    ``scanned_libraries`` (libraries covered by a rescan) is keyed by ``library_id``.
    """
    flagged = _with_match_flag(
        plan.filter(is_flagged()), violations, "entry_id", "is_violated"
    )
    for suffix, lookup_df, key in (
        ("deleted", deleted_entries, "entry_id"),
        ("suspect", suspect_entries, "entry_id"),
        ("scanned", scanned_libraries, "library_id"),
    ):
        lookup_df = materialize(lookup_df.select(key).distinct())
        flagged = _with_match_flag(flagged, lookup_df, key, f"copy_{suffix}")
        flagged = _with_match_flag(
            flagged,
            lookup_df.toDF(f"keeper_{key}"),
            f"keeper_{key}",
            f"keeper_{suffix}",
        )
    state_expr = """CASE WHEN copy_deleted THEN 'deleted'
        WHEN verify_flag = 0 THEN 'unapproved'
        WHEN keeper_deleted THEN 'keeper_deleted'
        WHEN is_violated OR copy_suspect OR keeper_suspect THEN 'unsafe'
        WHEN NOT (copy_scanned AND keeper_scanned) THEN 'unverified'
        ELSE 'listed' END AS state"""
    plan_cols = [
        "entry_id",
        *FILE_KEY,
        "keeper_entry_id",
        "keeper_path",
        "verify_flag",
        "attempts",
    ]
    return flagged.selectExpr(*plan_cols, state_expr, "bytes_to_free")


def _with_match_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's ``key`` exists in ``lookup_df``."""
    joined = lookup_join(
        df, lookup_df.select(key, F.lit(True).alias(flag_col)).distinct(), [key], "left"
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def record_outcomes(plan: DataFrame, deletion_log: DataFrame) -> DataFrame:
    """Update ``attempts``, ``deleted_at`` and ``error_msg`` on approved rows from the full deletion log.

    ``error_msg`` comes from the latest attempt and ``deleted_at`` from the latest success, so a retry that
    fails because the file is already gone doesn't clear the recorded deletion.
    """
    outcome = F.struct(
        F.count_distinct("event_id").alias("attempts"),
        F.max(F.when(succeeded(), F.col("ts"))).alias("deleted_at"),
        F.max_by("error_msg", F.struct("ts", "event_id")).alias("error_msg"),
    )
    joined = plan.join(
        deletion_log.groupBy("entry_id").agg(outcome.alias("outcome")),
        "entry_id",
        "left",
    )
    should_update = is_approved() & F.col("outcome").isNotNull()
    updates = {
        name: F.when(should_update, F.col("outcome")[name]).otherwise(F.col(name))
        for name in ("attempts", "deleted_at", "error_msg")
    }
    return joined.withColumns(updates).select(*plan.columns)


def find_unapproved_attempts(plan: DataFrame, deletion_log: DataFrame) -> DataFrame:
    """Return the distinct deletion attempts on entries that are ``not_planned`` or ``not_approved``."""
    approval_states = plan.select("entry_id", is_approved().alias("approved"))
    problem = F.when(F.col("approved").isNull(), "not_planned").when(
        ~F.col("approved"), "not_approved"
    )
    events = skewed_lookup_join(
        deletion_log, approval_states, ["entry_id"], "left"
    ).withColumn("problem", problem)
    return events.filter(F.col("problem").isNotNull()).drop("approved").distinct()


def get_deleted_entries(deletion_log: DataFrame) -> DataFrame:
    """Return each deleted entry with the timestamp of its latest successful deletion."""
    return (
        deletion_log.filter(succeeded())
        .groupBy("entry_id")
        .agg(F.max("ts").alias("deleted_at"))
    )


def find_unapproved_deletions(
    plan: DataFrame, entries: DataFrame, deletion_log: DataFrame
) -> DataFrame:
    """Return deletions the plan didn't approve, with the number of planned copies of their content that remain."""
    deleted = get_deleted_entries(deletion_log)
    planned = plan.select("entry_id", "hash_value", "is_keep", "verify_flag")
    remaining_counts = (
        planned.join(deleted, "entry_id", "left_anti")
        .groupBy("hash_value")
        .agg(F.count("*").alias("left"))
    )
    unapproved = (
        deleted.join(planned, "entry_id", "left")
        .filter(~F.col("verify_flag").eqNullSafe(1))
        .join(
            entries.select(F.col("id").alias("entry_id"), "full_path"),
            "entry_id",
            "left",
        )
    )
    is_planned = F.col("hash_value").isNotNull()
    finding = (
        F.when(F.col("full_path").isNull(), "unknown_entry")
        .when(~is_planned, "not_planned")
        .when(F.col("is_keep") == 1, "keeper")
        .otherwise("not_approved")
    )
    return lookup_join(unapproved, remaining_counts, ["hash_value"], "left").select(
        "entry_id",
        "full_path",
        "deleted_at",
        finding.alias("finding"),
        F.when(is_planned, F.coalesce("left", F.lit(0))).alias("copies_left"),
    )


def match_approvals_to_attempts(
    approvals: DataFrame, events: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Count the attempts on each approval's entry within ``max_delay`` after the approval, and find the first success.

    Both inputs must be deduplicated. A direct join would pair every approval of an entry with every attempt.
    Instead, the interval boundaries are unioned with the attempts and sorted by time. The difference between the
    running attempt counts at the boundaries gives the number of attempts, and the running success count at the
    start identifies the next success.
    """
    start_edge, attempt_edge, end_edge = -1, 0, 1
    offset_micros = F.when(
        F.col("edge") == end_edge, max_delay // timedelta(microseconds=1)
    ).otherwise(0)
    boundaries = approvals.withColumn(
        "edge", F.explode(F.lit([start_edge, end_edge]))
    ).select(
        "entry_id",
        "action_id",
        "edge",
        (F.unix_micros("acted_at") + offset_micros).alias("micros"),
    )
    attempts = events.select(
        "entry_id",
        "event_id",
        F.lit(attempt_edge).alias("edge"),
        F.unix_micros("ts").alias("micros"),
        succeeded().alias("ok"),
    )

    def with_running_counts(df: DataFrame, groups: Groups) -> DataFrame:
        order_cols = ["micros", "edge", "action_id", "event_id"]
        return groups.running_totals(
            df,
            order_cols,
            tried=flag(F.col("edge") == attempt_edge),
            done=flag(F.col("ok")),
        )

    running_counts = materialize(
        apply_per_group(
            boundaries.unionByName(attempts, allowMissingColumns=True),
            ["entry_id"],
            with_running_counts,
        )
    )
    intervals = (
        running_counts.filter(F.col("edge") != attempt_edge)
        .groupBy("action_id", "entry_id")
        .agg(
            F.timestamp_micros(F.min("micros")).alias("acted_at"),
            (F.max("tried") - F.min("tried")).alias("attempts"),
            F.when(F.max("done") > F.min("done"), F.min("done") + 1).alias("done"),
        )
    )
    successes = running_counts.filter("ok").select(
        "entry_id", "done", F.timestamp_micros("micros").alias("deleted_at")
    )
    outcome = (
        F.when(F.col("deleted_at").isNotNull(), "deleted")
        .when(F.col("attempts") > 0, "failed")
        .otherwise("not_attempted")
    )
    return (
        lookup_join(intervals, successes, ["entry_id", "done"], "left")
        .drop("done")
        .withColumn("outcome", outcome)
    )
