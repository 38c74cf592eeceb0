"""Streaming jobs that track cleanup progress from approvals and deletion attempts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import succeeded, total
from cratewise.functions.times import epoch_seconds, utc_date
from cratewise.operators.outcomes import match_approvals_to_attempts
from cratewise.sources.store import Change, MergeOnRead, Replace, Store
from cratewise.streaming.runner import start_batch_commits, filter_by_key_range
from cratewise.workspace import materialize


def track_freed_space(
    log_df: DataFrame,
    entries_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``freed_space``: the files and bytes deleted per library and UTC day.

    Each entry is counted once, on the day of its earliest successful deletion. A late event can move it to an earlier
    day, so ``freed_entries`` records the day each entry was counted on, and that contribution is retracted first.
    """
    first_success_df = (
        log_df.filter(succeeded())
        .groupBy(F.col("entry_id").alias("id"))
        .agg(F.min("ts").alias("ts"))
    )

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        delta_cols = [
            F.lit(sign).alias("files_deleted"),
            (F.col("size_bytes") * sign).alias("bytes_freed"),
        ]
        return df.select("library_id", "deleted_on", *delta_cols)

    def build_changes(batch_df: DataFrame) -> list[Change]:
        deleted_on = utc_date(epoch_seconds(F.col("ts"))).alias("deleted_on")
        deleted_df = batch_df.join(
            filter_by_key_range(entries_df, batch_df, "id"), "id"
        )
        freed_df = materialize(
            deleted_df.select("id", "library_id", "size_bytes", deleted_on)
        )
        deltas_df = to_deltas(freed_df, 1)
        if "freed_space" in store:
            previous_df = store.read("freed_entries").join(freed_df, "id", "left_semi")
            deltas_df = deltas_df.unionByName(to_deltas(previous_df, -1)).unionByName(
                store.read("freed_space")
            )
        totals_df = deltas_df.groupBy("library_id", "deleted_on").agg(
            total("files_deleted").alias("files_deleted"),
            total("bytes_freed").alias("bytes_freed"),
        )
        nonzero_totals_df = totals_df.filter(F.col("files_deleted") > 0)
        return [
            MergeOnRead("freed_entries", freed_df, ["id"]),
            Replace("freed_space", nonzero_totals_df),
        ]

    return start_batch_commits(
        first_success_df, store, "freed_space", build_changes, trigger_interval
    )


def track_approvals(
    actions_df: DataFrame,
    log_df: DataFrame,
    store: Store,
    max_delay: timedelta = timedelta(weeks=1),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``approval_outcomes``: whether each manual approval was followed by a deletion within ``max_delay``.

    A watermarked outer join would delay the latest approvals and drop late rows. Instead, both streams are appended to
    ``approval_timeline``, and each batch recomputes outcomes only for the affected entries.
    """
    approvals_df = actions_df.filter(F.col("verdict") == "approve").select(
        "action_id", "entry_id", "acted_at"
    )
    events_df = log_df.select("event_id", "entry_id", "ts", "error_msg")
    timeline_df = approvals_df.unionByName(
        events_df, allowMissingColumns=True
    ).dropDuplicates(["action_id", "event_id"])

    def build_changes(batch_df: DataFrame) -> list[Change]:
        affected_df = batch_df
        if "approval_timeline" in store:
            entry_ids_df = batch_df.select("entry_id").distinct()
            history_df = lookup_join(
                store.read("approval_timeline"), entry_ids_df, ["entry_id"], "left_semi"
            )
            affected_df = materialize(batch_df.unionByName(history_df))
        is_approval = F.col("action_id").isNotNull()
        outcomes_df = match_approvals_to_attempts(
            affected_df.filter(is_approval), affected_df.filter(~is_approval), max_delay
        )
        return [
            MergeOnRead("approval_timeline", batch_df),
            MergeOnRead("approval_outcomes", outcomes_df, ["action_id"]),
        ]

    return start_batch_commits(
        timeline_df, store, "approval_outcomes", build_changes, trigger_interval
    )
