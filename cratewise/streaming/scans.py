"""Streaming queries over the file events emitted by running scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import (
    CONTENT_KEY,
    FILE_KEY,
    has_content,
    has_hash,
    succeeded,
    total,
)
from cratewise.sources.store import Change, MergeOnRead, Store
from cratewise.streaming.runner import start_batch_commits, filter_by_key_range
from cratewise.workspace import materialize


def track_file_state(
    events_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest successful scan event and the latest known hash for each path into ``file_state``.

    Events are ordered by scan number and event time, not arrival time, so a late event never overwrites a newer one.
    """
    order_cols = ["scan_no", "seen_at", "sighting_id"]
    state_df = (
        events_df.filter(succeeded())
        .groupBy(*FILE_KEY)
        .agg(
            F.max(F.struct(*order_cols, "size_bytes", "mtime")).alias("seen"),
            F.max(F.when(has_hash(), F.struct(*order_cols, "hash_value"))).alias(
                "hashed"
            ),
        )
        .select(
            *FILE_KEY,
            F.col("seen.scan_no").alias("last_scan"),
            F.col("seen.seen_at").alias("last_seen_at"),
            "seen.size_bytes",
            "seen.mtime",
            F.col("hashed.hash_value").alias("last_hash"),
            F.col("hashed.scan_no").alias("last_hash_scan"),
        )
    )
    return start_batch_commits(
        state_df,
        store,
        "file_state",
        lambda df: [MergeOnRead("file_state", df, FILE_KEY)],
        every,
    )


def track_scan_progress(
    events_df: DataFrame,
    store: Store,
    window_duration: str = "10 minutes",
    max_lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate events and upsert file, error and byte totals per scan and window into ``scan_progress``.

    By default events are counted however late they arrive, so the deduplication state retains every ID. Setting
    ``max_lateness``, such as ``"7 days"``, bounds that state with a watermark and drops events older than it.
    """
    if max_lateness:
        events_df = events_df.withWatermark("seen_at", max_lateness)
    merge_keys = ["library_id", "scan_no", "window_start"]
    progress_df = (
        events_df.dropDuplicates(["sighting_id", "seen_at"])
        .groupBy("library_id", "scan_no", F.window("seen_at", window_duration))
        .agg(
            F.count_if(succeeded()).alias("file_count"),
            F.count_if(~succeeded()).alias("error_count"),
            total(F.when(succeeded(), F.col("size_bytes"))).alias("total_bytes"),
        )
        .withColumn("window_start", F.col("window.start"))
        .select(*merge_keys, "file_count", "error_count", "total_bytes")
    )
    return start_batch_commits(
        progress_df,
        store,
        "scan_progress",
        lambda df: [MergeOnRead("scan_progress", df, merge_keys)],
        every,
    )


def alert_new_duplicates(
    events_df: DataFrame, entries_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert a row into ``duplicate_alerts`` for each uncatalogued path whose content is already in the catalog.

    The stateful aggregation emits each (path, content) key at most once per micro-batch, and only those keys are
    looked up. The catalog side of the join is aggregated once, when the stream starts.
    """
    merge_keys = [*FILE_KEY, *CONTENT_KEY]
    hashed_df = events_df.filter(succeeded() & has_hash() & (F.col("size_bytes") > 0))
    first_seen_df = hashed_df.groupBy(*merge_keys).agg(
        F.min("seen_at").alias("first_seen_at")
    )
    entries_by_content = entries_df.filter(has_content()).groupBy(*CONTENT_KEY)
    known_content_df = materialize(
        entries_by_content.agg(
            F.count("*").alias("known_copies"), F.min("id").alias("first_entry_id")
        )
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        duplicates_df = materialize(
            lookup_join(batch_df, known_content_df, CONTENT_KEY)
        )
        paths_df = filter_by_key_range(entries_df, duplicates_df, "library_id").select(
            *FILE_KEY
        )
        catalogued_df = lookup_join(
            paths_df, duplicates_df.select(*FILE_KEY), FILE_KEY, "left_semi"
        ).distinct()
        return [
            MergeOnRead(
                "duplicate_alerts",
                duplicates_df.join(catalogued_df, FILE_KEY, "left_anti"),
                merge_keys,
            )
        ]

    return start_batch_commits(
        first_seen_df, store, "duplicate_alerts", build_changes, every
    )
