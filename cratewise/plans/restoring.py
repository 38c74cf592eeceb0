"""Plan recovery from incorrect deletions and silent corruption. No files are copied, extracted or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cratewise.functions.catalog import FILE_KEY
from cratewise.operators.recovery import endangered_sources, build_recovery_plan
from cratewise.plans.cleanup import get_deletion_events
from cratewise.sources.catalog import Catalog
from cratewise.sources.store import Export
from cratewise.workspace import scratch_scope


def plan_recovery(
    catalog: Catalog, deletion_log: DataFrame, observations: DataFrame
) -> DataFrame:
    """Build and store ``recovery_plan`` from the delete plan, rescans, ``deletion_log`` and previously merged logs.

    Run this before merging the rescans, while the catalog still has entries for the missing files. The same commit writes
    three CSV reports: ``restore_lists``, partitioned by source library so each drive only needs to be attached once;
    ``unrecoverable_files``; and ``endangered_sources``, the files that must not be deleted until the restore completes.
    """
    with scratch_scope(catalog.spark):
        deletion_events = get_deletion_events(catalog, deletion_log)
        recovery_plan = build_recovery_plan(
            catalog.entries,
            catalog.members,
            catalog.plan,
            deletion_events,
            observations,
        )
        staged = catalog.stage("recovery_plan", recovery_plan)
    recovery_plan = staged.read(catalog.spark)
    restore_lists = recovery_plan.filter("source_id IS NOT NULL").selectExpr(
        "entry_id",
        "remedy",
        "source_path",
        "member_path",
        "full_path AS target_path",
        "source_library_id",
    )
    unrecoverable = recovery_plan.filter("source_id IS NULL").select(
        "entry_id", *FILE_KEY, "size_bytes", "cause", "remedy"
    )
    catalog.commit(
        staged,
        Export(
            "restore_lists",
            restore_lists.hint("rebalance", "source_library_id"),
            ["source_library_id"],
        ),
        Export("unrecoverable_files", unrecoverable),
        Export("endangered_sources", endangered_sources(recovery_plan, catalog.plan)),
    )
    return recovery_plan
