"""Cleanup planning: select the copy to keep, flag the others for deletion and run safety checks.

Each group's keeper (the retained copy) is denormalized onto every row. Approval rules, rechecks and reviewers
all need the keeper, so this saves each of them a self-join on the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import Groups, apply_per_group
from cratewise.functions.catalog import flag
from cratewise.operators.duplicates import filter_eligible_files
from cratewise.operators.preferences import Preferences
from cratewise.operators.ranking import rank_in_groups
from cratewise.schemas import DELETE_PLAN, conform_to_schema

# Values of safety_status, and the initial reason assigned to every row.
OK = "OK"
NO_KEEP = "ERROR_NO_KEEP"
MULTI_KEEP = "ERROR_MULTI_KEEP"
SAME_PATH = "ERROR_SAME_PATH"
INITIAL_REASON = "auto: rn>1, single keep per hash"

REVIEW_COLUMNS = [
    "entry_id",
    "hash_value",
    "library_id",
    "full_path",
    "size_bytes",
    "group_size",
    "is_keep",
    "delete_flag",
    "verify_flag",
    "safety_status",
    "rn",
]


def is_flagged() -> Column:
    """Return a predicate for plan rows that may be deleted once approved."""
    return (F.col("delete_flag") == 1) & (F.col("safety_status") == OK)


def is_approved() -> Column:
    return is_flagged() & (F.col("verify_flag") == 1)


def _group_totals() -> dict[str, Column]:
    return {
        "group_size": F.count("*"),
        "group_bytes_total": F.sum("size_bytes"),
        "keepers": F.count_if(F.col("rn") == 1),
    }


def _keeper_flags() -> dict[str, Column]:
    return {
        "group_has_rn1": flag(F.col("keepers") > 0),
        "group_multi_rn1": flag(F.col("keepers") > 1),
    }


def compute_group_stats(ranked: DataFrame) -> DataFrame:
    """Compute the row count and total bytes per hash, with flags for having any and multiple rank 1 rows."""
    totals = ranked.groupBy("hash_value").agg(
        *(expr.alias(name) for name, expr in _group_totals().items())
    )
    return totals.withColumns(_keeper_flags()).drop("keepers")


def _with_group_stats(ranked: DataFrame, groups: Groups) -> DataFrame:
    first_keeper = F.min(
        F.when(F.col("rn") == 1, F.struct("entry_id", "library_id", "full_path"))
    )
    with_totals = groups.aggregate(ranked, keeper=first_keeper, **_group_totals())
    keeper = F.when(F.col("keepers") == 1, F.col("keeper"))
    with_keeper = with_totals.withColumns(
        {
            **_keeper_flags(),
            "keeper_entry_id": keeper["entry_id"],
            "keeper_library_id": keeper["library_id"],
            "keeper_path": keeper["full_path"],
        }
    )
    return groups.aggregate(
        with_keeper,
        keeper_path_rows=F.count_if(F.col("full_path") == F.col("keeper_path")),
    )


def build_plan_rows(ranked: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Convert ranked rows with group statistics into unapproved plan rows.

    No rows are flagged in a group without exactly one keeper. The same applies if the keeper's path is
    catalogued more than once, because deleting that duplicate entry's file would delete the keeper itself.
    """
    status = (
        F.when(F.col("group_has_rn1") == 0, NO_KEEP)
        .when(F.col("group_multi_rn1") == 1, MULTI_KEEP)
        .when(F.col("keeper_path_rows") > 1, SAME_PATH)
        .otherwise(OK)
    )
    is_deletable = (F.col("rn") > 1) & (status == OK)
    plan = ranked.withColumns(
        {
            "id": F.monotonically_increasing_id() + 1,
            "is_keep": flag(F.col("rn") == 1),
            "delete_flag": flag(is_deletable),
            "verify_flag": F.lit(0),
            "reason": F.lit(INITIAL_REASON),
            "safety_status": status,
            "bytes_to_free": F.when(is_deletable, F.col("size_bytes")).otherwise(0),
            "created_at": F.current_timestamp() if as_of is None else F.lit(as_of),
            "attempts": F.lit(0),
            "edited": F.col("edited") if "edited" in ranked.columns else F.lit(0),
        }
    )
    return conform_to_schema(plan, DELETE_PLAN)


def delete_plan(ranked: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build the plan, including keeper rows, from a stored ranking that may have been manually edited."""
    return build_plan_rows(
        apply_per_group(ranked, ["hash_value"], _with_group_stats), as_of
    )


def plan_cleanup(
    entries: DataFrame,
    libraries: DataFrame,
    preferences: Preferences = (),
    library_ids: Sequence[int] | None = None,
    sep: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Detect, rank and plan duplicates in a single shuffle. Equivalent to ``delete_plan(rank_entries(...))``."""
    plan_fn = partial(
        plan_in_groups, libraries=libraries, preferences=preferences, sep=sep
    )
    return build_plan_rows(
        apply_per_group(
            filter_eligible_files(entries, library_ids), ["hash_value"], plan_fn
        ),
        as_of,
    )


def plan_in_groups(
    files: DataFrame,
    groups: Groups,
    libraries: DataFrame,
    preferences: Preferences,
    sep: str | None,
) -> DataFrame:
    """Rank hashed ``files`` and add group statistics for ``build_plan_rows``, as a step in ``apply_per_group``."""
    return _with_group_stats(
        rank_in_groups(files, groups, libraries, preferences, sep), groups
    )


def build_review_list(plan: DataFrame) -> DataFrame:
    """Return the rows flagged for deletion, approved or not, sorted for review."""
    flagged = plan.filter(is_flagged()).select(*REVIEW_COLUMNS)
    return flagged.orderBy("hash_value", F.desc("group_size"), "full_path", "entry_id")


def unsafe_groups(plan: DataFrame) -> DataFrame:
    """Return the rows of groups that failed a safety check, sorted for review."""
    order_cols = ["safety_status", "hash_value", "rn", "entry_id"]
    return (
        plan.filter(F.col("safety_status") != OK)
        .select(*order_cols, "edited", "library_id", "full_path")
        .orderBy(*order_cols)
    )


def approved_totals(plan: DataFrame) -> DataFrame:
    """Return one row with the count of approved deletions and the bytes they free (0 and NULL if there are none)."""
    return plan.filter(is_approved()).agg(
        F.count("*").alias("files_marked_for_delete"),
        F.sum("bytes_to_free").alias("bytes_to_free"),
    )
