"""Ranking of files within each duplicate group. Rank 1 is the keeper (the retained copy).

Duplicates are detected by size and hash but ranked by hash alone, so a hash that the catalog records with two
sizes still has a single keeper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import (
    CountDistinct,
    Groups,
    latest_per_key,
    apply_per_group,
)
from cratewise.functions.catalog import CONTENT_KEY, flag
from cratewise.functions.paths import separator_count, resolve_separator
from cratewise.operators.duplicates import filter_eligible_files, with_file_location
from cratewise.operators.preferences import Preferences, with_preference_rank

# Sort order for choosing the keeper: most preferred folder, then shallowest depth, then shortest path.
KEEPER_ORDER = ["pref_rank", "depth", "path_len", "folder_path", "filename"]

RANKED_COLUMNS = [
    "entry_id",
    "library_id",
    "filename",
    "folder_path",
    "full_path",
    "size_bytes",
    "hash_value",
    "pref_rank",
    "depth",
    "path_len",
    "rn",
]


def with_path_metrics(df: DataFrame, sep: str | None = None) -> DataFrame:
    """Add the ``depth`` (separator count) and ``path_len`` (character count) of ``folder_path``."""
    folder = F.col("folder_path")
    return df.withColumns(
        {
            "depth": separator_count(folder, resolve_separator(folder, sep)),
            "path_len": F.length(folder),
        }
    )


def with_keeper_criteria(
    files: DataFrame,
    libraries: DataFrame,
    preferences: Preferences = (),
    sep: str | None = None,
) -> DataFrame:
    """Add the ``KEEPER_ORDER`` columns to files in known libraries and rename ``id`` to ``entry_id``."""
    with_location = with_file_location(files, libraries, sep).withColumnRenamed(
        "id", "entry_id"
    )
    return with_path_metrics(with_preference_rank(with_location, preferences, sep), sep)


def rank_duplicates(
    duplicates: DataFrame, preferences: Preferences = (), sep: str | None = None
) -> DataFrame:
    """Rank a duplicate list for reporting. It has no entry ids, so it can't be used to build a plan."""

    def rank_copies(df: DataFrame, groups: Groups) -> DataFrame:
        scored = with_path_metrics(with_preference_rank(df, preferences, sep), sep)
        return groups.number(scored, [*KEEPER_ORDER, "size_bytes"], "rn")

    return apply_per_group(duplicates, ["hash_value"], rank_copies)


def rank_in_groups(
    files: DataFrame,
    groups: Groups,
    libraries: DataFrame,
    preferences: Preferences,
    sep: str | None,
) -> DataFrame:
    """Detect and rank duplicates among hashed ``files``, as a step in ``apply_per_group``.

    Callers can chain further per-group steps, and the whole chain shuffles the files only once.
    """
    with_counts = groups.aggregate(files, also_by=["size_bytes"], copies=F.count("*"))
    scored = with_keeper_criteria(
        with_counts.filter(F.col("copies") > 1), libraries, preferences, sep
    )
    return groups.number(
        scored.select(*RANKED_COLUMNS[:-1]), [*KEEPER_ORDER, "entry_id"], "rn"
    )


def rank_entries(
    entries: DataFrame,
    libraries: DataFrame,
    preferences: Preferences = (),
    library_ids: Sequence[int] | None = None,
    sep: str | None = None,
) -> DataFrame:
    """Return every duplicate with its entry id and its rank ``rn`` within its hash group."""
    return apply_per_group(
        filter_eligible_files(entries, library_ids),
        ["hash_value"],
        lambda files, groups: rank_in_groups(
            files, groups, libraries, preferences, sep
        ),
    )


def rank_within_library_duplicates(
    entries: DataFrame,
    libraries: DataFrame,
    preferences: Preferences = (),
    sep: str | None = None,
) -> DataFrame:
    """Rank duplicates separately within each library, so every device keeps one copy of each distinct file."""

    def rank_copies(files: DataFrame, groups: Groups) -> DataFrame:
        ranked = rank_in_groups(files, groups, libraries, preferences, sep)
        return groups.aggregate(ranked, group_size=F.count("*"))

    ranked = apply_per_group(
        filter_eligible_files(entries), ["hash_value", "library_id"], rank_copies
    )
    return ranked.select(
        "entry_id", "library_id", "folder_path", *CONTENT_KEY, "rn", "group_size"
    )


def rank_cross_library_duplicates(
    entries: DataFrame,
    libraries: DataFrame,
    preferences: Preferences = (),
    sep: str | None = None,
) -> DataFrame:
    """Rank duplicate groups that span multiple libraries, adding the group's keeper to each row."""

    def rank_copies(files: DataFrame, groups: Groups) -> DataFrame:
        return groups.aggregate(
            rank_in_groups(files, groups, libraries, preferences, sep),
            library_count=CountDistinct("library_id"),
            keeper_entry_id=F.min_by("entry_id", "rn"),
            keeper_library_id=F.min_by("library_id", "rn"),
        )

    cross_library = apply_per_group(
        filter_eligible_files(entries), ["hash_value"], rank_copies
    ).filter(F.col("library_count") > 1)
    return cross_library.select(
        "entry_id",
        "library_id",
        "full_path",
        *CONTENT_KEY,
        "rn",
        "library_count",
        "keeper_entry_id",
        "keeper_library_id",
    )


def apply_rank_edits(ranked: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply the latest manual rank override for each entry and mark overridden rows as ``edited``.

    The other copies aren't renumbered. An edit that leaves a group with no keeper or multiple keepers is caught
    by the plan's safety checks.
    """
    edits = actions.filter(
        (F.col("verdict") == "set_rank") & F.col("new_rn").isNotNull()
    )
    order_cols = ["acted_at", "action_id"]
    latest_edits = latest_per_key(
        edits.select("entry_id", *order_cols, "new_rn"), ["entry_id"], order_cols
    )
    joined = ranked.join(latest_edits.select("entry_id", "new_rn"), "entry_id", "left")
    edited = joined.withColumns(
        {"rn": F.coalesce("new_rn", "rn"), "edited": flag(F.col("new_rn").isNotNull())}
    )
    return edited.drop("new_rn")
