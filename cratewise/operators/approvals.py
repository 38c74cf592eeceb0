"""Approve planned deletions through bulk rules or manual review.

Only flagged rows in safe groups can be approved. Each approval function takes a plan, returns a new plan and
is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import latest_per_key, top_per_group
from cratewise.functions.catalog import flag
from cratewise.functions.paths import infer_separator
from cratewise.functions.text import starts_with_ignore_case
from cratewise.operators.planning import is_approved, is_flagged

# Separator between a row's reason and the label of the rule that approved it.
APPROVAL_NOTE = "; auto-verified: "


@dataclass(frozen=True, eq=False)
class ApprovalRule:
    """A rule that approves the rows matching all of its conditions. At least one condition is required.

    A root resolves to the lowest library id with exactly that root path. An unknown root matches nothing.
    """

    label: str
    root: str | None = None
    """The copy is in this library."""
    group_size: int | None = None
    """Its group has exactly this many files."""
    folder: str | None = None
    """It lies somewhere below this absolute folder, ignoring the case of A to Z."""
    keeper_root: str | None = None
    """Its keeper is in this library."""
    where: Column | str | None = None
    """Any further condition on the columns of the plan, as a column or as SQL."""

    def __post_init__(self) -> None:
        if all(
            value is None
            for value in (
                self.root,
                self.group_size,
                self.folder,
                self.keeper_root,
                self.where,
            )
        ):
            raise ValueError(
                f"The rule {self.label!r} has no condition and would approve every deletion."
            )

    def matches(self, library_ids: Mapping[str, int], sep: str | None) -> Column:
        condition = F.lit(True)
        if self.where is not None:
            condition &= (
                F.expr(self.where) if isinstance(self.where, str) else self.where
            )
        if self.root is not None:
            condition &= F.col("library_id") == F.lit(library_ids.get(self.root))
        if self.group_size is not None:
            condition &= F.col("group_size") == self.group_size
        if self.folder is not None:
            sep = sep or infer_separator(self.folder)
            condition &= starts_with_ignore_case(
                F.col("full_path"), self.folder.removesuffix(sep) + sep
            )
        if self.keeper_root is not None:
            condition &= F.col("keeper_library_id") == F.lit(
                library_ids.get(self.keeper_root)
            )
        return condition


def _get_library_ids(
    libraries: DataFrame, roots: Iterable[str | None]
) -> dict[str, int]:
    """Map each known root to its lowest library id. Collects at most one row per requested root."""
    matching_libraries = libraries.filter(
        F.col("root_path").isin([root for root in roots if root is not None])
    )
    return dict(matching_libraries.groupBy("root_path").agg(F.min("id")).collect())


def filter_by_library(df: DataFrame, libraries: DataFrame, root: str) -> DataFrame:
    """Return the rows of the lowest-id library with this root, or no rows if the root is unknown."""
    return df.filter(
        F.col("library_id") == F.lit(_get_library_ids(libraries, [root]).get(root))
    )


def apply_approvals(
    plan: DataFrame,
    libraries: DataFrame,
    rules: Sequence[ApprovalRule],
    sep: str | None = None,
) -> DataFrame:
    """Approve each undecided row using the first matching rule, and append that rule's label to ``reason``.

    Rules never override a reviewer's rejection. The plan is not shuffled.
    """
    if not rules:
        return plan
    library_ids = _get_library_ids(
        libraries, (root for rule in rules for root in (rule.root, rule.keeper_root))
    )
    is_pending = (
        is_flagged() & (F.col("verify_flag") == 0) & F.col("decided_by").isNull()
    )
    first_match = F.coalesce(
        *(F.when(rule.matches(library_ids, sep), rule.label) for rule in rules)
    )
    label = F.col("_label")
    updates = {
        "verify_flag": F.lit(1),
        "reason": F.concat("reason", F.lit(APPROVAL_NOTE), label),
        "decided_by": F.lit("rule"),
    }
    return _update_where(
        plan.withColumn("_label", F.when(is_pending, first_match)),
        label.isNotNull(),
        updates,
    ).drop("_label")


def approve_by_group_size(
    plan: DataFrame,
    libraries: DataFrame,
    root: str,
    size: int = 2,
    label: str | None = None,
) -> DataFrame:
    """Approve the copies in one library whose group has exactly ``size`` files."""
    rule = ApprovalRule(
        label or f"group_size={size}, {root}", root=root, group_size=size
    )
    return apply_approvals(plan, libraries, [rule])


def approve_by_folder(
    plan: DataFrame,
    libraries: DataFrame,
    root: str,
    folder: str,
    sep: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Approve the copies under ``folder`` in one library."""
    return apply_approvals(
        plan, libraries, [ApprovalRule(label or folder, root=root, folder=folder)], sep
    )


def approve_by_keeper(
    plan: DataFrame, libraries: DataFrame, root: str, label: str | None = None
) -> DataFrame:
    """Approve the copies, in any library, whose keeper is in the trusted library at ``root``."""
    return apply_approvals(
        plan,
        libraries,
        [ApprovalRule(label or f"duplicate of {root}", keeper_root=root)],
    )


def get_latest_decisions(actions: DataFrame) -> DataFrame:
    """Return the latest approval or rejection for each entry."""
    decisions = actions.filter(F.col("verdict").isin("approve", "reject"))
    return latest_per_key(
        decisions.select("entry_id", "acted_at", "action_id", "verdict", "reviewer"),
        ["entry_id"],
        ["acted_at", "action_id"],
    )


def apply_decisions(plan: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply the latest reviewer decisions to flagged rows, overriding any rule-based approval.

    Decisions older than a row's current decision are ignored, so action logs can be merged incrementally.
    """
    decisions = get_latest_decisions(actions).select(
        "entry_id", F.struct("verdict", "reviewer", "acted_at").alias("new")
    )
    is_newer = F.col("new.acted_at") >= F.coalesce("decided_at", "new.acted_at")
    updates = {
        "verify_flag": flag(F.col("new.verdict") == "approve"),
        "decided_by": F.lit("reviewer"),
        "reviewer": F.col("new.reviewer"),
        "decided_at": F.col("new.acted_at"),
    }
    return _update_where(
        plan.join(decisions, "entry_id", "left"), is_flagged() & is_newer, updates
    ).select(*plan.columns)


def unusable_decisions(plan: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the latest decisions that cannot be applied because the entry is ``not_planned`` or ``not_flagged``."""
    plan_flags = plan.select("entry_id", is_flagged().alias("flagged"))
    problem = F.when(F.col("flagged").isNull(), "not_planned").when(
        ~F.col("flagged"), "not_flagged"
    )
    decisions = (
        get_latest_decisions(actions)
        .join(plan_flags, "entry_id", "left")
        .withColumn("problem", problem)
    )
    return decisions.filter(F.col("problem").isNotNull()).drop("flagged")


def sample_for_review(
    plan: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` approved deletions per library for spot checks.

    Rows are ranked by a seeded hash of their entry id, so the sample is uniform and independent of partitioning.
    ``weight`` is the number of approved rows that each sampled row represents.
    """
    approved = plan.filter(is_approved()).select(
        "library_id", "entry_id", "full_path", "bytes_to_free"
    )
    hashed = approved.withColumn(
        "lot", F.xxhash64(F.lit(seed).cast("long"), "entry_id")
    )
    sampled = top_per_group(
        hashed, ["library_id"], ["lot", "entry_id"], sample_size, "draw_no"
    )
    populations = approved.groupBy("library_id").agg(F.count("*").alias("population"))
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sampled.join(populations, "library_id").select(
        "library_id",
        "draw_no",
        "entry_id",
        "full_path",
        "bytes_to_free",
        "population",
        weight.alias("weight"),
    )


def _update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
