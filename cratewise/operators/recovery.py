"""Recovery planning for wrongly deleted and silently corrupted files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.reconciliation import KeyFilter
from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import FILE_KEY, is_file
from cratewise.functions.text import lower_ascii, null_if_empty
from cratewise.operators.outcomes import get_deleted_entries
from cratewise.operators.planning import is_approved
from cratewise.operators.rescans import detect_rescan_changes, detect_silent_corruption
from cratewise.workspace import run_concurrently, materialize

_CONTENT_KEYS = ["size_bytes", "digest"]


def build_recovery_plan(
    entries: DataFrame,
    members: DataFrame,
    plan: DataFrame,
    deletion_log: DataFrame,
    sightings: DataFrame,
) -> DataFrame:
    """Return the ``cause`` and ``remedy`` for each file that was ``deleted`` without approval or is ``corrupt``.

    The remedy is to ``copy`` a standalone file with the same size and hash or, failing that, to ``extract`` a matching
    archive member. It is ``lost`` if neither exists, and ``unknown`` if the file's own size or hash is missing. Hash
    comparison is case-insensitive.

    A source must have a catalogued path that was not deleted, found corrupt, or reported as removed, changed or
    unreadable in any library. Sources in the file's own library are preferred, then the lowest id. The source is
    described by ``source_id``, ``source_library_id``, ``source_path`` and, for archive members, ``member_path``.
    """
    files = _with_digest(entries.filter(is_file()))
    deleted = get_deleted_entries(deletion_log).selectExpr(
        "entry_id AS id", "'deleted' AS cause"
    )
    corrupt = detect_silent_corruption(entries, sightings).selectExpr(
        "entry_id AS id", "'corrupt' AS cause"
    )
    causes = deleted.union(corrupt).groupBy("id").agg(F.max("cause").alias("cause"))
    suspect_paths = detect_rescan_changes(entries, sightings).filter(
        "change_type IN ('removed', 'changed', 'unreadable')"
    )
    affected_entries, suspect_paths = run_concurrently(
        entries.sparkSession,
        [
            lambda: materialize(_with_digest(entries).join(materialize(causes), "id")),
            lambda: materialize(suspect_paths.select("full_path")),
        ],
    )
    approved = plan.filter(is_approved()).selectExpr(
        "entry_id AS id", "'deleted' AS cause"
    )
    targets = affected_entries.filter(is_file()).join(
        approved, ["id", "cause"], "left_anti"
    )
    targets = materialize(
        targets.selectExpr("id AS entry_id", *FILE_KEY, *_CONTENT_KEYS, "cause")
    )
    sources = _find_recovery_sources(
        files,
        members,
        targets,
        affected_entries.select("full_path").union(suspect_paths),
    )

    library_best = materialize(
        sources.groupBy(*_CONTENT_KEYS, "library_id").agg(F.min("source").alias("near"))
    )
    global_best = library_best.groupBy(*_CONTENT_KEYS).agg(
        F.min("near").alias("anywhere")
    )
    candidates = lookup_join(
        lookup_join(targets, library_best, [*_CONTENT_KEYS, "library_id"], "left"),
        global_best,
        _CONTENT_KEYS,
        "left",
    )
    with_source = candidates.withColumn(
        "source", F.expr("IF(near.remedy = anywhere.remedy, near, anywhere)")
    )
    remedy = F.expr(
        "coalesce(source.remedy, IF(size_bytes IS NULL OR digest IS NULL, 'unknown', 'lost')) AS remedy"
    )
    source_cols = (
        f"source.{name}"
        for name in ("source_id", "source_path", "source_library_id", "member_path")
    )
    return with_source.select(
        "entry_id", *FILE_KEY, "size_bytes", "cause", remedy, *source_cols
    )


def endangered_sources(recovery_plan: DataFrame, plan: DataFrame) -> DataFrame:
    """Return approved deletions that would remove a recovery source, with the count of dependent ``files_to_restore``."""
    sources = recovery_plan.groupBy(F.col("source_path").alias("full_path")).agg(
        F.count("*").alias("files_to_restore")
    )
    return lookup_join(
        plan.filter(is_approved()).select("entry_id", *FILE_KEY), sources, ["full_path"]
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", null_if_empty(lower_ascii(F.col("hash_value"))))


def _find_recovery_sources(
    files: DataFrame, members: DataFrame, targets: DataFrame, excluded_paths: DataFrame
) -> DataFrame:
    """Return intact files and archive members that may match a target, as ``source`` structs that sort by preference."""
    content_filter = KeyFilter(targets, _CONTENT_KEYS)
    renamed = members.withColumnsRenamed(
        {"archive_full_path": "full_path", "member_size": "size_bytes"}
    )
    member_sources = materialize(
        content_filter.suspects(_with_digest(renamed)).dropna(subset=_CONTENT_KEYS)
    )
    archives = (
        KeyFilter(member_sources, ["full_path"]).suspects(files).select("full_path")
    )
    member_sources = lookup_join(
        member_sources, archives, ["full_path"], "left_semi"
    ).withColumn("remedy", F.lit("extract"))
    file_sources = (
        content_filter.suspects(files)
        .dropna(subset=_CONTENT_KEYS)
        .withColumn("remedy", F.lit("copy"))
    )
    valid_sources = lookup_join(
        file_sources.unionByName(member_sources, allowMissingColumns=True),
        excluded_paths,
        ["full_path"],
        "left_anti",
    )
    source_expr = "struct(remedy, id AS source_id, full_path AS source_path, library_id AS source_library_id, member_path)"
    return valid_sources.selectExpr(
        *_CONTENT_KEYS, "library_id", f"{source_expr} AS source"
    )
