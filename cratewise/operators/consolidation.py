"""Plan the file copies needed to consolidate all content into one target library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import (
    CONTENT_KEY,
    FILE_KEY,
    flag,
    has_content,
    is_file,
    is_hashed_file,
    total,
)
from cratewise.functions.paths import ROOT_FOLDER, infer_separator, resolve_separator
from cratewise.functions.text import lower_ascii, starts_with_ignore_case
from cratewise.operators.preferences import Preferences
from cratewise.operators.ranking import KEEPER_ORDER, with_keeper_criteria
from cratewise.workspace import materialize


def build_consolidation_plan(
    entries: DataFrame,
    libraries: DataFrame,
    target_root: str,
    preferences: Preferences = (),
    sep: str | None = None,
) -> DataFrame:
    """Select one source file for each non-empty content missing from the target library.

    The target is the lowest-id library with ``target_root``. If there is none, the plan is empty.

    The source is the copy that deduplication would keep, and ``wanted_path`` is its relative path under the target.
    If that path collides (ignoring ASCII case) with a catalogued file or a source with a lower id, the file is
    ``renamed`` so that ``target_path`` never overwrites anything.
    """
    target_id = (
        libraries.filter(F.col("root_path") == target_root).agg(F.min("id")).first()[0]
    )
    scored = with_keeper_criteria(
        entries.filter(has_content()), libraries, preferences, sep
    )

    target_sep = sep or infer_separator(target_root)
    prefix = target_root.removesuffix(target_sep) + target_sep
    parent = F.replace(
        "parent_path",
        F.lit(resolve_separator(F.col("root_path"), sep)),
        F.lit(target_sep),
    )
    wanted_path = F.concat(
        F.lit(prefix),
        F.concat_ws(target_sep, F.nullif(parent, F.lit(ROOT_FOLDER)), "name"),
    )
    contents = scored.groupBy(*CONTENT_KEY).agg(
        F.min(
            F.struct(
                *KEEPER_ORDER, "entry_id", *FILE_KEY, wanted_path.alias("wanted_path")
            )
        ).alias("source"),
        F.count("*").alias("copies"),
        F.max(F.col("library_id") == F.lit(target_id)).alias("is_held"),
    )
    source_columns = [f"source.{name}" for name in ("entry_id", *FILE_KEY)]
    sources = materialize(
        contents.filter("NOT is_held").select(
            *source_columns, *CONTENT_KEY, "copies", "source.wanted_path"
        )
    )
    existing_paths = entries.filter(
        starts_with_ignore_case(F.col("full_path"), prefix)
    ).select("full_path")
    return _resolve_path_collisions(sources, existing_paths, target_sep)


def _resolve_path_collisions(
    sources: DataFrame, existing_paths: DataFrame, sep: str
) -> DataFrame:
    """Rename colliding files by inserting a marker and the entry id before the extension.

    The marker is a run of tildes longer than any in the wanted or existing paths.
    """
    all_paths = sources.select("wanted_path", "entry_id").union(
        existing_paths.select("full_path", F.lit(None))
    )
    path_key = lower_ascii(F.col("wanted_path"))
    winner_id = F.when(F.count("entry_id") == F.count("*"), F.min("entry_id"))
    path_counts = all_paths.groupBy(path_key.alias("place")).agg(
        F.count("*").alias("claims"), winner_id.alias("winner")
    )
    joined = lookup_join(
        sources.withColumn("place", path_key),
        path_counts.filter("claims > 1"),
        ["place"],
        "left",
    )
    needs_rename = F.isnotnull("claims") & ~F.col("winner").eqNullSafe(
        F.col("entry_id")
    )

    longest_tilde_run = F.array_max(F.regexp_extract_all("wanted_path", F.lit("~+"), 0))
    marker = (all_paths.agg(F.max(longest_tilde_run)).first()[0] or "") + "~"
    suffix = F.regexp_extract("wanted_path", rf"(?<=[^\{sep}])\.[^.\{sep}]*\z", 0)
    stem = F.left("wanted_path", F.length("wanted_path") - F.length(suffix))
    target_path = F.when(
        needs_rename, F.concat(stem, F.lit(marker), "entry_id", suffix)
    ).otherwise(F.col("wanted_path"))
    return joined.select(
        *sources.columns,
        flag(needs_rename).alias("renamed"),
        target_path.alias("target_path"),
    )


def consolidation_summary(plan: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the files and bytes to copy per library, and the files skipped for a missing size or hash."""
    skipped_files = entries.filter(is_file() & ~is_hashed_file()).select(
        "library_id", F.lit(None).cast("long")
    )
    return (
        plan.select("library_id", "size_bytes")
        .union(skipped_files)
        .groupBy("library_id")
        .agg(
            F.count("size_bytes").alias("files_to_copy"),
            total("size_bytes").alias("bytes_to_copy"),
            F.count_if(F.isnull("size_bytes")).alias("files_left_out"),
        )
    )
