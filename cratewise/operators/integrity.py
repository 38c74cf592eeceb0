"""Catalog integrity checks. Parquet enforces no constraints, so they are audited instead."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import ARCHIVE_KEY, CONTENT_KEY, FILE_KEY, flag, total
from cratewise.workspace import materialize


class CatalogError(ValueError):
    """A catalog table has a schema mismatch, a NULL in a required column or a duplicate id."""


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``CatalogError`` unless ``actual`` has every expected column with the expected type."""
    actual_types = {field.name: field.dataType for field in actual}
    if mismatched := [
        field.simpleString()
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]:
        raise CatalogError(f"{table} lacks the columns {', '.join(mismatched)}")


def check_rows(table: str, df: DataFrame, expected: StructType) -> None:
    """Raise ``CatalogError`` if a required column contains a NULL or an id is duplicated."""
    required_cols = [field.name for field in expected if not field.nullable]
    counts = (
        df.agg(
            *(
                F.count_if(F.isnull(name)).alias(f"NULLs in {name}")
                for name in required_cols
            )
        )
        .first()
        .asDict()
    )
    counts["repeated ids"] = df.groupBy("id").count().filter(F.col("count") > 1).count()
    if violations := [
        f"{count} {problem}" for problem, count in counts.items() if count
    ]:
        raise CatalogError(f"{table} has {', '.join(violations)}")


def find_integrity_violations(
    libraries: DataFrame, entries: DataFrame, members: DataFrame
) -> DataFrame:
    """Find dangling references and duplicate paths, returning one row per catalog row and violated rule."""
    known_libraries = libraries.select(
        F.col("id").alias("library_id"), F.lit(True).alias("library_known")
    )
    is_unknown_library = F.col("library_known").isNull()

    # A valid catalog has exactly one entry per path and per reference, so these two lookup tables are small.
    path_refs = entries.select(*FILE_KEY, "id").union(
        members.select(*ARCHIVE_KEY, F.lit(None).cast("long"))
    )
    path_counts = path_refs.groupBy(*FILE_KEY).agg(
        F.count("id").alias("path_entries"), F.min("id").alias("first_id")
    )
    invalid_paths = materialize(path_counts.filter(F.col("path_entries") != 1))
    foreign_key = ["archive_entry_id"]
    dangling_refs = (
        members.select(*foreign_key)
        .dropna()
        .distinct()
        .join(entries.select("id").toDF(*foreign_key), foreign_key, "left_anti")
    )
    dangling_refs = materialize(dangling_refs.withColumn("is_dead", F.lit(True)))

    enriched_entries = lookup_join(
        lookup_join(entries, known_libraries, ["library_id"], "left"),
        invalid_paths,
        FILE_KEY,
        "left",
    )
    entry_rules = {
        "unknown_library": is_unknown_library,
        "repeated_path": F.col("first_id") < F.col("id"),
    }

    enriched_members = members.withColumnRenamed("archive_full_path", "full_path")
    for lookup, join_keys in (
        (known_libraries, ["library_id"]),
        (invalid_paths, FILE_KEY),
        (dangling_refs, foreign_key),
    ):
        enriched_members = lookup_join(enriched_members, lookup, join_keys, "left")
    member_rules = {
        "unknown_library": is_unknown_library,
        "unknown_entry": F.col("is_dead"),
        "unknown_archive": F.col("path_entries") == 0,
    }
    return _evaluate_rules("file_entries", enriched_entries, entry_rules).union(
        _evaluate_rules("archive_members", enriched_members, member_rules)
    )


def find_plan_violations(plan: DataFrame, entries: DataFrame) -> DataFrame:
    """Find plan rows that no longer match the catalog, returning one row per ``violation``.

    The violation is ``entry_gone`` if the entry is missing, or ``entry_changed`` if its size or hash differs from the
    plan. A row flagged for deletion also gets ``keeper_gone`` or ``keeper_changed`` if its keeper is missing or has
    changed, because it may now be the last copy.
    """
    content = F.struct(*CONTENT_KEY)
    current = entries.select(F.col("id").alias("entry_id"), content.alias("current"))
    change_type = (
        F.when(F.isnull("current"), "gone")
        .when(F.col("current") != content, "changed")
        .alias("fate")
    )
    plan_cols = [*FILE_KEY, "hash_value", "size_bytes", "is_keep", "delete_flag"]
    stale_rows = (
        plan.join(current, "entry_id", "left")
        .select("entry_id", change_type, *plan_cols)
        .dropna(subset="fate")
    )
    stale_rows = materialize(stale_rows)
    stale_keepers = stale_rows.filter("is_keep = 1").select(
        F.col("entry_id").alias("keeper_entry_id"), "fate"
    )
    unsafe_deletes = lookup_join(
        plan.filter("delete_flag = 1"), stale_keepers, ["keeper_entry_id"]
    )

    def format_violations(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "entry_id", F.concat(F.lit(prefix), "fate").alias("violation"), *plan_cols
        )

    return format_violations(stale_rows, "entry_").union(
        format_violations(unsafe_deletes, "keeper_")
    )


def find_stale_plan_rows(plan: DataFrame, entries: DataFrame) -> DataFrame:
    """Return audit findings for plan rows whose catalog entry was removed or changed after the plan was built."""
    entry_state = F.struct(*FILE_KEY, *CONTENT_KEY)
    current = entries.select(
        F.col("id").alias("entry_id"), entry_state.alias("current")
    )
    rules = {
        "unknown_entry": F.isnull("current"),
        "changed_entry": F.col("current") != entry_state,
    }
    return _evaluate_rules("delete_plan", plan.join(current, "entry_id", "left"), rules)


def _evaluate_rules(
    table: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    violating_rows = df.withColumn("violation", F.explode(violations)).filter(
        F.col("violation").isNotNull()
    )
    return violating_rows.select(
        F.lit(table).alias("table_name"),
        F.col("id").alias("row_id"),
        "violation",
        "library_id",
    )


def compute_library_totals(
    libraries: DataFrame, entries: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute entry and member counts, total bytes and the lowest entry id for each library id in any of the tables."""
    combined = (
        entries.select("library_id", F.col("id").alias("entry_id"), "size_bytes")
        .unionByName(
            members.select("library_id", F.lit(True).alias("is_member")),
            allowMissingColumns=True,
        )
        .unionByName(
            libraries.select(F.col("id").alias("library_id")), allowMissingColumns=True
        )
    )
    return combined.groupBy("library_id").agg(
        F.count("entry_id").alias("entry_count"),
        F.count("is_member").alias("member_count"),
        total("size_bytes").alias("total_bytes"),
        F.min("entry_id").alias("first_entry_id"),
    )


def build_catalog_overview(
    libraries: DataFrame, entries: DataFrame, members: DataFrame
) -> DataFrame:
    """Join libraries with their totals. An unknown library appears under its id with a NULL name."""
    renamed = libraries.withColumnRenamed("id", "library_id")
    return renamed.join(
        compute_library_totals(libraries, entries, members), "library_id", "right"
    )


def flag_duplicate_libraries(libraries: DataFrame) -> DataFrame:
    """Map each library to the lowest library id with an identical root path; ``dropped`` is 1 for duplicates."""
    first_ids = libraries.groupBy("root_path").agg(F.min("id").alias("kept_library_id"))
    joined = lookup_join(
        libraries.select(F.col("id").alias("library_id"), "root_path"),
        first_ids,
        ["root_path"],
    )
    return joined.withColumn(
        "dropped", flag(F.col("library_id") != F.col("kept_library_id"))
    )
