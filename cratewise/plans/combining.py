"""Jobs that combine catalogs and consolidate libraries across machines and devices."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.algorithms.sequences import assign_ids
from cratewise.algorithms.skew import lookup_join
from cratewise.operators.consolidation import (
    build_consolidation_plan,
    consolidation_summary,
)
from cratewise.operators.hard_links import protect_keeper_links
from cratewise.plans.cleanup import CleanupPolicy, commit_new_plan
from cratewise.schemas import CATALOG_TABLES, conform_to_schema
from cratewise.sources.catalog import Catalog, create_catalog
from cratewise.sources.store import Export, Replace
from cratewise.workspace import run_concurrently, materialize, scratch_scope

_SOURCE_KEYS = ["catalog", "source_id"]


def combine_catalogs(
    spark: SparkSession,
    sources: Mapping[str, Catalog],
    folder: str,
    policy: CleanupPolicy = CleanupPolicy(),
) -> Catalog:
    """Write the union of the named ``sources`` to the catalog at ``folder``, and build a cleanup plan for it.

    The sources are not modified. Rows get new ids ordered by catalog name and source id, and the lineage table
    ``origins`` maps ``table_name`` and ``id`` back to ``catalog`` and ``source_id``. A library that is referenced but
    missing in its source catalog remains missing. Paths are not rewritten, since each library's separator is
    inferred from its own root.
    """
    combined = create_catalog(spark, folder)
    if any(source.path == combined.path for source in sources.values()):
        raise ValueError("The combined catalog needs a folder of its own.")
    last_ids = combined.last_ids()

    def union_with_new_ids(
        table: str, read_table: Callable[[Catalog], DataFrame]
    ) -> DataFrame:
        source_dfs = [
            read_table(source).withColumn("catalog", F.lit(name))
            for name, source in sources.items()
        ]
        df = reduce(DataFrame.unionByName, source_dfs).withColumnRenamed(
            "id", "source_id"
        )
        df = assign_ids(df, _SOURCE_KEYS, last_ids[table] + 1)
        last_ids[table] += df.count()
        return df

    with scratch_scope(spark):
        library_ids, entries, members = run_concurrently(
            spark,
            [
                lambda: union_with_new_ids("libraries", _get_referenced_library_ids),
                lambda: union_with_new_ids(
                    "file_entries", lambda source: source.entries
                ),
                lambda: union_with_new_ids(
                    "archive_members", lambda source: source.members
                ),
            ],
        )
        libraries = [
            source.libraries.withColumn("catalog", F.lit(name))
            for name, source in sources.items()
        ]
        tables = {
            "libraries": _remap_ids(
                reduce(DataFrame.unionByName, libraries), "id", library_ids
            ),
            "file_entries": _remap_ids(entries, "library_id", library_ids),
            "archive_members": _remap_ids(
                _remap_ids(members, "library_id", library_ids),
                "archive_entry_id",
                entries,
            ),
        }
        staged = {
            table: combined.stage(table, conform_to_schema(df, CATALOG_TABLES[table]))
            for table, df in tables.items()
        }
        origins = [
            df.select(F.lit(table).alias("table_name"), "id", *_SOURCE_KEYS)
            for table, df in zip(tables, (library_ids, entries, members))
        ]
        plan = policy.plan(
            staged["file_entries"].read(spark), staged["libraries"].read(spark)
        )
        if any("file_links" in catalog for catalog in (combined, *sources.values())):
            staged["file_links"] = combined.stage(
                "file_links", _union_links(sources, library_ids)
            )
            plan = protect_keeper_links(
                materialize(plan), staged["file_links"].read(spark)
            )
        commit_new_plan(
            combined,
            policy,
            *staged.values(),
            Replace("origins", reduce(DataFrame.union, origins)),
            Replace("delete_plan", plan),
            last_ids=last_ids,
        )
    return combined


def with_source_ids(df: DataFrame, combined: Catalog) -> DataFrame:
    """Map ``entry_id`` and ``library_id`` back to their source ids, and add the source ``catalog`` column."""
    for id_col, table in (("entry_id", "file_entries"), ("library_id", "libraries")):
        origins = (
            combined.read("origins")
            .filter(F.col("table_name") == table)
            .select(F.col("id").alias(id_col), *_SOURCE_KEYS)
        )
        df = (
            lookup_join(df.drop("catalog"), origins, [id_col])
            .withColumn(id_col, F.col("source_id"))
            .drop("source_id")
        )
    return df


def _get_referenced_library_ids(catalog: Catalog) -> DataFrame:
    referenced_ids = (
        df.select("library_id") for df in (catalog.entries, catalog.members)
    )
    return reduce(
        DataFrame.union, referenced_ids, catalog.libraries.select("id")
    ).distinct()


def _union_links(sources: Mapping[str, Catalog], library_ids: DataFrame) -> DataFrame:
    links = [
        source.links.withColumn("catalog", F.lit(name))
        for name, source in sources.items()
    ]
    return _remap_ids(
        reduce(DataFrame.unionByName, links), "library_id", library_ids
    ).drop("catalog")


def _remap_ids(df: DataFrame, id_col: str, id_mapping: DataFrame) -> DataFrame:
    """Replace the source ids in ``id_col`` with the new ids from ``id_mapping``."""
    new_ids = id_mapping.select(*_SOURCE_KEYS, "id").toDF("catalog", id_col, "new_id")
    return (
        lookup_join(df, new_ids, ["catalog", id_col], "left")
        .withColumn(id_col, F.col("new_id"))
        .drop("new_id")
    )


def plan_consolidation(
    catalog: Catalog, target_root: str, policy: CleanupPolicy = CleanupPolicy()
) -> DataFrame:
    """Build a plan to copy all content missing from the library at ``target_root``. No files are modified.

    Writes the plan to ``consolidation_plan``, one CSV per source library to ``copy_lists``, and per-library totals to
    ``consolidation_summary``.
    """
    with scratch_scope(catalog.spark):
        plan = build_consolidation_plan(
            catalog.entries,
            catalog.libraries,
            target_root,
            policy.preferences,
            policy.sep,
        )
        staged = catalog.stage("consolidation_plan", plan)
    plan = staged.read(catalog.spark)
    copy_lists = plan.select(
        "entry_id", "full_path", "target_path", "size_bytes", "library_id"
    )
    catalog.commit(
        staged,
        Export(
            "copy_lists", copy_lists.hint("rebalance", "library_id"), ["library_id"]
        ),
        Replace("consolidation_summary", consolidation_summary(plan, catalog.entries)),
    )
    return catalog.read("consolidation_plan")
