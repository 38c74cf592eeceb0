"""Table readers, catalog helpers and approval rules shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cratewise.operators.approvals import ApprovalRule
from cratewise.plans.cleanup import CleanupPolicy, rebuild_plan
from cratewise.schemas import CATALOG_TABLES, TABLES, TREE_CATALOG
from cratewise.sources.catalog import Catalog, create_catalog
from cratewise.sources.hadoop import escape_glob_path
from cratewise.sources.store import Store
from cratewise.workspace import new_scratch_path

# The catalog was scanned on Windows machines.
SEP = "\\"

# The library being cleaned up, its scratch folder, and the library whose copies are trusted.
CLEANUP_ROOT = r"D:\AA"
SCRATCH_FOLDER = r"D:\AA\temp"
TRUSTED_ROOT = r"D:\cleaned"

PAIR_RULE = ApprovalRule("group_size=2, AA library", root=CLEANUP_ROOT, group_size=2)
SCRATCH_RULE = ApprovalRule(r"AA\temp", root=CLEANUP_ROOT, folder=SCRATCH_FOLDER)
TRUSTED_KEEPER_RULE = ApprovalRule("duplicate of cleaned", keeper_root=TRUSTED_ROOT)
APPROVAL_RULES = (PAIR_RULE, SCRATCH_RULE, TRUSTED_KEEPER_RULE)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(
        escape_glob_path(table_path(data_dir, table))
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def load_cleanup_policy(
    spark: SparkSession, data_dir: str, rules: Sequence[ApprovalRule] = ()
) -> CleanupPolicy:
    """Load a cleanup policy from the collection's folder preferences and the given approval rules."""
    return CleanupPolicy(read_table(spark, data_dir, "folder_preferences"), rules, SEP)


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_working_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Create a scratch catalog from the collection's tables without modifying the source data."""
    table_paths = {table: table_path(data_dir, table) for table in CATALOG_TABLES}
    return create_catalog(
        spark, new_scratch_path(spark, "catalog"), start_from=table_paths
    )


def create_tree_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Create a scratch catalog for the attached directory tree, which was scanned on a POSIX machine."""
    table_paths = {
        table: table_path(data_dir, source_table)
        for table, source_table in TREE_CATALOG.items()
    }
    return create_catalog(
        spark, new_scratch_path(spark, "catalog"), start_from=table_paths
    )


def load_portable_policy(spark: SparkSession, data_dir: str) -> CleanupPolicy:
    """Load a cleanup policy that uses the collection's folder preferences and each library's own path separator."""
    return CleanupPolicy(read_table(spark, data_dir, "folder_preferences"))


def create_planned_catalog(
    spark: SparkSession, data_dir: str, rules: Sequence[ApprovalRule] = ()
) -> Catalog:
    """Create a working catalog with a stored delete plan, approved according to ``rules``."""
    catalog = create_working_catalog(spark, data_dir)
    rebuild_plan(catalog, load_cleanup_policy(spark, data_dir, rules))
    return catalog


def build_approved_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full delete plan and apply the approval rules without storing the result."""
    policy = load_cleanup_policy(spark, data_dir, APPROVAL_RULES)
    return policy.plan(*read_tables(spark, data_dir, "file_entries", "libraries"))
