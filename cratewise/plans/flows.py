"""End-to-end flows that build a plan from folders or CSV files.

Each flow checkpoints its progress in its own ``folder``. Every stage commits there and is skipped if its inputs and
settings are unchanged, so rerunning an interrupted flow resumes after the last completed stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.plans.cleanup import CleanupPolicy, ensure_plan, export_review_report
from cratewise.plans.loading import load_imports, load_index, read_inbox
from cratewise.plans.maintenance import reset_catalog
from cratewise.plans.scanning import ScanOptions, scan_digest, scan_index
from cratewise.sources.catalog import Catalog, create_catalog
from cratewise.sources.store import Store
from cratewise.sources.tree import Roots
from cratewise.workspace import materialize, scratch_scope

_HASHED_SCAN_OPTIONS = ScanOptions(hash_algo="sha256")


def scan_and_plan(
    spark: SparkSession,
    roots: Roots,
    folder: str,
    policy: CleanupPolicy = CleanupPolicy(),
    options: ScanOptions = _HASHED_SCAN_OPTIONS,
) -> Catalog:
    """Scan the roots into ``<folder>/index``, load it into ``<folder>/catalog``, then build, approve and export a plan.

    Changing the roots or options triggers a rescan, and changing the policy rebuilds the plan. To pick up changed
    files, refresh the catalog.
    """
    if not options.hash_algo:
        raise ValueError("Duplicates can only be found by a scan that hashes.")
    index = Store(spark, f"{folder}/index")
    with scratch_scope(spark):
        if isinstance(roots, DataFrame):
            roots = materialize(roots.select("root_path").distinct())
        digest = scan_digest(spark, roots, options)
        if index.marks.get("scan") != digest:
            index = scan_index(spark, roots, index.path, options, digest)
    catalog = create_catalog(spark, f"{folder}/catalog")
    if catalog.marks.get("loaded_index") not in (None, index.location("entries")):
        reset_catalog(catalog)
    load_index(catalog, index)
    ensure_plan(catalog, policy)
    if not catalog.is_current("review_list", "delete_plan"):
        export_review_report(catalog)
    return catalog


def import_and_plan(
    spark: SparkSession,
    inbox: str,
    folder: str,
    policy: CleanupPolicy = CleanupPolicy(),
) -> Catalog:
    """Load the pending scanner files from ``inbox`` into the catalog at ``folder``, and build a plan across all of them."""
    catalog = create_catalog(spark, folder)
    load_imports(catalog, read_inbox(spark, inbox))
    ensure_plan(catalog, policy)
    return catalog


def reindex(
    catalog: Catalog, roots: Roots, options: ScanOptions = _HASHED_SCAN_OPTIONS
) -> None:
    """Reset the catalog and reload it from a fresh scan. Existing rows are retained until the scan succeeds."""
    index = scan_index(catalog.spark, roots, f"{catalog.path}/_index", options)
    reset_catalog(catalog)
    load_index(catalog, index)
