"""Command-line interface. Run ``python -m cratewise <command>``, or pass the same arguments to ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.operators.approvals import ApprovalRule
from cratewise.operators.duplicates import (
    compute_duplicate_savings,
    get_top_duplicate_groups,
)
from cratewise.operators.hard_links import deduplicate_hard_links
from cratewise.operators.integrity import CatalogError, build_catalog_overview
from cratewise.operators.linking import DEFAULT_MAX_LINKS
from cratewise.operators.planning import approved_totals
from cratewise.operators.preferences import Preference
from cratewise.plans import (
    cleanup,
    combining,
    flows,
    hashing,
    loading,
    maintenance,
    portions,
    refreshing,
    restoring,
    scanning,
    unpacking,
    updating,
)
from cratewise.plans.cleanup import CleanupPolicy
from cratewise.plans.scanning import ScanOptions
from cratewise.schemas import (
    DELETION_LOG,
    REVIEW_ACTIONS,
    SCAN_SIGHTINGS,
    conform_to_schema,
)
from cratewise.session import get_session
from cratewise.sources.catalog import Catalog, create_catalog
from cratewise.sources.chunks import ChunkRule
from cratewise.sources.content_index import build_content_index
from cratewise.sources.csv_files import read_index_csv, write_index_csv
from cratewise.sources.hadoop import escape_glob_path
from cratewise.sources.store import MissingTableError, Store, compact_table
from cratewise.sources.tree import scan_tree

Arguments = argparse.Namespace

log = logging.getLogger("cratewise")


def read_policy(path: str) -> CleanupPolicy:
    """Load a ``CleanupPolicy`` from a JSON file whose keys match its field names."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    settings["preferences"] = [
        Preference(**rule) for rule in settings.get("preferences", [])
    ]
    settings["approval_rules"] = [
        ApprovalRule(**rule) for rule in settings.get("approval_rules", [])
    ]
    return CleanupPolicy(**settings)


def _scan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Scan folders into a file index and an archive member index."""
    return scanning.scan_index(
        spark, args.roots, args.output, _scan_options(args)
    ).read("scan_summary")


def _flat_index(spark: SparkSession, args: Arguments) -> DataFrame:
    """Scan folders into a single-file flat index."""
    options = _scan_options(args)
    index = scanning.scan_flat_index(
        spark, args.roots, args.output, options, args.include_files, args.file_exts
    )
    return index.read("scan_summary")


def _resume(spark: SparkSession, args: Arguments) -> DataFrame:
    """Resume an interrupted flat index scan of archives."""
    index = scanning.resume_flat_index(
        spark, args.roots, args.earlier, args.output, _scan_options(args)
    )
    return index.read("scan_summary")


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the end-to-end pipeline, from folder scan to approved plan."""
    return approved_totals(
        flows.scan_and_plan(
            spark, args.roots, args.output, args.policy, _scan_options(args)
        ).plan
    )


def _hash(spark: SparkSession, args: Arguments) -> DataFrame:
    """Hash all files in checkpointed batches. Rerun the command to resume an interrupted run."""
    batch_args = args.portion_bytes, args.mount, args.max_portions
    store = portions.hash_in_batches(
        spark, args.roots, args.output, args.hash, *batch_args
    )
    return _summarize_files(store.read("file_hashes"), "status", "run_no")


def _hash_members(spark: SparkSession, args: Arguments) -> DataFrame:
    """Hash all archive members in checkpointed batches. Rerun the command to resume an interrupted run."""
    batch_args = args.portion_bytes, args.mount, args.max_portions
    store = unpacking.hash_members_in_batches(
        spark, args.roots, args.output, args.hash, *batch_args
    )
    return _summarize_files(store.read("listed_archives"), "is_sound")


def _link_plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """List duplicates that can be replaced with hard links to free space while preserving every path."""
    store = Store(spark, args.output)
    files = scan_tree(spark, args.roots, args.mount)
    scanning.plan_links(store, files, args.hash, args.max_links, args.min_size)
    return store.read("link_savings")


def _shared_bytes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find files of any type that share a large fraction of their bytes with another file."""
    store = Store(spark, args.output)
    files = scan_tree(spark, args.roots, args.mount)
    scanning.find_shared_bytes(
        store, files, args.min_share, ChunkRule(args.divisor, args.max_chunk_bytes)
    )
    return store.read("byte_matches")


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load one scan's CSV files as a new library."""
    catalog = create_catalog(spark, args.catalog)
    index_paths = args.entries, args.members
    loading.ingest_library(
        catalog, args.name, args.root, *index_paths, args.note, time_zone=args.time_zone
    )
    return _overview(spark, args)


def _load_inbox(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load all pending imports from an inbox folder."""
    catalog = create_catalog(spark, args.catalog)
    loading.load_imports(catalog, loading.read_inbox(spark, args.inbox), args.time_zone)
    return catalog.read("imports").groupBy("status").count()


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally refresh libraries from their folders, reading only new and changed files."""
    catalog = Catalog(spark, args.catalog)
    args.hash = args.hash or refreshing.get_most_common_hash_algo(
        catalog, args.library_ids
    )
    refreshing.refresh_libraries(
        catalog, args.library_ids, _scan_options(args), args.allow_emptying
    )
    detached = catalog.read("detached_libraries").select(
        "library_id", F.lit("detached"), F.lit(None)
    )
    return (
        catalog.read("entry_changes")
        .groupBy("library_id", "merge_action")
        .count()
        .union(detached)
    )


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill hashes for duplicate candidates with a common algorithm, reading only files missing that hash."""
    catalog = Catalog(spark, args.catalog)
    backfill_args = args.library_ids, args.hash, args.all_files
    return (
        hashing.backfill_hashes(catalog, *backfill_args, args.mount, args.portion_bytes)
        .groupBy("outcome")
        .count()
    )


def _combine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge catalogs from multiple machines and build a cleanup plan for the result."""
    sources = {path: Catalog(spark, path) for path in args.sources}
    return _plan_summary(
        combining.combine_catalogs(spark, sources, args.catalog, args.policy).plan
    )


def _consolidate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the copy lists needed to consolidate all content into one library."""
    catalog = Catalog(spark, args.catalog)
    combining.plan_consolidation(catalog, args.target, args.policy)
    return catalog.read("consolidation_summary").orderBy("library_id")


def _overview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarize the files and archive members in each library."""
    catalog = Catalog(spark, args.catalog)
    return build_catalog_overview(
        catalog.libraries, catalog.entries, catalog.members
    ).orderBy("library_id")


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the catalog for broken references and duplicate paths."""
    return (
        maintenance.audit_catalog(Catalog(spark, args.catalog))
        .groupBy("table_name", "violation")
        .count()
    )


def _reset(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clear the catalog, or remove selected libraries from it."""
    maintenance.reset_catalog(Catalog(spark, args.catalog), args.library_ids)
    return _overview(spark, args)


def _duplicates(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild and export the duplicate list, and show its largest groups."""
    catalog = Catalog(spark, args.catalog)
    duplicates = cleanup.rebuild_duplicates(catalog, args.policy)
    cleanup.export_duplicate_report(catalog)
    return get_top_duplicate_groups(duplicates)


def _plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a new cleanup plan."""
    return _plan_summary(
        cleanup.rebuild_plan(Catalog(spark, args.catalog), args.policy)
    )


def _plan_summary(plan: DataFrame) -> DataFrame:
    return _summarize_files(plan, "safety_status", "delete_flag", "verify_flag")


def _summarize_files(files: DataFrame, *keys: str) -> DataFrame:
    return (
        files.groupBy(*keys)
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
        .orderBy(*keys)
    )


def _update_plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replan only the changed groups, preserving approvals for the rest."""
    catalog = Catalog(spark, args.catalog)
    plan = updating.with_group_states(
        updating.update_plan(catalog, args.policy), catalog
    )
    return _summarize_files(plan, "group_state", "delete_flag", "verify_flag")


def _index(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bucket file records by hash so that later plans avoid shuffling them."""
    index = build_content_index(Catalog(spark, args.catalog), args.buckets)
    return index.duplicate_keys().agg(
        F.count("*").alias("duplicated_contents"), F.sum("copies").alias("files")
    )


def _savings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the space that full deduplication would save, counting hard-linked files once."""
    catalog = Catalog(spark, args.catalog)
    return compute_duplicate_savings(
        deduplicate_hard_links(catalog.entries, catalog.links)
    )


def _hard_links(spark: SparkSession, args: Arguments) -> DataFrame:
    """Distinguish hard links from physical copies in the stored plan, and show apparent and physical savings."""
    catalog = Catalog(spark, args.catalog)
    cleanup.report_physical_files(catalog)
    return catalog.read("physical_savings")


def _recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write restore lists for wrongly deleted and silently corrupted files."""
    logs = _read_log(spark, args.log, DELETION_LOG), _read_log(
        spark, args.sightings, SCAN_SIGHTINGS
    )
    return _summarize_files(
        restoring.plan_recovery(Catalog(spark, args.catalog), *logs), "cause", "remedy"
    )


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact a table fragmented by many small commits."""
    return compact_table(Store(spark, args.catalog), args.table).agg(
        F.count("*").alias("rows")
    )


def _approve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply the policy's approval rules to the stored plan."""
    return approved_totals(
        cleanup.approve_plan(
            Catalog(spark, args.catalog), args.policy.approval_rules, args.policy.sep
        )
    )


def _review(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the stored plan's proposed deletions for review."""
    catalog = Catalog(spark, args.catalog)
    cleanup.export_review_report(catalog)
    return catalog.read("approved_totals")


def _decide(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge reviewer approvals and rejections into the stored plan."""
    actions = _read_log(spark, args.actions, REVIEW_ACTIONS)
    return approved_totals(
        cleanup.merge_decisions(Catalog(spark, args.catalog), actions)
    )


def _check_plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find stale plan rows whose entry or retained copy was removed or changed since planning."""
    return cleanup.audit_plan(Catalog(spark, args.catalog)).groupBy("violation").count()


def _verify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare each file planned for deletion with its retained copy, byte for byte."""
    return (
        hashing.verify_copies(Catalog(spark, args.catalog), args.mount)
        .groupBy("verdict")
        .count()
    )


def _deletion_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the latest rescans into the catalog and write lists of files that are safe to delete."""
    sightings = _read_log(spark, args.sightings, SCAN_SIGHTINGS)
    states = cleanup.release_deletions(Catalog(spark, args.catalog), sightings)
    return states.groupBy("state").agg(
        F.count("*").alias("files"), F.sum("bytes_to_free").alias("bytes")
    )


def _outcomes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the deletion tool's log into the stored plan."""
    plan = cleanup.merge_outcomes(
        Catalog(spark, args.catalog), _read_log(spark, args.log, DELETION_LOG)
    )
    return (
        plan.filter("attempts > 0")
        .groupBy(F.isnotnull("deleted_at").alias("deleted"))
        .count()
    )


def _read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if path.rstrip("/").endswith(".csv"):
        return read_index_csv(spark, path, schema)
    return conform_to_schema(
        spark.read.parquet(escape_glob_path(path)).select(*schema.names), schema
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query on the catalog's tables."""
    Catalog(spark, args.catalog).register_views()
    return spark.sql(args.query)


def _scan_options(args: Arguments) -> ScanOptions:
    optional_args = {
        name: vars(args).get(name)
        for name in ("hash_members", "lister", "portion_bytes")
    }
    return ScanOptions(args.hash, args.mount, **optional_args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cratewise", description="Storage inventory and deduplication on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--save",
            help="new folder for the whole result: CSV if it ends in .csv, else Parquet",
        )
        command.add_argument(
            "--show",
            type=int,
            default=100,
            help="rows of the result to print without --save",
        )
        return command

    def add_scan_options(
        command: argparse.ArgumentParser, default_hash: str | None
    ) -> argparse.ArgumentParser:
        command.add_argument(
            "--hash",
            default=default_hash,
            help="md5, sha1, sha256 or another hashlib algorithm",
        )
        command.add_argument(
            "--hash-members",
            action="store_true",
            help="also hash the files inside archives",
        )
        command.add_argument(
            "--lister", help="7-Zip compatible program for RAR and 7z archives"
        )
        command.add_argument(
            "--mount", default="", help="folder below which the executors see the roots"
        )
        return command

    def add_walk_command(name: str, job: Callable) -> argparse.ArgumentParser:
        command = add_command(name, job)
        command.add_argument(
            "roots", nargs="+", help="folders that every executor can see, or URIs"
        )
        command.add_argument("--output", required=True, help="folder for the results")
        return command

    def add_scan_command(
        name: str, job: Callable, default_hash: str | None = None
    ) -> argparse.ArgumentParser:
        command = add_scan_options(add_walk_command(name, job), default_hash)
        command.add_argument(
            "--portion-bytes",
            type=int,
            help="store what was read after this many bytes, to resume",
        )
        return command

    def add_catalog_command(name: str, job: Callable) -> argparse.ArgumentParser:
        command = add_command(name, job)
        command.add_argument("catalog", help="folder of the catalog")
        return command

    add_scan_command("scan", _scan)
    flat_index = add_scan_command("flat-index", _flat_index)
    flat_index.add_argument(
        "--include-files",
        action="store_true",
        help="index plain files as well as archives",
    )
    flat_index.add_argument(
        "--file-exts", help="only these plain files, as in .mp3,.wav"
    )
    add_scan_command("resume", _resume).add_argument(
        "--earlier", required=True, help="the earlier flat index"
    )

    hash_files = add_walk_command("hash", _hash)
    shared_bytes = add_walk_command("shared-bytes", _shared_bytes)
    hash_members = add_walk_command("hash-members", _hash_members)
    link_plan = add_walk_command("link-plan", _link_plan)
    for command in (hash_files, hash_members, link_plan):
        command.add_argument(
            "--hash",
            default="sha256",
            help="md5, sha1, sha256 or another hashlib algorithm",
        )
    for command in (hash_files, hash_members):
        command.add_argument(
            "--max-portions", type=int, help="end this run after so many portions"
        )
    link_plan.add_argument(
        "--max-links",
        type=int,
        default=DEFAULT_MAX_LINKS,
        help="the most names that a file may have",
    )
    link_plan.add_argument(
        "--min-size", type=int, default=1, help="leave smaller files alone"
    )
    shared_bytes.add_argument(
        "--min-share",
        type=float,
        default=0.5,
        help="how much of a file its match must hold",
    )
    shared_bytes.add_argument(
        "--divisor",
        type=int,
        default=ChunkRule.divisor,
        help="a prime near the wanted chunk size",
    )
    shared_bytes.add_argument(
        "--max-chunk-bytes", type=int, default=ChunkRule.max_bytes
    )

    load = add_catalog_command("load", _load)
    load.add_argument("--name", required=True, help="name of the new library")
    load.add_argument("--root", required=True, help="the folder that was scanned")
    load.add_argument(
        "--entries", required=True, help="file index: a CSV file or a folder of them"
    )
    load.add_argument("--members", help="member index")
    load.add_argument("--note")
    load_inbox = add_catalog_command("load-inbox", _load_inbox)
    load_inbox.add_argument(
        "inbox", help="folder with requests.csv and the files that it names"
    )
    for command in (load, load_inbox):
        command.add_argument(
            "--time-zone", default="UTC", help="zone of the times in mtime_iso"
        )

    refresh = add_scan_options(
        add_catalog_command("refresh", _refresh), default_hash=None
    )
    refresh.add_argument(
        "--allow-emptying",
        action="store_true",
        help="take a root without files to be really empty",
    )
    backfill = add_catalog_command("backfill", _backfill)
    verify = add_catalog_command("verify", _verify)
    backfill.add_argument("--hash", default="md5", help="the common algorithm")
    backfill.add_argument(
        "--all-files",
        action="store_true",
        help="also hash files that can't have a copy",
    )
    for command in (hash_files, hash_members, backfill):
        command.add_argument(
            "--portion-bytes",
            type=int,
            default=portions.DEFAULT_BATCH_BYTES,
            help="default: 1 TiB",
        )
    for command in (refresh, backfill):
        command.add_argument("--library-ids", nargs="+", type=int, help="default: all")
    for command in (
        backfill,
        verify,
        hash_files,
        hash_members,
        link_plan,
        shared_bytes,
    ):
        command.add_argument(
            "--mount",
            default="",
            help="folder or URI below which the executors see the paths",
        )

    add_catalog_command("overview", _overview)
    add_catalog_command("audit", _audit)
    add_catalog_command("savings", _savings)
    add_catalog_command("index", _index).add_argument(
        "--buckets", type=int, help="default: one per million files"
    )
    add_catalog_command("compact", _compact).add_argument("table")
    add_catalog_command("sql", _sql).add_argument("query")
    add_catalog_command("reset", _reset).add_argument(
        "--library-ids", nargs="+", type=int, help="default: all"
    )

    plan_commands = [
        add_catalog_command("duplicates", _duplicates),
        add_catalog_command("plan", _plan),
        add_catalog_command("approve", _approve),
    ]
    plan_commands.append(add_catalog_command("update-plan", _update_plan))
    add_catalog_command("review", _review)
    add_catalog_command("hard-links", _hard_links)
    add_catalog_command("check-plan", _check_plan)
    add_catalog_command("decide", _decide).add_argument(
        "actions", help="review actions, as Parquet or .csv"
    )
    add_catalog_command("deletion-lists", _deletion_lists).add_argument(
        "sightings", help="scan sightings, as Parquet or .csv"
    )
    add_catalog_command("outcomes", _outcomes).add_argument(
        "log", help="deletion log, as Parquet or .csv"
    )
    recover = add_catalog_command("recover", _recover)
    recover.add_argument("log", help="deletion log, as Parquet or .csv")
    recover.add_argument("sightings", help="scan sightings, as Parquet or .csv")
    combine = add_catalog_command("combine", _combine)
    consolidate = add_catalog_command("consolidate", _consolidate)
    combine.add_argument(
        "sources", nargs="+", help="folders of the catalogs to combine"
    )
    consolidate.add_argument(
        "--target",
        required=True,
        help="root of the library that should hold everything",
    )
    for command in (
        *plan_commands,
        combine,
        consolidate,
        add_scan_command("run", _run, default_hash="sha256"),
    ):
        command.add_argument(
            "--policy",
            type=read_policy,
            default=CleanupPolicy(),
            help="JSON file of cleanup rules",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.job(get_session(), args)
    except (
        loading.ImportFailedError,
        updating.PolicyChangedError,
        CatalogError,
        MissingTableError,
    ) as error:
        log.error("%s", error)
        return 1
    if not args.save:
        result.show(args.show, truncate=False)
    elif args.save.rstrip("/").endswith(".csv"):
        write_index_csv(result, args.save)
    else:
        result.write.parquet(args.save)
    return 0
