"""Load scanner output into a catalog. Each load is a single commit, so libraries are added atomically."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.algorithms.sequences import assign_ids
from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import total
from cratewise.operators import imports, indexes
from cratewise.operators.integrity import compute_library_totals
from cratewise.schemas import (
    CATALOG_TABLES,
    FILE_LINKS,
    FLAT_INDEX_CSV,
    FLAT_INDEX_ROWS,
    IMPORT_REQUESTS_CSV,
    conform_to_schema,
)
from cratewise.sources.catalog import Catalog
from cratewise.sources.csv_files import read_index_csv
from cratewise.sources.csv_records import read_typed_csv
from cratewise.sources.hadoop import HadoopPath
from cratewise.sources.store import Export, Merge, Replace, Store, build_upsert
from cratewise.workspace import (
    run_concurrently,
    materialize,
    scratch_scope,
    create_small_df,
)

log = logging.getLogger(__name__)


class ImportFailedError(ValueError):
    """Raised when an import is rejected. No library from it is added to the catalog."""


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """The import requests listed in ``<inbox>/requests.csv``. Relative file names are taken from the inbox."""
    inbox_dir = HadoopPath(spark, str(inbox)).qualified()

    def resolve_path(path: Column) -> Column:
        return F.when(path.rlike(r"\A(/|\w+:/)"), path).otherwise(
            F.concat(F.lit(f"{inbox_dir}/"), path)
        )

    # A request without an entries file must fail, not load as an empty library.
    defaults = {"library_name": "", "root_path": "", "entries_file": "(no file named)"}
    requests = read_index_csv(
        spark, f"{inbox_dir}/requests.csv", IMPORT_REQUESTS_CSV
    ).fillna(defaults)
    return requests.withColumns(
        {name: resolve_path(F.col(name)) for name in ("entries_file", "members_file")}
    )


def check_imports(store: Store, requests: DataFrame) -> DataFrame:
    """Validate the requested files without loading them, and write all validation errors to ``import_faults``."""
    with scratch_scope(store.spark):
        store.commit(
            Replace(
                "import_faults",
                imports.find_invalid_fields(imports.read_import_records(requests)),
            )
        )
    return store.read("import_faults")


def stage_imports(store: Store, requests: DataFrame, time_zone: str = "UTC") -> None:
    """Write the parsed rows of valid imports to ``staged_entries`` and ``staged_members`` for review before loading."""
    with scratch_scope(store.spark):
        records = imports.read_import_records(requests)
        errors = materialize(imports.find_invalid_fields(records))
        valid_records = imports.filter_valid_imports(records, errors)
        store.commit(
            Replace(
                "staged_entries", imports.parse_import_entries(valid_records, time_zone)
            ),
            Replace("staged_members", imports.parse_import_members(valid_records)),
            Replace("import_faults", errors),
        )


def load_imports(catalog: Catalog, requests: DataFrame, time_zone: str = "UTC") -> None:
    """Atomically load each request as a new library, continuing the existing id sequences.

    The ``imports`` table records each request's outcome, and ``import_faults`` quarantines the validation errors.
    Loaded requests are skipped and failed ones are retried, so the job is safe to rerun.
    """
    with scratch_scope(catalog.spark):
        if "imports" in catalog:
            requests = requests.join(
                catalog.read("imports").filter(_is_loaded()), "import_id", "left_anti"
            )
        request_counts = requests.agg(F.count("*"), F.count_distinct("import_id"))
        setup_tasks = [
            partial(imports.read_import_records, requests),
            catalog.last_ids,
            request_counts.first,
        ]
        records, last_ids, (pending_count, distinct_id_count) = run_concurrently(
            catalog.spark, setup_tasks
        )
        if distinct_id_count < pending_count:
            raise ImportFailedError(
                "Every request needs an import_id of its own; nothing was loaded."
            )
        if not pending_count and "imports" in catalog:
            return
        resolved = imports.resolve_import_outcomes(
            requests, records, imports.find_invalid_fields(records), last_ids
        )
        totals = resolved.agg(
            F.count_if(_is_loaded()), total("entry_count"), total("member_count")
        ).toDF(*CATALOG_TABLES)
        outcomes, added_counts = run_concurrently(
            catalog.spark, [partial(materialize, resolved), totals.first]
        )
        libraries = outcomes.filter(_is_loaded()).withColumnsRenamed(
            {"library_id": "id", "library_name": "name"}
        )
        entries = imports.parse_import_entries(records, time_zone)
        members = imports.parse_import_members(records)
        new_rows = {
            "libraries": libraries.withColumn("created_at", F.current_timestamp()),
            "file_entries": _partition_by_library(
                imports.with_catalog_ids(entries, outcomes, "first_entry_id")
            ),
            "archive_members": _partition_by_library(
                imports.with_catalog_ids(members, outcomes, "first_member_id")
            ),
        }
        errors = imports.find_invalid_fields(
            records if added_counts.libraries < pending_count else records.limit(0)
        )
        catalog.commit(
            *(
                Merge(table, add=df)
                for table, df in new_rows.items()
                if added_counts[table]
            ),
            build_upsert("imports", outcomes, ["import_id"]),
            Merge("import_faults", add=errors, drop=outcomes.select("import_id")),
            marks={
                "last_ids": {
                    table: last_ids[table] + added_counts[table]
                    for table in CATALOG_TABLES
                }
            },
        )
    log.info(
        "Loaded %d of %d imports with %d files",
        added_counts.libraries,
        pending_count,
        added_counts.file_entries,
    )


def build_import_report(catalog: Catalog) -> DataFrame:
    """Return each import's status with its current row counts and total bytes in the catalog."""
    outcome_cols = ["import_id", "status", "library_id", "library_name", "root_path"]
    metric_cols = ["entry_count", "member_count", "total_bytes"]
    # Exclude rows that predate the first import, including orphans whose library id matches a new library.
    min_entry_id, min_member_id = (
        catalog.read("imports")
        .agg(F.min("first_entry_id"), F.min("first_member_id"))
        .first()
    )
    entries = catalog.entries.filter(F.col("id") >= F.lit(min_entry_id))
    members = catalog.members.filter(F.col("id") >= F.lit(min_member_id))
    library_totals = compute_library_totals(catalog.libraries, entries, members)
    report = lookup_join(
        catalog.read("imports").select(*outcome_cols),
        library_totals,
        ["library_id"],
        "left",
    )
    return report.fillna(0, metric_cols).select(*outcome_cols, *metric_cols)


def ingest_library(
    catalog: Catalog,
    name: str,
    root: str,
    entries_file: str,
    members_file: str | None = None,
    note: str | None = None,
    *,
    import_id: int | None = None,
    time_zone: str = "UTC",
    reject_known_root: bool = False,
) -> int:
    """Load one scan's CSV files as a new library and return its id, or raise ``ImportFailedError``.

    Each call creates a new import unless it reuses an ``import_id``, so schedulers should pass one for idempotent retries.
    Generated ids count down from -1 to avoid colliding with inbox ids. ``reject_known_root`` prevents
    a stale duplicate library for the same root.
    """
    spark = catalog.spark
    if (
        reject_known_root
        and not catalog.libraries.filter(F.col("root_path") == root).isEmpty()
    ):
        raise ImportFailedError(f"The root {root!r} is already in the catalog.")
    if import_id is None:
        min_import_id = (
            catalog.read("imports").agg(F.min("import_id")).first()[0]
            if "imports" in catalog
            else 0
        )
        import_id = min(min_import_id or 0, 0) - 1
    files = [
        path and HadoopPath(spark, str(path)).qualified()
        for path in (entries_file, members_file)
    ]
    load_imports(
        catalog,
        create_small_df(
            spark, [(import_id, name, root, note, *files)], IMPORT_REQUESTS_CSV
        ),
        time_zone,
    )
    is_current_import = F.col("import_id") == import_id
    outcome = catalog.read("imports").filter(is_current_import).first()
    if outcome.status != "loaded":
        errors = catalog.read("import_faults").filter(is_current_import)
        error = errors.orderBy("file_kind", "record_no", "column_name").first()
        raise ImportFailedError(
            f"{name!r} has {outcome.fault_count} faults, which import_faults lists. The first is in {error.file_kind} "
            f"record {error.record_no}: {error.column_name or 'the file'} is {error.problem} ({error.raw_value!r})."
        )
    return outcome.library_id


def load_index(catalog: Catalog, index: Store) -> None:
    """Load the CSV output of ``scan_index``, creating one library per scanned root, including empty roots.

    Reloading the most recently loaded index is a no-op.
    """
    source_path = index.location("entries")
    if catalog.marks.get("loaded_index") == source_path:
        return
    with scratch_scope(catalog.spark):
        last_ids = catalog.last_ids()
        roots = assign_ids(
            index.read("scan_summary").select("root_path"),
            ["root_path"],
            last_ids["libraries"] + 1,
        )

        def with_library_id(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, roots.withColumnRenamed("id", "library_id"), ["root_path"]
            )

        def assign_table_ids(table: str, df: DataFrame) -> DataFrame:
            return assign_ids(with_library_id(df), ["library_id"], last_ids[table] + 1)

        entries, members = run_concurrently(
            catalog.spark,
            [
                lambda: assign_table_ids(
                    "file_entries", imports.with_epoch_mtime(index.read("entries"))
                ),
                lambda: assign_table_ids("archive_members", index.read("members")),
            ],
        )
        libraries = roots.withColumns(
            {"name": F.col("root_path"), "created_at": F.current_timestamp()}
        )
        new_rows = {
            "libraries": libraries,
            "file_entries": entries,
            "archive_members": members,
        }
        counts = run_concurrently(catalog.spark, [df.count for df in new_rows.values()])
        if "file_links" in index and not index.read("file_links").isEmpty():
            new_rows["file_links"] = conform_to_schema(
                with_library_id(index.read("file_links")), FILE_LINKS
            )
        catalog.commit(
            *(Merge(table, add=df) for table, df in new_rows.items()),
            marks={
                "last_ids": {
                    table: last_ids[table] + count
                    for table, count in zip(new_rows, counts)
                },
                "loaded_index": source_path,
            },
        )
    log.info("Loaded %d libraries with %d files and %d members", *counts)


def migrate_flat_index(
    spark: SparkSession, flat_csv: str, output: str, root: str | None = None
) -> Store:
    """Convert a flat index to the normalized layout, with an ``entries`` and a ``members`` partition per root.

    The flat layout doesn't record the scanned root, so either pass ``root`` or provide a CSV whose first column
    is ``root_path``. The ``requests`` table lists the partition paths for ``load_imports``, and ``migrated_files``
    lists every file with its member count.
    """
    store = Store(spark, output)
    with scratch_scope(spark):
        flat_index = read_typed_csv(
            spark, flat_csv, FLAT_INDEX_ROWS if root is None else FLAT_INDEX_CSV
        )
        if (
            invalid_record_no := flat_index.filter(~F.col("is_sound"))
            .agg(F.min("record_no"))
            .first()[0]
        ):
            raise ImportFailedError(
                f"Record {invalid_record_no} of {flat_csv} can't be read in the flat layout."
            )
        if root is not None:
            flat_index = flat_index.withColumn("root_path", F.lit(root))
        entries = materialize(indexes.entries_from_flat_index(flat_index))
        roots = materialize(
            entries.groupBy("root_path").agg(F.sum("member_count").alias("members"))
        )
        empty_member_partitions = roots.filter("members = 0").select(
            F.concat(F.lit("root_key="), F.md5("root_path"))
        )

        def build_partitioned_export(
            table: str, df: DataFrame, empty_partitions: Iterable[str] = ()
        ) -> Export:
            keyed_df = df.withColumn("root_key", F.md5("root_path"))
            return Export(
                table,
                keyed_df.hint("rebalance", "root_key"),
                ["root_key"],
                empty_partitions,
            )

        def build_partition_path(table: str) -> Column:
            return F.concat(
                F.lit(f"{store.location(table)}/root_key="), F.md5("root_path")
            )

        members = indexes.members_from_flat_index(flat_index, entries)
        store.commit(
            build_partitioned_export("entries", entries.drop("member_count")),
            build_partitioned_export(
                "members",
                members,
                (name for (name,) in empty_member_partitions.toLocalIterator()),
            ),
            Replace("migrated_files", entries),
        )
        requests = roots.select(
            "root_path",
            F.shiftrightunsigned(F.xxhash64("root_path", F.lit(store.path)), 1).alias(
                "import_id"
            ),
            F.col("root_path").alias("library_name"),
            F.lit("migrated from a flat index").alias("note"),
            build_partition_path("entries").alias("entries_file"),
            build_partition_path("members").alias("members_file"),
        )
        store.commit(Export("requests", requests.select(*IMPORT_REQUESTS_CSV.names)))
    return store


def _partition_by_library(df: DataFrame) -> DataFrame:
    """Cluster each library's rows into few files, so single-library queries benefit from data skipping."""
    return df.orderBy("library_id", "id")


def _is_loaded() -> Column:
    return F.col("status") == "loaded"
