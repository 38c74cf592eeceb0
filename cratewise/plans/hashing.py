"""Jobs that read catalogued files from disk to backfill hashes and verify planned deletions byte for byte.

Each job is safe to interrupt and rerun. File access is read-only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.functions.catalog import CONTENT_KEY, FILE_KEY, is_file
from cratewise.operators.comparisons import PAIR_KEYS, verdicts_to_comparisons
from cratewise.operators.duplicates import find_candidate_duplicates
from cratewise.plans.portions import DEFAULT_BATCH_BYTES, split_into_batches
from cratewise.sources.catalog import Catalog
from cratewise.sources.digests import check_algorithms, has_digest, add_content_hashes
from cratewise.sources.known_files import compare_with_keepers, stat_files
from cratewise.sources.store import Export, Merge, Replace, build_upsert
from cratewise.sources.tree import repartition_by_size
from cratewise.workspace import materialize, scratch_scope


def backfill_hashes(
    catalog: Catalog,
    library_ids: Sequence[int] | None = None,
    hash_algo: str = "md5",
    all_files: bool = False,
    mount: str = "",
    portion_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Backfill ``hash_algo`` hashes in some or all libraries so their files can be compared. Entry ids are preserved.

    Unless ``all_files`` is set, only files that share a size and extension with another file in any library are
    candidates. ``hash_backfill`` records each candidate's ``outcome``: ``present`` (already hashed), ``unavailable``,
    ``stale`` (the entry needs a refresh first) or ``hashed``. Only files in the last group are read.
    Hashes are committed in batches of about ``portion_bytes``, so a rerun reports completed batches as ``present``.
    """
    check_algorithms([hash_algo])
    with scratch_scope(catalog.spark):
        candidates = catalog.entries.filter(is_file())
        if library_ids is not None:
            candidates = candidates.filter(F.col("library_id").isin(list(library_ids)))
        if not all_files:
            candidates = candidates.join(
                find_candidate_duplicates(catalog.entries).selectExpr("entry_id AS id"),
                "id",
                "left_semi",
            )
        candidates = materialize(candidates)

        is_stale = (F.col("disk_size") != F.col("size_bytes")) | (
            F.col("disk_mtime") != F.floor("mtime")
        )
        skip_reason = F.when(F.col("status") != "file", "unavailable").when(
            is_stale, "stale"
        )
        unhashed = stat_files(candidates.filter(~has_digest(hash_algo)), mount)
        unhashed = materialize(unhashed.withColumn("outcome", skip_reason))
        report_cols = ["id", *FILE_KEY, "outcome", "error"]
        already_hashed = candidates.filter(has_digest(hash_algo)).select(
            "id", *FILE_KEY, F.lit("present"), F.lit(None)
        )
        skipped = (
            unhashed.dropna(subset="outcome").select(*report_cols).union(already_hashed)
        )
        readable = unhashed.filter(F.isnull("outcome"))

        for batch_index, batch in enumerate(
            split_into_batches(readable, portion_bytes, ["library_id", "id"])
            or [readable]
        ):
            results = add_content_hashes(repartition_by_size(batch), [hash_algo])
            results = materialize(
                results.withColumn("outcome", F.coalesce(skip_reason, F.lit("hashed")))
            )
            hashed, report = results.filter("outcome = 'hashed'"), results.select(
                *report_cols
            )
            updated = hashed.withColumns(
                {"hash_algo": F.lit(hash_algo), "hash_value": F.col(f"{hash_algo}_hex")}
            )
            catalog.commit(
                Merge("file_entries", add=updated, drop=hashed.select("id")),
                (
                    Merge("hash_backfill", add=report)
                    if batch_index
                    else Replace("hash_backfill", report.union(skipped))
                ),
            )
    return catalog.read("hash_backfill")


def verify_copies(catalog: Catalog, mount: str = "") -> DataFrame:
    """Compare each copy flagged in the stored plan with its keeper on disk, regardless of catalog metadata.

    The ``verdict`` is ``copy_unavailable``, ``keeper_unavailable``, ``different``, ``identical``, or ``same_file``
    (another path to the keeper). All verdicts are written to ``copy_verdicts``, and those needing review to the CSV
    ``unproven_copies``. Results are upserted into ``comparisons`` and persist across plans: a copy found to have no
    identical keeper is excluded from the deletion lists until either entry changes or a new comparison clears it.
    """
    flagged = catalog.plan.filter("delete_flag = 1")
    pairs = flagged.select(
        "entry_id", "full_path", "keeper_entry_id", "keeper_path", *CONTENT_KEY
    )
    staged = catalog.stage(
        "copy_verdicts",
        compare_with_keepers(repartition_by_size(pairs), mount).drop(*CONTENT_KEY),
    )
    verdicts = staged.read(catalog.spark)
    with scratch_scope(catalog.spark):
        upsert = build_upsert(
            "comparisons",
            materialize(verdicts_to_comparisons(verdicts, catalog.entries)),
            PAIR_KEYS,
        )
        catalog.commit(
            staged,
            upsert,
            Export("unproven_copies", verdicts.filter("verdict != 'identical'")),
        )
    return catalog.read("copy_verdicts")
