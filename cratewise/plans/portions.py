"""Resumable file hashing. A run can take days, so results are committed in batches and the next run resumes from them.

The ``file_hashes`` table has one row per listed path. Each batch is appended in a single commit, so completed batches
are readable during the run and partial batches are never visible. There is no separate checkpoint: each run finds the
remaining work by comparing a fresh listing with the table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.algorithms.sequences import running_totals
from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import total
from cratewise.functions.paths import path_prefixes
from cratewise.operators.hard_links import propagate_results_to_links, split_hard_links
from cratewise.schemas import columns, conform_to_schema
from cratewise.sources.digests import check_algorithms, add_content_hashes
from cratewise.sources.store import Merge, Store
from cratewise.sources.tree import Roots, scan_tree, repartition_by_size
from cratewise.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

DEFAULT_BATCH_BYTES = 1 << 40

FILE_HASHES = columns(
    root_path="string",
    full_path="string",
    status="string",
    size_bytes="long",
    mtime_micros="long",
    error="string",
    hash_algo="string",
    hash_value="string",
    portion_no="int",
    run_no="int",
)

PATH_KEY = ["root_path", "full_path"]

_TABLE = "file_hashes"
# A stored row stays valid as long as it matches the current listing on these columns.
_STATE_COLUMNS = [
    *PATH_KEY,
    "status",
    "size_bytes",
    "mtime_micros",
    "error",
    "hash_algo",
]


def hash_in_batches(
    spark: SparkSession,
    roots: Roots,
    output: str,
    hash_algo: str = "sha256",
    portion_bytes: int = DEFAULT_BATCH_BYTES,
    mount: str = "",
    max_batches: int | None = None,
) -> Store:
    """Start or resume hashing all files under the roots into ``file_hashes`` in the store at ``output``.

    Stored files with unchanged size and mtime are not reopened. New and changed files are hashed, as are those
    stored with another algorithm. Missing files are dropped unless an ancestor folder is unreadable. Symlinks and
    unreadable paths get a row without a hash, and unreadable paths are retried on every run. Hard links are sorted
    together for batching, and each batch reads their shared file only once.

    A batch holds less than ``portion_bytes`` plus one file, which bounds the work lost to an interruption. Each hashed file
    records its ``portion_no`` and ``run_no``, both 1-based. Use ``max_batches`` to end the run early, e.g. to fit a
    nightly window; the ``portions_left`` mark holds the number of remaining batches.
    """
    store = Store(spark, output)
    with scratch_scope(spark):
        hash_listing(
            store, scan_tree(spark, roots, mount), hash_algo, portion_bytes, max_batches
        )
    return store


def hash_listing(
    store: Store,
    listing: DataFrame,
    hash_algo: str,
    portion_bytes: int,
    max_batches: int | None = None,
) -> DataFrame:
    """Hash an existing listing as in ``hash_in_batches``, and return its rows with their stored status, error and hash."""
    check_algorithms([hash_algo])
    expected = listing.withColumn(
        "hash_algo", F.when(F.col("status") == "file", hash_algo)
    )
    expected = expected.selectExpr(
        *_STATE_COLUMNS,
        "local_path",
        "link_count",
        "IF(link_count > 1, file_id, NULL) AS file_id",
    )
    pending, stale_paths = expected, None
    if _TABLE in store:
        pending, stale_paths = compare_with_stored(
            store.read(_TABLE), expected, _STATE_COLUMNS, listing
        )
    batches = split_into_batches(
        pending.filter("status = 'file'"), portion_bytes, ["file_id", *PATH_KEY]
    )
    store.commit(
        Merge(
            _TABLE,
            add=conform_to_schema(pending.filter("status != 'file'"), FILE_HASHES),
            drop=stale_paths,
        ),
        marks={
            "run_no": store.marks.get("run_no", 0) + 1,
            "portions_left": len(batches),
        },
    )
    for batch in batches[:max_batches]:
        _store_batch(store, batch, hash_algo)
    result_cols = ["status", "error", "hash_algo", "hash_value"]
    return listing.drop(*result_cols).join(
        store.read(_TABLE).select(*PATH_KEY, *result_cols), PATH_KEY
    )


def split_into_batches(
    files: DataFrame, portion_bytes: int, order_by: Sequence[str]
) -> list[DataFrame]:
    """Split materialized ``files``, sorted by ``order_by``, into batches of less than ``portion_bytes`` plus one file."""
    if portion_bytes < 1:
        raise ValueError(f"A portion needs at least one byte, not {portion_bytes}.")
    file_count, total_bytes = files.agg(F.count("*"), total("size_bytes")).first()
    if total_bytes <= portion_bytes:
        return [files] if file_count else []
    file_size = F.coalesce("size_bytes", F.lit(0))
    batch_id_expr = F.call_function(
        "div", F.col("_end") - file_size, F.lit(portion_bytes)
    )
    batched_files = materialize(
        running_totals(files, [], order_by, _end=file_size).withColumn(
            "_slot", batch_id_expr
        )
    )
    batch_ids = sorted(
        batch_id for (batch_id,) in batched_files.select("_slot").distinct().collect()
    )
    return [
        batched_files.filter(F.col("_slot") == batch_id).select(*files.columns)
        for batch_id in batch_ids
    ]


def compare_with_stored(
    stored: DataFrame,
    expected: DataFrame,
    state_cols: Sequence[str],
    listing: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``expected`` rows with no stored match on ``state_cols``, and the paths of stale stored rows.

    Stored rows under a folder that is unreadable in ``listing`` are not considered stale.
    """
    unmatched = materialize(
        lookup_join(stored, expected, state_cols, "left_anti").select(*PATH_KEY)
    )
    unreadable = listing.filter("status = 'error'").select(
        F.regexp_replace("full_path", r"/\z", "").alias("folder")
    )
    ancestors = unmatched.withColumn(
        "folder", F.explode(path_prefixes(F.col("full_path")))
    )
    stale_paths = unmatched.join(
        lookup_join(ancestors, unreadable, ["folder"], "left_semi"),
        PATH_KEY,
        "left_anti",
    )
    return materialize(
        lookup_join(expected, stored, state_cols, "left_anti")
    ), materialize(stale_paths)


def _store_batch(store: Store, files: DataFrame, hash_algo: str) -> None:
    batch_no = store.marks.get("portion_no", 0) + 1
    remaining_batches = store.marks["portions_left"] - 1
    files, extra_links = split_hard_links(files)
    hashed = add_content_hashes(
        repartition_by_size(files), [hash_algo]
    ).withColumnRenamed(f"{hash_algo}_hex", "hash_value")
    hashed = propagate_results_to_links(
        materialize(hashed), extra_links, ["status", "error", "hash_value"]
    )
    metadata = {
        "hash_algo": hash_algo,
        "portion_no": batch_no,
        "run_no": store.marks["run_no"],
    }
    annotated = hashed.withColumns(
        {
            name: F.when(F.isnotnull("hash_value"), value)
            for name, value in metadata.items()
        }
    )
    # Hashing uses many tasks with few rows each. Rebalance to avoid writing one small file per task.
    output_df = conform_to_schema(annotated, FILE_HASHES).hint("rebalance")
    store.commit(
        Merge(_TABLE, add=output_df),
        marks={"portion_no": batch_no, "portions_left": remaining_batches},
    )
    log.info("Stored portion %d, and %d are left", batch_no, remaining_batches)
