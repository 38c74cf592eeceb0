"""Analyze how content is distributed across libraries, each of which represents a device.

Contents stored in exactly the same set of libraries are equivalent for these analyses. They are pre-aggregated by
library set, so downstream work scales with the number of distinct sets rather than the number of files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import (
    CONTENT_KEY,
    has_content,
    has_hash,
    is_file,
    total,
)
from cratewise.schemas import columns
from cratewise.workspace import materialize, scratch_scope, create_small_df

_SET_COVER_SCHEMA = columns(
    pick_no="int",
    library_id="long",
    new_contents="long",
    new_bytes="long",
    gathered_bytes="long",
)

# Maximum candidate libraries per set cover pass. Their overlaps fit in 2^16 rows regardless of the data.
_MAX_CANDIDATES = 16

_HOLDERS_PER_BLOCK = 64


def aggregate_by_library_set(entries: DataFrame) -> DataFrame:
    """Total the ``contents`` and ``bytes`` stored in each exact set of libraries (``holders``).

    Rows are deduplicated first, so each list has one id per library however many copies a content has.
    """
    library_contents = (
        entries.filter(has_content()).select(*CONTENT_KEY, "library_id").distinct()
    )
    by_content = library_contents.groupBy(*CONTENT_KEY).agg(
        F.sort_array(F.collect_list("library_id")).alias("holders")
    )
    return by_content.groupBy("holders").agg(
        F.count("*").alias("contents"), F.sum("size_bytes").alias("bytes")
    )


def compute_library_overlap(entries: DataFrame) -> DataFrame:
    """Compute the shared contents and bytes for each ordered pair of overlapping libraries.

    ``covered_share`` is the shared fraction of the first library's bytes.
    """
    library_sets = materialize(aggregate_by_library_set(entries))
    library_bytes = (
        library_sets.select(F.explode("holders").alias("library_id"), "bytes")
        .groupBy("library_id")
        .sum("bytes")
    )
    # Every pair within a library set is needed. Split large sets into blocks to spread pair generation across tasks.
    block_starts = F.sequence(F.lit(1), F.size("holders"), F.lit(_HOLDERS_PER_BLOCK))
    overlaps = (
        library_sets.withColumn("start", F.explode(block_starts))
        .repartition(entries.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "library_id", F.explode(F.slice("holders", "start", _HOLDERS_PER_BLOCK))
        )
        .withColumn(
            "other_library_id",
            F.explode(F.array_remove("holders", F.col("library_id"))),
        )
        .groupBy("library_id", "other_library_id")
        .agg(
            F.sum("contents").alias("shared_contents"),
            F.sum("bytes").alias("shared_bytes"),
        )
    )
    pairs = lookup_join(
        overlaps, library_bytes.toDF("library_id", "own_bytes"), ["library_id"]
    )
    return pairs.withColumn(
        "covered_share", F.col("shared_bytes") / F.col("own_bytes")
    ).drop("own_bytes")


def summarize_exclusive_contents(entries: DataFrame) -> DataFrame:
    """Summarize each library's distinct contents, contents stored nowhere else, and files that cannot be compared."""
    size = F.col("size_bytes")
    library_contents = (
        entries.filter(has_content()).select(*CONTENT_KEY, "library_id").distinct()
    )
    exclusive_contents = (
        library_contents.groupBy(*CONTENT_KEY)
        .agg(F.min("library_id").alias("library_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
    )
    is_unchecked = is_file() & (size.isNull() | ((size > 0) & ~has_hash()))
    combined = (
        library_contents.select("library_id", size.alias("held"))
        .unionByName(
            exclusive_contents.select("library_id", size.alias("sole")),
            allowMissingColumns=True,
        )
        .unionByName(
            entries.select("library_id", is_unchecked.alias("unchecked")),
            allowMissingColumns=True,
        )
    )
    return combined.groupBy("library_id").agg(
        F.count("held").alias("content_count"),
        total("held").alias("content_bytes"),
        F.count("sole").alias("sole_contents"),
        total("sole").alias("sole_bytes"),
        F.count_if("unchecked").alias("unchecked_files"),
    )


def compute_library_set_cover(entries: DataFrame) -> DataFrame:
    """Order the libraries so that each adds the most uncovered bytes, breaking ties by lowest id.

    The result matches greedy set cover exactly, but each pass over the data can select multiple libraries. Marginal
    gains never increase, so selection continues among the top candidates for as long as the best one outranks
    the gain that the best non-candidate had at the start of the pass.
    """
    spark = entries.sparkSession
    picks: list[tuple[int, int, int]] = []
    with scratch_scope(spark):
        uncovered = library_sets = materialize(aggregate_by_library_set(entries))
        while top_gains := _get_top_candidates(uncovered):
            picks += _iter_greedy_picks(uncovered, top_gains)
            selected_ids = [library_id for library_id, _, _ in picks]
            uncovered = library_sets.filter(
                ~F.exists("holders", lambda holder: holder.isin(selected_ids))
            )
    cumulative_bytes = np.cumsum([new_bytes for _, _, new_bytes in picks]).tolist()
    return create_small_df(
        spark,
        [
            (rank, *pick, covered_bytes)
            for rank, (pick, covered_bytes) in enumerate(
                zip(picks, cumulative_bytes), 1
            )
        ],
        _SET_COVER_SCHEMA,
    )


def _get_top_candidates(uncovered: DataFrame) -> list[tuple[int, int]]:
    """Return ``(library_id, gain)`` for the top candidates and the next best library, by descending gain."""
    gains = (
        uncovered.select(F.explode("holders").alias("library_id"), "bytes")
        .groupBy("library_id")
        .sum("bytes")
    )
    return gains.orderBy(F.desc("sum(bytes)"), "library_id").take(_MAX_CANDIDATES + 1)


def _iter_greedy_picks(
    uncovered: DataFrame, top_gains: Sequence[tuple[int, int]]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(library_id, new_contents, new_bytes)`` for each greedy pick until a non-candidate could rank higher.

    Always yields at least one pick.
    """
    candidate_ids = sorted(library_id for library_id, _ in top_gains[:_MAX_CANDIDATES])
    cutoffs = [(-gain, library_id) for library_id, gain in top_gains[_MAX_CANDIDATES:]]
    mask = sum(
        F.array_contains("holders", library_id).cast("int") * (1 << bit)
        for bit, library_id in enumerate(candidate_ids)
    )
    overlaps = uncovered.groupBy(mask.alias("mask")).sum("contents", "bytes").toArrow()
    masks, content_counts, sizes = (column.to_numpy() for column in overlaps.columns)
    membership = (masks >> np.arange(len(candidate_ids))[:, None]) & 1
    while membership.any():
        gains = membership @ sizes
        best_idx = int(gains.argmax())
        if any(
            cutoff < (-gains[best_idx], candidate_ids[best_idx]) for cutoff in cutoffs
        ):
            return
        yield candidate_ids[best_idx], int(membership[best_idx] @ content_counts), int(
            gains[best_idx]
        )
        membership = membership * (1 - membership[best_idx])
