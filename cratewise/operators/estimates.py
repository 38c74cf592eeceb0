"""Approximate aggregations that keep shuffles small regardless of catalog size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.functions.catalog import CONTENT_KEY, is_file, total
from cratewise.operators.duplicates import filter_eligible_files

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14

QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def build_content_sketches(entries: DataFrame) -> DataFrame:
    """Return each library's hashed file count and a HyperLogLog sketch of its content keys."""
    sketch = F.hll_sketch_agg(F.xxhash64(*CONTENT_KEY), SKETCH_LOG_REGISTERS)
    return (
        filter_eligible_files(entries)
        .groupBy("library_id")
        .agg(F.count("*").alias("file_count"), sketch.alias("sketch"))
    )


def estimate_distinct_contents(
    sketches: DataFrame, library_ids: Sequence[int] | None = None
) -> DataFrame:
    """Merge the selected libraries' sketches into one row with the file count and estimated distinct content count."""
    if library_ids is not None:
        sketches = sketches.filter(F.col("library_id").isin(list(library_ids)))
    merged = sketches.agg(
        total("file_count").alias("file_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return merged.select("file_count", _distinct_estimate())


def estimate_distinct_contents_by_library(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contents per library and overall, with ``scope`` set to the library id or ``all``."""
    per_library = sketches.select(
        F.col("library_id").cast("string").alias("scope"),
        "file_count",
        _distinct_estimate(),
    )
    return per_library.unionByName(
        estimate_distinct_contents(sketches).withColumn("scope", F.lit("all"))
    )


def _distinct_estimate() -> Column:
    return F.least(F.hll_sketch_estimate("sketch"), "file_count").alias(
        "distinct_estimate"
    )


def estimate_duplicate_savings(
    entries: DataFrame, relative_error: float = 0.004
) -> DataFrame:
    """Return one row with exact totals and estimates of the files and bytes that full deduplication would save.

    Savings are the total minus a Horvitz-Thompson estimate of the deduplicated total. Sampling uses a hash of the
    content key, so all copies are sampled together and the copy count has no effect. Inclusion probability grows
    with size, so large files are never missed. The standard error is at most ``relative_error`` of each total,
    and about ``2 / relative_error ** 2`` content keys are shuffled at any scale.
    """
    files = filter_eligible_files(entries).select(*CONTENT_KEY)
    file_count, total_bytes = files.agg(F.count("*"), total("size_bytes")).first()
    share = F.greatest(
        F.lit(1 / max(file_count, 1)), F.abs("size_bytes") / max(total_bytes, 1)
    )
    inclusion_prob = F.least(share / relative_error**2, F.lit(1.0))
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*CONTENT_KEY), 11) / 2**53

    def estimate_savings(exact_total: int, value: Column) -> Column:
        deduped_total = F.round(total(value / inclusion_prob))
        return F.greatest(
            F.lit(0),
            F.least(
                F.lit(exact_total), F.lit(exact_total) - deduped_total.try_cast("long")
            ),
        ).cast("long")

    return (
        files.filter(uniform_hash < inclusion_prob)
        .distinct()
        .agg(
            F.lit(file_count).cast("long").alias("file_count"),
            F.lit(total_bytes).cast("long").alias("total_bytes"),
            estimate_savings(file_count, F.lit(1)).alias("redundant_files_estimate"),
            estimate_savings(total_bytes, F.col("size_bytes")).alias(
                "redundant_bytes_estimate"
            ),
        )
    )


def estimate_size_quantiles(entries: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 file sizes per extension, with a relative rank error of ``1 / accuracy``."""
    files = entries.filter(is_file() & F.col("size_bytes").isNotNull())
    size_quantiles = F.percentile_approx(
        "size_bytes", list(QUANTILES.values()), accuracy
    )
    return files.groupBy(F.coalesce("ext", F.lit("")).alias("ext")).agg(
        F.count("*").alias("file_count"),
        *(size_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
