"""Row numbers and running totals over sequences too long for one task.

A window function sends each window partition to a single task. Here the rows are range-partitioned instead: each
partition computes local totals and adds an offset from the preceding partitions. Offsets take one row per partition
and sequence, so these functions suit a few long sequences. ``skew.apply_per_group`` uses them for hot groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratewise.workspace import materialize, create_small_df


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive row numbers within each ``keys`` group, starting at 1, as a ``long`` column."""
    partitioned = _range_partition(df, keys, order_by)
    subtotals = partitioned.groupBy("_slice", "_sequence").agg(
        F.count("*").alias("_before"), F.min("_row").alias("_first")
    )
    row_number = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return _with_preceding_totals(partitioned, subtotals, ["_before"]).select(
        *df.columns, row_number.alias(output_col)
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add a running total, including the current row, for each named amount. Amounts must be non-null."""
    partitioned = _range_partition(df, keys, order_by)
    offset_cols = {name: f"_{name}_before" for name in amounts}
    subtotals = partitioned.groupBy("_slice", "_sequence").agg(
        *(F.sum(amounts[name]).alias(offset_cols[name]) for name in amounts)
    )
    window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (F.col(offset_cols[name]) + F.sum(amounts[name]).over(window)).alias(name)
        for name in amounts
    ]
    return _with_preceding_totals(
        partitioned, subtotals, list(offset_cols.values())
    ).select(*df.columns, *sums)


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str] = (), start: int = 1
) -> DataFrame:
    """Add a consecutive ``id`` column beginning at ``start``.

    With ``order_by``, the ids follow that order regardless of input partitioning. Without it, no shuffle is needed.
    """
    return add_row_numbers(df, [], order_by, "id").withColumn(
        "id", F.col("id") + (start - 1)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and materialize ``df``. Range bounds are sampled, so they must be fixed before counting."""
    if sort_cols := [*keys, *order_by]:
        # A range boundary can't split equal rows, so use the source partition id as a tiebreaker.
        with_origin = df.withColumn("_origin", F.spark_partition_id())
        df = (
            with_origin.repartitionByRange(*sort_cols, "_origin")
            .sortWithinPartitions(*sort_cols)
            .drop("_origin")
        )
    partitioned = materialize(
        df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    return partitioned.withColumn("_sequence", F.struct(*keys) if keys else F.lit(0))


def _with_preceding_totals(
    partitioned: DataFrame, subtotals: DataFrame, total_cols: Sequence[str]
) -> DataFrame:
    """Join rows to ``subtotals``, replacing ``total_cols`` with their sums over the sequence's earlier partitions."""
    totals_by_sequence: defaultdict[object, Counter] = defaultdict(Counter)
    offset_rows = []
    for row in sorted(subtotals.collect(), key=lambda row: row["_slice"]):
        preceding = totals_by_sequence[row["_sequence"]]
        offset_rows.append(
            [
                preceding[name] if name in total_cols else row[name]
                for name in subtotals.columns
            ]
        )
        preceding.update({name: row[name] for name in total_cols})
    offsets = create_small_df(partitioned.sparkSession, offset_rows, subtotals.schema)
    return partitioned.join(F.broadcast(offsets), ["_slice", "_sequence"])
