"""Skew-resistant joins and per-group operations for data where one key holds a large share of the rows.

File inventories are skewed by nature: every empty file has the same hash, one cover image appears in thousands
of folders, and one library can dwarf the rest. All results are exact; skew only changes the execution strategy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratewise.algorithms import sequences
from cratewise.workspace import materialize

HOT_GROUP_ROWS_SETTING = "spark.cratewise.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 15_000

# Only this many of the largest groups are treated as hot, which bounds the broadcast size. Any group beyond
# the cap holds less than 1 / MAX_HOT_GROUPS of the rows, which is a reasonable load for one task.
MAX_HOT_GROUPS = 10_000

# Expected number of sampled rows for a group right at the hot threshold.
_PROBE_HITS = 200

_BLOCK_ROWS = 256

Order = Sequence[Column | str]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. A plain
    join to an aggregate on the same keys reuses the aggregate's partitioning and so is never split. The null-safe
    condition forces the join to use its own shuffles. Spark still broadcasts a side that it measures to be small;
    materialize a side that is likely to be small, so that its size is known before ``df`` is shuffled.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{other_key}`" for key, other_key in key_aliases.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def skewed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup_join`` on keys that are expected to be skewed, without shuffling the hot keys' rows.

    ``lookup_df`` has one row per key, and its few hot-key rows are broadcast. As in ``apply_per_group``, ``df`` is
    read more than once.
    """
    is_hot = build_hot_key_condition(df, keys)
    if is_hot is None:
        return lookup_join(df, lookup_df, keys, how)
    lookup_df = materialize(lookup_df)
    non_hot_result = lookup_join(df.filter(~is_hot), lookup_df, keys, how)
    return non_hot_result.union(
        lookup_join(df.filter(is_hot), F.broadcast(lookup_df.filter(is_hot)), keys, how)
    )


def blocked_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted, null-safe many-to-many join that balances both its input and its output across tasks.

    AQE considers only input sizes, so the ``left`` rows of each key are salted into a number of blocks proportional
    to their count, and the ``right`` rows are replicated for each block. A rare key has a single block.
    """
    block_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / _BLOCK_ROWS).alias("_blocks")
    )

    def add_salted_key(df: DataFrame, salt: Column) -> DataFrame:
        with_salt = lookup_join(df, block_counts, keys).withColumn("_block", salt)
        return with_salt.withColumn("_block", F.struct(*keys, "_block")).drop("_blocks")

    salted = add_salted_key(left, F.pmod(F.xxhash64(*left.columns), "_blocks"))
    replicated = add_salted_key(
        right, F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    ).drop(*keys)
    # Fix the partition count and prevent a broadcast so Spark doesn't run a small input in a single task.
    spark = left.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    joined = (
        salted.repartition(num_partitions, "_block")
        .hint("merge")
        .join(replicated, "_block")
    )
    return joined.select(*keys, *joined.drop("_block", *keys).columns)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Uses an aggregate so that hot keys are reduced before the shuffle."""
    value_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*value_cols)).alias("_last"))
        .select(*keys, "_last.*")
    )


@dataclass(frozen=True)
class CountDistinct:
    """A per-group distinct count of a column. Spark has no built-in distinct count over windows."""

    column: str


@dataclass(frozen=True)
class SmallGroups:
    """Per-group operations for groups that fit in one task. They all reuse a single shuffle on the group keys."""

    keys: Sequence[str]

    def summarize(
        self, df: DataFrame, **aggregates: Column | CountDistinct
    ) -> DataFrame:
        """Return one row per group with the given aggregates."""
        return df.groupBy(*self.keys).agg(*self._named(aggregates, lambda expr: expr))

    def aggregate(
        self,
        df: DataFrame,
        also_by: Sequence[str] = (),
        **aggregates: Column | CountDistinct,
    ) -> DataFrame:
        """Add aggregates over each row's group, optionally subdivided by ``also_by``."""
        window = Window.partitionBy(*self.keys, *also_by)
        return df.select("*", *self._named(aggregates, lambda expr: expr.over(window)))

    def number(self, df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
        """Add row numbers within each group, starting at 1."""
        return df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*self.keys).orderBy(*order_by)),
        )

    def running_totals(
        self, df: DataFrame, order_by: Order, **amounts: Column
    ) -> DataFrame:
        """Add a per-group running total, including the current row, for each amount. Amounts must be non-null."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )

    @staticmethod
    def _named(
        aggregates: dict[str, Column | CountDistinct],
        transform: Callable[[Column], Column],
    ) -> list[Column]:
        def to_column(expr: Column | CountDistinct) -> Column:
            if isinstance(expr, CountDistinct):
                return F.size(transform(F.collect_set(expr.column))).cast("long")
            return transform(expr)

        return [to_column(expr).alias(name) for name, expr in aggregates.items()]


@dataclass(frozen=True)
class HotGroups:
    """The ``SmallGroups`` operations for up to ``MAX_HOT_GROUPS`` groups of any size, distributed across all tasks."""

    keys: Sequence[str]

    def summarize(
        self, df: DataFrame, **aggregates: Column | CountDistinct
    ) -> DataFrame:
        def to_column(expr: Column | CountDistinct) -> Column:
            return (
                F.count_distinct(expr.column)
                if isinstance(expr, CountDistinct)
                else expr
            )

        return df.groupBy(*self.keys).agg(
            *(to_column(expr).alias(name) for name, expr in aggregates.items())
        )

    def aggregate(
        self,
        df: DataFrame,
        also_by: Sequence[str] = (),
        **aggregates: Column | CountDistinct,
    ) -> DataFrame:
        if also_by:
            return apply_per_group(
                df,
                [*self.keys, *also_by],
                lambda subset, groups: groups.aggregate(subset, **aggregates),
            )
        return lookup_join(
            df, F.broadcast(materialize(self.summarize(df, **aggregates))), self.keys
        )

    def number(self, df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
        return sequences.add_row_numbers(
            df, self.keys, order_by, output_col
        ).withColumn(output_col, F.col(output_col).cast("int"))

    def running_totals(
        self, df: DataFrame, order_by: Order, **amounts: Column
    ) -> DataFrame:
        return sequences.running_totals(df, self.keys, order_by, **amounts)


Groups = SmallGroups | HotGroups


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply a window-like ``transform`` to the groups of ``df`` without sending a hot group to a single task.

    ``transform`` is called with ``SmallGroups`` for the non-hot groups and again with ``HotGroups`` if there are any
    hot ones. ``df`` is read more than once, so it should be a scan or a materialized table.
    """
    is_hot = build_hot_key_condition(df, keys)
    if is_hot is None:
        return transform(df.repartition(*keys), SmallGroups(keys))
    non_hot_result = transform(df.filter(~is_hot).repartition(*keys), SmallGroups(keys))
    return non_hot_result.unionByName(transform(df.filter(is_hot), HotGroups(keys)))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the group limit within each task before the window's shuffle.
        ranked = SmallGroups(keys).number(df, order_by, rank_col)
    else:
        ranked = apply_per_group(
            df, keys, lambda subset, groups: groups.number(subset, order_by, rank_col)
        )
    return ranked.filter(F.col(rank_col) <= limit)


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for the hot keys found by sampling, or None. A missed key only affects performance."""
    threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    fraction = min(1.0, _PROBE_HITS / threshold)
    # Cast because hashes depend on types, and the predicate must also work on tables with wider or narrower key types.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    sample_counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_GROUPS)
    )
    return key_hash.isin([key.key_hash for key in hot_keys]) if hot_keys else None
