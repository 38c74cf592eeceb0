"""Process the few changed rows of a large table without shuffling the rest.

A ``KeyFilter`` is a bitmap of bounded size, so it can be broadcast regardless of the number of keys. It has no false
negatives and few false positives, and only rows that pass it are joined. Two tables are reconciled by summing row
hashes per bucket, which is aggregated map-side, and selecting the buckets whose checksums differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join
from cratewise.workspace import materialize

# Maximum bitmap size in 64-bit words. With a million keys, the false positive rate is about 1 in 67.
_SIEVE_WORDS = 1 << 20

Keys = Sequence[Column | str]


class KeyFilter:
    """Single-hash Bloom filter on the ``keys`` of ``keys_df``. Filtered rows must have the same key types."""

    def __init__(self, keys_df: DataFrame, keys: Keys):
        self._keys = keys
        word_index, bit_index = self._place(keys)
        bitmask = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        ).alias("_sieve_bits")
        self._words = materialize(
            keys_df.groupBy(word_index.alias("_sieve_word")).agg(bitmask)
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, bit_index = self._place(self._keys)
        is_set = (word_index == F.col("_sieve_word")) & (
            F.getbit("_sieve_bits", bit_index) == 1
        )
        return df.join(F.broadcast(self._words), is_set, how)

    @staticmethod
    def _place(keys: Keys) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*keys)
        return F.pmod(
            F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS)
        ), key_hash.bitwiseAND(63).cast("int")


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, joining on all columns of the materialized ``keys_df``."""
    keys = keys_df.columns
    key_filter = KeyFilter(keys_df, keys)
    matched, false_positives = (
        lookup_join(key_filter.suspects(df), keys_df, keys, how)
        for how in ("left_semi", "left_anti")
    )
    return matched, key_filter.others(df).union(false_positives)


def find_differing_buckets(
    old: DataFrame, new: DataFrame, bucket: Sequence[str], compare_cols: Keys
) -> KeyFilter:
    """Build a filter for each ``bucket`` where the two tables differ in ``compare_cols`` values or their counts.

    Choose buckets whose rows are co-located, such as folders, so that a task shuffles one checksum for many rows. A
    difference can be missed only if the 96-bit checksums collide.
    """
    # Hashing skips NULLs, so add null flags to distinguish (1, NULL) from (NULL, 1).
    hash_inputs = [
        expr for column in compare_cols for expr in (F.isnull(column), column)
    ]
    signed = [
        df.select(
            *bucket,
            F.array(
                *(
                    F.shiftright(F.xxhash64(F.lit(seed), *hash_inputs), 32) * sign
                    for seed in range(3)
                )
            ),
        )
        for df, sign in ((old, -1), (new, 1))
    ]
    hashes = signed[0].union(signed[1]).toDF(*bucket, "_hashes")
    deltas = hashes.groupBy(*bucket).agg(
        F.array(*(F.sum(hashes["_hashes"][i]) for i in range(3))).alias("_sums")
    )
    return KeyFilter(deltas.filter(F.exists("_sums", lambda total: total != 0)), bucket)


def find_changed_rows(
    old: DataFrame, new: DataFrame, bucket: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two tables with the same columns."""
    key_filter = find_differing_buckets(old, new, bucket, old.columns)
    signed = [
        key_filter.suspects(df).withColumn("_sign", F.lit(sign))
        for df, sign in ((old, -1), (new, 1))
    ]
    count_deltas = (
        signed[0]
        .unionByName(signed[1])
        .groupBy(*old.columns)
        .agg(F.sum("_sign").alias("_balance"))
    )
    return count_deltas.filter("_balance != 0").drop("_balance")
