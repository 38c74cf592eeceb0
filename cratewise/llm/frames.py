"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from functools import cached_property
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")


class PortableBroadcast(Generic[Value]):
    """A broadcast value cloudpickled with its classes, like a task closure, so executors don't need the package."""

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Value:
        return pickle.loads(self._pickled.value)


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that won't collide with any input column."""
    return f"_{prefix}_{uuid.uuid4().int}"


def to_valid_utf8(column: str | Column) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(
        (F.col(column) if isinstance(column, str) else column).cast("string")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting existing columns with the same names."""
    tmp_col = temp_column_name("fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows with the lowest ``hash_col``, a 64-bit hash.

    A plain top-k sends ``max_rows`` rows from every partition to a single task. To avoid that, the input is counted
    first and pre-filtered to about twice the sample size.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    candidates = (
        df.filter(hash_col < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
    )
    return candidates.distinct().orderBy(hash_col, *df.columns).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a hash-based sample of up to ``max_rows`` labelled ids.

    The limit keeps the labels small enough for a broadcast join, so the text is never shuffled.
    """
    sampled_labels = sample_by_hash(
        deduplicate_labels(labels), F.xxhash64("doc_id"), max_rows
    )
    return docs.select("doc_id", to_valid_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return the highest ``label`` for each ``doc_id``, ignoring NULL labels."""
    non_null_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions, with a minimum of one per core."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
