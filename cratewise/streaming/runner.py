"""Exactly-once streaming writes to a store.

Each micro-batch becomes one commit that also records the batch ID. Spark replays the last batch after a
restart, and the recorded ID shows whether that batch has already been applied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cratewise.sources.hadoop import escape_glob_path
from cratewise.sources.store import Change, Store
from cratewise.workspace import materialize, scratch_scope

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single Parquet file, as a stream."""
    # The file source only accepts a single file as a glob, so wrap the name in a pattern with one alternative.
    folder, separator, name = escape_glob_path(str(path).rstrip("/")).rpartition("/")
    pattern = folder + separator + "{" + name.replace(",", r"\,") + "}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until it is stopped. Otherwise it processes all
    available data and stops. The checkpoint is kept inside the store, so it always stays with the data.
    """
    spark = store.spark

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # The stream's own session disables adaptive query execution, and therefore skew handling.
            materialized_df = materialize(batch_df, spark)
            store.refresh()
            process_batch(materialized_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(spark):
        return writer.option(
            "checkpointLocation", f"{store.path}/_streams/{name}"
        ).start()


def start_batch_commits(
    stream_df: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame], Sequence[Change]],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the result of ``build_changes`` exactly once per micro-batch."""
    last_batch_key = f"last_batch.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.marks.get(last_batch_key, -1):
            store.commit(*build_changes(batch_df), marks={last_batch_key: batch_id})

    return start_foreach_batch(stream_df, store, name, commit_batch, trigger_interval)


def filter_by_key_range(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max range of ``key`` in ``batch_df``. An empty batch matches no rows.

    The bounds are pushed down to the scan, so a join with the batch can skip files if the table is sorted by ``key``.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a provider is already configured. State has a row per file or event, too much for the heap."""
    configured_provider = spark.conf.get(_STATE_PROVIDER_SETTING, None)
    spark.conf.set(_STATE_PROVIDER_SETTING, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_PROVIDER_SETTING)
