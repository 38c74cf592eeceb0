"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet. This truncates lineage in a way that survives executor loss,
enables column pruning in later steps, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratewise.sources.hadoop import ManagedFolder, escape_glob_path

Result = TypeVar("Result")

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cratewise-"))
    return sc.getCheckpointDir()


def _get_scratch_dir(spark: SparkSession) -> str:
    if scope_dir := _scope_folder.get():
        return scope_dir
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _run_folders:
        run_folder = ManagedFolder(spark, checkpoint_dir, "cratewise")
        run_folder.remove_on_exit()
        _run_folders[checkpoint_dir] = run_folder.path
    return _run_folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope``, or else the application, exits."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Delete scratch data written inside the block on exit. Results needed afterwards must be saved elsewhere."""
    folder = ManagedFolder(spark, _get_scratch_dir(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield folder.path
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch space as Parquet and read the result back, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so it has a known size and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
