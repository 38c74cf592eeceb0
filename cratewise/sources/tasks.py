"""Helpers for running file I/O on the executors.

A DataFrame of files provides their data in one of two ways: inline in a ``content`` column, or through a ``local_path``
column with a mounted path or URI that every executor can open. All readers in this package accept either.
"""

from __future__ import annotations

import io
import os
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from cratewise.schemas import columns
from cratewise.sources import remote

READ_CHUNK_BYTES = 1 << 20
_ROWS_PER_BATCH = 4096
_BYTES_PER_BATCH = 16 << 20


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply the generator ``func`` to each partition, transferring rows to and from Python as Arrow batches."""
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for chunk in _batch_rows(func(rows), schema):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _batch_rows(rows: Iterable[tuple], schema: StructType) -> Iterator[list[tuple]]:
    """Group rows into batches limited by row count and by the total size of their binary columns."""
    binary_indices = [
        index for index, field in enumerate(schema) if field.dataType == BinaryType()
    ]
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        for index in binary_indices:
            chunk_bytes += len(row[index] or b"")
        if len(chunk) == _ROWS_PER_BATCH or chunk_bytes >= _BYTES_PER_BATCH:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def read_each(
    files_df: DataFrame,
    reader: Callable[..., Iterable[tuple]],
    result_schema: StructType,
    *extra_cols: Column,
) -> DataFrame:
    """Call ``reader(full_path, source, *extra_cols)`` for each file and return one row per yielded tuple.

    All input columns except ``content`` are passed through, which saves the caller a join. They stay Arrow arrays, so a
    wide listing of small files or of many archive members creates no more Python objects than a narrow one.
    """
    source_col = "content" if "content" in files_df.columns else "local_path"
    passthrough_df = files_df.drop("content")
    arg_cols = [files_df["full_path"], files_df[source_col], *extra_cols]
    schema = StructType([*passthrough_df.schema, *result_schema]).toNullable()
    num_args = len(arg_cols)
    arrow_schema = to_arrow_schema(schema)
    result_types = to_arrow_schema(result_schema.toNullable()).types

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns[:num_args]))
            results = (
                (*result, row_index)
                for row_index, row in enumerate(rows)
                for result in reader(*row)
            )
            for chunk in _batch_rows(results, result_schema):
                *result_arrays, row_indices = map(
                    pa.array, zip(*chunk), [*result_types, pa.int32()]
                )
                passthrough_arrays = [
                    column.take(row_indices) for column in batch.columns[num_args:]
                ]
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_arrays, *result_arrays], schema=arrow_schema
                )

    input_df = files_df.select(
        *(column.alias(f"_given_{n}") for n, column in enumerate(arg_cols)),
        *passthrough_df.columns,
    )
    return input_df.mapInArrow(read_partition, schema)


def with_content(files_df: DataFrame) -> DataFrame:
    """Load small files into a ``content`` column unless it already exists. Unreadable files get NULL."""

    def read_content(_: str, source: str) -> Iterator[tuple]:
        try:
            with open_source(source) as stream:
                yield (stream.read(),)
        except OSError:
            yield (None,)

    return (
        files_df
        if "content" in files_df.columns
        else read_each(files_df, read_content, columns(content="binary"))
    )


def open_source(source: str | bytes) -> BinaryIO:
    if not isinstance(source, str):
        return io.BytesIO(source)
    return (
        remote.open_file(source)
        if remote.is_uri(source)
        else open(source, "rb", opener=_open_noatime)
    )


def _open_noatime(path: str, flags: int) -> int:
    """Open with ``O_NOATIME`` if possible, so reads cause no atime write. Only the file's owner or root may use it."""
    try:
        return os.open(path, flags | getattr(os, "O_NOATIME", 0))
    except PermissionError:
        return os.open(path, flags)


def describe_error(error: Exception) -> str:
    """Format an error's type and message, omitting the executor-local path."""
    message = (
        error.strerror if isinstance(error, OSError) and error.strerror else str(error)
    )
    return escape_invalid_utf8(f"{type(error).__name__}: {message}")


def escape_invalid_utf8(text: str) -> str:
    """Escape invalid UTF-8 bytes in a name, since Spark strings can't represent them."""
    return (
        text
        if text.isascii()
        else text.encode(errors="surrogateescape").decode(errors="backslashreplace")
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has fewer partitions. Otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
