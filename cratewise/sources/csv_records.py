"""Read many CSV files at once into numbered records of string fields, using each file's own header.

Spark's CSV source applies one column order to all files and does not number records. Instead, ``csv_boundaries``
finds the record boundaries and ``from_csv`` parses the fields. Spark's file sources skip names that start with a dot
or an underscore, so Python tasks read those files line by line. For long path lists, Python tasks also read the small
mounted files, whose paths a file source would collect on the driver. Everything else stays in the JVM.
"""

from __future__ import annotations

import codecs
import logging
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.paths import separator_count
from cratewise.functions.text import parse_field
from cratewise.schemas import columns
from cratewise.sources.csv_boundaries import records_from_contents, records_from_lines
from cratewise.sources.hadoop import HadoopPath, escape_glob_path
from cratewise.sources.tasks import describe_error, map_rows, open_source
from cratewise.workspace import materialize, create_small_df

log = logging.getLogger(__name__)

WHOLE_FILE_BYTES_SETTING = "spark.cratewise.csvWholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 16 << 20

_BYTES_PER_TASK = 64 << 20
_FILES_PER_TASK = 1_000
# Above this many paths, a file source launches one listing task per path.
_FEW_PATHS = 32
# Key prefix that distinguishes a file fetched by a Python task from the same file read as part of a directory.
_FETCHED = "fetched "
_MAX_COMMAS = 20_000
_DIALECT = {"escape": '"', "unescapedQuoteHandling": "BACK_TO_DELIMITER"}
# File extensions that Hadoop recognizes as compressed.
_COMPRESSED = r"\.(?:bz2|deflate|gz|lz4|snappy|zst)"
_IS_COMPRESSED = re.compile(rf"{_COMPRESSED}\Z").search
_IS_CSV = re.compile(rf"(?i:\.csv)(?:{_COMPRESSED})?\Z").search


def records_from_texts(sources: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse whole CSV files stored in the ``text`` column into records. The other columns identify the source.

    Each record has a ``record_no``, starting at 1 after the header, and the requested ``fields``. Empty or missing
    fields are NULL, and empty lines are skipped. A record has a ``read_error`` instead of field values if it is not
    valid UTF-8, is truncated inside a quoted value, or has more commas than Spark's parser supports.
    """
    file = F.struct(*sources.drop("text").columns).alias("file")
    contents = sources.select(file, F.col("text").cast("binary").alias("content"))
    records = _with_cells(materialize(records_from_contents(contents)), fields)
    return materialize(
        _map_cells_to_fields(
            records, _parse_headers(records, fields), ["file.*"], fields
        )
    )


def records_from_files(sources: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Read records like ``records_from_texts``, from the file or directory in the ``path`` column.

    CSV files under a directory (``.csv``, case-insensitive, optionally compressed) are concatenated in name order.
    Other files are logged and skipped. A path that can't be read in full produces one row with ``read_error``. For long
    path lists, paths of small mounted files stay on the executors. All others are collected, as with any file source.
    """
    spark = sources.sparkSession
    keys = sources.drop("path").columns
    paths = sources.select("path").distinct()
    fetched = None
    if len(remaining_paths := paths.take(_FEW_PATHS + 1)) > _FEW_PATHS:
        fetched = materialize(records_from_contents(_read_small_mounted_files(paths)))
        fetched_paths = fetched.filter("record_no = 0").selectExpr(
            f"substr(file, {len(_FETCHED) + 1}) AS path", "file"
        )
        remaining_paths = paths.join(fetched_paths, "path", "left_anti").collect()
    locations = _locations(spark, [row.path for row in remaining_paths])
    try:
        records, file_index, errors = _read_files(spark, set(locations.values()))
    except (AnalysisException, Py4JJavaError):
        # Opening files one by one is slow, so only do it after the bulk read fails.
        errors = {
            location: HadoopPath(spark, location).read_error()
            for location in set(locations.values())
        }
        if not any(errors.values()):
            raise
        records, file_index, retry_errors = _read_files(
            spark, {location for location in errors if not errors[location]}
        )
        errors |= retry_errors

    failures = {
        path: errors[location]
        for path, location in locations.items()
        if errors.get(location)
    }
    file_rows = [
        (path, file)
        for path in locations
        if path not in failures
        for file in file_index[locations[path]]
    ]
    path_mapping = create_small_df(
        spark, file_rows, columns(path="string", file="string")
    )
    if fetched is not None:
        records = records.union(fetched)
        path_mapping = path_mapping.union(fetched_paths)
    records = _with_cells(records, fields)
    headers = _parse_headers(records, fields).join(path_mapping, "file")
    if any(len(files) > 1 for files in file_index.values()):
        running_count = F.sum("count").over(Window.partitionBy("path").orderBy("file"))
        headers = headers.withColumn("earlier", running_count - F.col("count"))
    result = _map_cells_to_fields(
        records,
        headers.join(sources, "path").select("file", "places", "earlier", *keys),
        keys,
        fields,
    )
    if failures:
        failed = sources.join(
            create_small_df(
                spark, failures.items(), columns(path="string", read_error="string")
            ),
            "path",
        )
        result = result.unionByName(
            failed.drop("path").withColumn("record_no", F.lit(1)),
            allowMissingColumns=True,
        )
    return materialize(result)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file of any size, or a directory of CSV files, with the columns and types of ``schema``.

    ``is_sound`` is false if a record is unreadable, lacks a required field or has a malformed number.
    """
    source = create_small_df(
        spark,
        [(HadoopPath(spark, str(path)).qualified(), 0)],
        columns(path="string", source="int"),
    )
    typed_cols, is_valid = [], F.isnull("read_error")
    for field in schema:
        raw_value = F.col(field.name)
        typed_value = F.expr(parse_field(field.name, field.dataType.simpleString()))
        typed_cols.append(typed_value.alias(field.name))
        is_valid &= typed_value.isNotNull() | (raw_value.isNull() & field.nullable)
    return records_from_files(source, schema.names).select(
        *typed_cols, "record_no", is_valid.alias("is_sound")
    )


def _read_small_mounted_files(paths: DataFrame) -> DataFrame:
    """Read the ``content`` of each path that is a small, uncompressed, readable file on a mounted file system."""
    spark = paths.sparkSession
    max_bytes = _get_whole_file_threshold(paths.sparkSession)
    is_default_fs_local = HadoopPath(spark, "/").qualified().startswith("file:")

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            local_path = re.sub(r"\Afile:(?://)?(?=/)", "", path)
            if not re.match("/[^/]", local_path) or (
                local_path == path and not is_default_fs_local
            ):
                continue
            directory, name = os.path.split(local_path := os.path.normpath(local_path))
            # Leave these to Hadoop, which decompresses files and verifies sidecar checksums.
            if _IS_COMPRESSED(name) or os.path.exists(f"{directory}/.{name}.crc"):
                continue
            with suppress(OSError):
                if (
                    os.path.isfile(local_path)
                    and os.path.getsize(local_path) <= max_bytes
                ):
                    with open_source(local_path) as stream:
                        yield _FETCHED + path, stream.read()

    num_partitions = (
        spark.sparkContext.defaultParallelism + paths.count() // _FILES_PER_TASK
    )
    return map_rows(
        paths.repartition(num_partitions, "path"),
        read_partition,
        columns(file="string", content="binary"),
    )


def _get_whole_file_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)))


def _locations(spark: SparkSession, paths: Sequence[str]) -> Mapping[str, str]:
    """Map each path to its fully qualified Hadoop path."""
    qualify_dir = cache(
        lambda directory: HadoopPath(spark, directory or ".").qualified().rstrip("/")
    )

    def qualify_path(path: str) -> str:
        directory, slash, name = path.rpartition("/")
        return (
            qualify_dir(path)
            if name in ("", ".", "..")
            else f"{qualify_dir(directory + slash)}/{name}"
        )

    return {path: qualify_path(path) for path in paths}


def _read_files(
    spark: SparkSession, locations: set[str]
) -> tuple[DataFrame, defaultdict[str, list[str]], dict[str, str | None]]:
    """Return the records from all files, the files by location, and the errors by location."""
    files = create_small_df(
        spark, [], columns(path="string", length="long", content="binary")
    )
    if locations:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = reader.load([*map(escape_glob_path, sorted(locations))])
    cores = spark.sparkContext.defaultParallelism
    sizes = dict(files.select("path", "length").coalesce(cores).collect())
    hidden_errors = {
        file: _get_open_error(file)
        for file in _find_hidden_files(spark, locations - sizes.keys())
        if file not in sizes
    }
    matches = [
        (file, location)
        for file in {**sizes, **hidden_errors}
        for location in _find_matching_locations(file, locations)
    ]

    max_bytes = _get_whole_file_threshold(spark)
    small_files = files.filter(
        (F.col("length") <= max_bytes) & ~F.col("path").rlike(rf"{_COMPRESSED}\z")
    )
    # Spark assumes an open cost of several megabytes per file and would launch a task for every few small files.
    num_partitions = (
        cores
        + len(sizes) // _FILES_PER_TASK
        + sum(min(size, max_bytes) for size in sizes.values()) // _BYTES_PER_TASK
    )
    records = records_from_contents(
        small_files.selectExpr("path AS file", "content").coalesce(num_partitions)
    )
    if large_files := {
        file
        for file, _ in matches
        if file in sizes and (sizes[file] > max_bytes or _IS_COMPRESSED(file))
    }:
        records = records.union(records_from_lines(_read_lines(spark, large_files)))
    if readable_hidden_files := {
        file for file, _ in matches if file in hidden_errors and not hidden_errors[file]
    }:
        records = records.union(
            records_from_lines(_stream_lines(spark, readable_hidden_files))
        )
    file_index = defaultdict(list)
    for file, location in matches:
        file_index[location].append(file)
    return (
        materialize(records),
        file_index,
        {
            location: hidden_errors[file]
            for file, location in matches
            if hidden_errors.get(file)
        },
    )


def _find_hidden_files(spark: SparkSession, locations: set[str]) -> Iterator[str]:
    for location in locations:
        for file in HadoopPath(spark, location).files():
            if file.rpartition("/")[2].startswith(("_", ".")) and (
                file == location or _IS_CSV(file)
            ):
                yield file


def _get_open_error(file: str) -> str | None:
    if _IS_COMPRESSED(file):
        return f"Spark unpacks no file whose name starts with a dot or an underscore: {file}"
    try:
        open_source(file.removeprefix("file:")).close()
    except OSError as error:
        return f"{describe_error(error)}: {file}"
    return None


def _stream_lines(spark: SparkSession, files: set[str]) -> DataFrame:
    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (file,) in rows:
            with open_source(file.removeprefix("file:")) as stream:
                for line_no, line in enumerate(stream):
                    yield file, line_no, line.removesuffix(b"\n").removeprefix(
                        b"" if line_no else codecs.BOM_UTF8
                    ), 0

    files_df = create_small_df(spark, zip(files), columns(file="string"))
    lines = map_rows(
        files_df,
        read_partition,
        columns(file="string", line_no="long", line="binary", block="long"),
    )
    return lines.withColumn("line", F.col("line").cast("string"))


def _find_matching_locations(file: str, locations: set[str]) -> Iterator[str]:
    if file in locations:
        yield file
    elif not _IS_CSV(file):
        log.warning("Not a CSV file, and not read: %s", file)
    directory = file if _IS_CSV(file) else ""
    while directory := directory.rpartition("/")[0]:
        if directory in locations:
            yield directory


def _read_lines(spark: SparkSession, files: set[str]) -> DataFrame:
    uri = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    return (
        spark.read.option("lineSep", "\n")
        .text([*map(escape_glob_path, sorted(files))])
        .select(
            F.regexp_replace(F.url_decode(uri), r"\A(\w+:)///", "$1/").alias("file"),
            F.monotonically_increasing_id().alias("line_no"),
            F.col("value").alias("line"),
            F.col("_metadata.file_block_start").alias("block"),
        )
    )


def _with_cells(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add each record's ``read_error`` or parsed ``cells``, sized to the widest header containing any of ``fields``."""
    text = F.col("text")
    comma_count = separator_count(text, ",")
    headers = records.filter("record_no = 0").filter(
        text.rlike("|".join(map(re.escape, fields)))
    )
    width = min(headers.agg(F.max(comma_count)).first()[0] or 0, _MAX_COMMAS) + 1
    error = (
        F.when(text.isNull(), "The file ends inside a quoted value")
        .when(~F.is_valid_utf8(text), "Not valid UTF-8")
        .when(
            (F.octet_length(text) > _MAX_COMMAS) & (comma_count > _MAX_COMMAS),
            f"More than {_MAX_COMMAS} commas",
        )
    )
    line = F.expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)")
    # Pad short records with empty fields to avoid the parser's slow exception path. Also prepend an empty field, or the
    # parser would treat a U+FEFF at the start of a task's first record as a byte order mark and drop it.
    padded = F.when(
        F.isnull("read_error"),
        F.concat(F.lit(","), line, F.repeat(F.lit(","), width - 1 - comma_count)),
    )
    cell_names = [f"cell_{i}" for i in range(width)]
    parsed = F.from_csv(
        padded, ", ".join(f"{name} string" for name in ["lead", *cell_names]), _DIALECT
    )
    parsed = records.withColumn("read_error", error).withColumn("cells", parsed)
    return parsed.withColumn(
        "cells", F.expr(f"array({', '.join(f'cells.{name}' for name in cell_names)})")
    )


def _parse_headers(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each ``file`` with its field positions (``places``), record ``count`` and a zero offset (``earlier``)."""
    positions = ", ".join(
        f"int(nullif(array_position(cells, {name!r}), 0))" for name in fields
    )
    return records.filter("record_no = 0").selectExpr(
        "file", f"array({positions}) AS places", "count", "0L AS earlier"
    )


def _map_cells_to_fields(
    records: DataFrame, headers: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Map cells to named columns and offset ``record_no`` by ``earlier``, the source's preceding record count."""
    field_exprs = (
        f"nullif(try_element_at(cells, places[{i}]), '') AS `{name}`"
        for i, name in enumerate(fields)
    )
    joined = lookup_join(
        records.filter("record_no > 0 OR read_error IS NOT NULL"),
        materialize(headers),
        ["file"],
    )
    return joined.selectExpr(
        *keys, "record_no + earlier AS record_no", "read_error", *field_exprs
    )
