"""Read and write CSV with a known schema, in the common RFC 4180 dialect.

Spark's defaults treat a backslash as an escape and trim spaces, either of which corrupts paths. Records end in
LF, because with CRLF Spark also rewrites the line breaks inside values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratewise.sources.hadoop import escape_glob_path

# Multiline CSV isn't splittable in Spark, so keep each file small enough for a single task.
MAX_RECORDS_PER_FILE = 1_000_000


def write_index_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with headers to the new directory ``path``. File names follow the row order."""
    df.write.partitionBy(*partition_by).options(
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    ).csv(path)


def read_index_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or a directory of CSV files. Headers must match ``schema``, and empty fields are read as NULL."""
    reader = spark.read.schema(schema).options(
        header=True, escape='"', multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(escape_glob_path(path)).select(*schema.names)
