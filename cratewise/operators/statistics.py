"""Catalog statistics reports. Each library represents a device."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join, top_per_group
from cratewise.functions.catalog import (
    AUDIO_EXTENSIONS,
    CONTENT_KEY,
    FOLDER_KEY,
    has_hash,
    is_file,
    is_real_member,
    total,
)
from cratewise.functions.paths import extension, member_name
from cratewise.functions.times import epoch_seconds, utc_month_number
from cratewise.operators.duplicates import count_copies_by_content
from cratewise.operators.indexes import DIGEST_LENGTHS
from cratewise.sources.digests import has_digest
from cratewise.workspace import materialize


def compute_storage_stats(entries: DataFrame) -> DataFrame:
    """Aggregate file count and bytes at each ``grain``: ``extension``, ``folder``, ``device`` and ``total``."""
    files = entries.filter(is_file())
    measures = [
        F.count("*").alias("file_count"),
        total("size_bytes").alias("total_bytes"),
    ]
    grain = (
        F.when(F.grouping("ext") == 0, "extension")
        .when(F.grouping("parent_path") == 0, "folder")
        .otherwise("device")
    )
    subtotals = files.groupingSets(
        [["ext"], FOLDER_KEY, ["library_id"]], "ext", *FOLDER_KEY
    ).agg(grain.alias("grain"), *measures)
    # Aggregate the grand total separately: a grouping set would return no row for an empty catalog.
    grand_total = files.agg(F.lit("total").alias("grain"), *measures)
    stats = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return stats.select("grain", "ext", *FOLDER_KEY, "file_count", "total_bytes")


def summarize_collection(
    entries: DataFrame, members: DataFrame, extensions: Sequence[str] = AUDIO_EXTENSIONS
) -> DataFrame:
    """Aggregate file count, total size and maximum size by library, format and placement (``loose`` or ``archived``)."""
    loose = entries.filter(is_file()).select(
        "library_id", "ext", F.lit("loose").alias("placement"), "size_bytes"
    )
    archived = members.filter(is_real_member()).select(
        "library_id",
        extension(member_name(F.col("member_path"))),
        F.lit("archived"),
        "member_size",
    )
    return (
        loose.union(archived)
        .filter(F.col("ext").isin(list(extensions)))
        .groupBy("library_id", "ext", "placement")
        .agg(
            F.count("*").alias("file_count"),
            total("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
        )
    )


def compute_hash_coverage(entries: DataFrame) -> DataFrame:
    """Aggregate each library's files by hash state. Only well-formed hashes of the same algorithm can match."""
    hash_state = F.when(~has_hash(), "missing")
    for algorithm in DIGEST_LENGTHS:
        hash_state = hash_state.when(has_digest(algorithm), algorithm)
    coverage = (
        entries.filter(is_file())
        .groupBy("library_id", hash_state.otherwise("irregular").alias("hash_state"))
        .agg(F.count("*").alias("file_count"), total("size_bytes").alias("total_bytes"))
    )
    library_file_count = F.sum("file_count").over(Window.partitionBy("library_id"))
    return coverage.withColumn("file_share", F.col("file_count") / library_file_count)


def get_largest_files(entries: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each library's ``top_n`` largest files, with a catalog-wide ``copies`` count for hashed files."""
    sized_files = entries.filter(is_file() & F.col("size_bytes").isNotNull()).select(
        "id", "library_id", "full_path", *CONTENT_KEY
    )
    largest = materialize(
        top_per_group(
            sized_files,
            ["library_id"],
            [F.desc("size_bytes"), "id"],
            top_n,
            "size_rank",
        )
    )
    copy_counts = count_copies_by_content(
        lookup_join(
            entries, largest.select(*CONTENT_KEY).distinct(), CONTENT_KEY, "left_semi"
        )
    )
    return lookup_join(largest, copy_counts, CONTENT_KEY, "left").select(
        "library_id",
        "size_rank",
        F.col("id").alias("entry_id"),
        "full_path",
        "size_bytes",
        "copies",
    )


def forecast_growth(
    entries: DataFrame, libraries: DataFrame, months: int = 36, horizon: int = 12
) -> DataFrame:
    """Forecast each library's size ``horizon`` months ahead from a linear fit of the ``months`` before it was catalogued.

    A file counts toward the library's size in every month from its mtime onward, so its contribution to the
    least-squares slope and mean has a closed form. The fit reduces to two weighted sums, which avoids generating
    a row for every library and month.
    """
    dated_files = entries.filter(
        is_file() & F.col("size_bytes").isNotNull() & F.col("mtime").isNotNull()
    )
    monthly_additions = dated_files.groupBy(
        "library_id", utc_month_number(F.col("mtime")).alias("month")
    ).agg(F.sum("size_bytes").cast("decimal(24,0)").alias("bytes"))
    end_months = libraries.select(
        F.col("id").alias("library_id"),
        utc_month_number(epoch_seconds(F.col("created_at"))).alias("end"),
    )
    # Number of months in the fit window whose cumulative size includes these bytes.
    months_present = F.greatest(
        F.lit(0), F.least(F.lit(months), F.col("end") - F.col("month"))
    )
    size = F.col("bytes")
    slope = (
        F.sum(size * (months_present * (months - months_present))).cast("double")
        * 6
        / (months * (months**2 - 1))
    )
    mean = F.sum(size * months_present).cast("double") / months
    return (
        monthly_additions.join(end_months, "library_id")
        .groupBy("library_id")
        .agg(
            total(F.when(months_present > 0, size)).cast("long").alias("current_bytes"),
            slope.alias("bytes_per_month"),
            (mean + slope * ((months - 1) / 2 + horizon)).alias("forecast_bytes"),
        )
    )
