"""Queries based on file names, which work across libraries that use different hash algorithms."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import skewed_lookup_join
from cratewise.functions.catalog import (
    LOSSLESS_EXTENSIONS,
    LOSSY_EXTENSIONS,
    is_file,
    is_real_member,
)
from cratewise.functions.paths import file_name, member_name, stem
from cratewise.functions.text import contains_ignore_case, lower_ascii


def search_catalog(
    entries: DataFrame, members: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return one row per term and file (``loose`` or ``archived``) whose name contains it, ignoring ASCII case."""
    result_cols = ["row_id", "library_id", "disk_path", "member_path", "size_bytes"]
    loose_files = (
        entries.filter(is_file())
        .select(
            "id",
            "library_id",
            "full_path",
            F.lit(None).cast("string"),
            "size_bytes",
            "name",
        )
        .withColumn("placement", F.lit("loose"))
    )
    archived_files = (
        members.filter(is_real_member())
        .select("id", "library_id", "archive_full_path", "member_path", "member_size")
        .withColumns(
            {"name": member_name(F.col("member_path")), "placement": F.lit("archived")}
        )
    )
    matched_terms = F.array(
        *(
            F.when(contains_ignore_case(F.col("name"), term), term)
            for term in dict.fromkeys(terms)
        )
    )
    files = loose_files.union(archived_files).toDF(*result_cols, "name", "placement")
    matches = files.select(
        F.explode_outer(matched_terms.cast("array<string>")).alias("term"),
        "placement",
        *result_cols,
    )
    return matches.filter(F.col("term").isNotNull())


def find_name_conflicts(entries: DataFrame) -> DataFrame:
    """Find names shared by files of different sizes, after Unicode normalization and lowercasing.

    Such files would overwrite each other if their folders were merged on a typical desktop file system.
    """
    files = entries.filter(is_file() & (F.col("size_bytes") > 0))
    normalized = files.select(
        F.lower(_normalize_nfc(F.col("name"))).alias("name_key"),
        "size_bytes",
        "library_id",
    )
    name_stats = normalized.groupBy("name_key").agg(
        F.count("*").alias("file_count"),
        F.count_distinct("size_bytes").alias("size_count"),
        F.count_distinct("library_id").alias("library_count"),
        F.min("size_bytes").alias("smallest_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
    )
    return name_stats.filter(F.col("size_count") > 1)


def find_lossy_variants(entries: DataFrame, sep: str = "/") -> DataFrame:
    """Find lossy audio files that have a lossless version with the same file stem and parent folder name."""
    track_keys = ["album", "title"]
    files = entries.filter(is_file() & (F.col("size_bytes") > 0)).withColumns(
        {
            "album": lower_ascii(file_name(F.col("parent_path"), sep)),
            "title": lower_ascii(stem(F.col("name"))),
        }
    )
    lossless_tracks = (
        files.filter(F.col("ext").isin(*LOSSLESS_EXTENSIONS))
        .groupBy(*track_keys)
        .agg(
            F.count("*").alias("lossless_count"),
            F.min_by("id", F.struct(-F.col("size_bytes"), "id")).alias("best_entry_id"),
        )
    )
    return skewed_lookup_join(
        files.filter(F.col("ext").isin(*LOSSY_EXTENSIONS)), lossless_tracks, track_keys
    ).select(
        F.col("id").alias("entry_id"),
        "full_path",
        "size_bytes",
        "lossless_count",
        "best_entry_id",
    )


def _normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in for this, so non-ASCII text goes through a Python UDF."""

    @F.arrow_udf("string")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize("NFC", value)
                for value in texts.to_pylist()
            ],
            pa.string(),
        )

    return F.coalesce(
        normalize_batch(F.when(F.octet_length(text) > F.length(text), text)), text
    )
