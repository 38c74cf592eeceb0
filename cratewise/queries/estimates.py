"""Estimation and prediction queries. Results are accurate within a tolerance, so they have no SQL equivalents."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cratewise.models.approval import suggest_approvals
from cratewise.models.unpacked_size import estimate_unpacked_sizes
from cratewise.operators import estimates
from cratewise.queries.cleanup import create_planned_catalog
from cratewise.queries.collection import (
    SEP,
    read_table,
    create_scratch_store,
    create_working_catalog,
)
from cratewise.sources.store import rebuild_table

# Decisions and archives dated on or after these cutoffs are held out for model evaluation.
DECISIONS_HOLDOUT_START = datetime(2024, 8, 10, tzinfo=timezone.utc)
ARCHIVES_HOLDOUT_START = datetime(2022, 1, 1, tzinfo=timezone.utc)


def approx_distinct_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cardinality sketch per library and estimate distinct content counts per library and overall."""
    sketches = estimates.build_content_sketches(
        read_table(spark, data_dir, "file_entries")
    )
    return estimates.estimate_distinct_contents_by_library(
        rebuild_table(create_scratch_store(spark), "content_sketches", sketches)
    )


def approx_duplicate_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost estimate of the savings from full deduplication."""
    return estimates.estimate_duplicate_savings(
        read_table(spark, data_dir, "file_entries")
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of file size per extension."""
    return estimates.estimate_size_quantiles(
        read_table(spark, data_dir, "file_entries")
    )


def approval_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an approval model on reviewer decisions and score all planned deletions."""
    actions = read_table(spark, data_dir, "review_actions")
    return suggest_approvals(
        create_planned_catalog(spark, data_dir), actions, DECISIONS_HOLDOUT_START, SEP
    )


def unpacked_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on archives with member listings and predict each archive's unpacked size."""
    return estimate_unpacked_sizes(
        create_working_catalog(spark, data_dir), ARCHIVES_HOLDOUT_START
    ).drop("size_bytes")
