"""Streaming ingestion of scanner output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cratewise.plans.loading import load_imports
from cratewise.sources.catalog import Catalog
from cratewise.streaming.runner import start_foreach_batch


def load_arriving_imports(
    requests_df: DataFrame,
    catalog: Catalog,
    time_zone: str = "UTC",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``load_imports`` on each micro-batch of requests. It tracks loaded imports, so replays are idempotent."""
    return start_foreach_batch(
        requests_df,
        catalog,
        "imports",
        lambda batch_df, _: load_imports(catalog, batch_df, time_zone),
        trigger_interval,
    )
