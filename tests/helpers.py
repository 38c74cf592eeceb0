"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from cratewise import cli
from cratewise.algorithms.skew import HOT_GROUP_ROWS_SETTING
from cratewise.schemas import CATALOG_TABLES, TABLES
from cratewise.sources.catalog import create_catalog
from cratewise.sources.csv_boundaries import PIECE_LINES_SETTING
from cratewise.sources.csv_records import WHOLE_FILE_BYTES_SETTING
from cratewise.sources.hadoop import HadoopPath
from cratewise.sources.store import Replace
from cratewise.workspace import create_small_df

NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Force tiny test tables through the code paths meant for large, skewed data.
LARGE_SCALE_CONF = {
    HOT_GROUP_ROWS_SETTING: "12",
    PIECE_LINES_SETTING: "2",
    WHOLE_FILE_BYTES_SETTING: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


@contextmanager
def override_conf(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Simulates a process crash in the middle of a job."""


@contextmanager
def fail_before_commit(number=1):
    """Inject and expect a crash after the ``number``-th commit's files are written but before it is published."""
    original_publish = HadoopPath.publish_text
    calls = []

    def publish_or_fail(path, text):
        calls.append(path)
        if len(calls) == number:
            raise Stopped
        original_publish(path, text)

    with mock.patch.object(HadoopPath, "publish_text", publish_or_fail), pytest.raises(
        Stopped
    ):
        yield


def make_table_df(spark, table, rows):
    """Build a DataFrame with a standard table's schema from dictionaries. Missing columns are NULL."""
    schema = TABLES[table].toNullable()
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_library(library_id, root):
    return {"id": library_id, "name": root, "root_path": root, "created_at": NEW_YEAR}


def make_entry(
    entry_id, path, size=1, digest="h", library_id=1, root="/aa", sep="/", **overrides
):
    """Build a catalog entry for a file at ``path``, relative to ``root``."""
    parent, _, name = path.rpartition("/")
    return {
        "id": entry_id,
        "library_id": library_id,
        "full_path": root + sep + path.replace("/", sep),
        "parent_path": parent.replace("/", sep) or ".",
        "name": name,
        "is_dir": 0,
        "is_archive": 0,
        "size_bytes": size,
        "hash_value": digest,
        **overrides,
    }


def make_member(member_id, archive_path, path, size=1, library_id=1, **overrides):
    base_fields = {
        "id": member_id,
        "library_id": library_id,
        "archive_full_path": archive_path,
        "member_path": path,
    }
    return {**base_fields, "member_size": size, **overrides}


def make_catalog(spark, folder, **tables):
    catalog = create_catalog(spark, str(folder))
    catalog.commit(
        *(
            Replace(name, make_table_df(spark, name, tables.get(name, [])))
            for name in CATALOG_TABLES
        )
    )
    return catalog


def write_files(folder, contents):
    """Write a mapping of relative paths to bytes as files under ``folder``, and return ``folder``."""
    for relative_path, content in contents.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content)
    return folder


def run_command(spark, *args):
    with mock.patch.object(cli, "get_session", return_value=spark):
        assert cli.main([str(arg) for arg in args]) == 0


@contextmanager
def assert_shuffle_rows_below(spark, limit):
    """Assert that the block's Spark jobs write at least one but fewer than ``limit`` shuffle records in total."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    assert 0 < sum(attempt.shuffleWriteRecords() for attempt in attempts) < limit


def values(df, *cols):
    """Collect the given columns, sorted with NULLs first. Return scalars for one column, otherwise tuples."""
    sorted_rows = df.select(*cols).orderBy(*cols).collect()
    return [row[0] if len(cols) == 1 else tuple(row) for row in sorted_rows]


def list_local_files(location, pattern="*.csv"):
    return sorted(Path(location.removeprefix("file:")).glob(pattern))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(f"{value:.11g}") if isinstance(value, float) else value


def bag(rows):
    """Convert a DataFrame or list of tuples to a multiset of normalized rows for order-insensitive comparison."""
    if hasattr(rows, "toArrow"):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    actual, expected = bag(actual), bag(expected)
    differences = {
        "surplus": list(actual - expected)[:3],
        "missing": list(expected - actual)[:3],
    }
    assert differences == {"surplus": [], "missing": []}


def assert_matches_sql(df, data_dir, sql):
    expected_cols, expected_rows = run_sql(data_dir, sql)
    assert expected_rows, "the data gives this query nothing to do"
    assert df.columns == expected_cols
    assert_same_rows(df, expected_rows)
