"""Streaming jobs match their batch results despite out-of-order input and failures before and after a commit."""

from datetime import timedelta
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from cratewise.operators.integrity import compute_library_totals
from cratewise.plans.maintenance import audit_catalog
from cratewise.queries import streams_sql
from cratewise.queries.collection import read_table
from cratewise.schemas import SCAN_SIGHTINGS, TABLES
from cratewise.sources.catalog import create_catalog
from cratewise.sources.hadoop import HadoopPath
from cratewise.sources.store import Store
from cratewise.streaming import deletions, imports, scans
from cratewise.streaming.runner import read_stream, filter_by_key_range
from tests.helpers import NEW_YEAR, Stopped, assert_matches_sql, override_conf, values

BATCH_COUNT = 4


class FileStreamFeeder:
    """Stream the randomly ordered rows of the edge-case tables, one file per micro-batch."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.arrived = 0

    def stream(self, table):
        rows = pq.read_table(f"{self.data_dir}/{table}.parquet")
        folder = self.folder / f"{table}, [arriving]"
        folder.mkdir(exist_ok=True)
        for batch in range(self.arrived):
            if not (folder / f"{batch}.parquet").exists():
                pq.write_table(
                    rows.take(list(range(batch, len(rows), BATCH_COUNT))),
                    folder / f"{batch}.parquet",
                )
        return read_stream(self.spark, folder, TABLES[table], files_per_batch=1)

    def entries(self):
        return read_table(self.spark, self.data_dir, "file_entries")


def run_with_restarts(spark, data_dir, folder, start_query):
    """Run a job four times as its input grows, injecting one failure just before a commit and one just after."""
    feeder = FileStreamFeeder(spark, data_dir, folder)
    original_publish = HadoopPath.publish_text

    def run():
        catalog = create_catalog(spark, folder / "store")
        with override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
            start_query(feeder, catalog).awaitTermination()
        return catalog

    def publish_then_fail(path, text):
        original_publish(path, text)
        raise Stopped

    feeder.arrived = 1
    run()
    feeder.arrived = 3
    for failing_publish in (mock.Mock(side_effect=Stopped), publish_then_fail):
        with mock.patch.object(HadoopPath, "publish_text", failing_publish):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run()
    feeder.arrived = BATCH_COUNT
    return run()


JOBS = {
    "file_state": (
        lambda feeder, store: scans.track_file_state(
            feeder.stream("scan_sightings"), store
        ),
        streams_sql.STREAM_FILE_STATE,
    ),
    "scan_progress": (
        lambda feeder, store: scans.track_scan_progress(
            feeder.stream("scan_sightings"), store
        ),
        streams_sql.STREAM_SCAN_PROGRESS,
    ),
    "duplicate_alerts": (
        lambda feeder, store: scans.alert_new_duplicates(
            feeder.stream("scan_sightings"), feeder.entries(), store
        ),
        streams_sql.STREAM_NEW_DUPLICATES,
    ),
    "freed_space": (
        lambda feeder, store: deletions.track_freed_space(
            feeder.stream("deletion_log"), feeder.entries(), store
        ),
        streams_sql.STREAM_FREED_SPACE,
    ),
    "approval_outcomes": (
        lambda feeder, store: deletions.track_approvals(
            *map(feeder.stream, ["review_actions", "deletion_log"]), store
        ),
        streams_sql.STREAM_APPROVAL_FOLLOW_UP,
    ),
}


@pytest.mark.parametrize("table", JOBS)
def test_stream_output_is_exactly_once_across_restarts(spark, odd_dir, tmp_path, table):
    start_query, sql = JOBS[table]
    assert_matches_sql(
        run_with_restarts(spark, odd_dir, tmp_path, start_query).read(table),
        odd_dir,
        sql,
    )
    assert "RocksDB" in (tmp_path / "store/_streams" / table / "offsets/0").read_text()


def test_batch_key_range_is_pushed_down_to_catalog_scan(spark, odd_dir, capsys):
    entries = read_table(spark, odd_dir, "file_entries")
    ids = values(entries, "id")[5:9]
    filtered_df = filter_by_key_range(
        entries, entries.where(entries.id.isin(ids[0], ids[-1])), "id"
    )
    assert values(filtered_df, "id") == ids
    filtered_df.explain("formatted")
    assert (
        f"GreaterThanOrEqual(id,{ids[0]}), LessThanOrEqual(id,{ids[-1]})"
        in capsys.readouterr().out
    )
    assert filter_by_key_range(entries, entries.limit(0), "id").isEmpty()


def test_streaming_imports_are_loaded_exactly_once(spark, odd_dir, tmp_path):
    def start_query(feeder, catalog):
        return imports.load_arriving_imports(feeder.stream("csv_imports"), catalog)

    catalog = run_with_restarts(spark, odd_dir, tmp_path, start_query)
    outcomes = catalog.read("imports").select("import_id", "status", "library_id")
    actual = outcomes.join(
        compute_library_totals(catalog.libraries, catalog.entries, catalog.members),
        "library_id",
        "full",
    )
    assert_matches_sql(
        actual.drop("library_id", "first_entry_id").fillna(0),
        odd_dir,
        streams_sql.STREAM_CSV_IMPORTS,
    )
    quarantined_ids = set(values(catalog.read("import_faults"), "import_id"))
    assert quarantined_ids == set(
        values(outcomes.where("status = 'failed'"), "import_id")
    )
    audit_catalog(catalog)


def test_scan_progress_drops_events_older_than_watermark(spark, tmp_path):
    def send_event(sighting_id, days):
        row = {
            "sighting_id": sighting_id,
            "library_id": 1,
            "scan_no": 1,
            "seen_at": NEW_YEAR + timedelta(days),
        }
        pq.write_table(
            pa.Table.from_pylist([row], to_arrow_schema(SCAN_SIGHTINGS.toNullable())),
            tmp_path / "draft",
        )
        (tmp_path / "draft").rename(tmp_path / "in" / f"{sighting_id}.parquet")
        query.processAllAvailable()

    (tmp_path / "in").mkdir()
    store = Store(spark, tmp_path / "store")
    sightings = read_stream(spark, tmp_path / "in", SCAN_SIGHTINGS)
    query = scans.track_scan_progress(
        sightings, store, max_lateness="2 days", every="100 milliseconds"
    )
    try:
        for sighting_id, days in enumerate([10, 9, 0]):
            send_event(sighting_id, days)
    finally:
        query.stop()
    assert values(
        store.read("scan_progress").selectExpr("day(window_start) AS day"), "day"
    ) == [10, 11]
