"""Tests for the table store, scratch space and the CSV dialect."""

import csv
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from cratewise.schemas import columns
from cratewise.sources.store import (
    ConcurrentCommitError,
    Export,
    Merge,
    MissingTableError,
    MergeOnRead,
    Replace,
    Store,
    compact_table,
    export_table,
    build_upsert,
)
from cratewise.workspace import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    create_small_df,
)
from tests.helpers import (
    list_local_files,
    run_command,
    override_conf,
    fail_before_commit,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "odd [name] {%20} 音*"))


def test_commit_is_atomic_across_tables(spark, store):
    store.commit(
        Replace("a", spark.range(1)), Export("b", spark.range(1)), marks={"step": 1}
    )
    with fail_before_commit():
        store.commit(
            Replace("a", spark.range(2)), Export("b", spark.range(2)), marks={"step": 2}
        )
    with pytest.raises(Exception, match="broken"):
        store.commit(
            Replace("a", spark.range(3)),
            Export("b", spark.range(3).filter("raise_error('broken') IS NULL")),
        )
    reopened = Store(spark, store.path)
    assert (reopened.read("a").count(), reopened.read("b").count(), reopened.marks) == (
        1,
        1,
        {"step": 1},
    )


def test_every_version_stays_readable(spark, store):
    store.commit(Replace("a", spark.range(1)))
    store.commit(Replace("a", spark.range(2)))
    assert Store(spark, store.path, version=1).read("a").count() == 1
    reader = Store(spark, store.path)
    for version in range(3, 20):
        store.commit(marks={"version": version})
        assert Store(spark, store.path).marks == {"version": version}
    reader.refresh()
    assert reader.version == 19


def test_stale_writer_raises_concurrent_commit_error(spark, store):
    stale_writer = Store(spark, store.path)
    store.commit(Replace("a", spark.range(1)))
    with pytest.raises(ConcurrentCommitError):
        stale_writer.commit(Replace("a", spark.range(2)))
    assert Store(spark, store.path).read("a").count() == 1


def test_invalid_operations_raise_descriptive_errors(spark, store):
    with pytest.raises(MissingTableError, match="no table 'a'"):
        store.read("a")
    with pytest.raises(ValueError, match="only once"):
        store.commit(Replace("a", spark.range(1)), Merge("a", add=spark.range(1)))


def test_merge_rewrites_only_affected_files(spark, store):
    store.commit(
        Replace("a", spark.range(0, 40, 1, 4).selectExpr("id", "'old' AS state"))
    )
    base_files = set(store.read("a").inputFiles())
    store.commit(
        build_upsert(
            "a", spark.range(38, 42, 1, 1).selectExpr("id", "'new' AS state"), ["id"]
        )
    )
    assert values(store.read("a"), "id", "state") == [
        (key, "new" if key >= 38 else "old") for key in range(42)
    ]
    assert len(base_files & set(store.read("a").inputFiles())) == 3
    store.commit(Merge("a", drop=spark.range(5)))
    assert values(store.read("a"), "id") == list(range(5, 42))
    assert store.obsolete_folders() == []

    assert len(compact_table(store, "a").inputFiles()) == 1
    assert values(store.read("a"), "id") == list(range(5, 42))
    assert (
        len(store.obsolete_folders()) == 3
        and store.location("a") not in store.obsolete_folders()
    )


def test_merge_on_read_does_not_rewrite_base_files(spark, store):
    def make_batch_df(keys, state):
        return keys.selectExpr(
            "nullif(id, 0) AS id", f"{state} AS state", "md5(string(id)) AS filler"
        )

    store.commit(
        MergeOnRead("a", make_batch_df(spark.range(0, 20_000, 1, 4), 0), ["id"])
    )
    base_files = set(store.read("a").inputFiles())
    for batch in range(1, 7):
        store.commit(
            MergeOnRead(
                "a",
                make_batch_df(spark.range(0, 30_000, 1_000 * batch, 1), batch),
                ["id"],
            )
        )
        assert base_files < set(store.read("a").inputFiles())
    expected = dict.fromkeys(range(20_000), 0)
    expected |= {
        key: batch for batch in range(1, 7) for key in range(0, 30_000, 1_000 * batch)
    }
    expected = [(key or None, state) for key, state in sorted(expected.items())]
    assert values(Store(spark, store.path).read("a"), "id", "state") == expected
    with pytest.raises(ValueError, match="Compact"):
        store.commit(Merge("a", drop=spark.range(5)))
    assert values(compact_table(store, "a"), "id", "state") == expected


def test_merge_on_read_writes_only_deltas_and_returns_latest_rows_per_key(spark, store):
    for batch in range(12):
        batch_df = spark.range(500 * batch, 500 * batch + 1_000, 1, 1).selectExpr(
            "id DIV 2 AS id", f"{batch} AS state"
        )
        store.commit(MergeOnRead("a", batch_df, ["id"]))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_local_files(store.path, "a/*/*.parquet")
        )
        == 12_000
    )
    expected = sorted([(key, min(key // 250, 11)) for key in range(3_250)] * 2)
    assert values(Store(spark, store.path).read("a"), "id", "state") == expected
    run_command(spark, "compact", store.path, "a")
    store.refresh()
    assert (
        values(store.read("a"), "id", "state") == expected
        and len(store.describe("a").paths) == 1
    )


def test_csv_round_trips_special_characters_in_spark_and_python(spark, store):
    texts = ["a,b", '"', 'a""b', "a\\", '\\"', " a ", "\t", "a\nb", "a\r\nb", "\r"]
    texts += ["#a", "\ufeffa", "\0a", "NULL", "雨😀"]
    df = create_small_df(
        spark, [(text, text) for text in texts], columns(first="string", last="string")
    )
    assert values(export_table(store, "texts", df), "first", "last") == sorted(
        zip(texts, texts)
    )
    parsed_rows = []
    for part in list_local_files(store.location("texts")):
        with part.open(newline="", encoding="utf-8") as text:
            parsed_rows += [(row["first"], row["last"]) for row in csv.DictReader(text)]
    assert parsed_rows == list(zip(texts, texts))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "bystander").write_text("kept")
    with override_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_conf(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            outer_df = materialize(spark.range(3))
            with scratch_scope(spark) as scratch_dir:
                assert scratch_dir in materialize(spark.range(3)).inputFiles()[0]
    assert tmp_path in Path(scratch_dir).parents and not Path(scratch_dir).exists()
    assert outer_df.count() == 3 and (tmp_path / "bystander").exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
