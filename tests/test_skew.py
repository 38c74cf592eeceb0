"""Skew handling returns exact results while splitting a hot key (a third of the rows) across partitions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cratewise.algorithms import skew
from cratewise.algorithms.sequences import assign_ids
from cratewise.algorithms.skew import CountDistinct, SmallGroups
from cratewise.operators import planning
from cratewise.queries.collection import read_tables
from cratewise.workspace import materialize
from tests.helpers import (
    assert_same_rows,
    make_table_df,
    make_library,
    override_conf,
    values,
)

ROW_COUNT = 60_000

# Disable coalescing and broadcast joins so these small tables stay partitioned like large ones on a cluster.
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the keys are "hot", a third are NULL, and the rest form small groups."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.floor(F.col("id") / 10).cast("string")
    )
    return materialize(
        spark.range(0, ROW_COUNT, 1, 8).select(
            "id", key.alias("key"), (F.hash("id") % 50).alias("value")
        )
    )


def max_partition_fraction(rows):
    counts = values(rows.groupBy(F.spark_partition_id()).count(), "count")
    return max(counts) / sum(counts)


def get_final_plan(rows):
    rows.toArrow()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def apply_group_operations(rows, groups):
    rows = groups.aggregate(rows, also_by=["value"], alike=F.count("*"))
    rows = groups.number(rows, [F.desc("value"), "id"], "number")
    rows = groups.running_totals(rows, ["id"], so_far=F.col("value"))
    return groups.aggregate(rows, top=F.max("id"), kinds=CountDistinct("value"))


def test_hot_groups_match_window_results_without_partition_skew(spark, skewed):
    with override_conf(spark, NO_COALESCE_CONF):
        balanced = skew.apply_per_group(skewed, ["key"], apply_group_operations)
        windowed = apply_group_operations(skewed, SmallGroups(["key"]))
        assert_same_rows(balanced, windowed)
        assert max_partition_fraction(balanced.filter("number > 0")) < 0.15
        assert max_partition_fraction(windowed.filter("number > 0")) > 0.33


def test_identical_rows_are_numbered_without_partition_skew(spark):
    identical_df = spark.range(0, ROW_COUNT, 1, 8).selectExpr("id DIV 1000000 AS key")
    with override_conf(spark, NO_COALESCE_CONF):
        numbered = skew.apply_per_group(
            identical_df,
            ["key"],
            lambda rows, groups: groups.number(rows, ["key"], "number"),
        )
        assert values(numbered, "number") == list(range(1, ROW_COUNT + 1))
        assert max_partition_fraction(numbered) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_plain_lookup_join(spark, skewed, how):
    lookup_df = skewed.groupBy("key").count().filter("count <> 3")
    with override_conf(spark, NO_COALESCE_CONF):
        joined = skew.skewed_lookup_join(skewed, lookup_df, ["key"], how)
        assert_same_rows(joined, skew.lookup_join(skewed, lookup_df, ["key"], how))
        assert max_partition_fraction(joined) < 0.2


def test_skewed_lookup_join_matches_int_and_long_keys(spark):
    rows = spark.range(ROW_COUNT).selectExpr("int(id % 2) AS key")
    assert (
        skew.skewed_lookup_join(rows, spark.range(2).toDF("key"), ["key"]).count()
        == ROW_COUNT
    )


def test_aqe_skew_join_applies_to_aggregated_lookup_table(spark, skewed):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_conf(spark, NO_COALESCE_CONF | skew_join_conf):
        assert "skew=true" in get_final_plan(
            skew.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_blocked_join_splits_hot_key_across_partitions(spark):
    left = spark.range(20_000).select(
        F.col("id").alias("a"), (F.col("id") < 5).alias("key")
    )
    right = spark.range(6).select(
        F.col("id").alias("b"), (F.col("id") < 2).alias("key")
    )
    joined = skew.blocked_join(left, right, ["key"])
    assert_same_rows(joined, left.join(right, "key"))
    assert max_partition_fraction(joined) < 0.4


def test_ids_are_consecutive_and_ordered_regardless_of_partitioning(spark):
    numbers = random.Random(0).sample(range(100_000), 5_000)
    rows = spark.createDataFrame(zip(numbers), "number long")
    with override_conf(spark, NO_COALESCE_CONF):
        for num_partitions in (1, 7):
            numbered = assign_ids(
                rows.repartition(num_partitions), ["number"], start=3_000_000_000
            )
            assert values(numbered, "id", "number") == list(
                enumerate(sorted(numbers), 3_000_000_000)
            )
    assert values(assign_ids(rows), "id") == list(range(1, 5_001))
    assert assign_ids(rows.limit(0), ["number"]).isEmpty()


def test_cleanup_plan_splits_hot_hash_across_partitions(spark, skewed):
    entries = skewed.selectExpr(
        "id",
        "1L AS library_id",
        "string(id) AS full_path",
        "string(value) AS parent_path",
        "'f' AS name",
        "0 AS is_dir",
        "7L AS size_bytes",
        "key AS hash_value",
    )
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = planning.plan_cleanup(
            entries, make_table_df(spark, "libraries", [make_library(1, "/aa")])
        )
        assert values(plan.filter("hash_value = 'hot'"), "rn") == list(
            range(1, ROW_COUNT // 3 + 1)
        )
        assert max_partition_fraction(plan.filter("safety_status = 'OK'")) < 0.15


def test_duplicate_detection_ranking_and_planning_share_one_shuffle(spark, sample_dir):
    tables = read_tables(
        spark, sample_dir, "file_entries", "libraries", "folder_preferences"
    )
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        physical_plan = get_final_plan(planning.plan_cleanup(*tables, sep="\\"))
    assert re.findall(r"\bExchange (\w+\(\w+)", physical_plan) == [
        "hashpartitioning(hash_value"
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan)
    assert "EqualTo(is_dir,0)" in physical_plan and "mtime" not in physical_plan
