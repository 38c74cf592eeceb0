"""Tests for incremental catalog updates: rescan reconciliation, plan updates, and planning from the bucketed index."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cratewise.algorithms import reconciliation
from cratewise.operators import duplicates, rescans
from cratewise.operators.approvals import ApprovalRule
from cratewise.operators.preferences import Preference
from cratewise.plans import cleanup, maintenance, refreshing, updating
from cratewise.plans.cleanup import CleanupPolicy
from cratewise.schemas import FILE_ENTRIES, conform_to_schema
from cratewise.sources.catalog import Catalog
from cratewise.sources.content_index import (
    ContentIndex,
    build_content_index,
    current_content_index,
)
from cratewise.sources.store import Merge, Replace, build_upsert
from cratewise.workspace import materialize
from tests.helpers import (
    NEW_YEAR,
    assert_same_rows,
    make_entry,
    make_table_df,
    make_library,
    make_catalog,
    run_command,
    override_conf,
    assert_shuffle_rows_below,
    fail_before_commit,
    values,
)

POLICY = CleanupPolicy([Preference(1, "/aa/3")], [ApprovalRule("all", root="/aa")])
DECISION_COLUMNS = [
    "entry_id",
    "hash_value",
    "rn",
    "group_size",
    "safety_status",
    "delete_flag",
    "keeper_path",
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ROW_COUNT = 60_000


def make_sightings_df(spark, files):
    return make_table_df(
        spark, "scan_sightings", [{**file, "scan_no": 1} for file in files]
    )


def apply_review_decision(catalog, entry_id, verdict):
    action = {
        "action_id": entry_id,
        "entry_id": entry_id,
        "verdict": verdict,
        "acted_at": NEW_YEAR,
    }
    cleanup.merge_decisions(
        catalog, make_table_df(catalog.spark, "review_actions", [action])
    )


def assert_matches_rebuild(catalog):
    assert_same_rows(
        catalog.plan.select(*DECISION_COLUMNS),
        POLICY.plan(catalog.entries, catalog.libraries).select(*DECISION_COLUMNS),
    )


@pytest.fixture
def large_catalog(spark, tmp_path):
    """Build a catalog with 100 files per folder. One third of the files are empty; the rest form duplicate pairs."""
    files_df = spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "id",
        "1 AS library_id",
        "string(id DIV 100) AS parent_path",
        "string(id) AS name",
        "concat_ws('/', '/aa', parent_path, name) AS full_path",
        "0 AS is_dir",
        "0 AS is_archive",
        "least(id % 3, 1) AS size_bytes",
        "1 AS mtime",
        "IF(size_bytes = 0, 'empty', string(id DIV 3)) AS hash_value",
    )
    catalog = make_catalog(
        spark, tmp_path / "it's [large]", libraries=[make_library(1, "/aa")]
    )
    catalog.commit(Replace("file_entries", conform_to_schema(files_df, FILE_ENTRIES)))
    return catalog


def test_update_preserves_reviews_only_for_unchanged_groups(spark, tmp_path):
    digests = [
        "same",
        "same",
        "same",
        "grown",
        "grown",
        "touched",
        "touched",
        "ended",
        "ended",
        "single",
    ]
    files = [
        make_entry(entry_id, f"f{entry_id}", digest=digest, mtime=1.0)
        for entry_id, digest in enumerate(digests, 1)
    ]
    catalog = make_catalog(
        spark, tmp_path, libraries=[make_library(1, "/aa")], file_entries=files
    )
    cleanup.ensure_plan(catalog, POLICY)
    apply_review_decision(catalog, 3, "reject")
    apply_review_decision(catalog, 5, "approve")
    cleanup.merge_outcomes(
        catalog,
        make_table_df(
            spark, "deletion_log", [{"event_id": 1, "entry_id": 2, "error_msg": "busy"}]
        ),
    )
    original_plan_df = catalog.plan

    files[5]["mtime"] = 2.0
    new_files = [
        make_entry(0, "new", digest="grown"),
        make_entry(0, "twin", digest="single"),
        make_entry(0, "longer", 2, "same"),
    ]
    refreshing.merge_rescans(
        catalog, make_sightings_df(spark, [*files[:7], *files[8:], *new_files])
    )
    with fail_before_commit():
        updating.update_plan(catalog, POLICY)
    assert_same_rows(Catalog(spark, catalog.path).plan, original_plan_df)

    updated_plan_df = updating.update_plan(catalog, POLICY)
    expected_states = [
        ("ended", "dissolved"),
        ("grown", "replanned"),
        ("single", "new"),
        ("touched", "replanned"),
    ]
    assert (
        values(catalog.read("changed_groups"), "hash_value", "group_state")
        == expected_states
    )
    assert values(catalog.read("withdrawn_approvals"), "entry_id") == [5, 7, 9]
    assert_same_rows(
        updated_plan_df.filter("hash_value = 'same'"),
        original_plan_df.filter("hash_value = 'same'"),
    )
    assert len(set(values(updated_plan_df, "id"))) == 10
    assert_matches_rebuild(catalog)

    version = catalog.version
    (tmp_path / "policy.json").write_text(
        '{"preferences": [{"rank": 1, "folder": "/aa/3"}]}'
    )
    run_command(
        spark, "update-plan", catalog.path, "--policy", tmp_path / "policy.json"
    )
    cleanup.ensure_plan(catalog, POLICY)
    with pytest.raises(updating.PolicyChangedError):
        updating.update_plan(catalog)
    assert Catalog(spark, catalog.path).version == version
    for entry_id in (5, 7):
        apply_review_decision(catalog, entry_id, "approve")
    assert values(catalog.plan.filter("verify_flag = 1"), "entry_id") == [2, 7]


def test_update_matches_full_rebuild_after_various_catalog_changes(spark, tmp_path):
    rng = random.Random(5)

    def make_random_entry(entry_id):
        overrides = {
            "library_id": 1 + entry_id % 3,
            "root": ["/aa", "/bb", "/cc"][entry_id % 3],
            "mtime": rng.random(),
        }
        return make_entry(
            entry_id,
            f"{entry_id % 7}/{entry_id}",
            rng.choice([1, 1, 2]),
            f"h{rng.randrange(70)}",
            **overrides,
        )

    files = [make_random_entry(entry_id) for entry_id in range(200)]
    catalog = make_catalog(
        spark,
        tmp_path,
        libraries=[make_library(1, "/aa"), make_library(2, "/bb")],
        file_entries=files,
    )
    cleanup.rebuild_plan(catalog, POLICY)
    for start_id in (200, 300):
        files = [
            make_random_entry(file["id"]) if rng.random() < 0.03 else file
            for file in rng.sample(files, 195)
        ]
        files += map(make_random_entry, range(start_id, start_id + 5))
        refreshing.merge_rescans(catalog, make_sightings_df(spark, files))
    later_jobs = [
        lambda: None,
        lambda: catalog.commit(
            Merge(
                "libraries",
                add=make_table_df(spark, "libraries", [make_library(3, "/cc")]),
            )
        ),
        lambda: maintenance.reset_catalog(catalog, [2]),
    ]
    for job in later_jobs:
        job()
        updating.update_plan(catalog, POLICY)
        assert_matches_rebuild(catalog)


def test_update_does_not_shuffle_unchanged_groups(spark, large_catalog):
    cleanup.rebuild_plan(large_catalog, POLICY)
    updates_df = large_catalog.entries.filter("id % 7500 = 1").withColumn(
        "hash_value", F.lit("edited")
    )
    large_catalog.commit(build_upsert("file_entries", materialize(updates_df), ["id"]))
    with override_conf(spark, NO_BROADCAST_CONF), assert_shuffle_rows_below(
        spark, ROW_COUNT / 15
    ):
        updating.update_plan(large_catalog, POLICY)
    assert values(large_catalog.read("changed_groups"), "group_state") == [
        "dissolved"
    ] * 8 + ["new"]
    assert_matches_rebuild(large_catalog)


def test_update_rewrites_only_data_files_containing_changed_groups(
    spark, large_catalog
):
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files_before = set(cleanup.rebuild_plan(large_catalog, POLICY).inputFiles())
    large_catalog.commit(Merge("file_entries", drop=spark.range(1, 2)))
    files_after = set(updating.update_plan(large_catalog, POLICY).inputFiles())
    assert len(files_before) >= 8 and len(files_before - files_after) == 1
    assert_matches_rebuild(large_catalog)


def test_rescan_shuffles_only_changed_folders(spark, large_catalog):
    entries_df = large_catalog.entries
    libraries_df = large_catalog.libraries.selectExpr("id AS library_id").hint(
        "broadcast"
    )
    column_updates = {
        "mtime": F.expr("CASE id WHEN 150 THEN 2 WHEN 250 THEN NULL ELSE mtime END"),
        "error_msg": F.expr("IF(id = 350, 'busy', NULL)"),
        "full_path": F.expr("IF(id = 450, '/aa/new/450', full_path)"),
    }
    current_df = materialize(entries_df.filter("id != 50").withColumns(column_updates))
    with override_conf(spark, NO_BROADCAST_CONF), assert_shuffle_rows_below(
        spark, ROW_COUNT / 15
    ):
        labels = (
            rescans.ChangedFolders(entries_df, libraries_df, current_df)
            .labels()
            .collect()
        )
    assert_same_rows(
        labels,
        rescans.build_change_report(rescans.diff_listings(entries_df, current_df)),
    )
    assert sum(row.change_type != "unchanged" for row in labels) == 6


def test_split_by_keys_is_correct_with_undersized_prefilter(spark, monkeypatch):
    monkeypatch.setattr(reconciliation, "_SIEVE_WORDS", 1)
    df = spark.range(500).selectExpr("nullif(id, 0) AS id")
    matched_df, unmatched_df = reconciliation.split_by_keys(
        df, df.filter("id IS NULL OR id < 40")
    )
    assert (values(matched_df, "id"), values(unmatched_df, "id")) == (
        [None, *range(1, 40)],
        list(range(40, 500)),
    )


def test_reconciliation_detects_duplicate_rows_and_null_position_changes(spark):
    old_df, new_df = (
        spark.sql(f"VALUES (0, 1, 1), {rows_sql} AS rows(bucket, a, b)")
        for rows_sql in (
            "(1, 5, NULL), (2, 1, 1), (3, 1, 1)",
            "(1, NULL, 5), (2, 1, 1), (2, 7, 7), (2, 7, 7), (3, 1, 1)",
        )
    )
    assert values(
        reconciliation.find_changed_rows(old_df, new_df, ["bucket"]), "a", "b"
    ) == [(None, 5), (5, None), (7, 7)]


def test_index_finds_duplicates_without_shuffle_and_spreads_hot_key_across_partitions(
    spark, large_catalog
):
    run_command(spark, "index", large_catalog.path)
    large_catalog.refresh()
    index = current_content_index(Catalog(spark.newSession(), large_catalog.path))
    assert set(values(index.hot, "hash_value")) == {"empty"}
    assert_same_rows(
        index.duplicate_keys(), duplicates.duplicate_keys(large_catalog.entries)
    )
    with assert_shuffle_rows_below(spark, 100):
        duplicate_rows = (
            index.duplicate_files().selectExpr("*", "spark_partition_id()").collect()
        )
    assert_same_rows(
        [row[:-1] for row in duplicate_rows],
        duplicates.duplicate_files(large_catalog.entries),
    )
    assert len({row[-1] for row in duplicate_rows if row.hash_value == "empty"}) == 8

    non_skewed_plan_df = POLICY.plan(
        ContentIndex(index.ordinary, None), large_catalog.libraries
    )
    assert not re.search(
        "Exchange (hash|range)",
        non_skewed_plan_df._jdf.queryExecution().executedPlan().toString(),
    )
    cleanup.rebuild_plan(large_catalog, POLICY)
    assert_matches_rebuild(large_catalog)


def test_stale_index_is_ignored_after_file_entries_change(spark, tmp_path):
    catalog = make_catalog(spark, tmp_path, libraries=[make_library(1, "/aa")])
    assert build_content_index(catalog, buckets=2).duplicate_keys().isEmpty()
    catalog.commit(
        Merge(
            "file_entries",
            add=make_table_df(
                spark, "file_entries", [make_entry(1, "a"), make_entry(2, "b")]
            ),
        )
    )
    assert (
        current_content_index(catalog) is None
        and cleanup.rebuild_plan(catalog).count() == 2
    )
