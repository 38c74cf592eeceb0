"""Validate approximate queries against exact results and models against holdout data."""

import math
import random
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from cratewise.models import approval, linear, unpacked_size
from cratewise.operators import estimates
from cratewise.operators.duplicates import compute_duplicate_savings
from cratewise.queries import estimates as queries
from cratewise.queries.cleanup_sql import LATEST_DECISIONS, PLAN_ROWS
from cratewise.queries.collection import (
    create_planned_catalog,
    read_table,
    create_working_catalog,
)
from cratewise.queries.fragments_sql import IS_HASHED
from cratewise.sources.store import rebuild_table
from tests.helpers import (
    NEW_YEAR,
    assert_matches_sql,
    make_entry,
    make_catalog,
    make_member,
    run_sql,
    values,
)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_content_is_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT coalesce(library_id::VARCHAR, 'all'), count(*), count(DISTINCT (size_bytes, hash_value))
            FROM file_entries WHERE {IS_HASHED} GROUP BY ROLLUP (library_id)""",
    )
    actual = {
        row.scope: row
        for row in queries.approx_distinct_content(spark, data_dir).collect()
    }
    assert len(actual) == len(exact)
    for scope, file_count, distinct_count in exact:
        assert actual[scope].distinct_estimate == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )
        assert actual[scope].distinct_estimate <= actual[scope].file_count == file_count


def test_sketches_merge_across_library_subsets(spark, large_dir):
    sketches_df = estimates.build_content_sketches(
        read_table(spark, large_dir, "file_entries")
    )
    sql = f"SELECT count(DISTINCT (size_bytes, hash_value)) FROM file_entries WHERE {IS_HASHED} AND library_id < 4"
    ((exact,),) = run_sql(large_dir, sql)[1]
    assert estimates.estimate_distinct_contents(
        sketches_df, [1, 2, 3]
    ).first().distinct_estimate == pytest.approx(exact, rel=0.05)
    assert tuple(estimates.estimate_distinct_contents(sketches_df, []).first()) == (
        0,
        0,
    )


@pytest.mark.parametrize(
    "size",
    ["1000L", "content * content", "if(content % 400000 = 1, 1e12, content % 100)"],
)
def test_estimated_savings_are_within_tolerance_on_skewed_data(spark, size):
    contents_df = spark.range(2_000_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1100000) AS content"
    )
    entries_df = contents_df.selectExpr(
        "0 AS is_dir", f"bigint({size}) AS size_bytes", "string(content) AS hash_value"
    )
    exact = compute_duplicate_savings(entries_df).first()
    estimate = estimates.estimate_duplicate_savings(entries_df).first()
    assert estimate[:2] == exact[:2]
    assert (
        abs(estimate.redundant_files_estimate - exact.redundant_files)
        < 0.015 * exact.file_count
    )
    assert (
        abs(estimate.redundant_bytes_estimate - exact.redundant_bytes)
        < 0.015 * exact.total_bytes
    )


def test_estimated_savings_are_exact_for_small_catalog(spark, odd_dir):
    exact = compute_duplicate_savings(
        read_table(spark, odd_dir, "file_entries")
    ).first()
    assert tuple(queries.approx_duplicate_savings(spark, odd_dir).first()) == exact[:4]


def test_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT coalesce(ext, ''), list(size_bytes ORDER BY size_bytes)
           FROM file_entries WHERE is_dir = 0 AND size_bytes IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row.ext: row for row in queries.approx_size_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(exact)
    for ext, sizes in exact:
        assert actual[ext].file_count == len(sizes)
        tolerance = 0.005 * len(sizes) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(sizes, actual[ext][name]) + 1
            max_rank = bisect_right(sizes, actual[ext][name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sizes)
                <= max_rank + tolerance
            )


def test_approval_model_predicts_holdout_without_label_leakage(spark, large_dir):
    catalog = create_planned_catalog(spark, large_dir)
    actions_df = read_table(spark, large_dir, "review_actions")
    original_plan = catalog.tables["delete_plan"]
    scored_df = approval.suggest_approvals(
        catalog, actions_df, queries.DECISIONS_HOLDOUT_START, "\\"
    )
    labels_sql = f"""
        SELECT entry_id, CASE WHEN acted_at < '2024-08-10' THEN 'train' WHEN acted_at IS NULL THEN 'unlabeled'
                              ELSE 'test' END AS data_split, (verdict = 'approve')::INT AS label
        FROM ({PLAN_ROWS}) LEFT JOIN ({LATEST_DECISIONS}) USING (entry_id) WHERE delete_flag = 1"""
    assert_matches_sql(scored_df.drop("score"), large_dir, labels_sql)
    assert catalog.tables["delete_plan"] == original_plan

    rejected, approved = (
        values(scored_df.filter(f"data_split = 'test' AND label = {label}"), "score")
        for label in (0, 1)
    )
    auc = (
        mean(
            bisect_left(rejected, score) + bisect_right(rejected, score)
            for score in approved
        )
        / 2
        / len(rejected)
    )
    report = catalog.marks["approval_model"]
    assert auc >= 0.72 and report["test_auc"] == pytest.approx(auc, abs=0.005)

    features_df = approval.with_features(catalog.plan, catalog.entries, "\\")
    reloaded_scores_df = approval.score(features_df, PipelineModel.load(report["path"]))
    assert values(reloaded_scores_df, "entry_id", "score") == values(
        scored_df, "entry_id", "score"
    )

    is_holdout_approval = (F.col("acted_at") >= queries.DECISIONS_HOLDOUT_START) & (
        F.col("verdict") == "approve"
    )
    flipped_df = actions_df.withColumn(
        "verdict", F.when(is_holdout_approval, "reject").otherwise(F.col("verdict"))
    ).repartition(5)
    rescored_df = approval.suggest_approvals(
        catalog, flipped_df, queries.DECISIONS_HOLDOUT_START, "\\"
    )
    assert values(rescored_df, "entry_id", "score") == values(
        scored_df, "entry_id", "score"
    )


def test_model_prunes_unused_hash_buckets_without_changing_scores(spark, tmp_path):
    df = spark.range(900).select(
        F.col("id").alias("entry_id"),
        F.array(
            linear.categorical_feature("folder", F.expr("id DIV 2")),
            linear.categorical_feature("ext", F.expr("id % 3")),
        ).alias("traits"),
        F.expr("int(id % 3 = 0 OR id % 7 = 0) AS label"),
        F.expr("IF(id < 400, 'train', 'test') AS data_split"),
    )
    regression = LogisticRegression(maxIter=10)
    model = linear.fit_and_save(df, 400, regression, str(tmp_path / "model"), ridge=1.0)
    assert model.stages[-1].numFeatures <= 203

    hashing_tf = HashingTF(
        numFeatures=4096, binary=True, inputCol="traits", outputCol="features"
    )
    unpruned_model = Pipeline(stages=[hashing_tf, regression]).fit(
        df.filter("data_split = 'train'")
    )
    scores, expected = (
        dict(values(approval.score(df, fitted), "entry_id", "score"))
        for fitted in (model, unpruned_model)
    )
    assert scores == pytest.approx(expected, abs=1e-9)


def test_approval_scores_are_constant_with_single_class_labels(spark, odd_dir):
    approvals_df = read_table(spark, odd_dir, "review_actions").filter(
        "verdict = 'approve'"
    )
    scored_df = approval.suggest_approvals(
        create_planned_catalog(spark, odd_dir),
        approvals_df,
        queries.DECISIONS_HOLDOUT_START,
    )
    assert set(values(scored_df, "score")) == {0.5}


def test_unpacked_size_model_beats_baseline_on_holdout(spark, large_dir):
    catalog = create_working_catalog(spark, large_dir)
    sizes_df = unpacked_size.estimate_unpacked_sizes(
        catalog, queries.ARCHIVES_HOLDOUT_START
    )
    labels_sql = """
        SELECT id AS entry_id, CASE WHEN known_bytes IS NULL THEN 'unlabeled'
                                    WHEN mtime >= epoch(DATE '2022-01-01') THEN 'test' ELSE 'train' END AS data_split,
               known_bytes
        FROM file_entries LEFT JOIN (
            SELECT library_id, archive_full_path AS full_path, sum(member_size) AS known_bytes
            FROM archive_members GROUP BY ALL HAVING known_bytes > 0
        ) USING (library_id, full_path) WHERE is_archive = 1 AND is_dir = 0 AND size_bytes > 0"""
    assert_matches_sql(
        sizes_df.select("entry_id", "data_split", "known_bytes"), large_dir, labels_sql
    )
    holdout_rows = sizes_df.filter("data_split = 'test'").collect()
    model_error, baseline_error = (
        mean(
            abs(math.log(row[prediction_col] / row.known_bytes)) for row in holdout_rows
        )
        for prediction_col in ("estimated_bytes", "size_bytes")
    )
    report = catalog.marks["unpacked_size_model"]
    assert model_error <= 0.6 * baseline_error
    assert (report["test_error"], report["plain_guess_error"]) == pytest.approx(
        (model_error, baseline_error)
    )


def test_unpacked_size_model_learns_high_cardinality_name_tokens(spark, tmp_path):
    rng, archives, members = random.Random(1), [], []
    for _ in range(3_000):
        token = "".join(rng.choices("abcdefgh", k=9))
        ratio = math.exp(rng.uniform(-2, 2))
        for mtime in (0.0, 0.0, 0.0, 0.0, 0.0, 2e9):
            archives.append(
                make_entry(
                    len(archives),
                    f"{len(archives)}/{token}.zip",
                    10**6,
                    is_archive=1,
                    mtime=mtime,
                )
            )
            members.append(
                make_member(
                    len(members), archives[-1]["full_path"], "x", int(ratio * 10**6)
                )
            )
    catalog = make_catalog(
        spark, tmp_path, file_entries=archives, archive_members=members
    )
    unpacked_size.estimate_unpacked_sizes(catalog, NEW_YEAR)
    report = catalog.marks["unpacked_size_model"]
    assert report["test_error"] < 0.3 * report["plain_guess_error"]


def test_unpacked_size_falls_back_to_packed_size_without_archive_members(
    spark, odd_dir
):
    catalog = create_working_catalog(spark, odd_dir)
    rebuild_table(catalog, "archive_members", catalog.members.limit(0))
    sizes_df = unpacked_size.estimate_unpacked_sizes(
        catalog, queries.ARCHIVES_HOLDOUT_START
    )
    assert (
        values(sizes_df, "entry_id", "estimated_bytes")
        == values(sizes_df, "entry_id", "size_bytes")
        != []
    )


def test_models_handle_edge_case_rows(spark, odd_dir):
    assert all(
        0 <= score <= 1
        for score in values(queries.approval_suggestions(spark, odd_dir), "score")
    )
    sizes = values(queries.unpacked_size_estimate(spark, odd_dir), "estimated_bytes")
    assert all(0 < size < math.inf for size in sizes)
