"""Predict approval of planned deletions from past review decisions, to prioritize the review queue."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.functions.catalog import flag
from cratewise.functions.paths import file_name, separator_count, resolve_separator
from cratewise.models.linear import fit_and_save, categorical_feature
from cratewise.operators.approvals import get_latest_decisions
from cratewise.operators.planning import is_flagged
from cratewise.sources.catalog import Catalog
from cratewise.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def with_features(
    plan: DataFrame, entries: DataFrame, sep: str | None = None
) -> DataFrame:
    """Build features for flagged plan rows from each file's location, attributes and relation to the retained copy."""
    files = entries.select(F.col("id").alias("entry_id"), "parent_path", "name", "ext")
    file_sep, keeper_sep = (
        resolve_separator(F.col(path_col), sep)
        for path_col in ("full_path", "keeper_path")
    )
    features = F.array(
        categorical_feature("library", "library_id"),
        categorical_feature(
            "top_folder",
            F.lower(F.split_part("parent_path", F.lit(file_sep), F.lit(1))),
        ),
        categorical_feature("depth", separator_count(F.col("parent_path"), file_sep)),
        categorical_feature("ext", "ext"),
        categorical_feature(
            "size_digits", F.length(F.col("size_bytes").cast("string"))
        ),
        categorical_feature("group_size_bits", F.length(F.bin("group_size"))),
        categorical_feature("keeper_library", "keeper_library_id"),
        categorical_feature(
            "keeper_in_same_library", F.col("keeper_library_id") == F.col("library_id")
        ),
        categorical_feature(
            "keeper_has_same_name",
            file_name(F.col("keeper_path"), keeper_sep) == F.col("name"),
        ),
    )
    return (
        plan.filter(is_flagged())
        .join(files, "entry_id")
        .select("entry_id", features.alias("traits"))
    )


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the probability of approval, to the output of ``with_features``."""
    approval_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(features).select(
        *features.columns, approval_probability.alias("score")
    )


def suggest_approvals(
    catalog: Catalog, actions: DataFrame, test_from: datetime, sep: str | None = None
) -> DataFrame:
    """Score every flagged row of the stored plan and write to ``approval_suggestions``. The plan isn't modified.

    Decisions before ``test_from`` train a logistic regression; the rest are held out for evaluation. The catalog's
    ``approval_model`` mark stores the saved model's path and metrics. Unless the training set contains both approvals
    and rejections, no model is trained and every score is 0.5.
    """
    with scratch_scope(catalog.spark):
        labels = get_latest_decisions(actions).select(
            "entry_id",
            F.when(F.col("acted_at") < test_from, "train")
            .otherwise("test")
            .alias("data_split"),
            flag(F.col("verdict") == "approve").alias("label"),
        )
        features = with_features(catalog.plan, catalog.entries, sep)
        dataset = materialize(
            features.join(labels, "entry_id", "left").fillna("unlabeled", "data_split")
        )
        train_counts, test_counts = _label_counts(dataset)
        model_path = catalog.new_folder("approval_model") if all(train_counts) else None
        if model_path:
            estimator = LogisticRegression(maxIter=50, tol=1e-4)
            scored = score(
                dataset,
                fit_and_save(
                    dataset, sum(train_counts), estimator, model_path, ridge=10.0
                ),
            )
        else:
            scored = dataset.withColumn("score", F.lit(0.5))
        suggestions = catalog.stage(
            "approval_suggestions",
            scored.select("entry_id", "data_split", "label", "score"),
        )
    held_out = suggestions.read(catalog.spark).filter(F.col("data_split") == "test")
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(held_out)
        if all(test_counts)
        else None
    )
    metadata = {
        "path": model_path,
        "train_rows": sum(train_counts),
        "test_rows": sum(test_counts),
        "test_auc": auc,
    }
    catalog.commit(suggestions, marks={"approval_model": metadata})
    log.info("Approval model: %s", metadata)
    return catalog.read("approval_suggestions")


def _label_counts(dataset: DataFrame) -> list[list[int]]:
    """Return ``[rejections, approvals]`` counts for the train and test splits."""
    counts = {
        (split, label): count
        for split, label, count in dataset.groupBy("data_split", "label")
        .count()
        .collect()
    }
    return [
        [counts.get((split, label), 0) for label in (0, 1)]
        for split in ("train", "test")
    ]
