"""Estimate unpacked archive sizes with a model trained on the archives whose members are listed."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.catalog import ARCHIVE_KEY, FILE_KEY, is_file
from cratewise.functions.paths import stem
from cratewise.models.linear import (
    fit_and_save,
    categorical_feature,
    extract_distinct_words,
)
from cratewise.sources.catalog import Catalog
from cratewise.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# No ratio of two sizes exceeds e^44. Clamping predictions to this bound keeps every estimate finite.
_MAX_LOG_RATIO = 44.0


def with_features(entries: DataFrame) -> DataFrame:
    """Return the non-empty archives with features built from their extension and the words in their name.

    A word such as "session" hints at the contents, whose compression ratio depends on the format, so each word
    is also crossed with the extension.
    """
    name_words = extract_distinct_words(stem(F.col("name")))
    features = F.concat(
        F.array(categorical_feature("ext", "ext")),
        F.transform(name_words, lambda word: categorical_feature("word", word)),
        F.transform(
            name_words, lambda word: categorical_feature("ext_word", "ext", word)
        ),
    )
    archives = entries.filter(
        is_file() & (F.col("is_archive") == 1) & (F.col("size_bytes") > 0)
    )
    return archives.select(
        F.col("id").alias("entry_id"),
        *FILE_KEY,
        "size_bytes",
        "mtime",
        features.alias("traits"),
    )


def predict_unpacked_bytes(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``estimated_bytes`` to the output of ``with_features``."""
    log_ratio = F.greatest(
        F.least("prediction", F.lit(_MAX_LOG_RATIO)), F.lit(-_MAX_LOG_RATIO)
    )
    unpacked_bytes = F.col("size_bytes") * F.exp(log_ratio)
    return model.transform(features_df).select(
        *features_df.columns, unpacked_bytes.alias("estimated_bytes")
    )


def estimate_unpacked_sizes(catalog: Catalog, test_from: datetime) -> DataFrame:
    """Estimate each archive's unpacked size and write the results to ``unpacked_sizes``.

    A ridge regression predicts the log ratio of unpacked to packed size. Listed archives older than
    ``test_from`` form the training set and newer ones the test set. The catalog mark ``unpacked_size_model`` stores
    the saved model's path, its mean absolute log error, and the error of a baseline that predicts the packed size.
    """
    with scratch_scope(catalog.spark):
        known_sizes = (
            catalog.members.groupBy(*ARCHIVE_KEY)
            .agg(F.sum("member_size"))
            .toDF(*FILE_KEY, "known_bytes")
        )
        split = (
            F.when(F.col("known_bytes").isNull(), "unlabeled")
            .when(F.col("mtime") >= test_from.timestamp(), "test")
            .otherwise("train")
        )
        archives = lookup_join(
            with_features(catalog.entries),
            known_sizes.filter(F.col("known_bytes") > 0),
            FILE_KEY,
            "left",
        )
        dataset = materialize(
            archives.withColumns(
                {"data_split": split, "label": _log_ratio("size_bytes")}
            )
        )
        train_count = dataset.filter(F.col("data_split") == "train").count()
        path = catalog.new_folder("unpacked_size_model") if train_count else None
        if path:
            regression = LinearRegression(solver="l-bfgs", maxIter=50, tol=1e-4)
            predictions = predict_unpacked_bytes(
                dataset, fit_and_save(dataset, train_count, regression, path, ridge=2.0)
            )
        else:
            predictions = dataset.withColumn(
                "estimated_bytes", F.col("size_bytes").cast("double")
            )
        output_columns = [
            "entry_id",
            "data_split",
            "size_bytes",
            "known_bytes",
            "estimated_bytes",
        ]
        staged_sizes = catalog.stage(
            "unpacked_sizes", predictions.select(*output_columns)
        )
    test_df = staged_sizes.read(catalog.spark).filter(F.col("data_split") == "test")
    test_metrics = test_df.agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(_log_ratio("estimated_bytes"))).alias("test_error"),
        F.avg(F.abs(_log_ratio("size_bytes"))).alias("plain_guess_error"),
    )
    model_metadata = {
        "path": path,
        "train_rows": train_count,
        **test_metrics.first().asDict(),
    }
    catalog.commit(staged_sizes, marks={"unpacked_size_model": model_metadata})
    log.info("Unpacked size model: %s", model_metadata)
    return catalog.read("unpacked_sizes")


def _log_ratio(estimate_col: str) -> Column:
    return F.log(F.col("known_bytes") / F.col(estimate_col))
