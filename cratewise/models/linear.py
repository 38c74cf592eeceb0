"""Shared Spark ML helpers for training and saving linear models on the categorical features in ``traits``."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.workspace import materialize

_ROWS_PER_TASK = 25_000

# Allocate this many hash buckets per feature, clamped to the range below, to keep collisions rare.
_HASH_BUCKETS_PER_FEATURE = 16
_HASH_BUCKET_RANGE = (1 << 12, 1 << 22)

# Spark SQL can only access the indices of a sparse vector through its JSON representation.
_HASH_INDICES_SQL = """
    SELECT *, from_json(to_json(struct(hashed)), 'hashed struct<indices: array<string>>').hashed.indices AS slots
    FROM __THIS__"""


def categorical_feature(name: str, *values: Column | str) -> Column:
    """Build a categorical feature such as ``ext=mp3``."""
    return F.concat_ws("=", F.lit(name), *values)


def extract_distinct_words(text: Column) -> Column:
    """Extract the distinct words of two or more letters, lowercased."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}"), 0))


def fit_and_save(
    df: DataFrame, train_count: int, estimator: Estimator, path: str, ridge: float
) -> PipelineModel:
    """Fit ``estimator`` to ``label`` on the rows whose ``data_split`` is ``train``, then save and reload the model.

    There is no limit on feature count or minimum frequency. ``ridge`` is the L2 penalty (the precision of a Gaussian
    prior on the weights), which prevents overfitting to rare features. Row order is deterministic, so the same
    training rows produce the same model, up to rounding, regardless of input partitioning.
    """
    train_df = materialize(
        df.filter(F.col("data_split") == "train")
        .select("entry_id", "traits", "label")
        .repartition(1 + train_count // _ROWS_PER_TASK, "entry_id")
        .sortWithinPartitions("entry_id")
    )
    estimator.setParams(regParam=ridge / train_count, standardization=False)
    Pipeline(stages=[*_build_feature_stages(train_df), estimator]).fit(
        train_df
    ).write().save(path)
    return PipelineModel.load(path)


def _build_feature_stages(train_df: DataFrame) -> list[Transformer]:
    """Build the stages that encode ``traits`` as ``features``, keeping only the hash buckets seen in training.

    Unused buckets would have zero weight but still be transferred with the weights and gradient on every iteration.
    """
    feature_count = train_df.select(F.explode("traits")).distinct().count()
    num_buckets = min(
        max(
            1 << (feature_count * _HASH_BUCKETS_PER_FEATURE).bit_length(),
            _HASH_BUCKET_RANGE[0],
        ),
        _HASH_BUCKET_RANGE[1],
    )
    hashing_tf = HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="traits", outputCol="hashed"
    )
    index_extractor = SQLTransformer(statement=_HASH_INDICES_SQL)
    used_buckets = (
        index_extractor.transform(hashing_tf.transform(train_df))
        .select(F.explode("slots"))
        .distinct()
    )
    vocabulary = sorted((bucket for (bucket,) in used_buckets.collect()), key=int) or [
        "0"
    ]
    return [
        hashing_tf,
        index_extractor,
        CountVectorizerModel.from_vocabulary(vocabulary, "slots", "features"),
    ]
