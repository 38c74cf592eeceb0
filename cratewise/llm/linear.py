"""Logistic regression on a few dense text features plus hashed word features.

Executors featurize a bounded sample of texts, and the features are collected and fitted on the driver. The weights
have a fixed size and are broadcast for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.llm.arrays import flag_duplicates, owners, sigmoid
from cratewise.llm.texts import Words, map_text_blocks, to_struct_array
from cratewise.workspace import materialize, scratch_scope

_WORD_SLOTS = 1 << 16
_SWEEPS = 20


class Vocabulary:
    """The distinct words of each text in a block, so repeated words don't affect the features."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        text_indices = owners(words.counts)
        _, is_first = flag_duplicates(hashes + text_indices.view(np.uint64))
        self.data = words.data
        self.starts = words.starts[is_first]
        self.ends = words.ends[is_first]
        self.hashes = hashes[is_first]
        self.text_of = text_indices[is_first]
        self.counts = np.bincount(self.text_of, minlength=len(words.counts))


@dataclass(frozen=True)
class TextFeatures:
    """Each text's dense ``measurements`` and the hash ``slots`` of its ``n_words`` words, treated as a unit vector."""

    measurements: np.ndarray
    slots: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, measurements: np.ndarray, vocabulary: Vocabulary) -> TextFeatures:
        return cls(
            measurements,
            (vocabulary.hashes % np.uint64(_WORD_SLOTS)).astype(np.int32),
            vocabulary.counts,
        )

    def word_values(self) -> np.ndarray:
        return 1 / np.sqrt(np.maximum(self.n_words, 1))

    def word_margins(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(owners(self.n_words), weights[self.slots], len(self.n_words))
            * self.word_values()
        )

    def slot_totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.slots, np.repeat(values, self.n_words), _WORD_SLOTS)


@dataclass(frozen=True)
class LinearModel:
    """``base_rate`` is the mean training label. A model without weights predicts that rate for every text."""

    base_rate: float
    intercept: float
    measurement_weights: np.ndarray | None = None
    word_weights: np.ndarray | None = None

    def log_odds(self, features: TextFeatures) -> np.ndarray:
        if self.word_weights is None:
            return np.full(len(features.n_words), self.intercept)
        dense_margins = (features.measurements * self.measurement_weights).sum(axis=1)
        return self.intercept + dense_margins + features.word_margins(self.word_weights)


def logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def fit_linear(
    examples: DataFrame,
    featurize: Callable[[pa.Array], TextFeatures],
    max_words: int,
    ridge: float = 1.0,
) -> LinearModel:
    """Fit a model on a bounded number of ``text`` and ``label`` rows. A label may be any probability from 0 to 1.

    If the per-text distinct word counts sum to more than ``max_words``, rows are downsampled by hash to about that
    total. ``ridge`` is the precision of a Gaussian prior on the weights. With too few examples of either class, the
    model falls back to the base rate.
    """

    def extract_features(texts: pa.Array) -> pa.StructArray:
        features = featurize(texts)
        slots = np.split(features.slots, np.cumsum(features.n_words)[:-1])
        return to_struct_array(
            {"measurements": list(features.measurements), "slots": slots}
        )

    features_col = map_text_blocks(
        "text", extract_features, "measurements array<double>, slots array<int>"
    ).alias("features")
    sample_key = (F.pmod(F.xxhash64("text"), 1 << 52) / (1 << 52)).alias("lot")
    with scratch_scope(examples.sparkSession):
        featurized = materialize(
            examples.select(sample_key, "label", features_col).select(
                "lot", "label", "features.*"
            )
        )
        total_words = featurized.agg(F.sum(F.size("slots"))).first()[0] or 1
        sample = featurized.filter(F.col("lot") < max_words / total_words).toArrow()
    sample = sample.sort_by([("lot", "ascending"), ("label", "ascending")])
    labels = sample["label"].to_numpy()
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    if min(labels.sum(), (1 - labels).sum()) < 1:
        return LinearModel(base_rate, logit(base_rate))
    measurements = sample["measurements"].combine_chunks()
    slots = sample["slots"].combine_chunks()
    arrays = (
        measurements.flatten().to_numpy().reshape(len(labels), -1),
        slots.flatten().to_numpy(),
    )
    return LinearModel(
        base_rate,
        *_fit_newton(
            TextFeatures(*arrays, slots.value_lengths().to_numpy()), labels, ridge
        ),
    )


def _fit_newton(
    features: TextFeatures, labels: np.ndarray, ridge: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Alternate a full Newton step for the few dense weights with a rescaled diagonal one for the many word weights."""
    dense = np.column_stack([np.ones(len(labels)), features.measurements])
    values = features.word_values()
    penalty = np.diag([1e-3] + [ridge] * (dense.shape[1] - 1))
    dense_coef, word_coef, word_margins = (
        np.zeros(dense.shape[1]),
        np.zeros(_WORD_SLOTS),
        np.zeros(len(labels)),
    )

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        probs = sigmoid(dense @ dense_coef + word_margins)
        return labels - probs, probs * (1 - probs)

    for _ in range(_SWEEPS):
        residuals, curvature = compute_derivatives()
        dense_coef += np.linalg.solve(
            dense.T * curvature @ dense + penalty,
            dense.T @ residuals - penalty @ dense_coef,
        )
        residuals, curvature = compute_derivatives()
        gradient = features.slot_totals(residuals * values) - ridge * word_coef
        direction = gradient / (features.slot_totals(curvature * values**2) + ridge)
        margin_delta = features.word_margins(direction)
        step_size = (
            gradient
            @ direction
            / (curvature @ margin_delta**2 + ridge * direction @ direction + 1e-12)
        )
        word_coef += step_size * direction
        word_margins += step_size * margin_delta
    return float(dense_coef[0]), dense_coef[1:], word_coef
