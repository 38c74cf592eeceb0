"""Toxicity classification with weak supervision.

Labeling functions built from lexicons and regex patterns vote on every document. A generative label model estimates
their accuracies and dependencies from the vote patterns and assigns each document a posterior label. A linear
classifier is then trained on those soft labels, so scoring doesn't need the label model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.llm.arrays import sigmoid
from cratewise.llm.frames import (
    PortableBroadcast,
    deduplicate_labels,
    sample_labelled_docs,
)
from cratewise.llm.label_model import LabelModel, fit_label_model, compute_pair_masses
from cratewise.llm.linear import LinearModel, TextFeatures, fit_linear
from cratewise.llm.texts import map_text_blocks, to_struct_array
from cratewise.llm.toxic_voters import (
    SEED_LEXICONS,
    SEED_PATTERNS,
    Detectors,
    induce_lexicons,
    build_lexicon,
)
from cratewise.workspace import materialize, scratch_scope

# Thresholds for each lexicon's lenient and strict labeling functions: (min hits, min log-likelihood ratio in nats).
_LEXICON_VOTERS = {"some": (1, 2.0), "many": (2, 6.0)}
# Maximum vote patterns to collect to the driver. Larger sets stay on the executors and cost one job per iteration.
_COLLECTED_PATTERNS = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model.

    ``clean_rates`` holds each detector's hits per distinct word of clean text. ``voters`` holds the names of the label
    model's labeling functions.
    """

    detectors: Detectors
    clean_rates: np.ndarray
    voters: list[str]
    label_model: LabelModel
    classifier: LinearModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = SEED_LEXICONS,
    patterns: Mapping[str, str] = SEED_PATTERNS,
    max_examples: int = 20_000,
    max_words: int = 3_000_000,
) -> ToxicityModel:
    """Fit a toxicity model from labeling function votes on all ``docs`` and any known ``labels``.

    ``labels`` has ``doc_id`` and a 0/1 ``label``, and may be empty. Known labels induce additional lexicons and anchor
    the label model. ``max_examples`` caps the sample for lexicon induction and, together with ``max_words``, the
    classifier's training set. NULL labels are treated as unlabeled, and the highest label is used if an ID has several.
    An empty corpus produces a model that scores every text 0.5.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        seed_lexicons = [build_lexicon(name, words) for name, words in lexicons.items()]
        detectors = Detectors(
            (
                *seed_lexicons,
                *induce_lexicons(sample_labelled_docs(docs, labels, max_examples)),
            ),
            dict(patterns),
        )
        detections = materialize(
            _run_detectors(docs, detectors).join(
                deduplicate_labels(labels), "doc_id", "left"
            )
        )
        clean_rates = _estimate_clean_rates(detections, len(detectors.names))

        labeling_fns = _build_labeling_functions(detectors, clean_rates)
        doc_votes = detections.withColumn(
            "votes", F.array(*(vote.cast("byte") for vote in labeling_fns.values()))
        )
        label_model = _fit_label_model(
            materialize(doc_votes.groupBy("votes", "label").count()), len(labeling_fns)
        )
        posterior_udf = F.arrow_udf(
            lambda votes: _predict_posteriors(label_model, votes), "double"
        )
        soft_labels = materialize(
            doc_votes.select(
                "doc_id", F.coalesce("label", posterior_udf("votes")).alias("label")
            )
        )
        featurize = partial(_extract_features, detectors, clean_rates)
        classifier = fit_linear(
            sample_labelled_docs(docs, soft_labels, max_examples), featurize, max_words
        )
    return ToxicityModel(
        detectors, clean_rates, list(labeling_fns), label_model, classifier
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that each full ``text`` is toxic.

    Requires no shuffle. NULL text is scored as empty text, which has no evidence of toxicity. Identical texts,
    including duplicate rows, get identical scores. Empty input returns no rows. Each text must fit in task memory.
    """
    model_broadcast = PortableBroadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = model_broadcast.value
        return pa.array(
            sigmoid(
                local_model.classifier.log_odds(
                    _extract_features(
                        local_model.detectors, local_model.clean_rates, texts
                    )
                )
            )
        )

    return docs.withColumn("score", map_text_blocks("text", score_batch, "double"))


def _run_detectors(docs: DataFrame, detectors: Detectors) -> DataFrame:
    detectors_broadcast = PortableBroadcast(docs.sparkSession, detectors)

    def detect(texts: pa.Array) -> pa.StructArray:
        hits, vocabulary = detectors_broadcast.value.hits(texts)
        return to_struct_array({"words": vocabulary.counts, "hits": list(hits)})

    detections = map_text_blocks("text", detect, "words long, hits array<long>")
    return docs.select("doc_id", detections.alias("found")).select("doc_id", "found.*")


def _estimate_clean_rates(detections: DataFrame, n_detectors: int) -> np.ndarray:
    """Estimate detector hit rates on texts labeled clean, smoothed with a prior of one hit in 10,000 words."""
    sums = (
        detections.filter("label = 0")
        .agg(F.sum("words"), *(F.sum(F.col("hits")[i]) for i in range(n_detectors)))
        .first()
    )
    word_count, *hits = (total or 0 for total in sums)
    return (np.array(hits) + 1) / (word_count + 10_000)


def _build_labeling_functions(
    detectors: Detectors, clean_rates: np.ndarray
) -> dict[str, Column]:
    """Build a boolean column for each labeling function, keyed by name.

    Pattern functions fire on any match. Lexicon functions fire when a Poisson likelihood-ratio test finds too many
    hits for a clean text of the same length.
    """
    labeling_fns = {}
    for index, name in enumerate(detectors.names):
        hits = F.col("hits")[index]
        expected = F.col("words") * float(clean_rates[index])
        if index >= len(detectors.lexicons):
            labeling_fns[name] = hits > 0
            continue
        llr = F.when(
            hits > expected, hits * F.log(hits / expected) - hits + expected
        ).otherwise(0)
        for level, (min_hits, min_llr) in _LEXICON_VOTERS.items():
            labeling_fns[f"{name}_{level}"] = (hits >= min_hits) & (llr >= min_llr)
    return labeling_fns


def _fit_label_model(pattern_counts: DataFrame, n_labeling_fns: int) -> LabelModel:
    """Fit the label model from the document ``count`` for each combination of ``votes`` and ``label``."""

    def compute_masses(batch: pa.RecordBatch, model: LabelModel | None) -> np.ndarray:
        counts, labels = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("count", "label")
        )
        return compute_pair_masses(
            _to_vote_matrix(batch["votes"], n_labeling_fns), counts, labels, model
        )

    def sum_masses(
        model: LabelModel | None, batches: Iterable[pa.RecordBatch]
    ) -> np.ndarray:
        return sum(
            (compute_masses(batch, model) for batch in batches),
            np.zeros((2, n_labeling_fns, n_labeling_fns, 2, 2)),
        )

    def aggregate_partition(
        model: LabelModel | None, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        mass = sum_masses(model, batches).ravel()
        yield pa.record_batch({"cell": np.arange(len(mass)), "mass": mass})

    def sum_masses_distributed(model: LabelModel | None) -> np.ndarray:
        sums = (
            pattern_counts.mapInArrow(
                partial(aggregate_partition, model), "cell long, mass double"
            )
            .groupBy("cell")
            .sum("mass")
        )
        return (
            sums.toArrow()
            .sort_by("cell")[1]
            .to_numpy()
            .reshape(2, n_labeling_fns, n_labeling_fns, 2, 2)
        )

    if pattern_counts.count() > _COLLECTED_PATTERNS:
        return fit_label_model(sum_masses_distributed)
    collected = (
        pattern_counts.coalesce(1).sortWithinPartitions("votes", "label").toArrow()
    )
    return fit_label_model(partial(sum_masses, batches=collected.to_batches()))


def _predict_posteriors(model: LabelModel, votes: pa.Array) -> pa.Array:
    return pa.array(model.posterior(_to_vote_matrix(votes, len(model.parents))))


def _to_vote_matrix(votes: pa.Array, n_labeling_fns: int) -> np.ndarray:
    return votes.flatten().to_numpy().reshape(-1, n_labeling_fns)


def _extract_features(
    detectors: Detectors, clean_rates: np.ndarray, texts: pa.Array
) -> TextFeatures:
    """Extract word features plus each detector's log-likelihood ratio against a clean text of the same length."""
    hits, vocabulary = detectors.hits(texts)
    expected = np.maximum(vocabulary.counts, 1)[:, None] * clean_rates
    hits = np.maximum(hits, expected)
    return TextFeatures.of(
        np.log1p(hits * np.log(hits / expected) - hits + expected), vocabulary
    )
