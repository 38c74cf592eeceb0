"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. The scores are aggregated into a posterior quality for each host and each
path within it, shrunk toward the parent level according to variances estimated from the data. The path's posterior
replaces the classifier's prior. Borderline pages therefore score higher on high-quality sites, but the adjustment is
small when a site has few pages or when quality varies little between sites.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join
from cratewise.llm.frames import PortableBroadcast, sample_labelled_docs
from cratewise.llm.linear import (
    LinearModel,
    TextFeatures,
    Vocabulary,
    fit_linear,
    logit,
)
from cratewise.llm.repetition import measure_repetition
from cratewise.llm.texts import Words, byte_mask, map_text_blocks
from cratewise.workspace import materialize

_BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:", b"\n")

# Bounds on prior strength, as a document pseudo-count. At the upper bound, the prior dominates any site's data.
_STRENGTH_RANGE = (1.0, 1e12)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_words: int = 3_000_000,
) -> LinearModel:
    """Train a classifier on a sample of the ids in ``labels``, where ``label`` is 1 for high quality and 0 for low.

    The sample has at most ``max_examples`` full texts, or fewer if their distinct word counts total over ``max_words``.
    NULL labels are ignored, and the highest label is used when an id has several. If either class is missing, all
    texts get the same score.
    """
    return fit_linear(
        sample_labelled_docs(docs, labels, max_examples), _extract_features, max_words
    )


def url_levels(url: str | Column) -> tuple[Column, Column]:
    """Extract a URL's host and first path directory, for use with ``score_quality``."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    model: LinearModel,
    host: str | Column,
    path: str | Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Score each row of ``docs`` using its full ``text`` and the other documents from the same site.

    Returns ``doc_id``, ``host``, ``path``, the classifier's ``text_score``, the posteriors ``host_quality`` and
    ``path_quality``, the combined ``score``, and ``kept`` (``score >= min_score``). The posteriors are leave-one-out
    to avoid double-counting the document. Only these narrow rows are shuffled, after partial aggregation.

    NULL text is treated as empty, and a NULL host or path forms its own group. Duplicate rows are counted separately
    and get equal scores. Other columns are ignored, and empty input gives empty output. Each text is held in task
    memory in full, regardless of length.
    """
    model_bc = PortableBroadcast(docs.sparkSession, model)
    log_odds = map_text_blocks(
        "text",
        lambda texts: pa.array(model_bc.value.log_odds(_extract_features(texts))),
        "double",
    )
    text_scores = docs.select("doc_id", host, path, log_odds).toDF(
        "doc_id", "host", "path", "log_odds"
    )
    text_scores = materialize(text_scores).withColumn(
        "text_score", _sigmoid(F.col("log_odds"))
    )

    agg_exprs = (
        "count(*) AS n",
        "sum(text_score) AS total",
        "sum(text_score * text_score) AS squares",
    )
    path_stats = materialize(
        text_scores.groupBy("host", "path").agg(*map(F.expr, agg_exprs))
    )
    agg_exprs = (
        "double(sum(n)) AS host_n",
        "sum(total) AS host_total",
        "count(*) AS paths",
        "sum(squares) AS squares",
        "sum(total * total / n) AS explained",
        "sum(double(n) * n) AS n_squared",
    )
    host_stats = materialize(path_stats.groupBy("host").agg(*map(F.expr, agg_exprs)))
    prior = _estimate_prior(host_stats)
    site_stats = lookup_join(
        path_stats.drop("squares"),
        host_stats.select("host", "host_n", "host_total"),
        ["host"],
    )

    def compute_posterior(
        sum_col: str, count_col: str, prior_mean: Column, strength: float
    ) -> Column:
        return (F.col(sum_col) - F.col("text_score") + strength * prior_mean) / (
            F.col(count_col) - 1 + strength
        )

    host_quality = compute_posterior(
        "host_total", "host_n", F.lit(prior.mean), prior.host_strength
    )
    path_quality = compute_posterior("total", "n", host_quality, prior.path_strength)
    clipped = F.least(F.greatest(path_quality, F.lit(1e-6)), F.lit(1 - 1e-6))
    score = _sigmoid(
        F.col("log_odds") - logit(model.base_rate) + F.log(clipped / (1 - clipped))
    )
    new_cols = {
        "host_quality": host_quality,
        "path_quality": path_quality,
        "score": score,
        "kept": score >= min_score,
    }
    scored = lookup_join(
        text_scores, materialize(site_stats), ["host", "path"]
    ).withColumns(new_cols)
    return scored.select("doc_id", "host", "path", "text_score", *new_cols)


@dataclass(frozen=True)
class _Prior:
    """The global mean, and the pseudo-counts that shrink hosts toward it and paths toward their host's posterior."""

    mean: float
    host_strength: float
    path_strength: float


def _estimate_prior(host_stats: DataFrame) -> _Prior:
    """Estimate the prior from the within-path, between-path and between-host variances.

    The variances are method-of-moments estimates from an unbalanced nested ANOVA.
    """
    terms = [
        "1",
        "paths",
        "host_n",
        "host_total",
        "squares",
        "explained",
        "host_total * host_total / host_n",
    ]
    terms += ["n_squared / host_n", "n_squared", "host_n * host_n"]
    sums = host_stats.selectExpr(*(f"sum({term})" for term in terms)).first()
    (
        n_hosts,
        n_paths,
        n,
        total,
        ss_total,
        ss_path,
        ss_host,
        weighted_path_n,
        path_n_squared,
        host_n_squared,
    ) = sums
    if not n:
        return _Prior(0.5, 1.0, 1.0)

    def estimate_variance(excess: float, weight: float) -> float:
        return max(excess, 0.0) / weight if weight > 1e-9 else 0.0

    def compute_strength(between_var: float) -> float:
        return float(
            np.clip(
                within_var / between_var if between_var > 0 else np.inf,
                *_STRENGTH_RANGE,
            )
        )

    within_var = estimate_variance(ss_total - ss_path, n - n_paths)
    path_var = estimate_variance(
        ss_path - ss_host - (n_paths - n_hosts) * within_var, n - weighted_path_n
    )
    ss_expected = (n_hosts - 1) * within_var + (
        weighted_path_n - path_n_squared / n
    ) * path_var
    host_var = estimate_variance(
        ss_host - total * total / n - ss_expected, n - host_n_squared / n
    )
    return _Prior(total / n, compute_strength(host_var), compute_strength(path_var))


def _extract_features(texts: pa.Array) -> TextFeatures:
    """Extract repetition and character-class ratios, their square roots (to spread small values), and log lengths."""
    words = Words.between_spaces(texts)
    vocabulary = Vocabulary(words)
    metrics = measure_repetition(words, [3, 10])
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_bounds)
    ratios = [
        metrics[name]
        for name in ("line_coverage", "ngram_coverage_3", "ngram_coverage_10")
    ]
    ratios += [
        metrics["n_repeat_words"] / n_words,
        1 - vocabulary.counts / n_words,
        metrics["n_symbols"] / n_bytes,
    ]
    ratios += [
        words.count_bytes(byte_mask(words.data, byte_class)) / n_bytes
        for byte_class in _BYTE_CLASSES
    ]
    lengths = [np.log(n_words) / 4, np.log1p(metrics["word_chars"] / n_words)]
    return TextFeatures.of(
        np.column_stack([*(4 * np.array(ratios)), *(4 * np.sqrt(ratios)), *lengths]),
        vocabulary,
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
