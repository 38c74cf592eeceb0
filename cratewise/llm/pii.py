"""PII detection and redaction using gradient boosting over candidate spans.

Generators propose overlapping spans with high recall. Boosted trees score each span from its format and context, and
thresholds calibrated on held-out examples select the spans to redact. The trees are compiled to SQL, so the whole
operator is a single projection in the JVM, with no Python on the executors and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.llm.boosting import BoostedTrees, fit_trees, threshold_for_precision
from cratewise.llm.frames import sample_by_hash
from cratewise.llm.pii_candidates import (
    FEATURES,
    GENERATORS,
    KINDS,
    case_by_generator,
    candidates_sql,
    sql_let,
    quote_sql_string,
    cumulative_sql,
)
from cratewise.llm.pii_examples import generate_synthetic_examples

_TEXT = "make_valid_utf8(coalesce(CAST(text AS string), ''))"
_KIND = case_by_generator(
    "candidate.generator", lambda generator: quote_sql_string(generator.kind)
)


@dataclass(frozen=True)
class PiiModel:
    """A candidate is selected if its margin is at least the threshold for its kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_pii_model(
    examples: DataFrame, precision: float = 0.97, max_examples: int = 12_000
) -> PiiModel:
    """Train on up to ``max_examples`` rows of ``text`` with ground-truth ``spans`` (``kind``, ``start`` and ``end``).

    A candidate is positive if it exactly matches a ground-truth or base span. Spark counts candidates per distinct
    feature vector. Two thirds of the texts train the trees; the rest calibrate each kind's threshold to the lowest
    value that meets ``precision``. A kind without evidence is never selected, so a model trained on empty input
    returns only the base spans.
    """
    return _fit(
        sample_by_hash(
            examples.select("text", "spans"), F.xxhash64("text"), max_examples
        ),
        precision,
    )


def fit_to_corpus(
    docs: DataFrame, precision: float = 0.97, max_examples: int = 12_000
) -> PiiModel:
    """Train a model on an unannotated corpus by injecting synthetic PII into ``max_examples`` of its passages."""
    return _fit(generate_synthetic_examples(docs, max_examples), precision)


def _fit(examples: DataFrame, precision: float) -> PiiModel:
    scanned = examples.selectExpr(
        "spans",
        "pmod(xxhash64(text), 3) = 0 AS calibrates",
        f"{candidates_sql(_TEXT)} AS found",
    )
    # With a plain explode, Spark infers a filter and pushes it below example generation, repeating the span search.
    candidates = scanned.selectExpr("*", "explode_outer(found) AS candidate").filter(
        f"NOT {_is_base('candidate')}"
    )
    same_bounds = "span.start = candidate.start AND span.end = candidate.end"
    is_annotated = F.expr(
        f"exists(spans, span -> span.kind = {_KIND} AND {same_bounds})"
    )
    n_positive = F.count_if(
        is_annotated
        | F.expr(f"exists(found, span -> {_is_base('span')} AND {same_bounds})")
    )
    stats = candidates.groupBy(
        "candidate.generator", "calibrates", "candidate.features"
    ).agg(n_positive, F.count("*"))
    rows = sorted(
        (generator, *counts, is_held_out, *vector)
        for generator, is_held_out, vector, *counts in stats.collect()
    )
    table = np.array(rows, np.int64).reshape(-1, 4 + len(FEATURES))
    positives = table[:, 1]
    totals = table[:, 2]
    is_train = table[:, 3] == 0
    features = table[:, 4:]

    trees = fit_trees(
        features[is_train],
        positives[is_train],
        totals[is_train],
        n_trees=30,
        depth=5,
        rate=0.4,
    )
    margins = trees.margins(features)
    kinds = np.array([generator.kind for generator in GENERATORS])[table[:, 0]]
    held_out = {kind: ~is_train & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: threshold_for_precision(
            margins[mask], positives[mask], totals[mask], precision
        )
        for kind, mask in held_out.items()
    }
    return PiiModel(trees, thresholds)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column with the PII found in each ``text``, overwriting any existing column of that name.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``is_base`` and a ``score``. Well-formed
    email addresses, IPv4 addresses, card numbers and international phone numbers are base spans and are always kept,
    with score 1. The model adds other spans unless an earlier span already covers them. Spans are sorted by start and
    then in ``KINDS`` order. A NULL or empty text has no spans, and duplicate rows get the same result. Long texts are
    scanned in full, in linear time.
    """
    return docs.withColumn("spans", F.expr(_spans_sql(model)))


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Texts without PII, including NULL, are left unchanged.
    """

    # UTF-32 allows constant-time slicing. Each slice is prefixed with a byte order mark, which the decoder consumes.
    def slice_sql(start: str, end: str) -> str:
        return f"decode(X'0000FEFF' || substr(points, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"

    segment = f"IF(span.start < reach[n], '', {slice_sql('reach[n]', 'span.start')} || '[' || upper(span.kind) || ']')"
    suffix = slice_sql("element_at(reach, -1)", "int(length(points) DIV 4)")
    rewritten = f"array_join(transform(spans, (span, n) -> {segment}), '') || {suffix}"
    running_max_end = cumulative_sql(
        "spans.end", lambda acc, end: f"greatest({acc}, {end})"
    )
    redacted = sql_let(
        "points",
        f"encode({_TEXT}, 'UTF-32')",
        sql_let("reach", running_max_end, rewritten),
    )
    return docs.withColumn(
        "text",
        F.expr(
            sql_let(
                "spans", _spans_sql(model), f"IF(size(spans) = 0, text, {redacted})"
            )
        ),
    )


def _is_base(candidate: str) -> str:
    base_indices = ", ".join(
        str(index) for index, generator in enumerate(GENERATORS) if generator.is_base
    )
    return f"({candidate}.is_valid AND {candidate}.generator IN ({base_indices}))"


def _spans_sql(model: PiiModel) -> str:
    margin = model.trees.sql(
        [f"candidate.features[{index}]" for index in range(len(FEATURES))]
    )
    threshold = case_by_generator(
        "candidate.generator",
        lambda generator: f"double('{model.thresholds[generator.kind]}')",
    )
    kind_order = case_by_generator(
        "candidate.generator", lambda generator: str(KINDS.index(generator.kind))
    )
    scored = f"""transform({candidates_sql(_TEXT)}, candidate -> struct(
        candidate.start AS start, {kind_order} AS kind_order, -candidate.end AS longest_first, candidate.end AS end,
        {_KIND} AS kind, {_is_base('candidate')} AS is_base, {margin} AS margin, {threshold} AS threshold))"""
    selected = f"sort_array(filter({scored}, span -> span.is_base OR span.margin >= span.threshold))"
    running_max_end = cumulative_sql(
        "selected.end", lambda acc, end: f"greatest({acc}, {end})"
    )
    uncovered = sql_let(
        "reach",
        running_max_end,
        "filter(selected, (span, n) -> span.is_base OR span.end > reach[n])",
    )
    span_struct = """struct(span.kind AS kind, span.start AS start, span.end AS end, span.is_base AS is_base,
        IF(span.is_base, 1D, 1 / (1 + exp(-span.margin))) AS score)"""
    return (
        f"transform({sql_let('selected', selected, uncovered)}, span -> {span_struct})"
    )
