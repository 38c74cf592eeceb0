"""The abusive texts in these tests are synthetic and consist mostly of invented words."""

import math
import random
from functools import partial
from itertools import product

import numpy as np
import pytest

from cratewise.llm import toxicity
from cratewise.llm.label_model import fit_label_model, compute_pair_masses
from cratewise.llm.toxicity import fit_toxicity_model, score_toxicity
from cratewise.schemas import columns
from cratewise.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    collect_sorted,
    make_long_text,
    random_text,
    with_clashing_columns,
)

LABEL_SCHEMA = columns(doc_id="long", label="int")
INSULTS = ["idiot", "Moron!", "scum", "stupid", "pathetic", "loser"]


def make_corpus(n_docs):
    """Generate texts where every sixth is toxic, using English insults or two invented stems learnable only from labels."""
    rng, texts = random.Random(15), []
    for doc_id in range(n_docs):
        words = random_text(rng, rng.randint(20, 200), rng.choice(["aa", "bb"])).split()
        if doc_id % 12 == 0:
            words += rng.sample(INSULTS, 3)
        elif doc_id % 6 == 0:
            words += [
                rng.choice(["grubnak", "zorfyx"]) + random_text(rng, 1)
                for _ in range(4)
            ]
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts


def test_label_model_recovers_accuracies_and_downweights_correlated_voters():
    rng = np.random.default_rng(16)
    true_labels = rng.random(40_000) < 0.2
    rates = [(0.8, 0.02), (0.7, 0.02), (0.75, 0.05), (0.6, 0.03), (0.6, 0.15)]
    votes = np.column_stack(
        [
            rng.random(len(true_labels)) < np.where(true_labels, *voter_rates)
            for voter_rates in rates
        ]
    ).astype(int)
    votes = votes[:, [0, 1, 2, 3, 4, 4, 4]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        partial(compute_pair_masses, patterns, counts, np.full(len(counts), np.nan)),
        iterations=200,
    )
    assert model.accuracies() == pytest.approx(
        [true_labels[voter_votes == 1].mean() for voter_votes in votes.T], abs=0.1
    )
    assert (
        model.correlations()[:, 4, 5].min()
        > 0.99
        > 0.2
        > abs(model.correlations()[:, 0, 4]).max()
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.2 < 0.7 < independent_posterior


def test_posteriors_match_brute_force():
    rng = random.Random(17)
    labels = [int(rng.random() < 0.3) for _ in range(300)]
    rows = [
        [int(rng.random() < 0.2 + 0.1 * voter * label) for voter in range(5)]
        for label in labels
    ]
    model = fit_label_model(
        partial(
            compute_pair_masses, np.array(rows), np.ones(300), np.array(labels, float)
        )
    )

    def joint_mass(votes, label):
        def smoothed_count(voter, vote, parent):
            matching_rows = (
                row
                for row, row_label in zip(rows, labels)
                if row_label == label and row[parent] == votes[parent]
            )
            return 0.05 + sum(row[voter] == vote for row in matching_rows)

        conditional_probs = (
            smoothed_count(voter, votes[voter], parent)
            / (smoothed_count(voter, 0, parent) + smoothed_count(voter, 1, parent))
            for voter, parent in enumerate(model.parents[1:], 1)
        )
        return smoothed_count(0, votes[0], 0) * math.prod(conditional_probs)

    patterns = list(product((0, 1), repeat=5))
    expected = [
        joint_mass(votes, 1) / (joint_mass(votes, 0) + joint_mass(votes, 1))
        for votes in patterns
    ]
    assert model.posterior(np.array(patterns)) == pytest.approx(expected)


def test_driver_and_distributed_aggregation_match_with_many_voters(spark, monkeypatch):
    docs_df = documents(spark, make_corpus(240))
    labels_df = create_small_df(spark, [(0, 1), (1, 0)], LABEL_SCHEMA)
    lexicons = {
        f"list_{seed}": " ".join(random.Random(seed).sample(INSULTS, 3))
        for seed in range(30)
    }
    driver_model = fit_toxicity_model(docs_df, labels_df, lexicons)
    monkeypatch.setattr(toxicity, "_COLLECTED_PATTERNS", 0)
    assert len(driver_model.voters) == 71
    assert np.allclose(
        fit_toxicity_model(docs_df, labels_df, lexicons).label_model.mass,
        driver_model.label_model.mass,
    )


def test_classifies_unlabelled_texts_and_scores_edge_case_rows_low(spark):
    texts = make_corpus(1500)
    docs_df = with_clashing_columns(
        documents(
            spark,
            [*texts, *EDGE_CASE_TEXTS, make_long_text(), (None, "x"), (1, texts[1])],
        )
    )
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(400)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (10**6, 1),
    ]
    model = fit_toxicity_model(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
    rows = collect_sorted(score_toxicity(docs_df, model))
    assert len(rows) == len(texts) + len(EDGE_CASE_TEXTS) + 3 and rows[2] == rows[3]
    assert {row.doc_id for row in rows if row.score >= 0.7} == set(range(0, 1500, 6))
    assert all(0 <= row.score <= 1 for row in rows)
    assert_passed_through(rows[0], "score")


def test_lexicon_voters_detect_insults_without_labels(spark):
    docs_df = documents(spark, make_corpus(600))
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, create_small_df(spark, [], LABEL_SCHEMA))
    )
    assert {row.doc_id for row in scored_df.collect() if row.score >= 0.5} == set(
        range(0, 600, 12)
    )


def test_model_fit_on_empty_corpus_returns_neutral_score(spark):
    model = fit_toxicity_model(
        documents(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, ["x"]), model).first().score == 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()
