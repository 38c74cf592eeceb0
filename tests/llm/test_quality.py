"""The low-quality texts in these tests are deliberately corrupted, and the sites are synthetic."""

import random
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cratewise.llm.linear import logit
from cratewise.llm.quality import fit_quality_classifier, score_quality, url_levels
from cratewise.schemas import columns
from cratewise.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_long_text,
    random_text,
    with_clashing_columns,
)

LABEL_SCHEMA = columns(doc_id="long", label="int")
CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    "### ".join,
    lambda words: " ".join(words[:4] * 20),
]


def text(rng, is_good):
    clean_text = random_text(rng, rng.randint(30, 150))
    return clean_text if is_good else rng.choice(CORRUPTIONS)(clean_text.split())


def pages(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_small_df(
        spark, rows_with_ids, columns(doc_id="long", url="string", text="string")
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(600)]
    docs_df = documents(spark, [text(rng, label) for _, label in labels])
    return fit_quality_classifier(
        docs_df,
        create_small_df(spark, [*labels, (0, None)], LABEL_SCHEMA),
        500,
        max_words=20_000,
    )


def test_site_priors_use_size_based_shrinkage_and_adjust_scores(spark, model):
    rng = random.Random(18)
    sites = {
        "good.test/a": (80, 0),
        "good.test/b": (80, 1),
        "poor.test/a": (1, 80),
        "poor.test/b": (3, 80),
    }
    sites |= {
        "mixed.test/news": (60, 1),
        "mixed.test/spam": (2, 60),
        "small.test/a": (0, 1),
        "new.test/a": (0, 0),
    }
    labels = [
        (site, is_good)
        for site, (n_good, n_poor) in sites.items()
        for is_good in [True] * n_good + [False] * n_poor
    ]
    probe_text = text(rng, True)
    rows = [(site, text(rng, is_good)) for site, is_good in labels] + [
        (site, probe_text) for site in sites
    ]
    pages_df = pages(spark, [(f"https://{site}/page", body) for site, body in rows])
    scored_rows = collect_sorted(score_quality(pages_df, model, *url_levels("url")))

    assert [row.text_score > 0.5 for row in scored_rows[: len(labels)]] == [
        is_good for _, is_good in labels
    ]
    assert sum(
        row.kept == is_good for row, (_, is_good) in zip(scored_rows, labels)
    ) >= 0.98 * len(labels)
    probe_by_site = dict(zip(sites, scored_rows[len(labels) :]))
    expected_order = ["poor.test/a", "small.test/a", "new.test/a", "good.test/a"]
    assert (
        sorted(expected_order, key=lambda site: probe_by_site[site].score)
        == expected_order
    )
    assert (
        probe_by_site["mixed.test/spam"].path_quality < 0.1
        and probe_by_site["mixed.test/news"].path_quality > 0.9
    )
    assert probe_by_site["new.test/a"].path_quality == pytest.approx(
        sum(row.text_score for row in scored_rows) / len(scored_rows)
    )
    for row in probe_by_site.values():
        log_likelihood_ratio = logit(row.text_score) - logit(model.base_rate)
        assert logit(row.score) == pytest.approx(
            log_likelihood_ratio + logit(row.path_quality)
        )


def test_posteriors_match_reference_implementation(spark, model):
    rng = random.Random(19)
    n_hosts = 6
    n_paths = 4
    n_pages = 12
    page_keys = list(product(range(n_hosts), range(n_paths), range(n_pages)))
    rows = [
        (f"https://h{host}/{path}/", text(rng, rng.random() < (host + path) / 8))
        for host, path, _ in page_keys
    ]
    scored_rows = collect_sorted(
        score_quality(pages(spark, rows), model, *url_levels("url"))
    )

    def get_scores(*prefix):
        return [
            row.text_score
            for row, key in zip(scored_rows, page_keys)
            if key[: len(prefix)] == prefix
        ]

    def mean_square(depth, degrees_of_freedom):
        deviations = (
            fmean(get_scores(*key[:depth])) - fmean(get_scores(*key[: depth - 1]))
            for key in page_keys
        )
        return sum(deviation**2 for deviation in deviations) / degrees_of_freedom

    ms_within = mean_square(3, n_hosts * n_paths * (n_pages - 1))
    ms_path = mean_square(2, n_hosts * (n_paths - 1))
    ms_host = mean_square(1, n_hosts - 1)
    variances = (ms_host - ms_path) / (n_paths * n_pages), (
        ms_path - ms_within
    ) / n_pages
    for row, key in zip(scored_rows, page_keys):
        posteriors = [fmean(get_scores())]
        for depth, between_variance in enumerate(variances, 1):
            group_scores = get_scores(*key[:depth])
            prior_strength = max(ms_within / between_variance, 1)
            posteriors.append(
                (sum(group_scores) - row.text_score + prior_strength * posteriors[-1])
                / (len(group_scores) - 1 + prior_strength)
            )
        assert [row.host_quality, row.path_quality] == pytest.approx(posteriors[1:])


def test_handles_edge_case_rows_and_long_texts(spark, model):
    docs_df = with_clashing_columns(
        documents(
            spark,
            [(None, "x"), *enumerate([*EDGE_CASE_TEXTS, make_long_text()]), (3, "x")],
        )
    )
    scored_rows = collect_sorted(
        score_quality(
            docs_df,
            model,
            F.lit(None).cast("string"),
            F.nullif(F.col("doc_id") % 2, F.lit(0)),
        )
    )
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        scored_rows[1].text_score == scored_rows[2].text_score
        and scored_rows[4] == scored_rows[5]
    )


def test_untrained_model_keeps_all_documents_and_handles_empty_input(spark):
    docs_df = documents(spark, ["a", "b"])
    untrained_model = fit_quality_classifier(
        docs_df, create_small_df(spark, [], LABEL_SCHEMA)
    )
    site_col = F.lit("one")
    assert [
        (row.score, row.kept)
        for row in score_quality(docs_df, untrained_model, site_col, site_col).collect()
    ] == [(0.5, True)] * 2
    assert score_quality(
        docs_df.limit(0), untrained_model, site_col, site_col
    ).isEmpty()
