import random

import numpy as np
import pytest

from cratewise.llm.language import (
    LanguageAutomaton,
    fit_languages,
    identify_language,
    build_suffix_automaton,
)
from cratewise.schemas import columns
from cratewise.workspace import create_small_df
from tests.llm.corpus import (
    SYLLABLES,
    assert_passed_through,
    documents,
    collect_sorted,
    make_long_text,
    random_text,
    with_clashing_columns,
)


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, columns(lang="string", text="string"))


@pytest.fixture(scope="module")
def automata(spark):
    rng = random.Random(7)
    rows = [
        (lang, random_text(rng, 60, lang))
        for lang, count in zip(SYLLABLES, (400, 40, 5))
        for _ in range(count)
    ]
    edge_case_rows = [
        (None, "no language"),
        ("dd", None),
        ("dd", "12 34"),
        ("ee", "k"),
        *[("aa", "ka ka ka")] * 300,
    ]
    return fit_languages(make_labelled_df(spark, rows + edge_case_rows))


def greedy_phrases(text, reference):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def build_automaton(reference):
    return LanguageAutomaton("aa", len(reference), build_suffix_automaton(reference))


def test_phrase_counts_match_brute_force():
    rng = random.Random(8)
    for _ in range(40):
        reference = bytes(rng.choices(b"abc", k=rng.randint(1, 80)))
        texts = [bytes(rng.choices(b"aabbcd", k=rng.randrange(50))) for _ in range(10)]
        byte_matrix = (
            np.array([list(text.ljust(50, b"\0")) for text in texts], np.uint8)
            .reshape(-1, 5)
            .T
        )
        phrase_counts = build_automaton(reference).count_phrases(
            byte_matrix, np.arange(100) % 10 > 0
        )
        assert phrase_counts.reshape(10, 10).sum(axis=1).tolist() == [
            greedy_phrases(text, reference) for text in texts
        ]


def test_greedy_parse_uses_full_text_and_full_reference(spark):
    rng = random.Random(12)
    reference = random_text(rng, 400) + " ka" * 7
    texts = [
        reference,
        random_text(rng, 900),
        "ka " * 2000 + "ka",
        f"{random_text(rng, 99)} {reference} {reference}",
    ]
    (automaton,) = fit_languages(make_labelled_df(spark, [("aa", reference)]))
    predictions = collect_sorted(
        identify_language(documents(spark, texts), [automaton])
    )
    phrase_counts = [
        row.bits_per_byte * (len(text) + 1) / automaton.bits_per_phrase
        for row, text in zip(predictions, texts)
    ]
    assert phrase_counts == pytest.approx(
        [greedy_phrases(f"{text} ", f"{reference} ") for text in texts]
    )
    assert round(phrase_counts[0]) == 1


def test_identifies_unseen_texts_with_imbalanced_training_data(spark, automata):
    rng = random.Random(9)
    langs = rng.choices(list(SYLLABLES), k=200)
    texts = [
        rng.choice([str.upper, str.lower])(random_text(rng, rng.randint(4, 200), lang))
        for lang in langs
    ]
    predictions = collect_sorted(identify_language(documents(spark, texts), automata))
    assert [automaton.lang for automaton in automata] == ["aa", "bb", "cc", "ee"]
    assert [row.lang_pred for row in predictions] == langs and all(
        0.5 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, automata):
    rng = random.Random(10)
    texts = [
        None,
        "",
        "12 ½ 😀 !",
        f"{random_text(rng, 3000, 'bb')} {make_long_text()}",
        random_text(rng, 30, "bb") + " kalo" * 900,
    ]
    predictions = collect_sorted(
        identify_language(
            with_clashing_columns(documents(spark, [*texts, (4, texts[4])])), automata
        )
    )
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "aa",
    ]
    assert predictions[0].score == 0 and predictions[-1] == predictions[-2]
    assert_passed_through(predictions[0], "score")
    assert identify_language(documents(spark, []), automata).isEmpty()


def test_handles_ties_and_missing_labels(spark):
    tied_labels_df = make_labelled_df(
        spark, [("yy", "same words"), ("xx", "same words")]
    )
    docs_df = documents(spark, ["words"])
    assert identify_language(docs_df, fit_languages(tied_labels_df)).select(
        "lang_pred", "score"
    ).first() == ("xx", 0.5)
    assert (
        identify_language(docs_df, fit_languages(make_labelled_df(spark, [])))
        .first()
        .lang_pred
        == "und"
    )


def test_identifies_200_languages_in_single_or_multiple_passes(spark):
    rng = random.Random(13)
    rows = [(f"l{i:03}", random_text(rng, 30)) for i in range(200)]
    automata = fit_languages(make_labelled_df(spark, rows))
    docs_df = documents(spark, [text[20:90] for _, text in rows])
    single_pass, multi_pass = (
        collect_sorted(identify_language(docs_df, automata, langs_per_pass))
        for langs_per_pass in (200, 70)
    )
    assert [row.lang_pred for row in multi_pass] == [lang for lang, _ in rows]
    assert [row.score for row in multi_pass] == pytest.approx(
        [row.score for row in single_pass]
    )
