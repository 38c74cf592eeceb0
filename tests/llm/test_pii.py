"""All addresses, numbers, names and credentials in these tests are synthetic."""

import random
import re

import numpy as np
import pytest

from cratewise.llm.boosting import fit_trees, threshold_for_precision
from cratewise.llm.pii import (
    find_personal_data,
    fit_pii_model,
    fit_to_corpus,
    redact_personal_data,
)
from cratewise.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    collect_sorted,
    make_long_text,
    random_text,
    with_clashing_columns,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


BASELINE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: all(int(octet) < 256 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_baseline_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    return fit_to_corpus(
        documents(
            spark, [*EDGE_CASE_TEXTS, *(random_text(rng, 40) for _ in range(200))]
        )
    )


def test_base_spans_match_regex_baseline(spark, model):
    rng = random.Random(14)
    fragments = [
        *"0015..  --+(@_a😀é\n",
        "255",
        "256",
        "4111 1111 1111 1111",
        "+44 20 7946",
        "1.2.3.4",
        "a@b.c",
        "0" * 12,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
    ]
    texts.append("😀 ".join(rng.choices(fragments, k=6000)))
    actual = collect_sorted(find_personal_data(documents(spark, texts), model))
    assert [[span[:3] for span in row.spans if span.is_base] for row in actual] == list(
        map(find_baseline_spans, texts)
    )


def test_redaction_uses_context_to_disambiguate_values(spark, model):
    cases = {
        'set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" now': 'set token = "[SECRET]" now',
        "in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b we": None,
        "my card 4111 1111 1111 1112 was": "my card [CARD] was",
        "my order 4111 1111 1111 1112 was": None,
        "was born on 1984-03-12 in": "was born on [BIRTH_DATE] in",
        "was published 1984-03-12 in": None,
        "ring (212) 555-0147 or SSN: 123-45-6789 ok": "ring [PHONE] or SSN: [NATIONAL_ID] ok",
        "pay DE89 3704 0044 0532 0130 00 to kim [at] example [dot] org": "pay [IBAN] to [EMAIL]",
        "the password: hunter42 from 2001:db8::8a2e:370": "the password: [SECRET] from [IP]",
        "4111 1111 1111 1111 123": "[CARD] 123",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "paid 2024 4111-1111-1111-1111 then": "paid 2024 [CARD] then",
        "4111 1111 1111 1112 123": None,
        "my password is hunter42": "my password is [SECRET]",
        "password: correcthorsebattery": "password: [SECRET]",
        "a password is required": None,
        "the key: patience": None,
        "Licensed under version 2.0, 1998-2024, at 10:45:12 for 1 250 000": None,
        "\ufeff😀 kim@example.org\ufeffé 10.0.0.1 +1 0000 0000 0008": "\ufeff😀 [EMAIL]\ufeffé [IP] [PHONE]",
    }
    redacted_texts = [
        row.text
        for row in collect_sorted(
            redact_personal_data(documents(spark, list(cases)), model)
        )
    ]
    assert redacted_texts == [expected or text for text, expected in cases.items()]


def test_recall_on_unseen_templates(spark, model):
    unseen_cases = {
        "amex {} 1234": "3782 822463 10005",
        "{} 09/27 cvv 123": "5555-5555-5555-4444",
        "no. 7 {} 0428": "4012888888881881",
        "diners {} 12": "3056 930902 5904",
        "Das Passwort ist {} bitte": "Sommer2024",
        "her passphrase was '{}' then": "Tr0ub4dor&3",
        "PWD={} next": "opensesame",
        "the password was {} before": "bigRedDog",
        "fax {} today": "030 1234 5678",
        "geboren {} in": "3.11.1975",
    }
    docs_df = documents(
        spark, [template.format(value) for template, value in unseen_cases.items()]
    )
    redacted_rows = collect_sorted(redact_personal_data(docs_df, model))
    assert (
        sum(
            value not in row.text
            for row, value in zip(redacted_rows, unseen_cases.values())
        )
        >= 9
    )


def test_handles_edge_case_rows_and_long_texts(spark, model):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(fragment * 100_000 for fragment in ("7", "a", "1..", "a@", "+1", "1 ")),
        "x@" + "a-" * 100_000,
    ]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [*clean_texts, *[(99, f"{make_long_text()}{' é a@b.cd' * 3000}")] * 2],
        )
    )
    redacted_df = redact_personal_data(docs_df, model)
    rows = collect_sorted(redacted_df)
    assert [row.text for row in rows] == [
        *clean_texts,
        *[f"{make_long_text()}{' é [EMAIL]' * 3000}"] * 2,
    ]
    assert_passed_through(rows[0])
    assert not re.search(
        "Exchange|Python|Arrow",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_finds_only_base_spans_without_training_examples(spark):
    empty_df = documents(spark, [])
    assert generate_synthetic_examples(empty_df, 50).count() == 50
    untrained_model = fit_pii_model(generate_synthetic_examples(empty_df, 1).limit(0))
    docs_df = documents(spark, ["SSN: 123-45-6789 a@b.cd"])
    assert (
        redact_personal_data(docs_df, untrained_model).first().text
        == "SSN: 123-45-6789 [EMAIL]"
    )
    assert find_personal_data(empty_df, untrained_model).isEmpty()


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.array([(i // 6, i % 6) for i in range(36)])
    is_positive = (features[:, 0] > 3) ^ (features[:, 1] > 1)
    trees = fit_trees(
        features, 20 * is_positive, np.full(36, 20), n_trees=10, depth=3, rate=0.5
    )
    margins = trees.margins(features)
    assert ((margins > 0) == is_positive).all()
    sql_margins = (
        spark.range(36).selectExpr(trees.sql(["id DIV 6", "id % 6"])).collect()
    )
    assert [margin for (margin,) in sql_margins] == pytest.approx(margins)


def test_selects_lowest_threshold_meeting_target_precision():
    margins = np.array([-1.0, 1, 2, 3])
    positives = np.array([10, 5, 9, 10])
    totals = np.full(4, 10)
    thresholds = [
        threshold_for_precision(margins, positives, totals, precision)
        for precision in (0.5, 0.95, 1)
    ]
    assert thresholds == [0, 2, 3]
