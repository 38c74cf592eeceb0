"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from cratewise.schemas import columns
from cratewise.workspace import create_small_df

SYLLABLES = {
    "aa": "ka lo mi tu ra ne so vi pe da".split(),
    "bb": "sch ung ei ber lich ä tz en ge ö".split(),
    "cc": "ло ми ра не ту ка зо ви".split(),
}

# Names that collide with the operators' output or internal columns, plus one that needs quoting.
CLASHING_COLUMNS = "score spans leaks kept n_words family tokens length offset rank payload count label host a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "😀\u00a0é\0 \u2028 É",
    "\ufeffa b c d e\n\na b c d e",
]


def random_text(rng, n_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_long_text(n_words=120_000):
    return random_text(random.Random(n_words), n_words)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts):
    """Build a documents DataFrame from (doc_id, text) pairs or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, columns(doc_id="long", text="string")).coalesce(
        2
    )


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key] or 0))


def assert_passed_through(row, *overwritten_cols):
    assert {name for name in CLASHING_COLUMNS if row[name] != "mine"} == set(
        overwritten_cols
    )
