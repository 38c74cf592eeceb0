"""Group the spelling variants in a corpus under their most frequent form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join
from cratewise.functions.text import lower_ascii
from cratewise.llm.frames import to_valid_utf8
from cratewise.llm.pivotal import MIN_LENGTH, find_one_edit_pairs
from cratewise.workspace import materialize

# Matches runs of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def explode_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Replace each full ``text`` with one ``word`` row per match of ``pattern``, after lowercasing A-Z.

    A NULL or empty text produces no rows. No shuffle is needed, and a task holds the words of one text at a time.
    """
    words = F.regexp_extract_all(lower_ascii(to_valid_utf8("text")), F.lit(pattern), 0)
    return docs.withColumn("word", F.explode(words)).drop("text")


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences (``n``).

    ``n_near`` counts the other qualifying words at edit distance 1. The most frequent of them is the word's ``form``,
    with count ``form_n``, if it occurs at least ``ratio`` times as often; otherwise both are NULL. Ties go to the first
    in code-point order. ``root`` is the end of the chain of ``form`` links, which may be the word itself.

    Each input row counts as one occurrence, including duplicates. NULL words and other columns are ignored, word length
    has no upper limit, and empty input gives empty output. Counts are partially aggregated before the shuffle.
    """
    if min_length < MIN_LENGTH or ratio <= 1:
        raise ValueError(
            f"Words need at least {MIN_LENGTH} code points, and a form must be the more frequent word."
        )
    words = occurrences.select(to_valid_utf8("word").alias("word")).filter(
        F.length("word") >= min_length
    )
    counts = materialize(
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )

    symmetric_pairs = find_one_edit_pairs(counts).selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    )
    neighbours = lookup_join(
        symmetric_pairs, counts.toDF("other", "other_n"), ["other"]
    ).groupBy("word")
    best = F.min(F.struct(-F.col("other_n"), "other", "other_n")).alias("best")
    candidates = counts.join(
        neighbours.agg(F.count("*").alias("n_near"), best), "word", "left"
    ).fillna(0, "n_near")
    form = F.when(F.col("best.other_n") >= ratio * F.col("n"), F.col("best"))
    forms = materialize(
        candidates.withColumns({"form": form["other"], "form_n": form["other_n"]}).drop(
            "best"
        )
    )

    with_roots = forms.join(
        _resolve_roots(forms.select("word", F.col("form").alias("root")).dropna()),
        "word",
        "left",
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(steps: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping. Counts rise along links, ruling out cycles."""
    while True:
        next_hops = materialize(
            lookup_join(steps, steps.toDF("root", "further"), ["root"], "left")
        )
        steps = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return steps
