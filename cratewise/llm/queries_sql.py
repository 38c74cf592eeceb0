"""DuckDB SQL equivalents of ``queries``, where expressible in SQL. These compare strings instead of hashes."""

from cratewise.queries.fragments_sql import fold_ascii

_WORD = r"'[^\x20\x09-\x0D]+'"
_NGRAM_SIZES = [3, 5, 7, 10]
_COVERED_CHARACTERS = ", ".join(
    f"sum(size) FILTER (n = {n} AND is_later) AS covered_{n}" for n in _NGRAM_SIZES
)
_COVERAGES = ", ".join(
    f"coalesce(covered_{n} / word_chars, 0) AS ngram_coverage_{n}" for n in _NGRAM_SIZES
)
_WORDS_OF_TEXTS = "SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts"


def _padded_ngram_sql(size: int) -> str:
    """Return SQL for the n-gram starting at each word, as a list padded with NULL past the end of the text."""
    return f"[{', '.join(f'lead(word, {i}) OVER (PARTITION BY doc_id ORDER BY place)' for i in range(size))}]"


REPETITION_REPORT = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words FROM documents
), words AS (
    SELECT *, length(word) AS size, {_padded_ngram_sql(_NGRAM_SIZES[-1])} AS ahead FROM ({_WORDS_OF_TEXTS})
), ngrams AS (
    SELECT doc_id, n, place AS start, ahead[:n] AS ngram
    FROM words, unnest({_NGRAM_SIZES}) sizes(n) WHERE ahead[n] IS NOT NULL
), repeated AS (
    SELECT doc_id, n, start, start > min(start) OVER same AS is_later FROM ngrams
    WINDOW same AS (PARTITION BY doc_id, ngram) QUALIFY count(*) OVER same > 1
), covered AS (
    SELECT doc_id, count(*) FILTER (n = 3) AS repeat_words, {_COVERED_CHARACTERS}
    FROM (
        SELECT doc_id, n, place, bool_or(is_later) AS is_later
        FROM (SELECT *, unnest(range(start, start + n)) AS place FROM repeated) GROUP BY ALL
    ) JOIN words USING (doc_id, place)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, sum(copies - 1) AS dup_lines, sum((copies - 1) * size) AS dup_chars
    FROM (
        SELECT doc_id, line, length(array_to_string(regexp_extract_all(line, {_WORD}), '')) AS size, count(*) AS copies
        FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts) GROUP BY ALL
    ) WHERE size > 0 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(dup_lines, 0)::BIGINT AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words, coalesce(dup_chars / word_chars, 0) AS line_coverage, {_COVERAGES},
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND line_coverage <= 0.3 AND ngram_coverage_3 <= 0.5 AND ngram_coverage_5 <= 0.4
           AND ngram_coverage_7 <= 0.35 AND ngram_coverage_10 <= 0.3 AS kept
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({fold_ascii("text")}, {_WORD}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, {_padded_ngram_sql(5)} AS shingle
    FROM ({_WORDS_OF_TEXTS}) QUALIFY place = 1 OR shingle[5] IS NOT NULL
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT source, target
    FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, target FROM reachable JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""
