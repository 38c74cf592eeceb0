"""Spark SQL expressions that generate high-recall PII candidate spans and their features.

All expressions operate on a single row. The patterns are written to run in linear time without stack growth on any
input, and span offsets are computed from cumulative sums rather than substring searches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

_CONTEXT_CHARS = 32
_SCAN_BLOCK = 128


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated once, even if referenced repeatedly or in a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def cumulative_sql(values: str, combine: Callable[[str, str], str]) -> str:
    """Build SQL for the n + 1 cumulative sums or maxima of n integers, starting from 0.

    The scan runs in blocks because each append copies the array.
    """

    def build_scan(items: str, initial: str) -> str:
        merge_sql = f"(so_far, item) -> array_append(so_far, {combine('element_at(so_far, -1)', 'item')})"
        return f"aggregate({items}, array({initial}), {merge_sql})"

    size = _SCAN_BLOCK
    blocks = f"transform(sequence(0, int(size(items) DIV {size})), n -> slice(items, n * {size} + 1, {size}))"
    totals = f"transform(blocks, block -> aggregate(block, 0, (total, item) -> {combine('total', 'item')}))"
    scans = f"flatten(transform(blocks, (block, n) -> slice({build_scan('block', 'carried[n]')}, 1, {size})))"
    return sql_let(
        "items",
        values,
        sql_let("blocks", blocks, sql_let("carried", build_scan(totals, "0"), scans)),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates PII candidates from the leftmost non-overlapping matches of ``pattern``.

    ``check`` is a SQL predicate that validates a match using its ``value`` and ``digits``. A valid match from a base
    generator is always PII, regardless of the model's prediction. ``cues`` are keywords that often precede this kind
    of PII. ``needs`` is a SQL prefilter over ``text`` and ``has_digit``; texts that fail it can't match and are skipped.
    """

    kind: str
    pattern: str
    check: str
    cues: str
    needs: str = "has_digit"
    is_base: bool = False


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LUHN = """aggregate(
    transform(split(reverse(digits), ''),
        (digit, n) -> int(IF(n % 2 = 0, digit, translate(digit, '123456789', '246813579')))),
    0, (total, digit) -> total + digit) % 10 = 0"""
_MOD_97 = """aggregate(
    split(replace(substr(value, 5) || left(value, 4), ' ', ''), ''),
    0, (rest, symbol) -> (rest * IF(symbol <= '9', 10, 100) + int(conv(symbol, 36, 10))) % 97) = 1"""

# Context keywords that precede each kind of PII, and those that precede similar-looking non-PII values.
_EMAIL_CUES = "e-?mail|mail|contact|write|reach|courriel|correo"
_IP_CUES = "ip|ipv6|address|host|client|server|from"
_CARD_CUES = "card|visa|mastercard|amex|payment|karte|kreditkarte|carte|tarjeta"
_PHONE_CUES = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
_PASSWORD_CUES = "password|passphrase|passcode|passwd|pwd|passwort|contraseña"
_SECRET_CUES = f"token|key|apikey|secret|bearer|credentials?|{_PASSWORD_CUES}"
_NON_PII_CUES = "order|invoice|serial|isbn|sku|version|build|commit|checksum|sha|hash|ticket|tracking|total|published"

# Card number formats: groups of four, groups of four and six plus the remaining digits, or no separators.
_CARD = r"[2-6](?<![0-9].)[0-9]{3}(?:(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{4,5}|[0-9]{9,15})"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        _EMAIL_CUES,
        needs="contains(text, '@')",
        is_base=True,
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "value RLIKE " + quote_sql_string(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        _IP_CUES,
        is_base=True,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length(digits) BETWEEN 12 AND 19 AND {_LUHN}",
        _CARD_CUES,
        is_base=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(digits) BETWEEN 9 AND 15",
        _PHONE_CUES,
        needs="contains(text, '+')",
        is_base=True,
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        "true",
        _EMAIL_CUES,
        needs="contains(text, '[') OR contains(text, '(')",
    ),
    CandidateGenerator(
        "ip",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?+[0-9a-f]{1,4}+){2,7}+(?![\w:])",
        "contains(value, '::') OR regexp_count(value, ':') = 7",
        _IP_CUES,
        needs="has_digit AND contains(text, ':')",
    ),
    CandidateGenerator(
        "phone",
        r"[(0-9](?<![\w+].)[0-9]{1,4}+\)?(?:[ .-][0-9]{2,8}+){1,4}+",
        "value RLIKE "
        + quote_sql_string(r"^(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$"),
        _PHONE_CUES,
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "NOT value RLIKE '^(?:000|666|9)|-00-|-0000'",
        "ssn|social|taxpayer|insurance",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _MOD_97,
        "iban|account|bank|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "birth_date",
        r"[0-9](?<![\w./-].)[0-9]{0,3}+[./-][0-9]{1,2}+[./-][0-9]{2,4}+(?![0-9])",
        "length(digits) BETWEEN 6 AND 8",
        "born|birth|birthday|dob|geboren|née?|nacido|nacida",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w/+-])(?=[\w/+-]{20})[A-Za-z_/+-]*+[0-9][\w/+-]*+",
        "value RLIKE '^(?:AKIA|ghp_|sk-|sk_|xox[bp]-)'",
        _SECRET_CUES,
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"']{6,}+""",
        "digits != '' AND digits != value",
        _SECRET_CUES,
        needs="contains(text, '=') OR contains(text, ':')",
    ),
    CandidateGenerator(
        "secret",
        r"""(?i)(?<=pass(?:wor[dt]|phrase|code) (?:is|was|ist) ["']?)[^\s"']{4,}+""",
        "value RLIKE " + quote_sql_string(r"[^\p{L}.,;!?]|\p{Ll}\p{Lu}"),
        _SECRET_CUES,
        needs=" OR ".join(
            f"contains(text, '{part}')"
            for part in ("asswor", "assphr", "asscod", "PASS")
        ),
    ),
    # A card number next to other digits is matched as one longer run, which fails validation. These two generators
    # look for a card number at either end of the run.
    CandidateGenerator("card", f"{_CARD}(?![0-9])", _LUHN, _CARD_CUES),
    CandidateGenerator("card", f"{_CARD}(?![ .-]?[0-9])", _LUHN, _CARD_CUES),
)

KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
BASE_KINDS = tuple(generator.kind for generator in GENERATORS if generator.is_base)


def case_by_generator(
    index_sql: str, build_expr: Callable[[CandidateGenerator], str]
) -> str:
    cases = " ".join(
        f"WHEN {index} THEN {build_expr(generator)}"
        for index, generator in enumerate(GENERATORS)
    )
    return f"CASE {index_sql} {cases} END"


def _has_preceding_cue(cues: str) -> str:
    return "before RLIKE " + quote_sql_string(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})"
    )


# SQL expressions over a candidate's ``value``, ``digits`` and ``is_valid``, and its ``before`` and ``after`` context.
FEATURES = {
    "generator": "search.generator",
    "is_valid": "is_valid",
    "length": "least(length(value), 64)",
    "digits": "least(length(digits), 32)",
    "has_lower_case": "value != upper(value)",
    "has_upper_case": "value != lower(value)",
    "separators": "least(regexp_count(value, '[ ./:-]'), 8)",
    "has_cue": case_by_generator(
        "search.generator", lambda generator: _has_preceding_cue(generator.cues)
    ),
    "has_password_cue": _has_preceding_cue(_PASSWORD_CUES),
    "has_harmless_cue": _has_preceding_cue(_NON_PII_CUES),
    "is_assigned": "before RLIKE " + quote_sql_string(r"""[=:] ?["']?\z"""),
    "continues_left": "before RLIKE " + quote_sql_string(r"(?:\w|\w[./-]|[0-9)] )\z"),
    "continues_right": "after RLIKE " + quote_sql_string(r"^(?:[\w@]|[./-]\w| [0-9])"),
}


def candidates_sql(text_sql: str) -> str:
    """Build SQL for an array of all candidates, with ``start``, ``generator``, ``end``, ``is_valid`` and ``features``.

    Offsets are zero-based and measured in code points; ``end`` is exclusive.
    """
    empty_array = "CAST(array() AS array<string>)"
    searches = ", ".join(
        f"""IF({generator.needs},
            struct({index} AS generator, regexp_extract_all(text, {quote_sql_string(generator.pattern)}, 0) AS hits,
                split(text, {quote_sql_string(generator.pattern)}) AS gaps),
            struct({index} AS generator, {empty_array} AS hits, {empty_array} AS gaps))"""
        for index, generator in enumerate(GENERATORS)
    )
    features = ", ".join(f"int({feature})" for feature in FEATURES.values())
    candidate = f"""struct(ends[i + 1] - length(value) AS start, search.generator AS generator, ends[i + 1] AS end,
        is_valid AS is_valid, array({features}) AS features)"""
    for name, value in (
        (
            "is_valid",
            case_by_generator("search.generator", lambda generator: generator.check),
        ),
        ("digits", "regexp_replace(value, '[^0-9]+', '')"),
        ("before", f"right(search.gaps[i], {_CONTEXT_CHARS})"),
        ("after", "left(search.gaps[i + 1], 2)"),
    ):
        candidate = sql_let(name, value, candidate)
    offset_deltas = (
        "transform(search.hits, (value, i) -> length(search.gaps[i]) + length(value))"
    )
    end_offsets = cumulative_sql(offset_deltas, lambda acc, x: f"{acc} + {x}")
    spans = sql_let(
        "ends", end_offsets, f"transform(search.hits, (value, i) -> {candidate})"
    )
    all_spans = f"flatten(transform(filter(array({searches}), search -> size(search.hits) > 0), search -> {spans}))"
    return sql_let(
        "text", text_sql, sql_let("has_digit", "text RLIKE '[0-9]'", all_spans)
    )
