"""Synthetic training examples for the PII model, for use when no annotated data is available.

Synthetic PII values and similar-looking non-PII values (hard negatives) are inserted into corpus passages, so the model
trains on the contexts it will see at inference. No real PII is needed, and the labels are known by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.llm.frames import sample_by_hash, to_valid_utf8
from cratewise.llm.pii_candidates import quote_sql_string

# Maps each format placeholder to the characters it is sampled from.
_PLACEHOLDERS = {
    "#": "0123456789",
    "%": "12345",
    "~": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHJKLMNPQRSTUVWXYZ23456789",
    "*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}

_LONG_NUMBERS = [
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
]
_LOCAL_NUMBERS = [
    "0## #### ####",
    "0# ## ## ## ##",
    "0### ######",
    "### ### ###",
    "### ### ####",
    "###-####",
]
_DATES = ["19##-0%-1#", "1#.0%.19##", "%/1#/19##"]
_DIGESTS = [
    "~" * 32,
    "~" * 40,
    "~" * 64,
    "*" * 23 + "#",
    "~" * 8 + "-~~~~-~~~~-~~~~-" + "~" * 12,
]
# Test numbers published by the card networks, and variants with an invalid check digit.
_VALID_CARDS = [
    "4242 4242 4242 4242",
    "5105105105105100",
    "3714 496353 98431",
    "6011.0009.9013.9424",
]
_INVALID_CARDS = [f"{card[:-1]}7" for card in _VALID_CARDS]

# Each entry is (PII kind or None for a negative example, prefix phrases, value formats). Text after a "|" in a format
# is a suffix that follows the value and is excluded from its span.
_EXAMPLE_TEMPLATES = [
    (
        "email",
        ["", "contact ", "email: "],
        ["????? [at] ?????? [dot] com", "???.????(at)?????.org"],
    ),
    (
        "ip",
        ["", "client ", "IP: "],
        ["2001:db8:~~~~:~~~~:~~~:~~~~:~~:~~~~", "2001:db8::~~~~:~~", "fe80::~~~:~~~~"],
    ),
    ("card", ["card ", "Visa: ", "card number ", "tarjeta "], _LONG_NUMBERS),
    (
        "card",
        ["", "card ", "12 ", "2025 "],
        [f"{card}{suffix}" for card in _VALID_CARDS for suffix in ("", "| 737")],
    ),
    (
        None,
        ["", "12 ", "2025 "],
        [f"{number}{suffix}" for number in _INVALID_CARDS for suffix in ("", "| 737")],
    ),
    (
        "phone",
        ["", "call ", "Phone: "],
        ["(%##) ###-####", "%##-###-####", "%##.###.####"],
    ),
    ("phone", ["call me on ", "Tel. ", "mobile: ", "Telefon "], _LOCAL_NUMBERS),
    ("national_id", ["", "SSN: ", "social security number "], ["%##-%#-%###"]),
    (
        "iban",
        ["", "IBAN: ", "account "],
        ["DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14, "FR" + "#" * 25],
    ),
    ("birth_date", ["born ", "born on ", "DOB: ", "date of birth "], _DATES),
    ("secret", ['token = "', "api_key: ", "secret=", "Bearer ", "key "], _DIGESTS),
    (
        "secret",
        ["", "key ", "token="],
        ["AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
    ),
    (
        "secret",
        ["password: ", 'pwd = "', "password="],
        ["??????##", "?#*******!", "*?#***********"],
    ),
    (
        "secret",
        ["password: ", "passphrase=", 'pwd = "'],
        ["???????", "?" * 12, "?" * 22],
    ),
    (
        "secret",
        ["my password is ", 'the passcode was "'],
        ["??????##", "######", "?#*******!", "???#"],
    ),
    (
        None,
        ["my password is ", "the passphrase was "],
        ["????", "????????", "???????."],
    ),
    (
        None,
        ["the key: ", "token=", "my secret: "],
        ["?" * 6, "?" * 8, "?" * 9, "?" * 12],
    ),
    (
        None,
        ["", "order ", "invoice: ", "tracking number ", "id="],
        _LONG_NUMBERS + _LOCAL_NUMBERS,
    ),
    (None, ["serial ", "SKU: ", "ticket "], ["%##-###-####", "%##-%#-%###"]),
    (None, ["", "published ", "on ", "Date: "], _DATES),
    (None, ["", "commit ", "checksum: ", 'id = "'], _DIGESTS),
    (
        None,
        ["", "version ", "from ", "call ", "card ", "born "],
        ["%.#", "%.#.##", "19##-20##", "##", "####", "##.##"],
    ),
    (
        None,
        ["", "at ", "from ", "ISBN "],
        ["1#:%#:%#", "978-#-####-####-#", "## ### ###"],
    ),
    (
        None,
        ["note: ", "key: ", "name=", 'class="', "see https:"],
        ["???????", "??????????,"],
    ),
    (
        None,
        ["see https:", "path: ", "model: "],
        ["//????.com/??????/??????-####", "??????##"],
    ),
]


def generate_synthetic_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Generate ``max_examples`` short texts, each labelled with the ``spans`` of any inserted PII.

    Passages are taken from the texts with the lowest hashes and stripped of digits and symbols. They are reused if
    there are too few; with an empty corpus, values have no surrounding passage. About one in eight examples has its
    value and the preceding text uppercased.
    """
    texts = docs.select(
        F.xxhash64("text").alias("lot"), to_valid_utf8("text").alias("text")
    )
    passage_sql = "substr(text, int(pmod(lot, greatest(length(text) - 80, 1))) + 1, 80)"
    sample = sample_by_hash(
        texts.selectExpr("lot", f"{passage_sql} AS passage"), F.col("lot"), max_examples
    )
    passages = sample.agg(
        F.sort_array(
            F.collect_list(F.regexp_replace("passage", r"[^\p{L}\s.,]", ""))
        ).alias("pool")
    )

    templates = [
        (kind, cue, fmt)
        for kind, cues, formats in _EXAMPLE_TEMPLATES
        for cue in cues
        for fmt in formats
    ]
    templates_sql = ", ".join(
        quote_sql_string("|".join([kind or "", cue, fmt]))
        for kind, cue, fmt in templates
    )
    charset = (
        "CASE symbol "
        + " ".join(
            f"WHEN '{key}' THEN '{chars}'" for key, chars in _PLACEHOLDERS.items()
        )
        + " END"
    )
    char_sql = f"coalesce(substr({charset}, int(pmod(xxhash64(example, n), length({charset}))) + 1, 1), symbol)"
    examples = passages.selectExpr(
        "pool", f"explode(sequence(0, {max_examples - 1})) AS example"
    ).selectExpr(
        "example",
        f"split(array({templates_sql})[example % {len(templates)}], '[|]') AS template",
        "coalesce(get(pool, example % greatest(size(pool), 1)), '') AS passage",
    )
    parts = examples.selectExpr(
        "example",
        "template[0] AS kind",
        "left(passage, 50) || ' ' || template[1] AS head",
        f"array_join(transform(split(template[2], ''), (symbol, n) -> {char_sql}), '') AS value",
        """concat_ws('', get(template, 3), IF(endswith(template[1], '"'), '" ', ' '), substr(passage, 51)) AS tail""",
    )
    is_upper = "pmod(xxhash64(example), 8) = 0"
    cased = parts.withColumns(
        {
            name: F.expr(f"IF({is_upper}, upper({name}), {name})")
            for name in ("head", "value")
        }
    )
    span = "struct(kind, length(head) AS start, length(head) + length(value) AS end)"
    return cased.selectExpr(
        "head || value || tail AS text",
        f"filter(array({span}), span -> span.kind != '') AS spans",
    )
