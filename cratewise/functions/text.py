"""Text comparison and strict number parsing."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def starts_with_ignore_case(text: Column, prefix: str) -> Column:
    """Check whether ``text`` starts with the literal ``prefix``, ignoring case for ASCII letters only."""
    return text.rlike(rf"(?i)\A{re.escape(prefix)}")


def contains_ignore_case(text: Column, term: str) -> Column:
    """Check whether ``text`` contains the literal ``term``, ignoring case for ASCII letters only."""
    return text.rlike(f"(?i){re.escape(term)}")


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def parse_field(column: str, data_type: str) -> str:
    """Build a SQL expression that parses a text column as a string or numeric type.

    Numbers must use plain ASCII notation and fit the type, otherwise the result is NULL. A cast alone would also
    accept surrounding whitespace, ``NaN`` and suffixes such as ``1d``.
    """
    if data_type == "string":
        return f"`{column}`"
    pattern = _DECIMAL_NUMBER if data_type == "double" else _WHOLE_NUMBER
    return (
        f"IF(`{column}` RLIKE r'{pattern}', try_cast(`{column}` AS {data_type}), NULL)"
    )
