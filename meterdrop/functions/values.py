"""Validating and parsing numbers written as text in the published files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that mean "no value" in the published ';'-separated files.
MISSING_TOKENS = ["", "NA", "NaN", "NULL", "null", "N/A", "nan"]
# A plain decimal number: optional sign, digits, optional '.' and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# A whole number: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def is_missing(text: Column) -> Column:
    """True for null or a missing-value token."""
    return text.isNull() | text.isin(MISSING_TOKENS)


def is_number_or_missing(text: Column) -> Column:
    """True when the text parses as a plain decimal or means missing."""
    return is_missing(text) | text.rlike(PLAIN_DECIMAL)


def parse_number(text: Column) -> Column:
    """The text as a double; null for a missing token (or anything invalid)."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_numbers(texts: Column) -> Column:
    """An array of texts as doubles, each as parse_number gives it.

    A cast also takes texts such as ``1e3``, ``5.`` or ``.5``, which are no plain decimals.
    They hold a letter, a blank or a dot beside no digit, so most arrays pass one look at
    all of their texts, and only the others have each text matched.
    """
    joined = F.concat_ws(";", F.lit(""), texts, F.lit(""))
    plain = joined.rlike(r"^[0-9.;+-]*+\z")
    for odd in (";.", ".;", "+.", "-."):
        plain = plain & ~joined.contains(odd)
    return F.when(plain, texts.try_cast("array<double>")).otherwise(F.transform(texts, parse_number))
