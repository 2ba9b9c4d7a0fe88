"""Text expressions: parsing the car description, colours, names and phones.

All but the Unicode folding are native Spark expressions, so they run inside
whole-stage code generation.  Unicode normalisation (NFC) has no built-in
Spark function, so it is a vectorised pandas UDF; callers apply it to
distinct values only, never to every sale.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The car description reads "<brand> <model words>, <colour>".  The snowflake
# model takes the text between the first word and the next comma as the
# model name; `(?s)` lets `.` cross line breaks, and a description that does
# not match keeps its whole text.
MODEL_PATTERN = r"(?s)^\S+\s+(.+?),\s*.*$"


def field(col: Column | str, sep: str, n: int) -> Column:
    """The n-th ``sep``-separated field, counted from 1; '' when missing."""
    return F.split_part(F.col(col) if isinstance(col, str) else col, F.lit(sep), F.lit(n))


def strip_ws(col: Column | str) -> Column:
    """Remove white space at both ends (spaces, tabs and line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def brand_first_word(auto: Column | str) -> Column:
    """Snowflake-model brand: the description up to its first space."""
    return field(auto, " ", 1)


def model_words(auto: Column | str) -> Column:
    """Snowflake-model model name: after the first word, before the comma."""
    c = F.col(auto) if isinstance(auto, str) else auto
    return F.regexp_replace(c, MODEL_PATTERN, "$1")


def brand_with_model(auto: Column | str) -> Column:
    """Priced-car-model brand: the description up to its first comma."""
    return field(auto, ",", 1)


def colour_raw(auto: Column | str) -> Column:
    """The second comma-separated field, unchanged ('' without a comma)."""
    return field(auto, ",", 2)


def colour_name(auto: Column | str) -> Column:
    """The colour with surrounding white space removed; case is kept."""
    return strip_ws(colour_raw(auto))


def phone_key(phone: Column | str) -> Column:
    """One international spelling per phone number.

    With ``t`` the trimmed phone and ``d`` its ASCII digits: a leading '+'
    gives '+d'; a leading '00' is an international prefix; an 11-digit
    number starting with 8 is a Russian trunk-prefixed number (+7).  Any
    other phone is returned as typed.
    """
    raw = F.col(phone) if isinstance(phone, str) else phone
    t = strip_ws(raw)
    d = F.regexp_replace(t, r"[^0-9]", "")
    return (F.when(t.startswith("+"), F.concat(F.lit("+"), d))
            .when(d.startswith("00"), F.concat(F.lit("+"), F.substr(d, F.lit(3))))
            .when((F.length(d) == 11) & d.startswith("8"),
                  F.concat(F.lit("+7"), F.substr(d, F.lit(2))))
            .otherwise(raw))


def normalised_phone(key: Column) -> Column:
    """The phone key when it is in international form, else null."""
    return F.when(key.startswith("+"), key)


_WS_RUN = re.compile(r"\s+")


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).lower()


def _name_fold(value):
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value).strip()
    return _WS_RUN.sub(" ", text).lower()


@F.pandas_udf(T.StringType())
def nfc_lower(values: pd.Series) -> pd.Series:
    """Unicode NFC form, lower-cased by Unicode rules."""
    return values.map(_fold)


@F.pandas_udf(T.StringType())
def name_fold(values: pd.Series) -> pd.Series:
    """NFC, trimmed, inner white-space runs made one space, lower-cased."""
    return values.map(_name_fold)
