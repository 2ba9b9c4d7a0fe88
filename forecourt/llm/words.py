"""Words of a text as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Capital letters outside ASCII, which lower() would change too.
OTHER_CAPITAL = r"[\x{80}-\x{10FFFF}&&[\p{IsUppercase}\p{Lt}]]"


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased.

    ``lower()`` is much faster than ``translate()`` and gives the same
    unless the text has capitals outside ASCII.
    """
    return F.when(text.rlike(OTHER_CAPITAL),
                  F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The text's words in order: runs of letters, digits and characters
    outside ASCII, with A-Z lower-cased.  Null has none."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
