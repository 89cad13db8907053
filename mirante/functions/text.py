"""Text cleaning and matching."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_extract_all

from mirante.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property, and the equivalent regex pattern.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))
SPACE = r"\p{IsWhite_Space}"


def strip_accents(word: str) -> str:
    """Remove accents from a Python string, for use in building word lists."""
    return "".join(
        char
        for char in unicodedata.normalize("NFD", word)
        if not unicodedata.combining(char)
    )


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def extract_all(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from every match of a constant pattern into an array."""
    return regexp_extract_all(text, lit(pattern), group)


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the literal ``substrings`` (case-sensitive)."""
    patterns = [re.escape(substring) for substring in substrings]
    return as_column(text).rlike("|".join(patterns)) if patterns else lit(False)
