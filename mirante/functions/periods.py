"""Extract a document's reporting period from its URL and link text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from mirante.functions.columns import (
    ColumnOrName,
    as_column,
    decode,
    array_first,
    bind_once,
)
from mirante.functions.dates import (
    MONTH_BY_ABBREVIATION,
    MONTH_BY_NAME,
    extract_first_year,
)
from mirante.functions.numbers import extract_integer
from mirante.functions.text import SPACE, strip_accents

# Month spellings to match in file names, in priority order: full names, with or without accents, then abbreviations.
_MONTH_BY_SPELLING = {
    spelling: month
    for name, month in MONTH_BY_NAME.items()
    for spelling in (name, strip_accents(name))
} | MONTH_BY_ABBREVIATION

# Bulletins from 2023 were published under names such as 23.05_maio.pdf.
_SHORT_2023 = r"23\.[0-9]{2}_"
_MONTH_DIGITS = r"[-_]([0-9]{2})[-_.]"
_HALF_YEAR = rf"[12]º?{SPACE}*+semestre|semestre{SPACE}*+[12]"


def file_name(url: ColumnOrName) -> Column:
    """Return the part of a URL after its last slash."""
    return substring_index(url, "/", -1)


def extract_named_month(
    text: ColumnOrName, month_by_spelling: Mapping[str, int] = MONTH_BY_ABBREVIATION
) -> Column:
    """Return the month for the first listed spelling found anywhere in ``text`` (case-insensitive), or null."""
    spellings = lit(list(month_by_spelling))
    matches = bind_once(
        lower(text),
        lambda lowered: F.filter(
            spellings, lambda spelling: lowered.contains(spelling)
        ),
    )
    return decode(array_first(matches), month_by_spelling)


def extract_bulletin_year(url: ColumnOrName, link_text: ColumnOrName) -> Column:
    """Extract the year from a bulletin's file name, falling back to its link text."""
    full_year = coalesce(
        extract_first_year(file_name(url)), extract_first_year(link_text)
    )
    return when(as_column(url).rlike(_SHORT_2023), 2023).otherwise(full_year)


def extract_bulletin_month(url: ColumnOrName) -> Column:
    """Extract the month from a bulletin's file name, preferring a month name over a number."""
    name = file_name(url)
    month = extract_integer(name, _MONTH_DIGITS)
    return coalesce(
        extract_named_month(name, _MONTH_BY_SPELLING), when(month.between(1, 12), month)
    )


def extract_sheet_year(url: ColumnOrName, link_text: ColumnOrName) -> Column:
    """Extract the year from a spreadsheet's link text, falling back to its full URL."""
    return coalesce(extract_first_year(link_text), extract_first_year(url))


def extract_half_year(link_text: ColumnOrName) -> Column:
    """Extract the half-year (1 or 2) from text such as '1º semestre' or 'Semestre 2', or null if there is none."""
    return extract_integer(regexp_extract(lower(link_text), _HALF_YEAR, 0), "([12])")
