"""Parse crime statistics from bulletin tables.

The tables have no fixed schema, so fields are inferred from cell contents: the place name is a text cell and the
quantity is the last numeric cell. Every parser adds ``tabela``, ``municipio``, ``tipo``, ``quantidade`` and the raw
row as ``dados_brutos``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_min,
    coalesce,
    initcap,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    to_json,
    transform,
    upper,
    when,
)

from mirante.functions.columns import (
    classify,
    array_first,
    array_last,
    slice_from,
    bind_once,
)
from mirante.functions.numbers import extract_integer, plain_integer
from mirante.functions.text import SPACE, contains_any, trim
from mirante.operators.rows import evaluate_once
from mirante.plans.crime.tables import DEATHS, HOMICIDE, ROBBERY, THEFT
from mirante.plans.documents.bulletins import pages, extract_table_rows, tables

# Keywords used to classify pages, tables and cells. Matching is accent-sensitive.
HOMICIDE_PAGE_KEYWORDS = ("homicidio", "homicídio", "feminicidio")
HOMICIDE_TYPE_KEYWORDS = ("doloso", "culposo", "feminicidio")
DEATH_HEADER_KEYWORDS = ("morte", "violenta", "homicid", "cvli")
DEATH_TYPE_KEYWORDS = ("homicidio", "latrocinio", "morte")
DEATH_TYPE_STEMS = ("HOMICID", "FEMINIC", "LATROC", "LESÃO", "CONFRONTO")
NON_MUNICIPALITY_LABELS = ("TOTAL", "SUBTOTAL", "MUNICÍPIO", "MUNICIPIO")

# Default labels for rows with no crime type and for statewide totals.
GENERIC_DEATH_TYPE = "Morte violenta"
GENERIC_HOMICIDE_TYPE = "Homicídio"
STATEWIDE_LABEL = "Estado"

MAX_MUNICIPAL_COUNT = 99_999

# Matches a parenthesized group containing a digit, plus leading whitespace. Other groups are captured to preserve them.
# Consuming those whole, and matching only from the start of a whitespace run, keeps the search linear.
_PARENTHESIZED_NUMBERS_PATTERN = (
    rf"(?<!{SPACE}){SPACE}*+\([^)0-9]*+[0-9][^)]*+\)|(\([^)]*+)"
)


def state_totals(documents: DataFrame) -> DataFrame:
    """Extract statewide totals from page 1 rows that mention either robbery or theft, but not both."""
    text = upper(array_join("raw_cells", " "))
    has_robbery = text.contains("ROUBO")
    has_theft = text.contains("FURTO")
    tables_df = tables(pages(documents, "cell_tables", last=1)).where("size(grid) >= 2")
    numbers = transform("cells", lambda cell: plain_integer(_strip_separators(cell)))
    totals_df = _extract_positive_rows(
        extract_table_rows(tables_df, with_header=True).where(has_robbery != has_theft),
        tabela=when(has_robbery, ROBBERY).otherwise(THEFT),
        municipio=lit(None).cast("string"),
        quantidade=array_last(array_compact(numbers)),
    )
    return totals_df.withColumns(
        {"regiao": lit(STATEWIDE_LABEL), "tipo": initcap("tabela")}
    )


def death_rows(documents: DataFrame) -> DataFrame:
    """Extract violent deaths by municipality from all page 2 tables, stripping parenthesized numbers from names."""

    def slice_from_place_name(texts: Column) -> Column:
        name_positions = transform(
            texts, lambda cell, index: when(clean_place_name(cell) != "", index + 1)
        )
        return slice_from(texts, array_min(name_positions))

    rows_df = extract_table_rows(
        tables(pages(documents, "cell_tables", first=2, last=2))
    )
    deaths_df = _extract_positive_rows(
        rows_df.withColumn("texts", bind_once(_text_cells(), slice_from_place_name)),
        tabela=lit(DEATHS),
        municipio=clean_place_name(array_first("texts")),
        tipo=coalesce(
            array_first(_trailing_texts_containing(DEATH_TYPE_KEYWORDS)),
            lit(GENERIC_DEATH_TYPE),
        ),
        quantidade=_parse_plain_quantity(),
    )
    return deaths_df.where("municipio IS NOT NULL")


def homicide_rows(documents: DataFrame) -> DataFrame:
    """Extract rows from homicide tables on any page whose text contains a homicide keyword."""
    pages_df = pages(documents, "text", "cell_tables").where(
        contains_any(lower("text"), HOMICIDE_PAGE_KEYWORDS)
    )
    rows_df = extract_table_rows(
        tables(pages_df).where(_header_contains_any("homicid"))
    )
    return _extract_positive_rows(
        rows_df.withColumn("texts", _text_cells()),
        tabela=lit(HOMICIDE),
        municipio=array_first("texts"),
        tipo=coalesce(
            array_last(_trailing_texts_containing(HOMICIDE_TYPE_KEYWORDS)),
            lit(GENERIC_HOMICIDE_TYPE),
        ),
        quantidade=_parse_plain_quantity(),
    )


def property_crime_rows(documents: DataFrame) -> DataFrame:
    """Extract robberies and thefts by municipality from page 1 tables whose header mentions either crime."""
    crime_table = classify(
        {name: _header_contains_any(name) for name in (ROBBERY, THEFT)}
    )
    tables_df = tables(pages(documents, "cell_tables", last=1)).withColumn(
        "tabela", crime_table
    )
    crimes_df = _extract_positive_rows(
        extract_table_rows(tables_df.where("tabela IS NOT NULL")),
        municipio=array_first(
            _text_cells(shortest=3, ignoring=NON_MUNICIPALITY_LABELS)
        ),
        tipo=initcap("tabela"),
        quantidade=_parse_municipal_quantity(),
    )
    return crimes_df.where("municipio IS NOT NULL")


def death_type_rows(documents: DataFrame) -> DataFrame:
    """Extract deaths by municipality and totals by type from page 2 tables whose header contains a death keyword."""
    tables_df = tables(pages(documents, "cell_tables", first=2, last=2)).where(
        _header_contains_any(*DEATH_HEADER_KEYWORDS)
    )
    rows_df = evaluate_once(
        extract_table_rows(tables_df),
        texts=_text_cells(ignoring=(*NON_MUNICIPALITY_LABELS, "CVLI")),
    )
    return _extract_positive_rows(
        rows_df.where("size(texts) > 0"),
        tabela=lit(DEATHS),
        municipio=array_first(F.filter("texts", lambda cell: ~is_death_type(cell))),
        tipo=coalesce(
            array_first(F.filter("texts", is_death_type)), lit(GENERIC_DEATH_TYPE)
        ),
        quantidade=_parse_municipal_quantity(),
    )


def clean_place_name(name: Column) -> Column:
    """Strip the parenthesized numbers that bulletins append to place names, as in 'Itá (2 - 6)'."""
    return trim(regexp_replace(name, _PARENTHESIZED_NUMBERS_PATTERN, "$1"))


def is_death_type(text: Column) -> Column:
    """Return whether ``text`` is a type of violent death rather than a place name."""
    return contains_any(upper(text), DEATH_TYPE_STEMS)


def _extract_positive_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, keep rows with a positive quantity, and attach the raw cells as JSON."""
    return (
        evaluate_once(df, **columns)
        .where("quantidade > 0")
        .withColumn("dados_brutos", to_json("raw_cells"))
    )


def _text_cells(shortest: int = 4, ignoring: Sequence[str] = ()) -> Column:
    def is_text(cell: Column) -> Column:
        has_words = (length(cell) >= shortest) & cell.rlike(r"\p{L}")
        return has_words & ~upper(cell).isin(*ignoring) if ignoring else has_words

    return F.filter("cells", is_text)


def _trailing_texts_containing(keywords: Sequence[str]) -> Column:
    return F.filter(
        slice_from("texts", 2), lambda cell: contains_any(lower(cell), keywords)
    )


def _header_contains_any(*keywords: str) -> Column:
    return contains_any(lower(array_join(array_first("grid"), " ")), keywords)


def _strip_separators(cell: Column) -> Column:
    return replace(replace(cell, lit(".")), lit(","))


def _parse_plain_quantity() -> Column:
    return array_last(array_compact(transform("cells", plain_integer)))


def _parse_municipal_quantity() -> Column:
    numbers = transform(
        "cells",
        lambda cell: extract_integer(_strip_separators(cell), r"\A0*([0-9]{1,9})\z"),
    )
    return array_last(
        F.filter(numbers, lambda number: number.between(1, MAX_MUNICIPAL_COUNT))
    )
