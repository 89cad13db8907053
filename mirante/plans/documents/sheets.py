"""Parses domestic-violence spreadsheets, laid out as municipality, violence type, then one column per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    lower,
    struct,
    to_json,
    transform,
    try_element_at,
    zip_with,
)

from mirante.functions.columns import slice_from
from mirante.functions.csv import split_csv_cells, split_csv_records
from mirante.functions.dates import month_number
from mirante.functions.numbers import extract_integer
from mirante.functions.periods import (
    extract_half_year,
    extract_named_month,
    extract_sheet_year,
)
from mirante.functions.text import trim
from mirante.operators.rows import evaluate_once, unnest
from mirante.plans.crime.tables import DOMESTIC
from mirante.sources.saved import read_saved_downloads

DEFAULT_YEAR = 2025

# Strings that represent an empty cell after a spreadsheet has been decoded to text.
_NULL_TOKENS = ("", "nan", "none")
_FIRST_MONTH_COLUMN = 3


def sheets(downloads: DataFrame) -> DataFrame:
    """Return all spreadsheet downloads, including failed ones, with ``ano`` and ``semestre`` parsed from the link."""
    return downloads.where("kind = 'sheet'").withColumns(
        {
            "ano": coalesce(extract_sheet_year("url", "link_text"), lit(DEFAULT_YEAR)),
            "semestre": extract_half_year("link_text"),
            "mes": lit(None).cast("int"),
        }
    )


def violence_rows(documents: DataFrame) -> DataFrame:
    """Unpivot to one row per positive count. A column's month comes from the second row, falling back to its header."""

    def parse_column_month(header_cell: Column, subheader_cell: Column) -> Column:
        return coalesce(
            month_number(trim(subheader_cell)), extract_named_month(header_cell)
        )

    header, subheader = (
        coalesce(get("sheet_rows", index), array()) for index in (0, 1)
    )
    with_months = documents.where("http_status = 200").withColumn(
        "months", zip_with(header, subheader, parse_column_month)
    )
    rows = (
        unnest(with_months, slice_from("sheet_rows", 2), "cells", "row_no", first=2)
        .withColumns(
            {"municipio": trim(get("cells", 0)), "tipo": trim(get("cells", 1))}
        )
        .where(~lower("municipio").isin(*_NULL_TOKENS))
    )
    counts = unnest(
        rows,
        slice_from("cells", _FIRST_MONTH_COLUMN),
        "valor",
        "col_no",
        _FIRST_MONTH_COLUMN,
    )
    integer_part = extract_integer(trim("valor"), r"\A([0-9]{1,9})(?:\.[0-9]+)?\z")
    return (
        evaluate_once(counts, quantidade=integer_part)
        .where("quantidade > 0")
        .withColumns(
            {"tabela": lit(DOMESTIC), "mes": try_element_at("months", "col_no")}
        )
        .withColumn(
            "dados_brutos", to_json(struct("municipio", "tipo", "mes", "valor"))
        )
    )


def read_csv_sheets(
    spark: SparkSession,
    path: str,
    portal: str,
    title: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read UTF-8 CSV files as spreadsheet downloads. The period comes from ``title``, falling back to the file name."""
    sheet_rows = transform(
        split_csv_records("body", separator),
        lambda record: split_csv_cells(record, separator),
    )
    return read_saved_downloads(spark, path, portal, "sheet", title).withColumn(
        "sheet_rows", sheet_rows
    )
