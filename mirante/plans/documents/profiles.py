"""Profiles the layout of bulletins and spreadsheets. Each profile is computed per document, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    zeroifnull,
)

from mirante.functions.columns import array_first, length_of, slice_from
from mirante.functions.text import contains_any, trim
from mirante.operators.rows import evaluate_once, unnest
from mirante.plans.documents.bulletins import pages

KEYWORDS = ("ROUBO", "FURTO", "HOMICIDIO", "MUNICIPIO")
PREVIEW_LINES = 15
MAX_LISTED_VALUES = 9


def keyword_report(
    documents: DataFrame,
    municipalities: Sequence[str],
    keywords: Sequence[str] = KEYWORDS,
    marker: str = "MUNICIPIO",
) -> DataFrame:
    """Return the pages containing any of ``municipalities`` or ``marker``, with the matched terms and a preview."""

    def concat_matches(terms: Sequence[str]) -> Column:
        return concat_ws(
            ", ",
            *(when(col("capitals").contains(term.upper()), term) for term in terms),
        )

    preview_lines = split(substring_index("text", "\n", PREVIEW_LINES), "\n")
    return (
        evaluate_once(pages(documents, "text"), capitals=upper("text"))
        .where(contains_any("capitals", map(str.upper, [*municipalities, marker])))
        .select(
            "fetch_id",
            "page_no",
            concat_matches(municipalities).alias("municipalities"),
            concat_matches(keywords).alias("keywords"),
            array_join(array_remove(transform(preview_lines, trim), ""), "\n").alias(
                "preview"
            ),
        )
    )


def profile_structure(documents: DataFrame) -> DataFrame:
    """Return each table's dimensions and header. A page without tables yields one row with ``table_no`` 0."""
    return (
        pages(documents, "text", "cell_tables")
        .withColumn("tables_on_page", length_of("cell_tables"))
        .withColumn("has_text", coalesce("text", lit("")) != "")
        .select("*", posexplode_outer("cell_tables").alias("place", "grid"))
        .select(
            "fetch_id",
            "page_no",
            zeroifnull(col("place") + 1).alias("table_no"),
            "tables_on_page",
            length_of("grid").alias("row_count"),
            length_of(array_first("grid")).alias("column_count"),
            zeroifnull(array_max(transform("grid", length_of))).alias("widest_row"),
            array_join(array_first("grid"), "|", "").alias("header"),
            "has_text",
        )
    )


def sheet_columns(documents: DataFrame) -> DataFrame:
    """Count non-empty and distinct values per spreadsheet column, listing the values of low-cardinality columns."""

    def build_column_struct(header: Column, index: Column) -> Column:
        cells = transform("data", lambda row: get(row, index))
        return struct(
            header.alias("header"),
            F.filter(cells, lambda cell: cell != "").alias("cells"),
        )

    downloaded = documents.where("http_status = 200").withColumn(
        "data", slice_from("sheet_rows", 2)
    )
    with_row_count = downloaded.withColumn("data_rows", size("data").cast("bigint"))
    columns = unnest(
        with_row_count,
        transform(array_first("sheet_rows"), build_column_struct),
        "column",
        "col_no",
    )
    distinct_count = size("different")
    value_list = when(
        distinct_count.between(1, MAX_LISTED_VALUES),
        array_join(sort_array("different"), "|"),
    )
    return columns.withColumn("different", array_distinct("column.cells")).select(
        "fetch_id",
        "col_no",
        "column.header",
        "data_rows",
        size("column.cells").cast("bigint").alias("filled"),
        distinct_count.cast("bigint").alias("distinct_values"),
        value_list.alias("value_list"),
    )
