"""Explode downloaded bulletins into pages, tables, rows and lines.

Each step preserves its input columns, so a bulletin's period and URL propagate to its rows without a
join. The optimizer prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrays_zip, col, size, split, transform

from mirante.functions.columns import slice_from
from mirante.functions.periods import (
    extract_bulletin_month,
    extract_bulletin_year,
    file_name,
)
from mirante.functions.text import trim
from mirante.operators.rows import unnest


def bulletins(downloads: DataFrame) -> DataFrame:
    """Return all bulletin downloads, including failed ones, with ``ano`` and ``mes`` parsed from their links."""
    return downloads.where("kind = 'bulletin'").withColumns(
        {
            "file_name": file_name("url"),
            "ano": extract_bulletin_year("url", "link_text"),
            "mes": extract_bulletin_month("url"),
        }
    )


def pages(
    documents: DataFrame, *fields: str, first: int = 1, last: int | None = None
) -> DataFrame:
    """Explode pages ``first`` to ``last`` of successfully downloaded bulletins, reading only the given ``fields``."""
    fetched_df = documents.where("http_status = 200").withColumns(
        {name: col(f"doc_pages.{name}") for name in fields}
    )
    selected_pages = F.slice(
        arrays_zip(*fields),
        first,
        size(fields[0]) if last is None else last - first + 1,
    )
    return (
        unnest(fetched_df, selected_pages, "page", "page_no", first)
        .drop(*fields)
        .select("*", "page.*")
    )


def tables(pages_df: DataFrame) -> DataFrame:
    """Explode each page into one row per table, with its cells in ``grid``."""
    return unnest(pages_df, "cell_tables", "grid", "table_no")


def extract_table_rows(tables_df: DataFrame, with_header: bool = False) -> DataFrame:
    """Explode each table into rows with ``raw_cells`` (as decoded) and ``cells`` (trimmed, nulls removed)."""
    start_row = 1 if with_header else 2
    rows_df = unnest(
        tables_df, slice_from("grid", start_row), "raw_cells", "row_no", start_row
    )
    return rows_df.withColumn("cells", transform(array_compact("raw_cells"), trim))


def extract_scanned_lines(
    documents: DataFrame, first: int = 1, last: int | None = None
) -> DataFrame:
    """Split the OCR text of pages ``first`` to ``last`` into lines, as ``raw_line`` and the trimmed ``line``."""
    ocr_df = pages(documents, "ocr_text", first=first, last=last)
    return unnest(ocr_df, split("ocr_text", "\n"), "raw_line", "line_no").withColumn(
        "line", trim("raw_line")
    )
