"""Parse CSV file contents stored in a string column.

Each file has its own header, so the CSV reader and ``from_csv``, which require a single schema, cannot be used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from mirante.functions.columns import ColumnOrName
from mirante.functions.text import extract_all

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_CELL = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def split_csv_records(text: ColumnOrName, separator: str) -> Column:
    """Split CSV text into records, dropping the byte-order mark and empty lines but preserving quoted line breaks."""
    cell_regex = _cell_pattern(separator)
    record_regex = rf"(?=[^\r\n]){cell_regex}(?:{re.escape(separator)}{cell_regex})*+"
    return extract_all(regexp_replace(text, _BYTE_ORDER_MARK, ""), record_regex, 0)


def split_csv_cells(record: ColumnOrName, separator: str) -> Column:
    """Split a CSV record into unquoted cells without trimming whitespace."""
    cells = extract_all(
        concat(lit(separator), record),
        f"{re.escape(separator)}({_cell_pattern(separator)})",
    )
    # Fast path: most records have no quotes, and a plain split is several times faster.
    plain_cells = split(record, re.escape(separator))
    return when(contains(record, lit('"')), transform(cells, _unquote_cell)).otherwise(
        plain_cells
    )


def _cell_pattern(separator: str) -> str:
    return rf'(?:"{_INSIDE_QUOTES}"?)?+[^{re.escape(separator)}\r\n]*+'


def _unquote_cell(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, _QUOTED_CELL, 2))
    ).otherwise(cell)
