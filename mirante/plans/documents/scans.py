"""Extracts crime counts from the OCR text of bulletins, where a data line is a name followed by numbers.

Output rows have ``tabela``, ``municipio``, ``tipo``, ``quantidade`` and the source line in ``dados_brutos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    transform,
    upper,
    when,
)

from mirante.functions.columns import classify, decode, fill_forward
from mirante.functions.numbers import extract_integer
from mirante.functions.text import SPACE, extract_all, trim
from mirante.operators.rows import evaluate_once, unnest
from mirante.plans.crime.tables import DEATHS, HOMICIDE, ROBBERY, THEFT
from mirante.plans.documents.bulletins import pages, extract_scanned_lines
from mirante.plans.documents.cells import (
    GENERIC_DEATH_TYPE,
    GENERIC_HOMICIDE_TYPE,
    is_death_type,
)
from mirante.plans.documents.names import Gazetteer

YEAR_COLUMNS = 5
MAX_YEARLY_COUNT = 10_000

# Accented letters allowed in names, and the labels that identify summary lines.
_ACCENTED_LETTERS = "ÀÁÂÃÄÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
SUMMARY_NAMES = ("TOTAL", "SUBTOTAL", "ESTADO", "SC")

_NAME_CHARACTERS = f"A-Za-z{_ACCENTED_LETTERS}{_ACCENTED_LETTERS.lower()}{SPACE}"
_NAME_AND_NUMBERS_PATTERN = (
    rf"\A([{_NAME_CHARACTERS}]++)(?<={SPACE})([0-9][0-9{SPACE}]*+)"
)
# On homicide pages, OCR misreads some zeros as 'O', 'O)' or ')'. The name therefore ends at the last word containing
# a letter other than 'O'.
_UNAMBIGUOUS_NAME_CHARACTER = rf"[{_NAME_CHARACTERS}'\-&&[^Oo{SPACE}]]"
_NAME_AND_OCR_NUMBERS_PATTERN = rf"\A((?:[Oo{SPACE}]*+{_UNAMBIGUOUS_NAME_CHARACTER})*+[Oo]*+){SPACE}([0-9Oo){SPACE}]++)\z"
_OCR_ZERO_PATTERN = r"O\)?|\)"

_TYPE_BY_TABLE = {
    ROBBERY: "Roubo",
    THEFT: "Furto",
    DEATHS: GENERIC_DEATH_TYPE,
    HOMICIDE: GENERIC_HOMICIDE_TYPE,
}


def section_rows(documents: DataFrame) -> DataFrame:
    """Extract the first count of each data line in a section. On page 2 the name may be a death type, not a place."""
    name = col("name")
    is_deaths_page = col("page_no") == 2
    is_summary = upper(name).isin(*SUMMARY_NAMES) | (
        is_deaths_page & (upper(name) == "CVLI")
    )
    is_type_row = is_deaths_page & is_death_type(name)
    lines = _extract_front_page_lines(documents).withColumnRenamed("section", "tabela")
    counts = evaluate_once(
        lines.where(
            isnotnull("tabela")
            & (is_deaths_page | _parse_section_heading(col("line")).isNull())
        ),
        municipio=when(~is_type_row, name),
        tipo=when(is_type_row, name).otherwise(decode("tabela", _TYPE_BY_TABLE)),
        quantidade=when(~is_summary, _count("figures")),
    )
    return counts.where("quantidade > 0").withColumn("dados_brutos", _line_as_json())


def front_page_years(documents: DataFrame) -> DataFrame:
    """Parse the yearly counts on pages 1 and 2 for ``unpivot_years``. Page 1 defaults to the robbery section."""
    return _parse_yearly_lines(
        _extract_front_page_lines(documents), coalesce("section", lit(ROBBERY))
    )


def homicide_page_years(documents: DataFrame) -> DataFrame:
    """Parse the yearly counts on pages 4 to 11 for ``unpivot_years``.

    Only lines that have every year column after correcting misread zeros are kept.
    """
    lines = _parse_data_lines(
        extract_scanned_lines(documents, first=4, last=11),
        _NAME_AND_OCR_NUMBERS_PATTERN,
    )
    corrected_lines = lines.withColumn(
        "figures", regexp_replace("figures", _OCR_ZERO_PATTERN, "0")
    )
    return _parse_yearly_lines(corrected_lines, lit(HOMICIDE)).where(
        size("numbers") == YEAR_COLUMNS
    )


def unpivot_years(lines: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Unpivot to one row per municipality and year. The fifth column is the bulletin's own year.

    All homicide counts are kept, including zeros. Other tables drop zeros (no record) and counts above
    ``MAX_YEARLY_COUNT`` (OCR errors).
    """
    quantity = col("quantidade")
    is_valid_count = quantity.between(1, MAX_YEARLY_COUNT) | (
        (col("tabela") == HOMICIDE) & (quantity >= 0)
    )
    municipality_lines = gazetteer.municipal(lines).withColumns(
        {"tipo": decode("tabela", _TYPE_BY_TABLE), "dados_brutos": _line_as_json()}
    )
    return (
        unnest(municipality_lines, "numbers", "quantidade", "column_no")
        .where(is_valid_count)
        .withColumn("ano", col("last_year") - YEAR_COLUMNS + col("column_no"))
    )


def _parse_section_heading(line: Column) -> Column:
    """Return the crime table for a page 1 section heading, or null if the line is not a heading."""
    return classify({table: lower(line).contains(table) for table in (THEFT, ROBBERY)})


def _extract_front_page_lines(documents: DataFrame) -> DataFrame:
    """Extract the data lines of pages 1 and 2, tagged with their ``section``.

    Page 2 contains only violent deaths. On page 1, each heading applies until the next one. Headings are
    forward-filled before the page is exploded into lines, which avoids a shuffle.
    """
    lines = split("ocr_text", "\n")
    death_sections = array_repeat(lit(DEATHS), size(lines))
    sections = when(col("page_no") == 2, death_sections).otherwise(
        fill_forward(transform(lines, _parse_section_heading))
    )
    entries = arrays_zip(lines.alias("raw_line"), sections.alias("section"))
    exploded = unnest(pages(documents, "ocr_text", last=2), entries, "entry", "line_no")
    return _parse_data_lines(
        exploded.select("*", "entry.section", trim("entry.raw_line").alias("line")),
        _NAME_AND_NUMBERS_PATTERN,
    )


def _parse_data_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Filter to lines matching ``pattern``, extracting its two capture groups as ``name`` and ``figures``."""
    name, figures = (regexp_extract("line", pattern, group) for group in (1, 2))
    return evaluate_once(lines, name=trim(name), figures=figures).where("figures <> ''")


def _parse_yearly_lines(lines: DataFrame, table: Column) -> DataFrame:
    yearly_counts = transform(
        F.slice(extract_all("figures", "[0-9]++", 0), 1, YEAR_COLUMNS), _count
    )
    lineage_columns = [
        "fetch_id",
        "portal",
        "url",
        "fetched_at",
        "page_no",
        "line_no",
        "line",
    ]
    return evaluate_once(lines, tabela=table, numbers=yearly_counts).selectExpr(
        *lineage_columns,
        "ano AS last_year",
        "mes",
        "tabela",
        "name AS municipio",
        "numbers",
    )


def _count(digits: Column | str) -> Column:
    """Parse the leading digits as an integer, returning null for values of one billion or more."""
    return extract_integer(digits, r"\A0*([0-9]{1,9})(?![0-9])")


def _line_as_json() -> Column:
    return to_json(struct(col("line").alias("linha")))
