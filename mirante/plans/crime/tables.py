"""The five crime tables. Their schemas are nearly identical, so they are stored as partitions of one table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from mirante.functions.columns import decode
from mirante.operators.rows import union_all
from mirante.sources.schemas import CRIME_RECORDS
from mirante.sources.store import Table
from mirante.sources.tables import conform_to_schema


class CrimeTableSpec(NamedTuple):
    """A crime table's dashboard label and type column name."""

    category: str
    type_column: str


ROBBERY = "roubo"
THEFT = "furto"
DEATHS = "mortes_violentas"
HOMICIDE = "homicidio"
DOMESTIC = "violencia_domestica"
CRIME_TABLES = {
    ROBBERY: CrimeTableSpec("Roubo", "tipo_roubo"),
    THEFT: CrimeTableSpec("Furto", "tipo_furto"),
    DEATHS: CrimeTableSpec("Mortes Violentas", "tipo_morte"),
    HOMICIDE: CrimeTableSpec("Homicídio", "tipo_homicidio"),
    DOMESTIC: CrimeTableSpec("Violência Doméstica", "tipo_violencia"),
}
DOMESTIC_ONLY_COLUMNS = ("semestre", "tipo_registro")

# A row's source download and its position within it. Only the positions that apply to the document type are set.
LINEAGE_SCHEMA = {
    "fetch_id": "bigint",
    **dict.fromkeys(["page_no", "table_no", "row_no", "line_no", "col_no"], "int"),
}
CRIMES = Table(
    "crime_records", {**CRIME_RECORDS, **LINEAGE_SCHEMA}, partition_by=("tabela", "ano")
)


def in_crime_table() -> Column:
    """Return whether a row belongs to one of the five crime tables."""
    return col("tabela").isin(*CRIME_TABLES)


def category() -> Column:
    """Map a row's table name to its dashboard label."""
    return decode(
        "tabela", {name: table.category for name, table in CRIME_TABLES.items()}
    )


def split_tables(df: DataFrame) -> dict[str, DataFrame]:
    """Split ``df`` into one DataFrame per crime table, renaming ``tipo`` to that table's type column."""
    return {
        name: df.where(col("tabela") == name)
        .drop("tabela", *(() if name == DOMESTIC else DOMESTIC_ONLY_COLUMNS))
        .withColumnRenamed("tipo", table.type_column)
        for name, table in CRIME_TABLES.items()
    }


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the crime tables into one DataFrame, filling missing columns with nulls."""
    combined_df = union_all(
        df.withColumnRenamed(CRIME_TABLES[name].type_column, "tipo").withColumn(
            "tabela", lit(name)
        )
        for name, df in tables.items()
    )
    return conform_to_schema(combined_df, CRIME_RECORDS, fill_missing=True)
