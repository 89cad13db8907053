"""Metrics, listings and CSV export for the crime dashboard. Apply ``filter_records`` before computing a metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
)

from mirante.functions.json import row_as_json
from mirante.operators.ranking import top_rows_per_group
from mirante.operators.sequence import with_row_number
from mirante.plans.crime.tables import CRIME_TABLES, DOMESTIC, category, in_crime_table
from mirante.session import materialize
from mirante.sources.exports import timestamped_path, read_exported_csv, write_csv
from mirante.sources.schemas import CRIME_RECORDS
from mirante.sources.tables import create_literal_df, empty_table

ALL_TABLES = "todas"
ALL_CATEGORIES = "Todas"

# Maps each exported column to its CSV header.
REPORT_HEADINGS = {
    "tipo": "Tipo de Ocorrência",
    "municipio": "Município",
    "regiao": "Região",
    "ano": "Ano",
    "mes": "Mês",
    "quantidade": "Quantidade",
}

_OPTION_SCHEMA = {"filter_name": "string", "option_no": "int", "option_value": "string"}
_FIXED_OPTIONS = [
    *(("meses", month, str(month)) for month in range(1, 13)),
    *(
        ("categorias", option_no, table.category)
        for option_no, table in enumerate(CRIME_TABLES.values(), 1)
    ),
]


def filter_records(
    df: DataFrame,
    tabela: str | None = None,
    ano: int | None = None,
    mes: int | None = None,
    municipio: str | None = None,
    regiao: str | None = None,
) -> DataFrame:
    """Return records from the five crime tables that match all filters. Filters set to None, 0 or '' are ignored."""
    filtered_df = df.where(in_crime_table())
    for column, value in {
        "tabela": tabela,
        "ano": ano,
        "mes": mes,
        "municipio": municipio,
        "regiao": regiao,
    }.items():
        if value:
            filtered_df = filtered_df.where(col(column) == value)
    return filtered_df


def listing(df: DataFrame) -> DataFrame:
    """List records by category, latest period first, with a separate type column for each table.

    ``id`` is the tiebreaker because Spark cannot spread rows with identical sort keys across partitions.
    """
    return select_listing_columns(df).orderBy(
        "categoria", desc_nulls_first("ano"), desc_nulls_first("mes"), "id"
    )


def select_listing_columns(df: DataFrame) -> DataFrame:
    """Select the listing columns without sorting the rows."""

    def select_for_table(table: str, column: str) -> Column:
        return when(col("tabela") == table, col(column))

    return df.select(
        category().alias("categoria"),
        "id",
        "ano",
        select_for_table(DOMESTIC, "semestre").alias("semestre"),
        "mes",
        "municipio",
        "regiao",
        *(
            select_for_table(name, "tipo").alias(table.type_column)
            for name, table in CRIME_TABLES.items()
        ),
        select_for_table(DOMESTIC, "tipo_registro").alias("tipo_registro"),
        "quantidade",
        "fonte",
        "data_coleta",
    )


def as_json(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object, omitting null fields."""
    return df.select(row_as_json(keep_nulls=False).alias("json"))


def totals_by(df: DataFrame, *columns: str) -> DataFrame:
    """Group by ``columns`` and return the sum of cases (``total``) and the row count (``records``)."""
    total_cases = coalesce(F.sum("quantidade"), lit(0))
    return df.groupBy(*columns).agg(
        total_cases.alias("total"), count("*").alias("records")
    )


def _municipal_totals(df: DataFrame) -> DataFrame:
    """Aggregate case and record counts by municipality, per table and overall."""
    scoped_df = df.withColumn("scope", explode(array("tabela", lit(ALL_TABLES))))
    return totals_by(scoped_df, "scope", "municipio")


def statistics(df: DataFrame) -> DataFrame:
    """Compute summary metrics per table and overall. Rows with a null municipality only count towards the totals."""
    totals_df = _municipal_totals(df)
    defaults_df = create_literal_df(
        df.sparkSession,
        dict(totals_df.dtypes),
        [(scope, None, 0, 0) for scope in (*CRIME_TABLES, ALL_TABLES)],
    )
    municipal_cases = F.sum(when(isnotnull("municipio"), col("total")))
    municipality_count = count("municipio")
    return (
        totals_df.unionByName(defaults_df)
        .groupBy("scope")
        .agg(
            F.sum("total").alias("total_ocorrencias"),
            F.sum("records").alias("total_registros"),
            municipality_count.alias("municipios_afetados"),
            coalesce(try_divide(municipal_cases, municipality_count), lit(0)).alias(
                "media_por_municipio"
            ),
        )
    )


def top_municipalities(df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` municipalities by case count, per table and overall."""
    totals_df = _municipal_totals(df.where("municipio IS NOT NULL"))
    return top_rows_per_group(totals_df, "scope", limit, [desc("total"), "municipio"])


def by_category(df: DataFrame) -> DataFrame:
    """Return total cases per category in descending order."""
    return (
        totals_by(df, "tabela")
        .select(category().alias("categoria"), "total")
        .orderBy(desc("total"))
    )


def yearly_comparison(df: DataFrame) -> DataFrame:
    """Return total cases by year, per category and overall."""
    return (
        totals_by(df, "ano", "tabela")
        .withColumn("categoria", explode(array(category(), lit(ALL_CATEGORIES))))
        .groupBy("ano", "categoria")
        .agg(F.sum("total").alias("total"))
    )


def filter_options(df: DataFrame) -> DataFrame:
    """Return the numbered options for the five dashboard filters, or an empty DataFrame if ``df`` is empty."""
    if df.isEmpty():
        return empty_table(df.sparkSession, _OPTION_SCHEMA)
    filters_df = df.selectExpr(
        "municipio AS municipios", "regiao AS regioes", "cast(ano AS string) AS anos"
    )
    options_df = (
        filters_df.unpivot([], filters_df.columns, "filter_name", "option_value")
        .dropna()
        .distinct()
    )
    year = when(col("filter_name") == "anos", col("option_value").cast("int"))
    numbered_df = with_row_number(
        materialize(options_df), ["filter_name"], [year, "option_value"], "option_no"
    )
    return create_literal_df(
        df.sparkSession, _OPTION_SCHEMA, _FIXED_OPTIONS
    ).unionByName(numbered_df)


def build_all_metrics(df: DataFrame) -> dict[str, DataFrame]:
    """Return all dashboard metrics, keyed by name."""
    return {
        "statistics": statistics(df),
        "by_category": by_category(df),
        "top_municipalities": top_municipalities(df),
        "yearly_comparison": yearly_comparison(df),
        "by_type": totals_by(df, "tipo"),
        "by_region": totals_by(df, "regiao"),
        "filter_options": filter_options(df),
    }


def export_report(df: DataFrame, folder: str) -> str | None:
    """Write the CSV report to a timestamped path in ``folder``. Return the path, or None if ``df`` is empty.

    Empty strings and a year or month of 0 are written as blank fields. Null quantities are written as 0.
    """
    if df.isEmpty():
        return None
    report_df = (
        df.select(*REPORT_HEADINGS)
        .replace("", None)
        .replace(0, None, ["ano", "mes"])
        .fillna({"quantidade": 0})
    )
    path = timestamped_path(folder, "relatorio")
    write_csv(report_df.withColumnsRenamed(REPORT_HEADINGS), path)
    return path


def read_report(spark: SparkSession, path: str | None) -> DataFrame:
    """Read an exported report, or return an empty DataFrame if nothing was exported."""
    schema = {name: CRIME_RECORDS[name] for name in REPORT_HEADINGS}
    df = read_exported_csv(spark, path, schema) if path else empty_table(spark, schema)
    return df.fillna("").withColumnRenamed("tipo", "tipo_ocorrencia")
