"""Crime metrics and checks over a folder of input tables. ``filters`` are passed to ``dashboard.filter_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirante.plans.crime import checks, dashboard
from mirante.plans.crime.tables import CRIMES
from mirante.session import new_scratch_path
from mirante.sources.store import Store
from mirante.sources.tables import read_table, table_path


def _rows(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return dashboard.filter_records(read_table(spark, folder, CRIMES.name), **filters)


def listing(
    spark: SparkSession,
    folder: str,
    ano: int | None = 2024,
    regiao: str | None = "Norte Alto",
    **filters,
) -> DataFrame:
    """Return records from all five tables for a year and region, labelled by category."""
    return dashboard.listing(_rows(spark, folder, ano=ano, regiao=regiao, **filters))


def json_rows(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Serialize records from all five tables as JSON for the dashboard, omitting null fields."""
    return dashboard.as_json(
        dashboard.select_listing_columns(_rows(spark, folder, **filters))
    )


def statistics(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Return summary metrics per table and overall."""
    return dashboard.statistics(_rows(spark, folder, **filters))


def by_category(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Return total cases per category."""
    return dashboard.by_category(_rows(spark, folder, **filters))


def top_municipalities(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Return the top 15 municipalities by case count, per table and overall."""
    return dashboard.top_municipalities(_rows(spark, folder, **filters))


def yearly_comparison(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Return total cases by year, per category and overall."""
    return dashboard.yearly_comparison(_rows(spark, folder, **filters))


def by_type(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Return case and record counts per crime type."""
    return dashboard.totals_by(_rows(spark, folder, **filters), "tipo")


def by_region(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Return case and record counts per region."""
    return dashboard.totals_by(_rows(spark, folder, **filters), "regiao")


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted options for the dashboard filters."""
    return dashboard.filter_options(_rows(spark, folder))


def exported_report(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Export the CSV report to the shared scratch folder and read it back."""
    path = dashboard.export_report(
        _rows(spark, folder, **filters), new_scratch_path(spark, "exports")
    )
    return dashboard.read_report(spark, path)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null and approximate distinct counts per table and column."""
    return checks.column_profile(read_table(spark, folder, CRIMES.name))


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Store any schema validation errors and return row counts per table."""
    return checks.check_tables(
        Store.scratch(spark, "crime-checks"), table_path(folder, CRIMES.name)
    )
