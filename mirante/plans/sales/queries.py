"""Sales jobs and reports over a folder of input tables. Jobs write to a new store in the shared scratch folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from mirante.plans.sales import loads, reports
from mirante.plans.sales.build import build_star
from mirante.plans.sales.checks import build_constraint_suite
from mirante.plans.sales.dimensions import apply_changes
from mirante.plans.sales.star import (
    CHANNELS,
    DATES,
    FACTS,
    PRODUCTS,
    Calendar,
    Star,
    open_warehouse,
)
from mirante.session import new_scratch_path
from mirante.sources.schemas import SALES_FACTS
from mirante.sources.store import Store, Table
from mirante.sources.tables import read_table


def star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a star schema from the order tables and return its fact table."""
    return (
        build_star(spark, folder, new_scratch_path(spark, "star"))
        .read(FACTS)
        .select(*SALES_FACTS)
    )


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply dimension changes, load new sales and return the refreshed summary."""
    return loads.refresh_warehouse(spark, folder, new_scratch_path(spark, "warehouse"))


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the incoming sales and return each row with its surrogate keys and load outcome."""
    store = open_warehouse(spark, folder, new_scratch_path(spark, "warehouse"))
    return loads.load_sales(store, read_table(spark, folder, "venda_carga")).outcomes


def changed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the product changes and return every version."""
    return _changed_dimension(spark, folder, PRODUCTS)


def changed_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the region changes and return all channels, flagging those whose region changed."""
    return reports.flag_channel_region_changes(
        _changed_dimension(spark, folder, CHANNELS)
    )


def _changed_dimension(spark: SparkSession, folder: str, dimension: Table) -> DataFrame:
    store = Store.scratch(spark, dimension.name)
    store.seed({dimension: read_table(spark, folder, dimension.name)})
    apply_changes(store, read_table(spark, folder, "dim_alteracoes"))
    return store.read(dimension)


def category_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales summary by category and year and return it."""
    summary = loads.refresh_summary(
        Store.scratch(spark, "summary"), Star.from_folder(spark, folder)
    )
    return summary.drop("fact_rows", "new_rows")


def calendar_sales(
    spark: SparkSession,
    folder: str,
    start: date = Calendar.start,
    end: date = Calendar.end,
) -> DataFrame:
    """Write the date dimension, keyed sequentially from ``start``, and count sales per day."""
    dates = Store.scratch(spark, "calendar").replace(
        DATES, Calendar(start, end).dimension(spark)
    )
    return reports.sales_per_day(dates, read_table(spark, folder, FACTS.name))


def constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the warehouse's key and length constraints, storing the rows that violate them."""
    report = build_constraint_suite(Star.from_folder(spark, folder)).run(
        Store.scratch(spark, "constraints")
    )
    return report.table(spark).selectExpr(
        "test_name AS check_name", "failures AS violations", "passed"
    )


def sales_by_product_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by product name and channel name, highest revenue first."""
    reports.register_views(Star.from_folder(spark, folder))
    return spark.table(reports.PRODUCT_CHANNEL_VIEW).orderBy(desc("total_vendas"))


def sales_by_customer_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by customer name and month."""
    reports.register_views(Star.from_folder(spark, folder))
    return spark.table(reports.CUSTOMER_PERIOD_VIEW)


def customer_reports(
    spark: SparkSession,
    folder: str,
    customer: str = "Rede Truzavira Comércio",
    year: int = 2024,
) -> DataFrame:
    """Return the sales report unfiltered and filtered by customer, year and both, labelled by ``variant``."""
    star = Star.from_folder(spark, folder)
    reports.register_customer_report(star)
    return reports.customer_report_variants(star, customer, year)


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return units, revenue and average sale value for the current product versions."""
    return reports.product_totals(Star.from_folder(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction count, units and revenue by month."""
    return reports.monthly_sales(Star.from_folder(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return reports.top_customers(Star.from_folder(spark, folder))


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active product versions."""
    return reports.get_current_products(read_table(spark, folder, PRODUCTS.name))


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product version with its version number."""
    return reports.product_history(read_table(spark, folder, PRODUCTS.name))
