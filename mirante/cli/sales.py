"""Commands that build, refresh and validate the sales warehouse."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from mirante.cli.options import SOURCE_OPTION, TARGET_OPTION, CommandRegistry
from mirante.plans.sales import build, loads
from mirante.plans.sales.checks import build_constraint_suite
from mirante.plans.sales.star import Star
from mirante.sources.store import Store

command = CommandRegistry()


@command(SOURCE_OPTION, TARGET_OPTION)
def build_star(spark: SparkSession, args: Namespace) -> None:
    """Build a sales star schema from the order tables."""
    build.build_star(spark, args.source, args.target)


@command(SOURCE_OPTION, TARGET_OPTION)
def refresh_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Apply dimension changes, load new sales and refresh the sales summary."""
    loads.refresh_warehouse(spark, args.source, args.target)


@command(TARGET_OPTION)
def refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stored summary of sales by category and year."""
    store = Store(spark, args.target)
    loads.refresh_summary(store, Star.from_store(store))


@command(TARGET_OPTION)
def check_warehouse(spark: SparkSession, args: Namespace) -> bool:
    """Validate the warehouse's key and range constraints; fail on any violation."""
    store = Store(spark, args.target)
    return build_constraint_suite(Star.from_store(store)).run(store).passed
