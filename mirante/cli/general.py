"""Query and table maintenance commands shared by all domains."""

from __future__ import annotations

from argparse import Namespace
from contextlib import suppress
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mirante.catalog import KEYED_TABLES, QUERIES, register_sql_views
from mirante.cli.options import (
    SOURCE_OPTION,
    TARGET_OPTION,
    CommandRegistry,
    name_and_value,
    option,
)
from mirante.sources.store import Store

command = CommandRegistry()

OUTPUT = option(
    "--output",
    "a new folder to write the result to as Parquet; by default its first rows are shown",
)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _parse_parameter(setting: str) -> tuple[str, Any]:
    """Parse a ``name=value`` pair, converting the value to a number, date or datetime where possible."""
    name, raw_value = name_and_value(setting)
    for convert in (int, float, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return name, convert(raw_value)
    return name, raw_value


@command(
    option("name", "the query: %(choices)s", choices=QUERIES, metavar="NAME"),
    option(
        "--set",
        "parameters of the query, such as ano=2024",
        type=_parse_parameter,
        nargs="+",
        default=[],
    ),
    SOURCE_OPTION,
    OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(
        QUERIES[args.name](spark, args.source, **dict(args.set)), args.output
    )


@command(
    option("statement", "a Spark SQL query"),
    option(
        "--store",
        "a store whose tables the query may name; can be repeated",
        action="append",
        required=True,
    ),
    OUTPUT,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against stored tables."""
    for path in args.store:
        register_sql_views(Store(spark, path))
    _write_or_show(spark.sql(args.statement), args.output)


@command(TARGET_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the upserts in a store's keyed tables and list directories no longer referenced by any table."""
    store = Store(spark, args.target)
    for table in KEYED_TABLES:
        store.compact(table)
    for folder in store.unused_folders():
        print(folder)
