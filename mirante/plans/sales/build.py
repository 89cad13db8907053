"""Builds a star schema from scratch using the source tables of an order system."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, struct, when

from mirante.functions.numbers import round_to_int
from mirante.operators.keyed import first_per_key
from mirante.operators.ranking import number_rows
from mirante.plans.sales.star import (
    CHANNELS,
    CUSTOMERS,
    FACT_KEY,
    MEASURES,
    PRODUCTS,
    Calendar,
    Star,
    is_incomplete,
)
from mirante.session import run_concurrently, materialize
from mirante.sources.store import Store, Table
from mirante.sources.tables import conform_to_schema, read_table

REJECTED_ORDER_LINES = Table("item_rejeitado")

_LINE_KEY = ["l_orderkey", "l_linenumber"]
_EMPTY_CALENDAR = Calendar(date(1970, 1, 2), date(1970, 1, 1))


def build_star(spark: SparkSession, source: str, target: str) -> Store:
    """Replace the warehouse at ``target`` with one built from part, customer, supplier, orders and lineitem.

    Each order line is a sale. Lines with a failed dimension lookup or a missing or invalid measure are quarantined.
    The rest are deduplicated on the four dimension keys, keeping the earliest line.
    """
    read = partial(read_table, spark, source)
    orders = read("orders").selectExpr(
        "o_orderkey AS l_orderkey",
        "o_custkey AS id_cliente",
        "cast(o_orderdate AS date) AS data_venda",
    )
    parts = read("part").selectExpr(
        "p_partkey AS id_produto", "p_name AS nome", "p_type AS categoria"
    )
    source_customers = read("customer").selectExpr(
        "c_custkey AS id_cliente", "c_name AS nome", "c_mktsegment AS tipo"
    )
    suppliers = read("supplier").selectExpr("s_suppkey AS id_canal", "s_name AS nome")
    calendar, products, customers, channels = run_concurrently(
        spark,
        partial(_build_calendar, orders),
        partial(number_rows, parts, "sk_produto", ["id_produto"]),
        partial(number_rows, source_customers, "sk_cliente", ["id_cliente"]),
        partial(number_rows, suppliers, "sk_canal", ["id_canal"]),
    )

    keyed_orders = orders.join(customers, "id_cliente", "left").select(
        "l_orderkey", "sk_cliente", calendar.key_of("data_venda").alias("sk_data")
    )
    keyed_lines = (
        read("lineitem")
        .join(keyed_orders, "l_orderkey", "left")
        .join(
            products.selectExpr("id_produto AS l_partkey", "sk_produto"),
            "l_partkey",
            "left",
        )
        .join(
            channels.selectExpr("id_canal AS l_suppkey", "sk_canal"),
            "l_suppkey",
            "left",
        )
    )
    sales = materialize(_lines_to_sales(keyed_lines))

    dedup_order = [*map(asc_nulls_last, _LINE_KEY), *MEASURES]
    initial_versions = products.withColumns(
        {"data_inicio": lit(calendar.start), "ativo": lit(True)}
    )
    star = Star(
        facts=first_per_key(sales.where(~is_incomplete()), FACT_KEY, dedup_order),
        products=conform_to_schema(
            initial_versions, PRODUCTS.schema, fill_missing=True
        ),
        customers=conform_to_schema(customers, CUSTOMERS.schema, fill_missing=True),
        channels=conform_to_schema(channels, CHANNELS.schema, fill_missing=True),
        calendar=calendar,
    )
    rejected = (
        sales.where(is_incomplete()).select("*", "as_ordered.*").drop("as_ordered")
    )
    store = Store(spark, target)
    star.publish(store, along_with={REJECTED_ORDER_LINES: rejected})
    return store


def _build_calendar(orders: DataFrame) -> Calendar:
    min_date, max_date = orders.agg(F.min("data_venda"), F.max("data_venda")).first()
    return Calendar(min_date, max_date) if min_date else _EMPTY_CALENDAR


def _lines_to_sales(keyed_lines: DataFrame) -> DataFrame:
    """Convert order lines to sales with typed measures, retaining source values only for rows that will be rejected."""
    measures = {
        "quantidade": round_to_int(col("l_quantity")),
        "valor_venda": col("l_extendedprice").try_cast("decimal(10,2)"),
    }
    raw_values = when(
        is_incomplete(),
        struct("l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"),
    )
    return keyed_lines.withColumns(measures).select(
        *_LINE_KEY, *FACT_KEY, *MEASURES, raw_values.alias("as_ordered")
    )
