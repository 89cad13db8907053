"""Incremental sales loading and the end-to-end warehouse refresh."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, lit, min_by

from mirante.functions.columns import classify
from mirante.operators.keyed import last_write_wins, not_yet_stored
from mirante.operators.lookup import look_up_surrogate_key, look_up_version
from mirante.plans.sales import reports
from mirante.plans.sales.dimensions import apply_changes
from mirante.plans.sales.star import (
    FACT_KEY,
    FACTS,
    MEASURES,
    MONTH_COLUMN,
    Star,
    is_incomplete,
    open_warehouse,
)
from mirante.session import run_concurrently, materialize
from mirante.sources import schemas
from mirante.sources.store import Store, Table
from mirante.sources.tables import read_table

log = logging.getLogger(__name__)

REJECTED_SALES = Table(
    "venda_rejeitada",
    {**schemas.INCOMING_SALES, **schemas.SALES_FACTS},
    merge=last_write_wins("carga_id"),
)
SUMMARY = Table("resumo_vendas")


@dataclass(frozen=True)
class SalesLoadResult:
    """Per-row outcomes and counts for a sales load. ``feed`` is the batch ID, the batch's maximum ``carga_id``."""

    outcomes: DataFrame
    feed: int | None
    inserted: int
    duplicate: int
    rejected: int


def with_surrogate_keys(sales: DataFrame, star: Star) -> DataFrame:
    """Add the fact table's four surrogate keys, using the product version valid on the sale date."""
    validity_columns = ("data_inicio", "data_fim")
    sales = look_up_version(
        sales, star.products, "id_produto", "sk_produto", "data_venda", validity_columns
    )
    sales = look_up_surrogate_key(sales, star.customers, "id_cliente", "sk_cliente")
    sales = look_up_surrogate_key(sales, star.channels, "id_canal", "sk_canal")
    return sales.withColumn("sk_data", star.calendar.key_of("data_venda"))


def load_sales(store: Store, sales: DataFrame) -> SalesLoadResult:
    """Insert the first sale for each new fact key and write incomplete sales to the rejected sales table.

    The load is insert-only, so reloading a batch adds no facts. Only the month partitions in the batch are read.
    """
    star = Star.from_store(store)
    keyed_sales = materialize(with_surrogate_keys(sales, star))
    month = star.calendar.month_of("sk_data")
    row_count, batch_id, months = keyed_sales.agg(
        count("*"), F.max("carga_id"), collect_set(month)
    ).first()

    incomplete = is_incomplete()
    first_sale_aggs = (
        min_by(name, "carga_id").alias(name) for name in ["carga_id", *MEASURES]
    )
    deduped = keyed_sales.where(~incomplete).groupBy(FACT_KEY).agg(*first_sale_aggs)
    existing = star.facts.where(col(MONTH_COLUMN).isin(months))
    new_facts = star.calendar.by_month(
        not_yet_stored(
            deduped, existing, FACT_KEY, most_rows=row_count, day_key="sk_data"
        )
    )
    inserted, rejected = run_concurrently(
        store.spark,
        lambda: store.write(FACTS, new_facts.withColumn("lote", lit(batch_id))),
        lambda: store.write(REJECTED_SALES, keyed_sales.where(incomplete)),
    )
    store.publish(append={FACTS: inserted, REJECTED_SALES: rejected})

    joined = keyed_sales.join(
        store.read_back(inserted).select("carga_id", "lote"), "carga_id", "left"
    )
    outcome = classify(
        {"rejected": incomplete, "inserted": isnotnull("lote")}, "duplicate"
    )
    result = SalesLoadResult(
        outcomes=joined.select(
            "carga_id", *schemas.SALES_FACTS, outcome.alias("outcome")
        ),
        feed=batch_id,
        inserted=inserted.row_count,
        duplicate=row_count - inserted.row_count - rejected.row_count,
        rejected=rejected.row_count,
    )
    log.info(
        "Sales: %d inserted, %d duplicate, %d rejected",
        result.inserted,
        result.duplicate,
        result.rejected,
    )
    return result


def refresh_summary(store: Store, star: Star, feed: int | None = None) -> DataFrame:
    """Overwrite the summary by category and year; ``new_rows`` counts the facts inserted by batch ``feed``."""
    return store.replace(SUMMARY, reports.category_year_summary(star, feed))


def refresh_warehouse(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply the dimension changes in ``source``, load its incoming sales, and return the refreshed summary.

    Each step commits independently and is idempotent, so an interrupted run can be safely retried.
    """
    store = open_warehouse(spark, source, target)
    apply_changes(store, read_table(spark, source, "dim_alteracoes"))
    load_result = load_sales(store, read_table(spark, source, "venda_carga"))
    star = Star.from_store(store)
    reports.register_views(star)
    return refresh_summary(store, star, load_result.feed)
