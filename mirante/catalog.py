"""Every ready-made query by name, such as ``sales.top_customers``, and every stored table as a view."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mirante.functions.registry import register_functions
from mirante.plans.crime import queries as crime
from mirante.plans.documents import queries as documents
from mirante.plans.portals import queries as portals
from mirante.plans.safety import queries as safety
from mirante.plans.safety.messages import ROUTED_TABLES, read_routed
from mirante.plans.safety.producer import EMPTY_DOWNLOADS
from mirante.plans.safety.totals import register_typed_view
from mirante.plans.sales import queries as sales
from mirante.plans.sales.loads import REJECTED_SALES
from mirante.plans.sales.reports import register_customer_report, register_views
from mirante.plans.sales.star import FACTS, Star
from mirante.plans.weather import queries as weather
from mirante.plans.weather.collect import FAILED_PAYLOADS, RAW_TABLES
from mirante.plans.weather.snapshot import SNAPSHOT
from mirante.sources.store import Store, Table
from mirante.streaming import queries as streaming
from mirante.streaming.safety import COUNTERS, DISTINCT_RECORDS, RECORD_OCCURRENCES
from mirante.streaming.weather import MONTHLY_ALERTS, SEEN_DAYS, read_alerts

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f"{module.__name__.split('.')[-2]}.{name}": query
    for module in (sales, weather, safety, streaming, portals, documents, crime)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

KEYED_TABLES = (
    REJECTED_SALES,
    *RAW_TABLES.values(),
    FAILED_PAYLOADS,
    SNAPSHOT,
    SEEN_DAYS,
    MONTHLY_ALERTS,
    EMPTY_DOWNLOADS,
    *ROUTED_TABLES.values(),
    DISTINCT_RECORDS,
    RECORD_OCCURRENCES,
    COUNTERS,
)
"""Tables written by upsert. Each needs its merge rule at read time; compaction reduces the merge-on-read cost."""


def register_sql_views(store: Store) -> None:
    """Register each stored table as a temp view of the same name, along with derived views and SQL functions."""
    register_functions(store.spark)
    keyed_specs = {table.name: table for table in KEYED_TABLES}
    for name in store.table_names:
        store.read(keyed_specs.get(name, Table(name))).createOrReplaceTempView(name)
    if FACTS in store:
        star = Star.from_store(store)
        register_views(star)
        register_customer_report(star)
    if any(table in store for table in ROUTED_TABLES.values()):
        register_typed_view(read_routed(store))
    if MONTHLY_ALERTS in store:
        read_alerts(store).createOrReplaceTempView("current_alerts")
