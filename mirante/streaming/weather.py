"""Streaming jobs that incrementally update the raw weather tables and alerts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from mirante.functions.dates import year_month
from mirante.operators.keyed import BROADCAST_KEYS, last_write_wins
from mirante.plans.weather.collect import upsert_parsed
from mirante.plans.weather.marts import (
    BASELINE_WINDOW_ROWS,
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    with_alerts,
    with_baselines,
)
from mirante.plans.weather.payloads import parse_payloads
from mirante.plans.weather.staging import latest_copies, stage_daily
from mirante.session import cached
from mirante.sources.schemas import DAILY_COPIES, to_ddl
from mirante.sources.store import Store, Table
from mirante.sources.tables import conform_to_schema
from mirante.streaming.runner import start_stream
from mirante.streaming.sources import FileSource

log = logging.getLogger(__name__)

_SITE_MONTH = ["location_id", "year_month"]
_NOT_USED_BY_ALERTS = (
    "latitude",
    "longitude",
    "rain_sum",
    "sunrise",
    "sunset",
    "synced_at",
)
_ALERT = {
    "obs_date": "date",
    "alert_type": "string",
    "severity": "string",
    "temp_anomaly_c": "decimal(10,2)",
    "precip_anomaly_mm": "decimal(10,2)",
}

SEEN_DAYS = Table(
    "seen_days",
    {
        name: dtype
        for name, dtype in DAILY_COPIES.items()
        if name not in _NOT_USED_BY_ALERTS
    }
    | {"year_month": "string"},
    partition_by=("year_month",),
    cluster_by=("location_id",),
    merge=latest_copies,
)
# Alerts and the number of days with data, per location and month. Upserting a month retracts its previous alerts.
MONTHLY_ALERTS = Table(
    "monthly_alerts",
    {
        "location_id": "string",
        "year_month": "string",
        "days": "bigint",
        "alerts": f"array<struct<{to_ddl(_ALERT)}>>",
    },
    cluster_by=("location_id",),
    merge=last_write_wins(*_SITE_MONTH),
)


def start_collection(
    store: Store, payloads: FileSource, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts forecast responses into the raw daily and hourly tables."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as responses:
            upsert_parsed(store, responses)

    return start_stream(
        parse_payloads(payloads.open(store.spark)),
        store,
        "collection",
        upsert_batch,
        interval,
    )


def start_alerting(
    store: Store,
    copies: FileSource,
    interval: str | None = None,
    window_rows: int = BASELINE_WINDOW_ROWS,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Start a query that updates alerts as new, revised and late daily rows arrive."""
    write_batch = partial(
        update_alerts, store, window_rows=window_rows, thresholds=thresholds
    )
    return start_stream(
        copies.open(store.spark), store, "alerting", write_batch, interval
    )


def read_alerts(store: Store) -> DataFrame:
    """Return the current alerts as of the last committed batch."""
    return store.read(MONTHLY_ALERTS).select("location_id", inline("alerts"))


def update_alerts(
    store: Store,
    batch: DataFrame,
    batch_id: int,
    window_rows: int = BASELINE_WINDOW_ROWS,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Recompute alerts for the months whose baselines a batch can affect, reading only the required history.

    A daily row affects the baselines of its location's subsequent rows, which in turn depend on their preceding
    rows regardless of date gaps. Stored day counts map these row-based windows to months, so only those months are
    read, and only for the batch's locations.
    """
    month = year_month("obs_date").alias("year_month")
    staged_write = store.write(SEEN_DAYS, latest_copies(batch).select("*", month))
    incoming = store.read_back(staged_write)
    filter_locations = _build_location_filter(incoming, staged_write.row_count)
    stored_months = filter_locations(store.read(MONTHLY_ALERTS, merged=False))
    with cached(
        _months_in_reach(stored_months, incoming, window_rows)
    ) as required_months:
        (month_partitions,) = required_months.agg(collect_set("year_month")).first()
        history = filter_locations(
            store.read(
                SEEN_DAYS, where=col("year_month").isin(month_partitions), merged=False
            )
        )
        daily_versions = history.join(
            required_months, _SITE_MONTH, "left_semi"
        ).unionByName(incoming)

        daily_facts = with_baselines(
            stage_daily(
                conform_to_schema(daily_versions, DAILY_COPIES, fill_missing=True)
            ),
            window_rows,
        )
        alert = when(isnotnull("alert_type"), struct(*_ALERT))
        monthly_alerts = (
            with_alerts(daily_facts, thresholds)
            .groupBy("location_id", month)
            .agg(count("*").alias("days"), collect_list(alert).alias("alerts"))
            .join(required_months.where("is_affected"), _SITE_MONTH, "left_semi")
        )
        row_counts = store.publish(
            append={SEEN_DAYS: staged_write, MONTHLY_ALERTS: monthly_alerts}
        )
    log.info(
        "Batch %d: %d days arrived, %d months were judged",
        batch_id,
        staged_write.row_count,
        row_counts[MONTHLY_ALERTS],
    )


def _build_location_filter(
    arrived: DataFrame, row_count: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a stored table to the locations in a batch.

    The filter runs before any shuffle unless the batch is too large to broadcast. The tables are clustered by
    location, so a min/max predicate on the batch's locations also lets the scan skip most rows.
    """
    location_id = col("location_id")
    location_hash = xxhash64("location_id")
    in_range = location_id.between(
        *map(lit, arrived.agg(F.min(location_id), F.max(location_id)).first())
    )
    join_keys = arrived.select(location_hash.alias("site_digest"))
    join_keys = (
        broadcast(join_keys) if row_count <= BROADCAST_KEYS else join_keys.distinct()
    )
    return lambda df: df.where(in_range).join(
        join_keys, location_hash == col("site_digest"), "left_semi"
    )


def _months_in_reach(
    stored_months: DataFrame, arrived: DataFrame, window_rows: int
) -> DataFrame:
    """Return each location's months that are within ``window_rows`` rows of a month with incoming data.

    The updated month and those after it are flagged ``is_affected``. Earlier months only provide baseline lookback.
    """
    months = (
        stored_months.selectExpr(*_SITE_MONTH, "days", "false AS is_touched")
        .unionByName(
            arrived.selectExpr(*_SITE_MONTH, "1L AS days", "true AS is_touched")
        )
        .groupBy(_SITE_MONTH)
        .agg(F.max("days").alias("days"), bool_or("is_touched").alias("is_touched"))
    )
    window_asc, window_desc = (
        Window.partitionBy("location_id").orderBy(direction("year_month"))
        for direction in (asc, desc)
    )
    is_updated = col("is_touched")
    last_row = col("last_row")
    first_row = last_row - col("days") + 1
    rows_since_update = first_row - F.max(when(is_updated, last_row)).over(window_asc)
    rows_until_update = F.min(when(is_updated, first_row)).over(window_desc) - last_row
    return (
        months.withColumn("last_row", F.sum("days").over(window_asc))
        .withColumns(
            {
                "is_affected": rows_since_update < window_rows,
                "is_context": rows_until_update < window_rows,
            }
        )
        .where("is_affected OR is_context")
        .select(*_SITE_MONTH, "is_affected")
    )
