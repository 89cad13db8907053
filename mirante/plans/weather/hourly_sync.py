"""Incremental sync of the hourly history: append new or re-extracted raw hourly rows every six hours.

A single call catches up on all pending runs. Each run covers the payloads fetched since the previous run, so rows can
be grouped by run and a backlog of any length is processed in a single pass over its payloads.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    greatest,
    hour,
    make_dt_interval,
    min_by,
    struct,
    when,
)

from mirante.functions.dates import hour_start, zoneless
from mirante.operators.keyed import hot_keys
from mirante.operators.rows import union_all
from mirante.plans.weather.collect import (
    FAILED_PAYLOADS,
    RAW_TABLES,
    failed_payloads,
    materialize_parsed_payloads,
    build_raw_rows,
)
from mirante.plans.weather.payloads import HOURLY
from mirante.plans.weather.staging import BUSY_SITE_ROWS
from mirante.plans.weather.sync import SYNC_RUNS, filter_after_cursor
from mirante.session import materialize
from mirante.sources.store import Store, Table
from mirante.sources.tables import create_literal_df

log = logging.getLogger(__name__)

HOURS_APART = 6

HOURLY_HISTORY = Table(
    "hourly_history",
    {
        "location_id": "string",
        "observed_at": "timestamp_ntz",
        "synced_at": "timestamp_ntz",
        **HOURLY.site,
        **HOURLY.variables,
        "extracted_at": "timestamp_ntz",
    },
)

_STEP = timedelta(hours=HOURS_APART)


def _next_run_start(time: str) -> Column:
    """Return the start time of the first sync run strictly after ``time``."""
    return hour_start(time) + make_dt_interval(
        hours=HOURS_APART - hour(time) % HOURS_APART
    )


def build_hourly_versions(parsed_df: DataFrame, synced_at: Column) -> DataFrame:
    """Return one row per location, hour and sync run; ``is_last`` flags the latest version, used for the raw table.

    Payloads are much smaller than their exploded rows, so they are repartitioned by location first to avoid shuffling
    those rows. Hot locations would skew a task, so their rows are pre-aggregated locally and then shuffled by hour.
    """
    hours_df = parsed_df.select(
        col("location_id").alias("site"), explode(f"{HOURLY.name}.time")
    )
    hot_keys_df = broadcast(hot_keys(hours_df, ["site"], BUSY_SITE_ROWS))
    join_condition = col("location_id").eqNullSafe(col("site"))
    # Set an explicit partition count, or AQE would coalesce partitions by payload size rather than exploded size.
    num_partitions = int(
        parsed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    non_skewed_df = parsed_df.join(
        hot_keys_df, join_condition, "left_anti"
    ).repartition(num_partitions, "location_id")
    skewed_df = parsed_df.join(hot_keys_df, join_condition, "left_semi")
    return union_all(
        build_raw_rows(df, HOURLY, synced_at=synced_at)
        for df in (non_skewed_df, skewed_df)
    )


def _with_earliest_site_fields(store: Store, versions_df: DataFrame) -> DataFrame:
    """Use each key's stored site fields if they were seen first. Reads only the affected month partitions."""
    (months,) = versions_df.agg(collect_set("year_month")).first()
    stored_df = store.read(
        RAW_TABLES[HOURLY], where=col("year_month").isin(months), merged=False
    )
    earliest_fields = min_by(struct(*HOURLY.site, "first_seen"), "first_seen").alias(
        "stored"
    )
    use_stored = col("stored.first_seen") <= col("first_seen")
    site_exprs = {
        name: when(use_stored, col(f"stored.{name}")).otherwise(col(name))
        for name in HOURLY.site
    }
    return (
        versions_df.where("location_id IS NOT NULL")
        .join(stored_df.groupBy(HOURLY.key).agg(earliest_fields), HOURLY.key, "left")
        .withColumns(site_exprs)
    )


def sync_hourly(
    store: Store, payloads_df: DataFrame, until: datetime | None = None
) -> int:
    """Run the syncs due by ``until`` (by default, enough to cover all payloads) and return the appended row count.

    Each run first upserts the payloads fetched before its start; late-arriving payloads go into the next run. The raw
    table, history, cursor and run log are committed atomically, so a restart does not append duplicates.
    """
    checkpoint = store.progress.get(HOURLY_HISTORY.name, {"run": 0, "cursor": None})
    due_at = _next_run_start("fetched_at")
    first_run_at, last_run_at, max_payload_id = payloads_df.agg(
        F.min(due_at), F.max(due_at), F.max("payload_id")
    ).first()
    if until:
        last_run_at = until - (until - datetime.min) % _STEP
    if checkpoint["run"]:
        first_run_at = datetime.fromisoformat(checkpoint["started_at"]) + _STEP
        is_recent = col("fetched_at") >= zoneless(first_run_at - _STEP)
        payloads_df = payloads_df.where(
            is_recent | (col("payload_id") > checkpoint["last_payload"])
        )
    if max_payload_id is None or last_run_at < first_run_at:
        return 0

    parsed_df = materialize_parsed_payloads(
        payloads_df.where(col("fetched_at") < zoneless(last_run_at)), [HOURLY]
    )
    synced_at = greatest(_next_run_start("extracted_at"), zoneless(first_run_at))
    versions_df = materialize(build_hourly_versions(parsed_df, synced_at))
    appended = store.write(
        HOURLY_HISTORY,
        filter_after_cursor(
            store, _with_earliest_site_fields(store, versions_df), HOURLY_HISTORY
        ),
    )

    run_stats_df = (
        store.read_back(appended)
        .groupBy("synced_at")
        .agg(count("*"), F.max("extracted_at"))
    )
    run_stats = {
        started_at: (row_count, watermark.isoformat())
        for started_at, row_count, watermark in run_stats_df.collect()
    }
    log_entries = []
    run_no = checkpoint["run"]
    cursor = checkpoint["cursor"]
    for offset in range((last_run_at - first_run_at) // _STEP + 1):
        row_count, cursor = run_stats.get(first_run_at + offset * _STEP, (0, cursor))
        log_entries.append(
            (HOURLY_HISTORY.name, run_no := run_no + 1, row_count, cursor)
        )
    new_checkpoint = {
        "run": run_no,
        "cursor": cursor,
        "started_at": last_run_at.isoformat(),
        "last_payload": max_payload_id,
    }
    store.publish(
        append={
            RAW_TABLES[HOURLY]: versions_df.where("is_last"),
            FAILED_PAYLOADS: failed_payloads(parsed_df),
            HOURLY_HISTORY: appended,
            SYNC_RUNS: create_literal_df(store.spark, SYNC_RUNS.schema, log_entries),
        },
        progress={HOURLY_HISTORY.name: new_checkpoint},
    )
    log.info(
        "%d sync runs copied %d rows to %s",
        len(log_entries),
        appended.row_count,
        HOURLY_HISTORY.name,
    )
    return appended.row_count
