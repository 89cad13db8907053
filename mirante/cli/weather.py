"""Commands that ingest weather data, build the marts and publish the dashboard tables."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from mirante.cli.options import (
    STREAMING_OPTIONS,
    SOURCE_OPTION,
    TARGET_OPTION,
    CommandRegistry,
    option,
)
from mirante.plans.weather import collect, dashboard, marts, refresh
from mirante.plans.weather.hourly_sync import sync_hourly
from mirante.plans.weather.snapshot import update_snapshot
from mirante.plans.weather.sync import sync
from mirante.sources.saved import read_saved_forecasts
from mirante.sources.schemas import DAILY_COPIES, PAYLOADS
from mirante.sources.store import Store, Table
from mirante.sources.tables import read_table
from mirante.streaming.sources import FileSource
from mirante.streaming.weather import start_alerting, start_collection

command = CommandRegistry()

LANDING = option("--landing", "the folder in which Parquet files arrive", required=True)
AT = option(
    "--at", "the time of the run, in UTC; by default now", type=datetime.fromisoformat
)
ALERT_RULES = (
    option(
        "--window-rows",
        "the rows in a rolling baseline",
        type=int,
        default=marts.BASELINE_WINDOW_ROWS,
    ),
    *(
        option(
            f"--{field.name.replace('_', '-')}",
            "an alert limit (%(default)s)",
            type=float,
            default=field.default,
        )
        for field in fields(marts.AlertThresholds)
    ),
)


def _get_run_time(args: Namespace) -> datetime:
    return args.at or datetime.now(UTC).replace(tzinfo=None)


def _build_alert_thresholds(args: Namespace) -> marts.AlertThresholds:
    return marts.AlertThresholds(
        *(getattr(args, field.name) for field in fields(marts.AlertThresholds))
    )


@command(
    SOURCE_OPTION,
    TARGET_OPTION,
    option(
        "--saved",
        "the source holds one folder of saved JSON responses per site",
        action="store_true",
    ),
    option(
        "--mode",
        "7 days back, 2 days back or a period",
        choices=[*collect.LOOKBACK_DAYS, "backfill"],
        default="once",
    ),
    option("--start", "the first day of a backfill", type=date.fromisoformat),
    option("--end", "the last day of a backfill", type=date.fromisoformat),
)
def collect_weather(spark: SparkSession, args: Namespace) -> None:
    """Load a date range from forecast responses into the raw weather tables."""
    try:
        period = collect.get_ingestion_period(args.mode, args.start, args.end)
    except ValueError as exc:
        raise SystemExit(str(exc)) from exc
    if args.saved:
        payloads_df = read_saved_forecasts(spark, args.source)
    else:
        payloads_df = read_table(spark, args.source, "weather_payloads")
    load = collect.backfill if args.mode == "backfill" else collect.reload_period
    load(Store(spark, args.target), payloads_df, period)


@command(SOURCE_OPTION, TARGET_OPTION)
def sync_weather(spark: SparkSession, args: Namespace) -> None:
    """Append the daily rows extracted since the last sync to the history table."""
    sync(Store(spark, args.target), read_table(spark, args.source, "weather_daily"))


@command(SOURCE_OPTION, TARGET_OPTION, AT)
def sync_hourly_weather(spark: SparkSession, args: Namespace) -> None:
    """Ingest new responses and append their hourly records to the hourly history for each six-hourly run due."""
    sync_hourly(
        Store(spark, args.target),
        read_table(spark, args.source, "weather_payloads"),
        _get_run_time(args),
    )


@command(SOURCE_OPTION, TARGET_OPTION, AT)
def snapshot_weather(spark: SparkSession, args: Namespace) -> None:
    """Update the snapshot table with new and changed daily records."""
    update_snapshot(
        Store(spark, args.target),
        read_table(spark, args.source, "weather_daily"),
        _get_run_time(args),
    )


@command(
    SOURCE_OPTION,
    TARGET_OPTION,
    AT,
    option("--locations-csv", "a CSV file to read the list of sites from"),
    *(
        option(f"--{layer.name}", f"another store for the {layer.name} layer")
        for layer in fields(refresh.LayerPaths)
    ),
    *ALERT_RULES,
)
def refresh_weather(spark: SparkSession, args: Namespace) -> bool:
    """Ingest and sync data, then rebuild and validate the climate marts; fail on a failed check or stale source."""
    layer_paths = refresh.LayerPaths.under(
        args.target,
        raw=args.raw,
        history=args.history,
        marts=args.marts,
        quality=args.quality,
    )
    result = refresh.refresh_weather(
        spark,
        args.source,
        layer_paths,
        args.locations_csv,
        args.window_rows,
        _build_alert_thresholds(args),
        _get_run_time(args),
    )
    return result.tests.passed


@command(
    option("--marts", "the store that holds the climate marts", required=True),
    TARGET_OPTION,
    option(
        "--as-of",
        "the last day of every period; by default the latest day with data",
        type=date.fromisoformat,
    ),
)
def publish_weather_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish each weather dashboard dataset as a table."""
    marts_store = Store(spark, args.marts)
    datasets = dashboard.build_dashboard_datasets(
        marts_store.read(marts.FACTS), marts_store.read(marts.ALERTS), args.as_of
    )
    Store(spark, args.target).publish(
        replace={Table(name): df for name, df in datasets.items()}
    )


@command(LANDING, TARGET_OPTION, *STREAMING_OPTIONS)
def stream_weather(spark: SparkSession, args: Namespace) -> None:
    """Upsert forecast responses into the raw weather tables as they arrive."""
    source = FileSource(args.landing, PAYLOADS, args.files_per_batch)
    start_collection(
        Store(spark, args.target), source, args.interval
    ).awaitTermination()


@command(LANDING, TARGET_OPTION, *STREAMING_OPTIONS, *ALERT_RULES)
def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Update the weather alerts as daily rows arrive."""
    store = Store(spark, args.target)
    source = FileSource(args.landing, DAILY_COPIES, args.files_per_batch)
    start_alerting(
        store, source, args.interval, args.window_rows, _build_alert_thresholds(args)
    ).awaitTermination()
