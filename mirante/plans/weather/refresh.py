"""End-to-end weather pipeline: ingest payloads, append to the history, rebuild the marts and run data tests."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mirante.functions.dates import zoneless
from mirante.operators.quality import TEST_REPORT, QualityReport
from mirante.plans.weather import marts, staging
from mirante.plans.weather.checks import build_full_suite
from mirante.plans.weather.collect import ingest_new_payloads, read_raw
from mirante.plans.weather.payloads import DAILY, HOURLY
from mirante.plans.weather.sync import sync
from mirante.sources.schemas import DAILY_COPIES, LOCATIONS
from mirante.sources.store import Store, Table
from mirante.sources.tables import conform_to_schema, read_csv, read_table

APPENDED_DAYS = Table("appended_days")

# These columns identify an appended row. It gets the maximum sequence number, so deduplication prefers it
# over a record of the same extraction that arrives in the source later.
_VERSION_KEY = [*staging.DAY_KEY, "extracted_at"]
_MAX_SEQUENCE_NUMBER = 2**63 - 1


@dataclass(frozen=True)
class LayerPaths:
    """Storage paths of the pipeline layers. Each layer needs its own directory."""

    raw: str
    history: str
    marts: str
    quality: str

    @classmethod
    def under(cls, root: str, **overrides: str | None) -> LayerPaths:
        """Use ``<root>/<layer name>`` for each layer, unless ``overrides`` provides a path."""
        return cls(
            *(
                overrides.get(layer.name) or f"{root}/{layer.name}"
                for layer in fields(cls)
            )
        )


@dataclass(frozen=True)
class RefreshResult:
    """The rebuilt daily facts with their alerts and ``is_new`` flag, and the data quality report."""

    days: DataFrame
    tests: QualityReport


def refresh_weather(
    spark: SparkSession,
    source: str,
    layers: LayerPaths,
    locations_csv: str | None = None,
    window_rows: int = marts.BASELINE_WINDOW_ROWS,
    thresholds: marts.AlertThresholds = marts.DEFAULT_THRESHOLDS,
    checked_at: datetime | None = None,
) -> RefreshResult:
    """Run the pipeline on the tables in ``source``, optionally reading locations from ``locations_csv``.

    The history is the union of the source's ``weather_daily``, read in place on every run, and the appended rows
    from ingestion; ``is_new`` flags facts derived from the latter. Ingestion and appends skip data that was already
    processed, so reruns are idempotent. Freshness is evaluated at ``checked_at`` (default: now).
    """
    if locations_csv:
        locations = read_csv(spark, locations_csv, LOCATIONS)
    else:
        locations = read_table(spark, source, "weather_locations")
    raw_store = Store(spark, layers.raw)
    history_store = Store(spark, layers.history)
    quality_store = Store(spark, layers.quality)
    ingest_new_payloads(raw_store, read_table(spark, source, "weather_payloads"))
    history = _extend_history(
        history_store,
        read_table(spark, source, "weather_daily"),
        read_raw(raw_store, DAILY),
    )

    hourly = read_raw(raw_store, HOURLY)
    staged = staging.register_view(
        staging.stage_daily(staging.repartition_by_site(history)), staging.DAILY_VIEW
    )
    staging.register_view(staging.stage_hourly(hourly), staging.HOURLY_VIEW)
    facts, alerts = marts.build_marts(
        Store(spark, layers.marts), staged, locations, window_rows, thresholds
    )

    checked_at = checked_at or datetime.now(UTC).replace(tzinfo=None)
    report = build_full_suite(
        history, hourly, facts, alerts, locations, checked_at
    ).run(quality_store)
    quality_store.replace(TEST_REPORT, report.statuses(spark))

    appended_keys = history_store.read(APPENDED_DAYS).select(
        *_VERSION_KEY, lit(True).alias("is_new")
    )
    flagged_facts = (
        marts.with_alerts(facts, thresholds)
        .join(appended_keys, _VERSION_KEY, "left")
        .fillna({"is_new": False})
    )
    return RefreshResult(flagged_facts, report)


def _extend_history(
    store: Store, history: DataFrame, raw_daily: DataFrame
) -> DataFrame:
    """Append raw rows extracted later than both ``history`` and previous appends; return the combined history."""
    (max_extracted_at,) = history.agg(F.max("extracted_at")).first()
    sync(
        store,
        (
            raw_daily.where(col("extracted_at") > zoneless(max_extracted_at))
            if max_extracted_at
            else raw_daily
        ),
        APPENDED_DAYS,
    )
    appended = store.read(APPENDED_DAYS).withColumn(
        "copy_id", lit(_MAX_SEQUENCE_NUMBER)
    )
    return history.unionByName(
        conform_to_schema(appended, DAILY_COPIES, fill_missing=True)
    )
