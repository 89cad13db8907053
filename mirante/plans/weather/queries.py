"""Entry points for weather jobs, data quality checks and dashboard queries over a folder of input tables.

Jobs write to a new scratch store in the shared folder. Reporting periods end on the latest date with data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, desc, desc_nulls_first, lit

from mirante.functions.dates import zoneless
from mirante.operators.quality import TEST_REPORT, QualitySuite
from mirante.plans.weather import checks, collect, dashboard, marts, staging
from mirante.plans.weather.hourly_sync import HOURLY_HISTORY, sync_hourly
from mirante.plans.weather.payloads import DAILY, HOURLY, Block, parse_payloads
from mirante.plans.weather.refresh import LayerPaths, refresh_weather
from mirante.plans.weather.snapshot import SNAPSHOT, update_snapshot
from mirante.plans.weather.sync import HISTORY, sync
from mirante.session import materialize, new_scratch_path
from mirante.sources.store import Store, Table
from mirante.sources.tables import read_table, repartition_for_parallelism

_SYNC_TIMES = (datetime(2024, 2, 1), datetime(2024, 4, 1))
_CHECK_TIMES = tuple(datetime(2024, 5, day, 12) for day in range(1, 5))


def _read_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_daily")


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_payloads")


def _read_locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_locations")


def _latest_day(spark: SparkSession, folder: str) -> Column:
    return dashboard.latest_day(
        staging.drop_null_keys(_read_daily_history(spark, folder))
    )


def _build_facts(
    spark: SparkSession,
    folder: str,
    days: int | None = None,
    places: bool = False,
    baselines: bool = True,
    window_rows: int = marts.BASELINE_WINDOW_ROWS,
    as_of: date | None = None,
) -> DataFrame:
    """Build daily facts for the full history, or for the ``days`` days up to ``as_of`` (default: the latest date).

    Locations are joined only if ``places`` is set. With ``baselines``, records are repartitioned by site and read
    only as far back as the baseline window needs. Queries that don't use baselines skip the repartition, and the
    optimizer prunes the window.
    """
    history = _read_daily_history(spark, folder)
    end_date = lit(as_of) if as_of else _latest_day(spark, folder)
    if days is not None and baselines:
        history = staging.filter_with_lookback(
            history, date_sub(end_date, days), window_rows - 1
        )
    elif days is not None:
        history = dashboard.filter_recent_days(history, days, end_date)
    staged = staging.stage_daily(
        staging.repartition_by_site(history) if baselines else history
    )
    facts = marts.daily_facts(
        staged, _read_locations(spark, folder) if places else None, window_rows
    )
    return (
        facts if days is None else dashboard.filter_recent_days(facts, days, end_date)
    )


def _stored(table: Table, rows: DataFrame) -> DataFrame:
    return Store.scratch(rows.sparkSession, table.name).replace(table, rows)


def _run_test_suite(spark: SparkSession, suite: QualitySuite) -> DataFrame:
    return suite.run(Store.scratch(spark, "data-tests")).table(spark)


def _ingest_block(spark: SparkSession, folder: str, block: Block) -> DataFrame:
    store = Store.scratch(spark, "raw-weather")
    collect.ingest_payloads(store, _read_payloads(spark, folder), [block])
    return collect.read_raw(store, block)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full weather pipeline and return each day's anomalies and alert."""
    facts = refresh_weather(
        spark, folder, LayerPaths.under(new_scratch_path(spark, "weather"))
    ).days
    measures = ["temp_avg_c", "temp_anomaly_c", "precipitation_mm", "precip_anomaly_mm"]
    return facts.select(
        *staging.DAY_KEY, "city_name", *measures, "alert_type", "severity", "is_new"
    )


def refresh_gate(
    spark: SparkSession, folder: str, checked_at: datetime = datetime(2024, 5, 3, 9)
) -> DataFrame:
    """Run the full weather pipeline and return the stored status of every data test and freshness check."""
    layers = LayerPaths.under(new_scratch_path(spark, "weather"))
    refresh_weather(spark, folder, layers, checked_at=checked_at)
    return Store(spark, layers.quality).read(TEST_REPORT)


def collected_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily arrays of all payloads into a new raw table."""
    return _ingest_block(spark, folder, DAILY)


def collected_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the hourly arrays of all payloads into a new raw table."""
    return _ingest_block(spark, folder, HOURLY)


def failed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payloads that cannot be ingested, with the failure reason."""
    return collect.failed_payloads(
        parse_payloads(
            repartition_for_parallelism(_read_payloads(spark, folder), "payload_id"),
            blocks=[],
        )
    )


def backfilled_daily(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 2, 25),
    end: date = date(2024, 4, 30),
) -> DataFrame:
    """Backfill a date range into the raw daily table and label each row as kept, inserted or updated."""
    store = Store.scratch(spark, "raw-weather")
    collect.bootstrap_raw_daily(store, _read_daily_history(spark, folder))
    period = collect.get_ingestion_period("backfill", start, end)
    changes = collect.backfill(store, _read_payloads(spark, folder), period, [DAILY])[
        DAILY
    ]
    backfilled = collect.read_raw(store, DAILY).join(
        changes.select(*DAILY.key, "outcome"), DAILY.key, "left"
    )
    return backfilled.fillna({"outcome": "kept"})


def incremental_sync(
    spark: SparkSession, folder: str, earlier_runs: Sequence[datetime] = _SYNC_TIMES
) -> DataFrame:
    """Sync as of each of ``earlier_runs``, then from the full source; return each row with its sync run, if any."""
    store = Store.scratch(spark, "history")
    source = _read_daily_history(spark, folder)
    for run_at in earlier_runs:
        sync(store, source.where(col("synced_at") < zoneless(run_at)))
    sync(store, source)
    synced = store.read(HISTORY).select("copy_id", "sync_run")
    return source.select("copy_id", *staging.DAY_KEY, "extracted_at").join(
        synced, "copy_id", "left"
    )


def hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the payloads, sync the raw hourly table at six-hour intervals and return all synced rows."""
    store = Store.scratch(spark, "hourly-history")
    sync_hourly(store, _read_payloads(spark, folder))
    return store.read(HOURLY_HISTORY)


def staged_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the daily staging view: the latest record per site and date, with standard column names."""
    return staging.register_view(
        staging.stage_daily(_read_daily_history(spark, folder)), staging.DAILY_VIEW
    ).drop("loaded_at")


def staged_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the hourly staging view: all hourly variables, with standard column names."""
    staged = staging.stage_hourly(
        collect.preview_raw_table(_read_payloads(spark, folder), HOURLY)
    )
    return staging.register_view(staged, staging.HOURLY_VIEW).drop("loaded_at")


def hourly_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly records with Fahrenheit temperature, Beaufort force and weather label."""
    return staging.hourly_conditions(staged_hourly(spark, folder))


def daily_facts(
    spark: SparkSession, folder: str, window_rows: int = marts.BASELINE_WINDOW_ROWS
) -> DataFrame:
    """Build the daily climate mart."""
    facts = _build_facts(spark, folder, places=True, window_rows=window_rows)
    return _stored(marts.FACTS, facts).drop(*marts.AUDIT_COLUMNS)


def alerts(spark: SparkSession, folder: str, **thresholds: float) -> DataFrame:
    """Build the extreme weather alerts mart; ``thresholds`` are passed to ``AlertThresholds``."""
    events = marts.alerts(
        _build_facts(spark, folder, places=True), marts.AlertThresholds(**thresholds)
    )
    return _stored(marts.ALERTS, events).drop(*marts.AUDIT_COLUMNS)


def date_spine(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 5, 1),
) -> DataFrame:
    """Return one row per known site and date, including dates without data."""
    return marts.build_date_spine(
        staging.stage_daily(_read_daily_history(spark, folder)),
        _read_locations(spark, folder),
        start,
        end,
    )


def revision_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of the revised daily records and return their validity intervals and main measures."""
    versions = _stored(
        marts.REVISIONS,
        marts.build_revision_history(_read_daily_history(spark, folder)),
    )
    measures = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum"]
    return versions.select(
        *staging.DAY_KEY, "version_no", "valid_from", "valid_to", "copy_id", *measures
    )


def extended_snapshot(
    spark: SparkSession,
    folder: str,
    earlier_runs: Sequence[datetime] = _SYNC_TIMES,
    last_run: datetime = datetime(2024, 6, 1),
) -> DataFrame:
    """Update an SCD Type 2 snapshot as of each of ``earlier_runs``, then from the full source, and return it."""
    store = Store.scratch(spark, "snapshot")
    source = _read_daily_history(spark, folder)
    for run_at in earlier_runs:
        update_snapshot(
            store, source.where(col("synced_at") < zoneless(run_at)), run_at
        )
    update_snapshot(store, source, last_run)
    return store.read(SNAPSHOT)


def load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and latest extraction time per site in the raw daily history."""
    return checks.load_summary(_read_daily_history(spark, folder))


def sync_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sync runs, flagging late and low-volume runs."""
    return checks.sync_run_health(_read_daily_history(spark, folder))


def location_freshness(
    spark: SparkSession, folder: str, checked_at: datetime | None = None
) -> DataFrame:
    """Store and return stale sites, with never-loaded sites first and the rest by descending age."""
    stale = checks.stale_locations(
        _read_daily_history(spark, folder), _read_locations(spark, folder), checked_at
    )
    return _stored(Table("stale_locations"), stale).orderBy(
        desc_nulls_first("age_hours"), "location_id"
    )


def source_freshness(
    spark: SparkSession, folder: str, check_times: Sequence[datetime] = _CHECK_TIMES
) -> DataFrame:
    """Return the freshness status of the daily and hourly sources at each check time."""
    load_times = {
        "daily": _read_daily_history(spark, folder).select("extracted_at"),
        "hourly": _read_payloads(spark, folder)
        .where("http_status = 200")
        .select("fetched_at"),
    }
    return checks.source_freshness(load_times, check_times)


def daily_source_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run column tests on the raw daily table."""
    return _run_test_suite(
        spark,
        QualitySuite().columns(
            "daily", _read_daily_history(spark, folder), checks.DAILY_RULES
        ),
    ).drop("model")


def staging_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run column tests on the staged daily records; violations in superseded records are not counted."""
    suite = QualitySuite().columns(
        "staged_daily",
        staging.stage_daily(_read_daily_history(spark, folder)),
        checks.STAGED_DAILY_RULES,
    )
    return _run_test_suite(spark, suite).drop("model")


def hourly_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run column tests on the raw hourly records."""
    hourly = checks.mark_known_locations(
        collect.preview_raw_table(_read_payloads(spark, folder), HOURLY),
        _read_locations(spark, folder),
    )
    return _run_test_suite(
        spark, QualitySuite().columns("hourly", hourly, checks.HOURLY_RULES)
    ).drop("model")


def mart_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run column tests on the facts and alerts marts."""
    required_columns = {rule.column for rule in checks.FACT_RULES} | {
        *marts.ALERT_MEASURES,
        "precip_anomaly_mm",
    }
    facts = materialize(
        _build_facts(spark, folder, places=True).select(sorted(required_columns))
    )
    return _run_test_suite(spark, checks.build_mart_suite(facts, marts.alerts(facts)))


def duplicate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return duplicate (site, date) keys, most frequent first."""
    duplicates = checks.duplicate_days(_read_daily_history(spark, folder))
    return _stored(Table("duplicate_days"), duplicates).orderBy(
        desc("occurrences"), *staging.DAY_KEY
    )


def orphan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return alerts whose site is missing from the locations table."""
    orphans = checks.orphan_alerts(
        marts.alerts(_build_facts(spark, folder)), _read_locations(spark, folder)
    )
    return _stored(Table("orphan_alerts"), orphans)


def minimum_above_maximum(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return daily records whose minimum temperature exceeds their maximum."""
    inverted = checks.minimum_above_maximum(
        staging.stage_daily(_read_daily_history(spark, folder))
    )
    return _stored(Table("minimum_above_maximum"), inverted)


def date_gaps(
    spark: SparkSession, folder: str, days: int = 30, as_of: date | None = None
) -> DataFrame:
    """Store and return each site's date gaps in the ``days`` days up to ``as_of`` (default: the latest date)."""
    return _stored(
        Table("date_gaps"),
        checks.date_gaps(_read_daily_history(spark, folder), days, as_of),
    )


def overview_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize data coverage, overall means and the last week's alerts."""
    return dashboard.overview_totals(
        _build_facts(spark, folder), _latest_day(spark, folder)
    )


def national_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily mean temperatures across all sites for the last 30 days."""
    return dashboard.national_temperature(
        _build_facts(spark, folder, days=30, baselines=False)
    )


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary metrics per region for the last 30 days."""
    return dashboard.region_summary(_build_facts(spark, folder, days=30, places=True))


def latest_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten cities with the most recently ingested data."""
    return dashboard.latest_updates(
        _build_facts(spark, folder, places=True, baselines=False)
    )


def city_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sites that have data, with their location attributes."""
    return dashboard.city_directory(
        staging.drop_null_keys(_read_daily_history(spark, folder)),
        _read_locations(spark, folder),
    )


def regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regions that have data, ordered for the dashboard's region selector."""
    return dashboard.regions(city_directory(spark, folder))


def city_series(
    spark: SparkSession,
    folder: str,
    location_id: str | None = None,
    region: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Return the 90-day time series up to ``as_of`` or the latest date, optionally filtered by site or region."""
    facts = _build_facts(spark, folder, days=90, places=True, as_of=as_of)
    end_date = as_of or _latest_day(spark, folder)
    return dashboard.city_series(
        facts, end_date, location_id=location_id, region=region
    )


def city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary metrics per site for the last 90 days."""
    return dashboard.city_summary(_build_facts(spark, folder, days=90, places=True))


def monthly_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly temperature, baseline and anomaly per site."""
    return dashboard.monthly_anomaly(_build_facts(spark, folder))


def latest_day_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sites by temperature anomaly on the latest date."""
    return dashboard.rank_by_anomaly(
        _build_facts(spark, folder, days=0, places=True), _latest_day(spark, folder)
    )


def uv_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count days per site and UV risk level over the last 90 days."""
    return dashboard.uv_distribution(
        _build_facts(spark, folder, days=90, baselines=False)
    )


def rain_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return rainfall by region and city for the last 90 days."""
    return dashboard.rain_by_city(_build_facts(spark, folder, days=90, places=True))


def rain_class_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's share of days per precipitation class over the last 90 days."""
    return dashboard.rain_class_shares(
        _build_facts(spark, folder, days=90, places=True, baselines=False)
    )


def monthly_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly rainfall and wet-day counts by region and city."""
    return dashboard.monthly_rain(
        _build_facts(spark, folder, places=True, baselines=False)
    )


def strongest_rain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 largest rainfall anomalies per region in the last 60 days."""
    return dashboard.strongest_rain_anomalies(
        _build_facts(spark, folder, days=60, places=True)
    )


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts from the last 90 days, flagging recent and critical ones."""
    return dashboard.alert_feed(
        marts.alerts(_build_facts(spark, folder, days=90, places=True)),
        _latest_day(spark, folder),
    )


def alerts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate alerts from the last 30 days by type and severity."""
    return dashboard.alerts_by_type(marts.alerts(_build_facts(spark, folder, days=30)))


def alerts_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate alerts from the last 30 days by severity."""
    return dashboard.alerts_by_severity(
        marts.alerts(_build_facts(spark, folder, days=30))
    )


def alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily alert counts for the last 60 days."""
    return dashboard.alert_history(marts.alerts(_build_facts(spark, folder, days=60)))


def top_alert_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 cities with the most alerts in the last 30 days."""
    return dashboard.top_alert_cities(
        marts.alerts(_build_facts(spark, folder, days=30, places=True))
    )
