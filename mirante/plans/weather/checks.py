"""Data tests and freshness checks for the weather tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from mirante.functions.columns import classify, slice_from
from mirante.functions.dates import hours_between, zoneless
from mirante.functions.weather import PRECIPITATION_CLASSES, UV_RISK_LEVELS
from mirante.operators.quality import (
    ColumnRule,
    QualitySuite,
    accepted_range,
    accepted_values,
    not_null,
    find_orphans,
    find_duplicate_keys,
)
from mirante.operators.ranking import number_rows
from mirante.operators.rows import union_all
from mirante.plans.weather.dashboard import Day, filter_recent_days, latest_day
from mirante.plans.weather.marts import ALERT_TYPES, SEVERITIES
from mirante.plans.weather.staging import (
    DAY_KEY,
    drop_null_keys,
    stage_daily,
    stage_hourly,
)

STALE_AFTER_HOURS = 25
FAILED_AFTER_HOURS = 49
MIN_ROWS_PER_SYNC = 10

DAILY_RULES = (
    *map(not_null, ["location_id", "obs_date", "extracted_at"]),
    accepted_range("temperature_2m_max", -20, 60),
    accepted_range("temperature_2m_min", -30, 55),
    accepted_range("precipitation_sum", 0, 500),
    accepted_range("uv_index_max", 0, 20),
)
STAGED_DAILY_RULES = (
    *map(not_null, ["location_id", "obs_date"]),
    accepted_range("precipitation_mm", 0, 500),
    accepted_range("uv_index_max", 0, 20),
)
# These rules require the ``is_listed`` column added by ``mark_known_locations``.
HOURLY_RULES = (
    *map(
        not_null,
        ["location_id", "observed_at", "latitude", "longitude", "extracted_at"],
    ),
    ColumnRule("location_id", "accepted_values", lambda _: ~col("is_listed")),
    accepted_range("latitude", -35, 5),
    accepted_range("longitude", -75, -30),
    accepted_range("temperature_2m", -20, 55),
    accepted_range("relative_humidity_2m", 0, 100),
    accepted_range("precipitation", 0, 200),
    accepted_range("wind_speed_10m", 0, 300),
    accepted_range("wind_direction_10m", 0, 360),
)
FACT_RULES = (
    *map(
        not_null,
        [
            "obs_date",
            "location_id",
            "city_name",
            "year",
            "temp_max_c",
            "precipitation_class",
        ],
    ),
    accepted_range("month", 1, 12),
    accepted_range("temp_max_c", -20, 60),
    accepted_range("temp_min_c", -30, 55),
    accepted_range("temp_amplitude_c", 0, 40),
    accepted_range("temp_anomaly_c", -25, 25),
    accepted_range("precipitation_mm", 0, 500),
    accepted_range("uv_index_max", 0, 20),
    accepted_range("daylight_hours", 10, 14),
    accepted_values("precipitation_class", PRECIPITATION_CLASSES),
    accepted_values("uv_risk_level", UV_RISK_LEVELS),
)
ALERT_RULES = (
    *map(not_null, ["obs_date", "location_id", "alert_type", "severity"]),
    accepted_values("alert_type", ALERT_TYPES),
    accepted_values("severity", SEVERITIES),
)


def mark_known_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``is_listed``. Uses a join rather than a literal list because the locations grow with the data."""
    joined = df.join(
        locations.selectExpr("location_id", "true AS is_listed"), "location_id", "left"
    )
    return joined.fillna({"is_listed": False})


def duplicate_days(df: DataFrame) -> DataFrame:
    """Return the (location, date) keys that occur more than once."""
    return find_duplicate_keys(drop_null_keys(df), DAY_KEY)


def orphan_alerts(alerts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return alerts whose location is missing from ``locations``."""
    return find_orphans(alerts, locations, "location_id").select(*DAY_KEY, "alert_type")


def minimum_above_maximum(days: DataFrame) -> DataFrame:
    """Return daily records whose minimum temperature exceeds their maximum."""
    return days.where("temp_min_c > temp_max_c").select(
        *DAY_KEY, "temp_min_c", "temp_max_c"
    )


def date_gaps(df: DataFrame, days: int = 30, as_of: Day | None = None) -> DataFrame:
    """Find gaps in each location's dates within the lookback window ending at ``as_of`` (default: latest date)."""
    day_keys = drop_null_keys(df).select(DAY_KEY)
    recent = filter_recent_days(
        day_keys, days, latest_day(day_keys) if as_of is None else as_of
    )
    # The collected set is bounded at ``days + 1`` dates, regardless of how often a location is ingested.
    location_dates = recent.groupBy("location_id").agg(
        sort_array(collect_set("obs_date")).alias("dates")
    )
    date_pairs = arrays_zip("dates", slice_from("dates", 2))
    return (
        location_dates.select(
            "location_id", inline(date_pairs).alias("gap_start", "gap_end")
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start"))
        .where("gap_days > 1")
    )


def stale_locations(
    raw: DataFrame,
    locations: DataFrame,
    checked_at: datetime | None = None,
    max_age_hours: float = STALE_AFTER_HOURS,
) -> DataFrame:
    """Return known locations that were never loaded or are stale as of ``checked_at`` (default: latest extraction)."""
    check_time = (
        zoneless(checked_at) if checked_at else raw.agg(F.max("extracted_at")).scalar()
    )
    status = classify(
        {
            "never_loaded": isnull("latest_extracted_at"),
            "stale": col("age_hours") > max_age_hours,
        }
    )
    return (
        locations.join(load_summary(raw), "location_id", "left")
        .select("location_id", "latest_extracted_at")
        .withColumn("age_hours", hours_between("latest_extracted_at", check_time))
        .withColumn("status", status)
        .where("status IS NOT NULL")
    )


def source_freshness(
    load_times: Mapping[str, DataFrame],
    check_times: Sequence[datetime],
    warn_hours: float = STALE_AFTER_HOURS,
    error_hours: float = FAILED_AFTER_HOURS,
) -> DataFrame:
    """Return each source's freshness status ('pass', 'warn' or 'error') at each check time.

    Each source is a single column of load timestamps and is scanned once, regardless of the number of check times.
    """
    loaded_at = col("loaded_at")
    latest_loads = [
        struct(
            time.alias("checked_at"),
            F.max(when(loaded_at <= time, loaded_at)).alias("latest_loaded_at"),
        )
        for time in map(zoneless, check_times)
    ]
    sources = union_all(
        df.toDF("loaded_at").agg(
            lit(source).alias("source_name"), array(*latest_loads).alias("checks")
        )
        for source, df in load_times.items()
    )
    return _with_freshness_status(
        sources.select("source_name", inline("checks")), warn_hours, error_hours
    )


def _check_freshness(raw: DataFrame, checked_at: datetime) -> DataFrame:
    """Return one row with a raw table's freshness status, based on its latest extraction time."""
    latest = raw.agg(
        F.max("extracted_at").alias("latest_loaded_at"),
        zoneless(checked_at).alias("checked_at"),
    )
    return _with_freshness_status(latest, STALE_AFTER_HOURS, FAILED_AFTER_HOURS)


def _with_freshness_status(
    latest_loads: DataFrame, warn_hours: float, error_hours: float
) -> DataFrame:
    age_hours = hours_between("latest_loaded_at", "checked_at")
    status = classify(
        {"pass": age_hours <= warn_hours, "warn": age_hours <= error_hours}, "error"
    )
    return latest_loads.withColumns({"age_hours": age_hours, "status": status})


def load_summary(raw: DataFrame) -> DataFrame:
    """Return the row count and latest extraction time for each location in a raw table."""
    return raw.groupBy("location_id").agg(
        count("*").alias("row_count"),
        F.max("extracted_at").alias("latest_extracted_at"),
    )


def sync_run_health(
    raw: DataFrame,
    overdue_hours: float = STALE_AFTER_HOURS,
    min_rows: int = MIN_ROWS_PER_SYNC,
) -> DataFrame:
    """Return one row per sync run, flagging long delays since the previous run and low row counts.

    Runs are numbered and self-joined to the previous run, since an unpartitioned ``lag`` would use a single task.
    """
    runs = number_rows(
        raw.groupBy("synced_at").agg(count("*").alias("rows_synced")),
        "run_no",
        ["synced_at"],
    )
    previous_runs = runs.selectExpr("run_no + 1 AS run_no", "synced_at AS previous_at")
    elapsed_hours = hours_between("previous_at", "synced_at")
    return runs.join(previous_runs, "run_no", "left").select(
        "synced_at",
        "rows_synced",
        elapsed_hours.alias("hours_since_previous"),
        coalesce(elapsed_hours > overdue_hours, lit(False)).alias("overdue"),
        (col("rows_synced") < min_rows).alias("too_few_rows"),
    )


def build_mart_suite(facts: DataFrame, alerts: DataFrame) -> QualitySuite:
    """Build the column test suite for the fact and alert marts."""
    return (
        QualitySuite()
        .columns("facts", facts, FACT_RULES)
        .columns("alerts", alerts, ALERT_RULES)
    )


def build_full_suite(
    history: DataFrame,
    hourly: DataFrame,
    facts: DataFrame,
    alerts: DataFrame,
    locations: DataFrame,
    checked_at: datetime,
) -> QualitySuite:
    """Build the full test suite for the raw, staging and mart tables, checking freshness as of ``checked_at``."""
    return (
        QualitySuite()
        .columns("daily", history, DAILY_RULES)
        .columns("staged_daily", stage_daily(history), STAGED_DAILY_RULES)
        .columns("hourly", mark_known_locations(hourly, locations), HOURLY_RULES)
        .columns("hourly", stage_hourly(hourly), [not_null("loaded_at")])
        .columns("facts", facts, [*FACT_RULES, not_null("built_at")])
        .columns("alerts", alerts, ALERT_RULES)
        .rating("daily", "source_freshness", _check_freshness(history, checked_at))
        .rating("hourly", "source_freshness", _check_freshness(hourly, checked_at))
        .expect_none(
            "daily",
            "",
            "location_freshness",
            stale_locations(history, locations, checked_at),
        )
        .expect_none("facts", "", "unique_key", duplicate_days(facts))
        .expect_none("facts", "", "date_gaps", date_gaps(facts))
        .expect_none("facts", "", "min_above_max", minimum_above_maximum(facts))
        .expect_none("alerts", "", "orphan_alerts", orphan_alerts(alerts, locations))
    )
