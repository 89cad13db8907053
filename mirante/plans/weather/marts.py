"""Climate marts: daily facts with rolling baselines, alerts, revision history and the date spine."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    dayofweek,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    month,
    quarter,
    sequence,
    try_divide,
    when,
    year,
)

from mirante.functions.columns import any_of, classify
from mirante.functions.dates import hours_between, utc_now, year_month
from mirante.functions.numbers import divide_and_round, round_decimal
from mirante.functions.weather import precipitation_class, uv_risk_level
from mirante.operators.keyed import first_per_key
from mirante.operators.scd import build_snapshot_versions
from mirante.plans.weather.staging import DAY_KEY, drop_null_keys
from mirante.sources.schemas import COORDINATES, DAILY_VARIABLES
from mirante.sources.store import Store, Table

BASELINE_WINDOW_ROWS = 30

LOCATION_COLUMNS = [
    "city_name",
    "state_name",
    "state_code",
    "country",
    "region",
    "latitude",
    "longitude",
    "altitude_m",
]
ALERT_MEASURES = [
    "temp_max_c",
    "temp_min_c",
    "temp_anomaly_c",
    "precipitation_mm",
    "wind_speed_max_kmh",
    "uv_index_max",
]
AUDIT_COLUMNS = ["loaded_at", "built_at"]

FACTS = Table(
    "daily_facts", partition_by=("year_month",), cluster_by=("location_id", "obs_date")
)
ALERTS = Table("alerts", cluster_by=("obs_date", "severity"))
REVISIONS = Table("daily_revisions")

# Maps each measure with a rolling baseline to its (baseline, anomaly) column names.
_BASELINE_COLUMNS = {
    "temp_avg_c": ("temp_avg_30d_c", "temp_anomaly_c"),
    "precipitation_mm": ("precip_avg_30d_mm", "precip_anomaly_mm"),
}

# Severity is independent of alert type. Rules are ordered from most to least severe; the default is "low".
_SEVERITY_RULES = {
    "critical": "temp_max_c > 45 OR precipitation_mm > 150",
    "high": "temp_max_c > 40 OR precipitation_mm > 80",
    "medium": "temp_anomaly_c > 5 OR uv_index_max >= 11",
}
SEVERITIES = (*_SEVERITY_RULES, "low")


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for flagging a day as an extreme weather event."""

    heat_c: float = 40
    frost_c: float = 0
    rain_mm: float = 80
    wind_kmh: float = 90

    def rules(self) -> dict[str, str]:
        """Return the SQL condition for each alert type, in priority order; the first match applies."""
        return {
            "extreme_heat": f"temp_max_c > {self.heat_c}",
            "frost": f"temp_min_c < {self.frost_c}",
            "heavy_rain": f"precipitation_mm > {self.rain_mm}",
            "high_winds": f"wind_speed_max_kmh > {self.wind_kmh}",
            "extreme_uv": "uv_index_max >= 11",
            "heat_anomaly": "temp_anomaly_c > 5",
            "cold_anomaly": "temp_anomaly_c < -5",
            "precip_anomaly": "precip_anomaly_mm > 40",
        }


DEFAULT_THRESHOLDS = AlertThresholds()
ALERT_TYPES = tuple(DEFAULT_THRESHOLDS.rules())


def with_baselines(
    daily_df: DataFrame, window_rows: int = BASELINE_WINDOW_ROWS
) -> DataFrame:
    """Add rolling temperature and precipitation means and anomalies over each location's last ``window_rows`` rows.

    ``daily_df`` has one row per location and date, so the date range bounds each window partition. Spark recomputes a
    sliding frame for every row, so rolling sums are calculated as the difference of two cumulative sums instead.
    Values are scaled to integer thousandths to keep anomalies exact until the final rounding.
    """
    if window_rows < 1:
        raise ValueError("A baseline needs at least one row")
    location_window = Window.partitionBy("location_id").orderBy("obs_date")
    cumulative_window = location_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lagged_window = location_window.rowsBetween(Window.unboundedPreceding, -window_rows)

    scaled_cols = {}
    rolling_cols = {}
    output_cols = {}
    for measure, (baseline, anomaly) in _BASELINE_COLUMNS.items():
        value, total, count = (
            col(f"{measure}_{suffix}") for suffix in ("milli", "sum", "count")
        )
        scaled_cols[f"{measure}_milli"] = (col(measure) * 1000).cast("bigint")
        lagged_sum = coalesce(F.sum(value).over(lagged_window), lit(0))
        rolling_cols[f"{measure}_sum"] = (
            F.sum(value).over(cumulative_window) - lagged_sum
        )
        rolling_cols[f"{measure}_count"] = F.count(value).over(
            cumulative_window
        ) - F.count(value).over(lagged_window)
        output_cols[baseline] = try_divide(total, count * 1000)
        anomaly_hundredths = divide_and_round(
            value * count - total, greatest(count, lit(1)) * 10
        )
        output_cols[anomaly] = round_decimal(
            anomaly_hundredths.cast("int") * Decimal("0.01"), 2
        )
    return (
        daily_df.withColumns(scaled_cols)
        .withColumns(rolling_cols)
        .withColumns(output_cols)
        .drop(*scaled_cols, *rolling_cols)
    )


def daily_facts(
    staged_df: DataFrame,
    locations_df: DataFrame | None = None,
    window_rows: int = BASELINE_WINDOW_ROWS,
) -> DataFrame:
    """Enrich staged daily records with calendar attributes, baselines, anomalies and classifications.

    If ``locations_df`` is provided, location columns are left-joined and are null for unmatched locations.
    """
    daily_df = with_baselines(staged_df.drop(*COORDINATES), window_rows)
    if locations_df is not None:
        daily_df = daily_df.join(locations_df, "location_id", "left")
    obs_date = col("obs_date")
    days_since_sunday = dayofweek(obs_date) - 1
    return daily_df.select(
        *DAY_KEY,
        year(obs_date).alias("year"),
        month(obs_date).alias("month"),
        day(obs_date).alias("day"),
        year_month(obs_date).alias("year_month"),
        days_since_sunday.alias("day_of_week"),
        days_since_sunday.isin(0, 6).alias("is_weekend"),
        quarter(obs_date).alias("quarter"),
        *(LOCATION_COLUMNS if locations_df is not None else []),
        "temp_max_c",
        "temp_min_c",
        "temp_avg_c",
        round_decimal(col("temp_max_c") - col("temp_min_c"), 2).alias(
            "temp_amplitude_c"
        ),
        "temp_anomaly_c",
        "temp_avg_30d_c",
        "precipitation_mm",
        "rain_mm",
        "precip_avg_30d_mm",
        "precip_anomaly_mm",
        precipitation_class("precipitation_mm").alias("precipitation_class"),
        "wind_speed_max_kmh",
        "uv_index_max",
        uv_risk_level("uv_index_max").alias("uv_risk_level"),
        "sunrise_at",
        "sunset_at",
        hours_between("sunrise_at", "sunset_at").alias("daylight_hours"),
        "extracted_at",
        "loaded_at",
        utc_now().alias("built_at"),
    )


def with_alerts(
    facts_df: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``alert_type`` and ``severity``; both are null when no alert rule matches."""
    classified_df = facts_df.withColumn("alert_type", classify(thresholds.rules()))
    return classified_df.withColumn(
        "severity", when(isnotnull("alert_type"), classify(_SEVERITY_RULES, "low"))
    )


def alerts(
    facts_df: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the daily records that trigger an alert, including location columns if present."""
    location_cols = [
        name
        for name in ("city_name", "state_name", "state_code", "region")
        if name in facts_df.columns
    ]
    alerts_df = with_alerts(
        facts_df.where(any_of(thresholds.rules().values())), thresholds
    )
    return alerts_df.select(
        *DAY_KEY,
        *location_cols,
        "alert_type",
        "severity",
        *ALERT_MEASURES,
        utc_now().alias("built_at"),
    )


def build_marts(
    store: Store,
    staged_df: DataFrame,
    locations_df: DataFrame,
    window_rows: int = BASELINE_WINDOW_ROWS,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> tuple[DataFrame, DataFrame]:
    """Atomically overwrite the facts table and its derived alerts table, and return both as stored."""
    written_facts = store.write(
        FACTS, daily_facts(staged_df, locations_df, window_rows)
    )
    store.publish(
        replace={
            FACTS: written_facts,
            ALERTS: alerts(store.read_back(written_facts), thresholds),
        }
    )
    return store.read(FACTS), store.read(ALERTS)


def build_revision_history(history_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per location and date, with a version for each extraction that changed a data column."""
    tracked_cols = [*COORDINATES, *DAILY_VARIABLES]
    history_df = drop_null_keys(history_df)
    deduplicated_df = first_per_key(
        history_df, [*DAY_KEY, "extracted_at"], [desc("copy_id")]
    )
    versions_df = build_snapshot_versions(
        deduplicated_df, DAY_KEY, "extracted_at", tracked_cols, sized_by=history_df
    )
    return versions_df.select(
        *DAY_KEY, "version_no", "valid_from", "valid_to", "copy_id", *tracked_cols
    )


def build_date_spine(
    staged_df: DataFrame, locations_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Return one row per known location and date in ``[start, end)``, with null measures where data is missing."""
    if start >= end:
        raise ValueError("The end of a date spine must be after its start")
    last_date = end - timedelta(days=1)
    spine_df = locations_df.select(
        "location_id", explode(sequence(lit(start), lit(last_date))).alias("obs_date")
    )
    observed_df = staged_df.where(col("obs_date").between(start, last_date)).withColumn(
        "has_data", lit(True)
    )
    joined_df = spine_df.join(observed_df, DAY_KEY, "left").fillna({"has_data": False})
    return joined_df.select(
        *DAY_KEY, "has_data", "temp_max_c", "temp_min_c", "precipitation_mm"
    )
