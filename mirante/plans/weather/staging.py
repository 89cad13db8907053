"""Staging layer: raw weather data with standard column names, one row per site and observation time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    least,
    lit,
    sort_array,
    when,
    xxhash64,
)

from mirante.functions.dates import utc_now
from mirante.functions.weather import beaufort, fahrenheit, weather_label
from mirante.operators.keyed import BROADCAST_KEYS, first_per_key, hot_keys
from mirante.session import materialize

DAY_KEY = ["location_id", "obs_date"]
DAILY_VIEW = "staged_weather_daily"
HOURLY_VIEW = "staged_weather_hourly"

BUSY_SITE_ROWS = 10_000
"""Row count above which a site is treated as a hot key and deduplicated before repartitioning by site."""


def drop_null_keys(copies: DataFrame) -> DataFrame:
    """Drop daily records with a null ``location_id`` or ``obs_date``."""
    return copies.where("location_id IS NOT NULL AND obs_date IS NOT NULL")


def latest_copies(copies: DataFrame) -> DataFrame:
    """Deduplicate by site and date, keeping the most recently extracted record."""
    return first_per_key(
        drop_null_keys(copies), DAY_KEY, [desc("extracted_at"), desc("copy_id")]
    )


def filter_with_lookback(
    copies: DataFrame, first_day: Column, earlier_days: int
) -> DataFrame:
    """Keep records from ``first_day`` onward, plus each site's preceding ``earlier_days`` dates with data.

    Per-site cutoffs are computed from the key columns only, and the earliest one is pushed down to the scan. If the
    cutoffs are small enough to broadcast, each site is also filtered by its own cutoff before any shuffle;
    otherwise some older records remain.
    """
    copies = drop_null_keys(copies)
    obs_date = col("obs_date")
    site_hash = xxhash64("location_id")
    site_dates = copies.select(
        *DAY_KEY,
        when(obs_date < first_day, obs_date).alias("earlier"),
        (obs_date >= first_day).alias("is_due"),
    )
    lookback_dates = F.slice(
        sort_array(collect_set("earlier"), asc=False), 1, earlier_days
    )
    first_in_range = F.min(when(col("is_due"), obs_date))
    cutoff = when(
        first_in_range.isNotNull(), least(array_min(lookback_dates), first_in_range)
    )
    cutoffs = (
        site_dates.groupBy("location_id")
        .agg(cutoff.alias("cutoff"))
        .where("cutoff IS NOT NULL")
    )
    cutoffs = materialize(cutoffs.select(site_hash.alias("site"), "cutoff"))

    site_count, min_cutoff = cutoffs.agg(count("*"), F.min("cutoff")).first()
    recent = copies.where(obs_date >= lit(min_cutoff))
    if site_count > BROADCAST_KEYS:
        return recent
    return recent.join(
        broadcast(cutoffs),
        (site_hash == col("site")) & (obs_date >= col("cutoff")),
        "left_semi",
    )


def repartition_by_site(copies: DataFrame) -> DataFrame:
    """Repartition by site so that staging, baselines and the locations join share one shuffle.

    A repeatedly ingested site would skew its partition. These hot keys are detected from the key columns only and
    deduplicated first, which limits them to one row per date.
    """
    copies = drop_null_keys(copies)
    hot_sites = broadcast(hot_keys(copies, ["location_id"], BUSY_SITE_ROWS))
    deduplicated = latest_copies(copies.join(hot_sites, "location_id", "left_semi"))
    return (
        copies.join(hot_sites, "location_id", "left_anti")
        .unionByName(deduplicated)
        .repartition("location_id")
    )


def stage_daily(copies: DataFrame) -> DataFrame:
    """Keep the latest record per site and date, standardize column names and add mean temperature and ``loaded_at``."""
    staged = latest_copies(copies).selectExpr(
        *DAY_KEY,
        "latitude",
        "longitude",
        "temperature_2m_max AS temp_max_c",
        "temperature_2m_min AS temp_min_c",
        "cast((temperature_2m_max + temperature_2m_min) * 0.5 AS decimal(6,3)) AS temp_avg_c",
        "precipitation_sum AS precipitation_mm",
        "rain_sum AS rain_mm",
        "wind_speed_10m_max AS wind_speed_max_kmh",
        "uv_index_max",
        "sunrise AS sunrise_at",
        "sunset AS sunset_at",
        "extracted_at",
    )
    return staged.withColumn("loaded_at", utc_now())


def stage_hourly(raw_hourly: DataFrame) -> DataFrame:
    """Drop hourly records with null keys, standardize column names and add ``loaded_at``."""
    staged = raw_hourly.where(
        "location_id IS NOT NULL AND observed_at IS NOT NULL"
    ).selectExpr(
        "location_id",
        "observed_at",
        "latitude",
        "longitude",
        "elevation AS elevation_m",
        "timezone",
        "temperature_2m AS temperature_c",
        "relative_humidity_2m AS relative_humidity_pct",
        "precipitation AS precipitation_mm",
        "wind_speed_10m AS wind_speed_kmh",
        "wind_direction_10m AS wind_direction_deg",
        "surface_pressure AS surface_pressure_hpa",
        "cloud_cover AS cloud_cover_pct",
        "visibility AS visibility_m",
        "weather_code AS wmo_weather_code",
        "extracted_at",
    )
    return staged.withColumn("loaded_at", utc_now())


def register_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as the temporary view ``name`` and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def hourly_conditions(staged_hourly: DataFrame) -> DataFrame:
    """Return hourly records with Fahrenheit temperature, Beaufort force and weather label."""
    return staged_hourly.select(
        "location_id",
        "observed_at",
        "temperature_c",
        fahrenheit("temperature_c").alias("temperature_f"),
        "wind_speed_kmh",
        beaufort("wind_speed_kmh").alias("beaufort"),
        "wmo_weather_code",
        weather_label("wmo_weather_code").alias("weather_label"),
    )
