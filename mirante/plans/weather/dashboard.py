"""Weather dashboard datasets, computed from the facts and alerts marts.

Most pages show a recent period: filter the mart with ``filter_recent_days`` and ``filter_by_location``, then pass
the result to a dataset function.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    sort_array,
    try_divide,
)

from mirante.functions.columns import position_in
from mirante.functions.dates import seconds_between, year_month
from mirante.functions.numbers import exact_mean, round_decimal
from mirante.functions.weather import PRECIPITATION_CLASSES, UV_RISK_LEVELS
from mirante.operators.ranking import (
    number_rows,
    shuffle_before_sort,
    top_rows,
    top_rows_per_group,
)
from mirante.plans.weather.marts import (
    ALERT_MEASURES,
    DEFAULT_THRESHOLDS,
    LOCATION_COLUMNS,
    SEVERITIES,
    AlertThresholds,
    with_alerts,
)
from mirante.plans.weather.staging import DAY_KEY

Day = date | Column


def latest_day(days: DataFrame) -> Column:
    """Return the maximum ``obs_date`` in ``days`` as a scalar subquery, usable wherever a date is expected."""
    return days.agg(F.max("obs_date")).scalar()


def _in_lookback_window(days: int, as_of: Day) -> Column:
    return col("obs_date").between(date_sub(lit(as_of), days), lit(as_of))


def filter_recent_days(df: DataFrame, days: int, as_of: Day) -> DataFrame:
    """Filter to dates from ``as_of - days`` to ``as_of`` inclusive, pruning earlier partitions of a stored mart."""
    if "year_month" in df.columns:
        df = df.where(col("year_month") >= year_month(date_sub(lit(as_of), days)))
    return df.where(_in_lookback_window(days, as_of))


def filter_by_location(
    df: DataFrame, location_id: str | None = None, region: str | None = None
) -> DataFrame:
    """Filter by location, region or both. Return all rows if neither is given."""
    for column, value in {"location_id": location_id, "region": region}.items():
        if value is not None:
            df = df.where(col(column) == value)
    return df


def _total_precipitation(scale: int) -> Column:
    return round_decimal(F.sum("precipitation_mm"), scale, precision=20)


def _count_wet_days() -> Column:
    return count_if(col("precipitation_mm") > 0).alias("wet_days")


def _alert_counts(*severities: str) -> list[Column]:
    severity_counts = (
        count_if(col("severity") == level).alias(f"{level}_alerts")
        for level in severities
    )
    return [count("*").alias("alerts"), *severity_counts]


def overview_totals(
    facts: DataFrame,
    as_of: Day,
    alert_days: int = 7,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row of KPIs: data coverage, overall means and the alert count for the last ``alert_days`` days."""
    is_active = _in_lookback_window(alert_days, as_of) & isnotnull("alert_type")
    flagged_facts = with_alerts(facts, thresholds).withColumn("is_active", is_active)
    return flagged_facts.agg(
        count_distinct("location_id").alias("locations"),
        count_distinct("obs_date").alias("days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        exact_mean("temp_avg_c", 1).alias("mean_temp_c"),
        exact_mean("precipitation_mm", 1).alias("mean_precipitation_mm"),
        count_if("is_active").alias("active_alerts"),
    )


def national_temperature(facts: DataFrame) -> DataFrame:
    """Compute the daily means of the maximum, average and minimum temperatures across all locations."""
    return (
        facts.groupBy("obs_date")
        .agg(
            exact_mean("temp_max_c", 1).alias("mean_max_c"),
            exact_mean("temp_avg_c", 1).alias("mean_temp_c"),
            exact_mean("temp_min_c", 1).alias("mean_min_c"),
        )
        .orderBy("obs_date")
    )


def region_summary(facts: DataFrame) -> DataFrame:
    """Compute mean temperature, precipitation and temperature anomaly by region, warmest first."""
    return (
        facts.groupBy("region")
        .agg(
            count_distinct("location_id").alias("locations"),
            exact_mean("temp_avg_c", 1).alias("mean_temp_c"),
            exact_mean("precipitation_mm", 1).alias("mean_precipitation_mm"),
            exact_mean("temp_anomaly_c", 2).alias("mean_anomaly_c"),
        )
        .orderBy(desc("mean_temp_c"))
    )


def latest_updates(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the cities with the most recent extraction timestamps."""
    city_key = ["city_name", "state_code"]
    latest_by_city = facts.groupBy(city_key).agg(
        F.max("obs_date").alias("last_date"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    return top_rows(
        latest_by_city,
        limit,
        [desc("last_extracted_at"), *map(asc_nulls_last, city_key)],
    )


def city_directory(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the distinct locations in ``days`` with their attributes, sorted by region and city."""
    observed_locations = (
        days.select("location_id").distinct().join(locations, "location_id", "left")
    )
    sort_order = map(asc_nulls_last, ["region", "city_name", "location_id"])
    return observed_locations.select("location_id", *LOCATION_COLUMNS).orderBy(
        *sort_order
    )


def regions(directory: DataFrame) -> DataFrame:
    """Return the sorted, distinct regions for the dashboard's region selector."""
    return directory.select("region").dropna().distinct().orderBy("region")


def city_series(
    facts: DataFrame,
    as_of: Day,
    days: int = 90,
    location_id: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Return the daily time series for the city and region pages, sorted by date if filtered by location or region."""
    series = filter_by_location(
        filter_recent_days(facts, days, as_of), location_id, region
    ).select(
        *DAY_KEY,
        "city_name",
        "region",
        "temp_max_c",
        "temp_min_c",
        "temp_avg_c",
        "temp_avg_30d_c",
        "temp_anomaly_c",
        "temp_amplitude_c",
        "precipitation_mm",
        "precip_avg_30d_mm",
        "precip_anomaly_mm",
        "precipitation_class",
        "wind_speed_max_kmh",
        "uv_index_max",
        "uv_risk_level",
        "daylight_hours",
        "is_weekend",
    )
    return (
        series
        if location_id is None and region is None
        else series.orderBy("obs_date", "location_id")
    )


def city_summary(facts: DataFrame) -> DataFrame:
    """Compute summary climate metrics for each location."""
    daylight_seconds = seconds_between("sunrise_at", "sunset_at")
    return facts.groupBy("location_id", "city_name", "state_name", "region").agg(
        exact_mean("temp_max_c", 1).alias("mean_max_c"),
        exact_mean("temp_min_c", 1).alias("mean_min_c"),
        exact_mean("temp_avg_c", 1).alias("mean_temp_c"),
        round_decimal(F.max("temp_max_c"), 1).alias("record_max_c"),
        round_decimal(F.min("temp_min_c"), 1).alias("record_min_c"),
        _total_precipitation(0).alias("total_precipitation_mm"),
        _count_wet_days(),
        round_decimal(
            try_divide(F.sum(daylight_seconds), count(daylight_seconds) * 3600), 1
        ).alias("mean_daylight_hours"),
        exact_mean("temp_anomaly_c", 2).alias("mean_anomaly_c"),
    )


def monthly_anomaly(facts: DataFrame) -> DataFrame:
    """Compute the mean anomaly, temperature and baseline by location and month."""
    return facts.groupBy("location_id", "year_month").agg(
        exact_mean("temp_anomaly_c", 2).alias("mean_anomaly_c"),
        exact_mean("temp_avg_c", 1).alias("mean_temp_c"),
        avg("temp_avg_30d_c").alias("mean_baseline_c"),
    )


def rank_by_anomaly(facts: DataFrame, day: Day) -> DataFrame:
    """Rank all locations with data on ``day`` by descending temperature anomaly."""
    output_columns = [
        "obs_date",
        "city_name",
        "state_code",
        "region",
        "temp_avg_c",
        "temp_anomaly_c",
        "temp_avg_30d_c",
    ]
    day_facts = shuffle_before_sort(
        filter_recent_days(facts, 0, day).select("location_id", *output_columns)
    )
    ranked = number_rows(
        day_facts, "rank_no", [desc_nulls_last("temp_anomaly_c"), "location_id"]
    )
    return ranked.select("location_id", col("rank_no").cast("int"), *output_columns)


def uv_distribution(facts: DataFrame) -> DataFrame:
    """Count days by location and UV risk level."""
    level_no = position_in("uv_risk_level", UV_RISK_LEVELS).alias("level_no")
    return facts.groupBy("location_id", "uv_risk_level").agg(
        level_no,
        count("*").alias("days"),
        exact_mean("uv_index_max", 1).alias("mean_uv"),
    )


def rain_by_city(facts: DataFrame) -> DataFrame:
    """Compute precipitation totals and counts of wet, heavy and extreme days by region and city."""
    return (
        facts.where("region IS NOT NULL")
        .groupBy("region", "city_name", "state_code")
        .agg(
            _total_precipitation(1).alias("total_mm"),
            exact_mean("precipitation_mm", 1).alias("mean_mm"),
            _count_wet_days(),
            count_if(col("precipitation_class") == "heavy").alias("heavy_days"),
            count_if(col("precipitation_class") == "extreme").alias("extreme_days"),
            exact_mean("precip_anomaly_mm", 2).alias("mean_anomaly_mm"),
        )
    )


def rain_class_shares(facts: DataFrame) -> DataFrame:
    """Compute the percentage of each region's days in each precipitation class."""
    class_no = position_in("precipitation_class", PRECIPITATION_CLASSES).alias(
        "class_no"
    )
    share_pct = (
        col("days").cast("decimal(20,0)")
        * 100
        / F.sum("days").over(Window.partitionBy("region"))
    )
    return (
        facts.where("region IS NOT NULL")
        .groupBy("region", "precipitation_class")
        .agg(class_no, count("*").alias("days"))
        .withColumn("share_pct", round_decimal(share_pct, 1))
    )


def monthly_rain(facts: DataFrame) -> DataFrame:
    """Compute total precipitation and wet day counts by region, month and city."""
    return (
        facts.where("region IS NOT NULL")
        .groupBy("region", "year_month", "city_name")
        .agg(_total_precipitation(1).alias("total_mm"), _count_wet_days())
    )


def strongest_rain_anomalies(
    facts: DataFrame, limit: int = 50, threshold_mm: float = 5
) -> DataFrame:
    """Return each region's rows with the largest absolute precipitation anomalies above ``threshold_mm``."""
    abs_anomaly = F.abs("precip_anomaly_mm")
    anomalies = facts.where(isnotnull("region") & (abs_anomaly > threshold_mm)).select(
        "region",
        *DAY_KEY,
        "city_name",
        "precipitation_mm",
        "precip_avg_30d_mm",
        "precip_anomaly_mm",
    )
    return top_rows_per_group(
        anomalies,
        "region",
        limit,
        [abs_anomaly.desc(), desc("obs_date"), "location_id"],
    )


def alert_feed(
    alerts: DataFrame, as_of: Day, days: int = 90, recent_days: int = 30
) -> DataFrame:
    """Return alerts from the last ``days`` days, newest first, with flags for the recent and critical alert lists."""
    feed = (
        filter_recent_days(alerts, days, as_of)
        .select(
            *DAY_KEY,
            "city_name",
            "state_name",
            "region",
            "alert_type",
            "severity",
            *ALERT_MEASURES,
        )
        .withColumn("is_recent", _in_lookback_window(recent_days, as_of))
        .withColumn("is_critical", col("is_recent") & (col("severity") == "critical"))
    )
    return shuffle_before_sort(feed).orderBy(
        desc("obs_date"), desc("severity"), "location_id"
    )


def alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Count alerts by type with a breakdown by severity, most frequent first."""
    return (
        alerts.groupBy("alert_type")
        .agg(*_alert_counts(*SEVERITIES))
        .orderBy(desc("alerts"))
    )


def alerts_by_severity(alerts: DataFrame) -> DataFrame:
    """Count alerts by severity, most severe first."""
    severity_no = position_in("severity", SEVERITIES).alias("severity_no")
    return (
        alerts.groupBy("severity")
        .agg(severity_no, *_alert_counts())
        .orderBy("severity_no")
    )


def alert_history(alerts: DataFrame) -> DataFrame:
    """Count alerts by date. Dates without alerts are omitted."""
    return (
        alerts.groupBy("obs_date")
        .agg(*_alert_counts("critical", "high"))
        .orderBy("obs_date")
    )


def top_alert_cities(alerts: DataFrame, limit: int = 15) -> DataFrame:
    """Return the cities with the most alerts, each with its distinct alert types (at most eight)."""
    city_key = ["city_name", "state_code", "region"]
    alert_types = array_join(sort_array(collect_set("alert_type")), ", ")
    counts = alerts.groupBy(city_key).agg(
        *_alert_counts("critical"), alert_types.alias("alert_types")
    )
    return top_rows(counts, limit, [desc("alerts"), *map(asc_nulls_last, city_key)])


def build_dashboard_datasets(
    facts: DataFrame, alerts: DataFrame, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Build all dashboard datasets, keyed by name. Lookback windows end on ``as_of``, by default the latest ``obs_date``."""
    as_of = as_of or facts.agg(F.max("obs_date")).first()[0] or date.today()
    directory = city_directory(
        facts, facts.select("location_id", *LOCATION_COLUMNS).distinct()
    )
    facts_30d, facts_60d, facts_90d = (
        filter_recent_days(facts, days, as_of) for days in (30, 60, 90)
    )
    recent_alerts = filter_recent_days(alerts, 30, as_of)
    active_alert_count = filter_recent_days(alerts, 7, as_of).agg(count("*")).scalar()
    return {
        # Take the count from the alerts mart, since it may have been built with different thresholds.
        "overview_totals": overview_totals(facts, as_of).withColumn(
            "active_alerts", active_alert_count
        ),
        "national_temperature": national_temperature(facts_30d),
        "region_summary": region_summary(facts_30d),
        "latest_updates": latest_updates(facts),
        "city_directory": directory,
        "regions": regions(facts),
        "city_series": city_series(facts, as_of),
        "city_summary": city_summary(facts_90d),
        "monthly_anomaly": monthly_anomaly(facts),
        "latest_day_ranking": rank_by_anomaly(facts, as_of),
        "uv_distribution": uv_distribution(facts_90d),
        "rain_by_city": rain_by_city(facts_90d),
        "rain_class_shares": rain_class_shares(facts_90d),
        "monthly_rain": monthly_rain(facts),
        "strongest_rain_anomalies": strongest_rain_anomalies(facts_60d),
        "alert_feed": alert_feed(alerts, as_of),
        "alerts_by_type": alerts_by_type(recent_alerts),
        "alerts_by_severity": alerts_by_severity(recent_alerts),
        "alert_history": alert_history(filter_recent_days(alerts, 60, as_of)),
        "top_alert_cities": top_alert_cities(recent_alerts),
    }
