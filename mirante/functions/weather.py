"""Unit conversion and classification of weather measurements."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from mirante.functions.columns import ColumnOrName, as_column, classify, decode
from mirante.functions.numbers import round_decimal

# WMO weather interpretation codes.
WEATHER_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    77: "Snow grains",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
    99: "Thunderstorm with heavy hail",
}

# Minimum wind speeds, in km/h, for Beaufort forces 1 to 12.
BEAUFORT_THRESHOLDS = (1, 6, 12, 20, 29, 39, 50, 62, 75, 89, 103, 118)

# Exclusive upper bounds for each class of daily precipitation (mm) and UV index. Remaining values are "extreme".
PRECIPITATION_LIMITS = {"light": 5, "moderate": 20, "heavy": 50}
UV_LIMITS = {"low": 3, "moderate": 6, "high": 8, "very_high": 11}
PRECIPITATION_CLASSES = ("dry", *PRECIPITATION_LIMITS, "extreme")
UV_RISK_LEVELS = (*UV_LIMITS, "extreme")


def fahrenheit(celsius: ColumnOrName) -> Column:
    """Convert Celsius to Fahrenheit, rounded to two decimal places."""
    return round_decimal(as_column(celsius) * Decimal("1.8") + 32, 2)


def weather_label(code: ColumnOrName) -> Column:
    """Map a WMO code to its label, or 'Unknown' for null and unrecognized codes."""
    return coalesce(decode(code, WEATHER_LABELS), lit("Unknown"))


def beaufort(speed_kmh: ColumnOrName, keep_null: bool = False) -> Column:
    """Convert wind speed to a Beaufort force from 0 to 12. Null maps to 12 unless ``keep_null`` is set."""
    return _classify_by_limits(
        as_column(speed_kmh),
        dict(enumerate(BEAUFORT_THRESHOLDS)),
        len(BEAUFORT_THRESHOLDS),
        keep_null,
    )


def precipitation_class(millimetres: ColumnOrName, keep_null: bool = False) -> Column:
    """Classify daily precipitation. Null maps to 'extreme' unless ``keep_null`` is set."""
    amount = as_column(millimetres)
    return when(amount == 0, "dry").otherwise(
        _classify_by_limits(amount, PRECIPITATION_LIMITS, "extreme", keep_null)
    )


def uv_risk_level(index: ColumnOrName, keep_null: bool = False) -> Column:
    """Classify a UV index by risk level. Null maps to 'extreme' unless ``keep_null`` is set."""
    return _classify_by_limits(as_column(index), UV_LIMITS, "extreme", keep_null)


def _classify_by_limits(
    value: Column, limits: Mapping, default: int | str, keep_null: bool
) -> Column:
    category = classify(
        {label: value < limit for label, limit in limits.items()}, default
    )
    return when(value.isNotNull(), category) if keep_null else category
