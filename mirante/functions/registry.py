"""Register the weather and month conversions as Spark SQL functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from mirante.functions.dates import MONTH_BY_ABBREVIATION, MONTH_BY_NAME
from mirante.functions.weather import (
    BEAUFORT_THRESHOLDS,
    PRECIPITATION_LIMITS,
    UV_LIMITS,
    WEATHER_LABELS,
)


def _when_below(limits: Mapping) -> str:
    return " ".join(
        f"WHEN x < {limit} THEN {label!r}" for label, limit in limits.items()
    )


def _when_equal(mapping: Mapping) -> str:
    return " ".join(f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items())


_NAME_BY_MONTH = {month: name.capitalize() for name, month in MONTH_BY_NAME.items()}
_SQL_FUNCTIONS = {
    "fahrenheit(x decimal(18,6))": "cast(x * 1.8 + 32 AS decimal(10,2))",
    "beaufort(x double)": f"CASE {_when_below(dict(enumerate(BEAUFORT_THRESHOLDS)))} ELSE {len(BEAUFORT_THRESHOLDS)} END",
    "weather_label(x int)": f"CASE x {_when_equal(WEATHER_LABELS)} ELSE 'Unknown' END",
    "precipitation_class(x double)": (
        f"CASE WHEN x = 0 THEN 'dry' {_when_below(PRECIPITATION_LIMITS)} ELSE 'extreme' END"
    ),
    "uv_risk_level(x double)": f"CASE {_when_below(UV_LIMITS)} ELSE 'extreme' END",
    "month_name(x int)": f"CASE x {_when_equal(_NAME_BY_MONTH)} END",
    "month_number(x string)": f"CASE lower(x) {_when_equal(MONTH_BY_NAME | MONTH_BY_ABBREVIATION)} END",
}


def register_functions(spark: SparkSession) -> None:
    """Register each conversion under its Python name. They are SQL functions, so the optimizer inlines them."""
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
