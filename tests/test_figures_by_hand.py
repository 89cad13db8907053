"""Check every weather dashboard query and sales report against hand-calculated results on a small dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from mirante.catalog import QUERIES
from mirante.functions.weather import beaufort, weather_label
from mirante.plans.weather import marts
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    evaluate_expression,
    write_tables,
)

# Location, 2024 date, max and min temperature, precipitation, UV index. Dates straddle the 7, 30 and 90 day cutoffs.
DAILY_OBSERVATIONS = [
    ("a", "01-30", 20, 10, 0, 1),
    ("a", "01-31", 41, 9, 10, 3),
    ("a", "03-30", 11, -1, 20, 6),
    ("a", "03-31", 20, 10, 90, 8),
    ("a", "04-30", 30, 20, 0, None),
    ("b", "04-22", 46, 34, 0, 2),
    ("b", "04-23", 30, 20, 1, 11),
    ("unlisted", "04-30", None, None, None, None),
]

# Expected rows, keyed by query name and optionally the columns to compare (all columns by default).
EXPECTED = {
    "weather.overview_totals": [(3, 7, "01-30", "04-30", 21.4, 17.3, 2)],
    "weather.national_temperature": [
        ("03-31", 20, 15, 10),
        ("04-22", 46, 40, 34),
        ("04-23", 30, 25, 20),
        ("04-30", 30, 25, 20),
    ],
    "weather.region_summary": [
        ("Norte", 1, 32.5, 0.5, -3.75),
        ("Sul", 1, 20, 45, 4),
        (None, 1, None, None, None),
    ],
    "weather.latest_updates": [
        (1, "Itá", None, "04-30", "04-30"),
        (2, None, None, "04-30", "04-30"),
        (3, "Óbi", None, "04-23", "04-23"),
    ],
    "weather.city_directory location_id city_name": [
        ("a", "Itá"),
        ("b", "Óbi"),
        ("unlisted", None),
    ],
    "weather.regions": [("Norte",), ("Sul",)],
    "weather.city_series obs_date temp_avg_30d_c precip_anomaly_mm is_weekend": [
        ("01-31", 20, 5, False),
        ("03-30", 15, 10, True),
        ("03-31", 15, 60, True),
        ("04-30", 17, -24, False),
        ("04-22", 40, 0, False),
        ("04-23", 32.5, 0.5, False),
        ("04-30", None, None, False),
    ],
    "weather.city_summary": [
        ("a", "Itá", None, "Sul", 25.5, 9.5, 17.5, 41, -1, 120, 3, None, 0.75),
        ("b", "Óbi", None, "Norte", 38, 27, 32.5, 46, 20, 1, 1, None, -3.75),
        ("unlisted", *[None] * 9, 0, None, None),
    ],
    "weather.monthly_anomaly": [
        ("a", "2024-01", 2.5, 20, 17.5),
        ("a", "2024-03", -5, 10, 15),
        ("a", "2024-04", 8, 25, 17),
        ("b", "2024-04", -3.75, 32.5, 36.25),
        ("unlisted", "2024-04", None, None, None),
    ],
    "weather.latest_day_ranking rank_no location_id temp_anomaly_c": [
        (1, "a", 8),
        (2, "unlisted", None),
    ],
    "weather.uv_distribution": [
        ("a", "moderate", 2, 1, 3),
        ("a", "high", 3, 1, 6),
        ("a", "very_high", 4, 1, 8),
        ("a", "extreme", 5, 1, None),
        ("b", "low", 1, 1, 2),
        ("b", "extreme", 5, 1, 11),
        ("unlisted", "extreme", 5, 1, None),
    ],
    "weather.rain_by_city": [
        ("Sul", "Itá", None, 120, 30, 3, 1, 1, 12.75),
        ("Norte", "Óbi", None, 1, 0.5, 1, 0, 0, 0.25),
    ],
    "weather.rain_class_shares": [
        ("Sul", "dry", 1, 1, 25),
        ("Sul", "moderate", 3, 1, 25),
        ("Sul", "heavy", 4, 1, 25),
        ("Sul", "extreme", 5, 1, 25),
        ("Norte", "dry", 1, 1, 50),
        ("Norte", "light", 2, 1, 50),
    ],
    "weather.monthly_rain": [
        ("Sul", "2024-01", "Itá", 10, 1),
        ("Sul", "2024-03", "Itá", 110, 2),
        ("Sul", "2024-04", "Itá", 0, 0),
        ("Norte", "2024-04", "Óbi", 1, 1),
    ],
    "weather.strongest_rain_anomalies rank_no precip_anomaly_mm": [
        (1, 60),
        (2, -24),
        (3, 10),
    ],
    "weather.alert_feed obs_date alert_type severity is_recent is_critical": [
        ("04-30", "heat_anomaly", "medium", True, False),
        ("04-23", "extreme_uv", "medium", True, False),
        ("04-22", "extreme_heat", "critical", True, True),
        ("03-31", "heavy_rain", "high", True, False),
        ("03-30", "frost", "low", False, False),
        ("01-31", "extreme_heat", "high", False, False),
    ],
    "weather.alerts_by_type": [
        ("extreme_heat", 1, 1, 0, 0, 0),
        ("heavy_rain", 1, 0, 1, 0, 0),
        ("extreme_uv", 1, 0, 0, 1, 0),
        ("heat_anomaly", 1, 0, 0, 1, 0),
    ],
    "weather.alerts_by_severity": [
        ("critical", 1, 1),
        ("high", 2, 1),
        ("medium", 3, 2),
    ],
    "weather.alert_history": [
        ("03-30", 1, 0, 0),
        ("03-31", 1, 0, 1),
        ("04-22", 1, 1, 0),
        ("04-23", 1, 0, 0),
        ("04-30", 1, 0, 0),
    ],
    "weather.top_alert_cities": [
        (1, "Itá", None, "Sul", 2, 0, "heat_anomaly, heavy_rain"),
        (2, "Óbi", None, "Norte", 2, 1, "extreme_heat, extreme_uv"),
    ],
    "sales.sales_by_product_channel": [("Mouse", "Loja", 30.05, 6)],
    "sales.sales_by_customer_period": [
        ("Ana", 2021, 12, 10, 1),
        ("Ana", 2022, 1, 20.05, 5),
        (None, 2022, 1, 30.05, 4),
    ],
    "sales.category_year_summary": [("Velha", 2021, 10, 1), ("Nova", 2022, 20.05, 5)],
    "sales.product_totals": [("Mouse", "Nova", 5, 20.05, 10.03)],
    "sales.monthly_sales": [(2021, 12, 1, 1, 10), (2022, 1, 3, 9, 50.1)],
    "sales.top_customers": [
        (1, "Ana", None, None, 3, 30.05),
        (2, None, None, None, 1, 30.05),
    ],
    "sales.product_history sk_produto versao": [(1, 1), (2, 2)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    measures = [
        "temperature_2m_max",
        "temperature_2m_min",
        "precipitation_sum",
        "uv_index_max",
    ]
    daily_rows = []
    for copy_id, (location_id, day, *values) in enumerate(DAILY_OBSERVATIONS):
        midnight = datetime.fromisoformat(f"2024-{day}")
        key = {
            "copy_id": copy_id,
            "location_id": location_id,
            "obs_date": midnight.date(),
            "extracted_at": midnight,
        }
        daily_rows.append(key | dict(zip(measures, values, strict=True)))
    locations = [("a", "Itá", "Sul"), ("b", "Óbi", "Norte"), ("silent", "Una", "Oeste")]
    change_date = date(2022, 1, 1)
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        weather_daily=daily_rows,
        weather_locations=[
            dict(zip(["location_id", "city_name", "region"], location, strict=True))
            for location in locations
        ],
        dim_produto=[
            (1, 7, "Mouse", "Velha", date(2021, 1, 1), change_date, False),
            (2, 7, "Mouse", "Nova", change_date, None, True),
        ],
        dim_cliente=[
            {"sk_cliente": 1, "nome": "Ana"},
            {"sk_cliente": 2, "nome": "Ana"},
            {"sk_cliente": 3},
        ],
        dim_canal=[{"sk_canal": 1, "nome": "Loja"}],
        # Date key 365 is 2021-12-31. Product key 9 has no matching dimension row.
        fato_venda=[
            (1, 1, 1, 365, 1, Decimal(10)),
            (2, 1, 1, 366, 2, Decimal("25.05")),
            (2, 2, 1, 396, 3, Decimal(-5)),
            (9, 3, 1, 366, 4, Decimal("30.05")),
        ],
    )


def plain(value):
    if isinstance(value, date):
        return f"{value:%m-%d}"
    return Decimal(str(value)) if isinstance(value, float) else value


@pytest.mark.parametrize("case", EXPECTED)
def test_query_returns_expected_rows(spark, folder, case):
    query_name, *columns = case.split()
    actual = collect_rows(QUERIES[query_name](spark, folder), *columns)
    assert_same_rows(
        *([tuple(map(plain, row)) for row in rows] for rows in (actual, EXPECTED[case]))
    )


def test_alert_rules_at_thresholds(spark):
    cases = [
        ("temp_max_c", "40", None, None),
        ("temp_max_c", "40.01", "extreme_heat", "high"),
        ("temp_max_c", "45", "extreme_heat", "high"),
        ("temp_max_c", "45.01", "extreme_heat", "critical"),
        ("temp_min_c", "0", None, None),
        ("temp_min_c", "-0.01", "frost", "low"),
        ("precipitation_mm", "80", None, None),
        ("precipitation_mm", "80.01", "heavy_rain", "high"),
        ("precipitation_mm", "150", "heavy_rain", "high"),
        ("precipitation_mm", "150.01", "heavy_rain", "critical"),
        ("wind_speed_max_kmh", "90", None, None),
        ("wind_speed_max_kmh", "90.01", "high_winds", "low"),
        ("uv_index_max", "10.99", None, None),
        ("uv_index_max", "11", "extreme_uv", "medium"),
        ("temp_anomaly_c", "5", None, None),
        ("temp_anomaly_c", "5.01", "heat_anomaly", "medium"),
        ("temp_anomaly_c", "-5", None, None),
        ("temp_anomaly_c", "-5.01", "cold_anomaly", "low"),
        ("precip_anomaly_mm", "40", None, None),
        ("precip_anomaly_mm", "40.01", "precip_anomaly", "low"),
    ]
    schema = {measure: "decimal(10,2)" for measure, *_ in cases}
    daily_df = create_df(
        spark, schema, [{measure: Decimal(value)} for measure, value, *_ in cases]
    )
    assert collect_rows(marts.with_alerts(daily_df), "alert_type", "severity") == [
        case[2:] for case in cases
    ]


def test_beaufort_scale_at_thresholds(spark):
    thresholds = [1, 6, 12, 20, 29, 39, 50, 62, 75, 89, 103, 118]
    assert evaluate_expression(spark, beaufort("x"), "double", thresholds) == list(
        range(1, 13)
    )
    assert evaluate_expression(
        spark, beaufort("x"), "double", [threshold - 0.01 for threshold in thresholds]
    ) == list(range(12))


def test_maps_weather_codes_to_labels(spark):
    intensities_by_condition = {
        "drizzle": {51: "Light", 53: "Moderate", 55: "Dense"},
        "rain": {61: "Slight", 63: "Moderate", 65: "Heavy"},
        "snow": {71: "Slight", 73: "Moderate", 75: "Heavy"},
        "showers": {80: "Slight", 81: "Moderate", 82: "Violent"},
        "snow showers": {85: "Slight", 86: "Heavy"},
    }
    labels = {
        code: f"{intensity} {condition}"
        for condition, intensities in intensities_by_condition.items()
        for code, intensity in intensities.items()
    }
    labels |= {
        0: "Clear sky",
        1: "Mainly clear",
        2: "Partly cloudy",
        3: "Overcast",
        45: "Fog",
        48: "Icy fog",
    }
    labels |= {
        77: "Snow grains",
        95: "Thunderstorm",
        96: "Thunderstorm with hail",
        99: "Thunderstorm with heavy hail",
    }
    codes = [*range(101), None]
    assert evaluate_expression(spark, weather_label("x"), "int", codes) == [
        labels.get(code, "Unknown") for code in codes
    ]
