"""DuckDB SQL equivalents of the weather queries. Each constant is the upper-case name of its query function."""

from mirante.functions.weather import BEAUFORT_THRESHOLDS, WEATHER_LABELS
from mirante.plans.weather.payloads import BLOCKS, DAILY, HOURLY, Block


def _ratio_sql(dividend: str, divisor: str, scale: int) -> str:
    """Build a ratio rounded to ``scale`` places, using integer arithmetic as DuckDB divides decimals as doubles."""
    scaled_ratio = f"sign({dividend}) * ((abs({dividend}) * {2 * 10**scale} + {divisor}) // nullif(2 * {divisor}, 0))"
    return f"(({scaled_ratio})::BIGINT * {10**-scale:.{scale}f})::DECIMAL(10,{scale})"


def _thousandths_sql(value: str) -> str:
    return f"({value}::DECIMAL(18,3) * 1000)::BIGINT"


def _mean_sql(value: str, scale: int) -> str:
    return _ratio_sql(
        f"sum({_thousandths_sql(value)})", f"(count({value}) * 1000)", scale
    )


def _anomaly_sql(value: str) -> str:
    count = f"count({value}) OVER baseline"
    total = f"sum({_thousandths_sql(value)}) OVER baseline"
    return _ratio_sql(
        f"{_thousandths_sql(value)} * {count} - {total}", f"({count} * 1000)", 2
    )


def _hours_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 3600000000"


def _try_cast_sql(text: str, kind: str) -> str:
    if kind == "date":
        return f"if(length({text}) = 10, try_strptime({text}, '%Y-%m-%d')::DATE, NULL)"
    if kind == "timestamp_ntz":
        return f"if(length({text}) = 16, try_strptime({text}, '%Y-%m-%dT%H:%M'), NULL)"
    return f"try_cast({text} AS {kind})"


def _json_array_sql(block: Block, name: str) -> str:
    path = f"$.{block.name}.{name}"
    return f"if(json_type(body, '{path}') = 'ARRAY', json_extract_string(body, '{path}[*]'), NULL)"


_HAS_SHORT_ARRAY = " OR ".join(
    f"len({_json_array_sql(block, name)}) < len({_json_array_sql(block, 'time')})"
    for block in BLOCKS
    for name in block.variables
)


def _latest_records_sql(block: Block, synced_at: str | None = None) -> str:
    """Build a query for the latest record per key, or per key and sync time if given a ``synced_at`` expression."""
    sync_column = "synced_at, " if synced_at else ""
    site_exprs = {
        name: _try_cast_sql(f"(body ->> '{name}')", kind)
        for name, kind in block.site.items()
    }
    return f"""
    WITH responses AS (
        SELECT * REPLACE (if(json_valid(body), body, NULL) AS body) FROM weather_payloads WHERE http_status = 200
    ), readings AS (
        SELECT location_id, fetched_at, payload_id, {", ".join(f"{value} AS {name}" for name, value in site_exprs.items())},
               generate_subscripts({_json_array_sql(block, "time")}, 1) AS place,
               {", ".join(f"unnest({_json_array_sql(block, name)}) AS {name}" for name in ["time", *block.variables])}
        FROM responses WHERE ({_HAS_SHORT_ARRAY}) IS NOT TRUE
    ), timed AS (
        SELECT *, {_try_cast_sql("time", block.time_type)} AS {block.time_column}, {synced_at or 0} AS synced_at FROM readings
    )
    SELECT location_id, {block.time_column}, {sync_column}
           {", ".join(f"first_value({name}) OVER arrival AS {name}" for name in block.site)},
           {", ".join(f"{_try_cast_sql(name, kind)} AS {name}" for name, kind in block.variables.items())},
           fetched_at AS extracted_at
    FROM timed WHERE {block.time_column} IS NOT NULL
    WINDOW arrival AS (PARTITION BY location_id, {block.time_column} ORDER BY fetched_at, payload_id, place)
    QUALIFY lead(synced_at) OVER arrival IS DISTINCT FROM synced_at
    """


def _marts_sql(history: str = "FROM weather_daily") -> str:
    return f"""
    WITH history AS ({history}), latest AS (
        SELECT * FROM history WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY extracted_at DESC, copy_id DESC) = 1
    ), staged AS (
        SELECT location_id, obs_date, latitude, longitude, temperature_2m_max AS temp_max_c,
               temperature_2m_min AS temp_min_c, ((temp_max_c + temp_min_c) * 0.5)::DECIMAL(6,3) AS temp_avg_c,
               precipitation_sum AS precipitation_mm, rain_sum AS rain_mm, wind_speed_10m_max AS wind_speed_max_kmh,
               uv_index_max, sunrise AS sunrise_at, sunset AS sunset_at, extracted_at
        FROM latest
    ), facts AS (
        SELECT location_id, obs_date, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
               day(obs_date)::INT AS day, strftime(obs_date, '%Y-%m') AS year_month,
               dayofweek(obs_date)::INT AS day_of_week, day_of_week IN (0, 6) AS is_weekend,
               quarter(obs_date)::INT AS quarter, city_name, state_name, state_code, country, region,
               site.latitude, site.longitude, altitude_m, temp_max_c, temp_min_c, temp_avg_c,
               (temp_max_c - temp_min_c)::DECIMAL(10,2) AS temp_amplitude_c,
               {_anomaly_sql("temp_avg_c")} AS temp_anomaly_c, avg(temp_avg_c) OVER baseline AS temp_avg_30d_c,
               precipitation_mm, rain_mm, avg(precipitation_mm) OVER baseline AS precip_avg_30d_mm,
               {_anomaly_sql("precipitation_mm")} AS precip_anomaly_mm,
               CASE WHEN precipitation_mm = 0 THEN 'dry' WHEN precipitation_mm < 5 THEN 'light'
                    WHEN precipitation_mm < 20 THEN 'moderate' WHEN precipitation_mm < 50 THEN 'heavy'
                    ELSE 'extreme' END AS precipitation_class,
               wind_speed_max_kmh, uv_index_max,
               CASE WHEN uv_index_max < 3 THEN 'low' WHEN uv_index_max < 6 THEN 'moderate'
                    WHEN uv_index_max < 8 THEN 'high' WHEN uv_index_max < 11 THEN 'very_high'
                    ELSE 'extreme' END AS uv_risk_level,
               sunrise_at, sunset_at, {_hours_between_sql("sunrise_at", "sunset_at")} AS daylight_hours, extracted_at
        FROM staged LEFT JOIN weather_locations site USING (location_id)
        WINDOW baseline AS (PARTITION BY location_id ORDER BY obs_date ROWS 29 PRECEDING)
    ), alerts AS (
        SELECT location_id, obs_date, city_name, state_name, state_code, region,
               CASE WHEN temp_max_c > 40 THEN 'extreme_heat' WHEN temp_min_c < 0 THEN 'frost'
                    WHEN precipitation_mm > 80 THEN 'heavy_rain' WHEN wind_speed_max_kmh > 90 THEN 'high_winds'
                    WHEN uv_index_max >= 11 THEN 'extreme_uv' WHEN temp_anomaly_c > 5 THEN 'heat_anomaly'
                    WHEN temp_anomaly_c < -5 THEN 'cold_anomaly' WHEN precip_anomaly_mm > 40 THEN 'precip_anomaly'
               END AS alert_type,
               CASE WHEN temp_max_c > 45 OR precipitation_mm > 150 THEN 'critical'
                    WHEN temp_max_c > 40 OR precipitation_mm > 80 THEN 'high'
                    WHEN temp_anomaly_c > 5 OR uv_index_max >= 11 THEN 'medium' ELSE 'low' END AS severity,
               temp_max_c, temp_min_c, temp_anomaly_c, precipitation_mm, wind_speed_max_kmh, uv_index_max
        FROM facts WHERE alert_type IS NOT NULL
    )
    """


def _lookback_filter_sql(days: int) -> str:
    return f"obs_date >= (SELECT max(obs_date) FROM latest) - {days}"


def _column_tests_sql(model: str, not_null: str, ranges: dict, lists: dict) -> str:
    failure_conditions = {
        (column, "not_null"): "IS NULL" for column in not_null.split()
    }
    failure_conditions |= {
        (column, "accepted_range"): f"NOT BETWEEN {low} AND {high}"
        for column, (low, high) in ranges.items()
    }
    failure_conditions |= {
        (column, "accepted_values"): f"NOT IN {values}"
        for column, values in lists.items()
    }
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, '{test}' AS test_name, count(*) AS failures, count(*) = 0 AS passed
            FROM {model} WHERE {column} {condition}"""
        for (column, test), condition in failure_conditions.items()
    )


def _severity_counts_sql(*levels: str) -> str:
    return ", ".join(
        [
            "count(*) AS alerts",
            *(f"count(*) FILTER (severity = '{x}') AS {x}_alerts" for x in levels),
        ]
    )


_MARTS = _marts_sql()
_WET_DAYS = "count(*) FILTER (precipitation_mm > 0) AS wet_days"
_RAIN_CLASSES = "['dry', 'light', 'moderate', 'heavy', 'extreme']"
_UV_LEVELS = "['low', 'moderate', 'high', 'very_high', 'extreme']"
_SEVERITIES = "['critical', 'high', 'medium', 'low']"
_ALERT_TYPES = """['extreme_heat', 'frost', 'heavy_rain', 'high_winds', 'extreme_uv', 'heat_anomaly', 'cold_anomaly',
                   'precip_anomaly']"""

COLLECTED_DAILY = _latest_records_sql(DAILY)

COLLECTED_HOURLY = _latest_records_sql(HOURLY)

HOURLY_HISTORY = _latest_records_sql(
    HOURLY, synced_at="time_bucket(INTERVAL 6 HOUR, fetched_at) + INTERVAL 6 HOUR"
)

_IS_NEW = "coalesce(extracted_at > (SELECT max(extracted_at) FROM weather_daily), true)"
_EXTENDED_HISTORY = (
    f"FROM weather_daily UNION ALL BY NAME FROM ({COLLECTED_DAILY}) WHERE {_IS_NEW}"
)
DAILY_REFRESH = f"""{_marts_sql(_EXTENDED_HISTORY)}
SELECT location_id, obs_date, f.city_name, temp_avg_c, f.temp_anomaly_c, f.precipitation_mm, precip_anomaly_mm,
       alert_type, severity, {_IS_NEW} AS is_new
FROM facts f LEFT JOIN alerts USING (location_id, obs_date)
"""

BACKFILLED_DAILY = f"""{_MARTS}
SELECT location_id, obs_date,
       {", ".join(f"if(old.copy_id IS NULL, new.{name}, old.{name}) AS {name}" for name in DAILY.site)},
       {", ".join(f"if(new.extracted_at IS NULL, old.{name}, new.{name}) AS {name}" for name in DAILY.variables)},
       coalesce(new.extracted_at, old.extracted_at) AS extracted_at,
       CASE WHEN new.extracted_at IS NULL THEN 'kept' WHEN copy_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM latest old
FULL JOIN (FROM ({COLLECTED_DAILY}) WHERE obs_date BETWEEN '2024-02-25' AND '2024-04-30') new
USING (location_id, obs_date)
"""

INCREMENTAL_SYNC = """
WITH cursors AS (
    SELECT coalesce(max(extracted_at) FILTER (synced_at < '2024-02-01'), '-infinity') AS after_first,
           coalesce(max(extracted_at) FILTER (synced_at < '2024-04-01'), '-infinity') AS after_second
    FROM weather_daily
)
SELECT copy_id, location_id, obs_date, extracted_at,
       CASE WHEN synced_at < '2024-02-01' THEN 1
            WHEN synced_at < '2024-04-01' AND extracted_at > (SELECT after_first FROM cursors) THEN 2
            WHEN extracted_at > (SELECT after_second FROM cursors) THEN 3 END AS sync_run
FROM weather_daily
"""

STAGED_DAILY = f"{_MARTS} FROM staged"

DAILY_FACTS = f"{_MARTS} FROM facts"

ALERTS = f"{_MARTS} FROM alerts"

HOURLY_CONDITIONS = f"""
SELECT location_id, observed_at, temperature_2m AS temperature_c,
       round(temperature_2m * 1.8 + 32, 2)::DECIMAL(10,2) AS temperature_f, wind_speed_10m AS wind_speed_kmh,
       coalesce({" + ".join(f"(wind_speed_10m >= {threshold})::INT" for threshold in BEAUFORT_THRESHOLDS)}, 12) AS beaufort,
       weather_code AS wmo_weather_code, coalesce(MAP {WEATHER_LABELS}[weather_code], 'Unknown') AS weather_label
FROM ({COLLECTED_HOURLY})
"""

DATE_SPINE = f"""{_MARTS}
SELECT location_id, obs_date, extracted_at IS NOT NULL AS has_data, temp_max_c, temp_min_c, precipitation_mm
FROM (SELECT location_id, DATE '2024-01-01' + unnest(range(121))::INT AS obs_date FROM weather_locations)
LEFT JOIN staged USING (location_id, obs_date)
"""

REVISION_SNAPSHOTS = f"""
WITH sightings AS (
    SELECT *, row({", ".join([*DAILY.site, *DAILY.variables])})::VARCHAR AS content
    FROM weather_daily WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY copy_id = max(copy_id) OVER (PARTITION BY location_id, obs_date, extracted_at)
), openings AS (
    FROM sightings
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY location_id, obs_date ORDER BY extracted_at)
)
SELECT location_id, obs_date, row_number() OVER versions::INT AS version_no, extracted_at AS valid_from,
       lead(extracted_at) OVER versions AS valid_to, copy_id, temperature_2m_max, temperature_2m_min, precipitation_sum
FROM openings
WINDOW versions AS (PARTITION BY location_id, obs_date ORDER BY extracted_at)
"""

EXTENDED_SNAPSHOT = f"""
WITH seen AS (
    SELECT *, row({", ".join([*DAILY.site, *DAILY.variables])})::VARCHAR AS content
    FROM weather_daily, unnest(['2024-02-01', '2024-04-01', '2024-06-01']::TIMESTAMP[]) runs(valid_from)
    WHERE location_id IS NOT NULL AND obs_date IS NOT NULL AND (synced_at < valid_from OR month(valid_from) = 6)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY location_id, obs_date, valid_from ORDER BY extracted_at DESC, copy_id DESC
    )
), openings AS (
    FROM seen
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY location_id, obs_date ORDER BY valid_from)
)
SELECT location_id, obs_date, valid_from,
       lead(valid_from) OVER (PARTITION BY location_id, obs_date ORDER BY valid_from) AS valid_to,
       copy_id, {", ".join([*DAILY.site, *DAILY.variables])}
FROM openings
"""

LOAD_CHECK = """
SELECT location_id, count(*) AS row_count, max(extracted_at) AS latest_extracted_at FROM weather_daily GROUP BY ALL
"""

SYNC_RUNS = f"""
SELECT synced_at, count(*) AS rows_synced,
       {_hours_between_sql("lag(synced_at) OVER (ORDER BY synced_at)", "synced_at")} AS hours_since_previous,
       coalesce(hours_since_previous > 25, false) AS overdue, count(*) < 10 AS too_few_rows
FROM weather_daily GROUP BY synced_at
"""

LOCATION_FRESHNESS = f"""
FROM (
    SELECT location_id, latest_extracted_at,
           {_hours_between_sql("latest_extracted_at", "(SELECT max(extracted_at) FROM weather_daily)")} AS age_hours,
           if(latest_extracted_at IS NULL, 'never_loaded', 'stale') AS status
    FROM weather_locations LEFT JOIN ({LOAD_CHECK}) USING (location_id)
)
WHERE age_hours IS NULL OR age_hours > 25
ORDER BY age_hours DESC NULLS FIRST
"""

SOURCE_FRESHNESS = f"""
WITH loads AS (
    SELECT 'daily' AS source_name, extracted_at AS loaded_at FROM weather_daily
    UNION ALL SELECT 'hourly', fetched_at FROM weather_payloads WHERE http_status = 200
), checks AS (
    SELECT unnest(['daily', 'hourly']) AS source_name, make_timestamp(2024, 5, n, 12, 0, 0) AS checked_at
    FROM range(1, 5) t(n)
)
SELECT checks.source_name, checked_at, max(loaded_at) AS latest_loaded_at,
       {_hours_between_sql("max(loaded_at)", "checked_at")} AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 49 THEN 'error'
            WHEN age_hours > 25 THEN 'warn' ELSE 'pass' END AS status
FROM checks LEFT JOIN loads ON loads.source_name = checks.source_name AND loaded_at <= checked_at
GROUP BY checks.source_name, checked_at
"""

FAILED_PAYLOADS = f"""
SELECT payload_id, location_id, fetched_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no response' WHEN http_status <> 200 THEN 'error status'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'body is not a JSON object'
            WHEN {_HAS_SHORT_ARRAY} THEN 'a variable has fewer values than there are times' END AS reason
FROM (SELECT * REPLACE (if(json_valid(body), body, NULL) AS body) FROM weather_payloads)
WHERE reason IS NOT NULL
"""

STAGED_HOURLY = f"""
SELECT location_id, observed_at, latitude, longitude, elevation AS elevation_m, timezone,
       temperature_2m AS temperature_c, relative_humidity_2m AS relative_humidity_pct,
       precipitation AS precipitation_mm, wind_speed_10m AS wind_speed_kmh, wind_direction_10m AS wind_direction_deg,
       surface_pressure AS surface_pressure_hpa, cloud_cover AS cloud_cover_pct, visibility AS visibility_m,
       weather_code AS wmo_weather_code, extracted_at
FROM ({COLLECTED_HOURLY})
"""

STAGING_TESTS = _MARTS + _column_tests_sql(
    "staged",
    not_null="location_id obs_date",
    ranges={"precipitation_mm": (0, 500), "uv_index_max": (0, 20)},
    lists={},
)

DAILY_SOURCE_TESTS = _column_tests_sql(
    "weather_daily",
    not_null="location_id obs_date extracted_at",
    ranges={
        "temperature_2m_max": (-20, 60),
        "temperature_2m_min": (-30, 55),
        "precipitation_sum": (0, 500),
        "uv_index_max": (0, 20),
    },
    lists={},
)

HOURLY_TESTS = f"WITH hourly AS ({COLLECTED_HOURLY})" + _column_tests_sql(
    "hourly",
    not_null="location_id observed_at latitude longitude extracted_at",
    ranges={
        "latitude": (-35, 5),
        "longitude": (-75, -30),
        "temperature_2m": (-20, 55),
        "relative_humidity_2m": (0, 100),
        "precipitation": (0, 200),
        "wind_speed_10m": (0, 300),
        "wind_direction_10m": (0, 360),
    },
    lists={"location_id": "(SELECT location_id FROM weather_locations)"},
)

_FACT_TESTS = _column_tests_sql(
    "facts",
    not_null="obs_date location_id city_name year temp_max_c precipitation_class",
    ranges={
        "month": (1, 12),
        "temp_max_c": (-20, 60),
        "temp_min_c": (-30, 55),
        "temp_amplitude_c": (0, 40),
        "temp_anomaly_c": (-25, 25),
        "precipitation_mm": (0, 500),
        "uv_index_max": (0, 20),
        "daylight_hours": (10, 14),
    },
    lists={"precipitation_class": _RAIN_CLASSES, "uv_risk_level": _UV_LEVELS},
)
_ALERT_TESTS = _column_tests_sql(
    "alerts",
    not_null="obs_date location_id alert_type severity",
    ranges={},
    lists={"alert_type": _ALERT_TYPES, "severity": _SEVERITIES},
)
MART_TESTS = f"""{_MARTS}
SELECT 'facts' AS model, * FROM ({_FACT_TESTS}) UNION ALL SELECT 'alerts', * FROM ({_ALERT_TESTS})
"""

DUPLICATE_DAYS = """
SELECT location_id, obs_date, count(*) AS occurrences
FROM weather_daily WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
GROUP BY ALL HAVING occurrences > 1
ORDER BY occurrences DESC
"""

ORPHAN_ALERTS = f"""{_MARTS}
SELECT location_id, obs_date, alert_type FROM alerts ANTI JOIN weather_locations USING (location_id)
"""

MINIMUM_ABOVE_MAXIMUM = f"""{_MARTS}
SELECT location_id, obs_date, temp_min_c, temp_max_c FROM staged WHERE temp_min_c > temp_max_c
"""

DATE_GAPS = f"""{_MARTS}
SELECT location_id, lag(obs_date) OVER (PARTITION BY location_id ORDER BY obs_date) AS gap_start, obs_date AS gap_end,
       (gap_end - gap_start)::INT AS gap_days
FROM staged WHERE {_lookback_filter_sql(30)}
QUALIFY gap_days > 1
"""

_CHECKED_AT = "TIMESTAMP '2024-05-03 09:00:00'"
_GATE_COLUMN_TESTS = {
    "daily": DAILY_SOURCE_TESTS,
    "staged_daily": STAGING_TESTS,
    "hourly": HOURLY_TESTS,
}
_GATE_ROW_TESTS = {
    (
        "facts",
        "unique_key",
    ): f"{_MARTS} SELECT 1 FROM facts GROUP BY location_id, obs_date HAVING count(*) > 1",
    ("facts", "min_above_max"): MINIMUM_ABOVE_MAXIMUM,
    ("facts", "date_gaps"): DATE_GAPS,
    ("alerts", "orphan_alerts"): ORPHAN_ALERTS,
    ("daily", "location_freshness"): f"""
        FROM weather_locations ANTI JOIN (FROM weather_daily WHERE {_hours_between_sql("extracted_at", _CHECKED_AT)} <= 25)
        USING (location_id)
    """,
}
_GATE_COUNTS = [
    *(
        f"SELECT '{model}', * EXCLUDE (passed) FROM ({query})"
        for model, query in _GATE_COLUMN_TESTS.items()
    ),
    *(
        f"SELECT '{model}', '', '{test}', count(*) FROM ({query})"
        for (model, test), query in _GATE_ROW_TESTS.items()
    ),
    "VALUES ('hourly', 'loaded_at', 'not_null', 0), ('facts', 'built_at', 'not_null', 0)",
]
REFRESH_GATE = f"""
WITH extended AS MATERIALIZED ({_EXTENDED_HISTORY})
FROM (
    WITH weather_daily AS (FROM extended), counts AS (
        SELECT * EXCLUDE (passed) FROM ({MART_TESTS}) UNION ALL {" UNION ALL ".join(_GATE_COUNTS)}
    ), ages(model, age) AS (
        SELECT 'daily', {_hours_between_sql("max(extracted_at)", _CHECKED_AT)} FROM extended
        UNION ALL SELECT 'hourly', {_hours_between_sql("max(extracted_at)", _CHECKED_AT)} FROM ({COLLECTED_HOURLY})
    )
    SELECT *, if(failures > 0, 'error', 'pass') AS status FROM counts
    UNION ALL
    SELECT model, '', 'source_freshness', if(age <= 49, 0, 1), if(age <= 25, 'pass', if(age <= 49, 'warn', 'error'))
    FROM ages
)
"""

OVERVIEW_TOTALS = f"""{_MARTS}
SELECT count(DISTINCT location_id) AS locations, count(DISTINCT obs_date) AS days, min(obs_date) AS first_date,
       max(obs_date) AS last_date, {_mean_sql("temp_avg_c", 1)} AS mean_temp_c,
       {_mean_sql("precipitation_mm", 1)} AS mean_precipitation_mm,
       (SELECT count(*) FROM alerts WHERE {_lookback_filter_sql(7)}) AS active_alerts
FROM facts
"""

NATIONAL_TEMPERATURE = f"""{_MARTS}
SELECT obs_date, {_mean_sql("temp_max_c", 1)} AS mean_max_c, {_mean_sql("temp_avg_c", 1)} AS mean_temp_c,
       {_mean_sql("temp_min_c", 1)} AS mean_min_c
FROM facts WHERE {_lookback_filter_sql(30)} GROUP BY obs_date ORDER BY obs_date
"""

REGION_SUMMARY = f"""{_MARTS}
SELECT region, count(DISTINCT location_id) AS locations, {_mean_sql("temp_avg_c", 1)} AS mean_temp_c,
       {_mean_sql("precipitation_mm", 1)} AS mean_precipitation_mm, {_mean_sql("temp_anomaly_c", 2)} AS mean_anomaly_c
FROM facts WHERE {_lookback_filter_sql(30)} GROUP BY region ORDER BY mean_temp_c DESC
"""

LATEST_UPDATES = f"""{_MARTS}
SELECT row_number() OVER (ORDER BY max(extracted_at) DESC, city_name, state_code)::INT AS rank_no,
       city_name, state_code, max(obs_date) AS last_date, max(extracted_at) AS last_extracted_at
FROM facts GROUP BY city_name, state_code
QUALIFY rank_no <= 10
"""

CITY_DIRECTORY = f"""{_MARTS}
SELECT DISTINCT location_id, city_name, state_name, state_code, country, region, latitude, longitude, altitude_m
FROM facts ORDER BY region, city_name
"""

REGIONS = f"{_MARTS} SELECT DISTINCT region FROM facts WHERE region IS NOT NULL ORDER BY region"

CITY_SERIES = f"""{_MARTS}
SELECT location_id, obs_date, city_name, region, temp_max_c, temp_min_c, temp_avg_c, temp_avg_30d_c, temp_anomaly_c,
       temp_amplitude_c, precipitation_mm, precip_avg_30d_mm, precip_anomaly_mm, precipitation_class,
       wind_speed_max_kmh, uv_index_max, uv_risk_level, daylight_hours, is_weekend
FROM facts WHERE {_lookback_filter_sql(90)}
"""

_DAYLIGHT = _ratio_sql(
    "sum(epoch_us(sunset_at) - epoch_us(sunrise_at))",
    "(count(daylight_hours) * 3600000000)",
    1,
)
CITY_SUMMARY = f"""{_MARTS}
SELECT location_id, city_name, state_name, region, {_mean_sql("temp_max_c", 1)} AS mean_max_c,
       {_mean_sql("temp_min_c", 1)} AS mean_min_c, {_mean_sql("temp_avg_c", 1)} AS mean_temp_c,
       round(max(temp_max_c), 1)::DECIMAL(10,1) AS record_max_c,
       round(min(temp_min_c), 1)::DECIMAL(10,1) AS record_min_c,
       round(sum(precipitation_mm))::DECIMAL(20,0) AS total_precipitation_mm, {_WET_DAYS},
       {_DAYLIGHT} AS mean_daylight_hours, {_mean_sql("temp_anomaly_c", 2)} AS mean_anomaly_c
FROM facts WHERE {_lookback_filter_sql(90)} GROUP BY location_id, city_name, state_name, region
"""

MONTHLY_ANOMALY = f"""{_MARTS}
SELECT location_id, year_month, {_mean_sql("temp_anomaly_c", 2)} AS mean_anomaly_c, {_mean_sql("temp_avg_c", 1)} AS mean_temp_c,
       avg(temp_avg_30d_c) AS mean_baseline_c
FROM facts GROUP BY location_id, year_month
"""

LATEST_DAY_RANKING = f"""{_MARTS}
SELECT location_id, row_number() OVER (ORDER BY temp_anomaly_c DESC NULLS LAST, location_id)::INT AS rank_no,
       obs_date, city_name, state_code, region, temp_avg_c, temp_anomaly_c, temp_avg_30d_c
FROM facts WHERE {_lookback_filter_sql(0)}
"""

UV_DISTRIBUTION = f"""{_MARTS}
SELECT location_id, uv_risk_level, list_position({_UV_LEVELS}, uv_risk_level) AS level_no, count(*) AS days,
       {_mean_sql("uv_index_max", 1)} AS mean_uv
FROM facts WHERE {_lookback_filter_sql(90)} GROUP BY location_id, uv_risk_level
"""

RAIN_BY_CITY = f"""{_MARTS}
SELECT region, city_name, state_code, round(sum(precipitation_mm), 1)::DECIMAL(20,1) AS total_mm,
       {_mean_sql("precipitation_mm", 1)} AS mean_mm, {_WET_DAYS},
       count(*) FILTER (precipitation_class = 'heavy') AS heavy_days,
       count(*) FILTER (precipitation_class = 'extreme') AS extreme_days,
       {_mean_sql("precip_anomaly_mm", 2)} AS mean_anomaly_mm
FROM facts WHERE {_lookback_filter_sql(90)} AND region IS NOT NULL GROUP BY region, city_name, state_code
"""

RAIN_CLASS_SHARES = f"""{_MARTS}
SELECT region, precipitation_class, list_position({_RAIN_CLASSES}, precipitation_class) AS class_no, count(*) AS days,
       {_ratio_sql("100 * count(*)", "sum(count(*)) OVER (PARTITION BY region)", 1)} AS share_pct
FROM facts WHERE {_lookback_filter_sql(90)} AND region IS NOT NULL GROUP BY region, precipitation_class
"""

MONTHLY_RAIN = f"""{_MARTS}
SELECT region, year_month, city_name, round(sum(precipitation_mm), 1)::DECIMAL(20,1) AS total_mm, {_WET_DAYS}
FROM facts WHERE region IS NOT NULL GROUP BY region, year_month, city_name
"""

STRONGEST_RAIN_ANOMALIES = f"""{_MARTS}
SELECT region, row_number() OVER strongest::INT AS rank_no, location_id, obs_date, city_name, precipitation_mm,
       precip_avg_30d_mm, precip_anomaly_mm
FROM facts WHERE {_lookback_filter_sql(60)} AND region IS NOT NULL AND abs(precip_anomaly_mm) > 5
WINDOW strongest AS (PARTITION BY region ORDER BY abs(precip_anomaly_mm) DESC, obs_date DESC, location_id)
QUALIFY rank_no <= 50
"""

ALERT_FEED = f"""{_MARTS}
SELECT * EXCLUDE (state_code), {_lookback_filter_sql(30)} AS is_recent, {_lookback_filter_sql(30)} AND severity = 'critical' AS is_critical
FROM alerts WHERE {_lookback_filter_sql(90)} ORDER BY obs_date DESC, severity DESC
"""

ALERTS_BY_TYPE = f"""{_MARTS}
SELECT alert_type, {_severity_counts_sql("critical", "high", "medium", "low")}
FROM alerts WHERE {_lookback_filter_sql(30)} GROUP BY alert_type ORDER BY count(*) DESC
"""

ALERTS_BY_SEVERITY = f"""{_MARTS}
SELECT severity, list_position({_SEVERITIES}, severity) AS severity_no, {_severity_counts_sql()}
FROM alerts WHERE {_lookback_filter_sql(30)} GROUP BY severity ORDER BY severity_no
"""

ALERT_HISTORY = f"""{_MARTS}
SELECT obs_date, {_severity_counts_sql("critical", "high")}
FROM alerts WHERE {_lookback_filter_sql(60)} GROUP BY obs_date ORDER BY obs_date
"""

TOP_ALERT_CITIES = f"""{_MARTS}
SELECT row_number() OVER (ORDER BY count(*) DESC, city_name, state_code, region)::INT AS rank_no,
       city_name, state_code, region, {_severity_counts_sql("critical")},
       string_agg(DISTINCT alert_type, ', ' ORDER BY alert_type) AS alert_types
FROM alerts WHERE {_lookback_filter_sql(30)} GROUP BY city_name, state_code, region
QUALIFY rank_no <= 15
"""
