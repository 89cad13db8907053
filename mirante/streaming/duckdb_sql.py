"""DuckDB SQL equivalents of the streaming replay results, each named after its function in uppercase."""

from mirante.plans.safety.duckdb_sql import DECODED_MESSAGES, latest_per_id_sql
from mirante.plans.safety.messages import (
    CONTENT_FIELDS,
    INDICATOR_FIELDS,
    MUNICIPAL_FIELDS,
)
from mirante.plans.weather import duckdb_sql as weather

COLLECTED_DAILY = weather.COLLECTED_DAILY

CURRENT_ALERTS = f"""
SELECT location_id, obs_date, alert_type, severity, facts.temp_anomaly_c, precip_anomaly_mm
FROM ({weather.ALERTS}) JOIN ({weather.DAILY_FACTS}) facts USING (location_id, obs_date)
"""

ROUTED_MESSAGES = f"""
SELECT * EXCLUDE (msg_offset, topic, sent_at, is_object) REPLACE (
    {", ".join(f"if(target = 'municipio', {name}, NULL) AS {name}" for name in MUNICIPAL_FIELDS)},
    {", ".join(f"if(target <> 'geral', {name}, NULL) AS {name}" for name in INDICATOR_FIELDS)}
)
FROM ({latest_per_id_sql()})
"""

APPENDED_MESSAGES = f"""
SELECT target, id, msg_offset, ano, mes, uf, tipo_crime, vitimas, ocorrencias
FROM ({latest_per_id_sql("sent_at >= '2025-03-16'")})
"""

DISTINCT_RECORDS = f"""
SELECT msg_offset, id, resource_id, granularidade, ano, mes, uf, municipio, tipo_crime, ocorrencias,
       count(*) OVER content AS copies
FROM (SELECT DISTINCT * FROM ({DECODED_MESSAGES}) WHERE id IS NOT NULL)
WINDOW content AS (PARTITION BY {", ".join(CONTENT_FIELDS)})
QUALIFY msg_offset = min(msg_offset) OVER content
"""

MESSAGE_COUNTERS = f"""
SELECT topic, date_trunc('hour', sent_at) AS hour_start, count(*) AS received, count(id) AS accepted,
       count(*) FILTER (NOT is_object) AS malformed, count(*) FILTER (is_object AND id IS NULL) AS missing_id
FROM ({DECODED_MESSAGES})
GROUP BY ALL
"""
