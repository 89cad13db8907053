"""DuckDB SQL equivalents of the public-safety queries, each named after its function in upper case."""

from mirante.plans.safety.messages import FIELDS

DECODED_MESSAGES = f"""
SELECT msg_offset, topic, sent_at, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       {", ".join(f"document ->> '$.{name}' AS {name}" for name in FIELDS)}
FROM (SELECT *, if(json_valid(msg_value), msg_value, NULL) AS document FROM safety_messages)
"""


def latest_per_id_sql(predicate: str = "true") -> str:
    """Build SQL that selects the latest valid message per target and id among those matching ``predicate``."""
    return f"""
    SELECT CASE granularidade WHEN 'municipio' THEN 'municipio' WHEN 'estado' THEN 'estado' ELSE 'geral' END AS target,
           *
    FROM ({DECODED_MESSAGES}) WHERE id IS NOT NULL AND {predicate}
    QUALIFY row_number() OVER (PARTITION BY target, id ORDER BY msg_offset DESC) = 1
    """


def _number(name: str) -> str:
    return f"if(regexp_full_match({name}, ' *[0-9]{{1,9}} *'), try_cast({name} AS INT), NULL) AS {name}"


MONTHLY_TOTALS = f"""
SELECT target, uf, ano, mes, tipo_crime, count(*) AS records, sum(typed.ocorrencias)::BIGINT AS ocorrencias,
       sum(typed.vitimas)::BIGINT AS vitimas, count(*) - count(typed.ocorrencias + typed.vitimas) AS unreadable
FROM (
    SELECT target, uf, tipo_crime, {", ".join(map(_number, ["ano", "mes", "ocorrencias", "vitimas"]))}
    FROM ({latest_per_id_sql()})
) typed
GROUP BY target, uf, ano, mes, tipo_crime
"""

CHOSEN_RESOURCES = """
WITH catalogs AS (
    SELECT fetch_id, run_id, if(json_valid(body), body, NULL) AS document, document -> '$.resources[*]' AS entries
    FROM portal_fetches WHERE kind = 'catalog' AND http_status = 200
), resources AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM catalogs
)
SELECT fetch_id, run_id, coalesce(document ->> 'id', '') AS dataset_id, coalesce(entry ->> 'id', '') AS resource_id,
       coalesce(entry ->> 'name', '') AS resource_name, entry ->> 'url' AS resource_url,
       if(contains(lower(resource_name), 'municip'), 'municipio', 'estado') AS granularidade
FROM resources WHERE upper(entry ->> 'format') = 'CSV'
QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY granularidade = 'estado', place) = 1 AND resource_url <> ''
"""

DROPPED_MESSAGES = f"""
SELECT DISTINCT log.*, if(is_object, 'missing_id', 'malformed') AS verdict
FROM safety_messages log JOIN ({DECODED_MESSAGES}) decoded USING (msg_offset)
WHERE id IS NULL
"""
