"""Input table schemas. Timestamps are timezone-naive and in UTC unless described as local."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``struct<...>`` types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


PRODUCTS = {
    "sk_produto": "bigint",
    "id_produto": "bigint",
    "nome": "string",
    "categoria": "string",
    "data_inicio": "date",
    "data_fim": "date",
    "ativo": "boolean",
}
CHANNELS = {
    "sk_canal": "bigint",
    "id_canal": "bigint",
    "nome": "string",
    "regiao": "string",
    "regiao_anterior": "string",
}
CUSTOMERS = {
    "sk_cliente": "bigint",
    "id_cliente": "bigint",
    "nome": "string",
    "tipo": "string",
    "cidade": "string",
    "estado": "string",
    "pais": "string",
}
DIMENSION_CHANGES = {
    "alteracao_id": "bigint",
    "dimensao": "string",
    "id_produto": "bigint",
    "nome": "string",
    "categoria": "string",
    "id_canal": "bigint",
    "regiao": "string",
    "data_efetiva": "date",
}
SALES_FACTS = {
    "sk_produto": "bigint",
    "sk_cliente": "bigint",
    "sk_canal": "bigint",
    "sk_data": "int",
    "quantidade": "int",
    "valor_venda": "decimal(10,2)",
}
INCOMING_SALES = {
    "carga_id": "bigint",
    "id_produto": "bigint",
    "id_cliente": "bigint",
    "id_canal": "bigint",
    "data_venda": "date",
    "quantidade": "int",
    "valor_venda": "decimal(10,2)",
}

LOCATIONS = {
    "location_id": "string",
    "city_name": "string",
    "state_name": "string",
    "state_code": "string",
    "country": "string",
    "region": "string",
    "latitude": "decimal(9,6)",
    "longitude": "decimal(9,6)",
    "altitude_m": "decimal(7,2)",
    "population_class": "string",
}
PAYLOADS = {
    "payload_id": "bigint",
    "location_id": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
COORDINATES = {"latitude": "decimal(9,6)", "longitude": "decimal(9,6)"}
DAILY_VARIABLES = {
    "temperature_2m_max": "decimal(5,2)",
    "temperature_2m_min": "decimal(5,2)",
    "precipitation_sum": "decimal(7,2)",
    "rain_sum": "decimal(7,2)",
    "wind_speed_10m_max": "decimal(5,2)",
    "sunrise": "timestamp_ntz",
    "sunset": "timestamp_ntz",
    "uv_index_max": "decimal(4,2)",
}
HOURLY_VARIABLES = {
    "temperature_2m": "decimal(5,2)",
    "relative_humidity_2m": "int",
    "precipitation": "decimal(6,2)",
    "wind_speed_10m": "decimal(5,2)",
    "wind_direction_10m": "int",
    "surface_pressure": "decimal(7,2)",
    "cloud_cover": "int",
    "visibility": "decimal(8,2)",
    "weather_code": "int",
}
DAILY_COPIES = {
    "copy_id": "bigint",
    "location_id": "string",
    "obs_date": "date",
    **COORDINATES,
    **DAILY_VARIABLES,
    "extracted_at": "timestamp_ntz",
    "synced_at": "timestamp_ntz",
}

MESSAGES = {
    "msg_offset": "bigint",
    "topic": "string",
    "sent_at": "timestamp_ntz",
    "msg_value": "string",
}

DOWNLOADS = {
    "fetch_id": "bigint",
    "run_id": "bigint",
    "portal": "string",
    "kind": "string",
    "url": "string",
    "link_text": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
    "doc_pages": "array<struct<text:string,ocr_text:string,cell_tables:array<array<array<string>>>>>",
    "sheet_rows": "array<array<string>>",
}
CRIME_RECORDS = {
    "id": "bigint",
    "tabela": "string",
    "portal": "string",
    "ano": "int",
    "semestre": "int",
    "mes": "int",
    "municipio": "string",
    "regiao": "string",
    "tipo": "string",
    "tipo_registro": "string",
    "quantidade": "int",
    "fonte": "string",
    "data_coleta": "timestamp_ntz",
    "dados_brutos": "string",
}

INPUT_TABLES: dict[str, Schema] = {
    "dim_produto": PRODUCTS,
    "dim_canal": CHANNELS,
    "dim_cliente": CUSTOMERS,
    "dim_alteracoes": DIMENSION_CHANGES,
    "fato_venda": SALES_FACTS,
    "venda_carga": INCOMING_SALES,
    "weather_locations": LOCATIONS,
    "weather_payloads": PAYLOADS,
    "weather_daily": DAILY_COPIES,
    "safety_messages": MESSAGES,
    "portal_fetches": DOWNLOADS,
    "crime_records": CRIME_RECORDS,
    # Source columns from the order system, used to build a new star schema.
    "part": {"p_partkey": "bigint", "p_name": "string", "p_type": "string"},
    "customer": {"c_custkey": "bigint", "c_name": "string", "c_mktsegment": "string"},
    "supplier": {"s_suppkey": "bigint", "s_name": "string"},
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_linenumber": "int",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
    },
}
