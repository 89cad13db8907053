"""Compare every query that SQL can express with its DuckDB reference query on the same tables."""

import importlib

import pytest

from mirante.catalog import QUERIES
from tests.support import assert_same_rows, connect_duckdb, collect_rows

TABLES = "sf0.01"

# Sort columns for queries that guarantee their output order.
SORT_COLUMNS = {
    "sales.sales_by_product_channel": ["total_vendas"],
    "sales.product_totals": ["receita_total"],
    "sales.monthly_sales": ["ano", "mes"],
    "weather.location_freshness": ["latest_extracted_at"],
    "weather.duplicate_days": ["occurrences"],
    "weather.national_temperature": ["obs_date"],
    "weather.region_summary": ["mean_temp_c"],
    "weather.city_directory": ["region", "city_name"],
    "weather.regions": ["region"],
    "weather.alert_feed": ["obs_date", "severity"],
    "weather.alerts_by_type": ["alerts"],
    "weather.alerts_by_severity": ["severity_no"],
    "weather.alert_history": ["obs_date"],
    "crime.listing": ["categoria", "ano", "mes"],
}


def get_reference_sql(query) -> str | None:
    module_name = query.__module__.replace(".queries", ".duckdb_sql")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, tables, name):
    actual = QUERIES[name](spark, tables).toArrow()
    expected = (
        connect_duckdb(tables).sql(get_reference_sql(QUERIES[name])).to_arrow_table()
    )

    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    sort_columns = SORT_COLUMNS.get(name, [])
    assert collect_rows(actual.select(sort_columns)) == collect_rows(
        expected.select(sort_columns)
    )
