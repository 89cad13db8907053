"""Compare queries that SQL cannot express with row-by-row Python reference implementations on the same tables."""

import json
from collections import Counter

import pytest

from mirante.catalog import QUERIES
from mirante.plans.crime.checks import PROFILED_COLUMNS
from mirante.plans.crime.tables import CRIME_TABLES
from mirante.plans.safety import duckdb_sql as safety_sql
from mirante.plans.sales import duckdb_sql as sales_sql
from tests.by_hand import portals, safety, sales
from tests.by_hand.documents import DocumentReference
from tests.support import (
    arrow_table,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_rows,
)

TABLES = "awkward"


def list_queries(package):
    return [
        name.partition(".")[2] for name in QUERIES if name.startswith(f"{package}.")
    ]


@pytest.fixture(scope="module")
def downloads(tables):
    return read_rows(tables, "portal_fetches")


@pytest.fixture(scope="module")
def documents(tables, downloads):
    return DocumentReference(
        downloads,
        read_rows(tables, "weather_locations"),
        read_rows(tables, "crime_records"),
    )


@pytest.fixture(scope="module")
def published(tables, downloads):
    return list(
        safety.published_records(
            downloads,
            connect_duckdb(tables).sql(safety_sql.CHOSEN_RESOURCES).fetchall(),
        )
    )


@pytest.fixture(scope="module")
def changed_products(tables):
    return sales.products_after(
        read_rows(tables, "dim_produto"), read_rows(tables, "dim_alteracoes")
    )


def test_product_changes(spark, tables, changed_products):
    assert_same_rows(QUERIES["sales.changed_products"](spark, tables), changed_products)


def test_channel_changes(spark, tables):
    channels = sales.channels_after(
        read_rows(tables, "dim_canal"), read_rows(tables, "dim_alteracoes")
    )
    expected = [(*row, row[-1] is not None) for row in channels]
    assert_same_rows(QUERIES["sales.changed_channels"](spark, tables), expected)


def test_warehouse_refresh(spark, tables, changed_products):
    connection = connect_duckdb(tables)
    connection.from_arrow(arrow_table("dim_produto", changed_products)).create_view(
        "dim_produto"
    )
    expected = connection.sql(f"""
        SELECT categoria, year(DATE '2020-12-31' + sk_data), sum(valor_venda), sum(quantidade), count(*), count(outcome)
        FROM (FROM fato_venda UNION ALL BY NAME FROM ({sales_sql.FACT_LOAD}) WHERE outcome = 'inserted')
        JOIN dim_produto USING (sk_produto)
        WHERE sk_data BETWEEN 1 AND 4017
        GROUP BY ALL
        """)
    assert_same_rows(
        QUERIES["sales.warehouse_refresh"](spark, tables), expected.fetchall()
    )


@pytest.mark.parametrize("name", list_queries("portals"))
def test_portal_query(spark, tables, downloads, name):
    actual_df = QUERIES[f"portals.{name}"](spark, tables)
    if "dados_brutos" in actual_df.columns:
        assert all(
            isinstance(json.loads(raw_json), dict)
            for (raw_json,) in collect_rows(actual_df, "dados_brutos")
        )
    assert_same_rows(actual_df.drop("dados_brutos"), getattr(portals, name)(downloads))


@pytest.mark.parametrize("name", list_queries("documents"))
def test_document_query(spark, tables, documents, name):
    assert_same_rows(
        QUERIES[f"documents.{name}"](spark, tables), getattr(documents, name)()
    )


def test_published_records(spark, tables, published):
    actual = collect_rows(QUERIES["safety.published_records"](spark, tables))
    assert_same_rows((row[:3] + row[4:] for row in actual), published)
    ids = {row[3] for row in actual}
    payloads = {row[4:-1] for row in actual}
    assert len(ids) == len(payloads) == len({row[3:-1] for row in actual})


def test_ingested_catalogs(spark, tables, published):
    payloads = [row[3:-1] for row in published]
    sent_counts, stored_counts = (
        Counter((row[2], row[1], row[6]) for row in rows)
        for rows in (payloads, set(payloads))
    )
    expected = [
        (*group, sent_counts[group], stored_counts[group]) for group in sent_counts
    ]
    assert_same_rows(QUERIES["streaming.ingested_catalogs"](spark, tables), expected)


def test_json_rows_match_crime_tables(spark, tables):
    json_rows = [
        json.loads(text)
        for (text,) in collect_rows(QUERIES["crime.json_rows"](spark, tables))
    ]
    assert not any(None in row.values() for row in json_rows)
    common_columns = ["id", "ano", "mes", "municipio", "regiao", "quantidade", "fonte"]
    for name, table in CRIME_TABLES.items():
        stored_rows = (
            row for row in read_rows(tables, "crime_records") if row["tabela"] == name
        )
        assert_same_rows(
            (
                tuple(map(row.get, [*common_columns, table.type_column]))
                for row in json_rows
                if row["categoria"] == table.category
            ),
            (tuple(map(row.get, [*common_columns, "tipo"])) for row in stored_rows),
        )


def test_column_profile_distinct_counts_are_within_five_percent(spark, tables):
    records = read_rows(tables, "crime_records")
    profile = collect_rows(QUERIES["crime.column_profile"](spark, tables))
    expected_columns = {
        (row["tabela"], name) for row in records for name in PROFILED_COLUMNS
    }
    assert_same_rows((row[:2] for row in profile), expected_columns)
    for table, column, row_count, null_count, approx_distinct_count in profile:
        values = [row[column] for row in records if row["tabela"] == table]
        distinct_count = len(set(values) - {None})
        assert (row_count, null_count) == (len(values), values.count(None))
        assert approx_distinct_count == pytest.approx(
            distinct_count, rel=0.05, abs=2 if distinct_count else 0
        )
