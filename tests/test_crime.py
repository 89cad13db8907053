import json
from datetime import datetime
from pathlib import Path

import pytest

from mirante.functions.dates import zoneless
from mirante.plans.crime import checks, dashboard
from mirante.plans.crime.tables import CRIME_TABLES, split_tables, union_tables
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture
def records(spark):
    columns = [
        "id",
        "tabela",
        "ano",
        "mes",
        "municipio",
        "regiao",
        "tipo",
        "quantidade",
    ]
    rows = [
        (1, "homicidio", 2024, 1, "Itá", "Sul", "Doloso", 5),
        (1, "roubo", 2024, 2, "Ipê d'Oeste", "Norte", None, 150),
        (1, "furto", 2023, 12, "Itá", "Sul", "Simples", 89),
        (2, "furto", 2023, None, None, None, None, None),
    ]
    return create_df(
        spark, "crime_records", [dict(zip(columns, row, strict=True)) for row in rows]
    )


@pytest.mark.parametrize(
    ("filters", "figures"),
    [
        ({"ano": 0, "mes": None, "regiao": ""}, (244, 4, 2, 122.0)),
        ({"municipio": "Ipê d'Oeste"}, (150, 1, 1, 150.0)),
        ({"ano": 2024, "mes": 1}, (5, 1, 1, 5.0)),
        ({"tabela": "furto", "regiao": "sul"}, (0, 0, 0, 0.0)),
    ],
)
def test_statistics_respect_filters(records, filters, figures):
    assert ("todas", *figures) in collect_rows(
        dashboard.statistics(dashboard.filter_records(records, **filters))
    )


def test_json_rows_omit_null_fields(records):
    ((text,),) = collect_rows(
        dashboard.as_json(dashboard.listing(records.where("id = 2")))
    )
    assert json.loads(text) == {"categoria": "Furto", "id": 2, "ano": 2023}


def test_split_and_union_round_trip(records):
    tables = split_tables(records)
    assert "tipo_homicidio" in tables["homicidio"].columns
    assert [name for name, df in tables.items() if "semestre" in df.columns] == [
        "violencia_domestica"
    ]
    assert_same_rows(union_tables(tables), records)


def test_export_report_writes_csv(records, tmp_path):
    (csv_path,) = Path(
        dashboard.export_report(records.where("id = 2").coalesce(1), str(tmp_path))
    ).glob("*.csv")
    assert (
        csv_path.read_text(encoding="utf-8")
        == "Tipo de Ocorrência,Município,Região,Ano,Mês,Quantidade\n,,,2023,,0\n"
    )


def test_export_report_skips_empty_input(records, tmp_path):
    assert dashboard.export_report(records.limit(0), str(tmp_path)) is None
    assert not list(tmp_path.iterdir())


def test_reports_missing_tables_and_schema_mismatches(spark, records, tmp_path):
    path = str(tmp_path / "crimes")
    assert len(checks.structure_problems(spark, path)) == len(CRIME_TABLES)
    records.drop("fonte").withColumn("ano", records.ano.cast("string")).write.parquet(
        path
    )
    assert checks.structure_problems(spark, path) == [
        "table mortes_violentas is missing",
        "table violencia_domestica is missing",
        "column ano is string, not int",
        "column fonte is missing",
    ]


def test_check_tables_reports_type_mismatch_and_still_counts_rows(
    records, store, tmp_path
):
    path = str(tmp_path / "crimes")
    assert set(
        collect_rows(checks.check_tables(store, path), "row_count", "status")
    ) == {(0, "warning")}
    records.withColumn("municipio", records.id).write.parquet(path)
    assert sorted(collect_rows(checks.check_tables(store, path), "row_count")) == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
    ]
    assert ("column municipio is bigint, not string",) in collect_rows(
        store.read(checks.STRUCTURE_PROBLEMS)
    )


def test_json_rows_preserve_microseconds(records):
    timestamped_df = records.withColumn(
        "data_coleta", zoneless(datetime(2024, 1, 2, 3, 4, 5, 123456))
    )
    json_rows = collect_rows(
        dashboard.as_json(dashboard.select_listing_columns(timestamped_df))
    )
    assert {json.loads(text)["data_coleta"] for (text,) in json_rows} == {
        "2024-01-02T03:04:05.123456"
    }
