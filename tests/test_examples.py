"""One example per document type, with explicit expected results. The documents and OCR errors are synthetic."""

import json
from datetime import datetime

import pytest

from mirante.plans.documents import cells, scans
from mirante.plans.documents.bulletins import bulletins
from mirante.plans.documents.names import Gazetteer
from mirante.plans.documents.sheets import sheets, violence_rows
from mirante.plans.portals import links, records
from tests.support import assert_same_rows, create_df, collect_rows

STATISTIC_COLUMNS = ("tabela", "municipio", "tipo", "quantidade")


def create_download_df(spark, kind, url="https://p.example/estatisticas/", **content):
    common_fields = {
        "fetch_id": 1,
        "run_id": 1,
        "portal": "p.example",
        "http_status": 200,
        "fetched_at": datetime(2026, 2, 1),
    }
    return create_df(
        spark,
        "portal_fetches",
        [{**common_fields, "kind": kind, "url": url, **content}],
    )


def bulletin(spark, *pages):
    return bulletins(
        create_download_df(
            spark, "bulletin", "https://p.example/boletim_2025_06.pdf", doc_pages=pages
        )
    )


@pytest.fixture
def gazetteer(spark):
    return Gazetteer(
        create_df(spark, {"city": "string"}, [("Serra Azul",), ("Porto Novo",)])
    )


def test_extracts_document_links_and_api_endpoints_from_page(spark):
    body = """<script>fetch('/api/crimes'); axios.get("dados/2025"); fetch('/login')</script>
              <a href="/docs/boletim_2024_11.pdf">Novembro</a> <a href="/docs/edital_2024.pdf">Edital</a>
              <a href="/docs/violencia.xlsx">2º semestre de 2023</a>"""
    page_df = create_download_df(spark, "page", body=body)
    links_df = links.page_links(page_df)
    assert collect_rows(links.bulletin_links(links_df)) == [
        (1, 2024, "https://p.example/docs/boletim_2024_11.pdf", 1)
    ]
    assert collect_rows(links.sheet_links(links_df), "link_no", "ano", "semestre") == [
        (3, 2023, 2)
    ]
    endpoints = [
        "https://p.example/api/crimes",
        "https://p.example/estatisticas/dados/2025",
    ]
    assert_same_rows(links.api_endpoints(page_df).select("endpoint"), zip(endpoints))


def test_normalises_records_with_field_aliases(spark):
    raw_records = [
        {"Cidade": "Serra Azul", "crime": "Furto", "qtd": " 12 ", "year": 2024},
        {"ano": 2023, "casos": 2.9},
        {"local": "Porto Novo", "total": "muitos"},
    ]
    normalised_df = records.normalise(
        records.extract_records(
            create_download_df(spark, "api", body=json.dumps({"dados": raw_records}))
        )
    )
    assert collect_rows(
        normalised_df, "municipio", "tipo_ocorrencia", "quantidade", "ano", "accepted"
    ) == [
        ("Serra Azul", "Furto", 12, 2024, True),
        (records.UNSPECIFIED, records.UNSPECIFIED, 2, 2023, True),
        ("Porto Novo", records.UNSPECIFIED, None, 2026, False),
    ]


def test_parses_first_page_tables(spark):
    state_table = [
        ["Indicador", "2024", "2025"],
        ["Roubo", "9.100", "8.750"],
        ["Roubo e furto", "1", "2"],
    ]
    municipal_table = [
        ["Município", "Furtos"],
        ["Serra Azul", "1.020"],
        ["TOTAL", "1.020"],
    ]
    document_df = bulletin(spark, {"cell_tables": [state_table, municipal_table]})
    assert collect_rows(cells.state_totals(document_df), *STATISTIC_COLUMNS) == [
        ("roubo", None, "Roubo", 8750)
    ]
    assert collect_rows(cells.property_crime_rows(document_df), *STATISTIC_COLUMNS) == [
        ("furto", "Serra Azul", "Furto", 1020)
    ]


def test_parses_second_page_deaths_by_position_and_by_header(spark):
    table = [
        ["Mortes violentas", "Vítimas"],
        ["Serra Azul (3 - 5)", "5"],
        ["Latrocinio", "2"],
    ]
    document_df = bulletin(spark, {}, {"cell_tables": [table]})
    by_position = collect_rows(
        cells.death_rows(document_df), "municipio", "tipo", "quantidade"
    )
    by_header = collect_rows(
        cells.death_type_rows(document_df), "municipio", "tipo", "quantidade"
    )
    assert by_position == [
        ("Serra Azul", "Morte violenta", 5),
        ("Latrocinio", "Morte violenta", 2),
    ]
    assert by_header == [
        ("Serra Azul (3 - 5)", "Morte violenta", 5),
        (None, "Latrocinio", 2),
    ]


def test_classifies_ocr_lines_by_section_heading(spark):
    first_page = "SERRA AZUL 1\nRoubos por município\nSERRA AZUL 30 31\nTOTAL 30\nFurtos\nPORTO NOVO 7"
    document_df = bulletin(
        spark, {"ocr_text": first_page}, {"ocr_text": "Feminicidio 4"}
    )
    assert collect_rows(scans.section_rows(document_df), *STATISTIC_COLUMNS) == [
        ("roubo", "SERRA AZUL", "Roubo", 30),
        ("furto", "PORTO NOVO", "Furto", 7),
        ("mortes_violentas", None, "Feminicidio", 4),
    ]


def test_maps_ocr_columns_to_five_years_ending_in_bulletin_year(spark, gazetteer):
    document_df = bulletin(
        spark, {"ocr_text": "PORTO NOVO 11 0 13 14 15 99\nMÉDIA 1 2 3 4 5"}
    )
    yearly_df = scans.unpivot_years(scans.front_page_years(document_df), gazetteer)
    assert_same_rows(
        yearly_df.select("ano", "quantidade"),
        [(2021, 11), (2023, 13), (2024, 14), (2025, 15)],
    )


def test_corrects_misread_zeros_on_homicide_pages(spark, gazetteer):
    document_df = bulletin(
        spark, {}, {}, {}, {"ocr_text": "Serra Azul 2 O) 1O ) 3\nPorto Novo 1 2"}
    )
    yearly_df = scans.unpivot_years(scans.homicide_page_years(document_df), gazetteer)
    assert_same_rows(
        yearly_df.select("ano", "quantidade"),
        zip(range(2021, 2026), [2, 0, 10, 0, 3], strict=True),
    )


def test_unpivots_sheet_month_columns(spark):
    sheet_rows = [
        ["Município", "Fato", "A", "Ago/24"],
        [None, None, "julho", None],
        ["Serra Azul", "Ameaça", "4.0", "6"],
    ]
    sheet_df = sheets(
        create_download_df(
            spark, "sheet", link_text="2º semestre 2024", sheet_rows=sheet_rows
        )
    )
    assert collect_rows(
        violence_rows(sheet_df), "ano", "semestre", "mes", "quantidade"
    ) == [(2024, 2, 7, 4), (2024, 2, 8, 6)]
