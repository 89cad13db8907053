import json
import re
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from mirante.plans.crime.tables import CRIMES
from mirante.plans.documents import cells, loads, profiles, scans
from mirante.plans.documents.bulletins import bulletins
from mirante.plans.documents.history import HISTORY
from mirante.plans.documents.names import Gazetteer
from mirante.plans.documents.sheets import read_csv_sheets
from mirante.sources.store import Store
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    collect_rows,
    crash_before_publish,
    evaluate_expression,
)

ROBBERY_DOCUMENT = {
    "text": "Itá: roubo",
    "ocr_text": "Roubos\nITÁ 4",
    "cell_tables": [[["Indicador"], ["ROUBO", "1.204"]]],
}


def bulletin(fetch_id, url, pages=(ROBBERY_DOCUMENT,), status=200):
    common_fields = {
        "run_id": 1,
        "portal": "p.example",
        "kind": "bulletin",
        "fetched_at": datetime(2026, 1, 1),
    }
    return common_fields | {
        "fetch_id": fetch_id,
        "url": url,
        "http_status": status,
        "doc_pages": pages,
    }


def load(store, method, *downloads, **options):
    return loads.load_documents(
        store, create_df(store.spark, "portal_fetches", downloads), method, **options
    )


def test_loads_only_first_non_empty_bulletin_per_period(spark, store, monkeypatch):
    downloads = [
        bulletin(1, "2024_01.pdf", status=404),
        bulletin(2, "2024_01.pdf", pages=()),
        bulletin(3, "2024_01.pdf"),
        bulletin(4, "2024_01.pdf", status=404),
        bulletin(5, "2024.pdf"),
        bulletin(6, "undated.pdf"),
    ]
    crash_before_publish(monkeypatch, 1)
    with pytest.raises(SimulatedCrash):
        load(store, loads.BY_POSITION, *downloads)
    store = Store(spark, store.path)
    load(store, loads.BY_POSITION, *downloads)
    load(
        store,
        loads.BY_POSITION,
        *downloads,
        bulletin(7, "2024_01.pdf"),
        bulletin(8, "2024_02.pdf"),
    )

    expected_statuses = {
        1: "erro",
        2: "sucesso",
        3: "sucesso",
        4: "ignorado",
        5: "ignorado",
        7: "ignorado",
        8: "sucesso",
    }
    assert_same_rows(
        store.read(HISTORY).select("fetch_id", "status"), expected_statuses.items()
    )
    assert collect_rows(store.read(HISTORY).where("fetch_id = 1"), "mensagem") == [
        ("HTTP status 404",)
    ]
    crimes_df = store.read(CRIMES)
    expected = [
        ("roubo", month, 1204, f"2024_0{month}.pdf", '["ROUBO","1.204"]')
        for month in (1, 2)
    ]
    assert_same_rows(
        crimes_df.select("tabela", "mes", "quantidade", "fonte", "dados_brutos"),
        expected,
    )
    assert len(set(collect_rows(crimes_df, "id"))) == 2


def test_skips_parsing_files_for_already_loaded_periods(store):
    def spy_reader(documents_df):
        parsed_ids.extend(collect_rows(documents_df, "fetch_id"))
        return cells.state_totals(documents_df)

    parsed_ids = []
    method = replace(loads.BY_POSITION, readers=(spy_reader,))
    load(store, method, bulletin(1, "2024_01.pdf"))
    load(
        store,
        method,
        bulletin(2, "2024_01.pdf"),
        bulletin(3, "2024.pdf"),
        bulletin(4, "2024_02.pdf"),
    )
    assert parsed_ids == [(1,), (4,)]


def test_full_reload_truncates_tables_and_loads_latest_years(store):
    downloads = [bulletin(year, f"{year}.pdf") for year in (2021, 2023, 2022)]
    assert load(store, loads.SCANNED_SECTIONS, *downloads) == {
        CRIMES.name: 3,
        HISTORY.name: 3,
    }
    assert load(store, loads.SCANNED_SECTIONS, *downloads) == {
        CRIMES.name: 0,
        HISTORY.name: 0,
    }
    load(store, loads.SCANNED_SECTIONS, *downloads, full_reload=True, limit=2)
    for table in (CRIMES, HISTORY):
        assert_same_rows(store.read(table).select("ano"), [(2022,), (2023,)])


def test_loads_sheet_from_csv_file(spark, store, tmp_path):
    path = tmp_path / "violencia-2023.csv"
    path.write_text(
        'Município,Fato,Jan/23,Fev/23\r\nItá,"Ameaça, grave",0,3.0\r\n',
        encoding="utf-8-sig",
    )
    for _ in range(2):
        loads.load_documents(
            store, read_csv_sheets(spark, str(path), "p.example"), loads.VIOLENCE_SHEETS
        )
    ((*values, raw_json),) = collect_rows(
        store.read(CRIMES), "tabela", "ano", "mes", "quantidade", "dados_brutos"
    )
    assert values == ["violencia_domestica", 2023, 2, 3]
    assert json.loads(raw_json) == {
        "municipio": "Itá",
        "tipo": "Ameaça, grave",
        "mes": 2,
        "valor": "3.0",
    }


def test_known_names_and_deny_words_are_configurable(spark):
    expected_verdicts = {
        "BO": "short",
        "PORTO BELO": "known",
        "PORTO BELO SUL": "contains_known",
        "PORTO BELO AREA": "denied",
        "PORTO BÉLO": "unknown",
    }
    gazetteer = Gazetteer(
        create_df(spark, {"city": "string"}, [("Porto Belo",), ("Bo",)]),
        deny_words=["ÁREA"],
    )
    classified_df = gazetteer.judge(
        create_df(spark, {"name": "string"}, zip(expected_verdicts))
    )
    assert_same_rows(classified_df.select("name", "verdict"), expected_verdicts.items())


def test_keyword_report_accepts_custom_search_terms(spark):
    documents_df = bulletins(create_df(spark, "portal_fetches", [bulletin(1, "a.pdf")]))
    assert collect_rows(
        profiles.keyword_report(documents_df, ["Ipê", "Itá"], keywords=[])
    ) == [(1, 1, "Itá", "", "Itá: roubo")]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def parse_homicide_lines(spark, lines):
    pages = [None] * 3 + [{"ocr_text": "\n".join(lines)}]
    parsed_df = scans.homicide_page_years(
        bulletins(create_df(spark, "portal_fetches", [bulletin(1, "2024.pdf", pages)]))
    )
    return collect_rows(parsed_df, "line_no", "municipio")


def test_clean_place_name_matches_reference_regex_on_short_names(spark):
    names = generate_all_strings("a (1)", 6)
    expected = [re.sub(r"\s*\([^)]*\d[^)]*\)", "", name).strip() for name in names]
    assert (
        evaluate_expression(spark, cells.clean_place_name(col("x")), "string", names)
        == expected
    )


def test_homicide_line_name_match_is_non_greedy(spark):
    # Synthetic OCR errors.
    lines = [
        f"{prefix} 1 2 3 4 5".strip() for prefix in generate_all_strings("aOo -)", 5)
    ]
    matches = (re.fullmatch(r"([aOo -]+?) [0-9Oo) ]+", line) for line in lines)
    expected = [
        (line_no, match[1].strip()) for line_no, match in enumerate(matches, 1) if match
    ]
    assert_same_rows(parse_homicide_lines(spark, lines), expected)


def test_parses_very_long_lines_and_cells_without_truncation(spark):
    # Synthetic inputs that would take hours with a regex prone to catastrophic backtracking.
    long_cells = ["a" + " " * 10**6 + "b", "a" + "(" * 10**6]
    assert (
        evaluate_expression(
            spark, cells.clean_place_name(col("x")), "string", long_cells
        )
        == long_cells
    )
    name = "A " + "O " * 10**6 + "x"
    assert parse_homicide_lines(spark, [name, f"{name} 1 2 O 4 5"]) == [(2, name)]
