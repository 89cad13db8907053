import json
from datetime import datetime

import pytest

from mirante.plans.portals import links, load, records
from mirante.sources.exports import read_exported_csv
from mirante.sources.store import Store
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    collect_rows,
    crash_before_publish,
)


def downloads(spark, *bodies, kind="page"):
    """Create one successful download per body, all in the same run. A body may be a (kind, body) tuple."""
    common_fields = {
        "run_id": 1,
        "portal": "p.example",
        "url": "https://p.example/",
        "http_status": 200,
    }
    kinds_and_bodies = (
        body if isinstance(body, tuple) else (kind, body) for body in bodies
    )
    rows = [
        common_fields
        | {
            "fetch_id": fetch_id,
            "kind": kind,
            "body": body,
            "fetched_at": datetime(2026, 1, 1),
        }
        for fetch_id, (kind, body) in enumerate(kinds_and_bodies, 1)
    ]
    return create_df(spark, "portal_fetches", rows)


def extract_fields(spark, body, kind="page"):
    records_df = records.extract_records(downloads(spark, body, kind=kind))
    return collect_rows(records.explode_fields(records_df).drop("fetch_id", "field_no"))


# The HTML in these tests is synthetic and intentionally malformed.
@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<a href=one>first<a href=two>second", [("one", "first"), ("two", "second")]),
        ('<a href=" x " href="y">a  b</a>', [(" x ", "a  b")]),
        (
            "<a title=it's href='?a=1&regiao=2&amp;b=&#51;'>&eacute;&#x41;&copy</a>",
            [("?a=1&regiao=2&b=3", "éA©")],
        ),
        ('<a\nhref="x"><script>"</a>"</script>text<!-- </a> --></a >', [("x", "text")]),
        ("<style><a href=x></style><!-- <a href=y>", []),
    ],
)
def test_extracts_links_from_malformed_html(spark, page, expected):
    assert (
        collect_rows(links.page_links(downloads(spark, page)), "href", "anchor_text")
        == expected
    )


def test_extracts_link_at_end_of_very_long_page(spark):
    page = (
        "<p class=x>a < b<!-- c - d --></p>" * 60_000
        + f"<a href=last>{'<b>x</b>' * 60_000}</a>"
    )
    assert collect_rows(
        links.page_links(downloads(spark, page)), "href", "length(anchor_text)"
    ) == [("last", 60_000)]


def test_unparseable_table_keeps_its_index_and_does_not_affect_other_tables(spark):
    unparseable_table = "<table><tr><th>a<tr><td colspan=wide>1</table>"
    page = (
        unparseable_table
        + "<table></table><table><tr><th>B<tr><td>2<td>surplus<tr></table>"
    )
    assert extract_fields(spark, page) == [(3, 1, "b", "2"), (3, 2, "b", None)]


def test_nested_table_is_extracted_separately(spark):
    page = "<table><tr><th>out<tr><td>x <table><tr><th>in<tr><td>1</table></td><tr><td>y</table>"
    assert extract_fields(spark, page) == [
        (1, 1, "out", "x in1"),
        (1, 2, "out", "y"),
        (2, 1, "in", "1"),
    ]


def test_json_values_preserve_source_formatting(spark):
    body = '{"dados": [7, {"B": 1.50, "a": {"k": [1e3, "\\u00e9"]}, "c": "\\ud800", "d": false}]}'
    expected_fields = [
        ("b", "1.50"),
        ("a", '{"k":[1e3,"é"]}'),
        ("c", "?"),
        ("d", "false"),
    ]
    assert extract_fields(spark, body, "api") == [
        (0, 2, *field) for field in expected_fields
    ]


def test_duplicate_json_keys_become_separate_fields(spark):
    expected_fields = [("a", "1"), ("b", '{"k":1,"k":2}'), ("a", "3")]
    assert extract_fields(spark, '[{"a":1,"b":{"k":1,"k":2},"a":3}]', "api") == [
        (0, 1, *field) for field in expected_fields
    ]


@pytest.mark.parametrize("depth", [600, 60_000])
def test_deeply_nested_json_value_is_preserved(spark, depth):
    nested_json = '{"k]":[' * depth + "1.0" + "]}" * depth
    assert extract_fields(spark, f'[{{"a":1}},{{"b":{nested_json}}}]', "api") == [
        (0, 1, "a", "1"),
        (0, 2, "b", nested_json),
    ]
    assert extract_fields(spark, f'[{{"a":NaN}},{{"b":{nested_json}}}]', "api") == []
    assert extract_fields(spark, f'[{{"a":1}},{{"b":{nested_json[:-900]}', "api") == []


def test_colspan_and_rowspan_fill_all_cells_up_to_header_width(spark):
    page = "<table><tr><th colspan=1200>a<th>b<tr><td colspan=2000000000 rowspan=2>1<tr></table>"
    assert extract_fields(spark, page) == [
        (1, row_no, name, "1") for row_no in (1, 2) for name in "a" * 1200 + "b"
    ]


def test_duplicate_header_handling_scales_to_wide_records(spark):
    members = ",".join(f'"k{i % 100_000}":{i}' for i in range(100_001))
    normalised_df = records.normalise(
        records.extract_records(downloads(spark, f"{{{members}}}", kind="api"))
    )
    assert collect_rows(
        normalised_df, "size(array_distinct(json_object_keys(dados_brutos)))"
    ) == [(100_001,)]


def test_raw_record_preserves_fields_with_duplicate_names(spark):
    downloads_df = downloads(
        spark, '<table><tr><th>Total<th>Total<th>x<tr><td>1<td>2<td>"</table>'
    )
    ((quantity, raw_json),) = collect_rows(
        records.normalise(records.extract_records(downloads_df)),
        "quantidade",
        "dados_brutos",
    )
    assert (quantity, json.loads(raw_json)) == (
        2,
        {"total": "1", "total.2": "2", "x": '"'},
    )


@pytest.mark.parametrize("filler", ["x", "7"])
def test_wide_record_uses_first_numeric_value_as_quantity(spark, filler):
    record = {f"k{i}": filler for i in range(50_000)} | {"last": "7"}
    records_df = records.extract_records(
        downloads(spark, json.dumps(record), kind="api")
    )
    assert collect_rows(
        records.normalise(records_df),
        "quantidade",
        "size(json_object_keys(dados_brutos))",
    ) == [(7, 50_001)]


def test_load_stores_and_exports_records_and_is_safe_to_retry(
    spark, store, tmp_path, monkeypatch
):
    api_body = json.dumps([{"cidade": 'Itá, "sul"', "qtd": "10"}, {"qtd": "n/d"}])
    downloads_df = downloads(
        spark, ("api", api_body), "<table><tr><th>qtd<tr><td>5</table>"
    )
    crash_before_publish(monkeypatch, 1)
    with pytest.raises(SimulatedCrash):
        load.load_records(store, downloads_df, str(tmp_path / "stopped"))

    store = Store(spark, store.path)
    result = load.load_records(store, downloads_df, str(tmp_path / "exports"))
    assert (result.stored, result.rejected) == (1, 1)
    csv_df = read_exported_csv(
        spark, result.exports[0], {**load.RECORDS.schema, "accepted": "boolean"}
    )
    for export_df in (csv_df, spark.read.json(result.exports[1])):
        assert_same_rows(
            export_df.select("municipio", "quantidade"),
            [('Itá, "sul"', 10), (records.UNSPECIFIED, None)],
        )

    assert (
        load.load_records(store, downloads_df, str(tmp_path / "again"))
        == load.RecordLoadResult()
    )
    assert not (tmp_path / "again").exists()
    assert [
        store.read(table).count() for table in (load.RECORDS, load.REJECTED_RECORDS)
    ] == [1, 1]


def test_list_records_skips_filter_only_when_none(spark, store):
    municipality_months = [("Itá", 1), ("", 1), ("itá", None)]
    rows = [
        {"row_no": row_no, "municipio": name, "mes": month}
        for row_no, (name, month) in enumerate(municipality_months)
    ]
    store.replace(load.RECORDS, create_df(spark, load.RECORDS.schema, rows))
    cases = [
        ({}, [0, 1, 2]),
        ({"municipio": ""}, [1]),
        ({"mes": 1}, [0, 1]),
        ({"municipio": "itá", "mes": 0}, []),
    ]
    for filters, expected in cases:
        assert_same_rows(
            load.list_records(store, **filters).select("row_no"), zip(expected)
        )


def create_metrics_df(spark, *runs):
    return create_df(
        spark, {"run_id": "bigint", "extracted": "bigint", "status": "string"}, runs
    )


def test_run_without_data_logs_warning(spark, caplog):
    load.validate_runs(create_metrics_df(spark, (1, 3, "success"), (2, 0, "no_data")))
    assert "1 runs extracted no data" in caplog.text


@pytest.mark.parametrize(
    "run", [(7, None, "no_data"), (7, 0, "success"), (7, 3, "error"), (7, 3, None)]
)
def test_run_with_invalid_metrics_fails_validation(spark, run):
    with pytest.raises(load.ExtractionError, match="run 7"):
        load.validate_runs(create_metrics_df(spark, (1, 3, "success"), run))
