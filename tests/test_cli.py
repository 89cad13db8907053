import json
import shlex
import shutil

import pytest

from mirante.catalog import QUERIES
from mirante.cli import main
from mirante.plans.crime.tables import CRIMES
from mirante.plans.documents.loads import open_crime_tables
from mirante.plans.portals.load import RECORDS
from mirante.plans.safety.messages import read_routed
from mirante.plans.sales.loads import SUMMARY
from mirante.plans.weather import duckdb_sql as weather_sql
from mirante.plans.weather.collect import ingest_payloads, read_raw
from mirante.plans.weather.marts import build_marts
from mirante.plans.weather.payloads import DAILY
from mirante.plans.weather.staging import stage_daily
from mirante.sources.store import Store, Table
from mirante.sources.tables import read_table, table_path
from mirante.streaming import duckdb_sql as streams_sql
from tests.support import assert_same_rows, connect_duckdb, collect_rows

TABLES = "awkward"


@pytest.fixture
def run(spark, tables, store):
    """Provide a CLI runner that fills in the {source} and {target} directories and returns the exit code."""
    return lambda command: main(
        [arg.format(source=tables, target=store.path) for arg in shlex.split(command)]
    )


def test_query_prints_or_writes_results(spark, run, store, capsys):
    assert run("query crime.statistics --source {source}") == 0
    assert "todas" in capsys.readouterr().out
    run("query crime.statistics --source {source} --output {target}")
    assert spark.read.parquet(store.path).count() == 6


def test_query_accepts_parameters(spark, run, store):
    run(
        "query sales.calendar_sales --source {source} --output {target} --set start=2024-02-28 end=2024-03-01"
    )
    assert sorted(collect_rows(spark.read.parquet(store.path), "dia")) == [
        (1,),
        (28,),
        (29,),
    ]


def test_built_warehouse_passes_checks_and_is_queryable(spark, run, store):
    for command in (
        "build-star --source {source}",
        "refresh-summary",
        "check-warehouse",
    ):
        assert run(command + " --target {target}") == 0
    assert SUMMARY in Store(spark, store.path)

    totals_sql = "SELECT (SELECT sum(total_vendas) FROM resumo_vendas), sum(total_valor_venda) FROM customer_report()"
    run(f"sql '{totals_sql}' --store {{target}} --output {{target}}/totals")
    ((summary_total, report_total),) = collect_rows(
        spark.read.parquet(f"{store.path}/totals")
    )
    assert summary_total == report_total > 0


def test_failed_data_tests_return_nonzero_exit_code(run):
    assert (
        run(
            "refresh-weather --source {source} --target {target} --heat-c 35.5 --window-rows 7"
        )
        == 1
    )


def test_backfill_requires_start_and_end_dates(run):
    with pytest.raises(SystemExit, match="end date"):
        run(
            "collect-weather --source {source} --target {target} --mode backfill --start 2024-01-01"
        )


def test_compaction_preserves_rows(spark, tables, run, store, capsys):
    for _ in range(2):
        ingest_payloads(store, read_table(spark, tables, "weather_payloads"))
    rows_before = collect_rows(read_raw(Store(spark, store.path), DAILY))
    run("compact --target {target}")
    assert_same_rows(read_raw(Store(spark, store.path), DAILY), rows_before)
    assert capsys.readouterr().out.count("raw_daily") == 2


def test_consumer_reads_producer_output(spark, run, store):
    run("publish-safety --source {source} --target {target}/producer")
    run(
        "route-safety --mode initial --producer {target}/producer --target {target}/consumer"
    )
    assert not read_routed(Store(spark, f"{store.path}/consumer")).isEmpty()
    with pytest.raises(SystemExit, match="either"):
        run("route-safety --mode initial --target {target}/consumer")


@pytest.mark.parametrize(
    ("command", "table", "view", "statement"),
    [
        (
            "stream-alerts",
            "weather_daily",
            "current_alerts",
            streams_sql.CURRENT_ALERTS,
        ),
        (
            "count-safety",
            "safety_messages",
            "message_counters",
            streams_sql.MESSAGE_COUNTERS,
        ),
    ],
    ids=["alerts", "counters"],
)
def test_stream_output_is_queryable(
    spark, tables, run, tmp_path, command, table, view, statement
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "answer"
    landing_dir.mkdir()
    shutil.copy(table_path(tables, table), landing_dir)
    run(f"{command} --landing {landing_dir} --target {{target}}")
    run(f"sql 'SELECT * FROM {view}' --store {{target}} --output {output_dir}")
    assert_same_rows(
        spark.read.parquet(str(output_dir)),
        connect_duckdb(tables).sql(statement).fetchall(),
    )


def test_loaded_documents_can_be_exported(spark, run, store, capsys):
    run("load-documents --source {source} --target {target} --method years --limit 30")
    run("export-crimes --store {target} --exports {target}/exports --table homicidio")
    exported_df = spark.read.csv(capsys.readouterr().out.strip(), header=True)
    assert (
        exported_df.count()
        == Store(spark, store.path).read(CRIMES).where("tabela = 'homicidio'").count()
        > 0
    )


def test_publishes_weather_dashboard_from_stored_marts(spark, tables, run, store):
    staged_df = stage_daily(read_table(spark, tables, "weather_daily"))
    build_marts(store, staged_df, read_table(spark, tables, "weather_locations"))
    run("publish-weather-dashboard --marts {target} --target {target}/dashboard")
    dashboard_store = Store(spark, f"{store.path}/dashboard")
    connection = connect_duckdb(tables)
    assert len(dashboard_store.table_names) == 20
    for name in dashboard_store.table_names:
        assert_same_rows(
            dashboard_store.read(Table(name)),
            connection.sql(getattr(weather_sql, name.upper())).fetchall(),
        )


def test_publishes_crime_dashboard_from_stored_tables(spark, tables, run, store):
    open_crime_tables(spark, tables, store.path)
    run("publish-crime-dashboard --store {target} --target {target}/dashboard")
    dashboard_store = Store(spark, f"{store.path}/dashboard")
    assert len(dashboard_store.table_names) == 7
    for name in dashboard_store.table_names:
        assert_same_rows(
            dashboard_store.read(Table(name)), QUERIES[f"crime.{name}"](spark, tables)
        )


def test_loads_forecasts_from_saved_files(spark, run, store, tmp_path):
    location_dir = tmp_path / "saved" / "rio do sul"
    location_dir.mkdir(parents=True)
    (location_dir / "monday.json").write_text(
        json.dumps({"daily": {"time": ["2024-01-01"], "rain_sum": [3]}})
    )
    backfill_args = "--mode backfill --start 2024-01-01 --end 2024-01-01"
    run(
        f"collect-weather --saved --source {location_dir.parent} --target {{target}} {backfill_args}"
    )
    assert collect_rows(
        read_raw(Store(spark, store.path), DAILY), "location_id", "rain_sum"
    ) == [("rio do sul", 3)]


def test_loading_saved_response_is_idempotent(spark, run, store, tmp_path):
    path = tmp_path / "dados.json"
    path.write_text(json.dumps({"results": [{"cidade": "Itá", "total": 4}]}))
    for _ in range(2):
        run(
            f"load-saved-records {path} --kind api --portal p.example --target {{target}} --exports {{target}}/exports"
        )
    assert collect_rows(
        Store(spark, store.path).read(RECORDS), "municipio", "quantidade"
    ) == [("Itá", 4)]
    run("list-records --store {target} --municipality Itá --output {target}/listing")
    assert collect_rows(spark.read.parquet(f"{store.path}/listing"), "quantidade") == [
        (4,)
    ]
    assert run("check-extraction --store {target} --tables dados_seguranca") == 0
    assert run("check-extraction --store {target}") == 1
