"""Test query plan properties that results on small tables would not reveal."""

import re

import pytest

from mirante.catalog import QUERIES
from tests.support import get_executed_plan

TABLES = "awkward"


@pytest.fixture
def plan(spark, tables, configure):
    """Return a function that gets a query's executed plan with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )
    return lambda name: get_executed_plan(QUERIES[name](spark, tables))


def get_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan_text)))
    )


@pytest.mark.parametrize(
    ("name", "large_columns"),
    [
        ("documents.bulletin_periods", set()),
        ("documents.death_rows", {"cell_tables"}),
        ("documents.keyword_report", {"text"}),
        ("documents.sheet_columns", {"sheet_rows"}),
        ("portals.page_links", {"body"}),
    ],
)
def test_download_scan_prunes_unused_content_columns(plan, name, large_columns):
    plan_text = plan(name)
    assert (
        get_scanned_columns(plan_text)
        & {"body", "text", "ocr_text", "cell_tables", "sheet_rows"}
        == large_columns
    )
    assert "EqualTo(kind," in plan_text


def test_dashboard_filters_are_pushed_down(plan):
    plan_text = plan("crime.listing")
    assert "EqualTo(ano,2024), EqualTo(regiao,Norte Alto)" in plan_text
    assert "dados_brutos" not in get_scanned_columns(plan_text)


def test_query_without_baselines_reads_and_computes_only_its_own_measure(plan):
    plan_text = plan("weather.uv_distribution")
    assert get_scanned_columns(plan_text) == {
        "copy_id",
        "location_id",
        "obs_date",
        "extracted_at",
        "uv_index_max",
    }
    assert plan_text.count("Window [") == 1


def test_staging_baselines_and_location_join_share_one_shuffle(plan):
    plan_above_repartition = plan("weather.city_summary").partition(
        "REPARTITION_BY_COL"
    )[0]
    assert "SortMergeJoin" in plan_above_repartition
    assert plan_above_repartition.count("Exchange hashpartitioning") == 1


def test_facts_are_aggregated_before_customer_join(plan):
    plan_below_join = plan("sales.top_customers").partition("SortMergeJoin")[2]
    assert "partial_sum(valor_venda" in plan_below_join


@pytest.mark.parametrize(
    "name",
    [
        "weather.staged_hourly",
        "safety.monthly_totals",
        "portals.api_endpoints",
        "documents.homicide_rows",
    ],
)
def test_decoding_uses_no_python_udfs(plan, name):
    assert "EvalPython" not in plan(name)


def test_message_json_is_parsed_once(plan):
    assert plan("safety.monthly_totals").count("from_json(") == 1


def test_json_rows_query_has_no_shuffle(plan):
    assert "Exchange" not in plan("crime.json_rows")
