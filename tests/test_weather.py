import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from mirante.operators.quality import FAILING_ROWS, TEST_REPORT
from mirante.plans.weather import (
    checks,
    collect,
    dashboard,
    hourly_sync,
    marts,
    staging,
)
from mirante.plans.weather.hourly_sync import HOURLY_HISTORY, sync_hourly
from mirante.plans.weather.payloads import DAILY, HOURLY, parse_payloads
from mirante.plans.weather.refresh import APPENDED_DAYS, LayerPaths, refresh_weather
from mirante.plans.weather.snapshot import SNAPSHOT, update_snapshot
from mirante.plans.weather.sync import HISTORY, SYNC_RUNS, sync
from mirante.sources.schemas import LOCATIONS
from mirante.sources.store import Store
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    get_executed_plan,
    collect_rows,
    crash_before_publish,
    write_tables,
    capture_write_plans,
)

FIRST_DAY = date(2024, 1, 30)


def at(day_offset):
    return datetime.combine(FIRST_DAY, datetime.min.time()) + timedelta(day_offset)


def copy(copy_id, day_offset, temperature, extracted=None, site="a"):
    return {
        "copy_id": copy_id,
        "location_id": site,
        "obs_date": at(day_offset).date(),
        "temperature_2m_max": temperature,
        "temperature_2m_min": temperature,
        "extracted_at": at(day_offset if extracted is None else extracted),
        "synced_at": at(day_offset),
    }


def make_payload(payload_id, fetched, temperature, latitude, days=(0,), status=200):
    daily = {
        "time": [str(at(day).date()) for day in days],
        "temperature_2m_max": [temperature] * len(days),
    }
    hourly = {"time": [f"{FIRST_DAY}T00:00"], "temperature_2m": [temperature]}
    return (
        payload_id,
        "a",
        at(fetched),
        status,
        json.dumps({"latitude": latitude, "daily": daily, "hourly": hourly}),
    )


def build_daily_facts(spark, records, **options):
    sites_df = create_df(
        spark, "weather_locations", [{"location_id": "a", "region": "Sul"}]
    )
    return marts.daily_facts(
        staging.stage_daily(create_df(spark, "weather_daily", records)),
        sites_df,
        **options,
    )


def raw_daily(store):
    return sorted(
        collect_rows(
            collect.read_raw(store, DAILY),
            "day(obs_date)",
            "temperature_2m_max",
            "latitude",
        )
    )


def test_late_arriving_older_response_updates_coordinates_but_not_readings(
    spark, store
):
    newer = make_payload(1, fetched=2, temperature=30, latitude=-2)
    older = make_payload(2, fetched=1, temperature=10, latitude=-1)
    for response in (newer, older, newer):
        collect.ingest_payloads(store, create_df(spark, "weather_payloads", [response]))
    assert raw_daily(store) == [(30, 30, -1)]
    assert collect_rows(
        collect.read_raw(store, HOURLY), "temperature_2m", "latitude"
    ) == [(30, -1)]


def test_incremental_ingestion_skips_processed_responses(spark, store):
    responses = [
        make_payload(i, fetched=i, temperature=20, latitude=0, days=[i]) for i in (0, 1)
    ]
    input_dfs = (
        create_df(spark, "weather_payloads", rows)
        for rows in (responses[:1], responses, responses)
    )
    assert [
        collect.ingest_new_payloads(store, df).get("raw_daily") for df in input_dfs
    ] == [1, 1, None]
    assert raw_daily(store) == [(30, 20, 0), (31, 20, 0)]


def test_invalid_responses_are_recorded_with_failure_reason(spark, store):
    # Synthetic invalid responses.
    short_array_body = '{"daily": {"time": ["2024-01-30"]}, "hourly": {"time": ["2024-01-30T00:00"], "visibility": []}}'
    failures = [
        (None, None),
        (502, "Bad gateway"),
        (200, '{"daily": {"ti'),
        (200, short_array_body),
    ]
    responses = [
        make_payload(0, 0, 20, 0),
        *((i, "a", at(0), *failure) for i, failure in enumerate(failures, 1)),
    ]
    counts = collect.ingest_payloads(
        store, create_df(spark, "weather_payloads", responses)
    )
    assert counts == {"raw_daily": 1, "raw_hourly": 1, "failed_payloads": 4}
    assert len(set(collect_rows(store.read(collect.FAILED_PAYLOADS), "reason"))) == 4


EDGE_CASE_VALUES = [
    "null",
    '"n/d"',
    '"1,5"',
    '"1’5"',
    '""',
    '"NaN"',
    "true",
    "1e400",
    "3000000000",
    "[1]",
]


@pytest.mark.parametrize(
    "odd_value", [*EDGE_CASE_VALUES, pytest.param("9" * 1200, id="1200 digits")]
)
def test_readings_round_exactly_and_only_invalid_values_become_null(spark, odd_value):
    times = json.dumps([f"2024-01-30T0{hour}:00" for hour in range(4)])
    readings = f"[1.004999999999999999, 1.005, -2.5, {odd_value}]"
    body = f'{{"hourly": {{"time": {times}, "temperature_2m": {readings}, "cloud_cover": {readings}}}}}'
    hourly_df = collect.preview_raw_table(
        create_df(spark, "weather_payloads", [(1, "a", at(0), 200, body)]), HOURLY
    )
    expected = [
        (Decimal("1.00"), 1),
        (Decimal("1.01"), 1),
        (Decimal("-2.50"), -3),
        (None, None),
    ]
    assert (
        collect_rows(hourly_df.orderBy("observed_at"), "temperature_2m", "cloud_cover")
        == expected
    )


def test_backfill_overwrites_newer_values_within_its_period(spark, store):
    def make_payload_df(**fields):
        return create_df(spark, "weather_payloads", [make_payload(1, **fields)])

    collect.ingest_payloads(
        store,
        make_payload_df(fetched=5, temperature=30, latitude=-2, days=(-1, 0)),
        [DAILY],
    )
    for _ in range(2):
        older_df = make_payload_df(
            fetched=1, temperature=10, latitude=-1, days=(-1, 0, 1, 2)
        )
        collect.reload_period(store, older_df, (FIRST_DAY, at(1).date()), [DAILY])
        assert raw_daily(store) == [(29, 30, -2), (30, 10, -2), (31, 10, -1)]
    collect.ingest_payloads(
        store, make_payload_df(fetched=6, temperature=40, latitude=-3), [DAILY]
    )
    assert raw_daily(store)[1] == (30, 40, -2)


def test_ingestion_periods():
    assert collect.get_ingestion_period("once", today=FIRST_DAY) == (
        date(2024, 1, 23),
        FIRST_DAY,
    )
    assert collect.get_ingestion_period("scheduled", today=FIRST_DAY) == (
        date(2024, 1, 28),
        FIRST_DAY,
    )
    for args in [("backfill", FIRST_DAY), ("backfill", None, FIRST_DAY), ("weekly",)]:
        with pytest.raises(ValueError):
            collect.get_ingestion_period(*args)


def test_sync_cursor_survives_crash_and_skips_late_rows(spark, store, monkeypatch):
    first = copy(1, 5, 0)
    late = copy(2, 5, 0)
    new = copy(3, 6, 0)
    source_df = create_df(spark, "weather_daily", [first, late, new])
    crash_before_publish(monkeypatch, 2)
    sync(store, source_df.where("copy_id = 1"))
    with pytest.raises(SimulatedCrash):
        sync(store, source_df)
    store = Store(spark, store.path)
    assert [sync(store, source_df), sync(store, source_df)] == [1, 0]
    assert_same_rows(
        store.read(HISTORY).select("copy_id", "sync_run"), [(1, 1), (3, 2)]
    )
    assert_same_rows(
        store.read(SYNC_RUNS).select("sync_run", "rows"), [(1, 1), (2, 1), (3, 0)]
    )


def test_baseline_uses_row_based_window_and_ignores_nulls(spark):
    temperatures = {
        0: Decimal("10.01"),
        1: Decimal(10),
        50: None,
        51: None,
        52: Decimal(4),
    }
    facts_df = build_daily_facts(
        spark,
        [copy(day, day, value) for day, value in temperatures.items()],
        window_rows=2,
    )
    expected = [
        (10.01, 0),
        (10.005, Decimal("-0.01")),
        (10.0, None),
        (None, None),
        (4.0, 0),
    ]
    assert (
        collect_rows(facts_df.orderBy("obs_date"), "temp_avg_30d_c", "temp_anomaly_c")
        == expected
    )


def test_skewed_site_is_deduplicated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(staging, "BUSY_SITE_ROWS", 20)
    skewed_records = [copy(i, i % 3, i % 40, extracted=i % 7) for i in range(200)]
    non_skewed_records = [copy(200 + i, i % 3, i, site="b") for i in range(6)]
    daily_df = create_df(spark, "weather_daily", skewed_records + non_skewed_records)
    repartitioned_df = staging.repartition_by_site(daily_df)
    assert_same_rows(
        repartitioned_df.groupBy("location_id").count(), [("a", 3), ("b", 6)]
    )
    assert_same_rows(
        staging.latest_copies(repartitioned_df).select(daily_df.columns),
        staging.latest_copies(daily_df),
    )


def test_lookback_includes_preceding_days_per_site_regardless_of_age(spark):
    site_days = {
        "a": [0, 5, 5, 9, 10, 11],
        "sparse": [-900, -800, -700, 10],
        "stopped": [8, 9],
    }
    daily_df = create_df(
        spark,
        "weather_daily",
        [
            copy(day, day, 20, site=site)
            for site in site_days
            for day in site_days[site]
        ],
    )
    filtered_df = staging.filter_with_lookback(
        daily_df, lit(at(10).date()), earlier_days=2
    )
    assert_same_rows(
        filtered_df.select("copy_id"), zip([5, 5, 9, 10, 11, -800, -700, 10])
    )


def test_alert_thresholds_are_configurable(spark):
    facts_df = build_daily_facts(spark, [copy(1, 0, 36)])
    assert marts.alerts(facts_df).isEmpty()
    alerts_df = marts.alerts(facts_df, marts.AlertThresholds(heat_c=35))
    assert collect_rows(alerts_df, "alert_type", "severity") == [
        ("extreme_heat", "low")
    ]


def test_dashboard_query_prunes_month_partitions(spark, store):
    records = [copy(day, day, 20) for day in (40, 3, 2, 1, 0)] + [
        copy(9, 2, 20, site="b")
    ]
    facts_df = store.replace(marts.FACTS, build_daily_facts(spark, records))
    assert {Path(file).parent.name for file in facts_df.inputFiles()} == {
        f"year_month=2024-0{month}" for month in "123"
    }
    assert set(marts.AUDIT_COLUMNS) <= set(facts_df.columns)

    series_df = dashboard.city_series(
        facts_df, as_of=at(3).date(), days=1, region="Sul"
    )
    assert collect_rows(series_df, "location_id", "obs_date") == [
        ("a", at(2).date()),
        ("a", at(3).date()),
    ]
    assert ">= 2024-02" in get_executed_plan(series_df).partition("PartitionFilters")[2]
    assert collect_rows(dashboard.regions(facts_df)) == [("Sul",)]


def test_gap_and_freshness_checks_use_given_reference_dates(spark):
    daily_df = create_df(
        spark, "weather_daily", [copy(day, day, 20) for day in (0, 2, 5, 9)]
    )
    assert collect_rows(
        checks.date_gaps(daily_df, days=4, as_of=at(5).date()), "gap_days"
    ) == [(3,)]
    sites_df = create_df(spark, "weather_locations", [{"location_id": "a"}])
    assert checks.stale_locations(
        daily_df, sites_df, checked_at=at(9) + timedelta(hours=25)
    ).isEmpty()
    assert collect_rows(
        checks.stale_locations(daily_df, sites_df, checked_at=at(11)),
        "age_hours",
        "status",
    ) == [(48, "stale")]


def test_refresh_does_not_append_duplicates_on_retry(spark, tmp_path, monkeypatch):
    responses = [make_payload(1, fetched=3, temperature=70, latitude=0, days=(1, 2))]
    source = write_tables(
        tmp_path,
        weather_daily=[copy(1, 0, 20), copy(2, 1, 20)],
        weather_payloads=responses,
    )
    sites_path = tmp_path / "sites.csv"
    sites_path.write_text(
        f'{",".join(LOCATIONS)}\na,"Joaçaba, centro",,,,,-27.1,-51.5,522,\n',
        encoding="utf-8",
    )
    layers = LayerPaths.under(
        str(tmp_path / "layers"), marts=str(tmp_path / "elsewhere")
    )

    crash_before_publish(monkeypatch, 3)
    with pytest.raises(SimulatedCrash):
        refresh_weather(spark, source, layers, str(sites_path))
    result = refresh_weather(spark, source, layers, str(sites_path))

    expected = [(None, False), ("extreme_heat", True), ("extreme_heat", True)]
    daily_df = result.days.select("city_name", "alert_type", "is_new")
    assert_same_rows(daily_df, [("Joaçaba, centro", *row) for row in expected])
    appended_df = Store(spark, layers.history).read(APPENDED_DAYS)
    assert_same_rows(appended_df.select("obs_date"), [(at(1).date(),), (at(2).date(),)])
    assert Store(spark, str(tmp_path / "elsewhere")).read(marts.ALERTS).count() == 2
    assert [
        spark.table(view).count() for view in (staging.DAILY_VIEW, staging.HOURLY_VIEW)
    ] == [3, 1]
    assert not result.tests.passed
    assert (
        Store(spark, layers.quality)
        .read(FAILING_ROWS)
        .where("column_name = 'temp_max_c'")
        .count()
        == 2
    )


def test_refresh_ingests_new_rows_and_fails_freshness_check_when_stale(spark, tmp_path):
    def run_refresh(name, records, hours_later):
        tables = {
            "weather_payloads": [
                make_payload(1, fetched=3, temperature=20, latitude=0, days=(1, 2))
            ]
        }
        source = write_tables(tmp_path / name, weather_daily=records, **tables)
        result = refresh_weather(
            spark, source, layers, checked_at=at(3) + timedelta(hours=hours_later)
        )
        freshness_df = (
            Store(spark, layers.quality)
            .read(TEST_REPORT)
            .where("test_name = 'source_freshness'")
        )
        daily_rows = collect_rows(
            result.days.orderBy("obs_date"), "temp_max_c", "is_new"
        )
        return daily_rows, sorted(
            collect_rows(freshness_df, "model", "failures", "status")
        )

    layers = LayerPaths.under(str(tmp_path / "layers"))
    daily_rows, freshness = run_refresh("first", [copy(1, 0, 10)], hours_later=25)
    assert daily_rows == [(10, False), (20, True), (20, True)]
    assert freshness == [("daily", 0, "pass"), ("hourly", 0, "pass")]

    all_records = [
        copy(1, 0, 10),
        copy(2, -1, 11, extracted=0),
        copy(3, 2, 12, extracted=4),
    ]
    daily_rows, freshness = run_refresh("second", all_records, hours_later=49)
    assert daily_rows == [(11, False), (10, False), (20, True), (12, False)]
    assert freshness == [("daily", 0, "pass"), ("hourly", 0, "warn")]
    assert run_refresh("third", all_records, hours_later=50) == (
        daily_rows,
        [("daily", 0, "warn"), ("hourly", 1, "error")],
    )


def test_hourly_sync_preserves_per_run_history_after_crash(spark, store, monkeypatch):
    def sync_until(day, *responses):
        return sync_hourly(
            Store(spark, store.path),
            create_df(spark, "weather_payloads", responses),
            at(day),
        )

    overwritten = make_payload(1, 0.1, 10, latitude=-1)
    first = make_payload(2, 0.2, 11, latitude=-2)
    on_boundary = make_payload(3, 0.25, 12, latitude=-3)
    refetched = make_payload(4, 0.8, 12, latitude=-4)
    late = make_payload(5, 0, 9, latitude=-5)
    assert sync_until(0.3, overwritten, first, on_boundary) == 1
    crash_before_publish(monkeypatch, 1)
    with pytest.raises(SimulatedCrash):
        sync_until(0.5, overwritten, first, on_boundary)
    assert sync_until(0.5, overwritten, first, on_boundary, refetched) == 1
    assert [
        sync_until(day, overwritten, first, on_boundary, refetched, late)
        for day in (1, 1, 1.25)
    ] == [1, 0, 0]

    store = Store(spark, store.path)
    history_df = store.read(HOURLY_HISTORY).select(
        "synced_at", "temperature_2m", "latitude"
    )
    assert_same_rows(
        history_df, [(at(0.25), 11, -1), (at(0.5), 12, -1), (at(1), 12, -5)]
    )
    assert collect_rows(
        collect.read_raw(store, HOURLY), "temperature_2m", "latitude"
    ) == [(12, -5)]
    assert_same_rows(
        store.read(SYNC_RUNS).select("sync_run", "rows"), enumerate([1, 1, 0, 1, 0], 1)
    )


def test_hourly_sync_shuffles_exploded_rows_only_for_skewed_sites(
    spark, store, monkeypatch, large_joins
):
    plans = capture_write_plans(monkeypatch)
    sync_hourly(
        store, create_df(spark, "weather_payloads", [make_payload(1, 0, 20, 0)])
    )
    (explode_plan,) = (plan for plan in plans if "posexplode" in plan)
    assert not any(
        "Exchange" in plan for plan in plans[plans.index(explode_plan) + 1 :]
    )

    above_non_skewed_explode, above_skewed_explode, _ = explode_plan.split("posexplode")
    assert "Exchange" not in above_non_skewed_explode
    assert above_non_skewed_explode.count("Sort [") == 1
    _, hourly_exchange, pre_shuffle_plan = above_skewed_explode.rpartition(
        "Exchange hashpartitioning(location_id"
    )
    assert hourly_exchange and "partial_max_by" in pre_shuffle_plan


def test_repartitioned_responses_are_not_coalesced_before_explode(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    parsed_df = collect.materialize_parsed_payloads(
        create_df(spark, "weather_payloads", [make_payload(1, 0, 20, 0)]), [HOURLY]
    )
    assert (
        hourly_sync.build_hourly_versions(
            parsed_df, col("extracted_at")
        ).rdd.getNumPartitions()
        >= 16
    )


@pytest.mark.parametrize("busy_above", [2, 100])
def test_hourly_sync_handles_edge_case_responses_regardless_of_skew(
    spark, store, monkeypatch, busy_above
):
    def make_response(site, payload_id, fetched, temperature, latitude):
        return (
            payload_id,
            site,
            *make_payload(payload_id, fetched, temperature, latitude)[2:],
        )

    monkeypatch.setattr(hourly_sync, "BUSY_SITE_ROWS", busy_above)
    duplicate = make_response("a", 2, 0.3, 11, -2)
    valid = [
        make_response("a", 1, 0.1, 10, None),
        duplicate,
        duplicate,
        make_response("a", 2, 0.6, None, -3),
    ]
    valid += [make_response("b", 3, 0.1, 20, -4), make_response("b", None, 0.3, 21, -5)]
    valid += [make_response(None, i, i / 10, i, i) for i in (4, 5, 6)]
    # Synthetic invalid responses.
    bodies = [
        None,
        "",
        '{"hourly": {"time": []}}',
        '{"hourly": {"time": [null, "noon"]}}',
    ]
    invalid = [
        (payload_id, "c", at(0), 200, body) for payload_id, body in enumerate(bodies, 7)
    ]
    responses_df = create_df(
        spark, "weather_payloads", [*valid, *invalid, (11, "a", None, *duplicate[3:])]
    )
    assert sync_hourly(store, responses_df) == 5

    history_df = store.read(HOURLY_HISTORY).selectExpr(
        "location_id", "hour(synced_at)", "temperature_2m", "latitude"
    )
    expected = [
        ("a", 6, 10, None),
        ("a", 12, 11, None),
        ("a", 18, None, None),
        ("b", 6, 20, -4),
        ("b", 12, 21, -4),
    ]
    assert_same_rows(history_df, expected)
    raw_df = store.read(collect.RAW_TABLES[HOURLY])
    expected_raw_df = collect.build_raw_rows(
        parse_payloads(responses_df.where("fetched_at IS NOT NULL")), HOURLY
    )
    assert_same_rows(raw_df.collect(), expected_raw_df.select(raw_df.columns).collect())
    assert_same_rows(
        store.read(collect.FAILED_PAYLOADS).select("payload_id"), [(7,), (8,)]
    )


def test_snapshot_adds_versions_only_for_changed_days(spark, store, monkeypatch):
    def run_snapshot(day, *records):
        return update_snapshot(
            Store(spark, store.path),
            create_df(spark, "weather_daily", records),
            at(day),
        )

    initial = [copy(1, 0, 20), copy(2, 1, None)]
    revised = [
        *initial,
        copy(3, 0, None, extracted=5),
        copy(4, 1, None, extracted=5),
        copy(5, 0, 7, extracted=-1),
    ]
    assert run_snapshot(2, *initial) == 2
    crash_before_publish(monkeypatch, 1)
    with pytest.raises(SimulatedCrash):
        run_snapshot(6, *revised)
    assert [run_snapshot(7, *revised), run_snapshot(7, *revised)] == [2, 0]
    versions_df = (
        Store(spark, store.path)
        .read(SNAPSHOT)
        .select("copy_id", "valid_from", "valid_to")
    )
    assert_same_rows(
        versions_df, [(1, at(2), at(7)), (2, at(2), None), (3, at(7), None)]
    )
    with pytest.raises(ValueError, match="already has a run"):
        run_snapshot(3, *revised)


def test_snapshot_shuffles_source_and_stored_versions_once_each(
    spark, store, monkeypatch, large_joins
):
    plans = capture_write_plans(monkeypatch)
    for run in range(3):
        update_snapshot(
            store, create_df(spark, "weather_daily", [copy(run, 0, run)]), at(run)
        )
    assert "SortMergeJoin" in plans[-1]
    assert plans[-1].count("Exchange") == 2


def test_snapshot_handles_duplicates_null_keys_empty_runs_and_corrections(
    spark, store, large_joins
):
    def run_snapshot(day, *records):
        return update_snapshot(
            store, create_df(spark, "weather_daily", records), at(day)
        )

    def read_versions():
        return store.read(SNAPSHOT).select(
            "copy_id", "temperature_2m_max", "valid_from", "valid_to"
        )

    null_key_records = [copy(8, 0, 1, site=None), copy(9, 0, 1) | {"obs_date": None}]
    assert run_snapshot(1) == 0
    assert (
        run_snapshot(
            2, copy(1, 0, 20), copy(1, 0, 20), copy(1, 1, None), *null_key_records
        )
        == 2
    )
    assert run_snapshot(3, copy(1, 0, 21), copy(2, 1, None), *null_key_records) == 2
    assert run_snapshot(3, copy(1, 0, 22)) == 1
    assert run_snapshot(4) == 0
    assert (
        run_snapshot(
            5, copy(3, 0, 22), copy(4, 1, 5), copy(5, 1, 6) | {"extracted_at": None}
        )
        == 2
    )
    expected = [
        (1, 20, at(2), at(3)),
        (1, 22, at(3), None),
        (1, None, at(2), at(5)),
        (4, 5, at(5), None),
    ]
    assert_same_rows(read_versions(), expected)
    store.compact(SNAPSHOT)
    assert_same_rows(read_versions(), expected)
