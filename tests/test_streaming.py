import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mirante.plans.safety import producer
from mirante.plans.safety.messages import ROUTED_TABLES, read_routed
from mirante.plans.weather import collect, marts
from mirante.plans.weather.payloads import BLOCKS
from mirante.plans.weather.staging import stage_daily
from mirante.sources.schemas import INPUT_TABLES
from mirante.sources.store import Store
from mirante.streaming import safety, weather
from mirante.streaming.sources import FileSource, KafkaSource
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_same_rows,
    create_df,
    collect_rows,
    crash_before_publish,
    write_tables,
)

SENT_AT = datetime(2025, 3, 9, 2, 30)


class LandingZone:
    """A streaming source directory where each delivery writes one file, read as one micro-batch."""

    def __init__(self, folder: Path, table: str):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.source = FileSource(str(folder), INPUT_TABLES[table], files_per_batch=1)

    def deliver(self, *rows):
        pq.write_table(
            arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def log(spark, tmp_path):
    return LandingZone(tmp_path / "log", "safety_messages")


def make_message(offset, **fields):
    return offset, "topic", SENT_AT, json.dumps(fields)


def day(copy_id, day_offset, temperature, site="a", extracted=0):
    return {
        "copy_id": copy_id,
        "location_id": site,
        "obs_date": date(2024, 1, 1) + timedelta(day_offset),
        "temperature_2m_max": temperature,
        "temperature_2m_min": temperature,
        "extracted_at": datetime(2025, 1, 1) + timedelta(extracted),
    }


def make_response(payload_id, fetched, temperature, site="a"):
    daily = {"time": ["2024-01-01"], "temperature_2m_max": [temperature]}
    hourly = {"time": ["2024-01-01T00:00"], "temperature_2m": [temperature]}
    body = json.dumps({"latitude": fetched, "daily": daily, "hourly": hourly})
    return payload_id, site, SENT_AT + timedelta(fetched), 200, body


def run_with_failure_and_replay(start_query, store, source, monkeypatch, failing_step):
    """Run a stream that fails during publish, restart it, then force a replay of its last published batch."""
    crash_before_publish(monkeypatch, failing_step)
    with pytest.raises(StreamingQueryException):
        start_query(store, source).awaitTermination()

    original_publish = Store.publish

    def publish_then_fail(self, *args, **kwargs):
        original_publish(self, *args, **kwargs)
        monkeypatch.undo()
        raise RuntimeError("stopped before the position was saved")

    monkeypatch.setattr(Store, "publish", publish_then_fail)
    with pytest.raises(StreamingQueryException):
        start_query(Store(store.spark, store.path), source).awaitTermination()
    store = Store(store.spark, store.path)
    start_query(store, source).awaitTermination()
    return store


def test_routing_handles_failures_and_out_of_order_messages(store, log, monkeypatch):
    log.deliver(
        make_message(5, id="a", granularidade="estado", uf="new", municipio="dropped"),
        (6, "topic", SENT_AT, "{"),
    )
    log.deliver(
        make_message(1, id="a", granularidade="estado", uf="old"),
        make_message(2, id="a", uf="other table"),
    )
    store = run_with_failure_and_replay(
        safety.start_routing, store, log.source, monkeypatch, failing_step=3
    )
    expected = [("estado", "new", None), ("geral", "other table", None)]
    assert_same_rows(read_routed(store).select("target", "uf", "municipio"), expected)
    assert [
        len(store.read(table).drop("msg_offset").columns)
        for table in ROUTED_TABLES.values()
    ] == [24, 21, 13]


def test_batch_progress_reports_message_counts(store, log):
    log.deliver(
        make_message(1, id="a"),
        make_message(2, id="a"),
        make_message(3, id=None),
        (4, "topic", SENT_AT, "{"),
    )
    query = safety.start_routing(store, log.source)
    query.awaitTermination()
    counts = query.lastProgress.observedMetrics["messages"].asDict()
    assert counts == {"received": 4, "accepted": 2, "malformed": 1, "missing_id": 1}


@pytest.mark.parametrize("backlog", [0, 2])
def test_append_mode_skips_backlog_only_on_first_start(spark, store, log, backlog):
    for offset in range(backlog):
        log.deliver(make_message(offset, id="backlog"))
    safety.start_routing(store, log.source, "append").awaitTermination()
    log.deliver(make_message(9, id="while stopped"))
    store = Store(spark, store.path)
    safety.start_routing(store, log.source, "append").awaitTermination()
    assert collect_rows(read_routed(store), "id") == [("while stopped",)]


@pytest.mark.parametrize("step", [1, 2, 3])
def test_backlog_cutoff_is_unchanged_after_crash(spark, store, log, monkeypatch, step):
    for offset in range(2):
        log.deliver(make_message(offset, id="backlog"))
    crash_before_publish(monkeypatch, step)
    with pytest.raises((SimulatedCrash, StreamingQueryException)):
        safety.start_routing(store, log.source, "append").awaitTermination()
    log.deliver(make_message(2, id="after the stop"))
    store = Store(spark, store.path)
    safety.start_routing(store, log.source, "append").awaitTermination()
    assert collect_rows(read_routed(store), "id") == [("after the stop",)]


def test_append_mode_does_not_read_backlog_files(store, log):
    # Synthetic corrupt file: any attempt to read it would fail.
    (log.folder / "old.parquet").write_text("not Parquet")
    safety.start_routing(store, log.source, "append").awaitTermination()
    assert read_routed(store).isEmpty()


def test_content_deduplication_persists_across_restarts(store, log, monkeypatch):
    resent = make_message(7, id="resent", uf="KO", ano=2024)
    log.deliver(resent, make_message(8, id="other", uf="KO", ano="2024", mes=""))
    log.deliver(
        resent,
        make_message(3, id="original", uf="KO", ano="2024", data_extracao="earlier"),
    )
    store = run_with_failure_and_replay(
        safety.start_deduplication, store, log.source, monkeypatch, failing_step=2
    )
    assert_same_rows(
        safety.read_distinct_records(store).select("id", "copies"),
        [("original", 2), ("other", 1)],
    )


def test_replayed_batch_is_not_counted_twice(store, log, monkeypatch):
    log.deliver(make_message(1, id=""), make_message(2, id=None))
    log.deliver(make_message(1, id=""), (3, "topic", SENT_AT, None))
    store = run_with_failure_and_replay(
        safety.start_counting, store, log.source, monkeypatch, failing_step=2
    )
    assert collect_rows(store.read(safety.COUNTERS)) == [
        ("topic", datetime(2025, 3, 9, 2), 4, 2, 1, 1)
    ]


def test_counters_limit_state_partitions_without_changing_session_config(
    spark, store, log, configure
):
    configure({"spark.sql.shuffle.partitions": "500"})
    log.deliver(make_message(1, id="a"))
    query = safety.start_counting(store, log.source)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == safety.COUNTER_PARTITIONS
    )


def test_kafka_records_become_messages_with_distinct_offsets(spark):
    schema = {
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    positions = [("a", 0, 5), ("a", 1, 5), ("b", 0, 5), ("a", 0, 6)]
    records_df = create_df(
        spark,
        schema,
        [
            (*position, SENT_AT.replace(tzinfo=UTC), "é".encode())
            for position in positions
        ],
    )
    messages_df = KafkaSource("unused", ["a", "b"]).as_messages(records_df)
    assert messages_df.dtypes == list(INPUT_TABLES["safety_messages"].items())
    offsets = [offset for (offset,) in collect_rows(messages_df, "msg_offset")]
    assert offsets == sorted(set(offsets))
    assert set(collect_rows(messages_df, "sent_at", "msg_value")) == {(SENT_AT, "é")}
    assert_same_rows(
        KafkaSource("unused", ["c", "b", "a"]).as_messages(records_df), messages_df
    )


def visit(run_id, body):
    common = {
        "run_id": run_id,
        "url": "u",
        "http_status": 200,
        "fetched_at": SENT_AT + timedelta(run_id),
    }
    catalog = json.dumps({"resources": [{"id": "r", "format": "csv", "url": "u"}]})
    return [
        common | {"fetch_id": 2 * run_id, "kind": "catalog", "body": catalog},
        common | {"fetch_id": 2 * run_id + 1, "kind": "csv", "body": body},
    ]


@pytest.mark.parametrize(("step", "published"), [(1, 1), (2, 4), (3, 4)])
def test_only_published_messages_are_consumed(
    spark, tmp_path, monkeypatch, step, published
):
    catalog_fetch, csv_fetch = visit(1, "UF;Ano\nKO;1\nKO;2\nKO;3")
    target = str(tmp_path / "safety")
    crash_before_publish(monkeypatch, step)
    with pytest.raises((SimulatedCrash, StreamingQueryException)):
        safety.ingest_catalogs(
            spark,
            write_tables(
                tmp_path / "before", portal_fetches=[catalog_fetch, csv_fetch]
            ),
            target,
        )
    newer_fetch = csv_fetch | {"fetch_id": 9, "body": "UF;Ano\nKO;4"}
    source = write_tables(
        tmp_path / "after", portal_fetches=[catalog_fetch, csv_fetch, newer_fetch]
    )
    assert collect_rows(
        safety.ingest_catalogs(spark, source, target), "published", "stored"
    ) == [(published, published)]


def test_refetched_records_are_stored_once(spark, tmp_path):
    initial_fetches = visit(1, "UF;Ano\nKO;2024") + visit(2, "UF;Ano")
    all_fetches = initial_fetches + visit(3, "ano;uf\n2024;KO\n2025;KO")
    target = str(tmp_path / "safety")
    assert safety.ingest_catalogs(
        spark, write_tables(tmp_path / "empty"), target
    ).isEmpty()
    for i, (fetches, counts) in enumerate(
        [(initial_fetches, (1, 1)), (all_fetches, (3, 2))]
    ):
        source = write_tables(tmp_path / str(i), portal_fetches=fetches)
        assert collect_rows(safety.ingest_catalogs(spark, source, target)) == [
            ("estado", "r", "KO", *counts)
        ]
    empty_downloads_df = Store(spark, f"{target}/producer").read(
        producer.EMPTY_DOWNLOADS
    )
    assert collect_rows(empty_downloads_df) == [(5, 2, "the file has no records")]


def test_revised_reading_retracts_alert(spark, store, tmp_path, monkeypatch):
    landing = LandingZone(tmp_path / "landing", "weather_daily")
    landing.deliver(day(1, 0, 10), day(2, 1, 30), day(3, 0, 41, site="b"))
    weather.start_alerting(store, landing.source).awaitTermination()
    assert_same_rows(
        weather.read_alerts(store).select("alert_type"),
        [("heat_anomaly",), ("extreme_heat",)],
    )
    landing.deliver(day(4, 0, 29, extracted=1), day(5, 0, 20, site="b", extracted=-1))
    store = run_with_failure_and_replay(
        weather.start_alerting, store, landing.source, monkeypatch, failing_step=1
    )
    assert collect_rows(weather.read_alerts(store), "alert_type") == [("extreme_heat",)]


@pytest.mark.parametrize(
    "heat_c", [-1, 40], ids=["every day alerts", "anomalies alert"]
)
def test_incremental_alerts_match_full_recompute_after_each_batch(spark, store, heat_c):
    randrange, all_rows, thresholds = (
        random.Random(3).randrange,
        [],
        marts.AlertThresholds(heat_c=heat_c),
    )
    for batch_id, size in enumerate([300, 10, 10, 10]):
        batch = [
            day(
                len(all_rows) + i,
                randrange(700),
                randrange(30),
                str(randrange(8)),
                i % 3,
            )
            for i in range(size)
        ]
        all_rows += batch
        weather.update_alerts(
            store, create_df(spark, "weather_daily", batch), batch_id, 4, thresholds
        )
        daily_df = marts.with_baselines(
            stage_daily(create_df(spark, "weather_daily", all_rows)), window_rows=4
        )
        expected_df = marts.with_alerts(daily_df, thresholds).where(
            "alert_type IS NOT NULL"
        )
        stored_df = weather.read_alerts(store)
        assert_same_rows(stored_df, expected_df.select(stored_df.columns))


def test_batch_recomputes_only_affected_months(spark, store, caplog):
    weather.update_alerts(
        store,
        create_df(
            spark, "weather_daily", [day(offset, offset, 20) for offset in range(1000)]
        ),
        0,
    )
    with caplog.at_level("INFO", "mirante"):
        weather.update_alerts(
            store, create_df(spark, "weather_daily", [day(1000, 1000, 20)]), 1
        )
    assert "1 days arrived, 1 months were judged" in caplog.text


def test_window_input_is_limited_to_sites_in_batch(spark, store, monkeypatch):
    def spy(stored_months, *args):
        sites.extend(collect_rows(stored_months, "location_id"))
        return original_fn(stored_months, *args)

    weather.update_alerts(
        store,
        create_df(spark, "weather_daily", [day(1, 0, 20, site) for site in "abcd"]),
        0,
    )
    sites, original_fn = [], weather._months_in_reach
    monkeypatch.setattr(weather, "_months_in_reach", spy)
    weather.update_alerts(
        store,
        create_df(spark, "weather_daily", [day(2, 1, 20, site) for site in "ac"]),
        1,
    )
    weather.update_alerts(store, create_df(spark, "weather_daily", []), 2)
    assert sorted(sites) == [("a",), ("c",)]


def test_response_batch_is_parsed_only_during_first_write(spark, store, tmp_path):
    landing = LandingZone(tmp_path / "responses", "weather_payloads")
    landing.deliver(*(make_response(payload_id, 0, 20) for payload_id in range(5_000)))
    query = weather.start_collection(store, landing.source)
    query.awaitTermination()
    # One job writes the failed payloads, and each raw table needs a shuffle and a write. No extra job populates the cache.
    assert len(
        spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)
    ) == 1 + 2 * len(BLOCKS)


def test_ingestion_handles_edge_case_responses_across_crashes_and_replays(
    spark, store, tmp_path, monkeypatch
):
    landing = LandingZone(tmp_path / "responses", "weather_payloads")
    # Synthetic invalid responses.
    invalid_responses = [
        (7, "a", SENT_AT, None, None),
        (8, "a", SENT_AT, 200, None),
        (9, None, None, 200, ""),
    ]
    landing.deliver(
        make_response(1, 2, 20),
        make_response(1, 2, 20),
        make_response(2, 2, 21, site=None),
    )
    landing.deliver()
    landing.deliver(*invalid_responses)
    landing.deliver(
        make_response(3, 1, 10),
        make_response(2, 3, None, site=None),
        invalid_responses[0],
    )
    run_with_failure_and_replay(
        weather.start_collection, store, landing.source, monkeypatch, failing_step=2
    )

    store = Store(spark, store.path)
    for block, temperature_col in zip(
        BLOCKS, ["temperature_2m_max", "temperature_2m"], strict=True
    ):
        raw_df = collect.read_raw(store, block).select(
            "location_id", temperature_col, "latitude"
        )
        assert_same_rows(raw_df, [("a", 20, 1), (None, None, 2)])
    assert_same_rows(
        store.read(collect.FAILED_PAYLOADS).select("payload_id"), [(7,), (8,), (9,)]
    )
