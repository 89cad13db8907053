"""Queries that replay stored tables through the streaming jobs. Each writes to a new store and returns the result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from mirante.functions.dates import zoneless
from mirante.plans.safety.messages import read_routed
from mirante.plans.weather.collect import read_raw
from mirante.plans.weather.payloads import DAILY
from mirante.session import new_scratch_path
from mirante.sources.schemas import MESSAGES
from mirante.sources.store import Store
from mirante.sources.tables import read_table, repartition_for_parallelism
from mirante.streaming import safety, weather
from mirante.streaming.sources import FileSource


def collected_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the forecast responses into the raw tables and return the daily table."""
    store = Store.scratch(spark, "raw-weather")
    weather.start_collection(
        store, FileSource.replaying(spark, folder, "weather_payloads")
    ).awaitTermination()
    return read_raw(store, DAILY)


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the daily rows, updating alerts incrementally, and return the current alerts."""
    store = Store.scratch(spark, "alerts")
    weather.start_alerting(
        store, FileSource.replaying(spark, folder, "weather_daily")
    ).awaitTermination()
    return weather.read_alerts(store)


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the message log from the earliest offset and return the three routed tables."""
    store = Store.scratch(spark, "safety")
    safety.start_routing(
        store, FileSource.replaying(spark, folder, "safety_messages")
    ).awaitTermination()
    return read_routed(store).drop("msg_offset")


def appended_messages(
    spark: SparkSession,
    folder: str,
    started_at: datetime = datetime(2025, 3, 16),
    stopped_at: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Replay the log to a consumer that starts in append mode, stops, and then resumes from its checkpoint."""
    store = Store.scratch(spark, "safety")
    messages = read_table(spark, folder, "safety_messages")
    source = FileSource(new_scratch_path(spark, "replay-safety_messages"), MESSAGES)
    after_start, after_stop = (
        col("sent_at") >= zoneless(cutoff) for cutoff in (started_at, stopped_at)
    )

    def write_messages(time_filter: Column) -> None:
        repartition_for_parallelism(
            messages.where(time_filter), "msg_offset"
        ).write.mode("append").parquet(source.path)

    write_messages(~after_start)
    query = safety.start_routing(store, source, "append", interval="0 seconds")
    try:
        write_messages(after_start & ~after_stop)
        query.processAllAvailable()
    finally:
        query.stop()
    write_messages(after_stop)
    safety.start_routing(store, source, "append").awaitTermination()
    output_columns = ["ano", "mes", "uf", "tipo_crime", "vitimas", "ocorrencias"]
    return read_routed(store).select("target", "id", "msg_offset", *output_columns)


def distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log and return records deduplicated by content, with their occurrence counts."""
    store = Store.scratch(spark, "safety")
    safety.start_deduplication(
        store, FileSource.replaying(spark, folder, "safety_messages")
    ).awaitTermination()
    output_columns = [
        "resource_id",
        "granularidade",
        "ano",
        "mes",
        "uf",
        "municipio",
        "tipo_crime",
        "ocorrencias",
    ]
    return safety.read_distinct_records(store).select(
        "msg_offset", "id", *output_columns, "copies"
    )


def message_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log and return message counts per topic and hour."""
    store = Store.scratch(spark, "safety")
    safety.start_counting(
        store, FileSource.replaying(spark, folder, "safety_messages")
    ).awaitTermination()
    return store.read(safety.COUNTERS)


def ingested_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the producer and consumer end to end and return a reconciliation of sent and stored records."""
    return safety.ingest_catalogs(spark, folder, new_scratch_path(spark, "safety"))
