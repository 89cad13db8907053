"""Consumers of the public-safety message log."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unhex
from pyspark.sql.streaming import StreamingQuery

from mirante.functions.dates import hour_start
from mirante.operators.keyed import first_per_key, last_write_wins
from mirante.plans.safety.messages import (
    ACCEPTED,
    MALFORMED,
    MESSAGE_SCHEMA,
    MISSING_ID,
    ROUTED_TABLES,
    accepted,
    content_hash,
    decode_messages,
    read_routed,
    with_target,
)
from mirante.plans.safety.producer import MESSAGE_LOG, publish_records
from mirante.plans.safety.totals import reconcile
from mirante.session import cached
from mirante.sources.store import Store, Table
from mirante.sources.tables import read_table
from mirante.streaming.runner import start_stream, state_partitions
from mirante.streaming.sources import FileSource, KafkaSource

log = logging.getLogger(__name__)

MODES = ("initial", "append")

DISTINCT_RECORDS = Table(
    "distinct_records",
    {"msg_offset": "bigint", **MESSAGE_SCHEMA, "content_id": "binary"},
    merge=lambda df: first_per_key(df, ["content_id"], ["msg_offset"]),
)
RECORD_OCCURRENCES = Table(
    "record_sightings",
    {"msg_offset": "bigint", "content_id": "binary"},
    merge=lambda df: df.select("msg_offset", "content_id").distinct(),
)

_VALIDATION_STATUSES = (ACCEPTED, MALFORMED, MISSING_ID)
COUNTERS = Table(
    "message_counters",
    {
        "topic": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(("received", *_VALIDATION_STATUSES), "bigint"),
    },
    merge=last_write_wins("topic", "hour_start"),
)

# Counts are partially aggregated before the shuffle, so a few state store partitions are enough at any volume.
COUNTER_PARTITIONS = 8

Source = FileSource | KafkaSource


def _parse_valid_messages(stream: DataFrame) -> DataFrame:
    """Return the fields and offset of each valid message.

    Message counts by validation status are reported as observed metrics in each batch's progress.
    """
    decoded = decode_messages(stream.select("msg_offset", "msg_value"))
    return accepted(decoded.observe("messages", *_message_count_columns()))


def _message_count_columns() -> list[Column]:
    status_counts = (
        count_if(col("verdict") == status).alias(status)
        for status in _VALIDATION_STATUSES
    )
    return [count("*").alias("received"), *status_counts]


def start_routing(
    store: Store, source: Source, mode: str = "initial", interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts valid messages into the three routed tables by id and drops invalid ones.

    On the first run, 'initial' mode reads from the earliest offset, while 'append' mode skips the existing backlog.
    Later runs resume from the checkpoint.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown consumer mode: {mode}")
    first_run_mode = store.progress.get("routing_mode", mode)
    messages = (
        source.open_after_backlog(store)
        if first_run_mode == "append"
        else source.open(store.spark)
    )
    if "routing_mode" not in store.progress:
        store.publish(progress={"routing_mode": mode})
    return start_stream(
        with_target(_parse_valid_messages(messages)),
        store,
        "routing",
        partial(route_batch, store),
        interval,
    )


def route_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch of valid messages into the routed tables."""
    with cached(batch) as messages:
        message_count = messages.count()
        messages_by_table = {
            table: messages.where(col("target") == target)
            for target, table in ROUTED_TABLES.items()
        }
        row_counts = store.publish(
            append={table: table.merge(df) for table, df in messages_by_table.items()}
        )
    upsert_counts = {table.name: row_count for table, row_count in row_counts.items()}
    log.info(
        "Batch %d: %d valid messages; rows upserted: %s",
        batch_id,
        message_count,
        upsert_counts,
    )


def start_deduplication(
    store: Store, source: Source, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates messages by content hash, keeping the first and recording every occurrence.

    Duplicates can arrive arbitrarily late, so streaming state could never be evicted. Deduplication state is kept
    in the two output tables instead, and the cost of a batch depends only on its own messages.
    """
    records = _parse_valid_messages(source.open(store.spark)).withColumn(
        "content_id", unhex(content_hash())
    )
    return start_stream(
        records, store, "deduplication", partial(deduplicate_batch, store), interval
    )


def deduplicate_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Publish a micro-batch's distinct records and their occurrences."""
    with cached(batch) as records:
        row_counts = store.publish(
            append={
                table: table.merge(records)
                for table in (DISTINCT_RECORDS, RECORD_OCCURRENCES)
            }
        )
    log.info(
        "Batch %d: %d messages with %d contents",
        batch_id,
        row_counts[RECORD_OCCURRENCES],
        row_counts[DISTINCT_RECORDS],
    )


def read_distinct_records(store: Store) -> DataFrame:
    """Return one row per content hash, with its occurrence count in ``copies``. Redeliveries are not counted."""
    occurrence_counts = (
        store.read(RECORD_OCCURRENCES)
        .groupBy("content_id")
        .agg(count("*").alias("copies"))
    )
    return store.read(DISTINCT_RECORDS).join(occurrence_counts, "content_id")


def start_counting(
    store: Store, source: Source, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts received, accepted and rejected messages per topic and hour.

    Running totals are held in streaming state, one small row per topic and hour. Each batch upserts the full totals
    for the hours it updated, so replaying a batch is idempotent.
    """
    decoded = decode_messages(source.open(store.spark), fields=["id"])
    counts = decoded.groupBy("topic", hour_start("sent_at").alias("hour_start")).agg(
        *_message_count_columns()
    )
    with state_partitions(store.spark, COUNTER_PARTITIONS):
        return start_stream(
            counts,
            store,
            "counting",
            lambda batch, _: store.publish(append={COUNTERS: batch}),
            interval,
            "update",
        )


def ingest_catalogs(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish the open-data files in ``source``, consume the messages, and reconcile sent and stored records."""
    producer_store = Store(spark, f"{target}/producer")
    consumer_store = Store(spark, f"{target}/consumer")
    publish_records(producer_store, read_table(spark, source, "portal_fetches"))
    start_routing(
        consumer_store, FileSource.of_appends(producer_store, MESSAGE_LOG)
    ).awaitTermination()
    sent_messages = decode_messages(
        producer_store.read(MESSAGE_LOG),
        fields=("id", "granularidade", "resource_id", "uf"),
    )
    return reconcile(sent_messages, read_routed(consumer_store))
