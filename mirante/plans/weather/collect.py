"""Upsert forecast API responses into the raw daily and hourly tables, with one row per location and date or hour."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from mirante.functions.dates import year_month
from mirante.operators.keyed import last_write_wins
from mirante.plans.weather.payloads import (
    BLOCKS,
    DAILY,
    Block,
    flatten,
    parse_payloads,
    cast_to_declared_types,
)
from mirante.plans.weather.staging import latest_copies
from mirante.session import materialize
from mirante.sources.schemas import Schema
from mirante.sources.store import LOAD_ID, Store, Table
from mirante.sources.tables import repartition_for_parallelism

log = logging.getLogger(__name__)

LOOKBACK_DAYS = {"once": 7, "scheduled": 2}

# Sort key for arrival order. Each raw row stores this value for its first and last record, so upserts are
# idempotent and independent of how the payloads are batched or ordered.
_ARRIVAL_TYPE = "struct<extracted_at:timestamp_ntz,payload_id:bigint,position:int>"


def _build_raw_schema(block: Block) -> Schema:
    key_schema = {"location_id": "string", block.time_column: block.time_type}
    return {
        **key_schema,
        **block.site,
        **block.variables,
        "extracted_at": "timestamp_ntz",
    }


def _with_arrival(records: DataFrame) -> DataFrame:
    arrival_order = struct("extracted_at", "payload_id", "position")
    return records.withColumns(
        {"first_seen": arrival_order, "last_seen": arrival_order}
    )


def _merge_by_key(
    rows: DataFrame,
    block: Block,
    recency: Sequence[str] = ("last_seen",),
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, taking site fields from the earliest record and weather variables from the latest."""
    return (
        rows.groupBy(*block.key, *apart_by)
        .agg(
            min_by(struct(*block.site, "first_seen"), "first_seen").alias("first"),
            max_by(
                struct(*block.variables, "extracted_at", "last_seen"), struct(*recency)
            ).alias("last"),
        )
        .select(*block.key, *apart_by, "first.*", "last.*")
    )


def _align_row_versions(rows: DataFrame, block: Block) -> DataFrame:
    """Propagate each key's earliest site fields to all its versions and flag the latest version with ``is_last``."""
    key_window = Window.partitionBy(*block.key)
    preserved_columns = [*block.site, "first_seen"]
    earliest_values = min_by(struct(*preserved_columns), "first_seen").over(key_window)
    is_last = col("last_seen") == F.max("last_seen").over(key_window)
    return (
        rows.withColumns({"first": earliest_values, "is_last": is_last})
        .drop(*preserved_columns)
        .select("*", "first.*")
        .drop("first")
    )


def _with_year_month(rows: DataFrame, block: Block) -> DataFrame:
    return rows.withColumn("year_month", year_month(block.time_column))


def build_raw_rows(
    parsed_payloads: DataFrame, block: Block, **apart_by: Column
) -> DataFrame:
    """Build raw table rows from parsed payloads, deduplicated by key and any ``apart_by`` columns.

    With ``apart_by``, a key can have several versions. They share the site fields of its earliest record, and
    ``is_last`` flags the version that belongs in the raw table.
    Timestamp parsing is expensive, so it runs after deduplication.
    """
    records = _with_arrival(flatten(parsed_payloads, block)).withColumns(apart_by)
    rows = _merge_by_key(records, block, apart_by=list(apart_by))
    if apart_by:
        rows = _align_row_versions(rows, block)
    return _with_year_month(cast_to_declared_types(rows, block), block)


def _merge_upserts(rows: DataFrame, block: Block) -> DataFrame:
    return _with_year_month(
        _merge_by_key(rows, block, recency=("last_seen", LOAD_ID)), block
    )


RAW_TABLES = {
    block: Table(
        f"raw_{block.name}",
        {
            **_build_raw_schema(block),
            "first_seen": _ARRIVAL_TYPE,
            "last_seen": _ARRIVAL_TYPE,
            "year_month": "string",
        },
        partition_by=("year_month",),
        merge=partial(_merge_upserts, block=block),
    )
    for block in BLOCKS
}
FAILED_PAYLOADS = Table(
    "failed_payloads",
    {
        "payload_id": "bigint",
        "location_id": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "reason": "string",
    },
    merge=last_write_wins("payload_id"),
)


def preview_raw_table(payloads: DataFrame, block: Block) -> DataFrame:
    """Build the raw table from ``payloads`` alone, without persisting it."""
    return build_raw_rows(
        parse_payloads(repartition_for_parallelism(payloads, "payload_id"), [block]),
        block,
    ).select(*_build_raw_schema(block))


def failed_payloads(parsed_payloads: DataFrame) -> DataFrame:
    """Return the invalid payloads with their failure reasons."""
    return parsed_payloads.where("reason IS NOT NULL").select(*FAILED_PAYLOADS.schema)


def read_raw(store: Store, block: Block) -> DataFrame:
    """Read a raw table, excluding its internal metadata columns."""
    return store.read(RAW_TABLES[block]).select(*_build_raw_schema(block))


def materialize_parsed_payloads(
    payloads: DataFrame, blocks: Sequence[Block] = BLOCKS
) -> DataFrame:
    """Parse and materialize the payloads so that each downstream step reads only the block it needs."""
    return materialize(
        parse_payloads(repartition_for_parallelism(payloads, "payload_id"), blocks)
    )


def ingest_payloads(
    store: Store, payloads: DataFrame, blocks: Sequence[Block] = BLOCKS
) -> dict[str, int]:
    """Upsert payloads into the raw tables, record failures and return the number of rows written per table."""
    return upsert_parsed(store, materialize_parsed_payloads(payloads, blocks), blocks)


def ingest_new_payloads(store: Store, payloads: DataFrame) -> dict[str, int]:
    """Ingest payloads incrementally, using ``payload_id`` as the high-water mark."""
    if (last_ingested_id := store.progress.get("last_payload")) is not None:
        payloads = payloads.where(col("payload_id") > last_ingested_id)
    (max_payload_id,) = payloads.agg(F.max("payload_id")).first()
    if max_payload_id is None:
        return {}
    return upsert_parsed(
        store,
        materialize_parsed_payloads(payloads),
        progress={"last_payload": max_payload_id},
    )


def upsert_parsed(
    store: Store,
    parsed_payloads: DataFrame,
    blocks: Sequence[Block] = BLOCKS,
    progress: Mapping[str, int] | None = None,
) -> dict[str, int]:
    """Upsert parsed payloads and commit ``progress`` with them. The input is scanned once per target table."""
    return _publish(
        store,
        parsed_payloads,
        {block: build_raw_rows(parsed_payloads, block) for block in blocks},
        progress,
    )


def get_ingestion_period(
    mode: str,
    start: date | None = None,
    end: date | None = None,
    today: date | None = None,
) -> tuple[date, date]:
    """Return the inclusive date range to load for mode 'once', 'scheduled' or 'backfill'."""
    if mode in LOOKBACK_DAYS:
        today = today or date.today()
        return today - timedelta(days=LOOKBACK_DAYS[mode]), today
    if mode != "backfill":
        raise ValueError(f"Unknown collection mode: {mode}")
    if start is None or end is None or start > end:
        raise ValueError(
            "A backfill needs a start date and an end date that is not before it"
        )
    return start, end


def reload_period(
    store: Store,
    payloads: DataFrame,
    period: tuple[date, date],
    blocks: Sequence[Block] = BLOCKS,
) -> dict[Block, DataFrame]:
    """Reload ``period`` and return the upserted rows, each with an ``outcome`` of 'inserted' or 'updated'.

    Unlike in regular ingestion, incoming payloads overwrite stored weather variables even if the stored data is
    newer. Existing rows keep their site fields. Only the monthly partitions that overlap the period are read.
    """
    partition_filter = col("year_month").between(
        *(year_month(lit(day)) for day in period)
    )
    parsed_payloads = materialize_parsed_payloads(payloads, blocks)
    changes = {}
    for block in blocks:
        in_period = col(block.time_column).cast("date").between(*period)
        existing = store.read(RAW_TABLES[block], where=partition_filter & in_period)
        changes[block] = materialize(
            _prioritise_incoming(
                existing, build_raw_rows(parsed_payloads, block).where(in_period), block
            )
        )
    _publish(store, parsed_payloads, changes)
    return changes


def backfill(
    store: Store,
    payloads: DataFrame,
    period: tuple[date, date],
    blocks: Sequence[Block] = BLOCKS,
) -> dict[Block, DataFrame]:
    """Reload a period and compact the raw tables, since a long backfill touches too many rows to merge on read."""
    changes = reload_period(store, payloads, period, blocks)
    for block in blocks:
        store.compact(RAW_TABLES[block])
    return changes


def bootstrap_raw_daily(store: Store, history: DataFrame) -> None:
    """Seed the raw daily table, if it does not exist, with the latest version of each row in an append-only history."""
    latest_records = latest_copies(history).withColumns(
        {"payload_id": lit(None), "position": lit(None)}
    )
    store.seed(
        {RAW_TABLES[DAILY]: _with_year_month(_with_arrival(latest_records), DAILY)}
    )


def _prioritise_incoming(
    existing: DataFrame, incoming: DataFrame, block: Block
) -> DataFrame:
    """Give incoming rows merge precedence: raise ``last_seen`` to at least the stored value, as ties go to the later write."""
    preserved_columns = [*block.site, "first_seen"]
    existing_values = existing.select(
        *block.key, struct(*preserved_columns, "last_seen").alias("stored")
    )
    is_new = isnull("stored")
    return (
        incoming.join(existing_values, block.key, "left")
        .withColumns(
            {
                name: when(is_new, col(name)).otherwise(col(f"stored.{name}"))
                for name in preserved_columns
            }
        )
        .withColumn("last_seen", greatest("last_seen", "stored.last_seen"))
        .withColumn("outcome", when(is_new, "inserted").otherwise("updated"))
        .drop("stored")
    )


def _publish(
    store: Store,
    parsed_payloads: DataFrame,
    rows_by_block: dict[Block, DataFrame],
    progress: Mapping[str, int] | None = None,
) -> dict[str, int]:
    upserts = {RAW_TABLES[block]: rows for block, rows in rows_by_block.items()}
    # Run this write first to populate the micro-batch cache. Concurrent writes on a cold cache would each try to
    # populate it, parsing the same payloads on different executors.
    staged_failures = store.write(FAILED_PAYLOADS, failed_payloads(parsed_payloads))
    rows_written = store.publish(
        append={**upserts, FAILED_PAYLOADS: staged_failures}, progress=progress
    )
    row_counts = {table.name: count for table, count in rows_written.items()}
    log.info("Weather rows loaded: %s", row_counts)
    return row_counts
