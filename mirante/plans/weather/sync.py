"""Incremental sync of raw rows to an append-only history table, using ``extracted_at`` as the cursor."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mirante.functions.dates import zoneless
from mirante.sources.store import Store, Table
from mirante.sources.tables import create_literal_df

log = logging.getLogger(__name__)

HISTORY = Table("daily_history")
SYNC_RUNS = Table(
    "sync_runs",
    {
        "target": "string",
        "sync_run": "int",
        "rows": "bigint",
        "cursor": "timestamp_ntz",
    },
)


def filter_after_cursor(
    store: Store, source: DataFrame, target: Table = HISTORY
) -> DataFrame:
    """Return source rows extracted after the cursor of ``target``, or all rows if it has no cursor yet."""
    cursor = store.progress.get(target.name, {}).get("cursor")
    return (
        source.where(col("extracted_at") > zoneless(datetime.fromisoformat(cursor)))
        if cursor
        else source
    )


def sync(store: Store, source: DataFrame, target: Table = HISTORY) -> int:
    """Append rows newer than the cursor, with all source columns plus ``sync_run``, and return the row count.

    The rows, cursor and run log entry are published atomically, so no row is synced twice. Late-arriving rows
    with ``extracted_at`` at or before the cursor are never synced.
    """
    previous_state = store.progress.get(target.name, {"run": 0, "cursor": None})
    run_number = previous_state["run"] + 1
    batch = store.write(
        target,
        filter_after_cursor(store, source, target).withColumn(
            "sync_run", lit(run_number)
        ),
    )
    # Derive the cursor from the written data, so it is correct even if the source has changed since the write.
    (max_extracted_at,) = store.read_back(batch).agg(F.max("extracted_at")).first()
    cursor = (
        max_extracted_at.isoformat() if max_extracted_at else previous_state["cursor"]
    )
    log_entry = create_literal_df(
        store.spark,
        SYNC_RUNS.schema,
        [(target.name, run_number, batch.row_count, cursor)],
    )
    store.publish(
        append={target: batch, SYNC_RUNS: log_entry},
        progress={target.name: {"run": run_number, "cursor": cursor}},
    )
    log.info(
        "Sync run %d copied %d rows to %s", run_number, batch.row_count, target.name
    )
    return batch.row_count
