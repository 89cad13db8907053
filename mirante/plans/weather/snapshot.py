"""Incremental SCD Type 2 snapshot of daily weather. Each run adds a version for every new or changed record."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from mirante.functions.dates import zoneless
from mirante.operators.keyed import last_write_wins
from mirante.plans.weather.staging import DAY_KEY, latest_copies
from mirante.sources.schemas import COORDINATES, DAILY_VARIABLES
from mirante.sources.store import Store, Table

log = logging.getLogger(__name__)

_TRACKED_COLUMNS = {**COORDINATES, **DAILY_VARIABLES}


def _merge_versions(rows: DataFrame) -> DataFrame:
    """Keep the latest write of each version, partitioned by ``DAY_KEY`` so the snapshot join needs no extra shuffle.

    A run writes at most two rows per key regardless of source duplicates, so hot keys cannot skew the partitions.
    """
    return last_write_wins(*DAY_KEY, "valid_from")(rows.repartition(*DAY_KEY))


SNAPSHOT = Table(
    "daily_snapshot",
    {
        "location_id": "string",
        "obs_date": "date",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "copy_id": "bigint",
        **_TRACKED_COLUMNS,
    },
    merge=_merge_versions,
)


def update_snapshot(store: Store, source: DataFrame, run_at: datetime) -> int:
    """Merge the latest record per site and date into the snapshot; return the number of versions opened or closed.

    Only those versions are written, and they are published atomically. Runs must be in chronological order.
    Rerunning with the same ``run_at`` corrects the versions that the run opened.
    """
    if (
        last_run := store.progress.get(SNAPSHOT.name)
    ) and run_at < datetime.fromisoformat(last_run):
        raise ValueError(f"The snapshot already has a run at {last_run}")
    run_ts = zoneless(run_at)
    null_ts = lit(None).cast("timestamp_ntz")
    version_columns = ["valid_from", "valid_to", "copy_id", *_TRACKED_COLUMNS]
    open_versions = (
        store.read(SNAPSHOT)
        .where("valid_to IS NULL")
        .select(*DAY_KEY, struct(version_columns).alias("open"))
    )
    joined = (
        latest_copies(source)
        .withColumns({"valid_from": run_ts, "valid_to": null_ts})
        .join(open_versions, DAY_KEY, "left")
    )

    is_changed = struct(*_TRACKED_COLUMNS) != struct(
        *(f"open.{name}" for name in _TRACKED_COLUMNS)
    )
    closed_version = when(
        col("open.valid_from") < run_ts, col("open").withField("valid_to", run_ts)
    )
    changes = joined.where(isnull("open") | is_changed).select(
        *DAY_KEY, inline(array_compact(array(struct(version_columns), closed_version)))
    )
    written_count = store.publish(
        append={SNAPSHOT: changes}, progress={SNAPSHOT.name: run_at.isoformat()}
    )[SNAPSHOT]
    log.info("The snapshot of %s opened or closed %d versions", run_at, written_count)
    return written_count
