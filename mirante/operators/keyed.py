"""Key-based deduplication: compaction, upsert rules and insert-if-not-exists."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from mirante.functions.columns import ColumnOrName
from mirante.sources.store import LOAD_ID

BROADCAST_KEYS = 1_000_000
"""Maximum number of fixed-width keys to broadcast, amounting to tens of megabytes."""

HOT_KEYS = 10_000
"""Maximum number of keys treated as hot. Any other key accounts for less than 1/10,000 of the rows."""


def hot_keys(rows: DataFrame, keys: Sequence[str], row_threshold: int) -> DataFrame:
    """Return keys with more than ``row_threshold`` rows, limited to the top ``HOT_KEYS`` so they can be broadcast."""
    key_counts = rows.groupBy(*keys).count().where(col("count") > row_threshold)
    return key_counts.orderBy(desc("count"), *keys).limit(HOT_KEYS).drop("count")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order``.

    Spark plans this as a window group limit, which drops duplicates in each input partition before the shuffle. Each
    key therefore shuffles at most one row per partition, and unused columns are still pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def last_write_wins(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge rule that keeps the most recently loaded row for each key."""
    return lambda rows: first_per_key(rows, keys, [desc(LOAD_ID)])


def not_yet_stored(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    most_rows: int,
    day_key: str | None = None,
) -> DataFrame:
    """Anti-join ``incoming`` against a much larger ``stored`` table on numeric ``keys``.

    ``most_rows`` is a measured upper bound on the incoming row count. If it is small enough, the incoming keys are
    broadcast and the stored table is only scanned. Otherwise the keys of both sides are shuffled. If one key is a
    ``day_key``, whose cardinality is bounded by the calendar, stored days with no incoming rows are filtered out first.
    """
    keys = list(keys)
    existing_keys = stored.select(keys)
    if most_rows <= BROADCAST_KEYS:
        existing_keys = existing_keys.join(
            broadcast(incoming.select(keys)), keys, "left_semi"
        )
    elif day_key:
        existing_keys = existing_keys.join(
            broadcast(incoming.select(day_key).distinct()), day_key, "left_semi"
        )
    return incoming.join(existing_keys, keys, "left_anti")
