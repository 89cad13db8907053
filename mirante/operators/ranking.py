"""Row numbering and top-k queries that avoid sorting a whole table in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from mirante.functions.columns import ColumnOrName
from mirante.session import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def shuffle_before_sort(rows: DataFrame) -> DataFrame:
    """Add a shuffle boundary so that sorting a small but expensive DataFrame does not recompute it.

    A global sort reads its input twice, first to sample it. With this boundary it rereads the shuffle files instead
    of rerunning the upstream stage.
    """
    return rows.hint("rebalance")


def get_max_or_zero(rows: DataFrame, name: str) -> int:
    """Return the maximum of an integer column, or 0 if it has no non-null values."""
    return rows.agg(F.max(name)).first()[0] or 0


def number_rows(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName] = (),
    after: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive row numbers, optionally in ``order``, from 1 or following the maximum ``name`` in ``after``.

    Rows are numbered within each partition, then offset by the row counts of the preceding partitions; only those
    counts, one per partition, are collected. The result is materialized, so the numbers are stable when an executor
    is lost or the DataFrame is reused.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    row_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    indexed_df = materialize(
        rows.withColumns({"_partition": spark_partition_id(), "_row": row_in_partition})
    )

    size_by_partition = dict(indexed_df.groupBy("_partition").count().collect())
    sizes = (
        size_by_partition.get(index, 0)
        for index in range(max(size_by_partition, default=0))
    )
    start = 1 if after is None else get_max_or_zero(after, name) + 1
    offsets = from_json(
        lit(json.dumps(list(accumulate(sizes, initial=start)))), "array<bigint>"
    )
    return indexed_df.withColumn(name, get(offsets, "_partition") + col("_row")).drop(
        "_partition", "_row"
    )


def top_rows(rows: DataFrame, limit: int, order: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``limit`` rows with ``rank_no`` as the first column. Each partition emits only its local top-k."""
    rank = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(rank.alias("rank_no"), "*")


def top_rows_per_group(
    rows: DataFrame, group_col: str, limit: int, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``limit`` rows per group, with ``rank_no``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    other_columns = [name for name in rows.columns if name != group_col]
    return rows.select(group_col, rank.alias("rank_no"), *other_columns).where(
        col("rank_no") <= limit
    )
