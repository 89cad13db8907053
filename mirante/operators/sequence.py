"""Per-key window functions that handle data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from mirante.functions.columns import ColumnOrName
from mirante.operators.keyed import hot_keys
from mirante.session import materialize

HOT_KEY_ROWS = 100_000
"""Row count above which a key is treated as hot and split across tasks."""

_SLICE = ["_key", "_slice"]


def _shift_ignore_nulls(
    shift_func: str, columns: Iterable[str], window: WindowSpec
) -> dict[str, Column]:
    """Build an IGNORE NULLS window expression for each column. ``shift_func`` is 'lag' or 'lead'."""
    return {
        name: expr(f"{shift_func}(`{name}`) IGNORE NULLS").over(window)
        for name in columns
    }


class KeyWindow:
    """Per-key operations over a standard window, which sorts each key in a single task."""

    def __init__(self, keys: Sequence[str], order: Sequence[ColumnOrName]):
        self._window = Window.partitionBy(*keys).orderBy(*order)

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return rows.withColumn(name, row_number().over(self._window))

    def before(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the previous non-null value of each expression within the key."""
        return self._nearest(rows.withColumns(exprs), "lag", list(exprs))

    def after(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the next non-null value of each expression within the key."""
        return self._nearest(rows.withColumns(exprs), "lead", list(exprs))

    def _nearest(
        self, rows: DataFrame, shift_func: str, columns: list[str]
    ) -> DataFrame:
        return rows.withColumns(_shift_ignore_nulls(shift_func, columns, self._window))


class _SlicedKeyWindow(KeyWindow):
    """A ``KeyWindow`` that produces the same results for keys range-partitioned into slices.

    Each slice is its own window partition. Values needed from other slices come from a summary with one row per
    key and slice. It has at most one row per hot key plus one per shuffle partition, so it is safe to broadcast.
    """

    def __init__(self, order: Sequence[ColumnOrName]):
        super().__init__(_SLICE, order)
        self._position = struct(*order)
        self._across_slices = Window.partitionBy("_key").orderBy("_slice")

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        rows = materialize(rows)
        rows_before = F.sum("count").over(self._across_slices) - col("count")
        offsets_df = (
            rows.groupBy(_SLICE).count().select(*_SLICE, rows_before.alias("_offset"))
        )
        joined_df = super().number(rows, name).join(broadcast(offsets_df), _SLICE)
        return joined_df.withColumn(
            name, (col(name) + col("_offset")).cast("int")
        ).drop("_offset")

    def _nearest(
        self, rows: DataFrame, shift_func: str, columns: list[str]
    ) -> DataFrame:
        rows = materialize(rows)
        agg_func = max_by if shift_func == "lag" else min_by
        boundary_aggs = (
            agg_func(name, when(isnotnull(name), self._position)).alias(name)
            for name in columns
        )
        boundaries_df = (
            rows.groupBy(_SLICE)
            .agg(*boundary_aggs)
            .withColumns(_shift_ignore_nulls(shift_func, columns, self._across_slices))
            .select(*_SLICE, struct(*columns).alias("_outside"))
        )
        joined_df = (
            super()
            ._nearest(rows, shift_func, columns)
            .join(broadcast(boundaries_df), _SLICE)
        )
        return joined_df.withColumns(
            {name: coalesce(name, f"_outside.{name}") for name in columns}
        ).drop("_outside")


def apply_key_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    transform: Callable[[DataFrame, KeyWindow], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform``, which filters rows and adds columns using a ``KeyWindow``, with skew handling.

    ``order`` lists ascending sort expressions that uniquely identify a row within its key. Null is a valid key.
    Rows are first counted per key: hot keys are range-partitioned into slices, and the rest use a standard window.
    If given, ``sized_by`` is counted instead. It should be cheaper to read and have at least as many rows per key.
    """
    hot_keys_df = hot_keys(rows if sized_by is None else sized_by, keys, HOT_KEY_ROWS)
    if hot_keys_df.isEmpty():
        return transform(rows, KeyWindow(keys, order))

    join_key = struct(*keys).alias("_key")
    hot_keys_df = broadcast(materialize(hot_keys_df.select(join_key)))
    keyed_df = rows.select("*", join_key)
    sliced_df = (
        keyed_df.join(hot_keys_df, "_key", "left_semi")
        .repartitionByRange("_key", *order)
        .withColumn("_slice", spark_partition_id())
    )
    non_skewed_df = transform(
        keyed_df.join(hot_keys_df, "_key", "left_anti").drop("_key"),
        KeyWindow(keys, order),
    )
    return non_skewed_df.unionByName(
        transform(sliced_df, _SlicedKeyWindow(order)).drop(*_SLICE)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number within each key, with skew handling."""
    return apply_key_window(
        rows, keys, order, lambda df, window: window.number(df, name)
    )
