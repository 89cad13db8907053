"""Slowly changing dimensions (SCD): apply a batch of changes at once, with the same result as sequential updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from mirante.operators.lookup import join_lookup
from mirante.operators.ranking import top_rows_per_group
from mirante.operators.sequence import KeyWindow, apply_key_window

# Subsets of the two tracked attributes are encoded as a bitmask: 1 for the first, 2 for the second.
_BOTH_ATTRIBUTES_MASK = 3


def _attribute_mask(has_first: Column, has_second: Column) -> Column:
    return when(has_first, 1).otherwise(0) + when(has_second, 2).otherwise(0)


def _value_range(min_value: Column, max_value: Column) -> Column:
    """Return ``[min_value, max_value]``, or null if ``min_value`` is null.

    A key may have several current versions. A value differs from at least one of them unless it equals both bounds.
    """
    return when(min_value.isNotNull(), array(min_value, max_value))


def get_scd2_changes(
    current: DataFrame,
    changes: DataFrame,
    key: str,
    order_col: str,
    tracked: tuple[str, str],
    effective_date_col: str,
) -> DataFrame:
    """Return the changes that create a new SCD Type 2 version of a key in ``current``.

    A change creates a version if either of the two ``tracked`` attributes differs from the version current at that
    point; a null on either side does not count as a difference. The result adds ``is_last`` and ``closed_on``, the
    date of the key's next effective change.

    The current version depends on all earlier changes, but no row-by-row replay is needed. A non-null attribute in the
    current version always equals the last non-null value received for it, so only changes that differ from that value
    are candidates. A candidate is skipped only if the current version is null in that attribute. It is a *definite*
    change if it differs in both attributes, or follows a candidate with no nulls that differed in another set of
    attributes. Any other candidate takes effect if it differs in the same attribute as the latest definite change.
    """
    range_columns = dict(zip(("_first", "_second"), tracked, strict=True))
    # Union the stored state in as a row with a null ``order_col``, so it sorts first and is forward-filled to the
    # key's changes. A join would send all changes for a key to a single task.
    stored = current.groupBy(key).agg(
        *(
            _value_range(F.min(attribute), F.max(attribute)).alias(name)
            for name, attribute in range_columns.items()
        )
    )
    incoming = changes.withColumns(
        {
            name: _value_range(col(attribute), col(attribute))
            for name, attribute in range_columns.items()
        }
    )
    timeline = incoming.unionByName(stored, allowMissingColumns=True).where(
        isnotnull(key)
    )

    first = col("_first")
    second = col("_second")
    diff_mask = col("_departs")
    non_null_mask = _attribute_mask(first.isNotNull(), second.isNotNull())
    diff_mask_expr = _attribute_mask(
        first != col("_last_first"), second != col("_last_second")
    )
    prev_has_no_nulls = coalesce("_last_filled", "_stored") == _BOTH_ATTRIBUTES_MASK
    is_definite = (diff_mask == _BOTH_ATTRIBUTES_MASK) | (
        prev_has_no_nulls & (diff_mask != coalesce("_last_departs", "_stored"))
    )

    def filter_effective_changes(df: DataFrame, window: KeyWindow) -> DataFrame:
        df = window.before(
            df,
            _stored=when(isnull(order_col), non_null_mask),
            _last_first=first,
            _last_second=second,
        )
        df = df.withColumn("_departs", diff_mask_expr).where(
            "_stored > 0 AND _departs > 0"
        )
        df = window.before(df, _last_departs=diff_mask, _last_filled=non_null_mask)
        df = window.before(df, _last_certain=when(is_definite, diff_mask))
        df = df.where(is_definite | (diff_mask == coalesce("_last_certain", "_stored")))
        return window.after(df, _next=struct(effective_date_col))

    return apply_key_window(
        timeline,
        [key],
        [order_col],
        filter_effective_changes,
        sized_by=changes.where(isnotnull(key)),
    ).select(
        *changes.columns,
        isnull("_next").alias("is_last"),
        col("_next")[effective_date_col].alias("closed_on"),
    )


def apply_scd3_changes(
    dimension: DataFrame,
    changes: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    previous_col: str,
) -> DataFrame:
    """Apply SCD Type 3 updates: each change to ``value_col`` moves the old value to ``previous_col``.

    Null is treated as a regular value. Only the two most recent distinct values per key can affect the result, so the
    changes are reduced to those first.
    """
    distinct_values = changes.groupBy(key, value_col).agg(
        F.max(order_col).alias("_sent")
    )
    latest_values = (
        top_rows_per_group(distinct_values, key, 2, [desc("_sent")])
        .groupBy(key)
        .agg(
            count("*").alias("_values"),
            min_by(value_col, "rank_no").alias("_final"),
            max_by(value_col, "rank_no").alias("_earlier"),
        )
    )
    stored_value = col(value_col)
    final_value = col("_final")
    value_count = col("_values")
    new_previous = (
        when(value_count == 2, col("_earlier"))
        .when((value_count == 1) & ~final_value.eqNullSafe(stored_value), stored_value)
        .otherwise(col(previous_col))
    )
    updates = {
        value_col: when(value_count > 0, final_value).otherwise(stored_value),
        previous_col: new_previous,
    }
    return (
        join_lookup(dimension, latest_values, key)
        .withColumns(updates)
        .select(dimension.columns)
    )


def build_snapshot_versions(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tracked: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Keep snapshots that differ from the key's previous one, adding ``version_no``, ``valid_from`` and ``valid_to``.

    Comparisons are null-safe. Each key must have one row per ``timestamp_col`` value. For ``sized_by``, see
    ``apply_key_window``.
    """
    state = struct(*tracked)

    def assign_versions(snapshots: DataFrame, window: KeyWindow) -> DataFrame:
        changes = (
            window.before(snapshots, _before=state)
            .where(~state.eqNullSafe(col("_before")))
            .drop("_before")
        )
        return window.after(
            window.number(changes, "version_no"), valid_to=col(timestamp_col)
        )

    versions = apply_key_window(df, keys, [timestamp_col], assign_versions, sized_by)
    return versions.select(
        *df.columns, "version_no", col(timestamp_col).alias("valid_from"), "valid_to"
    )
