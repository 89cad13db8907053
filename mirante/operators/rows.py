"""Narrow transformations that require no shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, posexplode, struct

from mirante.functions.columns import ColumnOrName


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown inlines a projected expression into every filter that references it. The optimizer does not
    inline through a generator, so these columns are computed once per row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def unnest(
    rows: DataFrame,
    array_col: ColumnOrName,
    value_col: str,
    pos_col: str,
    first: int = 1,
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with the element in ``value_col`` and its position in ``pos_col``."""
    return rows.select("*", posexplode(array_col).alias(pos_col, value_col)).withColumn(
        pos_col, col(pos_col) + first
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
