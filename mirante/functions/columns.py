"""Column helpers for predicates, small lookup tables and arrays."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    flatten,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    try_element_at,
    when,
    zip_with,
)

ColumnOrName = Column | str

Condition = Column | str
"""A boolean column or a SQL predicate, as accepted by ``DataFrame.where``."""


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a column; return a column unchanged."""
    return col(value) if isinstance(value, str) else value


def _as_predicate(condition: Condition) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def any_of(conditions: Iterable[Condition]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, map(_as_predicate, conditions), lit(False))


def classify(conditions: Mapping[Any, Condition], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    (first_label, first_condition), *remaining = conditions.items()
    case_expr = when(_as_predicate(first_condition), first_label)
    for label, condition in remaining:
        case_expr = case_expr.when(_as_predicate(condition), label)
    return case_expr.otherwise(otherwise)


def decode(code: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``code`` in a small literal map; return null if the key is missing."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, code)


def position_in(value: ColumnOrName, choices: Sequence[Any]) -> Column:
    """Return the 1-based position of ``value`` in the literal ``choices``, or 0 if not found."""
    return array_position(lit(list(choices)), as_column(value)).cast("int")


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once even if ``func`` references it repeatedly."""
    return transform(array(expr), func)[0]


def array_first(items: ColumnOrName) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return get(items, 0)


def array_last(items: ColumnOrName) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return try_element_at(items, lit(-1))


def slice_from(items: ColumnOrName, position: Column | int) -> Column:
    """Slice an array from the 1-based ``position`` to the end."""
    return F.slice(items, position, size(items))


def length_of(items: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0))


def fill_forward(items: Column) -> Column:
    """Forward-fill nulls in an array with the previous non-null value. Runs in linear time without a shuffle."""

    def fill_nulls(values: Column) -> Column:
        starts = array_compact(
            transform(values, lambda value, i: when(value.isNotNull() | (i == 0), i))
        )
        ends = array_append(slice_from(starts, 2), size(values))
        runs = zip_with(
            starts,
            ends,
            lambda start, end: array_repeat(get(values, start), end - start),
        )
        return flatten(array_compact(runs))

    return bind_once(items, fill_nulls)
