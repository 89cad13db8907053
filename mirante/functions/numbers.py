"""Numbers read from text, and averages that are exact before they are rounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, rint, try_divide, when

from mirante.functions.columns import ColumnOrName, array_first
from mirante.functions.text import extract_all


def extract_integer(text: ColumnOrName, pattern: str) -> Column:
    """The integer that the pattern's group captures at its first match; null without a match or on overflow."""
    # regexp_extract would give '' without a match, and a cast that fails costs an exception per row.
    return array_first(extract_all(text, pattern)).try_cast("int")


def plain_integer(text: ColumnOrName) -> Column:
    """The value of a text of 1 to 9 ASCII digits, else null."""
    return extract_integer(text, r"\A([0-9]{1,9})\z")


def round_decimal(value: Column, scale: int, precision: int = 10) -> Column:
    """A decimal ``value`` at ``scale`` places, halves going away from zero."""
    return value.cast(f"decimal({precision},{scale})")


def round_to_int(value: Column) -> Column:
    """A double as an int, halves going away from zero; null if it does not fit."""
    # Rounding a double goes through its text, so whole values skip it.
    return when(value == rint(value), value).otherwise(F.round(value)).try_cast("int")


def exact_mean(value: ColumnOrName, scale: int) -> Column:
    """The mean of a decimal column at ``scale`` places.

    ``avg`` keeps only four extra places, so rounding its result again can be off by one in the last place.
    Dividing the sum by the count keeps about twenty.
    """
    return round_decimal(try_divide(F.sum(value), count(value)), scale)


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """The integer nearest to a ratio of integers, halves going away from zero; ``divisor`` is positive."""
    half_step = when(dividend < 0, -divisor).otherwise(divisor)
    return call_function("div", 2 * dividend + half_step, 2 * divisor)
