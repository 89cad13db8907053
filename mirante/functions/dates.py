"""Helpers for durations, calendar attributes and Portuguese month names, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    hour,
    lit,
    lower,
    substring_index,
    timestamp_add,
    translate,
    unix_micros,
)

from mirante.functions.columns import ColumnOrName, as_column, decode
from mirante.functions.numbers import extract_integer

# Portuguese month names in calendar order.
MONTH_NAMES = tuple(
    "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()
)
MONTH_BY_NAME = {name: number for number, name in enumerate(MONTH_NAMES, 1)}
MONTH_BY_ABBREVIATION = {name[:3]: number for name, number in MONTH_BY_NAME.items()}


def zoneless(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC, the convention used by all tables."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), zoneless(datetime(1970, 1, 1))
    )


def utc_now() -> Column:
    """Return the current query's start time as ``timestamp_ntz`` in UTC."""
    return as_utc(current_timestamp())


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the unrounded number of hours between two ``timestamp_ntz`` values."""
    return seconds_between(start, end).cast("double") / 3600


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would shift times that fall in a DST gap."""
    midnight = as_column(moment).cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(moment), midnight)


def format_iso_seconds(moment: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` as yyyy-MM-ddTHH:mm:ss."""
    return translate(
        substring_index(as_column(moment).cast("string"), ".", 1), " ", "T"
    )


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as yyyy-MM."""
    return substring_index(as_column(date_col).cast("date").cast("string"), "-", 2)


def month_number(text: ColumnOrName) -> Column:
    """Map a Portuguese month name or three-letter abbreviation to its number, ignoring case; null if unrecognised."""
    return decode(lower(text), MONTH_BY_NAME | MONTH_BY_ABBREVIATION)


def month_name(number: ColumnOrName) -> Column:
    """Return the capitalised Portuguese name for a month number, or null if the number is invalid."""
    return decode(
        number, {month: name.capitalize() for name, month in MONTH_BY_NAME.items()}
    )


def extract_first_year(text: ColumnOrName) -> Column:
    """Extract the first year from 2000 to 2099 found anywhere in ``text``, or null if there is none."""
    return extract_integer(text, "(20[0-9]{2})")
