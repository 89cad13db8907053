"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes, ignores text after the first value, continues past some syntax
errors and reformats numbers that it reads as strings (``1.50`` becomes ``1.5``). These functions prevent that
without leaving the JVM.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from mirante.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    array_first,
    bind_once,
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
    # The default locale parses a quoted "1,5" as the decimal 15. de-CH has a decimal point and no comma separator.
    "locale": "de-CH",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NON_INTEGER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_INTEGER})*+)({_NUMBER})(?=\s*+[,}}\]])'
)
_MAY_HAVE_NON_INTEGER = r"[:,\[]\s*+(?:-0|-?[0-9]{1,18}+[0-9.eE][0-9.eE+-]*+)\s*+[,}\]]"

# The key is random so that crafted input cannot close the JSON envelope and inject another.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def json_object(text: ColumnOrName, fields: str, lenient: bool = False) -> Column:
    """Parse ``text`` into a struct of ``fields`` (DDL), or null if it is not a single well-formed JSON object.

    A type mismatch in any field also makes the result null; string fields accept any value. With ``lenient``, only
    the mismatched field is null, at the cost of a second pass that validates just the syntax.
    """
    if not lenient:
        return _parse_complete_value(text, fields)
    is_well_formed = _parse_complete_value(text, "any_member string").isNotNull()
    return when(is_well_formed, from_json(text, fields, _STRICT_OPTIONS))


def _parse_complete_value(text: ColumnOrName, fields: str) -> Column:
    """Parse ``text`` inside a JSON envelope that is valid only if ``text`` is exactly one complete value."""
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, problem string"

    def unwrap(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        return when(
            get(items, 1)[_SENTINEL] & parsed["problem"].isNull(),
            array_first(items).dropFields(_SENTINEL),
        )

    return bind_once(from_json(wrapped, schema, _STRICT_OPTIONS), unwrap)


def quote_lossy_numbers(text: ColumnOrName) -> Column:
    """Quote each number in JSON ``text`` that the parser would reformat or might reject as too long."""
    text = as_column(text)
    quoted = regexp_replace(text, _NEXT_NON_INTEGER, '$1"$2"')
    return when(text.rlike(_MAY_HAVE_NON_INTEGER), quoted).otherwise(text)


def has_grouping_separator(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains a grouping separator that ``json_object`` would ignore in a quoted decimal."""
    return any_of(
        as_column(text).contains(separator)
        for separator in ("\N{RIGHT SINGLE QUOTATION MARK}", r"\u2019")
    )


def row_as_json(keep_nulls: bool) -> Column:
    """Serialize all columns as one JSON object, with timestamps at microsecond precision."""
    ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {
        "timestampNTZFormat": ts_format,
        "timestampFormat": f"{ts_format}XXX",
        "ignoreNullFields": str(not keep_nulls),
    }
    return to_json(struct("*"), options)
