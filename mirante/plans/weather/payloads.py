"""Parse forecast API responses and flatten their parallel arrays into one record per location and time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    least,
    posexplode,
    when,
)

from mirante.functions.columns import classify
from mirante.functions.json import (
    has_grouping_separator,
    json_object,
    quote_lossy_numbers,
)
from mirante.operators.rows import evaluate_once
from mirante.sources.schemas import (
    COORDINATES,
    DAILY_VARIABLES,
    HOURLY_VARIABLES,
    Schema,
    to_ddl,
)

# Regex patterns for the API's date and local timestamp formats.
_TIME_PATTERNS = {
    "date": r"\A\d{4}-\d\d-\d\d\z",
    "timestamp_ntz": r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z",
}
_SITE_FIELDS = {**COORDINATES, "elevation": "decimal(7,2)", "timezone": "string"}


@dataclass(frozen=True, eq=False)
class Block:
    """Schema of a block of parallel arrays: its output time column, per-record site fields and weather variables."""

    name: str
    time_column: str
    time_type: str
    site: Schema
    variables: Schema

    @property
    def key(self) -> list[str]:
        """The key columns that identify a record."""
        return ["location_id", self.time_column]


DAILY = Block("daily", "obs_date", "date", COORDINATES, DAILY_VARIABLES)
HOURLY = Block("hourly", "observed_at", "timestamp_ntz", _SITE_FIELDS, HOURLY_VARIABLES)
BLOCKS = (DAILY, HOURLY)


def parse_payloads(
    payloads_df: DataFrame, blocks: Sequence[Block] = BLOCKS
) -> DataFrame:
    """Parse each payload's site fields and ``blocks``; ``reason`` holds the failure reason, or null if valid.

    Numbers are parsed directly at their column's scale, with exact half-up rounding (ties away from zero). Only bodies
    with a value that does not fit the schema are reparsed as strings, so that just the invalid value becomes null.
    """
    numeric_ddl = _build_body_ddl(numbers_as_text=False)
    string_ddl = _build_body_ddl(numbers_as_text=True)
    fallback = json_object(
        quote_lossy_numbers("body"), string_ddl, lenient=True
    ).try_cast(f"struct<{numeric_ddl}>")
    content = coalesce(
        when(~has_grouping_separator("body"), json_object("body", numeric_ddl)),
        fallback,
    )
    failure_reason = classify(
        {
            "no response": "http_status IS NULL",
            "error status": "http_status <> 200",
            "body is not a JSON object": "content IS NULL",
            "a variable has fewer values than there are times": _has_short_array(DAILY)
            | _has_short_array(HOURLY),
        }
    )
    return evaluate_once(
        payloads_df, content=when(col("http_status") == 200, content)
    ).select(
        "payload_id",
        "location_id",
        "fetched_at",
        "http_status",
        failure_reason.alias("reason"),
        *(f"content.{name}" for name in _SITE_FIELDS),
        *(f"content.{block.name}" for block in blocks),
    )


def flatten(parsed_df: DataFrame, block: Block) -> DataFrame:
    """Explode each valid payload's ``block`` into one record per array index, with ``payload_id`` and ``position``.

    Times remain strings. Each has only one valid representation, so records can be grouped before casting.
    """
    # arrays_zip pads empty arrays with nulls, but returns null if any input array is null.
    arrays = {
        name: coalesce(f"{block.name}.{name}", array())
        for name in ["time", *block.variables]
    }
    return (
        parsed_df.where("reason IS NULL")
        .withColumns(arrays)
        .select("*", posexplode(arrays_zip(*arrays)).alias("position", "reading"))
        .select(
            "location_id",
            *block.site,
            "reading.*",
            "fetched_at",
            "payload_id",
            "position",
        )
        .withColumnsRenamed({"time": block.time_column, "fetched_at": "extracted_at"})
    )


def cast_to_declared_types(records_df: DataFrame, block: Block) -> DataFrame:
    """Cast flattened records to the block's declared types, dropping rows whose time cannot be parsed."""
    value_casts = {
        name: _try_cast_column(name, data_type)
        for name, data_type in {**block.site, **block.variables}.items()
    }
    time_cast = {block.time_column: _try_cast_column("time", block.time_type)}
    parsed_time_df = evaluate_once(
        records_df.withColumnRenamed(block.time_column, "time"), **time_cast
    ).drop("time")
    return parsed_time_df.where(isnotnull(block.time_column)).withColumns(value_casts)


def _build_body_ddl(numbers_as_text: bool) -> str:
    """Return the response body schema as a DDL string."""

    def get_parse_type(data_type: str) -> str:
        if numbers_as_text or data_type in _TIME_PATTERNS:
            return "string"
        # Integer variables may arrive with a fractional part, which parsing as int would reject instead of rounding.
        return "decimal(10,0)" if data_type == "int" else data_type

    fields = {
        name: get_parse_type(data_type) for name, data_type in _SITE_FIELDS.items()
    }
    for block in BLOCKS:
        arrays = {
            name: f"array<{get_parse_type(data_type)}>"
            for name, data_type in {"time": "string", **block.variables}.items()
        }
        fields[block.name] = f"struct<{to_ddl(arrays)}>"
    return to_ddl(fields)


def _has_short_array(block: Block) -> Column:
    time_size, *variable_sizes = (
        array_size(f"content.{block.name}.{name}")
        for name in ["time", *block.variables]
    )
    return least(*variable_sizes) < time_size


def _try_cast_column(name: str, data_type: str) -> Column:
    """Cast a column to ``data_type``, returning null for malformed or out-of-range values."""
    value = col(name)
    if data_type in _TIME_PATTERNS:
        return when(value.rlike(_TIME_PATTERNS[data_type]), value.try_cast(data_type))
    return value.try_cast(data_type)
