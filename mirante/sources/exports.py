"""CSV and JSON exports for consumers outside Spark."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mirante.sources.schemas import Schema, to_ddl

# RFC 4180 quoting, preserving leading and trailing whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def timestamped_path(folder: str, name: str) -> str:
    """Return a path suffixed with the current UTC timestamp, so earlier exports are not overwritten."""
    return f"{folder.rstrip('/')}/{name}_{datetime.now(UTC):%Y-%m-%d_%H%M%S_%f}"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def write_json(rows: DataFrame, path: str) -> None:
    """Write a directory of UTF-8 JSON Lines files."""
    rows.write.json(path, ignoreNullFields=False)


def read_exported_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read an export written by ``write_csv``. Empty strings are read as null."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, to_ddl(schema), multiLine=True, mode="FAILFAST"
    )
