"""Readers for downloaded responses saved as one file each, as an alternative to an input table.

A file's ID is a hash of its path and content, so loads can detect unchanged files that were already ingested. Its
modification time is used as the download time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, regexp_replace, xxhash64

from mirante.functions.dates import as_utc
from mirante.functions.periods import file_name
from mirante.sources.schemas import DOWNLOADS, PAYLOADS
from mirante.sources.tables import conform_to_schema


def read_saved_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read forecast responses saved as ``<path>/<location_id>/<any name>`` into the ``weather_payloads`` schema."""
    files = _read_text_files(spark, path).withColumns(
        {"payload_id": col("id"), "location_id": file_name("folder")}
    )
    return conform_to_schema(files, PAYLOADS)


def read_saved_downloads(
    spark: SparkSession, path: str, portal: str, kind: str, link_text: str | None = None
) -> DataFrame:
    """Read files of one ``kind`` (e.g. 'page' or 'api') into the ``portal_fetches`` schema, one run per directory."""
    files = _read_text_files(spark, path).withColumns(
        {
            "fetch_id": col("id"),
            "run_id": xxhash64("folder"),
            "portal": lit(portal),
            "kind": lit(kind),
            "url": col("path"),
            "link_text": file_name("path") if link_text is None else lit(link_text),
        }
    )
    return conform_to_schema(files, DOWNLOADS, fill_missing=True)


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True).select(
        xxhash64("path", "content").alias("id"),
        "path",
        regexp_replace("path", r"/[^/]*\z", "").alias("folder"),
        as_utc("modificationTime").alias("fetched_at"),
        lit(200).alias("http_status"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
