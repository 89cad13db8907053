"""Detects the periods already loaded for each portal. A file without a month is matched against its whole year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
)

from mirante.operators.lookup import join_lookup
from mirante.plans.documents.history import ROW_COUNT_COLUMNS

_PERIOD_KEY = ["portal", "ano", "part"]
_WHOLE_YEAR = "year"


def _with_period_key(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "part", coalesce(col("mes").cast("string"), lit(_WHOLE_YEAR))
    )


def _explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into one row for its whole year and one for its month, if it has one."""
    periods = array_compact(array(lit(_WHOLE_YEAR), col("mes").cast("string")))
    return df.withColumn("part", explode(periods))


def mark_stored(files: DataFrame, crimes: DataFrame) -> DataFrame:
    """Add ``is_stored``: whether the bulletin target tables already have rows for a file's period.

    ``files`` is evaluated twice: its years are collected first so the ``crimes`` scan can be pruned to those years.
    """
    (years,) = files.agg(collect_set("ano")).first()
    relevant_crimes = crimes.where(
        col("tabela").isin(*ROW_COUNT_COLUMNS) & col("ano").isin(years)
    )
    stored_periods = (
        _explode_periods(relevant_crimes)
        .select(*_PERIOD_KEY, lit(True).alias("is_stored"))
        .distinct()
    )
    return (
        join_lookup(_with_period_key(files), stored_periods, _PERIOD_KEY)
        .fillna({"is_stored": False})
        .drop("part")
    )


def mark_duplicate_periods(files: DataFrame, crime_rows: DataFrame) -> DataFrame:
    """Add ``is_taken``: whether an earlier file produced ``crime_rows`` for the same portal and period.

    The first file with rows is never skipped itself, so aggregating the minimum ``fetch_id`` per period is enough.
    """
    first_ids = (
        _explode_periods(crime_rows)
        .groupBy(_PERIOD_KEY)
        .agg(F.min("fetch_id").alias("claimant"))
    )
    is_duplicate = coalesce(col("claimant") < col("fetch_id"), lit(False))
    return (
        join_lookup(_with_period_key(files), first_ids, _PERIOD_KEY)
        .withColumn("is_taken", is_duplicate)
        .drop("part", "claimant")
    )


def get_ids_with_predecessors(target_files: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ids of ``target_files`` and of earlier ``files`` in the same period, which affect their outcome."""
    max_ids = (
        _with_period_key(target_files)
        .groupBy(_PERIOD_KEY)
        .agg(F.max("fetch_id").alias("last_wanted"))
    )
    return (
        join_lookup(_explode_periods(files), max_ids, _PERIOD_KEY, "inner")
        .where("fetch_id <= last_wanted")
        .select("fetch_id")
    )
