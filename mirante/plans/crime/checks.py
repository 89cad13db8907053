"""Data quality checks and profiling for the stored crime tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from mirante.functions.columns import any_of
from mirante.operators.quality import find_schema_mismatches
from mirante.plans.crime.tables import CRIME_TABLES, in_crime_table
from mirante.sources.schemas import CRIME_RECORDS
from mirante.sources.store import Store, Table
from mirante.sources.tables import conform_to_schema, create_literal_df, empty_table

log = logging.getLogger(__name__)

STRUCTURE_PROBLEMS = Table("structure_problems", {"problem": "string"})

TEXT_LIMITS = {
    "municipio": 200,
    "tipo": 200,
    "regiao": 100,
    "tipo_registro": 100,
    "fonte": 500,
}
PROFILED_COLUMNS = (
    "ano",
    "mes",
    "municipio",
    "regiao",
    "tipo",
    "quantidade",
    "fonte",
    "dados_brutos",
)

_SKETCH_BITS = 14  # HyperLogLog precision, giving a standard error of 0.8%.


def _try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def structure_problems(spark: SparkSession, path: str) -> list[str]:
    """Validate the crime data at ``path`` and list any missing tables, missing columns and type mismatches."""
    df = _try_read_parquet(spark, path)
    if df is None:
        return [f"table {name} is missing" for name in CRIME_TABLES]
    existing_tables = []
    if ("tabela", "string") in df.dtypes:
        (existing_tables,) = (
            df.where(in_crime_table()).agg(collect_set("tabela")).first()
        )
    missing_table_errors = [
        f"table {name} is missing"
        for name in CRIME_TABLES
        if name not in existing_tables
    ]
    return missing_table_errors + find_schema_mismatches(df, CRIME_RECORDS)


def check_tables(store: Store, path: str) -> DataFrame:
    """Log and store the ``structure_problems`` at ``path``, then build an inventory from the valid columns."""
    problems = structure_problems(store.spark, path)
    for problem in problems:
        log.warning("Crime tables: %s", problem)
    store.replace(
        STRUCTURE_PROBLEMS,
        create_literal_df(store.spark, STRUCTURE_PROBLEMS.schema, zip(problems)),
    )
    df = _try_read_parquet(store.spark, path)
    if df is None:
        return build_inventory(empty_table(store.spark, CRIME_RECORDS))
    valid_cols_df = df.select(
        [name for name, dtype in df.dtypes if CRIME_RECORDS.get(name) == dtype]
    )
    return build_inventory(
        conform_to_schema(valid_cols_df, CRIME_RECORDS, fill_missing=True)
    )


def build_inventory(df: DataFrame) -> DataFrame:
    """Count total rows and rows exceeding a length limit per crime table. Empty tables get a 'warning' status."""
    exceeds_limit = any_of(length(name) > limit for name, limit in TEXT_LIMITS.items())
    counts_df = (
        df.where(in_crime_table())
        .groupBy("tabela")
        .agg(
            count("*").alias("row_count"),
            count_if(exceeds_limit).alias("overlong_rows"),
        )
    )
    expected_df = create_literal_df(
        df.sparkSession, {"tabela": "string"}, zip(CRIME_TABLES)
    )
    status = when(col("row_count") > 0, "ok").otherwise("warning")
    return (
        expected_df.join(counts_df, "tabela", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def column_profile(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute null and approximate distinct counts per table and column in one scan, using fixed-size HLL sketches."""

    def build_metrics(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles_df = df.groupBy("tabela").agg(
        array(*map(build_metrics, columns)).alias("profiles")
    )
    return profiles_df.select("tabela", inline("profiles"))
