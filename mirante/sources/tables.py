"""Readers for the input tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from mirante.sources.schemas import INPUT_TABLES, Schema, to_ddl


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table: a Parquet file or directory named ``<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(folder, name)
    )


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or value that does not match it."""
    return spark.read.csv(
        path,
        to_ddl(schema),
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )


def repartition_for_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row processing.

    Compressed documents are small on disk, so a modest input may be read by a single task. An input that already
    has at least two partitions per core is returned unchanged to avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= 2 * num_cores
        else df.repartition(num_cores, unique_key)
    )


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows],
        default=lambda dt: dt.isoformat(),
    )
    parsed = from_json(lit(rows_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer can prune from joins and unions."""
    return create_literal_df(spark, schema).limit(0)


def conform_to_schema(
    df: DataFrame, schema: Schema, fill_missing: bool = False
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. With ``fill_missing``, add missing columns as nulls."""
    source_columns = set(df.columns) if fill_missing else schema
    exprs = {name: f"`{name}`" if name in source_columns else "NULL" for name in schema}
    return df.selectExpr(
        *(
            f"cast({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )
