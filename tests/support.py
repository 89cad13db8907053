"""Test helpers for building small tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirante.sources.files import HadoopDirectory
from mirante.sources.schemas import INPUT_TABLES, to_ddl
from mirante.sources.tables import table_path


def _struct_type(schema) -> StructType:
    return StructType.fromDDL(
        to_ddl(INPUT_TABLES[schema] if isinstance(schema, str) else schema)
    )


def arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dicts may omit columns; ``schema`` may be an input table name."""
    spark_schema = _struct_type(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark, schema, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), _struct_type(schema))


def write_tables(input_dir: Path, **rows_by_table) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])),
            table_path(str(input_dir), name),
        )
    return str(input_dir)


def read_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(input_dir, table_name)).to_pylist()


def collect_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    if isinstance(data, DataFrame):
        data = (data.selectExpr(*columns) if columns else data).toArrow()
    return list(zip(*(column.to_pylist() for column in data.columns), strict=True))


def evaluate_expression(spark, expression: Column, data_type: str, inputs) -> list:
    """Evaluate an expression over column ``x`` and return one result per input value."""
    return [
        value
        for (value,) in collect_rows(
            create_df(spark, {"x": data_type}, zip(inputs)).select(expression)
        )
    ]


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(table_path(input_dir, name)).create_view(name)
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and duplicate counts match, ignoring order. Floats are compared with a small tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = (
        collect_rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )

    def mask_floats(row):
        return tuple("float" if isinstance(value, float) else value for value in row)

    def extract_floats(rows):
        sorted_rows = sorted(rows, key=lambda row: repr(mask_floats(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus {surplus[:3]}, {len(missing)} missing {missing[:3]}"
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-12, abs=1e-12
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch) -> list[str]:
    """Return a list that accumulates the physical plan of each DataFrame subsequently written as Parquet."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return plans


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_publish(monkeypatch, step_number: int) -> None:
    """Crash the job once, after step ``step_number`` (1-based) writes its files but before it publishes them."""
    original_write_new = HadoopDirectory.write_new
    calls = []

    def write_new(directory, name, text):
        calls.append(name)
        if len(calls) == step_number:
            raise SimulatedCrash
        original_write_new(directory, name, text)

    monkeypatch.setattr(HadoopDirectory, "write_new", write_new)
