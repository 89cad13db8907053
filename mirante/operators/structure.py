"""Validate stored tables against their contracts: existence, columns, data types, keys and string lengths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from mirante.functions.columns import any_of
from mirante.operators.rows import union_all
from mirante.sources.schemas import Schema
from mirante.sources.store import Store, Table
from mirante.sources.tables import conform_to_schema, create_literal_df

_FINDING_BASE_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "finding": "string",
}
_FINDING_SCHEMA = {
    **_FINDING_BASE_SCHEMA,
    "row_count": "bigint",
    "longest": "int",
    "violations": "bigint",
}


@dataclass(frozen=True)
class TableContract:
    """Expected schema and constraints for ``table``, published as ``name``. ``text_limits`` are in code points."""

    name: str
    table: Table
    columns: Schema
    key: Sequence[str] = ()
    text_limits: Mapping[str, int] = field(default_factory=dict)


def check_structure(store: Store, contracts: Sequence[TableContract]) -> DataFrame:
    """Return one row per contract column with the first applicable ``finding``. Nothing is written.

    'missing_table', 'missing_column' and 'wrong_type' have null metrics. Otherwise the finding is 'has_violations'
    or 'ok', and ``violations`` counts rows that exceed the column's length limit or, for a key column, have a
    duplicate key or a null in any part of the key.
    """
    return union_all(_check_contract(store, contract) for contract in contracts)


def _check_contract(store: Store, contract: TableContract) -> DataFrame:
    def create_findings_df(findings: Mapping[str, str]) -> DataFrame:
        df = create_literal_df(
            store.spark,
            _FINDING_BASE_SCHEMA,
            ((contract.name, *item) for item in findings.items()),
        )
        return conform_to_schema(df, _FINDING_SCHEMA, fill_missing=True)

    if contract.table not in store:
        return create_findings_df(dict.fromkeys(contract.columns, "missing_table"))
    df = store.read(contract.table)
    dtypes = dict(df.dtypes)
    valid_cols = [
        name for name, dtype in contract.columns.items() if dtypes.get(name) == dtype
    ]
    invalid_cols = (name for name in contract.columns if name not in valid_cols)
    findings = create_findings_df(
        {
            name: "wrong_type" if name in dtypes else "missing_column"
            for name in invalid_cols
        }
    )
    return (
        findings.unionByName(_compute_column_metrics(df, valid_cols, contract))
        if valid_cols
        else findings
    )


def _compute_column_metrics(
    df: DataFrame, columns: Sequence[str], contract: TableContract
) -> DataFrame:
    """Compute metrics for all ``columns`` in a single scan, pre-aggregating by key before the shuffle."""
    text_cols = [name for name in columns if name in contract.text_limits]
    key_cols = [
        (col(name) if name in df.columns else lit(None)).alias(name)
        for name in contract.key
    ]
    key_stats_df = df.groupBy(*key_cols).agg(
        count("*").alias("_rows"),
        *(F.max(length(name)).alias(f"_longest_{name}") for name in text_cols),
        *(
            count_if(length(name) > contract.text_limits[name]).alias(f"_over_{name}")
            for name in text_cols
        ),
    )
    is_invalid_key = any_of(map(isnull, contract.key)) | (col("_rows") > 1)

    def build_metrics(name: str) -> Column:
        violations = col(f"_over_{name}") if name in text_cols else lit(0)
        if name in contract.key:
            violations = when(is_invalid_key, col("_rows")).otherwise(violations)
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum("_rows")).alias("row_count"),
            (F.max(f"_longest_{name}") if name in text_cols else lit(None)).alias(
                "longest"
            ),
            zeroifnull(F.sum(violations)).alias("violations"),
        )

    metrics_df = key_stats_df.agg(
        array(*map(build_metrics, columns)).alias("columns")
    ).select(inline("columns"))
    finding = when(col("violations") > 0, "has_violations").otherwise("ok")
    return conform_to_schema(
        metrics_df.withColumns({"table_name": lit(contract.name), "finding": finding}),
        _FINDING_SCHEMA,
    )
