"""A typed view and aggregates over the routed tables, which store all message fields as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, trim

from mirante.functions.numbers import plain_integer
from mirante.plans.safety.messages import INDICATOR_FIELDS

TYPED_VIEW = "typed_safety_records"
NUMERIC_FIELDS = ("ano", "mes", "vitimas", "ocorrencias", *INDICATOR_FIELDS)


def register_typed_view(routed: DataFrame) -> DataFrame:
    """Register and return a temp view with counts and periods cast to integers. Non-digit values become null."""
    numeric_columns = {name: plain_integer(trim(name)) for name in NUMERIC_FIELDS}
    routed.withColumns(numeric_columns).createOrReplaceTempView(TYPED_VIEW)
    return routed.sparkSession.table(TYPED_VIEW)


def monthly_totals(typed: DataFrame) -> DataFrame:
    """Sum occurrences and victims by target table, state, month and crime type, and count rows where either is null."""
    return typed.groupBy("target", "uf", "ano", "mes", "tipo_crime").agg(
        count("*").alias("records"),
        F.sum("ocorrencias").alias("ocorrencias"),
        F.sum("vitimas").alias("vitimas"),
        count_if(isnull("ocorrencias") | isnull("vitimas")).alias("unreadable"),
    )


def reconcile(published: DataFrame, routed: DataFrame) -> DataFrame:
    """Count published messages and stored rows by target table, resource and state."""
    sent = published.selectExpr(
        "granularidade AS target", "resource_id", "uf", "false AS is_stored"
    )
    stored = routed.selectExpr("target", "resource_id", "uf", "true AS is_stored")
    return (
        sent.unionByName(stored)
        .groupBy("target", "resource_id", "uf")
        .agg(
            count_if(~col("is_stored")).alias("published"),
            count_if("is_stored").alias("stored"),
        )
    )
