"""Defines the public-safety message schema (a JSON object with 24 string fields) and routing to three tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, lit, sha2, to_json, when

from mirante.functions.columns import classify
from mirante.functions.json import json_object, quote_lossy_numbers
from mirante.operators.keyed import first_per_key
from mirante.operators.rows import evaluate_once, union_all
from mirante.sources.schemas import to_ddl
from mirante.sources.store import Store, Table

MUNICIPAL_FIELDS = ("codigo_municipio", "municipio", "regiao")
INDICATOR_FIELDS = (
    "homicidio_doloso",
    "lesao_corp_morte",
    "latrocinio",
    "roubo_veiculo",
    "roubo_carga",
    "roubo_inst_financeira",
    "furto_veiculo",
    "estupro",
)
RECORD_FIELDS = (
    "ano",
    "mes",
    "mes_ano",
    "uf",
    "uf_nome",
    *MUNICIPAL_FIELDS,
    "tipo_crime",
    "vitimas",
    "ocorrencias",
    *INDICATOR_FIELDS,
)
CONTENT_FIELDS = ("dataset_id", "resource_id", "granularidade", *RECORD_FIELDS)
FIELDS = ("id", *CONTENT_FIELDS, "data_extracao")
MESSAGE_SCHEMA = dict.fromkeys(FIELDS, "string")

ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING_ID = "missing_id"


def _define_routed_table(target: str, without: tuple[str, ...]) -> Table:
    """Define a table keyed by id. Offsets are stored so that the latest message wins regardless of arrival order."""
    fields = {
        name: dtype for name, dtype in MESSAGE_SCHEMA.items() if name not in without
    }
    return Table(
        f"ocorrencias_{target}",
        {**fields, "msg_offset": "bigint"},
        merge=lambda df: first_per_key(df, ["id"], [desc("msg_offset")]),
    )


ROUTED_TABLES = {
    "municipio": _define_routed_table("municipio", without=()),
    "estado": _define_routed_table("estado", without=MUNICIPAL_FIELDS),
    "geral": _define_routed_table("geral", without=MUNICIPAL_FIELDS + INDICATOR_FIELDS),
}


def content_hash() -> Column:
    """Return a SHA-256 hash of the content fields, treating null and '' as different values.

    Select it after the fields, not before: otherwise the optimizer infers a constraint for every subset of them.
    """
    return sha2(to_json(array(*CONTENT_FIELDS)), 256)


def decode_messages(
    message_log: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Parse ``fields`` (which must include the id) as raw strings and add the validation result as ``verdict``."""
    record = json_object(
        quote_lossy_numbers("msg_value"),
        to_ddl({name: MESSAGE_SCHEMA[name] for name in fields}),
    )
    status = classify(
        {MALFORMED: "record IS NULL", MISSING_ID: "record.id IS NULL"}, ACCEPTED
    )
    return evaluate_once(message_log, record=record).select(
        *message_log.columns, "record.*", status.alias("verdict")
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid messages: JSON objects with an id."""
    return decoded.where(col("verdict") == ACCEPTED).drop("verdict", "msg_value")


def dropped(message_log: DataFrame) -> DataFrame:
    """Return the raw messages that consumers reject, deduplicated and with the reason in ``verdict``."""
    return (
        decode_messages(message_log, ["id"])
        .where(col("verdict") != ACCEPTED)
        .drop("id")
        .distinct()
    )


def with_target(messages: DataFrame) -> DataFrame:
    """Add ``target``, the destination table for the message's granularity."""
    granularity = col("granularidade")
    target = when(granularity.isin("municipio", "estado"), granularity).otherwise(
        "geral"
    )
    return messages.withColumn("target", target)


def route(decoded: DataFrame) -> DataFrame:
    """Assign accepted messages to their target tables, keeping the latest message per ``target`` and id."""
    return first_per_key(
        with_target(accepted(decoded)), ["id", "target"], [desc("msg_offset")]
    )


def read_routed(store: Store) -> DataFrame:
    """Union the three routed tables with ``target`` as the first column, filling missing columns with null."""
    return union_all(
        store.read(table).select(lit(target).alias("target"), "*")
        for target, table in ROUTED_TABLES.items()
    )
