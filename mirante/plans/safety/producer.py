"""Converts the CSV resources of open-data catalogs into public-safety messages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    get,
    get_json_object,
    lit,
    lower,
    shiftleft,
    shiftright,
    struct,
    to_json,
    transform,
    upper,
    when,
)

from mirante.functions.columns import classify, array_first, slice_from, bind_once
from mirante.functions.csv import split_csv_cells, split_csv_records
from mirante.functions.dates import format_iso_seconds, utc_now
from mirante.functions.json import json_object, quote_lossy_numbers
from mirante.operators.keyed import first_per_key, last_write_wins
from mirante.operators.ranking import number_rows
from mirante.operators.rows import evaluate_once, unnest
from mirante.plans.safety.messages import (
    FIELDS,
    MESSAGE_SCHEMA,
    MUNICIPAL_FIELDS,
    RECORD_FIELDS,
    content_hash,
)
from mirante.sources.schemas import MESSAGES, to_ddl
from mirante.sources.store import Store, Table
from mirante.sources.tables import repartition_for_parallelism

log = logging.getLogger(__name__)

TOPIC_PREFIX = "ocorrencias_"
SEPARATOR = ";"

# Alternative CSV headers for each field, tried in order after the field's own name.
HEADER_ALIASES = {
    "ano": ("Ano",),
    "mes": ("Mês", "mês"),
    "mes_ano": ("Mês-Ano",),
    "uf": ("UF", "sigla_uf"),
    "uf_nome": ("UF Nome",),
    "codigo_municipio": ("Código Município",),
    "municipio": ("Município",),
    "regiao": ("Região",),
    "tipo_crime": ("Tipo Crime",),
    "vitimas": ("Vítimas", "vítimas"),
    "ocorrencias": ("Ocorrências", "ocorrências", "quantidade"),
}

MESSAGE_LOG = Table("messages", MESSAGES, partition_by=("topic",))
SENT_FILES = Table("sent_files", {"fetch_id": "bigint", "file_no": "bigint"})
EMPTY_DOWNLOADS = Table(
    "barren_downloads",
    {"fetch_id": "bigint", "run_id": "bigint", "problem": "string"},
    merge=last_write_wins("fetch_id"),
)

# A message offset packs the file number into the high bits and the row number into the low 32 bits.
_ROW_BITS = 32

_DOWNLOADED_CSV = "kind = 'csv' AND http_status = 200"


@dataclass(frozen=True)
class PublishResult:
    """The records sent by a producer run and their count."""

    records: DataFrame
    sent: int


def choose_resources(downloads: DataFrame) -> DataFrame:
    """Select one CSV resource per catalog, preferring municipal data. Unusable catalogs get a reason in ``problem``."""

    def is_municipal(resource: Column) -> Column:
        return lower(resource["name"]).contains("municip")

    # Parse resources individually so that a malformed entry does not invalidate the whole list.
    catalog = json_object(
        quote_lossy_numbers("body"), "id string, resources array<string>", lenient=True
    )
    resources = transform(
        "catalog.resources",
        lambda entry: from_json(
            entry, "id string, name string, format string, url string"
        ),
    )
    chosen = bind_once(
        F.filter(resources, lambda resource: upper(resource["format"]) == "CSV"),
        lambda candidates: coalesce(
            array_first(F.filter(candidates, is_municipal)), array_first(candidates)
        ),
    )
    skip_reason = classify(
        {
            "the catalog was not downloaded": "http_status IS DISTINCT FROM 200",
            "the catalog is not a JSON object": "catalog IS NULL",
            "the catalog lists no CSV resource": "chosen IS NULL",
            "the chosen resource has no address": "coalesce(chosen.url, '') = ''",
        }
    )
    catalogs = evaluate_once(downloads.where("kind = 'catalog'"), catalog=catalog)
    return evaluate_once(catalogs, chosen=chosen).select(
        "fetch_id",
        "run_id",
        coalesce("catalog.id", lit("")).alias("dataset_id"),
        coalesce("chosen.id", lit("")).alias("resource_id"),
        coalesce("chosen.name", lit("")).alias("resource_name"),
        col("chosen.url").alias("resource_url"),
        when(is_municipal(col("chosen")), "municipio")
        .otherwise("estado")
        .alias("granularidade"),
        skip_reason.alias("problem"),
    )


def get_chosen_files(resources: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each run's latest chosen resource with the ``fetch_id`` of its latest successful download, or null.

    File bodies are never shuffled.
    """
    latest_resources = first_per_key(
        resources.where("problem IS NULL").drop("problem"),
        ["run_id"],
        [desc("fetch_id")],
    )
    latest_files = (
        downloads.where(_DOWNLOADED_CSV)
        .groupBy("run_id", col("url").alias("resource_url"))
        .agg(F.max("fetch_id").alias("fetch_id"))
    )
    return latest_resources.withColumnRenamed("fetch_id", "catalog_id").join(
        latest_files, ["run_id", "resource_url"], "left"
    )


def parse_standard_records(files: DataFrame) -> DataFrame:
    """Parse the chosen CSV files into records with ``row_no``, ``topic`` and the 24 message fields.

    A field is '' if the file has no column for it and null if the row is too short. The id is a content hash, so a
    record that is fetched again is sent with the same id.
    """
    split_files = (
        files.withColumn("lines", split_csv_records("body", SEPARATOR))
        .withColumn(
            "positions",
            bind_once(
                split_csv_cells(array_first("lines"), SEPARATOR),
                _resolve_field_positions,
            ),
        )
        .withColumn("data_extracao", format_iso_seconds("fetched_at"))
        .withColumn("topic", concat(lit(TOPIC_PREFIX), "granularidade"))
    )
    lines = unnest(split_files, slice_from("lines", 2), "line", "row_no")
    rows = evaluate_once(lines, cells=split_csv_cells("line", SEPARATOR))
    field_values = transform(
        "positions", lambda pos: when(pos.isNull(), "").otherwise(get("cells", pos))
    )
    fields = {name: get("picked", index) for index, name in enumerate(RECORD_FIELDS)}
    fields |= {
        name: when(col("granularidade") == "municipio", fields[name])
        for name in MUNICIPAL_FIELDS
    }
    return evaluate_once(rows.withColumn("picked", field_values), **fields).withColumn(
        "id", content_hash()
    )


def _resolve_field_positions(header: Column) -> Column:
    """Return each record field's column index in ``header``, or null if it is missing.

    The first matching name or alias is used. If that header is duplicated, the last column wins.
    """

    def find_last_index(alias: Column) -> Column:
        return array_max(
            transform(
                header, lambda column_name, index: when(column_name == alias, index)
            )
        )

    aliases = lit([[name, *HEADER_ALIASES.get(name, ())] for name in RECORD_FIELDS])
    return transform(
        aliases,
        lambda names: array_first(array_compact(transform(names, find_last_index))),
    )


def publish_records(
    store: Store,
    downloads: DataFrame,
    forward: Callable[[DataFrame], None] | None = None,
) -> PublishResult:
    """Append records from unsent files to the store's message log, and track downloads that produced no records.

    If given, ``forward`` is called with the messages to send them to a broker. It runs before the store is published,
    so delivery is at-least-once: a failure between the two steps can resend a message but never lose one.
    """
    resources = choose_resources(downloads)
    sent_files = store.read(SENT_FILES)
    unsent = get_chosen_files(resources, downloads).join(
        sent_files, "fetch_id", "left_anti"
    )
    files = number_rows(unsent, "file_no", ["fetch_id", "catalog_id"], after=sent_files)

    bodies = repartition_for_parallelism(
        downloads.where(_DOWNLOADED_CSV).select("fetch_id", "fetched_at", "body"),
        "fetch_id",
    )
    records = parse_standard_records(bodies.join(files, "fetch_id"))
    messages = records.select(
        (shiftleft("file_no", _ROW_BITS) + col("row_no")).alias("msg_offset"),
        "topic",
        utc_now().alias("sent_at"),
        to_json(struct(*FIELDS)).alias("msg_value"),
    )
    staged = store.write(MESSAGE_LOG, messages)
    staged_messages = store.read_back(staged)
    if forward:
        forward(
            staged_messages.withColumn("msg_key", get_json_object("msg_value", "$.id"))
        )
    row_counts = store.publish(
        append={
            MESSAGE_LOG: staged,
            SENT_FILES: files.where("fetch_id IS NOT NULL"),
            EMPTY_DOWNLOADS: _find_empty_downloads(resources, files, staged_messages),
        }
    )
    log.info(
        "Sent %d messages; %d downloads gave nothing",
        staged.row_count,
        row_counts[EMPTY_DOWNLOADS],
    )
    return PublishResult(_messages_to_records(staged_messages, files), staged.row_count)


def _messages_to_records(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Decode written messages back into records to avoid parsing the source files again."""
    records = messages.select(
        shiftright("msg_offset", _ROW_BITS).alias("file_no"),
        (col("msg_offset") % 2**_ROW_BITS).cast("int").alias("row_no"),
        "topic",
        from_json("msg_value", to_ddl(MESSAGE_SCHEMA)).alias("record"),
    )
    return records.join(files, "file_no").select(
        "fetch_id", "row_no", "topic", "record.*"
    )


def _find_empty_downloads(
    resources: DataFrame, files: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return catalogs with no usable resource and chosen files that produced no messages, each with the reason."""
    non_empty_files = messages.select(
        shiftright("msg_offset", _ROW_BITS).alias("file_no")
    ).distinct()
    reason = classify(
        {"the chosen resource was not downloaded": "fetch_id IS NULL"},
        "the file has no records",
    )
    empty_files = files.join(non_empty_files, "file_no", "left_anti").select(
        coalesce("fetch_id", "catalog_id").alias("fetch_id"),
        "run_id",
        reason.alias("problem"),
    )
    return (
        resources.where("problem IS NOT NULL")
        .select(*EMPTY_DOWNLOADS.schema)
        .unionByName(empty_files)
    )
