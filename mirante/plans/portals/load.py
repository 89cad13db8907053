"""Stores and exports the records scraped from portals, and validates each scraping run."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, when

from mirante.functions.columns import classify
from mirante.operators.lookup import join_lookup
from mirante.operators.ranking import top_rows
from mirante.plans.portals.records import (
    IS_RECORD_SOURCE,
    NUMBER_FIELDS,
    RECORD_KEY,
    TEXT_FIELDS,
    extract_records,
    normalise,
)
from mirante.session import run_concurrently, materialize
from mirante.sources.exports import timestamped_path, write_csv, write_json
from mirante.sources.store import Store, Table
from mirante.sources.tables import empty_table, repartition_for_parallelism

log = logging.getLogger(__name__)

_RECORD_SCHEMA = {
    "fetch_id": "bigint",
    "table_no": "int",
    "row_no": "int",
    "run_id": "bigint",
    "portal": "string",
    **dict.fromkeys(TEXT_FIELDS, "string"),
    **dict.fromkeys(NUMBER_FIELDS, "int"),
    "data_coleta": "timestamp_ntz",
    "dados_brutos": "string",
}
RECORDS = Table("portal_records", _RECORD_SCHEMA, cluster_by=("ano", "municipio"))
REJECTED_RECORDS = Table("rejected_portal_records", _RECORD_SCHEMA)
LOADED_DOWNLOADS = Table(
    "loaded_downloads", {"fetch_id": "bigint", "run_id": "bigint", "kind": "string"}
)


class ExtractionError(RuntimeError):
    """Raised when a run's metrics are missing or inconsistent with its status."""


@dataclass(frozen=True)
class RecordLoadResult:
    """Stored and rejected record counts for a load, and the paths of its exports."""

    stored: int = 0
    rejected: int = 0
    exports: tuple[str, ...] = ()


def get_records_to_load(
    downloads: DataFrame, loaded: DataFrame | None = None, with_raw: bool = True
) -> DataFrame:
    """Return each run's API records, falling back to its HTML tables only if there are none.

    Downloads in ``loaded`` have already produced records and are skipped. Pages that are not needed are never parsed,
    and ``dados_brutos`` is only built when ``with_raw`` is true.
    """
    if loaded is None:
        loaded = empty_table(downloads.sparkSession, LOADED_DOWNLOADS.schema)
    pending = repartition_for_parallelism(downloads, "fetch_id").join(
        loaded, "fetch_id", "left_anti"
    )
    api_records = _materialize_normalised_records(
        pending.where("kind = 'api'"), with_raw
    )
    api_run_ids = (
        api_records.select("run_id")
        .union(loaded.where("kind = 'api'").select("run_id"))
        .distinct()
    )
    pages = join_lookup(
        pending.where("kind = 'page'"), api_run_ids, "run_id", "left_anti"
    )
    return api_records.unionByName(_materialize_normalised_records(pages, with_raw))


def load_records(
    store: Store, downloads: DataFrame, export_folder: str
) -> RecordLoadResult:
    """Store accepted records from new downloads, quarantine rejected ones, and export both as CSV and JSON.

    The load is safe to rerun. Exports are written before the tables are published, so a failure between the two steps
    can duplicate an export but never lose one.
    """
    new_records = get_records_to_load(downloads, store.read(LOADED_DOWNLOADS))
    sources = new_records.select(*LOADED_DOWNLOADS.schema).distinct()
    records = new_records.drop("kind")
    if records.isEmpty():
        log.warning("No new records were extracted")
        return RecordLoadResult()

    base_path = timestamped_path(export_folder, "registros")
    csv_path = f"{base_path}.csv"
    json_path = f"{base_path}.json"
    run_concurrently(
        store.spark,
        partial(write_csv, records, csv_path),
        partial(write_json, records, json_path),
    )
    accepted = records.where("accepted")
    rejected = records.where("NOT accepted")
    row_counts = store.publish(
        append={
            RECORDS: accepted,
            REJECTED_RECORDS: rejected,
            LOADED_DOWNLOADS: sources,
        }
    )
    log.info(
        "Portal records: %d stored, %d set aside",
        row_counts[RECORDS],
        row_counts[REJECTED_RECORDS],
    )
    return RecordLoadResult(
        row_counts[RECORDS], row_counts[REJECTED_RECORDS], (csv_path, json_path)
    )


def _materialize_normalised_records(downloads: DataFrame, with_raw: bool) -> DataFrame:
    records = normalise(extract_records(downloads)).withColumnRenamed(
        "fetched_at", "data_coleta"
    )
    records = records.select(*_RECORD_SCHEMA, "accepted", "kind")
    return materialize(records if with_raw else records.drop("dados_brutos"))


def list_records(
    store: Store,
    municipio: str | None = None,
    tipo_ocorrencia: str | None = None,
    ano: int | None = None,
    mes: int | None = None,
) -> DataFrame:
    """Return stored records matching all given filters. Only None disables a filter; '' and 0 are matched as values."""
    records = store.read(RECORDS).drop("run_id", "dados_brutos")
    for column, value in {
        "municipio": municipio,
        "tipo_ocorrencia": tipo_ocorrencia,
        "ano": ano,
        "mes": mes,
    }.items():
        if value is not None:
            records = records.where(col(column) == value)
    return records


def record_totals(records: DataFrame) -> DataFrame:
    """Sum quantities and count records by municipality and by occurrence type in a single scan."""
    return (
        records.unpivot(
            "quantidade", ["municipio", "tipo_ocorrencia"], "grouped_by", "group_value"
        )
        .groupBy("grouped_by", "group_value")
        .agg(F.sum("quantidade").alias("total"), count("*").alias("records"))
    )


def largest_records(records: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top records by quantity, which helps to spot number parsing errors."""
    projected = records.select(
        *RECORD_KEY, "portal", "tipo_ocorrencia", "municipio", "ano", "quantidade"
    )
    return top_rows(projected, limit, [desc("quantidade"), *RECORD_KEY])


def run_metrics(downloads: DataFrame) -> DataFrame:
    """Compute per-run metrics: record source, extracted, stored and rejected counts, failed fetches and status."""
    records = normalise(
        extract_records(repartition_for_parallelism(downloads, "fetch_id"))
    )
    validation_results = records.selectExpr("run_id", "kind AS source", "accepted")
    fetches = downloads.selectExpr(
        "run_id", f"{IS_RECORD_SOURCE} AND http_status IS DISTINCT FROM 200 AS failed"
    )
    from_api = col("source") == "api"
    from_page = col("source") == "page"
    accepted = col("accepted")

    def count_from_preferred_source(condition: Column) -> Column:
        api_count = count_if(from_api & condition)
        page_count = count_if(from_page & condition)
        return when(bool_or(from_api), api_count).otherwise(page_count)

    return (
        validation_results.unionByName(fetches, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            classify({"api": bool_or(from_api), "page": bool_or(from_page)}).alias(
                "source_kind"
            ),
            count_from_preferred_source(accepted.isNotNull()).alias("extracted"),
            count_from_preferred_source(accepted).alias("stored"),
            count_from_preferred_source(~accepted).alias("rejected"),
            count_if("failed").alias("failed_fetches"),
            when(count("source") > 0, "success").otherwise("no_data").alias("status"),
        )
    )


def validate_runs(metrics: DataFrame) -> None:
    """Warn about runs without data; raise on missing metrics, an unexpected status, or success with no records."""
    status = col("status")
    extracted = col("extracted")
    is_valid = extracted.isNotNull() & (
        (status == "no_data") | ((status == "success") & (extracted > 0))
    )
    failed_run_id = when(is_valid, None).otherwise(col("run_id"))
    summary = metrics.agg(
        count_if(status == "no_data"), count(failed_run_id), F.min(failed_run_id)
    )
    empty_count, failed_count, first_failed_id = summary.first()
    if failed_count:
        raise ExtractionError(
            f"{failed_count} runs failed, the first being run {first_failed_id}"
        )
    if empty_count:
        log.warning("%d runs extracted no data", empty_count)
