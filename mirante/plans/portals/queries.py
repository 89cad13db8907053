"""Portal jobs over a folder of input tables. Loads write to a new store in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mirante.operators.rows import union_all
from mirante.plans.portals import links, load, records
from mirante.sources.store import Store, Table
from mirante.sources.tables import read_table, repartition_for_parallelism


def _read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, folder, "portal_fetches"), "fetch_id"
    )


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return every link on the portal pages with its anchor text."""
    return links.page_links(_read_downloads(spark, folder)).drop("portal")


def bulletin_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly bulletin links on each page with their year."""
    return links.bulletin_links(links.page_links(_read_downloads(spark, folder)))


def bulletin_queue(
    spark: SparkSession, folder: str, limit: int | None = 2
) -> DataFrame:
    """Return each page's bulletins in scan order, flagging the first ``limit``."""
    return links.build_bulletin_queue(
        links.page_links(_read_downloads(spark, folder)), limit
    )


def sheet_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the domestic-violence spreadsheet links on each page with their year and half-year."""
    return links.sheet_links(links.page_links(_read_downloads(spark, folder)))


def api_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the API endpoints referenced in each page's scripts."""
    return links.api_endpoints(_read_downloads(spark, folder))


def json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record field in the JSON responses, regardless of the response envelope."""
    extracted = records.extract_records(
        _read_downloads(spark, folder).where("kind = 'api'")
    )
    return records.explode_fields(extracted.where("table_no = 0")).drop("table_no")


def table_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per HTML table cell with its column header."""
    extracted = records.extract_records(
        _read_downloads(spark, folder).where(records.HAS_TABLE)
    )
    return records.explode_fields(extracted.where("table_no > 0"))


def normalised_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records in the standard crime record schema with their ``accepted`` flag."""
    normalised = records.normalise(
        records.extract_records(_read_downloads(spark, folder))
    )
    return normalised.select(
        *records.RECORD_KEY, *records.TEXT_FIELDS, *records.NUMBER_FIELDS, "accepted"
    )


def _run_load(spark: SparkSession, folder: str) -> Store:
    store = Store.scratch(spark, "portal-records")
    load.load_records(
        store, read_table(spark, folder, "portal_fetches"), f"{store.path}/exports"
    )
    return store


def loaded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store and export the records of every run, and return the stored table."""
    return _run_load(spark, folder).read(load.RECORDS)


def record_listings(
    spark: SparkSession,
    folder: str,
    municipio: str = "Zuveçaia",
    tipo_ocorrencia: str = "Roubo de carga",
    ano: int = 2024,
    mes: int = 1,
) -> DataFrame:
    """Return stored records filtered separately by municipality, type, year and month, labelled by ``variant``."""
    store = _run_load(spark, folder)
    variants = {
        "municipality": {"municipio": municipio},
        "type": {"tipo_ocorrencia": tipo_ocorrencia},
        "year": {"ano": ano},
        "month": {"ano": ano, "mes": mes},
    }
    return union_all(
        load.list_records(store, **filters).select(lit(variant).alias("variant"), "*")
        for variant, filters in variants.items()
    )


def _get_accepted_records(spark: SparkSession, folder: str) -> DataFrame:
    return load.get_records_to_load(
        read_table(spark, folder, "portal_fetches"), with_raw=False
    ).where("accepted")


def record_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate accepted records by municipality and by occurrence type."""
    return load.record_totals(_get_accepted_records(spark, folder))


def largest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 accepted records by quantity."""
    return load.largest_records(_get_accepted_records(spark, folder))


def validated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Store, validate and return the metrics for every run."""
    metrics = load.run_metrics(read_table(spark, folder, "portal_fetches"))
    stored = Store.scratch(spark, "portal-runs").replace(Table("run_metrics"), metrics)
    load.validate_runs(stored)
    return stored
