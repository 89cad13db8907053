"""Document jobs over a folder of input tables. Load jobs write to a new store in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mirante.operators.rows import union_all
from mirante.operators.structure import check_structure
from mirante.plans.crime.tables import CRIMES
from mirante.plans.documents import cells, history, loads, profiles, scans
from mirante.plans.documents.bulletins import bulletins
from mirante.plans.documents.declarations import GENERIC_RECORDS, RUN_HISTORY
from mirante.plans.documents.names import Gazetteer, extract_scanned_names
from mirante.plans.documents.planning import plan_downloads
from mirante.plans.documents.sheets import sheets
from mirante.plans.portals.load import load_records
from mirante.session import new_scratch_path
from mirante.sources.store import Store
from mirante.sources.tables import read_table, repartition_for_parallelism

_WATCHED_MUNICIPALITIES = (
    "ZUVEÇAIA",
    "PORTO DRULÉS",
    "SÃO FLEXIM",
    "XITRUPUÃ-MIRIM",
    "BRIZOFANO",
)

_FIGURES = ["tabela", "ano", "mes", "municipio", "tipo", "quantidade"]
_OUTCOME = [
    "fonte",
    "ano",
    "mes",
    "status",
    *history.ROW_COUNT_COLUMNS.values(),
    "registros_inseridos",
]


def _read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "portal_fetches")


def _read_bulletins(spark: SparkSession, folder: str) -> DataFrame:
    return bulletins(
        repartition_for_parallelism(_read_downloads(spark, folder), "fetch_id")
    )


def _run_load(spark: SparkSession, folder: str, method: loads.LoadMethod) -> Store:
    store = Store.scratch(spark, "crime-tables")
    loads.load_documents(store, _read_downloads(spark, folder), method)
    return store


def _select_death_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "fetch_id",
        "table_no",
        "row_no",
        "municipio",
        "tipo AS tipo_morte",
        "quantidade",
    )


def _extract_yearly_rows(
    spark: SparkSession, folder: str, read: loads.Reader
) -> DataFrame:
    lines = read(_read_bulletins(spark, folder).where("ano IS NOT NULL"))
    yearly_rows = scans.unpivot_years(lines, Gazetteer.from_folder(spark, folder))
    return yearly_rows.select(
        "fetch_id", "page_no", "line_no", "ano", "tabela", "municipio", "quantidade"
    )


def bulletin_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year and month each downloaded bulletin covers."""
    return bulletins(_read_downloads(spark, folder)).select(
        "fetch_id", "file_name", "ano", "mes"
    )


def state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Extract state-wide robbery and theft totals from the first page of each bulletin."""
    totals = cells.state_totals(_read_bulletins(spark, folder))
    return totals.select("fetch_id", "table_no", "row_no", "tabela", "quantidade")


def death_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract violent deaths by municipality from the second page of each bulletin."""
    return _select_death_columns(cells.death_rows(_read_bulletins(spark, folder)))


def death_type_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract violent deaths by municipality and by type from second-page tables identified by their headers."""
    return _select_death_columns(cells.death_type_rows(_read_bulletins(spark, folder)))


def homicide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract homicide counts from the tables on any page about homicides."""
    return cells.homicide_rows(_read_bulletins(spark, folder)).selectExpr(
        "fetch_id",
        "page_no",
        "table_no",
        "row_no",
        "municipio",
        "tipo AS tipo_homicidio",
        "quantidade",
    )


def judged_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct name in the OCR lines with its municipality validation result."""
    return Gazetteer.from_folder(spark, folder).judge(
        extract_scanned_names(_read_bulletins(spark, folder))
    )


def front_page_years(spark: SparkSession, folder: str) -> DataFrame:
    """Extract robberies, thefts and deaths per municipality and year from the OCR lines of pages 1 and 2."""
    return _extract_yearly_rows(spark, folder, scans.front_page_years)


def homicide_years(spark: SparkSession, folder: str) -> DataFrame:
    """Extract five years of homicide counts per municipality from the OCR lines of pages 4 to 11."""
    return _extract_yearly_rows(spark, folder, scans.homicide_page_years).drop("tabela")


def keyword_report(
    spark: SparkSession,
    folder: str,
    municipalities: Sequence[str] = _WATCHED_MUNICIPALITIES,
    keywords: Sequence[str] = profiles.KEYWORDS,
) -> DataFrame:
    """Return the bulletin pages containing municipal data, with the matched names and keywords."""
    return profiles.keyword_report(
        _read_bulletins(spark, folder), municipalities, keywords
    )


def structure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimensions and headers of the tables on each bulletin page."""
    return profiles.profile_structure(bulletins(_read_downloads(spark, folder)))


def sheet_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the downloaded spreadsheets."""
    return profiles.sheet_columns(
        sheets(repartition_for_parallelism(_read_downloads(spark, folder), "fetch_id"))
    )


def table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append bulletin tables to the crime tables, skipping loaded periods, and return the outcome of each file."""
    store = loads.open_crime_tables(
        spark, folder, new_scratch_path(spark, "crime-tables")
    )
    loads.load_documents(store, _read_downloads(spark, folder), loads.BY_POSITION)
    return store.read(history.HISTORY).select("fetch_id", "portal", *_OUTCOME)


def header_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bulletin tables identified by their headers, and return the stored rows."""
    crimes = _run_load(spark, folder, loads.BY_HEADER).read(CRIMES)
    return crimes.select("fetch_id", "page_no", "table_no", "row_no", *_FIGURES)


def section_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the OCR lines by section heading, and return the stored rows."""
    crimes = _run_load(spark, folder, loads.SCANNED_SECTIONS).read(CRIMES)
    return crimes.select("fetch_id", "page_no", "line_no", *_FIGURES)


def year_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load five years of counts from each scanned bulletin, and return the outcome of each file."""
    store = _run_load(
        spark,
        folder,
        loads.build_scanned_years_method(Gazetteer.from_folder(spark, folder)),
    )
    return store.read(history.HISTORY).select("fetch_id", *_OUTCOME)


def sheet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the domestic-violence spreadsheets, and return the stored rows."""
    crimes = _run_load(spark, folder, loads.VIOLENCE_SHEETS).read(CRIMES)
    return crimes.selectExpr(
        "fetch_id",
        "row_no",
        "col_no",
        "ano",
        "semestre",
        "mes",
        "municipio",
        "tipo AS tipo_violencia",
        "quantidade",
    )


def extraction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full extraction and summarise its history per portal."""
    store = loads.extract_documents(
        spark, folder, new_scratch_path(spark, "crime-tables")
    )
    return history.summarise_by_portal(store.read(history.HISTORY))


def download_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Build the download plan from each page's links, and return every file with its status."""
    store = Store.scratch(spark, "download-plan")
    return plan_downloads(
        store, _read_downloads(spark, folder), read_table(spark, folder, CRIMES.name)
    )


def store_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the generic records and run history tables against their declarations, before and after loading."""
    target = new_scratch_path(spark, "extraction")
    store_before = Store(spark, target)
    store_after = loads.extract_documents(spark, folder, target)
    load_records(store_after, _read_downloads(spark, folder), f"{target}/exports")
    return union_all(
        check_structure(store, [GENERIC_RECORDS, RUN_HISTORY]).select(
            lit(phase).alias("phase"), "*"
        )
        for phase, store in {"before": store_before, "after": store_after}.items()
    )


def latest_history(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """Return the latest history entries from a dry run of the extraction."""
    return history.get_latest_entries(loads.dry_run(spark, folder, latest=limit), limit)


def history_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files the extraction would load, skip and fail on, by document type and year."""
    return history.summarise_by(loads.dry_run(spark, folder), "tipo_dados", "ano")
