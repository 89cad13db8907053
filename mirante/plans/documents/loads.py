"""Loads documents into the crime tables and records the outcome of each file."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    expr,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
    zeroifnull,
)

from mirante.functions.columns import classify
from mirante.functions.dates import utc_now
from mirante.operators.ranking import get_max_or_zero
from mirante.operators.rows import union_all
from mirante.plans.crime.tables import CRIMES, in_crime_table
from mirante.plans.documents import cells, periods, scans
from mirante.plans.documents.bulletins import bulletins
from mirante.plans.documents.history import (
    FAILED,
    HISTORY,
    ROW_COUNT_COLUMNS,
    SKIPPED,
    SUCCEEDED,
)
from mirante.plans.documents.names import Gazetteer
from mirante.plans.documents.sheets import sheets, violence_rows
from mirante.plans.portals import links
from mirante.session import cached, run_concurrently, materialize
from mirante.sources.store import StagedWrite, Store, Table
from mirante.sources.tables import (
    conform_to_schema,
    empty_table,
    read_table,
    repartition_for_parallelism,
)

log = logging.getLogger(__name__)

BULLETIN_LINKS = Table("bulletin_links")
SHEET_LINKS = Table("sheet_links")

Reader = Callable[[DataFrame], DataFrame]

_NEW_ROW_SCHEMA = {name: dtype for name, dtype in CRIMES.schema.items() if name != "id"}
_LAST_ID_KEY = "last_crime_id"
_COLUMN_RENAMES = {"url": "fonte", "fetched_at": "data_coleta"}


@dataclass(frozen=True)
class LoadMethod:
    """A strategy for loading documents.

    ``documents`` filters the downloads and adds their period, ``decoded`` is a SQL predicate for successfully decoded
    files, and ``readers`` extract the crime rows. With ``once_per_period``, a file is skipped if its portal already
    has rows for its period.
    """

    data_type: str
    documents: Reader
    decoded: str
    readers: tuple[Reader, ...]
    once_per_period: bool = False

    def files(self, downloads: DataFrame) -> DataFrame:
        """Return the downloads this method handles. Those without a year have no period and are excluded."""
        return self.documents(downloads).where("ano IS NOT NULL")

    def crime_rows(self, files: DataFrame) -> DataFrame:
        """Run each reader on ``files`` and union the results, conformed to the crime table schema."""
        extracted_dfs = (
            reader(files).withColumnsRenamed(_COLUMN_RENAMES) for reader in self.readers
        )
        return union_all(
            conform_to_schema(df, _NEW_ROW_SCHEMA, fill_missing=True)
            for df in extracted_dfs
        )

    def problem(self) -> Column:
        """Return the error message for a file that cannot be loaded, or null if it can."""
        status = col("http_status")
        return (
            when(status.isNull(), "no response")
            .when(status != 200, format_string("HTTP status %d", status))
            .when(expr(self.decoded), None)
            .otherwise("the file could not be decoded")
        )


_HAS_PAGE_LIST = "doc_pages.text IS NOT NULL"
_HAS_SCANNED_PAGES = "size(doc_pages.ocr_text) > 0"

BY_POSITION = LoadMethod(
    "boletim_mensal",
    bulletins,
    _HAS_PAGE_LIST,
    (cells.state_totals, cells.death_rows, cells.homicide_rows),
    once_per_period=True,
)
BY_HEADER = LoadMethod(
    "boletim_por_cabecalho",
    bulletins,
    _HAS_PAGE_LIST,
    (cells.property_crime_rows, cells.death_type_rows),
)
SCANNED_SECTIONS = LoadMethod(
    "boletim_digitalizado", bulletins, _HAS_SCANNED_PAGES, (scans.section_rows,)
)
VIOLENCE_SHEETS = LoadMethod(
    "violencia_domestica", sheets, "size(sheet_rows) >= 2", (violence_rows,)
)
REGULAR_METHODS = (BY_POSITION, VIOLENCE_SHEETS)


def build_scanned_years_method(gazetteer: Gazetteer) -> LoadMethod:
    """Build a method that loads five years of counts for the municipalities validated by ``gazetteer``."""

    def extract_yearly_rows(documents: DataFrame) -> DataFrame:
        lines = scans.front_page_years(documents).unionByName(
            scans.homicide_page_years(documents)
        )
        return scans.unpivot_years(lines, gazetteer)

    return LoadMethod(
        "boletim_digitalizado_anual",
        bulletins,
        _HAS_SCANNED_PAGES,
        (extract_yearly_rows,),
    )


def _build_history_entries(method: LoadMethod, files: DataFrame) -> DataFrame:
    """Build the initial history entry for each file from the metadata available before parsing."""
    return files.select(
        "fetch_id",
        "portal",
        "url",
        "fetched_at",
        "ano",
        "mes",
        method.problem().alias("problem"),
    )


def _read_pending_files(
    method: LoadMethod,
    downloads: DataFrame,
    filter_pending: Reader,
    existing_crimes: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the pending files' history entries, flagged with ``is_stored``, and their crime rows.

    Files flagged as already stored are filtered out before the readers run.
    """
    entries = _build_history_entries(method, filter_pending(method.files(downloads)))
    files = method.files(repartition_for_parallelism(downloads, "fetch_id"))
    if not method.once_per_period:
        return entries.withColumn("is_stored", lit(False)), method.crime_rows(
            filter_pending(files)
        )
    entries = materialize(periods.mark_stored(entries, existing_crimes))
    return entries, method.crime_rows(
        files.join(entries.where("NOT is_stored"), "fetch_id", "left_semi")
    )


def outcomes(
    method: LoadMethod, entries: DataFrame, crime_rows: DataFrame
) -> DataFrame:
    """Build each file's final history entry from its ``crime_rows``, as if the files were processed sequentially."""
    counts = crime_rows.groupBy("fetch_id").agg(
        *(
            count_if(col("tabela") == table).alias(name)
            for table, name in ROW_COUNT_COLUMNS.items()
        ),
        F.count("*").alias("registros_inseridos"),
        concat_ws("-", F.min("ano"), nullif(F.max("ano"), F.min("ano"))).alias("years"),
    )
    entries, is_loaded = entries.join(counts, "fetch_id", "left"), col("is_stored")
    if method.once_per_period:
        entries, is_loaded = periods.mark_duplicate_periods(
            entries, crime_rows
        ), is_loaded | col("is_taken")

    count_columns = [*ROW_COUNT_COLUMNS.values(), "registros_inseridos"]
    return entries.select(
        "fetch_id",
        "portal",
        lit(method.data_type).alias("tipo_dados"),
        col("url").alias("fonte"),
        "ano",
        "mes",
        col("fetched_at").alias("started_at"),
        utc_now().alias("finished_at"),
        classify({SKIPPED: is_loaded, FAILED: isnotnull("problem")}, SUCCEEDED).alias(
            "status"
        ),
        *(
            zeroifnull(when(~is_loaded, col(name))).alias(name)
            for name in count_columns
        ),
        is_loaded.cast("int").alias("registros_ignorados"),
        when(~is_loaded, col("years")).alias("anos_processados"),
        coalesce(
            when(is_loaded, "the period is already loaded"), "problem", lit("loaded")
        ).alias("mensagem"),
    )


def load_documents(
    store: Store,
    downloads: DataFrame,
    method: LoadMethod,
    full_reload: bool = False,
    limit: int | None = None,
) -> dict[str, int]:
    """Incrementally load the files ``method`` has not processed yet and return the row count written per table.

    Crime rows and history entries are published atomically, so a restart causes no duplicate or partial loads.
    ``full_reload`` starts from empty tables. ``limit`` caps the number of files considered, latest year first.
    """
    existing_crimes, history = (
        empty_table(store.spark, table.schema) if full_reload else store.read(table)
        for table in (CRIMES, HISTORY)
    )
    processed_ids = history.where(col("tipo_dados") == method.data_type).select(
        "fetch_id"
    )

    def filter_pending(candidates: DataFrame) -> DataFrame:
        unprocessed = candidates.join(processed_ids, "fetch_id", "left_anti")
        if limit is None:
            return unprocessed
        latest_ids = (
            method.files(downloads)
            .orderBy(desc("ano"), "fetch_id")
            .select("fetch_id")
            .limit(limit)
        )
        return unprocessed.join(latest_ids, "fetch_id", "left_semi")

    entries, crime_rows = _read_pending_files(
        method, downloads, filter_pending, existing_crimes
    )
    last_id = (
        store.progress[_LAST_ID_KEY]
        if _LAST_ID_KEY in store.progress
        else get_max_or_zero(existing_crimes, "id")
    )
    # Generate unique surrogate keys without an extra pass over the data. Like a database sequence, this leaves gaps.
    new_id = monotonically_increasing_id() + (last_id + 1)
    if method.once_per_period:
        # Deduplicating by period requires all new files to be parsed first.
        crime_rows = materialize(crime_rows)
        staged_history = store.write(HISTORY, outcomes(method, entries, crime_rows))
        succeeded = store.read_back(staged_history).where(col("status") == SUCCEEDED)
        staged_crimes = _write_crimes(
            store, crime_rows.join(succeeded, "fetch_id", "left_semi"), new_id
        )
    else:
        staged_crimes = _write_crimes(store, crime_rows, new_id)
        staged_history = store.write(
            HISTORY, outcomes(method, entries, store.read_back(staged_crimes))
        )

    publish_kwargs = {
        "replace" if full_reload else "append": {
            CRIMES: staged_crimes,
            HISTORY: staged_history,
        }
    }
    row_counts = store.publish(
        **publish_kwargs,
        progress={
            _LAST_ID_KEY: max(
                last_id, get_max_or_zero(store.read_back(staged_crimes), "id")
            )
        },
    )
    log.info(
        "%s: %d files handled, %d rows inserted",
        method.data_type,
        row_counts[HISTORY],
        row_counts[CRIMES],
    )
    return {table.name: count for table, count in row_counts.items()}


def _write_crimes(store: Store, crime_rows: DataFrame, row_id: Column) -> StagedWrite:
    """Stage the crime rows with ids, rebalancing so each task does not write a small file per table and year."""
    return store.write(
        CRIMES,
        crime_rows.hint("rebalance", *CRIMES.partition_by).withColumn("id", row_id),
    )


def open_crime_tables(spark: SparkSession, source: str, target: str) -> Store:
    """Open the crime tables at ``target``, seeding them on first use with a partitioned copy of ``source``."""
    store = Store(spark, target)
    if CRIMES not in store:
        records = conform_to_schema(
            read_table(spark, source, CRIMES.name), CRIMES.schema, fill_missing=True
        )
        store.publish(
            replace={
                CRIMES: _write_crimes(store, records.where(in_crime_table()), col("id"))
            }
        )
    return store


def extract_documents(spark: SparkSession, source: str, target: str) -> Store:
    """Run the full extraction: publish the pages' document links, then load bulletins and spreadsheets."""
    store = open_crime_tables(spark, source, target)
    downloads = read_table(spark, source, "portal_fetches")
    with cached(
        links.page_links(repartition_for_parallelism(downloads, "fetch_id"))
    ) as page_links:
        store.publish(
            replace={
                BULLETIN_LINKS: links.bulletin_links(page_links),
                SHEET_LINKS: links.sheet_links(page_links),
            }
        )
    for method in REGULAR_METHODS:
        load_documents(store, downloads, method)
    return store


def dry_run(spark: SparkSession, source: str, latest: int | None = None) -> DataFrame:
    """Return the history ``extract_documents`` would record on its first run, without loading anything.

    ``latest`` limits the result to each method's N most recent files, plus the files their outcomes depend on.
    """
    downloads = read_table(spark, source, "portal_fetches")
    existing_crimes = read_table(spark, source, CRIMES.name)

    def build_history(method: LoadMethod) -> DataFrame:
        def filter_pending(candidates: DataFrame) -> DataFrame:
            if latest is None:
                return candidates
            all_entries = _build_history_entries(method, method.files(downloads))
            latest_entries = all_entries.orderBy(
                desc("fetched_at"), desc("fetch_id")
            ).limit(latest)
            required_files = (
                periods.get_ids_with_predecessors(latest_entries, all_entries)
                if method.once_per_period
                else latest_entries
            )
            return candidates.join(
                required_files.select("fetch_id"), "fetch_id", "left_semi"
            )

        entries, crime_rows = _read_pending_files(
            method, downloads, filter_pending, existing_crimes
        )
        return outcomes(
            method,
            entries,
            materialize(
                crime_rows.select("fetch_id", "portal", "tabela", "ano", "mes")
            ),
        )

    return union_all(
        run_concurrently(
            spark, *(partial(build_history, method) for method in REGULAR_METHODS)
        )
    )
