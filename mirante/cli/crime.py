"""Commands that extract crime statistics from portal downloads and publish the dashboard tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from mirante.cli.options import SOURCE_OPTION, TARGET_OPTION, CommandRegistry, option
from mirante.operators.structure import check_structure
from mirante.plans.crime import dashboard
from mirante.plans.crime.tables import CRIME_TABLES, CRIMES
from mirante.plans.documents import loads, planning
from mirante.plans.documents.declarations import DECLARATIONS
from mirante.plans.documents.history import HISTORY, summarise_by_portal
from mirante.plans.documents.names import Gazetteer
from mirante.plans.documents.sheets import read_csv_sheets
from mirante.plans.portals import load as record_load
from mirante.sources.saved import read_saved_downloads
from mirante.sources.store import Store, Table
from mirante.sources.tables import read_table

command = CommandRegistry()

EXPORTS = option("--exports", "the folder for the exported files", required=True)
PORTAL = option("--portal", "the portal that published it", required=True)
CRIME_SELECTION = (
    option("--store", "the store that holds the crime tables", required=True),
    option("--table", "only this crime table", choices=CRIME_TABLES),
    option("--year", "only this year", type=int),
    option("--month", "only this month", type=int),
    option("--municipality", "only this municipality"),
    option("--region", "only this region"),
)

_METHODS = {
    "position": loads.BY_POSITION,
    "header": loads.BY_HEADER,
    "sections": loads.SCANNED_SECTIONS,
    "sheets": loads.VIOLENCE_SHEETS,
}


def _read_filtered_crimes(spark: SparkSession, args: Namespace) -> DataFrame:
    crimes_df = Store(spark, args.store).read(CRIMES)
    return dashboard.filter_records(
        crimes_df, args.table, args.year, args.month, args.municipality, args.region
    )


def _load_and_validate(downloads_df: DataFrame, args: Namespace) -> None:
    record_load.load_records(
        Store(downloads_df.sparkSession, args.target), downloads_df, args.exports
    )
    record_load.validate_runs(record_load.run_metrics(downloads_df))


@command(SOURCE_OPTION, TARGET_OPTION, EXPORTS)
def load_records(spark: SparkSession, args: Namespace) -> None:
    """Load and export records from API responses and HTML tables, and validate each run."""
    _load_and_validate(read_table(spark, args.source, "portal_fetches"), args)


@command(
    option("path", "a saved file, or a folder of them"),
    option(
        "--kind",
        "whether they are API responses or pages",
        choices=["api", "page"],
        required=True,
    ),
    PORTAL,
    TARGET_OPTION,
    EXPORTS,
)
def load_saved_records(spark: SparkSession, args: Namespace) -> None:
    """Load and export records from saved JSON or HTML files."""
    _load_and_validate(
        read_saved_downloads(spark, args.path, args.portal, args.kind), args
    )


@command(
    option("--store", "the store that holds the generic records", required=True),
    option("--municipality", "only this municipality"),
    option("--type", "only this type of occurrence"),
    option("--year", "only this year", type=int),
    option("--month", "only this month", type=int),
    option(
        "--output", "a new folder to write the records to, as Parquet", required=True
    ),
)
def list_records(spark: SparkSession, args: Namespace) -> None:
    """Write the stored generic records that match the filters to Parquet."""
    store = Store(spark, args.store)
    record_load.list_records(
        store, args.municipality, args.type, args.year, args.month
    ).write.parquet(args.output)


@command(SOURCE_OPTION, TARGET_OPTION)
def plan_downloads(spark: SparkSession, args: Namespace) -> None:
    """List bulletins and spreadsheets linked from portal pages that are not yet stored or downloaded."""
    store = loads.open_crime_tables(spark, args.source, args.target)
    planning.plan_downloads(
        store, read_table(spark, args.source, "portal_fetches"), store.read(CRIMES)
    )


@command(
    option("--store", "the store to check", required=True),
    option(
        "--tables",
        "the tables that it should hold",
        nargs="+",
        choices=DECLARATIONS,
        default=list(DECLARATIONS),
    ),
)
def check_extraction(spark: SparkSession, args: Namespace) -> bool:
    """Validate the extraction tables against their declared schemas; print mismatches and fail if any are found."""
    findings_df = check_structure(
        Store(spark, args.store), [DECLARATIONS[name] for name in args.tables]
    )
    mismatches = findings_df.where("finding <> 'ok'").collect()
    for row in mismatches:
        print(f"{row.table_name}.{row.column_name}: {row.finding}")
    return not mismatches


@command(SOURCE_OPTION, TARGET_OPTION)
def extract_documents(spark: SparkSession, args: Namespace) -> None:
    """Load new bulletins and spreadsheets into the crime tables."""
    summarise_by_portal(
        loads.extract_documents(spark, args.source, args.target).read(HISTORY)
    ).show()


@command(
    SOURCE_OPTION,
    TARGET_OPTION,
    option("--method", "how to read them", choices=[*_METHODS, "years"], required=True),
    option(
        "--full-reload",
        "start from empty crime and history tables",
        action="store_true",
    ),
    option("--limit", "load only so many files, newest year first", type=int),
)
def load_documents(spark: SparkSession, args: Namespace) -> None:
    """Load bulletins or spreadsheets into the crime tables using the selected extraction method."""
    method = _METHODS.get(args.method) or loads.build_scanned_years_method(
        Gazetteer.from_folder(spark, args.source)
    )
    downloads_df = read_table(spark, args.source, "portal_fetches")
    loads.load_documents(
        Store(spark, args.target), downloads_df, method, args.full_reload, args.limit
    )


@command(
    option("path", "a CSV file, or a folder of them"),
    TARGET_OPTION,
    PORTAL,
    option(
        "--title", "a text that names its year and half-year; by default the file name"
    ),
    option("--separator", "the character between cells", default=","),
)
def load_csv_sheet(spark: SparkSession, args: Namespace) -> None:
    """Load a domestic-violence spreadsheet that was saved as CSV."""
    sheets_df = read_csv_sheets(
        spark, args.path, args.portal, args.title, args.separator
    )
    loads.load_documents(Store(spark, args.target), sheets_df, loads.VIOLENCE_SHEETS)


@command(*CRIME_SELECTION, TARGET_OPTION)
def publish_crime_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish each crime dashboard metric as a table."""
    metrics = dashboard.build_all_metrics(_read_filtered_crimes(spark, args))
    Store(spark, args.target).publish(
        replace={Table(name): df for name, df in metrics.items()}
    )


@command(*CRIME_SELECTION, EXPORTS)
def export_crimes(spark: SparkSession, args: Namespace) -> None:
    """Export crime records as a CSV report."""
    print(
        dashboard.export_report(_read_filtered_crimes(spark, args), args.exports)
        or "There are no rows to export"
    )
