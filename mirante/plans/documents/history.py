"""The extraction history table (one row per processed file) and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from mirante.operators.ranking import top_rows
from mirante.plans.crime.tables import DEATHS, HOMICIDE, ROBBERY, THEFT
from mirante.sources.store import Table

SUCCEEDED = "sucesso"
SKIPPED = "ignorado"
FAILED = "erro"

ROW_COUNT_COLUMNS = {
    ROBBERY: "roubo_rows",
    THEFT: "furto_rows",
    DEATHS: "death_rows",
    HOMICIDE: "homicide_rows",
}
"""Maps each table loaded from bulletins to its per-file row count column."""

HISTORY = Table(
    "extraction_history",
    {
        "fetch_id": "bigint",
        "portal": "string",
        "tipo_dados": "string",
        "fonte": "string",
        "ano": "int",
        "mes": "int",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
        **dict.fromkeys(ROW_COUNT_COLUMNS.values(), "bigint"),
        "registros_inseridos": "bigint",
        "registros_ignorados": "int",
        "anos_processados": "string",
        "mensagem": "string",
    },
)
DISPLAY_COLUMNS = (
    "fetch_id",
    "started_at",
    "status",
    "tipo_dados",
    "fonte",
    "registros_inseridos",
    "registros_ignorados",
)


def summarise_by(history_df: DataFrame, *columns: str) -> DataFrame:
    """Count files by status and sum inserted rows, grouped by ``columns`` or globally if none are given."""
    statuses = {"succeeded": SUCCEEDED, "skipped": SKIPPED, "failed": FAILED}
    return history_df.groupBy(*columns).agg(
        count("*").alias("files"),
        *(
            count_if(col("status") == status).alias(name)
            for name, status in statuses.items()
        ),
        coalesce(F.sum("registros_inseridos"), lit(0)).alias("registros_inseridos"),
    )


def summarise_by_portal(history_df: DataFrame) -> DataFrame:
    """Count files by status and sum inserted rows per portal and document type."""
    return summarise_by(history_df, "portal", "tipo_dados")


def get_latest_entries(history_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recent entries across all portals."""
    return top_rows(
        history_df.select(*DISPLAY_COLUMNS),
        limit,
        [desc("started_at"), desc("fetch_id")],
    )
