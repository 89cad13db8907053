"""Plans the document downloads for each portal crawl and lists those that are still outstanding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, row_number, when

from mirante.functions.columns import classify
from mirante.functions.periods import extract_bulletin_month
from mirante.operators.lookup import join_lookup
from mirante.plans.documents.periods import mark_stored
from mirante.plans.portals import links
from mirante.session import materialize
from mirante.sources.store import Store, Table
from mirante.sources.tables import repartition_for_parallelism

_PLANNED_FILE_SCHEMA = {
    "fetch_id": "bigint",
    "plan_no": "int",
    "portal": "string",
    "kind": "string",
    "url": "string",
    "ano": "int",
    "mes": "int",
    "status": "string",
}
DOWNLOAD_PLAN = Table("download_plan", _PLANNED_FILE_SCHEMA)
WORK_LIST = Table("download_work_list", _PLANNED_FILE_SCHEMA)


def _extract_linked_files(downloads: DataFrame) -> DataFrame:
    """Extract and number each page's linked files: bulletins (latest year first), then spreadsheets.

    Each window partition comes from a single input row, which bounds its size.
    """
    page_links = materialize(
        links.page_links(repartition_for_parallelism(downloads, "fetch_id"))
    )
    bulletins = links.bulletin_links(page_links).selectExpr(
        "*", "'bulletin' AS kind", "bulletin_url AS url"
    )
    sheets = links.sheet_links(page_links).selectExpr(
        "*", "'sheet' AS kind", "sheet_url AS url"
    )
    files = bulletins.withColumn("mes", extract_bulletin_month("url")).unionByName(
        sheets, allowMissingColumns=True
    )

    bulletin_year = when(col("kind") == "bulletin", col("ano"))
    plan_no = row_number().over(
        Window.partitionBy("fetch_id").orderBy("kind", bulletin_year.desc(), "link_no")
    )
    pages = downloads.where("kind = 'page'").select("fetch_id", "run_id", "portal")
    return files.select(
        "fetch_id", plan_no.alias("plan_no"), "kind", "url", "ano", "mes"
    ).join(pages, "fetch_id")


def plan_downloads(store: Store, downloads: DataFrame, crimes: DataFrame) -> DataFrame:
    """Publish and return every linked file with its status, and publish outstanding ones as the downloader's work list.

    A bulletin is 'skipped' if ``crimes`` has rows for its portal and period. Any other file is 'downloaded' if it was
    fetched successfully in the same run, 'failed' if every attempt in that run failed, and 'pending' if none was made.
    """
    join_keys = ["run_id", "kind", "url"]
    attempts = downloads.where("kind IN ('bulletin', 'sheet')").groupBy(join_keys)
    attempts = attempts.agg(
        bool_or(col("http_status").eqNullSafe(200)).alias("arrived")
    )
    status = classify(
        {
            "skipped": "kind = 'bulletin' AND is_stored",
            "downloaded": "arrived",
            "failed": "NOT arrived",
        },
        "pending",
    )
    files = join_lookup(
        mark_stored(materialize(_extract_linked_files(downloads)), crimes),
        attempts,
        join_keys,
    )
    staged_plan = store.write(DOWNLOAD_PLAN, files.withColumn("status", status))
    outstanding = store.read_back(staged_plan).where("status IN ('pending', 'failed')")
    store.publish(replace={DOWNLOAD_PLAN: staged_plan, WORK_LIST: outstanding})
    return store.read(DOWNLOAD_PLAN)
