"""Extracts download targets from portal pages: bulletins, spreadsheets and data endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    length,
    lit,
    lower,
    row_number,
    rtrim,
    size,
    substring,
    transform,
    when,
)

from mirante.functions import html
from mirante.functions.bodies import unescape_attribute, unescape_text
from mirante.functions.dates import MONTH_NAMES, extract_first_year
from mirante.functions.periods import (
    extract_bulletin_year,
    extract_half_year,
    extract_sheet_year,
)
from mirante.functions.text import SPACE, contains_any, extract_all, trim
from mirante.operators.rows import evaluate_once, unnest

# Keywords that identify relevant links and URLs.
BULLETIN_KEYWORDS = ("boletim", "mensal", "indicador", *MONTH_NAMES)
SCAN_KEYWORDS = (*BULLETIN_KEYWORDS, "relatorio")
SHEET_KEYWORDS = ("violencia", "domestica", "doméstica", "mulher", "feminicidio")
ENDPOINT_KEYWORDS = ("api", "dados", "data", "ocorrencia", "estatistica")

# Endpoints to try when none are found in a page's scripts.
FALLBACK_ENDPOINTS = (
    "api/dados",
    "api/estatisticas",
    "api/ocorrencias",
    "dados.json",
    "/api/seguranca/dados",
)

# Matches HTTP requests in JavaScript and captures the URL, including its quotes.
_REQUEST_URL_PATTERN = rf"""(?:fetch\(|axios\.get\(|(?:url:|\.open\((?:'GET'|"GET"),){SPACE}*+)('[^']++'|"[^"]++")"""


def _pages(downloads: DataFrame) -> DataFrame:
    return downloads.where("kind = 'page' AND http_status = 200 AND body IS NOT NULL")


def _build_portal_url(path: Column) -> Column:
    return concat(lit("https://"), "portal", path)


def _to_absolute_url(href: Column) -> Column:
    return when(href.startswith("/"), _build_portal_url(href)).otherwise(href)


def page_links(downloads: DataFrame) -> DataFrame:
    """Extract every link and its anchor text from the downloaded pages, numbered in document order."""
    anchors = unnest(
        _pages(downloads), html.extract_anchors("body"), "anchor", "link_no"
    )
    decoded = anchors.withColumns(
        {
            "address": unescape_attribute(html.extract_href("anchor")),
            "text": unescape_text(html.strip_markup("anchor")),
        }
    )
    links = evaluate_once(decoded, href=col("address"), anchor_text=trim("text"))
    return links.select("fetch_id", "portal", "link_no", "href", "anchor_text")


def _filter_file_links(
    links: DataFrame, extensions: Sequence[str], keywords: Sequence[str]
) -> DataFrame:
    href = lower("href")
    text = lower("anchor_text")
    return links.where(
        contains_any(href, extensions)
        & (contains_any(href, keywords) | contains_any(text, keywords))
    )


def _distinct_bulletins(
    links: DataFrame, keywords: Sequence[str], year: Column, url: Column
) -> DataFrame:
    return (
        _filter_file_links(links, [".pdf"], keywords)
        .withColumns({"ano": year, "bulletin_url": url})
        .where("ano IS NOT NULL")
        .groupBy("fetch_id", "ano", "bulletin_url")
        .agg(F.min("link_no").alias("link_no"))
    )


def bulletin_links(links: DataFrame) -> DataFrame:
    """Return each page's deduplicated monthly bulletin links with their year."""
    return _distinct_bulletins(
        links,
        BULLETIN_KEYWORDS,
        extract_bulletin_year("href", "anchor_text"),
        _to_absolute_url(col("href")),
    )


def build_bulletin_queue(links: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank each page's bulletins for scanning, latest year first. Years in URL directory names are also matched.

    A page's links come from a single input row, which bounds the size of its window partition.
    """
    href = col("href")
    year = coalesce(extract_first_year(href), extract_first_year("anchor_text"))
    url = when(href.startswith("http"), href).otherwise(_build_portal_url(href))
    queue_no = row_number().over(
        Window.partitionBy("fetch_id").orderBy(desc("ano"), "link_no")
    )
    return (
        _distinct_bulletins(links, SCAN_KEYWORDS, year, url)
        .select("fetch_id", queue_no.alias("queue_no"), "ano", "bulletin_url")
        .withColumn(
            "within_limit", lit(True) if limit is None else col("queue_no") <= limit
        )
    )


def sheet_links(links: DataFrame) -> DataFrame:
    """Return links to domestic-violence spreadsheets, with the year and half-year parsed from each link."""
    return _filter_file_links(links, [".xls", ".csv"], SHEET_KEYWORDS).select(
        "fetch_id",
        "link_no",
        _to_absolute_url(col("href")).alias("sheet_url"),
        "anchor_text",
        extract_sheet_year("href", "anchor_text").alias("ano"),
        extract_half_year("anchor_text").alias("semestre"),
    )


def api_endpoints(downloads: DataFrame) -> DataFrame:
    """Extract the data endpoints requested by each page's scripts, using ``FALLBACK_ENDPOINTS`` if there are none."""

    def resolve_url(path: Column) -> Column:
        page_relative_url = concat(rtrim("url", lit("/")), lit("/"), path)
        return (
            when(path.startswith("/"), _build_portal_url(path))
            .when(path.startswith("http"), path)
            .otherwise(page_relative_url)
        )

    quoted_paths = flatten(
        transform(
            html.extract_scripts("body"),
            lambda script: extract_all(script, _REQUEST_URL_PATTERN),
        )
    )
    request_paths = transform(
        quoted_paths, lambda text: substring(text, 2, length(text) - 2)
    )
    endpoint_paths = F.filter(
        request_paths, lambda path: contains_any(lower(path), ENDPOINT_KEYWORDS)
    )
    paths = when(col("is_fallback"), lit(list(FALLBACK_ENDPOINTS))).otherwise(
        col("found")
    )
    return (
        evaluate_once(_pages(downloads), found=endpoint_paths)
        .withColumn("is_fallback", size("found") == 0)
        .select(
            "fetch_id",
            explode(array_distinct(transform(paths, resolve_url))).alias("endpoint"),
            "is_fallback",
        )
    )
