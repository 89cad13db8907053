"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same site.

Pages with adjacent paths share a template. Each page's lines are aligned with its neighbour's by longest common
subsequence, and the shared lines are removed. Semantic markup, where present, corrects two cases that a diff gets
wrong: ads and comments that vary between pages are removed, and prose marked up as an article is kept even if the
neighbour quotes it.

Neighbours are found by numbering all paths with range partitioning, so a host is never processed as a single group.
Only line hashes are shuffled for the comparison.
"""

from __future__ import annotations

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    lower,
    regexp_extract,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mirante.llm.alignment import longest_common_subsequence
from mirante.llm.markup import FURNITURE, PROSE, UNMARKED, page_lines
from mirante.llm.words import batched_text_udf
from mirante.llm.workspace import save_result, workspace
from mirante.operators.keyed import first_per_key
from mirante.operators.ranking import number_rows

_URL = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^?#]*)"
_PAGE_KEY_COLUMNS = ["host", "path", "digest"]


def _page_key() -> list[Column]:
    """Return a page's host, path (no trailing slash) and HTML hash. Host and path are empty if the URL has no host."""
    url = coalesce("url", lit(""))
    return [
        lower(regexp_extract(url, _URL, 1)).alias("host"),
        rtrim(regexp_extract(url, _URL, 2), lit("/")).alias("path"),
        xxhash64("html").alias("digest"),
    ]


def _lines(use_markup: bool) -> Column:
    def parse_pages(pages: pa.Array) -> pa.Array:
        parsed_pages = map(page_lines, pages.to_pylist())
        lines = [
            [(line, role if use_markup else UNMARKED) for line, role in page]
            for page in parsed_pages
        ]
        return pa.array(
            lines, pa.list_(pa.struct({"text": pa.string(), "role": pa.int8()}))
        )

    return batched_text_udf(parse_pages, "array<struct<text: string, role: byte>>")(
        "html"
    )


def _find_adjacent_pages(page_hashes: DataFrame) -> DataFrame:
    """For each path, return one page from the previous path and one from the next path on the same host."""
    paths = number_rows(
        first_per_key(page_hashes, ["host", "path"], ["digest"]).drop("roles"),
        "place",
        ["host", "path"],
    )
    candidates = paths.select(
        "host",
        explode(array(col("place") - 1, col("place") + 1)).alias("place"),
        "path",
        "hashes",
    )
    pages = sort_array(collect_list(struct("path", "hashes")))
    neighbours = candidates.groupBy("host", "place").agg(pages.alias("around"))
    return paths.join(neighbours, ["host", "place"]).select("host", "path", "around")


def _flag_shared_lines(
    path: str, hashes: list[int], roles: list[int], around: list[dict]
) -> list[bool] | None:
    """Flag the lines shared with the nearest neighbour.

    A neighbour that shares every content line is a duplicate and cannot identify the template, so it is skipped.
    """
    for neighbour in sorted(
        around, key=lambda page: -len(commonprefix([path, page["path"]]))
    ):
        shared = set(longest_common_subsequence(hashes, neighbour["hashes"]))
        if any(
            role != FURNITURE and line_no not in shared
            for line_no, role in enumerate(roles)
        ):
            return [line_no in shared for line_no in range(len(hashes))]
    return None


def _flag_shared_lines_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_flag_shared_lines(**page.as_py()) for page in pages], pa.list_(pa.bool_())
    )


def extract_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Add a ``text`` column with the main content of each page's ``html``, one block per line in document order.

    The nearest neighbour is the page at the previous or next distinct path, whichever shares the longer path prefix;
    ties go to the previous one. Scheme, query and fragment are ignored, so URL variants of one page are never compared.
    A page that is the only one on its host, or whose ``url`` is null or has no host, is filtered by markup alone, and
    keeps every line if ``use_markup`` is false. Null or empty HTML yields an empty string. All input rows are
    returned, and duplicate rows get the same text.
    """
    with workspace(pages.sparkSession) as save:
        hashes = transform("lines", lambda line: xxhash64(line["text"])).alias("hashes")
        page_hashes = pages.select(*_page_key(), _lines(use_markup).alias("lines"))
        page_hashes = page_hashes.select(
            *_PAGE_KEY_COLUMNS, hashes, col("lines.role").alias("roles")
        )
        page_hashes = save(
            page_hashes.where("host <> ''").dropDuplicates(_PAGE_KEY_COLUMNS)
        )
        with_neighbours = page_hashes.join(
            save(_find_adjacent_pages(page_hashes)), ["host", "path"]
        )
        shared = arrow_udf(_flag_shared_lines_batch, "array<boolean>")(
            struct("path", "hashes", "roles", "around")
        )
        diffs = save_result(
            with_neighbours.select(*_PAGE_KEY_COLUMNS, shared.alias("shared"))
        )

    def is_main_content(line: Column, line_no: Column) -> Column:
        return (line["role"] == PROSE) | (
            (line["role"] == UNMARKED) & ~get("shared", line_no).eqNullSafe(True)
        )

    # Re-parsing the pages is cheaper than storing their lines. Boilerplate lines become null to preserve line indices.
    lines = transform(
        _lines(use_markup), lambda line: when(line["role"] != FURNITURE, line)
    )
    rows = pages.drop("text").select(
        *_page_key(), lines.alias("lines"), struct("*").alias("row")
    )
    # Never broadcast: there is one diff per page, and its flags are much larger in memory than on disk.
    rows = rows.join(diffs.hint("merge"), _PAGE_KEY_COLUMNS, "left")
    return rows.select(
        "row.*",
        array_join(F.filter("lines", is_main_content)["text"], "\n").alias("text"),
    )
