"""Remove blocks of lines that are duplicated from an earlier document.

Each document containing a shared line is paired with the first document containing it, so the pair count is linear in
the number of lines rather than quadratic in group size. Each pair is aligned by patience diff on line hashes only.
Aligned blocks are removed from the later document, as are reordered runs of common lines. The text is shuffled only
once, to join it with the deletions.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from mirante.llm.alignment import patience_diff
from mirante.llm.rows import row_key
from mirante.llm.workspace import SaveFn, save_result, workspace
from mirante.operators.keyed import first_per_key
from mirante.operators.lookup import join_lookup

LOPSIDED = 8
"""Line count ratio (source to later document) above which a per-line lookup replaces joining the full source.

The alignment is the same, but a long source quoted by thousands of short documents is not replicated for each of them.
"""

_SCRAMBLED = 0.1
"""Stop realigning when a pass removes less than this fraction of the remaining common lines; one final scan follows."""


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the ``hashes``, lengths (``widths``) and multi-word flags (``phrases``) of each id's trimmed lines."""
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    hashed_docs = docs.select(
        col("doc_id").cast("long"), row_key().alias("key"), lines.alias("lines")
    ).select(
        "doc_id",
        "key",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: F.length(line)).alias("widths"),
        transform("lines", lambda line: line.contains(" ") | line.contains("\t")).alias(
            "phrases"
        ),
    )
    return first_per_key(hashed_docs, ["doc_id"], ["key"])


def _lines(hashed_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line."""
    lines = hashed_docs.select(
        "doc_id", posexplode(arrays_zip("hashes", "widths")).alias("line_no", "line")
    )
    return lines.where("line.widths > 0").select(
        "doc_id", "line_no", col("line.hashes").alias("hash")
    )


def _build_line_postings(hashed_docs: DataFrame) -> DataFrame:
    """Return a row per distinct line hash of a document, plus one for a whole-document hash, each with ``n_lines``.

    The document hash pairs a duplicate with its original even if all of its lines first appear in other documents.
    """
    nonblank_hashes = F.filter("hashes", lambda _, line_no: get("widths", line_no) > 0)
    docs = hashed_docs.select(
        "doc_id", size("hashes").alias("n_lines"), nonblank_hashes.alias("filled")
    )
    doc_hash = when(size("filled") > 1, xxhash64("filled"))
    posting_hashes = array_compact(array_append(array_distinct("filled"), doc_hash))
    return docs.select("doc_id", "n_lines", explode(posting_hashes).alias("hash"))


def _collect_ordered_hashes(order_column: str) -> Column:
    return sort_array(collect_set(struct(order_column, "hash")))["hash"].alias("hashes")


def _find_overlapping_pairs(
    hashed_docs: DataFrame, min_boilerplate_docs: int, save: SaveFn
) -> DataFrame:
    """Pair each document with the ``earlier`` ones where its lines first appear; ``stock`` lists boilerplate hashes."""
    postings = _build_line_postings(hashed_docs)
    first_doc = F.min(struct("doc_id", "n_lines"))
    hash_stats = postings.groupBy("hash").agg(
        first_doc.alias("first"), count("*").alias("copies")
    )
    length_ratio = col("first.n_lines") / col("n_lines")
    boilerplate_hashes = collect_list(
        when(col("copies") >= min_boilerplate_docs, col("hash"))
    )
    return save(
        postings.join(save(hash_stats.where("copies > 1")), "hash")
        .where("doc_id > first.doc_id")
        .groupBy(
            "doc_id",
            col("first.doc_id").alias("earlier"),
            length_ratio.alias("times_longer"),
        )
        .agg(F.min("copies").alias("copies"), boilerplate_hashes.alias("stock"))
    )


def _with_common_lines(pairs: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Add each pair's common line ``hashes`` in source order. Cost per pair scales with the later document's size."""
    source_lines = _lines(
        hashed_docs.join(
            pairs.select(col("earlier").alias("doc_id")).distinct(), "doc_id"
        )
    )
    first_positions = source_lines.groupBy(col("doc_id").alias("earlier"), "hash").agg(
        F.min("line_no").alias("line_no")
    )
    probe_lines = pairs.join(hashed_docs, "doc_id").select(
        *pairs.columns, explode(array_distinct("hashes")).alias("hash")
    )
    return (
        join_lookup(probe_lines, first_positions, ["earlier", "hash"], "inner")
        .groupBy(pairs.columns)
        .agg(_collect_ordered_hashes("line_no"))
    )


def _collect_candidate_sources(
    pairs: DataFrame, hashed_docs: DataFrame, rare_copies: int
) -> DataFrame:
    """Collect each document's candidate sources and their line hashes, ordered by rarest shared line."""
    # The source of a frequent line pairs with much of the corpus, so never replicate it to shorter documents.
    use_lookup = col("times_longer") > when(
        col("copies") <= rare_copies, LOPSIDED
    ).otherwise(1)
    source_docs = hashed_docs.select(
        col("doc_id").alias("earlier"), array_distinct("hashes").alias("hashes")
    )
    joined_pairs = pairs.where(~use_lookup).join(source_docs, "earlier")
    lookup_pairs = _with_common_lines(pairs.where(use_lookup), hashed_docs)
    sources = sort_array(collect_list(struct("copies", "earlier", "hashes")))
    return (
        joined_pairs.unionByName(lookup_pairs)
        .groupBy("doc_id")
        .agg(sources.alias("partners"))
    )


def _split_consecutive_runs(places: list[int]) -> list[list[int]]:
    """Split the ascending positions in ``places`` into runs of consecutive values."""
    return [
        [pos for _, pos in run]
        for _, run in groupby(enumerate(places), lambda item: item[1] - item[0])
    ]


def _find_repeated_positions(
    common: dict[int, int], lengths: list[int], earlier: list[int], min_chars: int
) -> set[int]:
    """Return the positions in ``common`` (position to line hash) that belong to blocks duplicated from ``earlier``."""

    def filter_by_block_length(positions: list[int]) -> set[int]:
        return {
            pos
            for run in _split_consecutive_runs(positions)
            if sum(lengths[pos] for pos in run) >= min_chars
            for pos in run
        }

    duplicates, remaining = set(), list(common)
    # Alignment preserves order on both sides, so realign the remaining lines to detect moved blocks.
    while remaining:
        # Align only a line's first occurrence, but treat all its occurrences in the later document as matches.
        distinct_hashes, n_before = list(
            dict.fromkeys(common[pos] for pos in remaining)
        ), len(remaining)
        matched = {
            distinct_hashes[i]
            for i in patience_diff(
                distinct_hashes,
                list(filter(set(distinct_hashes).__contains__, earlier)),
            )
        }
        duplicates |= filter_by_block_length(
            [pos for pos in remaining if common[pos] in matched]
        )
        remaining = [pos for pos in remaining if pos not in duplicates]
        if n_before - len(remaining) < _SCRAMBLED * n_before:
            break

    # Also remove runs adjacent only to deleted blocks: they are short only because those blocks were aligned first.
    boundaries = duplicates | {-1, len(lengths)} if duplicates else set()
    isolated_runs = (
        run
        for run in _split_consecutive_runs(remaining)
        if run[0] - 1 in boundaries and run[-1] + 1 in boundaries
    )
    return duplicates.union(filter_by_block_length(remaining), *isolated_runs)


def _find_line_origins(
    hashes: list[int],
    lengths: list[int],
    is_multiword: list[bool],
    boilerplate: list[int],
    sources: list[dict],
    min_chars: int,
) -> list[int | None]:
    """Return the id of the source that each line of a document duplicates, or None if the line is kept."""
    nonblank_line_nos = [line_no for line_no, length in enumerate(lengths) if length]
    positions_by_hash = defaultdict(list)
    origins = {}
    nonblank_lengths = list(filter(None, lengths))
    for pos, line_no in enumerate(nonblank_line_nos):
        positions_by_hash[hashes[line_no]].append(pos)

    boilerplate_hashes = set(boilerplate)
    for source in sources:
        # Lines attributed to another source still count towards a block, so source order does not affect the text.
        common = dict(
            sorted(
                (pos, line_hash)
                for line_hash in source["hashes"]
                for pos in positions_by_hash.get(line_hash, ())
            )
        )
        if all(nonblank_line_nos[pos] in origins for pos in common):
            continue
        frequent_runs = _split_consecutive_runs(
            [
                pos
                for pos, line_hash in common.items()
                if line_hash in boilerplate_hashes
            ]
        )
        boilerplate_runs = (
            run
            for run in frequent_runs
            if len(run) > 1 or is_multiword[nonblank_line_nos[run[0]]]
        )
        for pos in _find_repeated_positions(
            common, nonblank_lengths, source["hashes"], min_chars
        ).union(*boilerplate_runs):
            origins.setdefault(nonblank_line_nos[pos], source["earlier"])

    line_origins = []
    current_origin = origins.get(nonblank_line_nos[0])
    for line_no, length in enumerate(lengths):
        current_origin = origins.get(line_no) if length else current_origin
        line_origins.append(current_origin)
    return line_origins


def _line_origins_column(min_chars: int) -> Column:
    def find_origins(
        hashes: pa.Array,
        lengths: pa.Array,
        is_multiword: pa.Array,
        boilerplate: pa.Array,
        sources: pa.Array,
    ) -> pa.Array:
        documents = zip(
            hashes, lengths, is_multiword, boilerplate, sources, strict=True
        )
        line_origins = [
            _find_line_origins(*(value.as_py() for value in document), min_chars)
            for document in documents
        ]
        return pa.array(line_origins, pa.list_(pa.int64()))

    return arrow_udf(find_origins, "array<long>")(
        "hashes", "widths", "phrases", "stock", "partners"
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    rare_copies: int = 1000,
    min_boilerplate_docs: int = 5,
) -> DataFrame:
    """Remove duplicate blocks from ``text``, adding a ``removed_lines`` count and the ``copied_from`` source ids.

    Documents are ordered by ``doc_id``, so the first occurrence of every line is kept, as are repeats within a single
    document. Lines are compared by 64-bit hash after trimming spaces, tabs and carriage returns. Blank lines never
    match and are kept or removed with the preceding line. Blocks shorter than ``min_chars`` characters are kept as
    chance matches, unless they have multiple words and each line is in at least ``min_boilerplate_docs`` documents.

    Every pair is aligned on all its common lines. ``rare_copies`` affects only the join strategy, not the result: if
    the lines that formed a pair occur in more documents than that, the source is not replicated to a shorter document.

    All rows are returned; a full duplicate gets empty text, unless it is treated entirely as a chance match. Null or
    empty texts and rows with a null id pass through unchanged. Rows with the same id and text get the same result. If
    an id has several different texts, only the one with the smallest hash is processed.
    """
    with workspace(docs.sparkSession) as save:
        hashed_docs = save(_hash_lines(docs))
        pairs = _find_overlapping_pairs(hashed_docs, min_boilerplate_docs, save)
        boilerplate = pairs.groupBy("doc_id").agg(
            flatten(collect_list("stock")).alias("stock")
        )
        candidates = hashed_docs.join(
            _collect_candidate_sources(pairs.drop("stock"), hashed_docs, rare_copies),
            "doc_id",
        ).join(boilerplate, "doc_id")
        line_origins = save_result(
            candidates.select("key", _line_origins_column(min_chars).alias("origins"))
        )

    origins = array_compact(coalesce("origins", array()))
    retained_lines = F.filter(
        split("row.text", "\n"), lambda _, line_no: get("origins", line_no).isNull()
    )
    row = (
        col("row")
        .withField(
            "text",
            when(col("origins").isNull(), col("row.text")).otherwise(
                array_join(retained_lines, "\n")
            ),
        )
        .withField("removed_lines", size(origins))
        .withField("copied_from", sort_array(array_distinct(origins)))
    )
    docs_with_origins = docs.select(
        row_key().alias("key"), struct("*").alias("row")
    ).join(line_origins, "key", "left")
    return docs_with_origins.select(inline(array(row)))
