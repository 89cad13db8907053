"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document that contains
the window must contain all of them, so the prefix only needs the rarest shingle. That shingle is the join key between
documents and windows. Candidate pairs are pruned by length and position, then verified word for word.

Finding the overlap does not shuffle full texts: a size-bounded bitmap selects candidate shingles, and only those are
shuffled, each with a few words of context. The benchmark can be any size; a very large one only makes the bitmap less
selective.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from mirante.llm.rows import row_key
from mirante.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WordSpans,
    find_words,
    shingles,
    to_struct_array,
    batched_text_udf,
)
from mirante.llm.workspace import SaveFn, save_result, workspace
from mirante.operators.keyed import first_per_key

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MOST_BITMAP_BYTES = 2**24

_PROBES = "n_words long, probes array<struct<shingle: long, position: long, lead: long, context: string>>"


@dataclass(frozen=True)
class _ShingleFilter:
    """A bitmap membership filter for shingles of ``widths`` words, with few false positives and no false negatives."""

    bitmap: np.ndarray
    widths: list[int]

    def sift(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and hash of each shingle that passes the filter, ordered by text index."""
        matches = [np.zeros((3, 0), np.int64)]
        for width in self.widths:
            hashes, bounds = shingles(words.hashes, width)
            hashes = hashes.view(np.int64)
            match_idx = np.flatnonzero(
                self.bitmap[(hashes >> 6) & (len(self.bitmap) - 1)] >> (hashes & 63) & 1
            )
            text_idx = np.searchsorted(bounds, match_idx, "right") - 1
            matches.append(
                np.stack([text_idx, match_idx - bounds[text_idx], hashes[match_idx]])
            )
        matches = np.hstack(matches)
        return tuple(matches[:, np.argsort(matches[0], kind="stable")].copy(order="C"))


def _build_shingle_filter(tokens: DataFrame) -> _ShingleFilter:
    """Build a filter with about a thousand bits per token, capped at ``MOST_BITMAP_BYTES``."""
    n_tokens, widths = tokens.agg(count("*"), sort_array(collect_set("width"))).first()
    bitmap = np.zeros(
        min(16 << n_tokens.bit_length(), MOST_BITMAP_BYTES // 8), np.int64
    )
    bucket = shiftright("shingle", 6).bitwiseAND(len(bitmap) - 1)
    bucket_masks = (
        tokens.groupBy(bucket)
        .agg(bit_or(expr("shiftleft(1L, int(shingle & 63))")))
        .toArrow()
    )
    bitmap[bucket_masks[0].to_numpy()] = bucket_masks[1].to_numpy()
    return _ShingleFilter(bitmap, widths)


def _window_tokens(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per distinct ``window`` and ``shingle``, with the ``item_ids`` and the shingle's ``offset``."""
    lowered = translate(make_valid_utf8("text"), ascii_uppercase, ascii_lowercase)
    items = benchmark.select(
        "item_id", regexp_extract_all(lowered, lit(WORD), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = explode(
        transform(starts, lambda start: F.slice("words", start, window_words))
    )
    windows = (
        items.where(size("words") > 0)
        .select("item_id", window.alias("window"))
        .groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hash_shingles = batched_text_udf(
        lambda texts: shingles(
            find_words(texts, ALPHANUMERIC_TRANSLATION).hashes, shingle_words
        ).to_arrow(),
        "array<long>",
    )
    return windows.select(
        "*",
        least(size("window"), lit(shingle_words)).alias("width"),
        posexplode(hash_shingles(array_join("window", " "))).alias("offset", "shingle"),
    )


def _select_prefix_tokens(
    docs: DataFrame, tokens: DataFrame, save: SaveFn
) -> DataFrame:
    """Select each window's least frequent token across ``docs``."""
    shingle_filter = _build_shingle_filter(tokens)

    def filter_shingles(texts: pa.Array) -> pa.Array:
        text_idx, _, hashes = shingle_filter.sift(
            find_words(texts, ALPHANUMERIC_TRANSLATION)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32),
            hashes,
        )

    doc_shingles = docs.select(
        explode(batched_text_udf(filter_shingles, "array<long>")("text")).alias(
            "shingle"
        )
    )
    token_counts = tokens.join(
        save(doc_shingles.groupBy("shingle").count()), "shingle", "left"
    )
    return first_per_key(
        token_counts, ["window"], [asc_nulls_first("count"), "offset"]
    ).where("count IS NOT NULL")


def _extract_probes(shingle_filter: _ShingleFilter, window_words: int) -> Column:
    """Return a text's word count and each shingle that passes the filter, with the context a window could cover."""

    def build_probes(texts: pa.Array) -> pa.Array:
        words = find_words(texts, ALPHANUMERIC_TRANSLATION)
        text_idx, positions, hashes = shingle_filter.sift(words)
        bounds = words.hashes.bounds
        n_preceding = np.minimum(positions, window_words - 1)
        starts = words.starts[bounds[text_idx] + positions - n_preceding]
        ends = words.ends[
            np.minimum(
                bounds[text_idx] + positions + window_words, bounds[text_idx + 1]
            )
            - 1
        ]
        data = words.data.tobytes()
        context = pa.array(
            [data[start:end] for start, end in zip(starts, ends, strict=True)],
            pa.string(),
        )
        probes = to_struct_array(
            shingle=hashes, position=positions, lead=n_preceding, context=context
        )
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
        return to_struct_array(
            n_words=words.hashes.sizes, probes=pa.ListArray.from_arrays(offsets, probes)
        )

    return inline(array(batched_text_udf(build_probes, _PROBES)("text")))


def _collect_array_union(lists: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(lists))))


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in an ascending array into spans with a ``start`` and an exclusive ``end``."""
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )


def _overlap_by_key(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    with workspace(docs.sparkSession) as save:
        prefixes = save(
            _select_prefix_tokens(
                docs, save(_window_tokens(benchmark, window_words, shingle_words)), save
            )
        )
        doc_probes = save(
            docs.select(
                row_key().alias("key"),
                _extract_probes(_build_shingle_filter(prefixes), window_words),
            )
        )

        start = col("position") - col("offset")
        length = size("window")
        in_bounds = (length <= col("n_words")) & start.between(
            0, col("n_words") - length
        )
        context_words = regexp_extract_all("context", lit(WORD), 0)
        candidate_window = F.slice(
            context_words, (col("lead") - col("offset") + 1).cast("int"), length
        )
        matches = (
            doc_probes.select("key", "n_words", inline("probes"))
            .join(prefixes, "shingle")
            .where(when(in_bounds, candidate_window == col("window")))
            .groupBy("key")
            .agg(
                _collect_array_union(sequence(start, start + length - 1)).alias("hit"),
                _collect_array_union("item_ids").alias("item_ids"),
            )
        )
        return save_result(
            doc_probes.join(matches, "key", "left").select(
                "key",
                "n_words",
                coalesce(_positions_to_spans(col("hit")), array()).alias("spans"),
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched word ``spans`` and benchmark ``item_ids`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; spans use zero-based word
    positions. A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ``shingle_words`` affects only performance. A null text has no words, and an item without words has no windows.
    Every input row produces an output row, even if its ID is null or duplicated. Items that share an ID are listed
    once; items with a null ID still match but are not listed.
    """
    overlap = _overlap_by_key(docs, benchmark, window_words, shingle_words)
    return overlap.select("key.doc_id", "n_words", "spans", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``benchmark_overlap`` finds a matching window."""
    contaminated = _overlap_by_key(docs, benchmark, window_words, shingle_words).where(
        size("spans") > 0
    )
    return (
        docs.select(row_key().alias("key"), struct("*").alias("row"))
        .join(contaminated, "key", "left_anti")
        .select("row.*")
    )
