"""Tokenize batches of texts into 64-bit word and shingle hashes, working directly on Arrow buffers within a task."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

SPACE = ord(" ")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces.

    ``separators`` is a regex character class and must include line feed.
    """
    return re.sub(separators, b" ", bytes(range(256)).lower())


WHITESPACE_TRANSLATION = build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC_TRANSLATION = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class RaggedArray(NamedTuple):
    """One variable-length list of numbers per text. The list for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> RaggedArray:
        bounds = list_array.offsets.to_numpy()
        return cls(list_array.flatten().to_numpy(), bounds - bounds[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per text, given one integer or boolean weight per value."""
        return np.diff(np.cumulative_sum(weights, include_initial=True)[self.bounds])

    def distinct(self, min_fraction: float = 0.0) -> RaggedArray:
        """Return each text's sorted distinct values with a relative frequency of at least ``min_fraction``."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        unique = RaggedArray(values, self.bounds).where(is_first[:-1])
        if not min_fraction:
            return unique
        return unique.where(
            np.diff(np.flatnonzero(is_first))
            >= min_fraction * self.sizes[unique.owners]
        )

    def clustered(self, min_fraction: float, window_size: int) -> RaggedArray:
        """Return each text's distinct values that occur at least ``min_fraction * window_size`` times in a sliding window."""
        order = np.argsort(self.values, kind="stable")
        text_ids = self.owners
        ends = order[max(ceil(min_fraction * window_size) - 1, 0) :]
        starts = order[: len(ends)]
        in_window = (ends - starts < window_size) & (text_ids[starts] == text_ids[ends])
        is_cluster_start = np.zeros(len(order), bool)
        is_cluster_start[starts] = in_window & (
            self.values[starts] == self.values[ends]
        )
        return self.where(is_cluster_start).distinct()

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


class WordSpans(NamedTuple):
    """Tokenized texts: the translated bytes in ``data``, with the byte offsets and hash of each word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray


def batch_by_bytes(texts: pa.Array, batch_bytes: int) -> list[pa.Array]:
    """Split texts into consecutive batches of about ``batch_bytes``. A text longer than that is kept whole."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // batch_bytes
    split_points = np.flatnonzero(np.diff(batch_ids)) + 1
    return [
        texts[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, batch_bytes: int = 2**19
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that processes texts in size-limited batches, treating nulls as empty strings."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        filled = texts.cast(pa.string()).fill_null("")
        return pa.concat_arrays(
            [func(batch) for batch in batch_by_bytes(filled, batch_bytes)]
        )

    udf = arrow_udf(apply_in_batches, return_type)
    return lambda text: udf(make_valid_utf8(text))


def to_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fold_case(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing and replace common non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]", " "
    )


def text_bytes(texts: pa.Array, translation: bytes | None = None) -> RaggedArray:
    """Return each text's UTF-8 bytes plus a trailing line feed, mapped through the ``translation`` table."""
    _, offsets, data = pc.binary_join_element_wise(texts, "", "\n").buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
    return RaggedArray(
        np.frombuffer(data.to_pybytes().translate(translation), np.uint8, bounds[-1]),
        bounds,
    )


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` bytes starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.full(width, SPACE, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each mixed with its distance from the span's end."""
    chunk_counts = (ends - starts + 7) >> 3
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    byte_offsets = np.repeat(starts - 8 * first_chunks, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - byte_offsets).view(np.uint64)
    chunks = byte_windows(data, 8)[byte_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        _splitmix64_finalise(chunks + remaining_bytes * _HASH_MULTIPLIER), first_chunks
    )


def find_words(texts: pa.Array, translation: bytes) -> WordSpans:
    """Tokenize texts by applying the ``translation`` table and splitting on spaces."""
    data, bounds = text_bytes(texts, translation)
    starts, ends = (
        np.flatnonzero(np.diff(data != SPACE, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(
        data,
        starts,
        ends,
        RaggedArray(_hash_spans(data, starts, ends), np.searchsorted(starts, bounds)),
    )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles, in order. A non-empty text with fewer words yields one short shingle."""
    # Zero padding stops shingles from crossing text boundaries and does not affect the hash of a short shingle.
    positions = np.arange(len(words.values)) + width * words.owners
    padded = np.zeros(len(positions) + width * len(words.bounds), np.uint64)
    padded[positions] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in reversed(range(width)):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset - width]
    is_shingle_start = np.append(padded[positions + width - 1] != 0, False)
    is_shingle_start[words.bounds] = True
    return RaggedArray(_splitmix64_finalise(hashes[positions]), words.bounds).where(
        is_shingle_start[:-1]
    )
