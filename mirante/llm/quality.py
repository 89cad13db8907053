"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit linear. Each
partition computes partial sums of the normal equations and Spark aggregates them, so every labelled row is used and the
data collected to the driver does not grow with the row count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    greatest,
    least,
    lit,
    posexplode,
    stddev_pop,
    struct,
)

from mirante.llm.rows import with_struct_fields, assign_fold
from mirante.llm.words import (
    WHITESPACE_TRANSLATION,
    RaggedArray,
    find_words,
    shingles,
    text_bytes,
    batched_text_udf,
)
from mirante.llm.workspace import workspace

FOLDS = 4
PARTITION_ROWS = 50_000
"""Target number of labelled rows per task. A task's partial sums have the same size regardless of its row count."""

# Byte classes whose frequencies are used as statistics: lowercase, uppercase, digits, spaces, line feeds, full stops,
# other prose punctuation, non-ASCII bytes, and symbols.
_KINDS = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[ \t\r]",
    rb"\n",
    rb"\.",
    rb"[,;:?'\"()-]",
    rb"[\x80-\xFF]",
    rb".",
)
_KIND_OF_BYTE = bytes(
    next(i for i, regex in enumerate(_KINDS) if re.match(regex, bytes([b])))
    for b in range(256)
)
_WHOLE_LINES = bytes.maketrans(b"\n ", b" _")
_SCORE_BINS = 500


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text. Ratios are square-rooted and sizes log-transformed to reduce skew."""
    classes = text_bytes(texts, _KIND_OF_BYTE)
    counts = np.bincount(
        classes.owners * len(_KINDS) + classes.values,
        minlength=len(texts) * len(_KINDS),
    )
    _, starts, ends, words = find_words(texts, WHITESPACE_TRANSLATION)
    lengths = ends - starts
    lines = find_words(texts, _WHOLE_LINES).hashes
    n_words = np.maximum(words.sizes, 1)

    def duplicate_ratio(items: RaggedArray) -> np.ndarray:
        return (items.sizes - items.distinct().sizes) / np.maximum(items.sizes, 1)

    is_repeat = np.append(words.values == np.roll(words.values, 1), False)
    is_repeat[words.bounds] = False
    ratios = [
        *(counts.reshape(-1, len(_KINDS)).T / classes.sizes),
        *(
            words.totals(mask) / n_words
            for mask in (lengths == 1, lengths <= 3, lengths > 15, is_repeat[:-1])
        ),
        *(duplicate_ratio(items) for items in (words, shingles(words, 3), lines)),
    ]
    sizes = [
        words.sizes,
        words.totals(lengths) / n_words,
        words.sizes / np.maximum(lines.sizes, 1),
    ]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(sizes)])


def _to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept column."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on ``features``, with an isotonic calibration from ``raw_scores`` to positive ``rates``."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    rates: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.features(statistics) @ self.weights
        # The calibration curve has flat segments. Blend in a little of the raw score to preserve ranking within them.
        return np.round(
            0.999 * np.interp(raw, self.raw_scores, self.rates)
            + 0.001 / (1 + np.exp(0.5 - raw)),
            10,
        )


def _sample_fourier_features(
    examples: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    """Sample features for a kernel width of ``bandwidth`` times the typical norm of the standardised statistics."""
    moments = (
        examples.select(posexplode("statistics"))
        .groupBy("pos")
        .agg(avg("col"), stddev_pop("col"))
    )
    _, mean, stddev = np.round(sorted(moments.collect()), 8).T
    widths = bandwidth * math.sqrt(len(stddev)) * np.maximum(stddev, 0.01)
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(widths), n_features)) / widths[:, None]
    return FourierFeatures(mean, frequencies, rng.uniform(0, 2 * math.pi, n_features))


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix ``[Z^T Z | Z^T y]`` for each fold."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            rows = np.column_stack(
                [features(_to_matrix(batch["statistics"])), batch["label"].to_numpy()]
            )
            for fold in range(FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cells.toArrow().sort_by("cell")[1].to_numpy().reshape(FOLDS, size, size + 1)


def isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending (score, label sum, row count) bins and return the curve's knots."""
    pools = []
    for score, label_sum, count in bins:
        first = score
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            first, _, prev_label_sum, prev_count = pools.pop()
            label_sum, count = label_sum + prev_label_sum, count + prev_count
        pools.append((first, score, label_sum, count))
    knots = {
        score: label_sum / count
        for first, last, label_sum, count in pools
        for score in (first, last)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _out_of_fold_score_udf(
    features: FourierFeatures, oof_weights: np.ndarray
) -> Callable[..., Column]:
    def raw_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array(
            (features(_to_matrix(statistics)) * oof_weights[fold.to_numpy()]).sum(
                axis=1
            )
        )

    return arrow_udf(raw_score, "double")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.0,
    reg_param: float = 0.03,
    seed: int = 0,
) -> QualityModel | None:
    """Fit a model that predicts ``labels.quality`` from the text of ``docs``; return None if no document is labelled.

    Labels other than 0 and 1 are ignored, and multiple labels for a ``doc_id`` are averaged. Calibration uses
    out-of-fold predictions; each fold's model costs only one extra linear solve.
    """
    labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    # Statistics are far smaller than texts, so they are computed before the join.
    statistics = batched_text_udf(
        lambda texts: _to_lists(_compute_text_statistics(texts)), "array<double>"
    )("text")
    doc_stats = docs.select(
        "doc_id", statistics.alias("statistics"), assign_fold(FOLDS)
    )

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
        )

    with workspace(docs.sparkSession) as save:
        examples = save(doc_stats.join(labels, "doc_id"))
        if not (n_examples := examples.count()):
            return None
        features = _sample_fourier_features(examples, n_features, bandwidth, seed)
        by_fold = _normal_equations(
            examples.coalesce(math.ceil(n_examples / PARTITION_ROWS)), features
        )
        total = by_fold.sum(axis=0)

        raw = _out_of_fold_score_udf(
            features, np.array([solve(total - fold) for fold in by_fold])
        )("statistics", "fold")
        score_bin = (
            F.round(greatest(least(raw, lit(2)), lit(-1)) * _SCORE_BINS) / _SCORE_BINS
        )
        bins = (
            examples.select(score_bin.alias("bin"), "label")
            .groupBy("bin")
            .agg(F.sum("label"), F.count("*"))
        )
        return QualityModel(
            features, solve(total), *isotonic_curve(sorted(bins.collect()))
        )


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` to ``docs``: the predicted probability of label 1, or 0.5 if ``model`` is None.

    Only ``text`` is read, so duplicate rows get the same score. Null text is scored as an empty string.
    """
    score_udf = batched_text_udf(
        lambda texts: pa.array(model.probabilities(_compute_text_statistics(texts))),
        "double",
    )
    return with_struct_fields(
        docs, struct((score_udf("text") if model else lit(0.5)).alias("score"))
    )
