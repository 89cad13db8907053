"""Language identification: a linear softmax classifier over averaged hashed subword embeddings (Joulin et al., 2016).

The model is trained by stochastic gradient descent on a bounded sample. Inference is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    struct,
    substring,
    when,
)

from mirante.llm.rows import with_struct_fields, sample_balanced_classes, uniform
from mirante.llm.words import (
    SPACE,
    byte_windows,
    fold_case,
    to_struct_array,
    text_bytes,
    batched_text_udf,
    build_translation_table,
)

UNDETERMINED = "und"

_LETTERS_TRANSLATION = build_translation_table(rb"[\x00-\x60\x7B-\x7F]")
_BUCKET_BITS = 18
_BATCH_ROWS = 64
_LEARNING_RATE = 0.5
_CALIBRATION_ROWS = 4000


def _hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the byte 2-, 3- and 4-grams at each position, and each text's start offset.

    A subword may include its word's leading or trailing space. N-grams that are not subwords map to bucket 0.
    """
    data, offsets = text_bytes(fold_case(texts), _LETTERS_TRANSLATION)
    # Shift by one byte so each text's trailing space becomes the next text's leading space.
    windows = byte_windows(np.roll(data, 1), 4).copy()
    first_in_word, second_in_word, third_in_word = (
        (windows >> shift).astype(np.uint8) != SPACE for shift in (0, 8, 16)
    )
    ngrams = np.stack(
        [
            (windows & 0xFFFF) * (first_in_word | second_in_word),
            (windows & 0xFFFFFF) * second_in_word,
            windows * (second_in_word & third_in_word),
        ]
    )
    return (ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(
        np.intp
    ), offsets[:-1]


def _mean_embeddings(
    embeddings: np.ndarray, buckets: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean embedding and subword count."""
    counts = np.maximum(np.add.reduceat(np.count_nonzero(buckets, axis=0), starts), 1)[
        :, None
    ]
    sums = [
        np.add.reduceat(dimension.take(buckets).sum(axis=0), starts, dtype=float)
        for dimension in embeddings
    ]
    return np.stack(sums, axis=1) / counts, counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier: ``embeddings`` has a column per bucket, and ``weights`` maps their mean to language logits.

    Averaging discards the text length, so logits are multiplied by ``scale * subwords ** growth`` before the
    ``priors`` are applied.
    """

    languages: list[str]
    priors: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    growth: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        means, counts = _mean_embeddings(self.embeddings, *_hash_subwords(texts))
        return means @ self.weights, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.scale * counts**self.growth + np.log(self.priors))


def _sample_phrases(
    texts: list[list[str]], labels: np.ndarray, rng: Generator
) -> pa.Array:
    """Sample 1 to 64 consecutive words in each label's language, favouring short phrases as they are harder."""
    phrases = []
    for label, (text_draw, start_draw, length_draw) in zip(
        labels, rng.random((len(labels), 3)), strict=True
    ):
        words = texts[label][int(text_draw * len(texts[label]))].split()
        n_words = int(65**length_draw)
        start = int(start_draw * max(len(words) - n_words + 1, 1))
        phrases.append(" ".join(words[start : start + n_words]))
    return pa.array(phrases, pa.string())


def _train_sgd(
    texts: list[list[str]], dimensions: int, steps: int, rng: Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and weights on minibatches of uniformly sampled languages, with linear learning rate decay."""
    embeddings = np.zeros((dimensions, 2**_BUCKET_BITS), np.float32)
    weights = rng.normal(size=(dimensions, len(texts)))
    for learning_rate in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False):
        labels = rng.integers(len(texts), size=_BATCH_ROWS)
        buckets, starts = _hash_subwords(_sample_phrases(texts, labels, rng))
        means, counts = _mean_embeddings(embeddings, buckets, starts)
        errors = np.eye(len(texts))[labels] - _softmax(means @ weights)
        updates = (learning_rate * errors @ weights.T / counts).astype(np.float32)
        is_subword = buckets > 0
        row_indices = np.searchsorted(starts, is_subword.nonzero()[1], "right") - 1
        for dimension, update in zip(embeddings, updates.T, strict=True):
            np.add.at(dimension, buckets[is_subword], update[row_indices])
        weights += learning_rate * means.T @ errors / _BATCH_ROWS
    if len(texts) < dimensions:
        # The linear layer commutes with averaging, so fold it into the embeddings to look up fewer dimensions.
        return (weights.T @ embeddings).astype(np.float32), np.eye(len(texts))
    return embeddings, weights


def _calibrate(
    model: LanguageModel, texts: list[list[str]], rng: Generator
) -> LanguageModel:
    """Grid-search ``scale`` and ``growth`` by likelihood on phrases from ``texts``, allowing for some label noise."""
    labels = rng.choice(len(texts), _CALIBRATION_ROWS, p=model.priors)
    logits_and_counts = model.evidence(_sample_phrases(texts, labels, rng))
    grid = product(np.geomspace(0.05, 5, 21), np.linspace(0, 0.7, 8))
    return max(
        (replace(model, scale=scale, growth=growth) for scale, growth in grid),
        key=lambda candidate: np.log(
            candidate.probabilities(*logits_and_counts)[np.arange(len(labels)), labels]
            + 1e-3
        ).sum(),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def fit(
    docs: DataFrame,
    sample_rows: int = 20_000,
    sample_chars: int = 1000,
    dimensions: int = 16,
    steps_per_language: int = 200,
    seed: int = 0,
) -> LanguageModel | None:
    """Train a model to predict ``lang`` from ``text``. Return None if no labelled row contains a letter.

    Training is limited to ``sample_rows`` rows, split equally across languages, and ``sample_chars`` characters from
    a random offset in each. Every fifth row is held out to calibrate the scores.
    """
    labelled = docs.where(col("lang").isNotNull() & _has_letter())
    start = uniform("doc_id") * greatest(length("text") - sample_chars + 1, lit(1)) + 1
    excerpt = make_valid_utf8(substring("text", start.cast("int"), lit(sample_chars)))
    sample, counts = sample_balanced_classes(
        labelled.select("doc_id", "lang", excerpt.alias("text")), "lang", sample_rows
    )
    by_language = {}
    for language, text in sorted(sample.select("lang", "text").collect()):
        by_language.setdefault(language, []).append(text)
    if not by_language:
        return None

    rng = np.random.default_rng(seed)
    train_texts = [
        [text for i, text in enumerate(texts) if i % 5 < 4]
        for texts in by_language.values()
    ]
    holdout_texts = [texts[4::5] or texts for texts in by_language.values()]
    class_sizes = np.array([counts[language] for language in by_language])
    layers = _train_sgd(
        train_texts, dimensions, steps_per_language * len(train_texts), rng
    )
    return _calibrate(
        LanguageModel(list(by_language), class_sizes / class_sizes.sum(), *layers),
        holdout_texts,
        rng,
    )


def identify(
    docs: DataFrame, model: LanguageModel | None, min_score: float = 0.9
) -> DataFrame:
    """Add the most likely language (``lang_pred``), its probability (``score``) and a ``rejected`` flag to ``docs``.

    Scores are calibrated, so ``min_score`` is the expected accuracy of the least confident accepted prediction.
    Only ``text`` is read, so duplicate rows get the same prediction. If the text is null or has no letters, or there
    is no model, the row is labelled ``und`` with score 0 and rejected. Ties go to the first language by name.
    """

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(*model.evidence(texts))
        predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
        scores = probabilities.max(axis=1)
        return to_struct_array(
            lang_pred=predictions, score=scores, rejected=scores < min_score
        )

    unknown = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(True).alias("rejected"),
    )
    predict_udf = batched_text_udf(
        predict, "lang_pred string, score double, rejected boolean", batch_bytes=2**16
    )
    return with_struct_fields(
        docs,
        (
            when(_has_letter(), predict_udf("text")).otherwise(unknown)
            if model
            else unknown
        ),
    )
