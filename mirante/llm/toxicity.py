"""Toxicity classification with a classifier chain (Read et al., 2011).

Each link is a logistic regression model for one category. Its features are binary word indicators and the probabilities
predicted by earlier links; the last link predicts overall toxicity. Links are trained on out-of-fold probabilities, so
their weights reflect how earlier links perform on unseen texts. Word weights are non-negative, so neither text length
nor benign padding can mask a toxic word. Inference is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    size,
    struct,
    when,
    zeroifnull,
)

from mirante.llm.rows import (
    with_struct_fields,
    sample_balanced_classes,
    assign_fold,
    uniform,
)
from mirante.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    RaggedArray,
    byte_windows,
    find_words,
    fold_case,
    to_struct_array,
    batched_text_udf,
)
from mirante.llm.workspace import workspace
from mirante.operators.keyed import first_per_key
from mirante.sources.schemas import to_ddl

# Keywords used to assign toxic texts to categories when the labels do not include a category.
SEED_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "imbecile",
        "stupid",
        "dumb",
        "fool",
        "clown",
        "loser",
    ),
    "contempt": (
        "scum",
        "trash",
        "garbage",
        "filth",
        "vermin",
        "worthless",
        "pathetic",
        "disgusting",
    ),
    "threat": ("kill", "murder", "strangle", "shoot", "stab", "die"),
}

STEM_SETTINGS = ((4, 0), (6, 0.008))
"""Pairs of (stem length in bytes, minimum fraction of the words in a text or passage that start with the stem).

Some stems are predictive wherever they occur. Others also prefix benign words and are predictive only when frequent.
"""

PASSAGE_WORDS = 375
"""Passage length in words. Passages are sliding windows, so surrounding text cannot dilute their stem frequencies."""

FOLDS = 3

_FITTED_SCHEMA = {
    "vocabulary": "array<long>",
    "word_weights": "array<array<double>>",
    "link_weights": "array<array<double>>",
    "threshold": "double",
}
_EXPANSIONS, _SWEEPS, _NEW_WORDS = 8, 6, 100


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def _hash_words_and_stems(texts: pa.Array) -> RaggedArray:
    """Return the word and stem hashes of each text. Stems let the model generalize to unseen word forms."""
    data, starts, ends, words = find_words(fold_case(texts), ALPHANUMERIC_TRANSLATION)
    prefixes = byte_windows(data, 8)[starts]
    parts = [words]
    for stem_length, min_fraction in STEM_SETTINGS:
        stems = np.where(
            ends - starts >= stem_length,
            prefixes & (256**stem_length - 1),
            words.values,
        )
        parts.append(RaggedArray(stems, words.bounds).distinct(min_fraction))
        if min_fraction:
            parts.append(
                RaggedArray(stems, words.bounds).clustered(min_fraction, PASSAGE_WORDS)
            )
    text_order = np.argsort(
        np.concatenate([part.owners for part in parts]), kind="stable"
    )
    hashes = np.concatenate([part.values for part in parts])[text_order]
    return RaggedArray(hashes.view(np.int64), sum(part.bounds for part in parts))


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with one link for each of the ``categories`` and a final link for overall toxicity.

    Each link has a weight per word, plus link weights: an intercept and a coefficient per earlier probability.
    """

    categories: list[str]
    vocabulary: np.ndarray
    word_weights: np.ndarray
    link_weights: list[list[float]]
    threshold: float

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        words = _hash_words_and_stems(texts)
        word_ids = np.searchsorted(self.vocabulary, words.values)
        in_vocab = (
            RaggedArray(word_ids, words.bounds)
            .where(np.append(self.vocabulary, 0)[word_ids] == words.values)
            .distinct()
        )
        inputs = [np.ones(len(texts))]
        for word_weights, link_weights in zip(
            self.word_weights, self.link_weights, strict=True
        ):
            link_logits = sum(
                weight * values
                for weight, values in zip(link_weights, inputs, strict=True)
            )
            inputs.append(
                _sigmoid(
                    np.bincount(
                        in_vocab.owners, word_weights[in_vocab.values], len(texts)
                    )
                    + link_logits
                )
            )
        return inputs[1:]


def seeded_categories(
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> dict[str, Column]:
    """Derive categories for ``fit`` from the ``toxic`` label alone, by matching seed words in toxic texts."""
    return {
        name: when(
            col("toxic") == 1,
            col("text").rlike(r"(?iu)\b(\Q" + r"\E|\Q".join(words) + r"\E)\b"),
        )
        for name, words in seed_words.items()
    }


def _build_inverted_index(words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted vocabulary of words that occur in more than one text, and their posting lists."""
    order = np.argsort(words.values, kind="stable")
    vocabulary, counts = np.unique(words.values, return_counts=True)
    postings = words.owners.astype(np.int32)[order[np.repeat(counts > 1, counts)]]
    return vocabulary[counts > 1], RaggedArray(
        postings, np.cumulative_sum(counts[counts > 1], include_initial=True)
    )


def _word_totals(postings: RaggedArray, row_values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        row_values.astype(np.float32)[postings.values], postings.bounds[:-1]
    )


def _select_significant_words(
    postings: RaggedArray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Flag words associated with the positive class, using a likelihood-ratio test corrected for vocabulary size."""
    positives = _word_totals(postings, train_mask * labels)
    negatives = _word_totals(postings, train_mask * (1 - labels))
    expected_positives = (
        (positives + negatives)
        * positives.sum()
        / max(positives.sum() + negatives.sum(), 1)
    )
    cells = (positives, expected_positives), (
        negatives,
        positives + negatives - expected_positives,
    )
    log_ratio = sum(
        observed * np.log(observed.clip(1) / expected.clip(1e-6))
        for observed, expected in cells
    )
    return (positives > expected_positives) & (log_ratio > np.log(1 + len(positives)))


def _fit_lasso_logistic(
    postings: RaggedArray,
    inputs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit lasso logistic regression on ``train_mask`` rows; return word weights, input weights and logits for all rows.

    Coordinate descent runs over a working set, expanded with the significant words that would reduce the loss most.
    """
    word_weights, link_weights, logits = (
        np.zeros(len(postings.sizes)),
        np.zeros(len(inputs)),
        np.zeros(len(labels)),
    )
    is_significant = _select_significant_words(postings, labels, train_mask)
    bounds = np.cumulative_sum(postings.sizes[is_significant], include_initial=True)
    significant_postings = RaggedArray(
        postings.values[np.repeat(is_significant, postings.sizes)], bounds
    )

    def compute_derivatives(
        rows: np.ndarray | slice = slice(None),
    ) -> tuple[np.ndarray, np.ndarray]:
        predicted = _sigmoid(logits[rows])
        return train_mask[rows] * (labels[rows] - predicted), train_mask[
            rows
        ] * predicted * (1 - predicted)

    working_set = []
    for _ in range(_EXPANSIONS):
        for _ in range(_SWEEPS):
            for word_id in working_set:
                rows = postings.values[
                    postings.bounds[word_id] : postings.bounds[word_id + 1]
                ]
                gradient, curvature = compute_derivatives(rows)
                step = max(
                    min((gradient.sum() - penalty) / (curvature.sum() + 0.1), 1),
                    -1,
                    -word_weights[word_id],
                )
                word_weights[word_id] += step
                logits[rows] += step
            gradient, curvature = compute_derivatives()
            hessian = (inputs * curvature) @ inputs.T + 0.1 * np.eye(len(inputs))
            steps = np.linalg.solve(hessian, inputs @ gradient - 0.1 * link_weights)
            steps /= max(np.abs(steps).max() / 2, 1)
            link_weights += steps
            logits += steps @ inputs
        gradient, curvature = (
            _word_totals(significant_postings, row_values)
            for row_values in compute_derivatives()
        )
        gain = np.maximum(gradient - penalty, 0) ** 2 / (curvature + 1)
        top_indices = np.argsort(-gain, kind="stable")[
            : max(_NEW_WORDS, np.count_nonzero(word_weights))
        ]
        new_word_ids = np.flatnonzero(is_significant)[
            top_indices[gain[top_indices] > 0]
        ]
        working_set = list(
            dict.fromkeys([*new_word_ids, *np.flatnonzero(word_weights)])
        )
    return word_weights, link_weights, logits


def _best_threshold(
    logits: np.ndarray, labels: np.ndarray, row_weights: np.ndarray
) -> float:
    """Return the probability threshold that minimizes weighted classification error, taking the median on ties."""
    cutoffs = np.linspace(-2, 2, 41)
    errors = np.array(
        [row_weights[(logits > cutoff) != labels].sum() for cutoff in cutoffs]
    )
    return float(_sigmoid(np.median(cutoffs[errors == errors.min()])))


def _fit_chain(
    sample: pa.Table, categories: list[str], class_sizes: dict, penalty: float
) -> pa.Table:
    """Fit a ``ClassifierChain`` and return its parameters as a single-row table."""
    vocabulary, postings = _build_inverted_index(
        RaggedArray.from_arrow(sample["words"].combine_chunks())
    )
    targets = (
        RaggedArray.from_arrow(sample["targets"].combine_chunks())
        .values.reshape(-1, len(categories) + 1)
        .T
    )
    folds, inputs, links = sample["fold"].to_numpy(), np.ones((1, len(sample))), []
    for labels in targets:
        links.append(
            _fit_lasso_logistic(
                postings, inputs, labels, np.ones(len(labels)), penalty
            )[:2]
        )
        fold_logits = [
            _fit_lasso_logistic(postings, inputs, labels, folds != fold, penalty)[2]
            for fold in range(FOLDS)
        ]
        oof_logits = np.choose(folds, fold_logits)
        inputs = np.vstack([inputs, _sigmoid(oof_logits)])

    # The sample is class-balanced, so reweight it to tune the threshold for the original class distribution.
    class_weights = np.array(
        [class_sizes.get(label, 0) for label in (0, 1)]
    ) / np.bincount(labels, minlength=2).clip(1)
    threshold = (
        _best_threshold(oof_logits, labels, class_weights[labels])
        if len(class_sizes) == 2
        else 0.5
    )
    word_weights, link_weights = zip(*links, strict=True)
    is_nonzero = np.any(word_weights, axis=0)
    fields = (
        vocabulary[is_nonzero],
        [weights[is_nonzero] for weights in word_weights],
        link_weights,
        threshold,
    )
    return pa.table(
        {name: [value] for name, value in zip(_FITTED_SCHEMA, fields, strict=True)}
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    sample_rows: int = 20_000,
    sample_words: int = 4_000_000,
    penalty: float = 0.5,
) -> ClassifierChain:
    """Train a chain on the texts in ``docs`` to predict the ``categories`` in order, followed by ``labels.toxic``.

    Each category is a condition on ``text`` and the columns of ``labels``, with null treated as false. Training is
    limited to ``sample_rows`` rows, half of them toxic if enough are available, downsampled until their distinct word
    counts sum to about ``sample_words``. ``penalty`` is the L1 regularization strength for word weights.

    Rows with a null id or a label other than 0 or 1 are ignored. Labels are deduplicated by id, and an id is toxic if
    any of its labels is. With no labels, every probability is 0.5 and no text is classified as toxic.
    """
    labels = (
        labels.drop("text")
        .where(col("toxic").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    labels = first_per_key(labels, ["doc_id"], [desc("toxic")])
    category_names = list(categories)
    targets = [
        zeroifnull(condition.cast("int"))
        for condition in (*categories.values(), col("toxic"))
    ]
    words = batched_text_udf(
        lambda texts: _hash_words_and_stems(texts).distinct().to_arrow(), "array<long>"
    )("text")
    with workspace(docs.sparkSession) as save:
        sampled_labels, class_sizes = sample_balanced_classes(
            save(labels), "toxic", sample_rows
        )
        examples = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = examples.select(
            "doc_id",
            words.alias("words"),
            array(targets).alias("targets"),
            assign_fold(FOLDS),
        )
        examples = save(first_per_key(examples, ["doc_id"], ["fold", "words"]))
        n_words = examples.agg(F.sum(size("words"))).first()[0] or 1
        sample = examples.where(uniform("doc_id") < sample_words / n_words)
        # Fit the bounded sample on an executor so that only the weights are collected to the driver.
        fitted = sample.groupBy().applyInArrow(
            lambda table: _fit_chain(
                table.sort_by("doc_id"), category_names, class_sizes, penalty
            ),
            to_ddl(_FITTED_SCHEMA),
        )
        default_params = (
            [],
            [[]] * len(targets),
            [[0.0] * (link + 1) for link in range(len(targets))],
            0.5,
        )
        ((vocabulary, word_weights, link_weights, threshold),) = fitted.collect() or [
            default_params
        ]
    return ClassifierChain(
        category_names,
        np.array(vocabulary, np.int64),
        np.array(word_weights),
        link_weights,
        threshold,
    )


def score(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``<category>_score`` probability per category, the overall ``score`` and a ``toxic`` flag to ``docs``.

    A text is toxic if its score exceeds the chain's threshold. Only ``text`` is read, so duplicate rows get identical
    scores. Null and empty texts score the same as any text with no predictive words.
    """
    score_columns = [*(f"{category}_score" for category in chain.categories), "score"]

    def predict(texts: pa.Array) -> pa.Array:
        scores = dict(zip(score_columns, chain.probabilities(texts), strict=True))
        return to_struct_array(**scores, toxic=scores["score"] > chain.threshold)

    schema = "".join(f"`{name}` double, " for name in score_columns) + "toxic boolean"
    return with_struct_fields(docs, batched_text_udf(predict, schema)("text"))


def drop_toxic(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Filter out the rows of ``docs`` that ``score`` classifies as toxic, preserving the input columns."""
    return (
        score(docs.select("text", struct("*").alias("row")), chain)
        .where(~col("toxic"))
        .select("row.*")
    )
