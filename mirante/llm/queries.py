"""Predefined corpus queries. Each takes a SparkSession and the folder containing the input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from mirante.llm import language, mixing, neighbours, quality, toxicity
from mirante.llm.decontamination import benchmark_overlap
from mirante.llm.extraction import extract_text
from mirante.llm.jaccard import similarity_join
from mirante.llm.line_dedup import remove_repeated_lines
from mirante.llm.tables import read_corpus
from mirante.llm.tokens import count_tokens


def _is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out from training to evaluate accuracy."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and shard placements in a mix with round-robin weights 1, 2, 3."""
    docs = read_corpus(spark, folder, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs))
    placements = sort_array(collect_list(struct("shard", "position")))
    sampled = plan.placements.groupBy("doc_id").agg(
        F.sum("words").alias("taken"), placements.alias("places")
    )
    documents = mixing.join_on_source(plan.documents, plan.sources).join(
        sampled, "doc_id", "left"
    )
    return documents.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        coalesce("places", array()).alias("places"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus(spark, folder, "documents")
    predictions = language.identify(docs, language.fit(docs.where(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return similarity_join(read_corpus(spark, folder, "documents")).groups.drop(
        "set_id"
    )


def quality_scores(
    spark: SparkSession, folder: str, least_score: float = 0.7
) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_corpus(spark, folder, "documents")
    scored = quality.score(
        docs,
        quality.fit(docs, read_corpus(spark, folder, "labels").where(~_is_held_out())),
    )
    predicted = (col("score") >= least_score).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag, with overall and per-category probabilities."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(
        docs, read_corpus(spark, folder, "labels"), toxicity.seeded_categories()
    )
    score_columns = (f"{category}_score" for category in model.categories)
    return toxicity.score(docs, model).select(
        "doc_id", "toxic", "score", *score_columns
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the top 20 by inner product, using those whose id is divisible by 20 as queries."""
    vectors = read_corpus(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where(col("vec_id") % 20 == 0), k=20
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each text the blocks of lines that already appear in earlier documents."""
    return remove_repeated_lines(
        read_corpus(spark, folder, "documents").select("doc_id", "text")
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    vocabulary_path: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document. Defaults to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    vocabulary_path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(read_corpus(spark, folder, "documents"), vocabulary_path)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_text(read_corpus(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched word count, and a count and hash of matched item ids."""
    overlap = benchmark_overlap(
        read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark")
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
