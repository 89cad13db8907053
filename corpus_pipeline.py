"""Build a training mix from raw documents, removing toxic text, repeated lines, near duplicates and benchmark overlap.

Each stage consumes the previous stage's output, which is first materialised in the shared directory. Every stage
except the last preserves its input columns, regardless of their names, and returns empty output for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from mirante.llm import mixing, toxicity
from mirante.llm.decontamination import drop_contaminated
from mirante.llm.jaccard import drop_near_duplicates
from mirante.llm.line_dedup import remove_repeated_lines
from mirante.llm.tables import read_corpus
from mirante.llm.workspace import save_result
from mirante.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the corpus labels.

    Each row is classified by its text; null text is treated as empty.
    """
    training_docs = read_corpus(spark, sf_dir, "documents")
    labels = read_corpus(spark, sf_dir, "labels")
    return toxicity.drop_toxic(
        docs, toxicity.fit(training_docs, labels, toxicity.seeded_categories())
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks already seen in an earlier document, update ``n_chars``, and drop documents left empty.

    Rows with originally null or empty text, or without an id, are retained. Duplicate rows get the same edits.
    """
    metadata = struct("*").withField("text", lit(""))
    deduplicated_df = remove_repeated_lines(
        docs.select("doc_id", "text", metadata.alias("others"))
    )
    is_unchanged = col("removed_lines") == 0
    n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
    row = col("others").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduplicated_df.where(is_unchanged | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or no id are all retained."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark n-gram. Text is checked per row; null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3. Return one row per copy with ``epoch``, ``shard`` and ``position``.

    Rows with no words or no id are excluded, duplicate ids count once, and null is treated as a separate source.
    """
    mixed_df = mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs))
    )
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The caller is responsible for writing the final output."""
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, save_result(docs) if stage_index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "--source", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the mix, with one subfolder per shard",
    )
    args = parser.parse_args()
    mix = run(build_session(), args.source).sortWithinPartitions("shard", "position")
    mix.write.partitionBy("shard").parquet(args.output)
