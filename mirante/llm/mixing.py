"""Mix sources by target weight and distribute the result across shuffled shards, using only built-in functions.

Each source is treated as a stream: its documents in a seeded order, repeated until its target is reached, and split
into blocks with a fixed word count. A hypergeometric splitting tree allocates each source's exact block count across
the shards. Each shard then takes its own range of a permutation of the source's blocks and shuffles its rows.

Planning uses only ids and sizes. All randomness is hash-based, so reruns and task retries produce the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mirante.functions.columns import ColumnOrName
from mirante.llm.hypergeometric import split_quotas
from mirante.llm.workspace import save_result
from mirante.operators.keyed import first_per_key
from mirante.operators.ranking import number_rows

_SPACE = r"[\x20\x09-\x0D]"
_LETTER = r"[^\x20\x09-\x0D]"

_PRIME = 2**61 - 1
"""A prime larger than any block count, so modular multiplication by it permutes the block indices."""


class MixPlan(NamedTuple):
    """The documents, per-source targets and shard placements that define a mix."""

    documents: DataFrame
    """``doc_id``, ``digest``, ``source`` and ``size`` in words of every document, whether sampled or not."""

    sources: DataFrame
    """``source``, ``source_no``, ``n_docs``, ``source_size``, ``weight`` and ``target``."""

    placements: DataFrame
    """One row per sampled copy: ``doc_id``, ``digest``, ``size``, ``epoch``, ``words``, ``shard``, ``position``."""


def _select_with_digest(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(
        "doc_id", xxhash64("text", "source").alias("digest"), *columns
    )


def join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source`` using null-safe equality."""
    same_source = col("source").eqNullSafe(col("other_source"))
    return left.join(
        right.withColumnRenamed("source", "other_source"), same_source, how
    ).drop("other_source")


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), "turn", [asc_nulls_last("source")]
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("turn") - 1) % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def _allocate_word_targets(
    documents: DataFrame, weights: DataFrame, fraction: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    sources = documents.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = join_on_source(sources, weights, "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = number_rows(sources, "source_no", ["source"]).withColumn(
        "source_no", col("source_no") - 1
    )

    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    words_per_weight, prev_n_uncapped = 0.0, math.inf
    while True:
        is_uncapped = cap > weight * words_per_weight
        # All sums are exact, so the targets do not depend on the order in which tasks finish.
        n_uncapped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_uncapped),
            F.sum(size) * float(fraction)
            - F.sum(when(is_uncapped, 0).otherwise(size)) * float(max_epochs),
            F.sum(when(is_uncapped, weight).cast("decimal(38,18)")).cast("double"),
        ).first()
        if n_uncapped >= prev_n_uncapped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = remaining_words / uncapped_weight
        prev_n_uncapped = n_uncapped


def _build_source_streams(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return every document copy that starts before its source's target, with its word offset as ``start``.

    A source of n documents is split into about sqrt(n) slices, so each window partition holds about sqrt(n) rows.
    """
    doc_hash = xxhash64("doc_id", lit(seed))
    df = join_on_source(documents.where("size > 0"), sources)
    df = df.withColumn("slice", pmod(doc_hash, ceil(sqrt("n_docs"))))
    slices = df.groupBy("source_no", "slice").agg(F.sum("size").alias("words"))
    slice_start = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("slice")
    ) - col("words")
    row_start = F.sum("size").over(
        Window.partitionBy("source_no", "slice").orderBy(doc_hash, "doc_id")
    ) - col("size")
    df = df.join(
        slices.select("source_no", "slice", slice_start.alias("offset")),
        ["source_no", "slice"],
    )
    df = df.withColumns(
        {"offset": col("offset") + row_start, "goal": F.round("target").cast("long")}
    )

    starts = sequence("offset", col("goal") - 1, "source_size")
    copies = df.where("offset < goal").select(
        "*", posexplode(starts).alias("epoch", "start")
    )
    return copies.withColumn("words", least("size", col("goal") - col("start")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 4096,
    shard_words: int = 2**22,
    least_shards: int = 16,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` of all words in ``docs``, using the ``weight`` of each ``source`` in ``weights``.

    Each source's target is capped at ``max_epochs`` times its size and is met to the nearest word. Repeat counts within
    a source differ by at most one, and only the source's last copy is truncated. Shards hold about ``shard_words``
    words, and there are at least ``least_shards`` of them.

    Words are split on ASCII whitespace. Null and blank texts have size 0 and are never sampled. Null counts as its own
    source. Sources without a positive weight are not sampled, and a source with several weights uses the largest. Rows
    with a null ``doc_id`` are dropped; duplicate ids keep the row with the smallest hash of text and source.
    """
    size = zeroifnull(regexp_count("text", lit(f"{_LETTER}+"))).cast("long")
    doc_sizes = _select_with_digest(docs, "source", size.alias("size"))
    documents = save_result(first_per_key(doc_sizes, ["doc_id"], ["digest"]))
    sources = _allocate_word_targets(documents, weights, fraction, max_epochs)

    quotas = sources.select(
        "source_no", ceil(F.round("target") / block_words).alias("quota")
    )
    n_sources, n_blocks = quotas.agg(count("*"), zeroifnull(F.sum("quota"))).first()
    n_shards = max(least_shards, math.ceil(n_blocks * block_words / shard_words))
    ranks = explode(sequence("first_rank", col("first_rank") + col("blocks") - 1))
    ranked = (
        split_quotas(quotas, n_sources, n_shards, seed)
        .join(quotas, "source_no")
        .select("*", ranks.alias("rank"))
    )
    permuted = col("rank").cast("decimal(18,0)") * _PRIME + xxhash64(
        "source_no", lit(seed)
    )
    blocks = ranked.select(
        "source_no", pmod(permuted, col("quota")).cast("long").alias("block"), "shard"
    )

    copies = _build_source_streams(documents, sources, seed).withColumn(
        "block", expr(f"start div {block_words:d}")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("doc_id", "epoch", lit(seed)), "doc_id", "epoch"
    )
    placements = copies.join(blocks, ["source_no", "block"]).select(
        "doc_id",
        "digest",
        "size",
        "epoch",
        "words",
        "shard",
        row_number().over(shard_window).alias("position"),
    )
    return MixPlan(documents, sources, placements)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the ``docs`` sampled by ``plan``, with ``epoch``, ``shard`` and ``position``, sorted within each shard."""
    df = _select_with_digest(docs, struct("*").alias("row"))
    sampled = (
        df.join(plan.placements, ["doc_id", "digest"])
        .repartition("shard")
        .dropDuplicates(["shard", "position"])
    )

    words = F.slice(
        split("row.text", f"(?<={_LETTER})(?={_SPACE})"), 1, col("words").cast("int")
    )
    text = when(col("words") < col("size"), array_join(words, "")).otherwise(
        col("row.text")
    )
    row = col("row").withField("text", text)
    for name in ("epoch", "shard", "position"):
        row = row.withField(name, col(name))
    return sampled.sortWithinPartitions("shard", "position").select(inline(array(row)))
