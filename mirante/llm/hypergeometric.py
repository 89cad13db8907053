"""Allocate exact quotas to shards with a tree of multivariate hypergeometric draws, using only built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from mirante.functions.columns import bind_once
from mirante.llm.rows import uniform

_LEVELS_PER_STAGE = 4


def hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` are among ``draws`` items taken from ``total`` without replacement.

    Uses weighted reservoir sampling over the outcomes in ascending order: each replaces the current choice with
    probability equal to its share of the cumulative mass. Outcomes further from the mean than 8 standard deviations
    plus 16 are skipped; their total probability is below 1e-14.
    """
    success_rate = successes / greatest(total, lit(1))
    mean = draws * success_rate
    max_deviation = 8 * sqrt(mean * (1 - success_rate)) + 16
    lower = greatest(lit(0), draws + successes - total, floor(mean - max_deviation))
    upper = least(draws, successes, ceil(mean + max_deviation))

    def update(state: Column, outcome: Column) -> Column:
        weight = state["share"] * (successes - outcome + 1) * (draws - outcome + 1)
        share = weight / (
            weight + outcome.cast("double") * (total - successes - draws + outcome)
        )
        choice = when(uniform(seed, outcome) < share, outcome).otherwise(
            state["choice"]
        )
        return struct(share.alias("share"), choice.alias("choice"))

    initial = struct(lit(1.0).alias("share"), lower.alias("choice"))
    return when(
        lower < upper, aggregate(sequence(lower + 1, upper), initial, update)["choice"]
    ).otherwise(lower)


def _group_at(depth: Column, max_depth: int) -> Column:
    """Return a row's ancestor group at ``depth`` in the binary tree over source numbers."""
    return call_function("shiftright", col("source_no"), max_depth - depth)


def _draw_first_half_count(max_depth: int, seed: int) -> Column:
    """Sample how many of the blocks counted in ``path`` go to the shards from ``shard`` up to ``middle``.

    One univariate draw splits a source group's draws between its two children. All rows in the group use the same
    seed for that draw, so they get the same result without a shuffle.
    """
    path = col("path")

    def draw_at_depth(acc: Column, depth: Column) -> Column:
        draws = element_at(acc, -1)
        parent_blocks = get(path, depth - 1)
        child_blocks = get(path, depth)
        is_right_child = _group_at(depth, max_depth) % 2
        node_seed = xxhash64(
            lit(seed), "shard", "end", depth, _group_at(depth - 1, max_depth)
        )
        params = array(
            parent_blocks,
            F.abs(is_right_child * parent_blocks - child_blocks),
            draws,
            node_seed,
        )
        left_draws = bind_once(
            params,
            lambda values: hypergeometric(values[0], values[1], values[2], values[3]),
        )
        return array_append(acc, F.abs(is_right_child * draws - left_draws))

    capacity = expr("path[0] * (middle - shard) div (end - shard)")
    return aggregate(sequence(lit(1), lit(max_depth)), array(capacity), draw_at_depth)


def split_quotas(
    quotas: DataFrame, n_sources: int, n_shards: int, seed: int
) -> DataFrame:
    """Split each ``quota`` across ``n_shards`` shards, as if all blocks were assigned in uniformly random order.

    ``source_no`` must be less than ``n_sources``. The result has one row per source and ``shard`` with a non-empty
    allocation: a range of ``blocks`` ranks starting at ``first_rank``. A source's ranges cover its quota without gaps
    or overlaps, and shard sizes differ by at most one block. Each level bisects the shard ranges. A row carries only
    the ``path`` of block counts from the root of the source tree to its own leaf, so no level needs a join or an
    aggregation.
    """
    max_depth = max((n_sources - 1).bit_length(), 1)
    groups = quotas.select(
        "source_no", "quota", explode(sequence(lit(0), lit(max_depth))).alias("depth")
    )
    groups = groups.withColumn("group", _group_at(col("depth"), max_depth))
    totals = groups.groupBy("depth", "group").agg(F.sum("quota").alias("blocks"))
    paths = groups.join(totals, ["depth", "group"]).groupBy("source_no")
    paths = paths.agg(sort_array(collect_list("blocks"), asc=False).alias("path"))
    nodes = paths.withColumns(
        {"shard": lit(0), "end": lit(n_shards), "first_rank": lit(0).cast("long")}
    )

    def build_node(
        path: Column, start_col: str, end_col: str, first_rank: Column
    ) -> Column:
        shard_range = col(start_col).alias("shard"), col(end_col).alias("end")
        return struct(path.alias("path"), *shard_range, first_rank.alias("first_rank"))

    first_half = _draw_first_half_count(max_depth, seed)
    drawn = col("drawn")
    first_rank = col("first_rank")
    children = array(
        build_node(drawn, "shard", "middle", first_rank),
        build_node(
            zip_with("path", drawn, lambda total, allocated: total - allocated),
            "middle",
            "end",
            first_rank + drawn[max_depth],
        ),
    )
    for level in range((n_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            # These partitions are small but compute-heavy, so adaptive query execution must not coalesce them.
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "source_no", "shard"
            )
        nodes = nodes.withColumn("middle", shiftright(col("shard") + col("end"), 1))
        nodes = nodes.withColumn("drawn", first_half).select(
            "source_no", inline(children)
        )
        nodes = nodes.where(col("path")[max_depth] > 0)
    ranges = nodes.select(
        "source_no", "shard", "first_rank", col("path")[max_depth].alias("blocks")
    )
    return ranges.where("blocks > 0")
