"""Key, point-in-time and substring lookups. No join here fans out: each row has at most one match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    left,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    unhex,
    unix_date,
    when,
)

_ANCHOR_LENGTH = 6

# Dates are encoded as unsigned 32-bit day numbers.
_EPOCH_DAY_OFFSET = 2**31
_MAX_DAY_NUMBER = 2**32 - 1


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that was just aggregated to one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits the hot
    keys of ``df`` across tasks. Skew handling requires both sides to come directly from a shuffle, but a table grouped
    by the join key would reuse its existing partitioning. Rebalancing it first keeps skew handling available.
    """
    return df.join(lookup_df.hint("rebalance"), keys, how)


def look_up_surrogate_key(
    df: DataFrame, dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Add the maximum surrogate key for each row's natural key, or null if there is no match."""
    key_mapping = dimension.groupBy(natural_key).agg(
        F.max(surrogate_key).alias(surrogate_key)
    )
    return join_lookup(df, key_mapping, natural_key)


def look_up_version(
    df: DataFrame,
    versions: DataFrame,
    natural_key: str,
    surrogate_key: str,
    day: str,
    validity: tuple[str, str],
) -> DataFrame:
    """Add the maximum surrogate key among the versions valid on each row's ``day``, or null if there are none.

    ``validity`` names the inclusive start and exclusive end date columns; the end is null for an open version.
    Versions may overlap, and a range join would compare every row of a key with every version of that key.

    Instead, time is split into blocks of 1, 2, 4... days, one size per *level*. At exactly one level, a period is a
    suffix of an even block followed by a prefix of the next. Within each block it is then bounded on one side only,
    so a running maximum ordered towards the unbounded side resolves every day in the block.
    """
    start_col, end_col = validity
    first_day = _day_number(start_col)
    last_day = coalesce(_day_number(end_col) - 1, lit(_MAX_DAY_NUMBER))
    highest_differing_bit = F.length(F.bin(first_day.bitwiseXOR(last_day))) - 1
    periods = versions.where(first_day <= last_day).withColumn(
        "_level", highest_differing_bit
    )
    endpoints = periods.select(
        natural_key,
        "_level",
        explode(array(first_day, last_day)).alias("_day"),
        surrogate_key,
    )

    # The collected sets stay small at any row or version count: days are bounded by the calendar, and levels by 32.
    lookup_days = (
        df.select(natural_key, day)
        .unionByName(periods.select(natural_key, "_level"), allowMissingColumns=True)
        .groupBy(natural_key)
        .agg(collect_set(day).alias("_days"), collect_set("_level").alias("_levels"))
        .select(natural_key, "_levels", explode("_days").alias(day))
        .select(
            natural_key,
            explode("_levels").alias("_level"),
            _day_number(day).alias("_day"),
            day,
        )
    )

    max_surrogate_key = F.max(surrogate_key).alias(surrogate_key)
    block = expr("shiftright(_day, _level)")
    sort_key = when(block.bitwiseAND(1) == 0, col("_day")).otherwise(-col("_day"))
    block_window = Window.partitionBy(natural_key, "_level", block).orderBy(sort_key)
    key_mapping = (
        endpoints.groupBy(natural_key, "_level", "_day")
        .agg(max_surrogate_key)
        .unionByName(lookup_days, allowMissingColumns=True)
        .withColumn(surrogate_key, F.max(surrogate_key).over(block_window))
        .groupBy(natural_key, day)
        .agg(max_surrogate_key)
    )
    return join_lookup(df, key_mapping, [natural_key, day])


def _day_number(day: str) -> Column:
    return unix_date(day).cast("bigint") + _EPOCH_DAY_OFFSET


def filter_containing_any(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return the distinct ``texts`` that contain any of ``words`` as a substring. Both inputs must have one column.

    Neither side has to be small. The short prefix (anchor) at each text position is joined to the lengths of the words
    with that prefix; only substrings of those lengths are then compared with the words.
    """
    (text_col,) = texts.columns
    words = words.toDF("_word").where("_word <> ''")
    length = F.length("_word")
    min_length, max_length = words.agg(F.min(length), F.max(length)).first()
    if min_length is None:
        return texts.limit(0)
    width = min(min_length, _ANCHOR_LENGTH)
    anchors = words.groupBy(substring("_word", 1, width).alias("_anchor")).agg(
        collect_set(length).alias("_sizes")
    )

    # Identify each text by its digest to avoid copying long texts into every exploded row.
    texts = texts.withColumn("_digest", unhex(sha2(text_col, 256)))
    char_windows = regexp_extract_all(
        text_col, lit(f"(?s)(?=(.{{{width},{max_length}}}))."), 1
    )
    positions = texts.select("_digest", explode(char_windows).alias("_onwards"))
    candidates = join_lookup(
        positions.withColumn("_anchor", substring("_onwards", 1, width)),
        anchors,
        "_anchor",
        "inner",
    )
    substrings = transform("_sizes", lambda size: left("_onwards", size))
    matches = candidates.select("_digest", explode(substrings).alias("_word")).join(
        words, "_word", "left_semi"
    )
    return texts.join(matches, "_digest", "left_semi").select(text_col).distinct()
