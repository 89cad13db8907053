"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from mirante.functions.columns import ColumnOrName

MAX_CLASSES = 1000
"""Maximum number of distinct labels for a classifier. Columns with more are rejected as not being class labels."""


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any existing columns with the same names.

    A generator acts as an optimizer barrier, so the struct is evaluated once regardless of filters on its fields.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.drop(*field_names).select("*", inline(array(struct_col)))


def row_key() -> Column:
    """Build a composite key of ``doc_id`` and text hash, which distinguishes documents with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("digest"))


def uniform(*keys: ColumnOrName) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def assign_fold(n_folds: int) -> Column:
    """Assign a ``fold`` by text hash. Duplicate texts share a fold, which prevents leakage between folds."""
    return pmod(xxhash64("text"), lit(n_folds)).alias("fold")


def sample_balanced_classes(
    df: DataFrame, label: str, max_rows: int
) -> tuple[DataFrame, dict]:
    """Return a sample of at most ``max_rows`` rows with an equal quota per ``label``, and the input's class counts.

    Rows are sampled by a hash of ``doc_id``, so the sample does not depend on partitioning.
    """
    counts = dict(sorted(df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()))
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} distinct values")
    if not counts:
        return df, counts
    rates = [max_rows / len(counts) / count for count in counts.values()]
    sample_key = (
        uniform("doc_id", lit("sample"))
        / map_from_arrays(lit(list(counts)), lit(rates))[col(label)]
    )
    return (
        df.where(sample_key < 1).orderBy(sample_key, "doc_id").limit(max_rows),
        counts,
    )
