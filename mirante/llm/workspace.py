"""Materialize intermediate results of multi-step operators in the shared scratch directory.

Materialized results survive executor loss. They also let adaptive query execution (AQE) split skewed keys in the next
join, which it cannot do when the join reuses the partitioning of an aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from mirante.session import new_scratch_path

SaveFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, letting Spark immediately clean up shuffle files it no longer needs."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def save_result(df: DataFrame) -> DataFrame:
    """Materialize a result that must outlive the workspace it was computed in."""
    return _materialize(df, new_scratch_path(df.sparkSession, "result"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that materializes DataFrames in a new scratch directory, which is deleted on exit."""
    scratch_dir = new_scratch_path(spark, "work")
    step_ids = count()
    try:
        yield lambda df: _materialize(df, f"{scratch_dir}/{next(step_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
