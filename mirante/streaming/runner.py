"""Helpers for starting streaming queries that are checkpointed alongside their output tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mirante.sources.store import Store


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query ``name``, resuming from its checkpoint if one exists.

    With a trigger ``interval`` such as '10 seconds', the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store.path}/_streams/{name}").start()


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Override the shuffle partition count so queries started in this block use ``count`` state store partitions.

    A query copies the session configuration when it starts, so the original value can be restored on exit.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, str(count))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
