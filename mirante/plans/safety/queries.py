"""Public-safety batch jobs over a folder of input tables. The producer writes to a new store in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirante.plans.safety import messages, producer, totals
from mirante.sources.store import Store
from mirante.sources.tables import read_table, repartition_for_parallelism


def _read_message_log(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, folder, "safety_messages"), "msg_offset"
    )


def chosen_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CSV resource to ingest from each catalog that has one."""
    resources = producer.choose_resources(read_table(spark, folder, "portal_fetches"))
    return resources.where("problem IS NULL").drop("problem")


def published_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the records of each run's chosen file as messages, and return them."""
    store = Store.scratch(spark, "safety-producer")
    return producer.publish_records(
        store, read_table(spark, folder, "portal_fetches")
    ).records


def dropped_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw messages that consumers drop, with the rejection reason."""
    return messages.dropped(_read_message_log(spark, folder))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum occurrences and victims by state, month and crime type, using the latest message per target and id."""
    routed = messages.route(messages.decode_messages(_read_message_log(spark, folder)))
    return totals.monthly_totals(totals.register_typed_view(routed))
