"""Commands that produce and consume public-safety messages."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from mirante.cli.options import (
    STREAMING_OPTIONS,
    SOURCE_OPTION,
    TARGET_OPTION,
    CommandRegistry,
    option,
)
from mirante.plans.safety.messages import ROUTED_TABLES
from mirante.plans.safety.producer import MESSAGE_LOG, TOPIC_PREFIX, publish_records
from mirante.sources.schemas import MESSAGES
from mirante.sources.store import Store
from mirante.sources.tables import read_table
from mirante.streaming.safety import (
    MODES,
    ingest_catalogs,
    start_counting,
    start_deduplication,
    start_routing,
)
from mirante.streaming.sources import FileSource, KafkaSource, send_to_kafka

command = CommandRegistry()

KAFKA = option("--kafka", "Kafka bootstrap servers")
MESSAGE_SOURCE = (
    option(
        "--producer",
        "the store of publish-safety, for the messages that it has published so far",
    ),
    option("--landing", "the folder in which Parquet files of messages arrive"),
    KAFKA,
    option(
        "--topics",
        "the Kafka topics",
        nargs="+",
        default=[TOPIC_PREFIX + target for target in ROUTED_TABLES],
    ),
    option("--messages-per-batch", "the most Kafka messages in one batch", type=int),
    *STREAMING_OPTIONS,
)


def _build_message_source(
    spark: SparkSession, args: Namespace
) -> FileSource | KafkaSource:
    if sum(map(bool, (args.producer, args.landing, args.kafka))) != 1:
        raise SystemExit("Give either --producer, --landing or --kafka")
    if args.producer:
        if args.interval:
            raise SystemExit(
                "A producer's store is consumed in runs that end on their own, without --interval"
            )
        return FileSource.of_appends(
            Store(spark, args.producer), MESSAGE_LOG, args.files_per_batch
        )
    if args.kafka:
        return KafkaSource(args.kafka, args.topics, args.messages_per_batch)
    return FileSource(args.landing, MESSAGES, args.files_per_batch)


@command(SOURCE_OPTION, TARGET_OPTION, KAFKA)
def publish_safety(spark: SparkSession, args: Namespace) -> None:
    """Publish records from new open-data files as messages."""
    kafka_sink = partial(send_to_kafka, servers=args.kafka) if args.kafka else None
    publish_records(
        Store(spark, args.target),
        read_table(spark, args.source, "portal_fetches"),
        kafka_sink,
    )


@command(
    TARGET_OPTION,
    option(
        "--mode",
        "whether the first start reads the backlog or skips it",
        choices=MODES,
        required=True,
    ),
    *MESSAGE_SOURCE,
)
def route_safety(spark: SparkSession, args: Namespace) -> None:
    """Route public-safety messages to the municipality, state and general tables."""
    start_routing(
        Store(spark, args.target),
        _build_message_source(spark, args),
        args.mode,
        args.interval,
    ).awaitTermination()


@command(TARGET_OPTION, *MESSAGE_SOURCE)
def deduplicate_safety(spark: SparkSession, args: Namespace) -> None:
    """Consume public-safety messages and deduplicate them by content."""
    start_deduplication(
        Store(spark, args.target), _build_message_source(spark, args), args.interval
    ).awaitTermination()


@command(TARGET_OPTION, *MESSAGE_SOURCE)
def count_safety(spark: SparkSession, args: Namespace) -> None:
    """Count the public-safety messages received, accepted and dropped."""
    start_counting(
        Store(spark, args.target), _build_message_source(spark, args), args.interval
    ).awaitTermination()


@command(SOURCE_OPTION, TARGET_OPTION)
def ingest_safety(spark: SparkSession, args: Namespace) -> None:
    """Publish open-data files and consume the messages in one run."""
    ingest_catalogs(spark, args.source, args.target).show()
