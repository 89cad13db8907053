"""Streaming sources for Parquet directories and Kafka topics."""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from mirante.functions.columns import decode
from mirante.functions.dates import as_utc
from mirante.session import new_scratch_path
from mirante.sources.files import HadoopDirectory
from mirante.sources.schemas import INPUT_TABLES, Schema, to_ddl
from mirante.sources.store import LOAD_ID, Store, Table
from mirante.sources.tables import read_table, repartition_for_parallelism, table_path

# Minimum file count needed to replay a table as multiple micro-batches with multiple tasks each.
_MIN_FILES = 24
_MAX_BYTES_TO_SPLIT = 2**30

_BACKLOG_DIR = "_streams/backlog"

# Number of bits in a message offset reserved for the topic ID and the partition.
_TOPIC_BITS, _PARTITION_BITS = 10, 14


@dataclass(frozen=True)
class FileSource:
    """Streaming source for a Parquet directory or selected ``subfolders``. ``files_per_batch`` limits batch size."""

    path: str
    schema: Schema
    files_per_batch: int | None = None
    subfolders: Sequence[str] = ()

    @property
    def _pattern(self) -> str:
        return (
            f"{self.path}/{{{','.join(self.subfolders)}}}"
            if self.subfolders
            else self.path
        )

    def open(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame that starts from the earliest file."""
        reader = spark.readStream.schema(to_ddl(self.schema))
        if self.subfolders:
            reader = reader.option("basePath", self.path)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self._pattern)

    def open_after_backlog(self, store: Store) -> DataFrame:
        """Stream only the files added after this method was first called for ``store``.

        The backlog file list is saved in the store before anything is consumed, so a restart cannot move the cutoff.
        Backlog files are filtered out by path, without being read.
        """
        listing_path = f"{store.path}/{_BACKLOG_DIR}"
        file_path = col("_metadata.file_path")
        if not store.folder.exists(f"{_BACKLOG_DIR}/_SUCCESS"):
            files = (
                store.spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(self._pattern)
            )
            files.select(file_path).write.mode("append").text(listing_path)
        # Collecting is acceptable because the file source already tracks every path it has seen.
        backlog_paths = [
            path for (path,) in store.spark.read.text(listing_path).collect()
        ]
        return self.open(store.spark).where(~file_path.isin(backlog_paths))

    @classmethod
    def of_appends(
        cls, store: Store, table: Table, files_per_batch: int | None = None
    ) -> FileSource:
        """Create a source for the rows published to a table so far, excluding uncommitted writes."""
        # The glob pattern must match at least one path, even when the table is empty.
        placeholder_folder = f"{LOAD_ID}=none"
        store.folder.create(f"{table.name}/{placeholder_folder}")
        data_schema = {
            name: dtype
            for name, dtype in table.schema.items()
            if name not in table.partition_by
        }
        partition_schema = {LOAD_ID: "string"} | {
            name: table.schema[name] for name in table.partition_by
        }
        published_folders = store.folders(table) or [placeholder_folder]
        return cls(
            f"{store.path}/{table.name}",
            data_schema | partition_schema,
            files_per_batch,
            published_folders,
        )

    @classmethod
    def replaying(
        cls, spark: SparkSession, folder: str, name: str, num_batches: int = 3
    ) -> FileSource:
        """Create a source that replays an input table in about ``num_batches`` micro-batches.

        Tables with many or large files are read in place. A small table with too few files is first split in the
        shared scratch directory, where each core writes one file per batch.
        """
        df = read_table(spark, folder, name)
        path = table_path(folder, name)
        num_files = len(df.inputFiles())
        if num_files < max(num_batches, _MIN_FILES) and not HadoopDirectory(
            spark, path
        ).holds_more_than(_MAX_BYTES_TO_SPLIT):
            path = new_scratch_path(spark, f"replay-{name}")
            rows_per_file = math.ceil(
                df.count() / (num_batches * spark.sparkContext.defaultParallelism)
            )
            repartition_for_parallelism(df, df.columns[0]).write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(path)
            num_files = len(HadoopDirectory(spark, path).names("*.parquet"))
        return cls(path, INPUT_TABLES[name], max(math.ceil(num_files / num_batches), 1))


@dataclass(frozen=True)
class KafkaSource:
    """Streaming source that reads Kafka topics as a message log. ``messages_per_batch`` limits batch size.

    Requires the Spark Kafka connector on the classpath.
    """

    servers: str
    topics: Sequence[str]
    messages_per_batch: int | None = None

    def open_after_backlog(self, store: Store) -> DataFrame:
        """Stream only messages sent after the first start. Spark checkpoints the starting offsets before consuming."""
        return self.open(store.spark, from_start=False)

    def open(self, spark: SparkSession, from_start: bool = True) -> DataFrame:
        """Return the messages as a streaming DataFrame. ``from_start`` is ignored when resuming from a checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": "earliest" if from_start else "latest",
            # Split high-volume topic partitions across multiple tasks.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = self.messages_per_batch
        return self.as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def as_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message log schema.

        Kafka offsets are per partition, so a checksum of the topic name and the partition number are packed into the
        low bits. This keeps offsets unique and preserves their order for each key within a topic. Kafka does not
        guarantee ordering across topics, so all messages for a given table row must be sent to the same topic.
        """
        topic_ids = {
            topic: zlib.crc32(topic.encode()) % 2**_TOPIC_BITS for topic in self.topics
        }
        if len(set(topic_ids.values())) < len(topic_ids):
            raise ValueError(
                f"Two topics have the same number, so one needs another name: {topic_ids}"
            )
        topic_partition_id = shiftleft(
            decode("topic", topic_ids), _PARTITION_BITS
        ) + col("partition")
        return records.select(
            (
                shiftleft("offset", _TOPIC_BITS + _PARTITION_BITS) + topic_partition_id
            ).alias("msg_offset"),
            "topic",
            as_utc("timestamp").alias("sent_at"),
            col("value").cast("string").alias("msg_value"),
        )


def send_to_kafka(messages: DataFrame, servers: str) -> None:
    """Write messages to their Kafka topics, keyed to preserve ordering per id."""
    records = messages.selectExpr("topic", "msg_key AS key", "msg_value AS value")
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
