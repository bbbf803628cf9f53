"""Message topics backed by Kafka, a directory (when there is no broker) or a stored capture."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callyield.sources.file_stream import file_stream_reader
from callyield.storage.folders import Folder

FOLDER_SCHEMA = "chunk_id bigint, key string, value string"
CAPTURE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, msg_ts timestamp_ltz, append_ts timestamp_ltz,"
    " msg_key binary, msg_value binary"
)

_PAYLOAD_NAMES = {"msg_key": "key", "msg_value": "value"}
_RECORD_SCHEMA_FILE = "_record.ddl"


class UnknownRecord(ValueError):
    """Raised when a topic has no stored message schema, since guessing one could lose data."""


class Topic(Protocol):
    """Interface for publishing ``(chunk_id, key, value)`` rows and streaming ``key`` and ``value``.

    Messages that also have a ``msg_offset`` are published in that order, provided each batch
    ("shipment") has at most ``chunks_per_shipment`` chunks and batches are sent sequentially.
    """

    chunks_per_shipment: int | None

    def announce(self, schema: StructType) -> int:
        """Register the schema of the messages to be sent and return their starting offset."""

    def record(self) -> StructType:
        """Return the registered schema, or raise :class:`UnknownRecord` if none is stored."""

    def send(self, messages: DataFrame, batch_name: str) -> None:
        """Publish the messages as one Spark job. ``batch_name`` must be stable across retries."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""


@dataclass(frozen=True)
class MessageFolder:
    """A single-partition, single-producer topic stored as Parquet, with one directory per batch.

    Each batch is written to a hidden staging directory by any number of tasks, then renamed into
    place. On file systems with atomic renames, it is published atomically and exactly once.
    """

    spark: SparkSession
    path: str
    messages_per_file: int = 1_000_000
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    chunks_per_shipment: int | None = None

    def announce(self, schema: StructType) -> int:
        topic_dir = Folder(self.spark, self.path)
        ddl = schema.toNullable().toDDL()
        message_count = self.read().count() if topic_dir.names() else 0
        if message_count and (stored_ddl := topic_dir.note(_RECORD_SCHEMA_FILE)) != ddl:
            raise ValueError(
                f"{self.path} holds messages with other fields: {stored_ddl or 'unknown'}"
            )
        topic_dir.write_note(_RECORD_SCHEMA_FILE, ddl)
        return message_count

    def record(self) -> StructType:
        if not (ddl := Folder(self.spark, self.path).note(_RECORD_SCHEMA_FILE)):
            raise UnknownRecord(f"no sender has stored a schema in {self.path}")
        return StructType.fromDDL(ddl)

    def send(self, messages: DataFrame, batch_name: str) -> None:
        topic_dir = Folder(self.spark, self.path)
        if (topic_dir / batch_name).exists():
            return
        staging_dir = topic_dir / f"_sending-{uuid.uuid4().hex}"
        messages.write.option("maxRecordsPerFile", self.messages_per_file).parquet(
            staging_dir.path
        )
        staging_dir.move_to(topic_dir / batch_name)

    def read(self) -> DataFrame:
        """Read the messages published so far as a batch DataFrame."""
        Folder(self.spark, self.path).create()
        return self.spark.read.schema(FOLDER_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        Folder(self.spark, self.path).create()
        limits = self.files_per_batch, self.bytes_per_batch
        reader = file_stream_reader(
            self.spark, "msg_offset bigint, key string, value string", *limits
        )
        return reader.parquet(self.path).selectExpr("0L AS msg_partition", "*")


@dataclass(frozen=True)
class TopicCapture:
    """Reader for messages captured to Parquet, exposing the same columns as a live topic.

    ``msg_ts`` is the producer's create time and ``append_ts`` is the broker's log append time.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        messages = self.spark.read.schema(CAPTURE_SCHEMA).parquet(self.path)
        return messages.withColumnsRenamed(_PAYLOAD_NAMES)

    def stream(self) -> DataFrame:
        messages = file_stream_reader(
            self.spark, CAPTURE_SCHEMA, self.files_per_batch
        ).parquet(self.path)
        return messages.withColumnsRenamed(_PAYLOAD_NAMES)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package.

    Spark's Kafka writer has at-least-once delivery, so an interrupted batch may be sent
    again. Reads skip offsets that the broker no longer retains, unless
    ``fail_on_data_loss`` is set. ``options`` are passed through to the connector, for example
    ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.

    Kafka only guarantees ordering per producer and partition, so ordered messages are sent in
    bounded batches with one task per partition. By default a single task sends them all. If
    ``partitions`` is set to the topic's partition count, chunks are assigned round-robin and
    sent in parallel, preserving order within each partition.
    """

    spark: SparkSession
    servers: str
    name: str
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict)
    chunks_per_shipment: int = 1_000
    partitions: int = 1

    def __post_init__(self):
        if self.partitions < 1:
            raise ValueError("a topic has at least one partition")

    def announce(self, schema: StructType) -> int:
        return 0

    def record(self) -> StructType:
        raise UnknownRecord(f"Kafka stores no schema with {self.name}")

    def send(self, messages: DataFrame, batch_name: str) -> None:
        columns = ["key", "value"]
        if "msg_offset" in messages.columns:
            if self.partitions > 1:
                columns.append("partition")
                with_partition = messages.selectExpr(
                    "*", f"int(chunk_id % {self.partitions}) AS partition"
                )
                messages = with_partition.repartitionById(self.partitions, "partition")
            else:
                messages = messages.repartition(1)
            messages = messages.sortWithinPartitions("msg_offset")
        messages.select(columns).write.format("kafka").options(
            **self.write_options
        ).save()

    def stream(self) -> DataFrame:
        records = (
            self.spark.readStream.format("kafka").options(**self.read_options).load()
        )
        return from_kafka_records(records)

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            # Spread reads of a hot partition or a single-partition topic across all cores.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka columns to message columns. Kafka's single timestamp fills both time columns."""
    return records.selectExpr(
        "offset AS msg_offset",
        "CAST(partition AS bigint) AS msg_partition",
        "timestamp AS msg_ts",
        "timestamp AS append_ts",
        "key",
        "value",
    )
