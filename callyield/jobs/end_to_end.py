"""Publish and ingest in a single run, using a new topic and checkpoint."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from callyield import bank
from callyield.jobs.publish import publish, publish_unordered
from callyield.jobs.report import build_dashboard_from_store
from callyield.operators.chunking import CHUNK_SIZE
from callyield.operators.messages import decode
from callyield.outputs import Outputs
from callyield.sources.csv_files import CsvFiles
from callyield.sources.topics import MessageFolder
from callyield.storage.folders import Folder
from callyield.storage.scratch import scratch_path
from callyield.storage.stores import Store
from callyield.streaming.ingest import Ingest

MAX_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def create_temp_topic(spark: SparkSession) -> MessageFolder:
    return MessageFolder(spark, scratch_path(spark, "topic"))


def ingest_topic(topic: MessageFolder, outputs: Outputs, store: Store) -> None:
    """Ingest a fully published topic into ``store``, overwriting existing outputs.

    Each micro-batch is capped at three fifths of the topic and a fixed size per core, which
    limits how much data a retry has to reprocess.
    """
    spark = topic.spark
    max_batch_bytes = MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = min(Folder(spark, topic.path).size() * 3 // 5, max_batch_bytes)
    records_df = decode(
        replace(topic, bytes_per_batch=batch_bytes).stream(), outputs.record
    )
    Ingest(
        records_df, outputs, store, scratch_path(spark, "checkpoint"), replace=True
    ).catch_up()


def publish_and_ingest(records_df: DataFrame, outputs: Outputs, store: Store) -> None:
    """Publish records to a temporary file topic in any order, then ingest them into ``store``."""
    topic = create_temp_topic(records_df.sparkSession)
    publish_unordered(records_df, topic)
    ingest_topic(topic, outputs, store)


def run_csv_pipeline(
    source: CsvFiles,
    store: Store,
    chunk_size: int = CHUNK_SIZE,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Publish and ingest CSV call records, then return the dashboard. Reruns are idempotent.

    The schema is inferred once and shared by the producer and the consumer. Column names
    come from the header, unless ``names`` assigns them by position.
    """
    topic = create_temp_topic(source.spark)
    publish(source.read_numbered(names=names), topic, chunk_size)
    outputs = bank.outputs(topic.record())
    ingest_topic(topic, outputs, store)
    return build_dashboard_from_store(store, outputs)
