"""Publish numbered records as JSON messages in fixed-size chunks."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callyield.operators.chunking import CHUNK_SIZE, with_chunk_id
from callyield.operators.messages import encode
from callyield.sources.topics import FOLDER_SCHEMA, Topic
from callyield.storage.folders import Folder
from callyield.storage.scratch import scratch_path
from callyield.storage.versioned import VersionedTable

_PROGRESS_MARKER = re.compile(
    r"(?P<shipment>chunks-(?P<first>\d+)-(?P<end>\d+)-\w+)\.(?P<state>begun|sent)"
)


@dataclass(frozen=True)
class PublishStats:
    """Row and chunk counts for a publishing run."""

    rows: int
    chunks: int


def build_chunked_messages(
    numbered_df: DataFrame, topic: Topic, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Register the schema with the topic and build chunked messages. Requires a dense ``row_id``."""
    base_offset = topic.announce(numbered_df.drop("row_id").schema)
    messages_df = with_chunk_id(encode(numbered_df, keep=["row_id"]), chunk_size)
    return messages_df.selectExpr(
        "chunk_id", "key", "value", f"row_id + {base_offset} AS msg_offset"
    )


def publish(
    numbered_df: DataFrame, topic: Topic, chunk_size: int = CHUNK_SIZE
) -> PublishStats:
    """Publish all chunks in order. Use an :class:`Outbox` for resumable publishing."""
    spark = numbered_df.sparkSession
    if topic.chunks_per_shipment:
        outbox = Outbox(spark, scratch_path(spark, "outbox"), topic)
        stats = outbox.fill(lambda: numbered_df, chunk_size)
        outbox.send()
        return stats
    observation = Observation()
    messages_df = build_chunked_messages(numbered_df, topic, chunk_size)
    topic.send(
        messages_df.observe(observation, F.count("*").alias("rows")),
        f"all-{uuid.uuid4().hex}",
    )
    num_rows = observation.get.get("rows", 0)
    return PublishStats(num_rows, -(-num_rows // chunk_size))


def publish_unordered(records_df: DataFrame, topic: Topic) -> None:
    """Publish records from all tasks in parallel, without row numbering, chunking or ordering."""
    topic.announce(records_df.schema)
    topic.send(encode(records_df), f"all-{uuid.uuid4().hex}")


class Outbox:
    """Resumable publisher that checkpoints its progress under ``path``.

    Messages are staged on the first run, so a restart does not renumber the source and is
    unaffected by changes to it. Chunks are sent in sequential batches (shipments), with a
    progress marker written before and after each one. An interrupted shipment is retried
    with its original ID, which lets a file topic deduplicate it.
    """

    def __init__(self, spark: SparkSession, path: str, topic: Topic):
        schema = f"{FOLDER_SCHEMA}, msg_offset bigint"
        self._messages = VersionedTable(spark, f"{path}/messages", schema)
        self._notes = Folder(spark, f"{path}/progress")
        self._topic = topic

    def fill(
        self, read_numbered: Callable[[], DataFrame], chunk_size: int = CHUNK_SIZE
    ) -> PublishStats:
        """Stage the messages. ``read_numbered`` is called only if no earlier run staged them."""
        if self._messages.latest() is None:
            self._messages.write(
                build_chunked_messages(read_numbered(), self._topic, chunk_size)
            )
        return _compute_publish_stats(self._messages.read())

    def send(
        self, chunks_per_shipment: int | None = None, stop_at: int | None = None
    ) -> int:
        """Send pending chunks, up to ``stop_at`` (exclusive) if set, and return the number sent."""
        if chunks_per_shipment is not None and chunks_per_shipment < 1:
            raise ValueError("a shipment holds at least one chunk")
        messages_df = self._messages.read()
        markers = [
            marker
            for marker in map(_PROGRESS_MARKER.fullmatch, self._notes.names())
            if marker
        ]
        start_chunk = max(
            (int(marker["end"]) for marker in markers if marker["state"] == "sent"),
            default=0,
        )

        def send_chunk_range(shipment_id: str, start: int, end: int) -> int:
            self._notes.mark(f"{shipment_id}.begun")
            self._topic.send(
                messages_df.filter(f"chunk_id >= {start} AND chunk_id < {end}"),
                shipment_id,
            )
            self._notes.mark(f"{shipment_id}.sent")
            return end

        next_chunk = start_chunk
        for marker in markers:
            if int(marker["first"]) == start_chunk:
                next_chunk = send_chunk_range(
                    marker["shipment"], start_chunk, int(marker["end"])
                )

        num_chunks = _compute_publish_stats(messages_df).chunks
        stop_chunk = num_chunks if stop_at is None else min(stop_at, num_chunks)
        shipment_size = (
            chunks_per_shipment or self._topic.chunks_per_shipment or stop_chunk
        )
        while next_chunk < stop_chunk:
            end = min(stop_chunk, next_chunk + shipment_size)
            next_chunk = send_chunk_range(
                _new_shipment_id(next_chunk, end), next_chunk, end
            )
        return next_chunk - start_chunk


def _compute_publish_stats(messages_df: DataFrame) -> PublishStats:
    return PublishStats(
        *messages_df.selectExpr("count(*)", "nvl(max(chunk_id) + 1, 0)").collect()[0]
    )


def _new_shipment_id(start: int, end: int) -> str:
    return f"chunks-{start:012d}-{end:012d}-{uuid.uuid4().hex[:12]}"
