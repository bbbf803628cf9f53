"""Deduplication of messages redelivered by an at-least-once transport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from callyield.operators.messages import decode
from callyield.operators.topic_audits import (
    MESSAGE_ID,
    OFFSET_BITMAP_KEY,
    merge_offset_bitmaps,
    with_offset_bit,
)
from callyield.storage.bucketed_state import BucketedState
from callyield.storage.folders import Folder
from callyield.storage.stores import BATCH_ID, ParquetStore, Table
from callyield.streaming.job import LiveView, for_each_batch

# Each state bucket covers 2^24 offsets of one partition, at most 2 MB of bitmap data.
BUCKET_BITS = 24

_METADATA_COLUMNS = (*MESSAGE_ID, "msg_ts")
_FINISHED_BATCHES = "batches-finished"


class RedeliveryDeduplicator(LiveView):
    """Deduplicates messages by partition and offset, and appends the decoded records.

    A redelivery can arrive days later, so offsets never expire. The state uses one bit per
    offset, and each batch reads and writes only the buckets containing its offsets.
    Streaming ``dropDuplicates`` would keep a state row per offset and send all duplicates of a
    message to one task, whereas here they are collapsed before the shuffle.
    """

    def __init__(self, messages: DataFrame, location: str, record_schema: StructType):
        super().__init__(messages.select(*_METADATA_COLUMNS, "value"), location)
        self.record = record_schema
        self.store = ParquetStore(self.spark, location)
        self.records = Table(
            "records", decode(self.stream, record_schema, _METADATA_COLUMNS).schema
        )
        self.seen = BucketedState(
            self.spark,
            f"{location}/offsets",
            "msg_partition bigint, base bigint, present bigint",
            F.concat_ws("_", "msg_partition", F.shiftright("base", BUCKET_BITS)),
        )

    def writer(self) -> DataStreamWriter:
        self.store.declare(self.records)
        return for_each_batch(self.stream, self.write_batch)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = with_offset_bit(batch)
        buckets = self.seen.touched_by(incoming)
        bitmaps = self.seen.read(buckets, before=batch_id)
        seen = bitmaps.withColumnRenamed("present", "seen")
        joined = incoming.distinct().join(seen, list(OFFSET_BITMAP_KEY), "left")
        new_messages = joined.filter("present & nvl(seen, 0) = 0")
        self.store.put_batch(
            self.records, batch_id, decode(new_messages, self.record, _METADATA_COLUMNS)
        )
        bitmaps = merge_offset_bitmaps(bitmaps.union(incoming.select(bitmaps.columns)))
        self.seen.write(bitmaps, buckets, batch_id)
        Folder(self.spark, self.location).write_note(
            _FINISHED_BATCHES, str(batch_id + 1)
        )

    def result(self) -> DataFrame:
        num_finished_batches = int(
            Folder(self.spark, self.location).note(_FINISHED_BATCHES) or 0
        )
        return self.store.batches_before(self.records, num_finished_batches).drop(
            BATCH_ID
        )
