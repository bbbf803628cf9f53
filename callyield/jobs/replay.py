"""Repair and reprocess quarantined messages. Run this while the ingest job is stopped."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield.operators.mending import repair_messages
from callyield.operators.messages import screen
from callyield.operators.metrics import Outcome
from callyield.operators.topic_audits import MESSAGE_ID
from callyield.outputs import Outputs
from callyield.storage.scratch import materialize
from callyield.storage.stores import BATCH_ID, ParquetStore, Table
from callyield.streaming.ingest import QUARANTINE, put_records

REPLAYED = Table(
    "replayed", StructType().add("msg_partition", "long").add("msg_offset", "long")
)


def replay(
    store: ParquetStore,
    outputs: Outputs,
    flag_fields: Collection[str],
    outcome: Outcome,
) -> DataFrame:
    """Repair quarantined messages and move those that pass validation to the outputs exactly once.

    Returns one row per pending message, with its ``old_reason`` and either a ``new_reason``
    or its accepted record. Messages that are still invalid stay in quarantine unchanged.

    Replays use negative batch IDs (-1, -2, ...) to avoid colliding with streaming batches. A
    replay is committed once its messages are recorded in the ``replayed`` table; until then,
    a retry overwrites its partial output.
    """
    quarantine = store.table(QUARANTINE)
    key_cols = list(MESSAGE_ID)
    store.declare(REPLAYED)
    rejected_df = store.read(quarantine)
    replayed_df = store.read(REPLAYED)
    if not rejected_df.filter("msg_partition IS NULL OR msg_offset IS NULL").isEmpty():
        raise ValueError("messages without an offset cannot be replayed exactly once")

    pending_df = rejected_df.select(
        *key_cols, F.col("reason").alias("old_reason"), "value"
    ).distinct()
    repaired_df = repair_messages(
        pending_df.join(replayed_df, key_cols, "left_anti"),
        outputs.record,
        flag_fields,
        outcome,
    )
    results_df = materialize(
        screen(materialize(repaired_df), outputs.record, outcome).drop("value")
    )
    valid_df = results_df.filter("reason IS NULL")
    if not valid_df.isEmpty():
        batch_id = (replayed_df.agg(F.min(BATCH_ID)).first()[0] or 0) - 1
        put_records(store, outputs, batch_id, valid_df.select("record.*"))
        store.replace(REPLAYED, replayed_df.union(REPLAYED.conform(valid_df, batch_id)))
        replayed_df = store.read(REPLAYED)

    if not rejected_df.join(replayed_df, key_cols, "left_semi").isEmpty():
        latest_batch_id = rejected_df.agg(F.max(BATCH_ID)).first()[0]
        store.replace(
            quarantine,
            rejected_df.join(replayed_df, key_cols, "left_anti"),
            retryable=[latest_batch_id],
        )
    results_df = results_df.withColumn(
        "record", F.when(F.isnull("reason"), F.col("record"))
    )
    return results_df.selectExpr(
        *key_cols, "old_reason", "reason AS new_reason", "record.*"
    )
