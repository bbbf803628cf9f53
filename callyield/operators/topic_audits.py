"""Audits of captured messages: offset gaps, event-time lateness and schema drift."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield.functions.clock import to_micros
from callyield.functions.json_members import json_type, parse_tagged_members, strip_tag
from callyield.operators.messages import message_text, type_status
from callyield.operators.ordered import (
    PrecedingAggregate,
    RunningAggregate,
    with_running_aggregates,
)
from callyield.storage.scratch import materialize

MESSAGE_ID = ("msg_partition", "msg_offset")
OFFSET_BITMAP_KEY = ("msg_partition", "base")


def with_offset_bit(messages_df: DataFrame) -> DataFrame:
    """Encode each offset as one bit of ``present``, a bitmap of 64 offsets starting at ``base``."""
    return messages_df.selectExpr(
        "*",
        "msg_offset & -64 AS base",
        "shiftleft(1L, int(msg_offset & 63)) AS present",
    )


def merge_offset_bitmaps(bitmaps_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """OR the bitmaps into one row per partition and ``base``, also computing any ``extra_aggs``."""
    return bitmaps_df.groupBy(*OFFSET_BITMAP_KEY).agg(
        F.bit_or("present").alias("present"), *extra_aggs
    )


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Return each range of missing offsets between two messages in a partition.

    Offsets are packed into bitmaps before the shuffle, which also deduplicates redeliveries.
    """
    max_offset = F.max("msg_offset").alias("highest")
    bitmaps_df = materialize(
        merge_offset_bitmaps(with_offset_bit(messages_df), max_offset)
    )
    with_previous_df = with_running_aggregates(
        bitmaps_df,
        ["base"],
        ["msg_partition"],
        before=PrecedingAggregate(F.max, "highest"),
    )
    offsets_df = with_previous_df.filter(
        "present != -1 OR before + 1 < base"
    ).selectExpr(
        "msg_partition",
        "before",
        "transform(filter(sequence(0, 63), i -> getbit(present, i) = 1), i -> base + i) AS offsets",
    )
    offset_pairs_df = offsets_df.selectExpr(
        "msg_partition",
        "inline(arrays_zip(array_prepend(offsets, before), offsets)) AS (low, high)",
    )
    return offset_pairs_df.filter("high > low AND high - low > 1").selectExpr(
        "msg_partition",
        "low + 1 AS first_missing",
        "high - 1 AS last_missing",
        "high - low - 1 AS n_missing",
    )


def measure_lateness(messages_df: DataFrame, allowed: timedelta) -> DataFrame:
    """Measure how far event times lag their partition's running maximum, in offset order.

    ``n_too_late`` counts messages that could be dropped with a watermark delay of ``allowed``.
    """
    event_times_df = materialize(
        messages_df.selectExpr(*MESSAGE_ID, "unix_micros(msg_ts) AS at").distinct()
    )
    running_max_df = with_running_aggregates(
        event_times_df,
        ["msg_offset"],
        ["msg_partition"],
        latest=RunningAggregate(F.max, "at"),
    )
    return running_max_df.groupBy("msg_partition").agg(
        F.expr("count(*) AS n_messages"),
        F.expr("count_if(latest > at) AS n_behind"),
        F.expr(f"count_if(latest - at > {to_micros(allowed)}) AS n_too_late"),
        F.expr("max(latest - at) AS max_lag_micros"),
    )


def detect_schema_drift(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Check top-level fields and JSON types against ``schema``, with counts and first/last seen."""
    deduplicated_df = messages_df.select(*MESSAGE_ID, "append_ts", "value").distinct()
    members_df = deduplicated_df.select(
        "append_ts", F.explode(parse_tagged_members(message_text()))
    )
    usage_df = members_df.groupBy(
        "key", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("n_messages"),
        F.min("append_ts").alias("first_seen"),
        F.max("append_ts").alias("last_seen"),
    )
    untagged_df = usage_df.select(
        strip_tag(F.col("key")).alias("field"), *usage_df.columns[1:]
    )
    return untagged_df.withColumn(
        "status", type_status(F.col("field"), F.col("json_type"), schema)
    )
