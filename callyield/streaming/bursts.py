"""Detect producer bursts by sessionizing messages on their broker append timestamps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.clock import to_micros, period_number
from callyield.operators.metrics import Outcome, sum_measures
from callyield.storage.scratch import materialize
from callyield.streaming.job import StatefulDetector

SESSION_GAP = timedelta(seconds=30)


class PublishBursts(StatefulDetector):
    """Group each partition's messages into bursts separated by gaps longer than ``pause``.

    Messages must arrive in ``append_ts`` order. Messages in the same ``pause``-sized time
    bucket always share a burst, so they are pre-aggregated before the shuffle, and the work
    per partition scales with its time span rather than its message volume. The state holds
    each partition's last burst, which is still open.
    """

    def __init__(
        self,
        records: DataFrame,
        location: str,
        outcome: Outcome,
        pause: timedelta = SESSION_GAP,
    ):
        events_df = records.select(
            "msg_partition",
            F.col("append_ts").alias("first_ts"),
            F.col("append_ts").alias("last_ts"),
            F.expr("1L AS n_messages"),
            outcome.is_positive.cast("bigint").alias("yes_count"),
        )
        super().__init__(events_df, location, events_df.schema, events_df.schema)
        self.pause = pause

    def step(
        self, state_df: DataFrame, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        buckets_df = _merge_bursts(
            state_df.unionByName(batch_df), period_number("first_ts", self.pause)
        )
        window = Window.partitionBy("msg_partition").orderBy("first_ts")
        gap_micros = F.unix_micros("first_ts") - F.unix_micros(
            F.lag("last_ts").over(window)
        )
        sessionized_df = buckets_df.withColumn(
            "starts", gap_micros > to_micros(self.pause)
        ).withColumn("burst", F.count_if("starts").over(window))
        is_last = F.lead("first_ts").over(window).isNull()
        bursts_df = materialize(
            _merge_bursts(sessionized_df, F.col("burst")).withColumn("is_last", is_last)
        )
        return bursts_df.filter("NOT is_last"), bursts_df.filter("is_last").drop(
            "is_last"
        )

    def too_late(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        open_bursts_df = state_df.select(
            "msg_partition", F.col("first_ts").alias("open_since")
        )
        return batch_df.join(open_bursts_df, "msg_partition").filter(
            "first_ts < open_since"
        )

    def result(self) -> DataFrame:
        """Return all closed bursts plus each partition's currently open burst."""
        closed_bursts_df, open_bursts_df = self.snapshot()
        return closed_bursts_df.unionByName(open_bursts_df)


def _merge_bursts(df: DataFrame, group_key: Column) -> DataFrame:
    grouped = df.groupBy("msg_partition", group_key.alias("key"))
    return grouped.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *sum_measures("n_messages", "yes_count"),
    ).drop("key")
