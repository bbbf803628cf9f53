"""Incrementally maintained totals, so that readers do not have to aggregate a log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.clock import period_number, period_start
from callyield.operators.metrics import (
    Count,
    Metric,
    Outcome,
    merge_counts,
    outcome_counts,
    sum_measures,
    with_rate,
)
from callyield.storage.bucketed_state import BucketedState
from callyield.storage.scratch import materialize
from callyield.storage.stores import BATCH_ID
from callyield.streaming.job import IncrementalView

HOUR = timedelta(hours=1)

# Each ledger bucket covers 2^10 log batch IDs.
LEDGER_BUCKET_BITS = 10


class RunningTotals(IncrementalView):
    """Aggregates a metric over the whole stream in complete mode, with one state row per group."""

    output_mode = "complete"
    uses_state_store = True

    def __init__(self, records: DataFrame, location: str, metric: Metric):
        totals = metric.of(records)
        super().__init__(totals, location, totals.schema)

    def fold(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        return batch


class Leaderboard(IncrementalView):
    """Ranks the ``top`` values of a count's last key, partitioned by its other keys.

    Counts never decrease, so the only candidates are the previous top entries and the groups
    updated by the batch. Other groups are not read.
    """

    output_mode = "update"
    uses_state_store = True

    def __init__(self, records: DataFrame, location: str, count: Count, top: int = 5):
        updated_counts = count.of(records)
        super().__init__(
            updated_counts,
            location,
            updated_counts.withColumn("sort_pos", F.lit(0)).schema,
        )
        self.count = count
        self.top = top

    def fold(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        *partition_keys, ranked_key = self.count.keys
        measure = self.count.measure
        candidates = state.drop("sort_pos").unionByName(batch)
        current_counts = candidates.groupBy(*self.count.keys).agg(
            F.max(measure).alias(measure)
        )
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(F.desc(measure), ranked_key)
        )
        return current_counts.withColumn("sort_pos", rank).filter(
            F.col("sort_pos") <= self.top
        )


class LogTotals(IncrementalView):
    """Aggregates a stream of log rows into a total, batch count and last batch ID per group.

    Rows are deduplicated against a ledger of previously merged rows, however late they arrive.
    Each micro-batch reads and writes only the ledger buckets containing its log batch IDs.
    """

    def __init__(self, log: DataFrame, location: str, count: Count):
        increments = log.select(
            *count.keys,
            count.measure,
            F.expr("1L AS n_batches"),
            F.col(BATCH_ID).alias("last_batch_id"),
        )
        super().__init__(increments, location, increments.schema)
        self.count = count
        bucket = F.shiftright("last_batch_id", LEDGER_BUCKET_BITS)
        self.ledger = BucketedState(
            self.spark, f"{location}/merged", increments.schema, bucket
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        buckets = self.ledger.touched_by(batch)
        existing = self.ledger.read(buckets, before=batch_id)
        combined = existing.withColumn("is_new", F.lit(False)).unionByName(
            batch.withColumn("is_new", F.lit(True))
        )
        deduplicated = materialize(
            combined.groupBy(*batch.columns).agg(F.min("is_new").alias("is_new"))
        )
        self.ledger.write(deduplicated.drop("is_new"), buckets, batch_id)
        super().write_batch(deduplicated.filter("is_new").drop("is_new"), batch_id)

    def fold(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        grouped = state.unionByName(batch).groupBy(*self.count.keys)
        return grouped.agg(
            *sum_measures(self.count.measure, "n_batches"),
            F.max("last_batch_id").alias("last_batch_id"),
        )


class TrailingRate(IncrementalView):
    """Computes the outcome rate over windows of ``steps`` periods, sliding by ``step``.

    Late data is always accepted. Each batch is pre-aggregated by period, so only the counts are
    exploded into their windows.
    """

    SCHEMA = (
        "window_start timestamp_ltz, window_end timestamp_ltz,"
        " total bigint, yes_count bigint, yes_rate double"
    )

    def __init__(
        self,
        records: DataFrame,
        location: str,
        time: str,
        outcome: Outcome,
        step: timedelta = HOUR,
        steps: int = 24,
    ):
        super().__init__(records, location, self.SCHEMA)
        self.time = time
        self.outcome = outcome
        self.step = step
        self.steps = steps

    def fold(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        period = period_number(self.time, self.step).alias("period")
        increments = outcome_counts(batch, [period], self.outcome).selectExpr(
            f"explode(sequence(period - {self.steps - 1}, period)) AS first",
            "total",
            "yes_count",
        )
        window_counts = increments.select(
            period_start(F.col("first"), self.step).alias("window_start"),
            period_start(F.col("first") + self.steps, self.step).alias("window_end"),
            "total",
            "yes_count",
        )
        combined = state.drop("yes_rate").unionByName(window_counts)
        return with_rate(merge_counts(combined, ["window_start", "window_end"]))
