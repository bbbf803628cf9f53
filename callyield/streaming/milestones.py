"""Alerts for groups whose count reaches 10, 100, 1000 and so on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.functions.literals import collection_literal
from callyield.operators.metrics import sum_measures
from callyield.operators.ordered import RunningAggregate, with_running_aggregates
from callyield.storage.scratch import materialize
from callyield.streaming.job import StatefulDetector

POWERS_OF_TEN = tuple(10**power for power in range(1, 19))


class MilestoneDetector(StatefulDetector):
    """Emits one alert per group and milestone, with the ``time`` of the row that reached it.

    Rows must arrive in ``time`` order. The state holds the count and latest timestamp per group.
    """

    def __init__(
        self,
        rows: DataFrame,
        location: str,
        by: str,
        time: str,
        milestones: Sequence[int] = POWERS_OF_TEN,
    ):
        increments = rows.select(by, F.col(time).alias("reached_at"), F.expr("1L AS n"))
        alerts = increments.select(by, F.col("n").alias("milestone"), "reached_at")
        state = increments.withColumnRenamed("reached_at", "latest")
        super().__init__(increments, location, state.schema, alerts.schema)
        self.by = by
        self.milestones = list(milestones)

    def step(self, state: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        # State rows have a null reached_at, so they sort before the batch's rows.
        combined = state.unionByName(batch, allowMissingColumns=True)
        latest_ts = F.max(F.coalesce("reached_at", "latest")).alias("latest")
        counts_by_ts = materialize(
            combined.groupBy(self.by, "reached_at").agg(*sum_measures("n"), latest_ts)
        )
        running_counts = with_running_aggregates(
            counts_by_ts, ["reached_at"], [self.by], so_far=RunningAggregate(F.sum, "n")
        )
        reached_milestones = F.filter(
            collection_literal(self.milestones, "array<bigint>"),
            lambda milestone: milestone.between(
                F.expr("so_far - n + 1"), F.col("so_far")
            ),
        )
        alerts = running_counts.filter("reached_at IS NOT NULL").withColumn(
            "milestone", F.explode(reached_milestones)
        )
        return alerts, counts_by_ts.groupBy(self.by).agg(*sum_measures("n"), latest_ts)

    def too_late(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        grouped = state.unionByName(batch, allowMissingColumns=True).groupBy(self.by)
        return grouped.agg(
            (F.min("reached_at") < F.max("latest")).alias("late")
        ).filter("late")
