"""Online naive Bayes with daily prequential (test-then-train) evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.numbers import sigmoid, softplus
from callyield.operators.lookup import Lookup
from callyield.operators.metrics import (
    Outcome,
    merge_counts,
    outcome_counts,
    sum_measures,
)
from callyield.operators.shapes import unpivot_fields
from callyield.storage.scratch import materialize
from callyield.streaming.job import StatefulDetector

_FEATURE_DAY_KEY = ["field", "label", "day"]


class OnlineBayes(StatefulDetector):
    """Evaluates a model trained on all earlier days against the known outcomes of each ``day``.

    Rows must arrive in day order. The state stores the model as outcome counts per field and
    value. The latest day's counts are kept separate because that day may continue in the next
    batch. Counts use Laplace (add-one) smoothing, null is its own category, and one extra
    category is reserved for unseen values.
    """

    MODEL = "field string, label string, day date, total bigint, yes_count bigint"
    FINDINGS = (
        "day date, total bigint, yes_count bigint, score_sum double, loss_sum double"
    )

    def __init__(
        self,
        records: DataFrame,
        location: str,
        day: Column,
        fields: Sequence[str],
        outcome: Outcome,
    ):
        labeled = records.filter(outcome.is_known).select(
            day.alias("day"), *fields, outcome.column
        )
        super().__init__(labeled, location, self.MODEL, self.FINDINGS)
        self.fields = list(fields)
        self.outcome = outcome

    def step(self, state: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        patterns = outcome_counts(batch, ["day", *self.fields], self.outcome)
        patterns = materialize(
            patterns.withColumn("pattern", F.monotonically_increasing_id())
        )
        pattern_cols = ["pattern", "day", "total", "yes_count"]
        features = unpivot_fields(patterns, self.fields, keep=pattern_cols)
        counts = materialize(
            merge_counts(state.unionByName(features.drop("pattern")), _FEATURE_DAY_KEY)
        )

        evidence = Lookup(self._evidence(counts), _FEATURE_DAY_KEY, "n_rows").join(
            features
        )
        scored = evidence.groupBy(*pattern_cols).agg(
            F.sum("evidence").alias("log_odds")
        )
        log_odds = F.col("log_odds")
        total = F.col("total")
        positives = F.col("yes_count")
        daily_metrics = scored.groupBy("day").agg(
            *sum_measures("total", "yes_count"),
            F.sum(total * sigmoid(log_odds)).alias("score_sum"),
            F.sum(
                positives * softplus(-log_odds)
                + (total - positives) * softplus(log_odds)
            ).alias("loss_sum"),
        )
        latest_day_or_null = F.when(
            F.col("day") == counts.agg(F.max("day")).scalar(), F.col("day")
        )
        return daily_metrics, merge_counts(
            counts.withColumn("day", latest_day_or_null), _FEATURE_DAY_KEY
        )

    def too_late(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("day") < state.agg(F.max("day")).scalar())

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .groupBy("day")
            .agg(
                *sum_measures("total", "yes_count"),
                F.expr("sum(score_sum) / sum(total) AS mean_score"),
                F.expr("sum(loss_sum) / sum(total) AS log_loss"),
            )
        )

    def _evidence(self, counts: DataFrame) -> DataFrame:
        """Compute each value's daily log-odds contribution, splitting the prior across fields."""
        value_counts = counts.withColumns(
            _prior_day_sums(["field", "label"], seen="total", won="yes_count")
        )
        daily_counts = value_counts.groupBy("field", "day").agg(
            *sum_measures("total", "yes_count"),
            F.expr("count_if(seen = 0) AS new_values"),
        )
        field_totals = daily_counts.withColumns(
            _prior_day_sums(
                ["field"], all_seen="total", all_won="yes_count", k="new_values"
            )
        ).drop("total", "yes_count")
        # Small enough to broadcast: one row per field and calendar day in the batch.
        return value_counts.join(
            F.broadcast(field_totals), ["field", "day"]
        ).selectExpr(
            *_FEATURE_DAY_KEY,
            "total AS n_rows",
            "ln((won + 1) / (all_won + k + 1))"
            " - ln((seen - won + 1) / (all_seen - all_won + k + 1))"
            f" + ln((all_won + 1) / (all_seen - all_won + 1)) / {len(self.fields)} AS evidence",
        )


def _prior_day_sums(partition_cols: Sequence[str], **sums: str) -> dict[str, Column]:
    """Build cumulative sums over earlier days. Compacted history has a null day and sorts first."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: F.coalesce(F.sum(source_col).over(window), F.lit(0))
        for name, source_col in sums.items()
    }
