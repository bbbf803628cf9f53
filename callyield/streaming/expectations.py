"""Compare streaming outcomes with a stratified historical baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield.operators.lookup import Lookup
from callyield.operators.metrics import (
    Outcome,
    merge_counts,
    outcome_counts,
    sum_measures,
    with_rate,
)
from callyield.streaming.job import IncrementalView


class ActualVersusExpected(IncrementalView):
    """Track row counts, actual positives and positives expected from ``history`` per ``by`` value.

    Each row's expected value is its stratum's historical positive rate. Rows in strata missing
    from the history fall back to the overall rate and are counted in ``n_unseen``. Each batch
    is pre-aggregated by stratum before joining the rates, so frequent strata do not cause skew.
    """

    FIGURES = "total bigint, yes_count bigint, expected_yes double, n_unseen bigint"

    def __init__(
        self,
        records: DataFrame,
        location: str,
        history: DataFrame,
        by: str,
        strata: Sequence[str],
        outcome: Outcome,
    ):
        schema = StructType([records.schema[by], *StructType.fromDDL(self.FIGURES)])
        super().__init__(records, location, schema)
        self.by = by
        self.strata = list(strata)
        self.outcome = outcome
        baseline_df = outcome_counts(history, strata, outcome)
        self.past = Lookup(
            baseline_df.toDF(*strata, "past_total", "past_yes"), strata, "past_total"
        )
        overall_counts_df = merge_counts(self.past.table.toDF(*baseline_df.columns))
        self.overall_rate = with_rate(overall_counts_df).collect()[0].yes_rate or 0.0

    def fold(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        joined_df = self.past.join(
            outcome_counts(batch_df, [self.by, *self.strata], self.outcome), "left"
        )
        expected_rate = F.coalesce(
            F.try_divide("past_yes", "past_total"), F.lit(self.overall_rate)
        )
        increments_df = joined_df.select(
            self.by,
            "total",
            "yes_count",
            (F.col("total") * expected_rate).alias("expected_yes"),
            F.expr("IF(past_total IS NULL, total, 0) AS n_unseen"),
        )
        return (
            state_df.unionByName(increments_df)
            .groupBy(self.by)
            .agg(*sum_measures(*increments_df.columns[1:]))
        )
