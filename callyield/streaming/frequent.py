"""Find a stream's most frequent segments (heavy hitters) with a fixed-size Misra-Gries summary.

Summaries are merged as in Agarwal et al., "Mergeable Summaries" (PODS 2012).
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.numbers import meets_min_fraction
from callyield.operators.metrics import sum_measures
from callyield.streaming.job import IncrementalView


class FrequentSegments(IncrementalView):
    """Track the segments that account for at least ``share`` of all ``N`` rows.

    The state holds at most ``counters`` segments between batches, plus one row for ``N``.
    Counts are never overestimated, and are underestimated by at most ``N / (counters + 1)``;
    segments below ``share`` by less than this error bound may also be reported.
    """

    def __init__(
        self,
        rows: DataFrame,
        location: str,
        segment_cols: Sequence[str],
        share: Fraction = Fraction(1, 200),
        counters: int = 2_000,
    ):
        if share * (counters + 1) <= 1:
            raise ValueError(f"{counters} counters cannot track a share of {share}")
        unit_counts_df = rows.select(
            *segment_cols, F.lit(False).alias("is_total"), F.expr("1L AS n")
        )
        super().__init__(unit_counts_df, location, unit_counts_df.schema)
        self.segment = list(segment_cols)
        self.share = share
        self.counters = counters

    def fold(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        counts_df = batch_df.groupingSets([self.segment, []], *self.segment).agg(
            (F.grouping_id() > 0).alias("is_total"), *sum_measures("n")
        )
        merged_df = (
            state_df.unionByName(counts_df)
            .groupBy(*self.segment, "is_total")
            .agg(*sum_measures("n"))
        )
        sort_cols = [F.desc("is_total"), F.desc("n")]
        row_limit = self.counters + 2
        window = Window.orderBy(*sort_cols).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Subtract the (counters + 1)-th largest segment count from every segment.
        return (
            merged_df.orderBy(*sort_cols)
            .limit(row_limit)
            .withColumn("excess", F.nth_value("n", row_limit).over(window))
            .select(
                *self.segment,
                "is_total",
                F.expr("n - IF(is_total, 0, nvl(excess, 0)) AS n"),
            )
            .filter("n > 0")
        )

    def result(self) -> DataFrame:
        """Return frequent segments with their estimated count ``n`` and exact total ``n_all``."""
        summary_df = self.state.read()
        total_count = summary_df.filter("is_total").agg(F.max("n")).scalar()
        upper_bound = F.expr(f"n + n_all div {self.counters + 1}")
        return (
            summary_df.filter("NOT is_total")
            .select(*self.segment, "n", total_count.alias("n_all"))
            .filter(meets_min_fraction(upper_bound, F.col("n_all"), self.share))
        )
