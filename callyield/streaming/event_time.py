"""Event-time window counts, finalised by a watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.operators.metrics import Outcome, outcome_counts
from callyield.streaming.job import AppendOnlyView


class FinalisedHourlyCounts(AppendOnlyView):
    """Counts per UTC hour, appended once when the watermark passes the end of the window."""

    uses_state_store = True

    def __init__(
        self,
        records: DataFrame,
        location: str,
        time_col: str,
        group_cols: Sequence[str],
        outcome: Outcome,
        watermark_delay: str = "2 hours",
    ):
        window = F.window(time_col, "1 hour")
        counts_df = outcome_counts(
            records.withWatermark(time_col, watermark_delay),
            [window, *group_cols],
            outcome,
        )
        hour_start = F.col("window.start").alias("hour_start")
        super().__init__(
            counts_df.select(hour_start, *group_cols, "total", "yes_count"), location
        )
