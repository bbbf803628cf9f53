"""Audit the ingest job and track campaign performance using the per-batch logs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.operators.metrics import merge_counts, sum_measures
from callyield.operators.ordered import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from callyield.storage.scratch import materialize
from callyield.storage.stores import BATCH_ID

BATCHES_PER_BLOCK = 1_000


def summarise_batches(
    logs: Sequence[tuple[DataFrame, Mapping[str, Column]]],
) -> DataFrame:
    """Return one row per batch with each log's measures and the total duplicates, ``n_repeats``.

    Rows duplicated by a retry count once in the measures. A log without the batch contributes 0.
    """

    def extract_measures(log: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
        deduplicated = log.groupBy(*log.columns).agg(
            (F.count("*") - 1).alias("n_repeats")
        )
        return deduplicated.withColumns(dict(measures)).select(
            BATCH_ID, "n_repeats", *measures
        )

    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (extract_measures(*entry) for entry in logs),
    )
    return (
        combined.groupBy(BATCH_ID).agg(*sum_measures(*combined.columns[1:])).fillna(0)
    )


def running_rate(rate_log: DataFrame, group_col: str) -> DataFrame:
    """Return each group's cumulative totals and rate as of every batch it appears in."""
    batches = materialize(
        rate_log.select(group_col, BATCH_ID, "total", "yes_count").distinct()
    )
    cumulative = with_running_aggregates(
        batches,
        [BATCH_ID],
        [group_col],
        running_total=RunningAggregate(F.sum, "total"),
        running_yes=RunningAggregate(F.sum, "yes_count"),
    )
    return cumulative.drop("total", "yes_count").withColumn(
        "running_rate", F.try_divide("running_yes", "running_total")
    )


def rate_alerts(
    rate_log: DataFrame, lookback: int = 20, sigmas: float = 3.0
) -> DataFrame:
    """Flag batches outside control limits set by the pooled previous ``lookback`` batches."""
    batches = materialize(merge_counts(rate_log.distinct(), [BATCH_ID]))
    numbered = with_row_number(batches, [BATCH_ID], "position")

    # The window is partitioned by block, so copy each block's last batches into the next.
    block_size = max(BATCHES_PER_BLOCK, lookback)
    own_block = f"position div {block_size}"
    last_block = f"(position + {lookback}) div {block_size}"
    baseline_window = (
        Window.partitionBy("block").orderBy("position").rowsBetween(-lookback, -1)
    )
    with_baseline = (
        numbered.selectExpr(
            "*", f"explode(sequence({own_block}, {last_block})) AS block"
        )
        .withColumns(
            {
                "seen": F.sum("total").over(baseline_window).cast("double"),
                "won": F.sum("yes_count").over(baseline_window).cast("double"),
            }
        )
        .filter(f"block = {own_block}")
    )
    # Both sides are multiplied by `seen` squared to avoid rounding errors near the threshold.
    exceeds_limit = f"pow(yes_count * seen - total * won, 2) > {sigmas**2}D * total * won * (seen - won)"
    return with_baseline.selectExpr(
        BATCH_ID,
        "total",
        "yes_count",
        "try_divide(won, seen) AS baseline_rate",
        "total * baseline_rate AS expected_yes",
        f"baseline_rate IS NOT NULL AND {exceeds_limit} AS is_alert",
    )
