"""Estimate distinct customers reached using HyperLogLog sketches that merge across days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.operators.ordered import RunningAggregate, with_running_aggregates
from callyield.operators.shapes import all_null

# 2^15 registers: at most 32 KiB per sketch, and a standard error of 0.6%.
SKETCH_BITS = 15


def build_daily_sketches(
    records: DataFrame, day_col: str, profile_cols: Sequence[str]
) -> DataFrame:
    """Return daily ``n_messages`` and a ``sketch`` of distinct profiles, skipping all-null ones."""
    sketch = F.hll_sketch_agg(F.to_json(F.struct(*profile_cols)), SKETCH_BITS)
    by_day = records.filter(~all_null(profile_cols)).groupBy(day_col)
    return by_day.agg(F.count("*").alias("n_messages"), sketch.alias("sketch"))


def estimate_cumulative_reach(sketches: DataFrame, day_col: str) -> DataFrame:
    """Estimate daily and cumulative distinct profile counts using only the stored sketches."""
    return with_running_aggregates(
        sketches, [day_col], so_far=RunningAggregate(F.hll_union_agg, "sketch")
    ).select(
        day_col,
        "n_messages",
        F.hll_sketch_estimate("sketch").alias("day_profiles"),
        F.hll_sketch_estimate("so_far").alias("profiles_to_date"),
    )
