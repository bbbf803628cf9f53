"""Empirical Bayes shrinkage of group rates towards the overall rate."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from callyield.functions.literals import collection_literal
from callyield.functions.numbers import digamma, log_gamma
from callyield.operators.metrics import Outcome, outcome_counts
from callyield.storage.scratch import materialize

MIN_PRIOR_STRENGTH = 1.0
MAX_PRIOR_STRENGTH = 10_000.0

_GRID_POINTS = 257


def smoothed_rates(df: DataFrame, group_col: str, outcome: Outcome) -> DataFrame:
    """Return each group's outcome counts and posterior mean rate under a fitted beta prior.

    The prior is centred on the overall rate. ``prior_strength`` is its equivalent sample size,
    estimated from the group counts by maximum likelihood.
    """
    counts_df = materialize(outcome_counts(df, [group_col], outcome))
    overall_rate, max_group_size = counts_df.selectExpr(
        "sum(yes_count) / sum(total)", "max(total)"
    ).collect()[0]
    # The likelihood is flat if there is a single class or every group has just one record.
    is_identifiable = (
        overall_rate is not None and 0 < overall_rate < 1 and max_group_size > 1
    )
    strength = (
        _fit_prior_strength(counts_df, overall_rate)
        if is_identifiable
        else MIN_PRIOR_STRENGTH
    )
    smoothed_rate = (F.col("yes_count") + strength * (overall_rate or 0.0)) / (
        F.col("total") + strength
    )
    return counts_df.withColumns(
        {"prior_strength": F.lit(strength), "smoothed_rate": smoothed_rate}
    )


def _fit_prior_strength(counts_df: DataFrame, prior_mean: float) -> float:
    """Maximise the likelihood on a coarse grid, then find the derivative's root on a finer one."""
    coarse_grid = _compute_log_likelihoods(
        counts_df, prior_mean, MIN_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH
    )
    best_index = max(range(len(coarse_grid)), key=lambda i: coarse_grid[i].likelihood)
    bracket = coarse_grid[max(best_index - 1, 0) : best_index + 2]
    fine_grid = _compute_log_likelihoods(
        counts_df, prior_mean, bracket[0].strength, bracket[-1].strength
    )
    for left, right in pairwise(fine_grid):
        if left.slope > 0 >= right.slope:
            interpolation_weight = left.slope / (left.slope - right.slope)
            return left.strength + interpolation_weight * (
                right.strength - left.strength
            )
    return coarse_grid[best_index].strength


def _compute_log_likelihoods(
    counts_df: DataFrame, prior_mean: float, low: float, high: float
) -> list[Row]:
    """Evaluate the beta-binomial log-likelihood and its derivative at strengths in ``[low, high]``.

    The log-likelihood is a signed sum of terms that each depend on a single count, so equal counts
    are aggregated first. ``N`` records produce at most about ``sqrt(2N)`` distinct counts.
    """
    terms_df = counts_df.selectExpr(
        f"stack(3, yes_count, {prior_mean!r}D, 1, total - yes_count, {1 - prior_mean!r}D, 1, total, 1D, -1)"
        " AS (n, part, sign)"
    )
    grid = collection_literal(
        np.geomspace(low, high, _GRID_POINTS).tolist(), "array<double>"
    )
    n_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    gamma_args_df = (
        terms_df.groupBy("n", "part")
        .agg(F.sum("sign").alias("sign"))
        .repartition(n_partitions)
        .withColumn("strength", F.explode(grid))
        .selectExpr("*", "strength * part AS prior")
        .selectExpr("*", "stack(2, prior + n, sign, prior, -sign) AS (x, times)")
    )
    x, multiplier = F.col("x"), F.col("times")
    likelihoods_df = gamma_args_df.groupBy("strength").agg(
        F.sum(multiplier * log_gamma(x)).alias("likelihood"),
        F.sum(multiplier * F.col("part") * digamma(x)).alias("slope"),
    )
    return sorted(likelihoods_df.collect())
