"""Percentile ranks and quantiles within peer groups."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.numbers import meets_min_fraction
from callyield.operators.lookup import Lookup
from callyield.operators.ordered import (
    GroupAggregate,
    PrecedingAggregate,
    with_running_aggregates,
)
from callyield.storage.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def filter_above_peer_percentile(
    records: DataFrame,
    group_col: str,
    value_col: str,
    min_fraction: Fraction,
    is_candidate: Column,
) -> DataFrame:
    """Return candidates whose value exceeds that of at least ``min_fraction`` of their group.

    Adds exact ``n_below`` and ``n_peers`` counts. Only distinct values are ranked. If there are
    too many qualifying values to broadcast, records below their group's threshold are dropped
    before the shuffle.
    """
    peers = records.dropna(subset=[group_col, value_col])
    value_counts = materialize(
        peers.groupBy(group_col, value_col).agg(F.count("*").alias("n_equal"))
    )
    ranked = with_running_aggregates(
        value_counts,
        [value_col],
        [group_col],
        n_below=PrecedingAggregate(F.sum, "n_equal"),
        n_peers=GroupAggregate(F.sum, "n_equal"),
    ).fillna(0, ["n_below"])
    qualifying = ranked.filter(
        meets_min_fraction(F.col("n_below"), F.col("n_peers"), min_fraction)
    )
    rank_lookup = Lookup(qualifying, [group_col, value_col], "n_equal")

    candidates = peers.filter(is_candidate)
    if not rank_lookup.is_small:
        thresholds = rank_lookup.table.groupBy(group_col, "n_peers").agg(
            F.min(value_col).alias("threshold")
        )
        joined = Lookup(thresholds, [group_col], "n_peers").join(candidates)
        candidates = joined.filter(F.col(value_col) >= F.col("threshold")).select(
            records.columns
        )
    return rank_lookup.join(candidates).select(*records.columns, "n_below", "n_peers")


def approximate_quantiles(
    records: DataFrame,
    group_by: Sequence[Column | str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's exact ``n_records`` and its quantiles, accurate to ``rank_error``.

    Each task summarises its own rows in bounded memory, and only the summaries are shuffled.
    """
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    grouped = records.filter(F.isnotnull(value_col)).groupBy(*group_by)
    return (
        grouped.agg(F.count("*").alias("n_records"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )
