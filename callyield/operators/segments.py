"""Outcome rates by segment. Each operator aggregates first, so later steps process group counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.literals import collection_literal
from callyield.functions.numbers import wilson_lower_bound
from callyield.operators.metrics import (
    Outcome,
    outcome_counts,
    overall_stats,
    sum_measures,
    with_rate,
)
from callyield.operators.ordered import (
    GroupAggregate,
    RunningAggregate,
    with_running_aggregates,
)
from callyield.operators.shapes import unpivot_fields, fill_missing_fields
from callyield.storage.scratch import materialize


def counts_by_value(
    df: DataFrame, fields: Sequence[str], outcome: Outcome
) -> DataFrame:
    """Return ``(field, label, total, yes_count)`` for each value of each field, in one shuffle."""
    unpivoted_df = unpivot_fields(df, fields, keep=[outcome.column])
    return outcome_counts(unpivoted_df, ["field", "label"], outcome)


def lift_by_value(df: DataFrame, fields: Sequence[str], outcome: Outcome) -> DataFrame:
    """Compute each value's rate, ``share`` of all positives and ``lift`` over the overall rate."""
    overall = overall_stats(df, outcome)
    return with_rate(counts_by_value(df, fields, outcome)).withColumns(
        {
            "share": F.try_divide("yes_count", overall["yes_count"]),
            "lift": F.try_divide("yes_rate", overall["yes_rate"]),
        }
    )


def measure_association(
    df: DataFrame, fields: Sequence[str], outcome: Outcome
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each field and the binary outcome.

    Both are null when only one outcome occurs.
    """
    overall_rate = overall_stats(df, outcome)["yes_rate"]
    expected = F.col("total") * overall_rate
    # A value's two contingency cells have the same absolute residual, so one term covers both.
    chi_square_term = F.try_divide(
        (F.col("yes_count") - expected) ** 2, expected * (1 - overall_rate)
    )
    field_stats_df = (
        counts_by_value(df, fields, outcome)
        .withColumn("term", chi_square_term)
        .groupBy("field")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("sum(term) AS chi_square"),
            F.expr("sqrt(sum(term) / sum(total)) AS cramers_v"),
        )
    )
    return fill_missing_fields(field_stats_df, fields, zero=["n_values"])


def rate_cube(df: DataFrame, dimensions: Sequence[str], outcome: Outcome) -> DataFrame:
    """Compute counts and rates for every subset of the dimensions.

    ``rolled_up`` is the grouping ID: one bit set per omitted dimension, with the first dimension
    most significant. It distinguishes subtotals from nulls in the data. The cube expands only
    the pre-aggregated groups.
    """
    cube = outcome_counts(df, dimensions, outcome).cube(*dimensions)
    cells_df = cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sum_measures("total", "yes_count"),
    )
    return with_rate(cells_df.select("rolled_up", *dimensions, "total", "yes_count"))


def best_segments(
    df: DataFrame, dimensions: Sequence[str], outcome: Outcome, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` segments by their rate's Wilson lower bound, penalising small samples."""
    segments_df = outcome_counts(
        df.dropna(subset=list(dimensions)), dimensions, outcome
    )
    scored_df = segments_df.filter("yes_count > 0").withColumn(
        "rate_floor", wilson_lower_bound(F.col("yes_count"), F.col("total"))
    )
    sort_keys = [F.desc("rate_floor"), *dimensions]
    row_number = F.row_number().over(Window.orderBy(*sort_keys))
    return (
        scored_df.orderBy(*sort_keys)
        .limit(top_n)
        .select(row_number.alias("sort_pos"), "*")
    )


def calendar_trend(
    df: DataFrame,
    group_col: str,
    month_col: str,
    months: Sequence[str],
    outcome: Outcome,
) -> DataFrame:
    """Compute each group's monthly rate, along with its previous-month and year-to-date rates."""
    month_no = F.array_position(
        collection_literal(list(months), "array<string>"), F.col(month_col)
    ).cast("int")
    valid_df = df.filter(F.col(month_col).isin(*months))
    monthly_df = with_rate(
        outcome_counts(valid_df, [group_col, month_no.alias("month_no")], outcome)
    )
    window = Window.partitionBy(group_col).orderBy("month_no")
    return monthly_df.withColumns(
        {
            "previous_rate": F.max("yes_rate").over(window.rangeBetween(-1, -1)),
            "ytd_rate": F.sum("yes_count").over(window) / F.sum("total").over(window),
        }
    )


def rate_by_decile(df: DataFrame, fields: Sequence[str], outcome: Outcome) -> DataFrame:
    """Compute rates by exact decile of numeric fields. Ties share a decile; nulls form decile 0."""
    counts_df = materialize(counts_by_value(df, fields, outcome))
    non_null_count = F.when(F.isnotnull("label"), F.col("total"))
    cumulative_df = with_running_aggregates(
        counts_df,
        ["label"],
        ["field"],
        up_to=RunningAggregate(F.sum, non_null_count),
        n=GroupAggregate(F.sum, non_null_count),
    )
    decile = F.expr(
        "IF(label IS NULL, 0, int(1 + 10 * (up_to - total) div n)) AS decile"
    )
    return with_rate(
        cumulative_df.groupBy("field", decile).agg(
            F.min("label").alias("min_value"),
            F.max("label").alias("max_value"),
            *sum_measures("total", "yes_count"),
        )
    )


def evaluate_attempt_limits(
    df: DataFrame, attempts_col: str, outcome: Outcome
) -> DataFrame:
    """Evaluate each observed value of ``attempts_col`` as a cap on attempts per customer.

    ``kept_share`` is the share of positives obtained within the cap, and ``calls_at_limit``
    is the total number of attempts that would have been made under it.
    """
    counts_df = materialize(
        outcome_counts(df.filter(F.col(attempts_col) >= 1), [attempts_col], outcome)
    )
    cumulative_df = with_running_aggregates(
        counts_df,
        [attempts_col],
        people=RunningAggregate(F.sum, "total"),
        positives=RunningAggregate(F.sum, "yes_count"),
        calls=RunningAggregate(F.sum, F.col("total") * F.col(attempts_col)),
        all_people=GroupAggregate(F.sum, "total"),
        all_positives=GroupAggregate(F.sum, "yes_count"),
    )
    customers_over_limit = F.col("all_people") - F.col("people")
    return with_rate(cumulative_df).select(
        attempts_col,
        "total",
        "yes_count",
        "yes_rate",
        F.try_divide("positives", "all_positives").alias("kept_share"),
        (F.col("calls") + customers_over_limit * F.col(attempts_col)).alias(
            "calls_at_limit"
        ),
    )


def mix_adjusted_rate(
    df: DataFrame, group_col: str, stratum_cols: Sequence[str], outcome: Outcome
) -> DataFrame:
    """Compute each group's rate, adjusted for its population mix (indirect standardisation).

    ``expected_yes`` is the group's expected number of positives given each record's stratum rate.
    """
    cells_df = with_running_aggregates(
        materialize(outcome_counts(df, [*stratum_cols, group_col], outcome)),
        [group_col],
        stratum_cols,
        stratum_total=GroupAggregate(F.sum, "total"),
        stratum_yes=GroupAggregate(F.sum, "yes_count"),
    )
    group_totals_df = (
        cells_df.withColumn(
            "expected_yes", F.expr("total * (stratum_yes / stratum_total)")
        )
        .groupBy(group_col)
        .agg(*sum_measures("total", "yes_count", "expected_yes"))
    )
    adjusted_rate = (
        F.try_divide("yes_count", "expected_yes")
        * overall_stats(df, outcome)["yes_rate"]
    )
    return group_totals_df.withColumn("adjusted_rate", adjusted_rate)
