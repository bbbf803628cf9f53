"""Dashboard reports built from aggregated totals with one row per group."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.numbers import meets_min_fraction
from callyield.operators.metrics import sum_measures
from callyield.operators.ordered import (
    GroupAggregate,
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from callyield.storage.scratch import materialize

COLUMN_VALUES_PER_BLOCK = 1_000


def with_share(totals_df: DataFrame, measure: str) -> DataFrame:
    """Add each group's ``share`` of the grand total, or null if the grand total is 0."""
    return totals_df.withColumn(
        "share", F.try_divide(measure, totals_df.agg(F.sum(measure)).scalar())
    )


def with_rank(totals_df: DataFrame, label_col: str, measure: str) -> DataFrame:
    """Add a 1-based ``sort_pos``, ordered by measure descending, then by label with nulls first."""
    return with_row_number(
        materialize(totals_df), [-F.col(measure), label_col], "sort_pos"
    )


def pareto_summary(
    totals_df: DataFrame,
    label_col: str,
    measure: str,
    head_share: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Return the top groups needed to reach ``head_share``, plus one row aggregating the rest."""
    ranked_df = with_running_aggregates(
        materialize(totals_df),
        [-F.col(measure), label_col],
        sort_pos=RunningAggregate(F.sum, F.lit(1)),
        so_far=RunningAggregate(F.sum, measure),
        grand_total=GroupAggregate(F.sum, measure),
    )

    total = F.col("grand_total")
    threshold_already_met = meets_min_fraction(
        F.col("so_far") - F.col(measure), total, head_share
    )
    is_tail = (F.col("sort_pos") > 1) & (threshold_already_met | (total <= 0))
    grouped = ranked_df.groupBy(
        is_tail.alias("is_tail"), F.when(~is_tail, F.col(label_col)).alias(label_col)
    )
    return grouped.agg(
        F.min("sort_pos").alias("sort_pos"),
        F.count("*").alias("n_groups"),
        F.sum(measure).alias(measure),
        F.try_divide(F.sum(measure), F.max(total)).alias("share"),
        F.try_divide(F.max_by("so_far", "sort_pos"), F.max(total)).alias(
            "running_share"
        ),
    ).select(
        "sort_pos", label_col, "is_tail", "n_groups", measure, "share", "running_share"
    )


def wide_crosstab(
    df: DataFrame,
    row_key: str,
    column_key: str,
    measure: Column | str,
    output_cols: Mapping[str, str],
    other_col: str,
) -> DataFrame:
    """Pivot on ``column_key``, summing ``measure`` per ``row_key`` and filling empty cells with 0.

    ``output_cols`` maps each expected value of ``column_key`` to its output column. All other
    values, including null, go to ``other_col``, so the schema never depends on the data.
    """
    measure_expr = F.col(measure) if isinstance(measure, str) else measure
    pivot_value = F.col(column_key)
    conditions = {
        name: pivot_value == expected for expected, name in output_cols.items()
    }
    conditions[other_col] = pivot_value.isNull() | ~pivot_value.isin(*output_cols)
    return df.groupBy(row_key).agg(
        *(
            F.sum(F.when(cond, measure_expr).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        )
    )


def long_crosstab(
    df: DataFrame, row_key: str, column_key: str, measure: str
) -> DataFrame:
    """Return a zero-filled crosstab of two columns with one row per cell, excluding null keys.

    Empty cells are generated by an equi-join on hash blocks of ``column_key`` values, so
    neither axis has to fit in a single task.
    """
    non_null_df = df.dropna(subset=[row_key, column_key])
    cells_df = materialize(
        non_null_df.groupBy(row_key, column_key).agg(*sum_measures(measure))
    )
    column_values_df = cells_df.select(column_key).distinct()
    num_blocks = column_values_df.count() // COLUMN_VALUES_PER_BLOCK + 1
    replicated_rows_df = (
        cells_df.select(row_key)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block")
    )
    zeros_df = replicated_rows_df.join(
        column_values_df.withColumn(
            "block", F.pmod(F.hash(column_key), F.lit(num_blocks))
        ),
        "block",
    ).select(row_key, column_key, F.lit(0).alias(measure))
    return (
        cells_df.unionByName(zeros_df)
        .groupBy(row_key, column_key)
        .agg(*sum_measures(measure))
    )
