"""Per-segment treatment effects for randomised trials, with false discovery rate control."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.numbers import two_sided_p
from callyield.operators.lookup import Lookup
from callyield.operators.metrics import Outcome, outcome_counts
from callyield.operators.ordered import RunningAggregate, with_running_aggregates
from callyield.operators.shapes import unpivot_fields
from callyield.storage.scratch import materialize

MIN_RECORDS = 30
FALSE_DISCOVERY_RATE = 0.05


def estimate_treatment_effects(
    df: DataFrame,
    arm_col: str,
    control_arm: str,
    fields: Sequence[str],
    outcome: Outcome,
) -> DataFrame:
    """Return each arm's rate minus the control rate, overall (``all``) and per value of ``fields``.

    Records with a null arm or an unknown outcome are excluded. ``z_score`` is null if either group
    has fewer than 30 records or the outcome is constant. ``is_significant`` comes from a single
    Benjamini-Hochberg procedure over all non-null z-scores.
    """
    valid_df = df.filter(F.isnotnull(arm_col) & outcome.is_known)
    valid_df = valid_df.withColumn("all", F.lit(None).cast("string"))
    segments_df = unpivot_fields(
        valid_df, ["all", *fields], keep=[arm_col, outcome.column]
    )
    counts_df = materialize(
        outcome_counts(segments_df, ["field", "label", arm_col], outcome)
    )
    control_df = counts_df.filter(F.col(arm_col) == control_arm).selectExpr(
        "field", "label", "total AS control_total", "yes_count AS control_yes"
    )
    joined_df = Lookup(control_df, ["field", "label"], "control_total").join(counts_df)

    pooled_rate = F.expr("(yes_count + control_yes) / (total + control_total)")
    effect = F.expr("yes_count / total - control_yes / control_total")
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * F.expr("1 / total + 1 / control_total")
    )
    z_score = F.when(
        F.least("total", "control_total") >= MIN_RECORDS,
        F.try_divide(effect, std_error),
    )
    effects_df = joined_df.filter(F.col(arm_col) != control_arm).select(
        "field",
        "label",
        arm_col,
        "total",
        "control_total",
        effect.alias("effect"),
        z_score.alias("z"),
    )
    is_significant = F.abs("z") >= _fdr_z_threshold(
        effects_df.select(F.abs("z").alias("z")).dropna()
    )
    result_df = effects_df.withColumn(
        "is_significant", F.coalesce(is_significant, F.lit(False))
    )
    return result_df.withColumnRenamed("z", "z_score")


def _fdr_z_threshold(z_scores_df: DataFrame) -> Column:
    """Return the smallest ``z`` whose p-value is at most its Benjamini-Hochberg critical value."""
    z_counts_df = materialize(z_scores_df.groupBy("z").count())
    n_tests = z_counts_df.agg(F.sum("count")).scalar()
    ranked_df = with_running_aggregates(
        z_counts_df, [-F.col("z")], rank=RunningAggregate(F.sum, "count")
    )
    significant_df = ranked_df.filter(
        two_sided_p(F.col("z")) * n_tests <= FALSE_DISCOVERY_RATE * F.col("rank")
    )
    return significant_df.agg(F.min("z")).scalar()
