"""Per-field drift metrics between an earlier and a later population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from callyield.operators.metrics import Outcome
from callyield.operators.shapes import unpivot_fields, fill_missing_fields


def population_stability(
    before: DataFrame, after: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute each field's population stability index (PSI) and count its new values in ``after``.

    Counts are smoothed by adding 0.5, so the PSI stays finite when a value is missing on one side.
    """
    counts = _group_by_field_value(before, after, fields).agg(
        F.expr("count_if(NOT is_after) + 0.5D AS a"),
        F.expr("count_if(is_after) + 0.5D AS b"),
    )
    # Proportions sum to 1 on both sides, so the totals in the logarithm cancel and need no join.
    psi = "sum(a * ln(a / b)) / sum(a) - sum(b * ln(a / b)) / sum(b)"
    field_stats = counts.groupBy("field").agg(
        F.expr("count(*) AS n_values"),
        F.expr("count_if(a < 1) AS n_new"),
        F.expr(f"greatest({psi}, 0D) AS psi"),
    )
    return fill_missing_fields(field_stats, fields, zero=["n_values", "n_new", "psi"])


def decompose_rate_shift(
    before: DataFrame, after: DataFrame, fields: Sequence[str], outcome: Outcome
) -> DataFrame:
    """Compute a per-field Kitagawa (1955) decomposition of the rate change among known outcomes.

    ``mix_effect`` comes from changes in the field's value distribution, and ``rate_effect``
    from changes in each value's rate. A value present on only one side counts as mix effect.
    """
    labelled_dfs = (df.filter(outcome.is_known) for df in (before, after))
    positive_flag = outcome.is_positive.cast("int")
    is_after = F.col("is_after")
    value_stats = _group_by_field_value(
        *labelled_dfs, fields, keep=[outcome.column]
    ).agg(
        F.count_if(~is_after).alias("n_a"),
        F.count_if(is_after).alias("n_b"),
        F.avg(F.when(~is_after, positive_flag)).alias("a"),
        F.avg(F.when(is_after, positive_flag)).alias("b"),
    )

    def weighted_mean(rate: str, weight: str) -> str:
        return f"try_divide(sum({weight} * {rate}), sum({weight}))"

    avg_rate = "coalesce((a + b) / 2, a, b)"
    field_stats = value_stats.groupBy("field").agg(
        F.expr(f"{weighted_mean('a', 'n_a')} AS rate_before"),
        F.expr(f"{weighted_mean('b', 'n_b')} AS rate_after"),
        F.expr(
            f"{weighted_mean(avg_rate, 'n_b')} - {weighted_mean(avg_rate, 'n_a')} AS mix_effect"
        ),
    )
    return field_stats.withColumn(
        "rate_effect", F.expr("rate_after - rate_before - mix_effect")
    )


def _group_by_field_value(
    before: DataFrame, after: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> GroupedData:
    """Union both tables with an ``is_after`` flag, unpivot, and group by field and value."""
    combined = before.select(*fields, *keep, F.lit(False).alias("is_after")).union(
        after.select(*fields, *keep, F.lit(True))
    )
    return unpivot_fields(combined, fields, keep=[*keep, "is_after"]).groupBy(
        "field", "label"
    )
