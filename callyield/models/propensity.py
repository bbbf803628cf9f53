"""Propensity modelling for campaigns: feature effects, cross-validation and call lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.literals import literal_dataframe
from callyield.models.logistic import (
    Cohort,
    LogisticModel,
    fit,
    fit_cohorts,
    score_with_selected_model,
)
from callyield.models.traits import Bands
from callyield.operators.metrics import Outcome
from callyield.operators.ordered import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from callyield.operators.segments import rate_by_decile
from callyield.storage.scratch import materialize


def odds_ratios(df: DataFrame, fields: Sequence[str], outcome: Outcome) -> DataFrame:
    """Return the odds ratio of each frequent feature value, plus a row for the ``intercept``.

    The result is empty unless both classes are present.
    """
    model = fit(df, fields, outcome)
    ratios_df = model.to_table(df.sparkSession).selectExpr(
        "nvl(field, 'intercept') AS field",
        "label",
        "n_records",
        "exp(coefficient) AS odds_ratio",
    )
    return ratios_df.limit(0) if model.loss is None else ratios_df


def field_importance(
    df: DataFrame, fields: Sequence[str], outcome: Outcome
) -> DataFrame:
    """Compute drop-column importance: the loss with all fields and after refitting without each.

    The result is empty unless both classes are present.
    """
    cohorts = [Cohort(), *(Cohort(without=(name,)) for name in fields)]
    full_model, *reduced_models = fit_cohorts(df, fields, outcome, cohorts)
    rows = [
        (name, len(full_model.terms) - len(model.terms), full_model.loss, model.loss)
        for name, model in zip(fields, reduced_models, strict=True)
        if full_model.loss is not None
    ]
    schema = "field string, n_features int, full_loss double, loss_without double"
    return literal_dataframe(df.sparkSession, rows, schema)


def out_of_fold_scores(
    df: DataFrame,
    key_col: str,
    fields: Sequence[str],
    bands: Bands,
    outcome: Outcome,
    n_folds: int = 5,
) -> DataFrame:
    """Return ``(key_col, fold, won, score)`` for each record with a known outcome.

    Each record is scored by a model trained on the other folds.
    """
    labelled_df = df.filter(outcome.is_known).withColumn(
        "fold", F.expr(f"int(pmod({key_col}, {n_folds}))")
    )
    fold = F.col("fold")
    cohorts = [Cohort(fold != i) for i in range(n_folds)]
    score = score_with_selected_model(
        fit_cohorts(labelled_df, fields, outcome, cohorts, bands), fold
    )
    return labelled_df.select(
        key_col, "fold", outcome.is_positive.alias("won"), score.alias("score")
    )


def roc_area(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC of ``score`` against the ``won`` label for each group.

    Tied scores count as half. ``roc_area`` is null for a group with a single class.
    """
    score_counts_df = materialize(
        scored_df.groupBy(*group_cols, "score").agg(
            F.expr("count_if(won) AS wins"), F.expr("count_if(NOT won) AS losses")
        )
    )
    cumulative_df = with_running_aggregates(
        score_counts_df,
        ["score"],
        group_cols,
        losses_so_far=RunningAggregate(F.sum, "losses"),
    )
    u_statistic_sql = "sum(wins * (losses_so_far - losses / 2))"
    return cumulative_df.groupBy(*group_cols).agg(
        F.expr("sum(wins + losses) AS total"),
        F.expr("sum(wins) AS yes_count"),
        F.expr(
            f"try_divide({u_statistic_sql}, double(sum(wins)) * sum(losses)) AS roc_area"
        ),
    )


def compute_decile_gains(scored_df: DataFrame) -> DataFrame:
    """Compute cumulative gains by score decile. Decile 10 has the highest scores.

    ``called_share`` and ``won_share`` are the fractions of all records and of all positives,
    respectively, in that decile or higher.
    """
    deciles_df = rate_by_decile(scored_df, ["score"], Outcome("won", "true"))
    cumulative_window = Window.partitionBy("field").orderBy(F.desc("decile"))

    def cumulative_share(count_col: str) -> Column:
        total = F.sum(count_col).over(Window.partitionBy("field"))
        return F.try_divide(F.sum(count_col).over(cumulative_window), total)

    return (
        deciles_df.withColumns(
            {
                "called_share": cumulative_share("total"),
                "won_share": cumulative_share("yes_count"),
            }
        )
        .withColumnsRenamed({"min_value": "min_score", "max_value": "max_score"})
        .drop("field")
    )


def build_call_list(
    candidates_df: DataFrame, key_col: str, model: LogisticModel
) -> DataFrame:
    """Return ``(key_col, score, call_pos)``, ranked from 1 by descending score and then by key."""
    scored_df = materialize(candidates_df.select(key_col, model.score().alias("score")))
    return with_row_number(scored_df, [-F.col("score"), key_col], "call_pos")
