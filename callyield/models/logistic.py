"""Fit, score and persist ridge logistic regression models on frequent feature values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.literals import collection_literal, literal_dataframe
from callyield.functions.numbers import sigmoid
from callyield.models.newton import NewtonSearch, run_until_converged
from callyield.models.traits import (
    ONE_PERCENT,
    Bands,
    FeatureValue,
    Vocabulary,
    band_label,
    count_frequent_values,
    min_support_count,
    with_bands,
)
from callyield.operators.metrics import Outcome
from callyield.storage.versioned import VersionedTable

L2_PENALTY = 0.0005

SAVED_SCHEMA = "field string, label string, n_records bigint, coefficient double, edges array<bigint>"


@dataclass(frozen=True)
class Term:
    """A log-odds coefficient and the number of training records that support it."""

    n_records: int
    coefficient: float


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one coefficient per feature value.

    ``loss`` is the minimised objective. It is ``None`` if the model was loaded from storage,
    or was trained on a single class and so predicts the same smoothed rate for every record.
    """

    intercept: Term
    terms: Mapping[FeatureValue, Term]
    bands: Bands
    loss: float | None = field(default=None, compare=False)

    def score(self) -> Column:
        """Return the predicted probability as a non-null, streaming-compatible expression."""
        return score_with_selected_model([self], F.lit(0))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature value, plus an intercept row with a null field and label."""
        rows = [
            (name, label, term.n_records, term.coefficient, self.bands.get(name))
            for (name, label), term in {
                (None, None): self.intercept,
                **self.terms,
            }.items()
        ]
        return literal_dataframe(spark, rows, SAVED_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        VersionedTable(spark, path, SAVED_SCHEMA).write(self.to_table(spark))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load the latest model saved at ``path``."""
        rows = VersionedTable(spark, path, SAVED_SCHEMA).read().collect()
        if not rows:
            raise FileNotFoundError(f"no model has been saved at {path}")
        terms = {
            FeatureValue(row.field, row.label): Term(row.n_records, row.coefficient)
            for row in rows
        }
        bands = {row.field: tuple(row.edges) for row in rows if row.edges}
        return cls(terms.pop((None, None)), terms, bands)


@dataclass(frozen=True)
class Cohort:
    """One model's training set: rows matching ``where``, excluding the fields in ``without``."""

    where: Column | None = None
    without: tuple[str, ...] = ()


def score_with_selected_model(
    models: Sequence[LogisticModel], model_index: Column
) -> Column:
    """Score each record with the model at ``model_index``. All models must use the same bands.

    Coefficients are looked up in literals, so the expression does not grow with the model count.
    """
    intercepts = collection_literal(
        [model.intercept.coefficient for model in models], "array<double>"
    )
    log_odds = F.get(intercepts, model_index)
    for name in sorted({feature.field for model in models for feature in model.terms}):
        coefficient_maps = [
            {
                feature.label: term.coefficient
                for feature, term in terms
                if feature.field == name
            }
            for terms in (model.terms.items() for model in models)
        ]
        selected_map = F.get(
            collection_literal(coefficient_maps, "array<map<string,double>>"),
            model_index,
        )
        coefficient = F.try_element_at(selected_map, band_label(name, models[0].bands))
        log_odds = log_odds + F.coalesce(coefficient, F.lit(0.0))
    return sigmoid(log_odds)


def fit(
    df: DataFrame, fields: Sequence[str], outcome: Outcome, bands: Bands | None = None
) -> LogisticModel:
    """Fit a single model on all records with a known outcome; see :func:`fit_cohorts`."""
    return fit_cohorts(df, fields, outcome, [Cohort()], bands)[0]


def fit_cohorts(
    df: DataFrame,
    fields: Sequence[str],
    outcome: Outcome,
    cohorts: Sequence[Cohort],
    bands: Bands | None = None,
    l2_penalty: float = L2_PENALTY,
) -> list[LogisticModel]:
    """Fit one model per cohort by minimising the L2-regularised mean log loss.

    Records with an unknown outcome are ignored. Each model uses the feature values with at least
    1% support in its own cohort, which prevents leakage from other records. The penalty is
    ``l2_penalty`` times the sum of squared coefficients, excluding the intercept.
    """
    bands = dict(bands or {})
    flags = {
        f"cohort_{i}": (
            F.lit(True) if cohort.where is None else cohort.where.eqNullSafe(True)
        )
        for i, cohort in enumerate(cohorts)
    }
    train_df = with_bands(df.filter(outcome.is_known).withColumns(flags), bands)
    cohort_counts = (
        train_df.withColumn("_won", outcome.is_positive)
        .selectExpr(
            *(f"array(count_if({flag}), count_if({flag} AND _won))" for flag in flags)
        )
        .collect()[0]
    )
    min_counts = [min_support_count(total, ONE_PERCENT) for total, _ in cohort_counts]
    frequent_values = count_frequent_values(
        train_df, fields, list(zip(map(F.col, flags), min_counts, strict=True))
    )
    cohort_features = [
        {
            feature: n
            for feature, n in value_counts.items()
            if feature.field not in cohort.without
        }
        for cohort, value_counts in zip(cohorts, frequent_values, strict=True)
    ]
    vocabulary = Vocabulary.of(
        fields,
        (feature for value_counts in cohort_features for feature in value_counts),
    )
    codes = vocabulary.codes

    solvers = {
        flag: NewtonSearch(
            len(codes) + 1, map(codes.get, value_counts), total, positives, l2_penalty
        )
        for flag, value_counts, (total, positives) in zip(
            flags, cohort_features, cohort_counts, strict=True
        )
    }
    run_until_converged(
        solvers, vocabulary.patterns(train_df, outcome, also_by=list(flags)), fields
    )

    def build_model(
        solver: NewtonSearch, value_counts: Mapping[FeatureValue, int]
    ) -> LogisticModel:
        coefficients = solver.point.tolist()
        fitted_counts = {} if solver.loss is None else value_counts
        terms = {
            feature: Term(n, coefficients[codes[feature]])
            for feature, n in fitted_counts.items()
        }
        return LogisticModel(
            Term(solver.size, coefficients[0]), terms, bands, solver.loss
        )

    return list(map(build_model, solvers.values(), cohort_features))
