"""Model the success probability as a non-decreasing function of one numeric feature."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.operators.metrics import Outcome, outcome_counts, with_rate
from callyield.storage.scratch import materialize


def fit_response_curve(df: DataFrame, feature_col: str, outcome: Outcome) -> DataFrame:
    """Return outcome counts and the isotonic ``fitted_rate`` per non-null ``feature_col`` value.

    Records with an unknown outcome are ignored. The regression is fitted on one weighted point
    per distinct value rather than on individual records.
    """
    train_df = df.filter(outcome.is_known & F.isnotnull(feature_col))
    counts_df = materialize(outcome_counts(train_df, [feature_col], outcome))
    if counts_df.isEmpty():
        return counts_df.withColumn("fitted_rate", F.lit(0.0))
    rates_df = with_rate(counts_df).withColumn(
        "features", F.col(feature_col).cast("double")
    )
    regression = IsotonicRegression(
        labelCol="yes_rate", weightCol="total", predictionCol="fitted_rate"
    )
    return (
        regression.fit(rates_df)
        .transform(rates_df)
        .select(*counts_df.columns, "fitted_rate")
    )
