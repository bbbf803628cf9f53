"""Raking (iterative proportional fitting): weight a sample to match population marginals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callyield.operators.shapes import unpivot_fields
from callyield.storage.scratch import materialize


def rake(
    sample_df: DataFrame,
    population_df: DataFrame,
    fields: Sequence[str],
    sweeps: int = 20,
) -> DataFrame:
    """Return ``n_records`` and ``weight`` for each combination of ``fields`` in ``sample_df``.

    Each sweep rescales the weights one field at a time to match that field's marginal distribution
    in ``population_df``. Rows with a null in any of the fields are dropped from both inputs, and
    values missing from the population get weight 0. The sample is aggregated once; each sweep
    shuffles only the aggregated rows and materializes its result.
    """
    fields = list(fields)
    cells_df = materialize(_cells_with_shares(sample_df, population_df, fields))
    n_records = cells_df.agg(F.sum("n_records")).first()[0] or 0
    cells_df = cells_df.withColumn("weight", F.lit(1.0))
    for _ in range(sweeps):
        for name in fields:
            weighted_count = F.sum(F.expr("n_records * weight")).over(
                Window.partitionBy(name)
            )
            factor = F.try_divide(F.col(f"{name}_share") * n_records, weighted_count)
            cells_df = cells_df.withColumn(
                "weight", F.col("weight") * F.coalesce(factor, F.lit(1.0))
            )
        cells_df = materialize(cells_df)
    return cells_df.select(*fields, "n_records", "weight")


def _cells_with_shares(
    sample_df: DataFrame, population_df: DataFrame, fields: list[str]
) -> DataFrame:
    unpivoted_df = unpivot_fields(population_df.dropna(subset=fields), fields)
    marginals_df = materialize(
        unpivoted_df.groupBy("field", "label").agg(F.count("*").alias("n"))
    )
    share = F.col("n") / marginals_df.agg(F.sum("n") / len(fields)).scalar()
    cells_df = (
        sample_df.dropna(subset=fields)
        .groupBy(*fields)
        .agg(F.count("*").alias("n_records"))
    )
    for name in fields:
        target_df = marginals_df.filter(F.col("field") == name)
        cells_df = cells_df.join(
            target_df.select(F.col("label").alias(name), share.alias(f"{name}_share")),
            name,
            "left",
        )
    return cells_df.fillna(0.0, [f"{name}_share" for name in fields])
