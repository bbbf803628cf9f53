"""Anomaly detection for values that are individually plausible but rarely co-occur."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.models.traits import Bands, band_label
from callyield.operators.lookup import Lookup
from callyield.operators.shapes import unpivot_fields


def find_anomalous_pairs(
    df: DataFrame,
    key_col: str,
    fields: Sequence[str],
    bands: Bands,
    min_rarity_ratio: float = 5.0,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Return the records that contain anomalous value pairs, each with its most anomalous pair.

    A pair of non-null values, however frequent each is, is anomalous if its expected count under
    independence is at least ``min_rarity_ratio`` times its observed count. To rule out chance,
    the shortfall must also be at least ``z_threshold`` standard deviations. ``surprise`` is
    ``ln(expected / observed)``.
    """
    banded_df = df.select(
        key_col, *(band_label(f, bands).cast("string").alias(f) for f in fields)
    )
    # A pair's expected count is at most either value's count, so rarer values cannot qualify.
    value_counts = (
        unpivot_fields(banded_df, fields)
        .groupBy("field", "label")
        .agg(F.count("*").alias("held"))
        .filter(f"label IS NOT NULL AND held >= {z_threshold**2}")
    )
    value_counts = Lookup(
        value_counts.withColumn("code", F.xxhash64("field", "label")), ["code"], "held"
    )

    # Each record explodes to one row per field pair, so the fan-out is independent of data size.
    codes = F.array(*(F.xxhash64(F.lit(name), name) for name in fields))
    pairs_df = (
        banded_df.select(key_col, codes.alias("codes"))
        .selectExpr("*", "posexplode_outer(codes) AS (at, code_1)")
        .selectExpr(
            key_col,
            "code_1",
            "explode_outer(slice(codes, at + 2, size(codes))) AS code_2",
        )
    )
    pair_stats_df = pairs_df.groupBy("code_1", "code_2").agg(
        F.count("*").alias("n_together")
    )
    for side in (1, 2):
        joined_df = value_counts.join(
            pair_stats_df.withColumnRenamed(f"code_{side}", "code")
        )
        pair_stats_df = joined_df.withColumnsRenamed(
            {name: f"{name}_{side}" for name in value_counts.table.columns}
        )
    pair_stats_df = (
        pair_stats_df.withColumn(
            "n_expected", F.expr(f"double(held_1) * held_2 / {df.count()}")
        )
        .filter(f"n_expected >= {min_rarity_ratio} * n_together")
        .filter(f"n_expected - n_together >= {z_threshold} * sqrt(n_expected)")
        .withColumn("surprise", F.expr("ln(n_expected / n_together)"))
    )

    explanation = F.struct(
        "field_1",
        "label_1",
        "field_2",
        "label_2",
        "n_together",
        "n_expected",
        "surprise",
    )
    return (
        Lookup(pair_stats_df, ["code_1", "code_2"], "n_together")
        .join(pairs_df)
        .groupBy(key_col)
        .agg(
            F.max_by(explanation, F.struct("surprise", "field_1", "field_2")).alias(
                "oddest"
            ),
            F.count("*").alias("n_odd_pairs"),
        )
        .select(key_col, "oddest.*", "n_odd_pairs")
    )
