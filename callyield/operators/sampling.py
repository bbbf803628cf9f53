"""Stratified sampling of large tables, with sampling weights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.operators.lookup import Lookup

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

# Log-scale hash bucket. Levels increase with the hash from 0, each twice as wide as the previous.
_HASH_LEVEL_SQL = f"floor(log2(shiftright(_ticket, 12) + {2**51 + 1}))"


def stratified_sample(
    df: DataFrame, stratum_col: str, key_col: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample ``size`` records per stratum (all if it has fewer) and add a sampling ``weight``.

    Selects the records with the lowest hashes of the unique ``key_col``, so the sample does not
    depend on partitioning. A histogram of the hashes gives each stratum a cutoff first, so only
    about twice ``size`` of its records are sorted. Each task emits only its own lowest hashes, so
    no stratum becomes a hot key. Spark applies this per-task limit automatically up to a ``size``
    of 1000; larger sizes need an extra shuffle.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy("_ticket", key_col)
        )
        return input_df.withColumn("_place", row_number).filter(F.col("_place") <= size)

    hashed_df = df.withColumn("_ticket", F.xxhash64(F.lit(seed), key_col))
    hashed_df = hashed_df.withColumn("_level", F.expr(_HASH_LEVEL_SQL))
    cutoff_lookup = Lookup(
        _compute_stratum_cutoffs(hashed_df, stratum_col, size), [stratum_col], "_rows"
    )
    hashed_df = cutoff_lookup.join(hashed_df).filter("_level <= _last_level")
    if size > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        hashed_df = limit_per_group(
            hashed_df.withColumn("_task", F.spark_partition_id()), stratum_col, "_task"
        )
    weight = F.expr(f"_rows / least(_rows, {size}) AS weight")
    return limit_per_group(hashed_df, stratum_col).select(*df.columns, weight)


def _compute_stratum_cutoffs(
    hashed_df: DataFrame, stratum_col: str, size: int
) -> DataFrame:
    """Return each stratum's row count and the exact cutoff level for its ``size`` lowest hashes."""
    histogram_df = hashed_df.groupBy(stratum_col, "_level").agg(
        F.count("*").alias("_rows")
    )
    rows_below = F.sum("_rows").over(
        Window.partitionBy(stratum_col).orderBy("_level")
    ) - F.col("_rows")
    return (
        histogram_df.withColumn("_needed", F.when(rows_below < size, F.col("_level")))
        .groupBy(stratum_col)
        .agg(F.sum("_rows").alias("_rows"), F.max("_needed").alias("_last_level"))
    )
