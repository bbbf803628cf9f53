"""Customer segmentation using k-means on standardised numeric features."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.functions.literals import collection_literal
from callyield.operators.metrics import Outcome, outcome_counts, with_rate
from callyield.storage.scratch import materialize

# Grid cell width, in standard deviations.
CELL_SIZE = 0.1


def cluster_records(
    df: DataFrame,
    key_col: str,
    features: Mapping[str, Column],
    outcome: Outcome,
    n_clusters: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return ``(key_col, cluster_id, cluster_rate)`` per record. ``features`` must not be null.

    K-means is fitted on the means of small grid cells, weighted by record count, because the
    number of cells levels off as the table grows. Each record is then assigned individually
    to its nearest centroid.
    """
    feature_cols = (expr.alias(name) for name, expr in features.items())
    scaled_df = _standardise(
        df.select(key_col, outcome.column, *feature_cols), list(features)
    )
    cells_df = materialize(
        scaled_df.groupBy(*(F.floor(F.col(name) / CELL_SIZE) for name in features))
        .agg(F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("weight"))
        .select(array_to_vector(F.col("mean")).alias("features"), "weight")
    )
    centroids = [[0.0] * len(features)]
    if not cells_df.isEmpty():
        kmeans = KMeans(
            k=n_clusters, weightCol="weight", seed=seed, maxIter=50, tol=CELL_SIZE / 10
        )
        centroids = sorted(
            centroid.tolist() for centroid in kmeans.fit(cells_df).clusterCenters()
        )

    assigned_df = _assign_nearest_cluster(scaled_df, centroids, list(features))
    cluster_rates_df = with_rate(outcome_counts(assigned_df, ["cluster_id"], outcome))
    rates = dict(cluster_rates_df.select("cluster_id", "yes_rate").collect())
    rate_lookup = collection_literal(
        [rates.get(i) for i in range(len(centroids))], "array<double>"
    )
    return assigned_df.select(
        key_col, "cluster_id", F.get(rate_lookup, "cluster_id").alias("cluster_rate")
    )


def _standardise(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    stats = df.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in feature_cols
        )
    ).collect()[0]
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                feature_cols, stats, strict=True
            )
        }
    )


def _assign_nearest_cluster(
    df: DataFrame, centroids: Sequence[Sequence[float]], feature_cols: Sequence[str]
) -> DataFrame:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        coordinates = zip(feature_cols, centroid, strict=True)
        return " + ".join(f"pow({name} - {value!r}D, 2)" for name, value in coordinates)

    distances = F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})")
    nearest_cluster = F.expr("int(array_position(distances, array_min(distances))) - 1")
    return df.withColumn("distances", distances).withColumn(
        "cluster_id", nearest_cluster
    )
