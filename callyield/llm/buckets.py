"""Read and write bucketed Parquet directories, which Spark joins on their key without a shuffle.

Spark reads bucketing metadata only from its catalog, so the directory is registered as an external
table for the duration of each call. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to a new directory. Input partitioned by ``key`` yields one file per bucket."""
    with _temp_table_name(df.sparkSession) as name:
        df.write.bucketBy(buckets, key).saveAsTable(
            name, "parquet", path=path, compression="zstd"
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"callyield_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
