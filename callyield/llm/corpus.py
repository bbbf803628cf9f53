"""Shared helpers for corpus operators: text sanitization, row identity and skew-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callyield.operators.components import connected_components
from callyield.operators.lookup import Lookup

BROADCAST_BYTES = 8 * 1024 * 1024
ARROW_BATCH_BYTES = 8 * 1024 * 1024

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, keeping the column name."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def long_id(column: str = "doc_id") -> Column:
    return F.col(column).cast("bigint").alias(column)


def variant_hash(*extra_cols: Column | str) -> Column:
    """Hash the text and ``extra_cols`` to distinguish rows that share a ``doc_id``."""
    return F.xxhash64("text", *extra_cols).alias("variant")


def repeat_rows(
    docs_df: DataFrame, counts_df: DataFrame, doc_variant: Column
) -> DataFrame:
    """Repeat each document as specified by ``counts_df`` ``(doc_id, variant, copies)``.

    All document columns are preserved. Rows with the same id and variant are treated as one
    document, and their counts are summed.
    """

    def build_join_key(variant: Column | str) -> Column:
        # Matching key types avoid a cast in the join, so the window can reuse its shuffle.
        return (
            F.struct(long_id(), variant)
            .cast("struct<id: bigint, variant: bigint>")
            .alias("key")
        )

    counts_by_key = counts_df.filter("copies > 0").groupBy(build_join_key("variant"))
    keyed_df = docs_df.select(build_join_key(doc_variant), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return (
        keyed_df.join(counts_by_key.agg(F.sum("copies").alias("copies")), "key")
        .withColumn("nth", row_number)
        .filter("nth = 1")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def build_lookup(df: DataFrame, join_keys: Sequence[str], weight_col: str) -> Lookup:
    """Build a lookup for skewed joins, with a broadcast limit that leaves room for text batches."""
    return Lookup(df, join_keys, weight_col, BROADCAST_BYTES)


def assign_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each node's connected ``component`` and that component's smallest id, ``component_id``.

    ``nodes_df`` is a materialized table with one row per group of exact duplicates, holding a
    unique ``node`` and the group's smallest id, ``first_id``. ``edges_df`` ``(a, b)`` connects
    the nodes. Nodes without an edge are dropped.
    """
    members_df = nodes_df.join(connected_components(edges_df), "node")
    components_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    return (
        build_lookup(components_df, ["component"], "members")
        .join(members_df)
        .drop("members")
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    Several copies of each batch are held off-heap on the executor, which adds up with long texts.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
