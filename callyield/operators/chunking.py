"""Split a table into consecutive fixed-size chunks, independent of its partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callyield.functions.hashing import hash_fields
from callyield.operators.lookup import Lookup
from callyield.operators.metrics import volume
from callyield.operators.ordered import key_ranges, with_row_number
from callyield.storage.scratch import materialize

CHUNK_SIZE = 1000

# Enough to broadcast the row counts of over two million input splits.
SPLIT_TABLE_BYTES = 256 * 1024 * 1024


def with_row_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based, consecutive ``row_id`` ordered by the unique key ``order_by``."""
    return with_row_number(df, order_by, "row_id", start=0)


def with_scan_row_id(df: DataFrame, split_cols: Sequence[str] = ()) -> DataFrame:
    """Add a consecutive ``row_id`` in scan order, for tables without a key.

    The input rows are not shuffled. Each task numbers and materializes its own rows, and a
    lookup table with one row per input split supplies the global offsets. If given,
    ``split_cols`` identify and order the splits.
    """
    scan_cols = {
        "_task": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    scan_cols["_split"] = hash_fields(split_cols) if split_cols else F.lit(0)
    materialized = materialize(df.withColumns(scan_cols))
    split_stats = materialized.groupBy(*split_cols, "_task", "_split").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    # This unpartitioned window processes one row per split: under a million for 100 TB.
    offset = F.sum("_rows").over(Window.orderBy(*split_cols, "_task")) - F.col("_rows")
    offsets = split_stats.select(
        "_task", "_split", "_first", "_rows", offset.alias("_before")
    )
    return (
        Lookup(offsets, ["_task", "_split"], "_rows", SPLIT_TABLE_BYTES)
        .join(materialized)
        .filter("_serial >= _first AND _serial < _first + _rows")
        .withColumn("row_id", F.expr("_before + _serial - _first"))
        .drop("_serial", *offsets.columns)
    )


def with_chunk_id(df: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Add a zero-based ``chunk_id`` derived from the existing ``row_id`` column."""
    return df.withColumn("chunk_id", F.expr(f"row_id div {_validate_chunk_size(size)}"))


def chunk_sizes(df: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Return one row with the row count, ``num_chunks`` and ``last_chunk_rows`` (0 if empty)."""
    return volume(df).selectExpr(
        "*",
        f"(total_rows + {_validate_chunk_size(size)} - 1) div {size} AS num_chunks",
        f"IF(total_rows = 0, 0, (total_rows - 1) % {size} + 1) AS last_chunk_rows",
    )


def get_chunk(
    df: DataFrame, key: str, chunk_id: int, size: int = CHUNK_SIZE
) -> DataFrame:
    """Return one chunk, where chunks follow the order of the unique, non-null column ``key``.

    Row counts per key range identify the ranges that overlap the chunk, so only their keys
    are sorted. The rows are then fetched with a key filter that is pushed down to the scan.
    """
    start = chunk_id * _validate_chunk_size(size)
    end = (chunk_id + 1) * size
    keys = df.select(key, key_ranges(df, [key]).number.alias("_range"))
    range_stats = keys.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min(key).alias("low"), F.max(key).alias("high")
    )
    rows_before = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    min_key, max_key, offset = (
        range_stats.withColumn("before", rows_before)
        .filter(f"before < {end} AND before + rows > {start}")
        .selectExpr("min(low)", "max(high)", "min(before)")
        .collect()[0]
    )
    if offset is None:
        return df.limit(0)
    candidates = df.select(key).filter(F.col(key).between(min_key, max_key))
    chunk_keys = with_row_id(candidates, [key]).filter(
        f"row_id + {offset} BETWEEN {start} AND {end - 1}"
    )
    return df.filter(
        F.col(key).between(*chunk_keys.agg(F.min(key), F.max(key)).collect()[0])
    )


def _validate_chunk_size(size: int) -> int:
    if size < 1:
        raise ValueError(f"a chunk holds at least one row, not {size}")
    return size
