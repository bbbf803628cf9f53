"""Data quality operators: deduplication, rule checks, profiling and reconciliation."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from callyield.functions.hashing import digest, hash_isin, hash_fields
from callyield.operators.lookup import HOT_KEYS
from callyield.operators.metrics import sum_measures
from callyield.operators.ordered import (
    GroupAggregate,
    RunningAggregate,
    rows_per_task,
    with_running_aggregates,
)
from callyield.operators.shapes import all_null, fill_missing_fields
from callyield.storage.scratch import materialize

SAMPLES_PER_TASK = 100


def deduplicate_records(records: DataFrame, key: str) -> DataFrame:
    """Deduplicate on the non-key columns, keeping the lowest ``key`` and dropping all-null records.

    Adds ``copies``, the occurrence count, and ``last_<key>``, the highest key. Records are
    repartitioned according to the row count before grouping, so no task holds its whole input
    split in memory. Only the most frequent records are aggregated before the shuffle, to avoid
    hot keys. ``records`` is scanned more than once.
    """
    fields = [name for name in records.columns if name != key]

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*fields).agg(
            F.min(key).alias(key),
            F.count("*").alias("copies"),
            F.max(key).alias(f"last_{key}"),
        )

    partition_rows = rows_per_task(records)
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(records.count() / partition_rows))
    non_empty = records.filter(~all_null(fields))
    is_hot = hash_isin(fields, _find_skewed_hashes(non_empty, fields, partition_rows))
    deduplicated = deduplicate(
        non_empty.filter(~is_hot).repartition(num_partitions, *fields)
    )
    deduplicated = deduplicated.union(deduplicate(non_empty.filter(is_hot)))
    return deduplicated.select(*records.columns, "copies", f"last_{key}")


def _find_skewed_hashes(
    records: DataFrame, fields: Sequence[str], partition_rows: int
) -> list[int]:
    """Return hashes of records estimated to fill at least a quarter of a partition.

    Sampling error affects only the aggregation strategy, not the deduplicated result.
    """
    sample = records.sample(
        fraction=min(1.0, SAMPLES_PER_TASK / partition_rows), seed=0
    )
    counts = sample.groupBy(hash_fields(fields).alias("hash")).count()
    skewed = counts.filter(4 * F.col("count") >= SAMPLES_PER_TASK)
    return [
        row.hash for row in skewed.orderBy(F.desc("count")).limit(HOT_KEYS).collect()
    ]


def find_violations(
    records: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return a ``(key, rule)`` row for each true rule condition; null is not a violation."""
    violations = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return records.select(key, F.explode(violations).alias("rule")).filter(
        "rule IS NOT NULL"
    )


def profile_columns(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each field's null count, distinct count, mode and numeric min, max, mean and median.

    All statistics, including the median, are exact and derived from one table of value counts.
    """
    numeric_fields = [
        name
        for name in fields
        if isinstance(records.schema[name].dataType, NumericType)
    ]

    def build_entry(name: str) -> Column:
        number = F.col(name) if name in numeric_fields else F.lit(None).cast("int")
        text = F.lit(None) if name in numeric_fields else F.col(name)
        return F.struct(
            F.lit(name).alias("field"),
            number.alias("number"),
            text.cast("string").alias("text"),
        )

    unpivoted = records.select(F.inline(F.array(*map(build_entry, fields))))
    counts = materialize(
        unpivoted.groupBy("field", "number", "text").agg(F.count("*").alias("n"))
    )

    is_not_null = "(number IS NOT NULL OR text IS NOT NULL)"
    summary = counts.groupBy("field").agg(
        F.expr(f"sum(IF({is_not_null}, 0, n)) AS n_null"),
        F.expr(f"count_if({is_not_null}) AS n_distinct"),
        F.expr(
            f"min(IF({is_not_null}, struct(-n AS rank, number, text), NULL)) AS top"
        ),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
        F.expr(
            "sum(double(number) * n) / sum(IF(number IS NULL, NULL, n)) AS mean_value"
        ),
    )
    report = summary.join(
        F.broadcast(_compute_medians(counts)), "field", "left"
    ).selectExpr(
        "field",
        "n_null",
        "n_distinct",
        "coalesce(top.text, string(top.number)) AS top_value",
        "-top.rank AS top_count",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
    )
    return fill_missing_fields(
        report, fields, zero=["n_null", "n_distinct", "top_count"]
    )


def _compute_medians(counts: DataFrame) -> DataFrame:
    """Compute each numeric field's median by averaging its one or two middle values."""
    numeric_counts = counts.filter("number IS NOT NULL").drop("text")
    ranked = with_running_aggregates(
        numeric_counts,
        ["number"],
        ["field"],
        up_to=RunningAggregate(F.sum, "n"),
        size=GroupAggregate(F.sum, "n"),
    )
    return (
        ranked.filter("size BETWEEN 2 * (up_to - n) AND 2 * up_to")
        .groupBy("field")
        .agg(F.avg(F.col("number").cast("double")).alias("median_value"))
    )


def reconcile(source: DataFrame, target: DataFrame, file_col: str) -> DataFrame:
    """Count the stored, missing and surplus records in ``target`` for each ``source`` file.

    Records have no key, so they are matched on a digest of all columns except ``file_col``.
    A record's stored copies are allocated to its files in order, and any surplus is attributed
    to the first file. Copies are counted before the shuffle, so even the most frequent record
    produces only one row per file.
    """
    fields = [name for name in source.columns if name != file_col]
    combined = source.unionByName(target.select(*fields), allowMissingColumns=True)
    counts = combined.groupBy(
        digest(F.to_json(F.struct(*fields))).alias("record"), file_col
    ).agg(
        F.count(file_col).alias("n_lines"),
        F.count_if(F.isnull(file_col)).alias("n_rows"),
    )
    record_window = Window.partitionBy("record").orderBy(file_col)
    full_frame = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = counts.select(
        file_col,
        "n_lines",
        (F.sum("n_lines").over(record_window) - F.col("n_lines")).alias(
            "earlier_lines"
        ),
        F.sum("n_lines").over(full_frame).alias("all_lines"),
        F.sum("n_rows").over(full_frame).alias("all_rows"),
    )
    reconciled = with_totals.filter("n_lines > 0").selectExpr(
        file_col,
        "n_lines",
        "least(n_lines, greatest(all_rows - earlier_lines, 0)) AS n_stored",
        "n_lines - n_stored AS n_missing",
        "IF(earlier_lines = 0, greatest(all_rows - all_lines, 0), 0) AS n_surplus",
    )
    return reconciled.groupBy(file_col).agg(
        *sum_measures("n_lines", "n_stored", "n_missing", "n_surplus")
    )
