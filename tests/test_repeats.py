"""Tests that deduplication is exact and keeps partitions balanced as the input grows."""

import pytest
from pyspark.sql import functions as F

from callyield.operators import ordered
from callyield.operators.record_quality import deduplicate_records
from tests.comparison import assert_rows_equal
from tests.plain_data import group_by


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(ordered, "MAX_RANGE_ROWS", 500)


@pytest.mark.parametrize("size", [4_000, 12_000])
def test_partition_size_stays_bounded_as_input_grows(spark, size):
    deduplicated_df = deduplicate_records(
        spark.range(size).selectExpr("id", "-id AS balance"), "id"
    )
    partition_sizes = [
        n
        for _, n in deduplicated_df.groupBy(F.spark_partition_id())
        .sum("copies")
        .collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 650


def test_duplicate_counts_are_exact_on_skewed_data(spark):
    # ('x', null) and (null, 'x') have the same Spark hash but must remain separate records.
    df = spark.range(3_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'x' WHEN id > 20 THEN string(id % 701) END AS job",
        "CASE WHEN id IN (1, 3) THEN 'x' WHEN id = 5 THEN '' END AS loan",
    )
    groups = group_by(df.collect(), lambda row: row[1:])
    del groups[None, None]
    expected = [
        (min(rows).id, *record, len(rows), max(rows).id)
        for record, rows in groups.items()
    ]
    assert_rows_equal(deduplicate_records(df, "id"), expected)
