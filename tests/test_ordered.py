"""Tests for running aggregates, chunking and lookups, including skew handling."""

import random
from fractions import Fraction
from itertools import accumulate
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from callyield.bank import SUBSCRIBED
from callyield.operators import lookup, ordered
from callyield.operators.chunking import (
    chunk_sizes,
    get_chunk,
    with_chunk_id,
    with_row_id,
)
from callyield.operators.lookup import Lookup
from callyield.operators.ordered import (
    GroupAggregate,
    PrecedingAggregate,
    RunningAggregate,
    key_ranges,
    with_running_aggregates,
)
from callyield.operators.peers import filter_above_peer_percentile
from callyield.plans.segments import HIGH_BALANCE_PROSPECTS_SQL
from callyield.sources import tables
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.plain_data import group_by


def get_max_partition_size(df) -> int:
    sizes = df.groupBy(F.spark_partition_id()).agg(F.count(F.to_json(F.struct("*"))))
    return max(size for _, size in sizes.collect())


@pytest.mark.parametrize("range_rows", [3, 1000], ids=["many ranges", "one range"])
def test_running_aggregates_match_python_reference(spark, monkeypatch, range_rows):
    monkeypatch.setattr(ordered, "MIN_RANGE_ROWS", range_rows)
    rng = random.Random(2)
    # ("x", None) and (None, "x") have the same Spark hash but must remain separate groups.
    group_keys = [("x", None)] * 3 + [
        (None, "x"),
        (None, None),
        *(("rare", str(n)) for n in range(4)),
    ]
    rows = [
        (*rng.choice(group_keys), i, rng.randrange(-9, 9))
        for i in rng.sample(range(9999), 400)
    ]
    df = spark.createDataFrame(rows, "a string, b string, at int, n bigint")

    expected = []
    for group_rows in group_by(
        sorted(rows, key=itemgetter(2)), itemgetter(0, 1)
    ).values():
        values = [row[3] for row in group_rows]
        sums, preceding_max = list(accumulate(values)), [None, *accumulate(values, max)]
        expected += [
            (*row, sums[i], preceding_max[i], sums[-1])
            for i, row in enumerate(group_rows)
        ]

    aggregates = {
        "so_far": RunningAggregate(F.sum, "n"),
        "peak": PrecedingAggregate(F.max, "n"),
        "whole": GroupAggregate(F.sum, "n"),
    }
    assert_rows_equal(
        with_running_aggregates(df, ["at"], ["a", "b"], **aggregates), expected
    )


def test_skewed_group_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_RANGE_ROWS", 1_000)
    df = spark.range(30_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    numbered_df = with_running_aggregates(
        df, ["id"], ["key"], place=RunningAggregate(F.sum, F.lit(1))
    )
    assert get_max_partition_size(numbered_df) < 3_000
    assert numbered_df.filter("place != IF(key = 0, id div 2 + 1, 1)").isEmpty()


def test_range_count_grows_with_row_width(spark):
    narrow_df = spark.range(200_000 * spark.sparkContext.defaultParallelism)
    wide_df = narrow_df.selectExpr("id", *(f"id AS copy_{i}" for i in range(159)))
    assert key_ranges(wide_df, ["id"]).count == 2 * key_ranges(narrow_df, ["id"]).count


def test_ranges_follow_key_order_and_colocate_equal_keys(spark):
    keys_df = spark.range(900).selectExpr("nullif(least(id % 90, 60), 0) AS key")
    ranges = key_ranges(keys_df, ["key"], count=7)
    assignments = (
        keys_df.select("key", ranges.number).distinct().orderBy("key").collect()
    )
    range_ids = [range_id for _, range_id in assignments]
    assert len(assignments) == 61
    assert range_ids == sorted(range_ids) and (range_ids[0], range_ids[-1]) == (0, 6)


def test_range_boundaries_are_deterministic(spark):
    first, second = (key_ranges(spark.range(100_000), ["id"]).cuts for _ in range(2))
    assert first == second


@pytest.mark.parametrize(
    "sizes",
    [
        (0, "0", 0, 0),
        (1, "1", 1, 1),
        (1000, "1,000", 1, 1000),
        (14845, "14,845", 15, 845),
    ],
    ids=itemgetter(1),
)
def test_chunk_sizes_edge_cases(spark, sizes):
    assert_rows_equal(chunk_sizes(spark.range(sizes[0])), [sizes])


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_chunk_assignment_is_independent_of_partitioning(spark, partitions):
    keys_df = (
        spark.range(2500).selectExpr("id * 5000000000 AS key").repartition(partitions)
    )
    chunked_df = with_chunk_id(with_row_id(keys_df, ["key"]))
    assert_rows_equal(
        chunked_df, [(i * 5_000_000_000, i, i // 1000) for i in range(2500)]
    )


@pytest.mark.parametrize("chunk_id", [0, 1, 2, 3])
def test_get_chunk_handles_full_partial_and_empty_chunks(spark, chunk_id):
    df = spark.range(250).selectExpr("id * id - 99 AS key", "id")
    expected = [(i * i - 99, i) for i in range(250) if i // 100 == chunk_id]
    assert_rows_equal(get_chunk(df, "key", chunk_id, size=100), expected)


def test_rejects_chunk_size_below_one(spark):
    with pytest.raises(ValueError, match="at least one row"):
        chunk_sizes(spark.range(1), 0)


@pytest.mark.parametrize(
    "limit", [1, 200, 1_000_000], ids=["no key", "hot keys", "all keys"]
)
def test_lookup_join_result_is_independent_of_broadcast_limit(spark, limit):
    weights = {None: 30, "hot": 90, **{f"key {n}": n for n in range(20)}}
    keys = [*weights, *["hot"] * 90, None, "absent"]
    weights_df = spark.createDataFrame(weights.items(), "key string, weight int")
    keys_df = spark.createDataFrame(zip(keys), "key string")
    weight_lookup = Lookup(weights_df, ["key"], "weight", limit)
    assert weight_lookup.is_small == (limit == 1_000_000)
    assert_rows_equal(
        weight_lookup.join(keys_df, "left"), [(key, weights.get(key)) for key in keys]
    )


def test_peer_percentile_filter_matches_sql_above_broadcast_limit(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 500)
    history_df = tables.history(spark, sample_dir).select(
        "record_id", "job", "balance", "deposit"
    )
    prospects_df = filter_above_peer_percentile(
        history_df, "job", "balance", Fraction(9, 10), SUBSCRIBED.is_negative
    )
    assert_matches_sql(
        prospects_df.drop("deposit"), HIGH_BALANCE_PROSPECTS_SQL, sample_dir
    )
