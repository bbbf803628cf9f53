"""Tests for physical plan properties that matter at scale, such as pushdown and shuffle count."""

import re

import pytest
from pyspark.sql import DataFrame

from callyield import bank
from callyield.operators.messages import decode
from callyield.operators.sampling import stratified_sample
from callyield.plans.catalog import QUERIES
from callyield.sources import tables
from callyield.sources.line_archive import restore_to_scratch


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query: DataFrame | str) -> str:
        (
            QUERIES[query](spark, awkward_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("deposit_by_job")
    assert "PushedFilters: [EqualNullSafe(deposit,yes)]" in plan
    assert "ReadSchema: struct<job:string,deposit:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "csv_scan",
        "json_encode",
        "json_decode",
        "filter_positive",
        "record_rule_violations",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not find_shuffles(plan) and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "yes_rate_by_contact",
        "housing_pivot",
        "job_month_pivot",
        "approx_balance_quantiles",
    ],
)
def test_aggregates_shuffle_once_after_partial_aggregation(plan_of, name):
    plan = plan_of(name)
    assert find_shuffles(plan) == ["hashpartitioning"]
    assert "partial_" in plan.partition("Exchange")[2]


def test_row_numbering_shuffles_rows_once_by_range(plan_of):
    row_shuffle, *range_total_shuffles = find_shuffles(plan_of("chunk_assign"))
    assert row_shuffle == "shufflepartitionidpassthrough"
    assert range_total_shuffles == ["SinglePartition", "hashpartitioning"]


def test_chunk_slice_pushes_down_range_filter(plan_of):
    plan = plan_of("chunk_slice")
    assert "GreaterThanOrEqual(record_id" in plan and not find_shuffles(plan)


def test_line_numbering_avoids_shuffles(spark, awkward_dir, plan_of):
    export = restore_to_scratch(tables.read_archived_lines(spark, awkward_dir))
    assert not find_shuffles(plan_of(export.read_numbered(bank.RECORD_SCHEMA)))


def test_filters_on_decoded_fields_do_not_reparse_json(spark, awkward_dir, plan_of):
    decoded_df = decode(
        tables.read_topic_capture(spark, awkward_dir), bank.RECORD_SCHEMA
    )
    assert (
        plan_of(decoded_df.filter("age > 30 AND job = 'clerk'")).count(
            "from_json(StructField"
        )
        == 1
    )


def test_top_segments_avoids_global_sort(plan_of):
    plan = plan_of("top_segments")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_stratified_sample_applies_group_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        stratified_sample(tables.history(spark, awkward_dir), "contact", "record_id")
    )
    assert re.search(
        r"WindowGroupLimit .* 1000, Partial", plan.partition("Exchange hash")[2]
    )
