"""Tests for segmentation and anomaly detection against brute-force reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from operator import itemgetter

from pyspark.sql import functions as F

from callyield.bank import SEGMENT_FIELDS, SUBSCRIBED
from callyield.models.oddities import find_anomalous_pairs
from callyield.models.targeting import mine_frequent_patterns, select_target_segments
from callyield.models.tree import fit_decision_tree
from callyield.plans import modelling
from callyield.sources import tables
from tests.comparison import assert_rows_equal
from tests.plain_data import group_by, records, yes_count


def brute_force_tree(rows, node_id=1):
    def impurity(positives, size):
        return Fraction(positives * (size - positives), size)

    size, positives = len(rows), yes_count(rows)
    splits = [
        (
            impurity(yes_count(left_rows), len(left_rows))
            + impurity(positives - yes_count(left_rows), size - len(left_rows)),
            field_index,
            label,
        )
        for field_index, field in enumerate(SEGMENT_FIELDS)
        for label, left_rows in group_by(rows, field).items()
        if node_id < 16 and label is not None and 50 <= len(left_rows) <= size - 50
    ]
    if not splits or min(splits)[0] >= impurity(positives, size):
        return [(node_id, None, None, size, positives, positives / size)]
    _, field_index, label = min(splits)
    field = SEGMENT_FIELDS[field_index]
    return [
        (node_id, field, label, size, positives, positives / size),
        *brute_force_tree([row for row in rows if row[field] == label], 2 * node_id),
        *brute_force_tree(
            [row for row in rows if row[field] != label], 2 * node_id + 1
        ),
    ]


def brute_force_plan(rows):
    plan, uncovered = [], rows
    for step in range(1, 11):
        candidates = [
            (
                -Fraction(yes_count(members), len(members)),
                -len(members),
                *fields,
                *labels,
            )
            for fields in combinations(SEGMENT_FIELDS, 2)
            for labels, members in group_by(uncovered, itemgetter(*fields)).items()
            if None not in labels
            and 100 * len(members) >= len(rows)
            and yes_count(members)
        ]
        if not candidates:
            break
        neg_rate, neg_size, field_1, field_2, label_1, label_2 = min(candidates)
        plan.append(
            (
                step,
                field_1,
                label_1,
                field_2,
                label_2,
                -neg_size,
                neg_rate * neg_size,
                float(-neg_rate),
            )
        )
        uncovered = [
            row
            for row in uncovered
            if (row[field_1], row[field_2]) != (label_1, label_2)
        ]
    return plan


def test_tree_matches_brute_force(spark, data_dir):
    assert_rows_equal(
        modelling.segment_tree(spark, data_dir), brute_force_tree(records(data_dir))
    )


def test_tree_breaks_ties_by_field_then_label_and_stops_without_gain(spark):
    rows = [("q", "a", "yes")] * 60 + [("p", "b", "no")] * 30 + [("p", "c", "no")] * 30
    df = spark.createDataFrame(rows, "z string, a string, deposit string")
    assert_rows_equal(
        fit_decision_tree(df, ["z", "a"], SUBSCRIBED, min_side=10),
        [
            (1, "z", "p", 120, 60, 0.5),
            (2, None, None, 60, 0, 0.0),
            (3, None, None, 60, 60, 1.0),
        ],
    )


def test_target_plan_matches_brute_force(spark, data_dir):
    plan_df = modelling.greedy_target_segments(spark, data_dir)
    assert_rows_equal(plan_df, brute_force_plan(records(data_dir)))


def test_target_plan_stops_when_no_positives_remain(spark):
    rows = [("p", "q", "yes"), ("p", "r", "no"), (None, "q", "yes")]
    df = spark.createDataFrame(rows, "a string, b string, deposit string")
    assert_rows_equal(
        select_target_segments(df, ["a", "b"], SUBSCRIBED),
        [(1, "a", "p", "b", "q", 1, 1, 1.0)],
    )


def test_no_frequent_patterns_without_positives(spark):
    df = spark.createDataFrame([("p", "no"), ("p", None)], "a string, deposit string")
    assert mine_frequent_patterns(df, ["a"], SUBSCRIBED).collect() == []


def test_flags_anomalous_pairs_but_not_rare_values(spark):
    normal_rows = [("student", 20)] * 300 + [("retired", 70)] * 300
    rare_row = ("astronaut", 70)
    null_row = (None, None)
    anomalous_row = ("retired", 19)
    rows = [
        (i, *row, "no")
        for i, row in enumerate([anomalous_row, rare_row, null_row, *normal_rows])
    ]
    df = spark.createDataFrame(rows, "id bigint, job string, age int, deposit string")
    bin_edges = {"age": (25, 60)}
    [flagged] = find_anomalous_pairs(df, "id", ["job", "age"], bin_edges).collect()
    assert flagged[:6] == (0, "job", "retired", "age", "below 25", 1)
    assert round(flagged.n_expected, 6) == round(301 * 301 / 603, 6)


def test_anomalous_pairs_match_brute_force(spark):
    rng = random.Random(6)
    fields = ["b", "a", "c"]
    n_rows = 2000
    rows = [
        [
            rng.choices([base_label, rng.choice("xyz"), None, str(i)], [92, 5, 2, 1])[0]
            for _ in fields
        ]
        for i, base_label in enumerate(rng.choices("xyz", [6, 3, 1], k=n_rows))
    ]
    item_counts = Counter(
        item for row in rows for item in zip(fields, row, strict=True)
    )
    non_null_items = {item for item in item_counts if item[1]}
    pairs_by_row = [
        list(combinations(zip(fields, row, strict=True), 2)) for row in rows
    ]
    pair_counts = Counter(
        pair
        for pairs in pairs_by_row
        for pair in pairs
        if non_null_items.issuperset(pair)
    )

    anomalies = {}
    for (item_1, item_2), n in pair_counts.items():
        n_expected = item_counts[item_1] * item_counts[item_2] / n_rows
        if n_expected >= 5 * n and n_expected - n >= 4 * math.sqrt(n_expected):
            anomalies[item_1, item_2] = (
                *item_1,
                *item_2,
                n,
                n_expected,
                math.log(n_expected / n),
            )
    hits_by_row = (
        [anomalies[pair] for pair in pairs if pair in anomalies]
        for pairs in pairs_by_row
    )
    expected = [
        (i, *max(hits, key=itemgetter(-1)), len(hits))
        for i, hits in enumerate(hits_by_row)
        if hits
    ]
    assert {row[-1] for row in expected} >= {1, 2}

    indexed_rows = [(i, *row, "no") for i, row in enumerate(rows)]
    df = spark.createDataFrame(
        indexed_rows, "id int, b string, a string, c string, deposit string"
    )
    assert_rows_equal(find_anomalous_pairs(df, "id", fields, {}), expected)


def test_unusual_records_are_rare_and_have_correct_pair_counts(spark, sample_dir):
    rows = records(sample_dir)
    flagged = modelling.unusual_records(spark, sample_dir).collect()
    assert 0 < len(flagged) < len(rows) / 50
    assert len({row.record_id for row in flagged}) == len(flagged)
    age_by_id = {row["record_id"]: row["age"] for row in rows}
    flagged_ages = {
        age_by_id[row.record_id]
        for row in flagged
        if "age" in (row.field_1, row.field_2)
    }
    assert min(flagged_ages) >= 18 and max(flagged_ages) <= 120
    married_student_ids = {
        row["record_id"]
        for row in rows
        if (row["job"], row["marital"]) == ("student", "married")
    }
    assert married_student_ids <= {row.record_id for row in flagged}
    flagged_by_pair = [
        row for row in flagged if (row.label_1, row.label_2) == ("student", "married")
    ]
    pair_counts = {row.n_together for row in flagged_by_pair}
    assert pair_counts == {len(married_student_ids)}


def test_flags_anomalous_pair_with_value_frequency_far_below_one_percent(spark):
    column_exprs = (
        "IF(id < 60, 'pilot', 'clerk') AS job",
        "IF(id < 59 OR id % 2 = 0, 'a', 'b') AS town",
    )
    people_df = spark.range(50_000).selectExpr("id", *column_exprs)
    flagged_df = find_anomalous_pairs(people_df, "id", ["job", "town"], {})
    assert [row.id for row in flagged_df.collect()] == [59]


def test_flags_zero_duration_subscriptions_and_invalid_dates(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    invalid_condition = "duration = 0 AND deposit = 'yes' OR call_month = 'feb' AND call_day IN (30, 31)"
    invalid_rows = tables.history(spark, data_dir).filter(invalid_condition).collect()
    assert {row.duration == 0 for row in invalid_rows} == {True, False}
    flagged_ids = (
        modelling.unusual_records(spark, data_dir)
        .agg(F.collect_set("record_id"))
        .first()[0]
    )
    assert {row.record_id for row in invalid_rows} <= set(flagged_ids)
