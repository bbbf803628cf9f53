"""Tests of raking, smoothing, the response curve and clustering against their definitions."""

import math
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callyield.bank import SUBSCRIBED
from callyield.models.clusters import cluster_records
from callyield.models.raking import rake
from callyield.models.response import fit_response_curve
from callyield.models.shrinkage import smoothed_rates
from callyield.plans import modelling
from tests.comparison import assert_rows_equal
from tests.plain_data import group_by, filter_labelled, messages, records, yes_count


def brute_force_raking(sample, population, iterations):
    cell_counts = Counter(row for row in sample if None not in row)
    population = [row for row in population if None not in row]
    weights = dict.fromkeys(cell_counts, 1.0)
    for field_index in list(range(len(sample[0]))) * iterations:
        target_counts = Counter(row[field_index] for row in population)
        for value, cells in group_by(cell_counts, itemgetter(field_index)).items():
            weighted_total = sum(cell_counts[cell] * weights[cell] for cell in cells)
            for cell in cells if weighted_total else []:
                weights[cell] *= (
                    target_counts[value]
                    / len(population)
                    * cell_counts.total()
                    / weighted_total
                )
    return [(*cell, size, weights[cell]) for cell, size in cell_counts.items()]


def test_raking_matches_brute_force(spark, data_dir):
    get_cell = itemgetter(*modelling.RAKING_FIELDS)
    sample = list(map(get_cell, records(data_dir)))
    population = list(map(get_cell, messages(data_dir)))
    expected = brute_force_raking(sample, population, 20)
    assert_rows_equal(modelling.raking_weights(spark, data_dir), expected)


def test_raking_handles_categories_missing_from_sample_or_population(spark):
    sample = [("a", "x")] * 5 + [
        ("a", "y"),
        ("b", "x"),
        ("b", "y"),
        ("gone", "z"),
        (None, "x"),
    ]
    population = [("a", "y"), ("b", "x"), ("b", "y"), ("new", "z"), ("a", None)]
    input_dfs = (
        spark.createDataFrame(rows, "p string, q string")
        for rows in (sample, population)
    )
    weights_df = rake(*input_dfs, ["p", "q"], sweeps=2)
    assert_rows_equal(weights_df, brute_force_raking(sample, population, 2))


def test_prior_strength_maximises_likelihood(spark, data_dir):
    rows = records(data_dir)
    job_counts = {
        job: (len(group), yes_count(group))
        for job, group in group_by(rows, "job").items()
    }
    p = yes_count(rows) / len(rows)

    def log_likelihood(m):
        def log_rising_factorial(start, count):
            return np.log(start + np.arange(count)).sum()

        return math.fsum(
            n_jobs
            * (
                log_rising_factorial(m * p, n_yes)
                + log_rising_factorial(m * (1 - p), n - n_yes)
                - log_rising_factorial(m, n)
            )
            for (n, n_yes), n_jobs in Counter(job_counts.values()).items()
        )

    result_df = modelling.smoothed_job_rates(spark, data_dir)
    m = result_df.first().prior_strength
    candidates = [
        *np.geomspace(1, 10_000, 40),
        max(1, m * 0.999),
        min(10_000, m * 1.001),
    ]
    assert all(
        log_likelihood(m) >= log_likelihood(candidate) for candidate in candidates
    )
    expected = [
        (job, n, n_yes, m, (n_yes + m * p) / (n + m))
        for job, (n, n_yes) in job_counts.items()
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    ("rows", "strength"),
    [
        ([("a", "no"), ("a", None)], 1.0),
        ([("a", "yes"), ("b", "no"), (None, "no")], 1.0),
        ([("a", "yes"), ("b", "no")] * 20, 1.0),
        ([("a", "yes"), ("a", "no"), ("b", "yes"), ("b", "no")] * 20, 10_000.0),
    ],
    ids=["one outcome", "single records", "opposite groups", "equal groups"],
)
def test_prior_strength_at_bounds(spark, rows, strength):
    df = spark.createDataFrame(rows, "job string, deposit string")
    assert smoothed_rates(df, "job", SUBSCRIBED).first().prior_strength == strength


def reference_isotonic_regression(rows):
    """Fit an isotonic regression using the closed-form max-min formula over pooled rates."""
    rows_by_duration = group_by(rows, "duration")
    levels = sorted(
        (duration, len(group), yes_count(group))
        for duration, group in rows_by_duration.items()
    )
    sizes, yes_counts = (
        np.array([level[column] for level in levels]) for column in (1, 2)
    )
    fitted = np.zeros(len(levels))
    for start in range(len(levels)):
        pooled = np.cumsum(yes_counts[start:]) / np.cumsum(sizes[start:])
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(pooled[::-1])[::-1]
        )
    return [(*level, rate) for level, rate in zip(levels, fitted.tolist(), strict=True)]


def test_response_curve_matches_closed_form(spark, data_dir):
    rows_with_duration = (
        row for row in filter_labelled(records(data_dir)) if row["duration"] is not None
    )
    rows = [row for row in rows_with_duration if row["duration"] >= 0]
    assert_rows_equal(
        modelling.duration_response_curve(spark, data_dir),
        reference_isotonic_regression(rows),
    )


def test_response_curve_pools_across_partitions(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        "callyield.models.response.materialize", lambda df: df.repartition(7)
    )
    rows = [
        row
        for row in filter_labelled(records(sample_dir))
        if row["duration"] is not None
    ]
    history_df = spark.read.parquet(f"{sample_dir}/bank_records.parquet")
    assert_rows_equal(
        fit_response_curve(history_df, "duration", SUBSCRIBED),
        reference_isotonic_regression(rows),
    )


def test_clusters_are_compact_and_have_correct_rates(spark, data_dir):
    rows = [
        row
        for row in records(data_dir)
        if None not in (row["age"], row["balance"], row["duration"])
        and 18 <= row["age"] <= 120
    ]
    result = modelling.customer_clusters(spark, data_dir).collect()
    assignments = {row.record_id: row for row in result}
    assert len(result) == len(rows)
    cluster_ids = np.array([assignments[row["record_id"]].cluster_id for row in rows])
    assert set(cluster_ids) == set(range(8))

    points = np.array(
        [[row["age"], row["balance"], row["duration"]] for row in rows], float
    )
    points[:, 1:] = np.sign(points[:, 1:]) * np.log1p(abs(points[:, 1:]))
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array([points[cluster_ids == i].mean(0) for i in range(8)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert np.mean(squared_distances.argmin(1) == cluster_ids) >= 0.97
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.33 * (points**2).sum()
    for rate, members in group_by(
        rows, lambda row: assignments[row["record_id"]].cluster_rate
    ).items():
        assert rate == yes_count(members) / len(members)


def test_identical_points_form_one_cluster(spark):
    rows = [(1, 0.1, "yes"), (2, 0.1, None)]
    df = spark.createDataFrame(rows, "id int, x double, deposit string")
    clusters_df = cluster_records(df, "id", {"x": F.col("x")}, SUBSCRIBED)
    assert_rows_equal(clusters_df, [(1, 0, 0.5), (2, 0, 0.5)])
