"""Tests for the randomised trial readout against a pure-Python reference implementation."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from callyield.functions.numbers import two_sided_p
from callyield.plans.modelling import channel_trial_readout
from tests.comparison import assert_rows_equal
from tests.plain_data import filter_labelled


def test_p_values_match_erfc(spark):
    z_scores = [i / 8 for i in range(-80, 81)] + [40.0, 1e6]
    actual_df = spark.createDataFrame(zip(z_scores), "z double").select(
        "z", two_sided_p(F.col("z"))
    )
    for z, p in actual_df.collect():
        assert math.isclose(p, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-12)


def test_readout_matches_brute_force(spark, data_dir):
    outcomes = defaultdict(list)
    for row in filter_labelled(
        pq.read_table(f"{data_dir}/trial_records.parquet").to_pylist()
    ):
        for field in ("all", "job", "marital", "education", "housing"):
            outcomes[field, row.get(field), row["contact"]].append(
                row["deposit"] == "yes"
            )

    rows = []
    for (field, label, contact), treatment in outcomes.items():
        control = outcomes.get((field, label, "cellular"))
        if control and contact not in (None, "cellular"):
            effect = sum(treatment) / len(treatment) - sum(control) / len(control)
            p = sum(treatment + control) / len(treatment + control)
            std_error = math.sqrt(p * (1 - p) * (1 / len(treatment) + 1 / len(control)))
            z = (
                effect / std_error
                if std_error and min(len(treatment), len(control)) >= 30
                else None
            )
            rows.append(
                (field, label, contact, len(treatment), len(control), effect, z)
            )

    p_value = lambda z: math.erfc(abs(z) / math.sqrt(2))
    p_values = sorted(p_value(row[-1]) for row in rows if row[-1] is not None)
    fdr_cutoff = max(
        (p for rank, p in enumerate(p_values, 1) if p <= 0.05 * rank / len(p_values)),
        default=-1,
    )
    expected = [
        (*row, row[-1] is not None and p_value(row[-1]) <= fdr_cutoff) for row in rows
    ]
    assert_rows_equal(channel_trial_readout(spark, data_dir), expected)
