"""Tests for the propensity models: convergence, out-of-sample accuracy and edge cases."""

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from callyield import bank
from callyield.bank import BIN_EDGES, PRE_CALL_FEATURES, SEGMENT_FIELDS, SUBSCRIBED
from callyield.models import channels, logistic, newton, propensity
from callyield.models.channels import recommend_channel
from callyield.plans import live, modelling
from callyield.sources import tables
from callyield.streaming.bank_views import BAYES_FIELDS
from tests.comparison import assert_rows_equal
from tests.executions import executed_plans
from tests.plain_data import (
    group_by,
    filter_labelled,
    messages,
    records,
    roc_area,
    yes_count,
)


def build_design_matrix(rows, fields):
    """Return counts and a one-hot matrix for non-null categories in at least 1% of rows."""
    counts = Counter((field, row[field]) for row in rows for field in fields)
    category_counts = {
        key: n
        for key, n in counts.items()
        if key[1] is not None and 100 * n >= len(rows)
    }
    features = [
        [row[field] == value for field, value in category_counts] for row in rows
    ]
    return category_counts, np.array(features, float)


def fit_dense_model(features, rows):
    """Fit ridge logistic regression; return coefficients (intercept first) and penalised loss."""
    x = np.column_stack([np.ones(len(rows)), features])
    y = np.array([row["deposit"] == "yes" for row in rows])
    ridge = np.r_[0, np.full(features.shape[1], 0.001)]
    beta = np.zeros(x.shape[1])
    for _ in range(8):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (p - y) / len(y) + ridge * beta
        beta -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + np.diag(ridge), gradient
        )
    assert abs(gradient).max() < 1e-12
    return beta, float(-np.log(np.where(y, p, 1 - p)).mean() + ridge @ beta**2 / 2)


def test_coefficients_match_numpy_reference(spark, data_dir):
    rows = filter_labelled(records(data_dir))
    category_counts, features = build_design_matrix(rows, SEGMENT_FIELDS)
    counts = {("intercept", None): len(rows), **category_counts}
    beta, _ = fit_dense_model(features, rows)
    expected = [
        (*term, n, math.exp(b))
        for (term, n), b in zip(counts.items(), beta, strict=True)
    ]
    assert_rows_equal(
        modelling.propensity_coefficients(spark, data_dir), expected, tolerance=1e-7
    )


def test_fit_with_two_stage_aggregation_matches_spark_ml(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_PARTIAL_SUMS", 2)
    monkeypatch.setattr(
        "callyield.models.traits.materialize", lambda df: df.repartition(5)
    )
    rows = filter_labelled(records(awkward_dir))
    category_counts, features = build_design_matrix(rows, ["job", "poutcome"])
    points = [
        (Vectors.dense(x), float(r["deposit"] == "yes")) for x, r in zip(features, rows)
    ]
    spark_ml_model = LogisticRegression(
        regParam=0.001, standardization=False, tol=1e-12, maxIter=500
    ).fit(spark.createDataFrame(points, ["features", "label"]).coalesce(1))
    model = logistic.fit(
        tables.history(spark, awkward_dir), ["job", "poutcome"], SUBSCRIBED
    )
    coefficients = [model.terms[category].coefficient for category in category_counts]
    assert coefficients == pytest.approx(list(spark_ml_model.coefficients), abs=1e-4)


def test_field_importance_matches_drop_column_refit(spark, data_dir):
    rows = filter_labelled(records(data_dir))
    category_counts, features = build_design_matrix(rows, SEGMENT_FIELDS)
    source_fields = np.array([field for field, _ in category_counts])
    full_loss = fit_dense_model(features, rows)[1]
    expected = [
        (
            field,
            int(sum(source_fields == field)),
            full_loss,
            fit_dense_model(features[:, source_fields != field], rows)[1],
        )
        for field in SEGMENT_FIELDS
    ]
    assert_rows_equal(modelling.propensity_field_importance(spark, data_dir), expected)


def test_fit_converges_when_rare_category_perfectly_separates_classes(spark):
    rows = [{"a": "p", "deposit": "yes"}] * 11 + [{"a": "q", "deposit": "no"}] * 989
    df = spark.createDataFrame(rows)
    model = logistic.fit(df, ["a"], SUBSCRIBED)
    scores = dict(df.select("a", model.score()).distinct().collect())
    coefficient = model.terms["a", "p"].coefficient
    assert 0.011 * (scores["p"] - 1) + 0.001 * coefficient == pytest.approx(
        0, abs=1e-10
    )
    assert 0.011 * (scores["p"] - 1) + 0.989 * scores["q"] == pytest.approx(
        0, abs=1e-10
    )


def test_single_class_input_yields_no_effects_and_constant_score(spark):
    rows = [("p", "no"), ("q", "no"), ("q", "YES")]
    df = spark.createDataFrame(rows, "a string, deposit string")
    assert propensity.odds_ratios(df, ["a"], SUBSCRIBED).collect() == []
    assert propensity.field_importance(df, ["a"], SUBSCRIBED).collect() == []
    assert_rows_equal(
        df.select(logistic.fit(df, ["a"], SUBSCRIBED).score()), [(1 / 6,)] * 3
    )


def test_model_save_load_round_trip(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        logistic.LogisticModel.load(spark, str(tmp_path))
    model = logistic.fit(
        tables.history(spark, awkward_dir), PRE_CALL_FEATURES, SUBSCRIBED, BIN_EDGES
    )
    model.save(spark, str(tmp_path))
    assert logistic.LogisticModel.load(spark, str(tmp_path)) == model


def test_cross_validation_is_accurate_and_calibrated(spark, sample_dir):
    scored = modelling.propensity_cross_validation(spark, sample_dir).collect()
    rows = filter_labelled(records(sample_dir))
    expected = [
        (row["record_id"], row["record_id"] % 5, row["deposit"] == "yes")
        for row in rows
    ]
    assert sorted(row[:3] for row in scored) == sorted(expected)
    assert (
        roc_area((row.score for row in scored), (row.subscribed for row in scored))
        > 0.7
    )
    true_rate = yes_count(rows) / len(rows)
    assert fmean(row.score for row in scored) == pytest.approx(true_rate, abs=0.01)


def test_out_of_fold_scores_have_no_label_or_call_duration_leakage(spark, awkward_dir):
    def score_first_fold(df):
        scores_df = propensity.out_of_fold_scores(
            df, "record_id", PRE_CALL_FEATURES, BIN_EDGES, SUBSCRIBED
        )
        return scores_df.filter("fold = 0").select("record_id", "score")

    history_df = tables.history(spark, awkward_dir)
    flipped_label = F.expr(
        "IF(pmod(record_id, 5) = 0 AND deposit = 'no', 'yes', deposit)"
    )
    modified_df = history_df.withColumns(
        {"deposit": flipped_label, "duration": F.lit(1)}
    )
    assert_rows_equal(
        score_first_fold(modified_df), score_first_fold(history_df).collect()
    )


def test_fold_accuracy_reports_roc_auc_per_fold(spark, awkward_dir):
    scored = modelling.propensity_cross_validation(spark, awkward_dir).collect()
    assert all(0 < row.score < 1 for row in scored)
    expected = []
    for fold, rows in group_by(scored, "fold").items():
        labels = [row.subscribed for row in rows]
        expected.append(
            (
                fold,
                len(rows),
                sum(labels),
                roc_area((row.score for row in rows), labels),
            )
        )
    assert_rows_equal(modelling.propensity_fold_accuracy(spark, awkward_dir), expected)


def test_cumulative_gains_by_decile_match_python_reference(spark, awkward_dir):
    scored = modelling.propensity_cross_validation(spark, awkward_dir).collect()
    total_rows = len(scored)
    total_positives = sum(row.subscribed for row in scored)
    deciles = group_by(
        scored,
        lambda row: 1 + 10 * sum(r.score < row.score for r in scored) // total_rows,
    )
    expected = []
    cumulative_rows = 0
    cumulative_positives = 0
    for decile in sorted(deciles, reverse=True):
        scores = [row.score for row in deciles[decile]]
        positives = sum(row.subscribed for row in deciles[decile])
        cumulative_rows = cumulative_rows + len(scores)
        cumulative_positives = cumulative_positives + positives
        decile_stats = (
            decile,
            min(scores),
            max(scores),
            len(scores),
            positives,
            positives / len(scores),
        )
        expected.append(
            (
                *decile_stats,
                cumulative_rows / total_rows,
                cumulative_positives / total_positives,
            )
        )
    assert_rows_equal(modelling.propensity_gains(spark, awkward_dir), expected)


def test_call_list_ranks_every_pending_record(spark, data_dir):
    ranked = modelling.pending_call_list(spark, data_dir).collect()
    pending = {
        row["record_id"]: row
        for row in records(data_dir)
        if row["deposit"] is None
        and sum(value is not None for value in row.values()) > 1
    }
    assert sorted(row.record_id for row in ranked) == sorted(pending)
    ranked.sort(key=lambda row: (-row.score, row.record_id))
    assert [row.call_pos for row in ranked] == list(range(1, len(ranked) + 1))
    by_prior_success = group_by(
        ranked, lambda row: pending[row.record_id]["poutcome"] == "success"
    )
    assert fmean(r.score for r in by_prior_success[True]) > fmean(
        r.score for r in by_prior_success[False]
    )


def test_stream_scores_every_non_empty_message(spark, data_dir):
    scored = live.stream_propensity_scoring(spark, data_dir).collect()
    sent = {
        (row["msg_partition"], row["msg_offset"]): row for row in messages(data_dir)
    }
    assert len(scored) == len(messages(data_dir))
    for row in scored:
        is_empty = all(sent[row[:2]][name] is None for name in bank.RECORD_SCHEMA.names)
        assert (row.score is None, row.deposit) == (is_empty, sent[row[:2]]["deposit"])
    assert len({(*row[:2], row.score) for row in scored}) == len(sent)
    labelled = filter_labelled(scored)
    assert (
        roc_area(
            (row.score for row in labelled), (row.deposit == "yes" for row in labelled)
        )
        > 0.55
    )


def test_stream_scores_are_accurate(spark, sample_dir):
    labelled = filter_labelled(
        live.stream_propensity_scoring(spark, sample_dir).collect()
    )
    assert (
        roc_area(
            (row.score for row in labelled), (row.deposit == "yes" for row in labelled)
        )
        > 0.68
    )


def test_online_model_matches_naive_bayes_updated_daily(spark, sample_dir):
    rows_by_day = group_by(
        filter_labelled(messages(sample_dir)), lambda row: row["append_ts"].date()
    )
    class_counts = Counter()
    feature_counts = Counter()
    seen_values = {field: set() for field in BAYES_FIELDS}

    def compute_joint_likelihood(row, label):
        return (class_counts[label] + 1) * math.prod(
            (feature_counts[label, field, row[field]] + 1)
            / (class_counts[label] + len(values) + 1)
            for field, values in seen_values.items()
        )

    def predict_proba(row, label):
        return compute_joint_likelihood(row, label) / (
            compute_joint_likelihood(row, "yes") + compute_joint_likelihood(row, "no")
        )

    expected = []
    for day, rows in sorted(rows_by_day.items()):
        mean_score = fmean(predict_proba(row, "yes") for row in rows)
        log_loss = fmean(-math.log(predict_proba(row, row["deposit"])) for row in rows)
        expected.append((day, len(rows), yes_count(rows), mean_score, log_loss))
        class_counts.update(row["deposit"] for row in rows)
        for field, values in seen_values.items():
            feature_counts.update((row["deposit"], field, row[field]) for row in rows)
            values.update(row[field] for row in rows)
    assert_rows_equal(live.online_propensity_updates(spark, sample_dir), expected)


@pytest.mark.parametrize("menu_bytes", [channels.MENU_BYTES, 100])
def test_recommends_best_channel_per_segment(spark, monkeypatch, menu_bytes):
    monkeypatch.setattr(channels, "MENU_BYTES", menu_bytes)
    rng = random.Random(1)
    best_by_job = {"student": "cellular", "retired": "telephone"}
    rows = []
    for i in range(900):
        job = rng.choice(list(best_by_job))
        contact = rng.choice(["cellular", "telephone", "unknown"])
        probability = (
            0.9 if contact == "unknown" else 0.6 if contact == best_by_job[job] else 0.1
        )
        rows.append((i, job, contact, "yes" if rng.random() < probability else "no"))
    rows += [
        (-1, "student", "telephone", None),
        (-2, "retired", None, None),
        (-3, "new", "fax", None),
    ]
    df = spark.createDataFrame(
        rows, "id bigint, job string, contact string, deposit string"
    )

    recommendations_df = recommend_channel(
        df, "id", "contact", ["job"], {}, SUBSCRIBED, {"unknown"}
    )
    student, retired, unseen = (
        recommendations_df.filter("id < 0").orderBy(F.desc("id")).collect()
    )
    assert (student.best_contact, retired.best_contact) == ("cellular", "telephone")
    assert student.gain == pytest.approx(0.5, abs=0.12)
    assert unseen.best_score is not None and unseen.current_score is None


def test_recommends_low_volume_channel_only_with_enough_samples(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "string(id % 7) AS job",
        "CASE WHEN id < 3 THEN 'kiosk' WHEN id < 803 THEN 'visit' ELSE 'cellular' END AS contact",
        "IF(id < 3 OR pmod(hash(id), 10) < IF(contact = 'visit', 4, 1), 'yes', 'no') AS deposit",
    )
    for customers_df, expected_channel in (
        (df, "visit"),
        (df.filter("contact != 'visit'"), "cellular"),
    ):
        recommendations_df = recommend_channel(
            customers_df, "id", "contact", ["job"], {}, SUBSCRIBED
        )
        assert_rows_equal(
            recommendations_df.select("best_contact").distinct(), [(expected_channel,)]
        )


@pytest.mark.parametrize("menu_bytes", [channels.MENU_BYTES, 200])
def test_channel_scores_match_numpy_reference_without_exploding_rows(
    spark, monkeypatch, menu_bytes
):
    monkeypatch.setattr(channels, "MENU_BYTES", menu_bytes)
    rng, fields = random.Random(3), ["job", "loan"]
    canonical_names = {
        "Mail ": "mail",
        "mail": "mail",
        "Écrit": "Écrit",
        "fax": "fax",
        None: None,
    }
    choices = (
        ["clerk", "cook", None],
        ["yes", "no"],
        list(canonical_names),
        ["yes", "no", None],
    )
    rows = [(i, *map(rng.choice, choices)) for i in range(600)]
    df = spark.createDataFrame(rows, ["id", *fields, "contact", "deposit"]).coalesce(2)
    with executed_plans(spark) as plans:
        recommendations = sorted(
            recommend_channel(df, "id", "contact", fields, {}, SUBSCRIBED).collect()
        )

    pooled_model = logistic.fit(df.filter("contact IS NOT NULL"), fields, SUBSCRIBED)
    rows = sorted(df.withColumn("pooled", pooled_model.score()).collect())
    design = np.array(
        [[1.0, *(r[name] == value for name, value in pooled_model.terms)] for r in rows]
    )
    pooled_scores = np.array([row.pooled for row in rows])
    residuals = np.array([row.deposit == "yes" for row in rows]) - pooled_scores
    prior, scores = channels.PRIOR_RECORDS, {}
    for name in ("mail", "Écrit", "fax"):
        mask = [
            canonical_names[row.contact] == name and row.deposit is not None
            for row in rows
        ]
        ridge = design[mask].T @ design[mask] + prior * np.eye(design.shape[1])
        effects = np.linalg.solve(ridge, residuals[mask] @ design[mask])
        margin = channels.CAUTION * math.sqrt(3 / (sum(mask) + prior))
        scores[name] = pooled_scores + design @ effects - margin
    for row, actual in zip(rows, recommendations, strict=True):
        expected_scores = {name: score[row.id] for name, score in scores.items()}
        assert actual.best_contact == max(expected_scores, key=expected_scores.get)
        assert actual.best_score == pytest.approx(
            max(expected_scores.values()), abs=1e-9
        )
        assert actual.current_score == pytest.approx(
            expected_scores.get(canonical_names[row.contact]), abs=1e-9
        )
    assert plans and not any("Generate" in plan for plan in plans)


def test_every_customer_gets_a_valid_channel(spark, sample_dir):
    recommendations = modelling.best_contact_channel(spark, sample_dir).collect()
    customers = [
        r for r in records(sample_dir) if sum(v is not None for v in r.values()) > 1
    ]
    assert len(recommendations) == len(customers)
    assert {row.best_contact for row in recommendations} == {"cellular", "telephone"}
    assert all(row.gain is None or row.gain >= 0 for row in recommendations)
