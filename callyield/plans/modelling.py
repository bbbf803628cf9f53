"""Models fitted on historical records to identify subscription drivers and prioritise calls."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield import bank
from callyield.bank import BIN_EDGES, PRE_CALL_FEATURES, SEGMENT_FIELDS, SUBSCRIBED
from callyield.functions.numbers import signed_log
from callyield.models import logistic, propensity
from callyield.models.channels import recommend_channel
from callyield.models.clusters import cluster_records
from callyield.models.oddities import find_anomalous_pairs
from callyield.models.raking import rake
from callyield.models.response import fit_response_curve
from callyield.models.shrinkage import smoothed_rates
from callyield.models.targeting import mine_frequent_patterns, select_target_segments
from callyield.models.tree import fit_decision_tree
from callyield.models.trials import estimate_treatment_effects
from callyield.operators.messages import decode
from callyield.operators.shapes import all_null
from callyield.plans import sql_parts as sql
from callyield.sources import tables
from callyield.storage.scratch import materialize

logger = logging.getLogger(__name__)

RAKING_FIELDS = ("marital", "education", "housing")

# Values of the contact field that cannot be recommended.
NO_REAL_CHANNEL = ("unknown", "null", "")

# Lower bin edges for call duration in seconds. A duration of zero means an unanswered call.
DURATION_BANDS = (1, 60, 180, 600)


def subscriber_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patterns with at least 2% support among subscribers, with their rate and lift."""
    return mine_frequent_patterns(
        tables.history(spark, data_dir), SEGMENT_FIELDS, SUBSCRIBED
    )


SUBSCRIBER_RULES_SQL = f"""
    WITH everyone AS (SELECT {sql.RATES} FROM bank_records)
    SELECT {", ".join(SEGMENT_FIELDS)}, {sql.RATES},
        {sql.YES} / count(*) / (SELECT yes_rate FROM everyone) AS lift
    FROM bank_records GROUP BY CUBE ({", ".join(SEGMENT_FIELDS)})
    HAVING {sql.YES} > 0 AND 50 * {sql.YES} >= (SELECT yes_count FROM everyone)
        AND coalesce({", ".join(SEGMENT_FIELDS)}) IS NOT NULL
        AND {" AND ".join(f"(grouping({f}) = 1 OR {f} IS NOT NULL)" for f in SEGMENT_FIELDS)}"""


def segment_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth four that separates subscribers from other customers."""
    return fit_decision_tree(
        tables.history(spark, data_dir), SEGMENT_FIELDS, SUBSCRIBED
    )


def greedy_target_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten ranked segments, scoring each on the customers not yet covered."""
    return select_target_segments(
        tables.history(spark, data_dir), SEGMENT_FIELDS, SUBSCRIBED
    )


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight historical records to the topic's marginal distributions so rates are comparable."""
    topic_records = decode(
        tables.read_topic_capture(spark, data_dir),
        bank.record_subschema(*RAKING_FIELDS),
    )
    return rake(tables.history(spark, data_dir), topic_records, RAKING_FIELDS)


def propensity_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature value's subscription odds ratio, controlling for the other features."""
    return propensity.odds_ratios(
        tables.history(spark, data_dir), SEGMENT_FIELDS, SUBSCRIBED
    )


def propensity_field_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-column feature importance by refitting the model without each field."""
    return propensity.field_importance(
        tables.history(spark, data_dir), SEGMENT_FIELDS, SUBSCRIBED
    )


def _out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    records = tables.history(spark, data_dir)
    return propensity.out_of_fold_scores(
        records, "record_id", PRE_CALL_FEATURES, BIN_EDGES, SUBSCRIBED
    )


def propensity_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for labelled records and log each fold's ROC AUC."""
    scores = materialize(_out_of_fold_scores(spark, data_dir))
    for fold in sorted(propensity.roc_area(scores, ["fold"]).collect()):
        logger.info(
            "fold %d: ROC area %s over %d records", fold.fold, fold.roc_area, fold.total
        )
    return scores.withColumnRenamed("won", "subscribed")


def propensity_fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the propensity model's ROC AUC for each cross-validation fold."""
    return propensity.roc_area(_out_of_fold_scores(spark, data_dir), ["fold"])


def propensity_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of subscriptions by score decile, from the highest decile."""
    return propensity.compute_decile_gains(_out_of_fold_scores(spark, data_dir))


def pending_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers with a pending outcome by predicted subscription probability."""
    records = tables.history(spark, data_dir)
    model = logistic.fit(records, PRE_CALL_FEATURES, SUBSCRIBED, BIN_EDGES)
    pending = records.filter(
        SUBSCRIBED.is_open & ~all_null(bank.STORED_RECORD_SCHEMA.names)
    )
    return propensity.build_call_list(pending, "record_id", model)


def best_contact_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's highest-propensity channel and the expected uplift from switching."""
    customers = tables.history(spark, data_dir).filter(
        ~all_null(bank.STORED_RECORD_SCHEMA.names)
    )
    return recommend_channel(
        customers,
        "record_id",
        "contact",
        PRE_CALL_FEATURES,
        BIN_EDGES,
        SUBSCRIBED,
        NO_REAL_CHANNEL,
    )


def unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records for review that contain two individually valid values that rarely co-occur."""
    records = bank.nullify_out_of_range(tables.history(spark, data_dir))
    bin_edges = {**BIN_EDGES, "duration": DURATION_BANDS}
    return find_anomalous_pairs(
        records, "record_id", bank.STORED_RECORD_SCHEMA.names, bin_edges
    )


def channel_trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's treatment effect in the randomised trial, overall and per segment."""
    segments = ("job", "marital", "education", "housing")
    return estimate_treatment_effects(
        tables.read_trial_records(spark, data_dir),
        "contact",
        "cellular",
        segments,
        SUBSCRIBED,
    )


def smoothed_job_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the subscription rate per job, shrinking small samples toward the overall rate."""
    return smoothed_rates(tables.history(spark, data_dir), "job", SUBSCRIBED)


def duration_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing (isotonic) curve of subscription probability against call duration."""
    valid_records = tables.history(spark, data_dir).filter("duration >= 0")
    return fit_response_curve(valid_records, "duration", SUBSCRIBED)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight clusters on age, balance and call duration and return their subscription rates."""
    records = tables.history(spark, data_dir).filter(
        F.col("age").between(*bank.AGE_RANGE)
    )
    features = {
        "age": F.col("age"),
        "balance": signed_log(F.col("balance")),
        "duration": signed_log(F.col("duration")),
    }
    return cluster_records(
        records.dropna(subset=list(features)), "record_id", features, SUBSCRIBED
    )
