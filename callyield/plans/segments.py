"""Subscription analysis by customer segment, extending the dashboard to all historical fields."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield import bank
from callyield.functions.clock import utc_date
from callyield.operators import segments
from callyield.operators.messages import decode
from callyield.operators.metrics import filter_positives
from callyield.operators.peers import (
    filter_above_peer_percentile,
    approximate_quantiles,
)
from callyield.operators.reach import build_daily_sketches, estimate_cumulative_reach
from callyield.operators.reports import wide_crosstab
from callyield.operators.sampling import stratified_sample
from callyield.operators.spellings import group_spelling_variants
from callyield.plans import sql_parts as sql
from callyield.sources import tables
from callyield.storage.scratch import materialize

DASHBOARD_DIMENSIONS = ("job", "marital", "education", "contact", "housing")
NUMERIC_FIELDS = ("age", "balance", "duration")
PROFILE_FIELDS = ("age", "job", "marital", "education", "balance")


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subscription count, share, rate and lift for each value of each text field."""
    records = tables.history(spark, data_dir)
    return segments.lift_by_value(records, bank.TEXT_FIELDS, bank.SUBSCRIBED)


SEGMENT_LIFT_SQL = f"""
    SELECT *, yes_count / nullif(sum(yes_count) OVER everyone, 0) AS share,
        yes_rate / nullif(sum(yes_count) OVER everyone / sum(total) OVER everyone, 0) AS lift
    FROM (
        SELECT field, label, {sql.RATES}
        FROM ({sql.unpivot_fields("bank_records", bank.TEXT_FIELDS)}) GROUP BY field, label)
    WINDOW everyone AS (PARTITION BY field)"""


def outcome_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each text field's association with subscribing, to select dashboard dimensions."""
    return segments.measure_association(
        tables.history(spark, data_dir), bank.TEXT_FIELDS, bank.SUBSCRIBED
    )


OUTCOME_ASSOCIATION_SQL = f"""
    WITH cells AS (
        SELECT *, total * sum(yes_count) OVER everyone / sum(total) OVER everyone AS expected
        FROM ({SEGMENT_LIFT_SQL}) WINDOW everyone AS (PARTITION BY field))
    SELECT field, count(total) AS n_values,
        sum((yes_count - expected) ** 2 / nullif(expected, 0)
            + (yes_count - expected) ** 2 / nullif(total - expected, 0)) AS chi_square,
        sqrt(chi_square / sum(total)) AS cramers_v
    FROM (SELECT unnest({list(bank.TEXT_FIELDS)}) AS field) LEFT JOIN cells USING (field)
    GROUP BY field"""


def conversion_cube(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Materialize a cube of the five dashboard dimensions so drill-downs avoid the raw table."""
    records = tables.history(spark, data_dir)
    return materialize(
        segments.rate_cube(records, DASHBOARD_DIMENSIONS, bank.SUBSCRIBED), keep
    )


_DIMENSIONS = ", ".join(DASHBOARD_DIMENSIONS)
CONVERSION_CUBE_SQL = f"""
    SELECT CAST(grouping({_DIMENSIONS}) AS INTEGER) AS rolled_up, {_DIMENSIONS}, {sql.RATES}
    FROM bank_records GROUP BY CUBE ({_DIMENSIONS}) HAVING count(*) > 0"""


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 best-converting segments by Wilson lower bound, penalizing small samples."""
    dimensions = ["job", "marital", "education", "contact"]
    return segments.best_segments(
        tables.history(spark, data_dir), dimensions, bank.SUBSCRIBED
    )


TOP_SEGMENTS_SQL = f"""
    WITH scored AS (
        SELECT job, marital, education, contact, {sql.RATES},
            (yes_rate + 1.96 ** 2 / (2 * total)
                - 1.96 * sqrt(yes_rate * (1 - yes_rate) / total + 1.96 ** 2 / (4 * total ** 2)))
                / (1 + 1.96 ** 2 / total) AS rate_floor
        FROM bank_records WHERE job || marital || education || contact IS NOT NULL
        GROUP BY job, marital, education, contact HAVING yes_count > 0)
    SELECT CAST(row_number() OVER best_first AS INTEGER) AS sort_pos, * EXCLUDE (yes_rate)
    FROM scored WINDOW best_first AS (ORDER BY rate_floor DESC, job, marital, education, contact)
    QUALIFY sort_pos <= 50"""


def job_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot subscription counts per job by call month, with unknown months in ``n_other``."""
    subscribers = filter_positives(tables.history(spark, data_dir), bank.SUBSCRIBED)
    month_columns = {month: f"n_{month}" for month in bank.MONTHS}
    return wide_crosstab(
        subscribers, "job", "call_month", F.lit(1), month_columns, "n_other"
    )


JOB_MONTH_PIVOT_SQL = f"""
    SELECT job,
        {", ".join(f"count(*) FILTER (call_month = '{m}') AS n_{m}" for m in bank.MONTHS)},
        count(*) - count(*) FILTER (call_month IN {bank.MONTHS}) AS n_other
    FROM bank_records WHERE deposit = 'yes' GROUP BY job"""


def monthly_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, previous-month and year-to-date subscription rates for each channel."""
    records = tables.history(spark, data_dir)
    return segments.calendar_trend(
        records, "contact", "call_month", bank.MONTHS, bank.SUBSCRIBED
    )


MONTHLY_RATE_TREND_SQL = f"""
    SELECT *,
        IF(lag(month_no) OVER year = month_no - 1, lag(yes_rate) OVER year, NULL) AS previous_rate,
        sum(yes_count) OVER year / sum(total) OVER year AS ytd_rate
    FROM (
        SELECT contact, list_position({list(bank.MONTHS)}, call_month) AS month_no, {sql.RATES}
        FROM bank_records WHERE call_month IN {bank.MONTHS} GROUP BY 1, 2)
    WINDOW year AS (PARTITION BY contact ORDER BY month_no)"""


def rate_by_numeric_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription rate by exact decile of age, balance and call duration."""
    return segments.rate_by_decile(
        tables.history(spark, data_dir), NUMERIC_FIELDS, bank.SUBSCRIBED
    )


RATE_BY_NUMERIC_DECILE_SQL = f"""
    SELECT field, CAST(IF(label IS NULL, 0, 1 + 10 * smaller // n) AS INTEGER) AS decile,
        min(label) AS min_value, max(label) AS max_value, {sql.RATES}
    FROM (
        SELECT *, rank() OVER (PARTITION BY field ORDER BY label NULLS LAST) - 1 AS smaller,
            count(label) OVER (PARTITION BY field) AS n
        FROM ({sql.unpivot_fields("bank_records", NUMERIC_FIELDS)}))
    GROUP BY 1, 2"""


def contact_attempt_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative subscription share and call volume for each per-customer call limit."""
    records = tables.history(spark, data_dir)
    return segments.evaluate_attempt_limits(records, "campaign", bank.SUBSCRIBED)


CONTACT_ATTEMPT_RETURNS_SQL = f"""
    WITH levels AS (SELECT campaign, {sql.RATES} FROM bank_records WHERE campaign >= 1 GROUP BY 1)
    SELECT *,
        sum(yes_count) OVER (ORDER BY campaign) / nullif(sum(yes_count) OVER (), 0) AS kept_share,
        (SELECT CAST(sum(total * least(campaign, own.campaign)) AS BIGINT) FROM levels)
            AS calls_at_limit
    FROM levels AS own"""


def mix_adjusted_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's subscription rate, adjusted for job, education and home loan mix."""
    records = tables.history(spark, data_dir)
    strata = ["job", "education", "housing"]
    return segments.mix_adjusted_rate(records, "contact", strata, bank.SUBSCRIBED)


MIX_ADJUSTED_CONTACT_RATE_SQL = f"""
    SELECT contact, {sql.COUNTS}, fsum(stratum_rate) AS expected_yes,
        yes_count / nullif(expected_yes, 0) * any_value(overall_rate) AS adjusted_rate
    FROM (
        SELECT contact, deposit, IF(deposit = 'yes', 1, 0) AS won, avg(won) OVER () AS overall_rate,
            avg(won) OVER (PARTITION BY job, education, housing) AS stratum_rate
        FROM bank_records)
    GROUP BY contact"""


def high_balance_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who declined and whose balance is in the top decile for their job."""
    records = tables.history(spark, data_dir).select(
        "record_id", "job", "balance", "deposit"
    )
    declined = bank.SUBSCRIBED.is_negative
    return filter_above_peer_percentile(
        records, "job", "balance", Fraction(9, 10), declined
    ).drop("deposit")


HIGH_BALANCE_PROSPECTS_SQL = """
    SELECT record_id, job, balance, rank() OVER (PARTITION BY job ORDER BY balance) - 1 AS n_below,
        count(*) OVER (PARTITION BY job) AS n_peers
    FROM bank_records WHERE job IS NOT NULL AND balance IS NOT NULL
    QUALIFY deposit = 'no' AND 10 * n_below >= 9 * n_peers"""


def job_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each job title to its canonical spelling so that typos are not ranked separately."""
    groups = group_spelling_variants(
        tables.history(spark, data_dir), "job", bank.SUBSCRIBED
    )
    return groups.toDF("job", "n_records", "main_job", "group_depots")


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate balance quartiles by job and subscription status."""
    group_columns = ["job", bank.SUBSCRIBED.is_positive.alias("subscribed")]
    return approximate_quantiles(
        tables.history(spark, data_dir), group_columns, "balance"
    )


def approx_daily_reach(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct customer profiles from materialized daily sketches."""
    messages = tables.read_topic_capture(spark, data_dir).withColumn(
        "msg_date", utc_date("msg_ts")
    )
    profiles = decode(
        messages, bank.record_subschema(*PROFILE_FIELDS), keep=["msg_date"]
    )
    sketches = materialize(
        build_daily_sketches(profiles, "msg_date", PROFILE_FIELDS), keep
    )
    return estimate_cumulative_reach(sketches, "msg_date")


def sampled_rate_preview(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write a weighted sample of 1000 records per channel, small enough for a dashboard to load."""
    sample = stratified_sample(tables.history(spark, data_dir), "contact", "record_id")
    return materialize(sample, keep).select(
        "record_id", "contact", "job", "deposit", "weight"
    )
