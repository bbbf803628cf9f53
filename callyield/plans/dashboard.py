"""Queries for the full dashboard and its individual metrics, from stored records or metric logs."""

from pyspark.sql import DataFrame, SparkSession

from callyield import bank
from callyield.jobs.report import build_dashboard
from callyield.operators.metrics import Metric, filter_positives, volume
from callyield.operators.reports import (
    pareto_summary,
    with_rank,
    wide_crosstab,
    with_share,
)
from callyield.plans import sql_parts as sql
from callyield.sources import tables


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dashboard: volume, job ranking, two shares, channel rates and a crosstab."""
    return build_dashboard(
        tables.history(spark, data_dir), tables.logs(spark, data_dir)
    )


DASHBOARD_REPORT_SQL = f"""
    WITH {sql.LOG_ROWS}, raw AS (FROM bank_records),
    totals AS (
        SELECT table_name, label, deposit, CAST(sum(n) AS BIGINT) AS n, sum(yes_count) AS yes_count
        FROM log_rows GROUP BY ALL)
    {sql.FIGURES}"""


def total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored record count, as a number and as a label with thousands separators."""
    return volume(tables.history(spark, data_dir))


TOTAL_ROWS_SQL = """
    SELECT count(*) AS total_rows, format('{:,}', count(*)) AS total_label FROM bank_records"""


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of customers who subscribed."""
    return filter_positives(tables.history(spark, data_dir), bank.SUBSCRIBED)


FILTER_POSITIVE_SQL = "SELECT * FROM bank_records WHERE deposit = 'yes'"


def deposit_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions by job in the stored records."""
    return bank.BY_JOB.of(tables.history(spark, data_dir))


DEPOSIT_BY_JOB_SQL = (
    f"SELECT job, count(*) AS nb_depots FROM ({FILTER_POSITIVE_SQL}) GROUP BY 1"
)


def deposit_by_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions by marital status in the stored records."""
    return bank.BY_MARITAL.of(tables.history(spark, data_dir))


DEPOSIT_BY_MARITAL_SQL = f"""
    SELECT marital, count(*) AS nb_depots FROM ({FILTER_POSITIVE_SQL}) GROUP BY 1"""


def deposit_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions by education level in the stored records."""
    return bank.BY_EDUCATION.of(tables.history(spark, data_dir))


DEPOSIT_BY_EDUCATION_SQL = f"""
    SELECT education, count(*) AS nb_depots FROM ({FILTER_POSITIVE_SQL}) GROUP BY 1"""


def yes_rate_by_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription rate of each contact channel from the stored records."""
    return bank.BY_CONTACT.of(tables.history(spark, data_dir))


YES_RATE_BY_CONTACT_SQL = (
    f"SELECT contact, {sql.RATES} FROM bank_records GROUP BY contact"
)


def deposit_by_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records by housing loan flag and outcome."""
    return bank.BY_HOUSING.of(tables.history(spark, data_dir))


DEPOSIT_BY_HOUSING_SQL = (
    "SELECT housing, deposit, count(*) AS nb FROM bank_records GROUP BY ALL"
)


def _merge_metric_log(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    return metric.merge(tables.log(spark, data_dir, metric))


def _merge_log_sql(field: str) -> str:
    return f"""
    SELECT {field}, CAST(sum(nb_depots) AS BIGINT) AS nb_depots FROM {field}_log GROUP BY 1"""


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the housing log's per-batch record counts by housing loan flag and outcome."""
    return _merge_metric_log(spark, data_dir, bank.BY_HOUSING)


MERGE_PARTIALS_SQL = """
    SELECT housing, deposit, CAST(sum(nb) AS BIGINT) AS nb FROM housing_log GROUP BY ALL"""


def merged_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's rate across the contact log as total positives / total records."""
    return _merge_metric_log(spark, data_dir, bank.BY_CONTACT)


MERGED_RATE_SQL = """
    SELECT contact, CAST(sum(total) AS BIGINT) AS total,
        CAST(sum(yes_count) AS BIGINT) AS yes_count,
        sum(yes_count) / nullif(sum(total), 0) AS yes_rate
    FROM contact_log GROUP BY contact"""


def marital_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of logged subscriptions by marital status."""
    return with_share(_merge_metric_log(spark, data_dir, bank.BY_MARITAL), "nb_depots")


MARITAL_SHARE_SQL = f"""
    SELECT *, nb_depots / nullif(sum(nb_depots) OVER (), 0) AS share
    FROM ({_merge_log_sql("marital")})"""


def education_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of logged subscriptions by education level."""
    return with_share(
        _merge_metric_log(spark, data_dir, bank.BY_EDUCATION), "nb_depots"
    )


EDUCATION_SHARE_SQL = f"""
    SELECT *, nb_depots / nullif(sum(nb_depots) OVER (), 0) AS share
    FROM ({_merge_log_sql("education")})"""


def job_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all jobs by their logged subscriptions."""
    return with_rank(
        _merge_metric_log(spark, data_dir, bank.BY_JOB), "job", "nb_depots"
    )


JOB_RANKING_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY nb_depots DESC, job NULLS FIRST) AS sort_pos
    FROM ({_merge_log_sql("job")})"""


def job_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top jobs that account for 80% of subscriptions, plus one row for the long tail."""
    pareto_df = pareto_summary(
        _merge_metric_log(spark, data_dir, bank.BY_JOB), "job", "nb_depots"
    )
    return pareto_df.withColumnRenamed("n_groups", "n_jobs")


JOB_PARETO_SQL = f"""
    WITH ranked AS (
        SELECT *, sum(nb_depots) OVER (ORDER BY sort_pos) AS so_far, sum(nb_depots) OVER () AS whole
        FROM ({JOB_RANKING_SQL})),
    marked AS (
        SELECT *,
            sort_pos > (SELECT min(sort_pos) FROM ranked WHERE 5 * so_far >= 4 * whole) AS is_tail
        FROM ranked),
    bars AS (
        SELECT min(sort_pos) AS sort_pos, IF(is_tail, NULL, job) AS job, is_tail,
            count(*) AS n_jobs, CAST(sum(nb_depots) AS BIGINT) AS nb_depots
        FROM marked GROUP BY 2, 3)
    SELECT *, nb_depots / nullif(sum(nb_depots) OVER (), 0) AS share,
        sum(nb_depots) OVER (ORDER BY sort_pos) / nullif(sum(nb_depots) OVER (), 0) AS running_share
    FROM bars"""


def housing_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the housing log to one row per housing loan flag, with columns no, yes and other."""
    log_df = tables.log(spark, data_dir, bank.BY_HOUSING).dropna(
        subset=["housing", "deposit"]
    )
    return wide_crosstab(
        log_df, "housing", "deposit", "nb", {"no": "no", "yes": "yes"}, "other"
    )


HOUSING_PIVOT_SQL = """
    SELECT housing, CAST(sum(IF(deposit = 'no', nb, 0)) AS BIGINT) AS "no",
        CAST(sum(IF(deposit = 'yes', nb, 0)) AS BIGINT) AS "yes",
        CAST(sum(IF(deposit NOT IN ('no', 'yes'), nb, 0)) AS BIGINT) AS other
    FROM housing_log WHERE housing IS NOT NULL AND deposit IS NOT NULL GROUP BY housing"""
