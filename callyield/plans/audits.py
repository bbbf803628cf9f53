"""Data quality audits of the stored records, the metric logs and the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from callyield import bank
from callyield.operators import drift, log_audits, record_quality, topic_audits
from callyield.operators.messages import decode
from callyield.plans import sql_parts as sql
from callyield.sources import tables
from callyield.sources.csv_files import SOURCE_FILE
from callyield.sources.line_archive import restore_to_scratch

MIX_FIELDS = ("job", "marital", "education", "housing", "contact")
DRIFT_FIELDS = (*MIX_FIELDS, "deposit")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored field: null and distinct counts, most frequent value and numeric range."""
    return record_quality.profile_columns(
        tables.history(spark, data_dir), bank.STORED_RECORD_SCHEMA.names
    )


def _column_profile_sql(field: StructField) -> str:
    name = field.name
    numeric_sql = name if field.dataType == IntegerType() else "CAST(NULL AS INTEGER)"
    top_value_sql = f"""FROM bank_records WHERE {name} IS NOT NULL
        GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"""
    return f"""
    SELECT '{name}' AS field, count(*) - count({name}) AS n_null,
        count(DISTINCT {name}) AS n_distinct,
        (SELECT CAST({name} AS VARCHAR) {top_value_sql}) AS top_value,
        coalesce((SELECT count(*) {top_value_sql}), 0) AS top_count,
        min({numeric_sql}) AS min_value, max({numeric_sql}) AS max_value, avg({numeric_sql}) AS mean_value,
        median(CAST({numeric_sql} AS DOUBLE)) AS median_value
    FROM bank_records"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    map(_column_profile_sql, bank.STORED_RECORD_SCHEMA)
)


def record_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored records that fail validation, such as outcomes that reports silently ignore."""
    records_df = tables.history(spark, data_dir)
    return record_quality.find_violations(
        records_df, "record_id", bank.rule_violations()
    )


RECORD_RULE_VIOLATIONS_SQL = f"""
    SELECT * FROM (
        SELECT record_id, unnest([
            IF({sql.EMPTY_RECORD}, 'empty', NULL),
            IF(deposit NOT IN ('yes', 'no'), 'bad_outcome', NULL),
            IF(in_default NOT IN ('yes', 'no') OR housing NOT IN ('yes', 'no')
                OR loan NOT IN ('yes', 'no'), 'bad_flag', NULL),
            IF(age < 18 OR age > 120, 'bad_age', NULL),
            IF(call_month NOT IN {bank.MONTHS}, 'bad_month', NULL),
            IF(call_day < 1 OR call_day > CASE WHEN call_month = 'feb' THEN 29
                WHEN call_month IN ('apr', 'jun', 'sep', 'nov') THEN 30
                ELSE 31 END, 'bad_day', NULL),
            IF(duration < 0 OR previous < 0 OR campaign < 1 OR pdays < -1, 'bad_count', NULL)
        ]) AS rule FROM bank_records)
    WHERE rule IS NOT NULL"""


def reconcile_export_with_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each exported file with the history, counting stored, missing and surplus rows."""
    export = restore_to_scratch(tables.read_archived_lines(spark, data_dir))
    source_df = export.read(bank.STORED_RECORD_SCHEMA, with_source=True)
    report_df = record_quality.reconcile(
        source_df, tables.history(spark, data_dir), SOURCE_FILE
    )
    return report_df.withColumnRenamed(SOURCE_FILE, "file_id")


RECONCILE_EXPORT_WITH_RECORDS_SQL = f"""
    WITH {sql.EXPORT},
    sent AS (
        SELECT file_id, json_array({sql.WIRE_COLUMNS}) AS record,
            row_number() OVER (PARTITION BY record ORDER BY file_id, line_no) AS copy,
            count(*) OVER (PARTITION BY record) AS copies
        FROM export),
    stored AS (
        SELECT json_array({sql.STORED_COLUMNS}) AS record, count(*) AS n
        FROM bank_records GROUP BY record)
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (copy <= n) AS n_stored,
        n_lines - n_stored AS n_missing,
        CAST(sum(IF(copy = 1 AND n > copies, n - copies, 0)) AS BIGINT) AS n_surplus
    FROM sent LEFT JOIN stored USING (record) GROUP BY file_id"""


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's population stability index (PSI) between the history and the topic."""
    live_df = decode(
        tables.read_topic_capture(spark, data_dir), bank.record_subschema(*DRIFT_FIELDS)
    )
    return drift.population_stability(
        tables.history(spark, data_dir), live_df, DRIFT_FIELDS
    )


POPULATION_DRIFT_SQL = f"""
    WITH {sql.MESSAGES},
    counts AS (
        SELECT field, label, count(*) FILTER (NOT live) AS stored, count(*) FILTER (live) AS arrived
        FROM ({sql.unpivot_fields("bank_records", DRIFT_FIELDS, "false AS live")}
            UNION ALL {sql.unpivot_fields("messages", DRIFT_FIELDS, "true")})
        GROUP BY ALL),
    shares AS (
        SELECT *, CAST(stored + 0.5 AS DOUBLE) / sum(stored + 0.5) OVER (PARTITION BY field) AS a,
            CAST(arrived + 0.5 AS DOUBLE) / sum(arrived + 0.5) OVER (PARTITION BY field) AS b
        FROM counts)
    SELECT field, count(a) AS n_values, count(*) FILTER (stored = 0) AS n_new,
        coalesce(sum((a - b) * ln(a / b)), 0) AS psi
    FROM (SELECT unnest({list(DRIFT_FIELDS)}) AS field) LEFT JOIN shares USING (field)
    GROUP BY field"""


def rate_shift_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the rate change from the history to the topic into mix and rate effects."""
    live_df = decode(
        tables.read_topic_capture(spark, data_dir), bank.record_subschema(*DRIFT_FIELDS)
    )
    return drift.decompose_rate_shift(
        tables.history(spark, data_dir), live_df, MIX_FIELDS, bank.SUBSCRIBED
    )


def _shares_and_rates_sql(table: str) -> str:
    return f"""
    SELECT field, label, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
        {sql.YES} / count(*) AS rate
    FROM ({sql.unpivot_fields(table, MIX_FIELDS)}) WHERE deposit IN ('yes', 'no') GROUP BY field, label"""


RATE_SHIFT_BY_FIELD_SQL = f"""
    WITH {sql.MESSAGES},
    effects AS (
        SELECT coalesce(a.field, b.field) AS field,
            fsum(a.share * a.rate) AS rate_before, fsum(b.share * b.rate) AS rate_after,
            coalesce(fsum((b.rate - a.rate) * (a.share + b.share) / 2), 0) AS own_rates
        FROM ({_shares_and_rates_sql("bank_records")}) AS a
        FULL JOIN ({_shares_and_rates_sql("messages")}) AS b
            ON a.field = b.field AND a.label IS NOT DISTINCT FROM b.label
        GROUP BY 1)
    SELECT field, rate_before, rate_after, rate_after - rate_before - own_rates AS mix_effect,
        IF(mix_effect IS NULL, NULL, own_rates) AS rate_effect
    FROM effects"""


def log_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the five metric logs agree for each batch, to detect partial or duplicate writes."""
    measures_by_metric = {
        bank.BY_JOB: {"job_yes": F.col("nb_depots")},
        bank.BY_MARITAL: {"marital_yes": F.col("nb_depots")},
        bank.BY_EDUCATION: {"education_yes": F.col("nb_depots")},
        bank.BY_CONTACT: {
            "contact_yes": F.col("yes_count"),
            "contact_rows": F.col("total"),
        },
        bank.BY_HOUSING: {
            "housing_yes": F.when(bank.SUBSCRIBED.is_positive, F.col("nb")),
            "housing_rows": F.col("nb"),
        },
    }
    logs = tables.logs(spark, data_dir)
    batches_df = log_audits.summarise_batches(
        [(logs[metric], measures) for metric, measures in measures_by_metric.items()]
    )
    positive_cols = [
        "job_yes",
        "marital_yes",
        "education_yes",
        "contact_yes",
        "housing_yes",
    ]
    is_consistent = (F.least(*positive_cols) == F.greatest(*positive_cols)) & F.expr(
        "contact_rows = housing_rows"
    )
    output_cols = [
        "batch_id",
        "n_repeats",
        *positive_cols,
        "contact_rows",
        "housing_rows",
    ]
    return batches_df.select(*output_cols, is_consistent.alias("is_consistent"))


LOG_CONSISTENCY_AUDIT_SQL = f"""
    WITH {sql.LOG_ROWS}
    SELECT batch_id, CAST(sum(copies - 1) AS BIGINT) AS n_repeats,
        CAST(sum(IF(log_name = 'job_log', n, 0)) AS BIGINT) AS job_yes,
        CAST(sum(IF(log_name = 'marital_log', n, 0)) AS BIGINT) AS marital_yes,
        CAST(sum(IF(log_name = 'education_log', n, 0)) AS BIGINT) AS education_yes,
        CAST(sum(IF(log_name = 'contact_log', yes_count, 0)) AS BIGINT) AS contact_yes,
        CAST(sum(IF(log_name = 'housing_log' AND deposit = 'yes', n, 0)) AS BIGINT) AS housing_yes,
        CAST(sum(IF(log_name = 'contact_log', n, 0)) AS BIGINT) AS contact_rows,
        CAST(sum(IF(log_name = 'housing_log', n, 0)) AS BIGINT) AS housing_rows,
        job_yes = marital_yes AND job_yes = education_yes AND job_yes = contact_yes
            AND job_yes = housing_yes AND contact_rows = housing_rows AS is_consistent
    FROM (SELECT *, count(*) AS copies FROM log_rows GROUP BY ALL) GROUP BY batch_id"""


def running_rate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's cumulative subscription rate after every micro-batch."""
    return log_audits.running_rate(
        tables.log(spark, data_dir, bank.BY_CONTACT), "contact"
    )


RUNNING_RATE_BY_BATCH_SQL = """
    SELECT contact, batch_id, CAST(sum(total) OVER so_far AS BIGINT) AS running_total,
        CAST(sum(yes_count) OVER so_far AS BIGINT) AS running_yes,
        running_yes / nullif(running_total, 0) AS running_rate
    FROM (SELECT DISTINCT * FROM contact_log)
    WINDOW so_far AS (PARTITION BY contact ORDER BY batch_id)"""


def batch_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all micro-batches, flagging rates over 3 standard deviations from the previous 20."""
    return log_audits.rate_alerts(tables.log(spark, data_dir, bank.BY_CONTACT))


BATCH_RATE_ALERTS_SQL = """
    SELECT *, sum(yes_count) OVER earlier / nullif(sum(total) OVER earlier, 0) AS baseline_rate,
        total * baseline_rate AS expected_yes,
        coalesce((yes_count - expected_yes) ** 2 > 9 * expected_yes * (1 - baseline_rate), false)
            AS is_alert
    FROM (
        SELECT batch_id, CAST(sum(total) AS BIGINT) AS total,
            CAST(sum(yes_count) AS BIGINT) AS yes_count
        FROM (SELECT DISTINCT * FROM contact_log) GROUP BY batch_id)
    WINDOW earlier AS (ORDER BY batch_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)"""


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets that the ingest job silently skips."""
    return topic_audits.find_offset_gaps(tables.read_topic_capture(spark, data_dir))


OFFSET_GAP_AUDIT_SQL = """
    SELECT msg_partition,
        lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_missing,
        msg_offset - 1 AS last_missing, msg_offset - first_missing AS n_missing
    FROM topic_messages QUALIFY n_missing > 0"""


def out_of_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-time lateness per partition to help choose a watermark delay."""
    report_df = topic_audits.measure_lateness(
        tables.read_topic_capture(spark, data_dir), allowed=timedelta(hours=2)
    )
    return report_df.withColumnRenamed("n_too_late", "n_over_two_hours")


OUT_OF_ORDER_AUDIT_SQL = """
    SELECT msg_partition, count(*) AS n_messages, count(*) FILTER (lag > 0) AS n_behind,
        count(*) FILTER (lag > 7200000000) AS n_over_two_hours, max(lag) AS max_lag_micros
    FROM (
        SELECT msg_partition,
            max(sent) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - sent AS lag
        FROM (
            SELECT DISTINCT msg_partition, msg_offset, epoch_us(msg_ts) AS sent
            FROM topic_messages))
    GROUP BY msg_partition"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the field names and JSON types that producers send against the record schema."""
    return topic_audits.detect_schema_drift(
        tables.read_topic_capture(spark, data_dir), bank.RECORD_SCHEMA
    )


MESSAGE_SCHEMA_DRIFT_SQL = f"""
    WITH {sql.MESSAGES}, {sql.MEMBERS}
    SELECT field, json_type, count(*) AS n_messages, min(append_ts) AS first_seen,
        max(append_ts) AS last_seen, status
    FROM members GROUP BY ALL"""
