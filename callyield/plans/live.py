"""Live views of the topic, each built by replaying captured messages through a streaming job."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callyield.jobs.train import train_message_model
from callyield.operators.topic_audits import MESSAGE_ID
from callyield.plans import sql_parts as sql
from callyield.sources import tables
from callyield.sources.backlog import Backlog
from callyield.storage.scratch import scratch_path
from callyield.streaming import bank_views
from callyield.streaming.job import LiveView


def _replay(
    spark: SparkSession,
    data_dir: str,
    view_of: Callable[[DataFrame, str], LiveView],
    envelope: Sequence[str] = (),
) -> DataFrame:
    """Stream ``value`` and ``envelope`` columns to a view, in ``append_ts`` order if included."""
    messages = tables.read_topic_capture(spark, data_dir).select(*envelope, "value")
    backlog = Backlog.of_rows(
        messages, "append_ts" if "append_ts" in envelope else None
    )
    view = view_of(backlog.stream, scratch_path(spark, "view"))
    backlog.feed(view.catch_up)
    return view.result()


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running subscription rate per channel as messages arrive."""
    return _replay(spark, data_dir, bank_views.channel_rates)


STREAM_RUNNING_TOTALS_SQL = f"""
    WITH {sql.MESSAGES} SELECT contact, {sql.RATES} FROM messages GROUP BY contact"""


def stream_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five jobs by subscription count for each education level."""
    top_jobs = _replay(spark, data_dir, bank_views.top_jobs)
    return top_jobs.select("education", "sort_pos", "job", "nb_depots")


STREAM_TOP_JOBS_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT education, CAST(row_number() OVER board AS INTEGER) AS sort_pos, job,
        count(*) AS nb_depots
    FROM messages WHERE deposit = 'yes' GROUP BY education, job
    WINDOW board AS (PARTITION BY education ORDER BY count(*) DESC, job NULLS FIRST)
    QUALIFY sort_pos <= 5"""


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each hourly window's counts per channel once, allowing two hours for late data."""
    return _replay(spark, data_dir, bank_views.closed_hours, ["append_ts", "msg_ts"])


def stream_trailing_day_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription rate over 24-hour windows sliding hourly, updated for late data."""
    return _replay(spark, data_dir, bank_views.trailing_day_rate, ["msg_ts"])


STREAM_TRAILING_DAY_RATE_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, {sql.RATES}
    FROM (
        SELECT deposit, date_trunc('hour', msg_ts) - to_hours(unnest(range(24))) AS window_start
        FROM messages)
    GROUP BY window_start"""


def stream_dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages so that each is stored exactly once."""
    deduplicated = _replay(
        spark, data_dir, bank_views.distinct_messages, [*MESSAGE_ID, "msg_ts"]
    )
    return deduplicated.select(*MESSAGE_ID, "msg_ts", "job", "contact", "deposit")


STREAM_DEDUP_REDELIVERIES_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT DISTINCT msg_partition, msg_offset, msg_ts, job, contact, deposit FROM messages"""


def stream_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads that a producer republished at a new offset within ten minutes."""
    return _replay(
        spark, data_dir, bank_views.resent_messages, [*MESSAGE_ID, "append_ts"]
    )


STREAM_RESENT_MESSAGES_SQL = """
    SELECT msg_partition, msg_offset, lag(msg_partition) OVER same AS earlier_partition,
        lag(msg_offset) OVER same AS earlier_offset,
        epoch_us(append_ts) - epoch_us(lag(append_ts) OVER same) AS gap_micros
    FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_value IS NOT NULL)
    WINDOW same AS (PARTITION BY msg_value ORDER BY append_ts, msg_partition, msg_offset)
    QUALIFY gap_micros <= 600000000"""


def stream_publish_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partition into publish bursts and count their messages and subscriptions."""
    return _replay(
        spark, data_dir, bank_views.publish_bursts, ["msg_partition", "append_ts"]
    )


STREAM_PUBLISH_BURSTS_SQL = f"""
    WITH {sql.MESSAGES},
    pauses AS (
        SELECT *,
            append_ts - lag(append_ts) OVER (PARTITION BY msg_partition ORDER BY append_ts) AS pause
        FROM messages),
    numbered AS (
        SELECT *, sum(IF(pause > INTERVAL 30 SECOND, 1, 0))
            OVER (PARTITION BY msg_partition ORDER BY append_ts) AS burst
        FROM pauses)
    SELECT msg_partition, min(append_ts) AS first_ts, max(append_ts) AS last_ts,
        count(*) AS n_messages, {sql.YES} AS yes_count
    FROM numbered GROUP BY msg_partition, burst"""


def stream_actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily subscriptions with those expected from historical rates by job and channel."""
    view_factory = partial(
        bank_views.actual_versus_expected, history=tables.history(spark, data_dir)
    )
    return _replay(spark, data_dir, view_factory, ["msg_ts"])


STREAM_ACTUAL_VS_EXPECTED_SQL = f"""
    WITH {sql.MESSAGES},
    past AS (SELECT job, contact, {sql.YES} / count(*) AS rate FROM bank_records GROUP BY ALL),
    overall AS (SELECT {sql.YES} / greatest(count(*), 1) FROM bank_records)
    SELECT CAST(msg_ts AS DATE) AS msg_date, {sql.COUNTS},
        fsum(coalesce(rate, (FROM overall))) AS expected_yes, count(*) - count(rate) AS n_unseen
    FROM messages LEFT JOIN past
        ON messages.job IS NOT DISTINCT FROM past.job
        AND messages.contact IS NOT DISTINCT FROM past.contact
    GROUP BY 1"""


def stream_job_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a job's subscription count reaches 10, 100, 1000 and so on."""
    return _replay(spark, data_dir, bank_views.job_milestones, ["append_ts"])


STREAM_JOB_MILESTONES_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT job, row_number() OVER (PARTITION BY job ORDER BY append_ts) AS milestone,
        append_ts AS reached_at
    FROM messages WHERE deposit = 'yes' QUALIFY CAST(milestone AS VARCHAR) SIMILAR TO '10+'"""


def approx_frequent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments with at least 0.5% of subscriptions using a fixed-size sketch."""
    segments = _replay(spark, data_dir, bank_views.frequent_segments)
    return segments.withColumnsRenamed({"n": "nb_depots", "n_all": "all_depots"})


def stream_propensity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical records, save it, and score each message as it arrives."""
    model_path = scratch_path(spark, "model")
    train_message_model(tables.history(spark, data_dir), model_path)
    return _replay(
        spark,
        data_dir,
        partial(bank_views.message_scores, model=model_path),
        MESSAGE_ID,
    )


def online_propensity_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an online model, evaluating it on each day's data before updating it with that data."""
    daily_metrics = _replay(spark, data_dir, bank_views.online_model, ["append_ts"])
    return daily_metrics.withColumnRenamed("day", "append_date")


ONLINE_PROPENSITY_UPDATES_SQL = f"""
    WITH {sql.MESSAGES},
    known AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id, CAST(append_ts AS DATE) AS append_date
        FROM messages WHERE deposit IN ('yes', 'no')),
    traits AS (
        SELECT * REPLACE (coalesce('=' || label, 'null') AS label)
        FROM ({sql.unpivot_fields("known", bank_views.BAYES_FIELDS, "id, append_date, deposit")})),
    per_value AS (
        SELECT *, sum(yes_count) OVER so_far - yes_count AS value_won,
            sum(total) OVER so_far - total - value_won AS value_lost
        FROM (SELECT field, label, append_date, {sql.COUNTS} FROM traits GROUP BY ALL)
        WINDOW so_far AS (PARTITION BY field, label ORDER BY append_date)),
    per_field AS (
        SELECT field, append_date, sum(yes_count) OVER so_far - yes_count AS won,
            sum(total) OVER so_far - total - won AS lost, sum(debuts) OVER so_far - debuts AS k
        FROM (
            SELECT field, append_date, sum(total) AS total, sum(yes_count) AS yes_count,
                count(*) FILTER (value_won + value_lost = 0) AS debuts
            FROM per_value GROUP BY ALL)
        WINDOW so_far AS (PARTITION BY field ORDER BY append_date)),
    scored AS (
        SELECT append_date, deposit,
            (won + 1) * product((value_won + 1) / (won + k + 1)) AS yes_weight,
            (lost + 1) * product((value_lost + 1) / (lost + k + 1)) AS no_weight,
            yes_weight / (yes_weight + no_weight) AS score
        FROM traits JOIN per_value USING (field, label, append_date)
            JOIN per_field USING (field, append_date)
        GROUP BY id, append_date, deposit, won, lost)
    SELECT append_date, {sql.COUNTS}, avg(score) AS mean_score,
        -avg(ln(IF(deposit = 'yes', score, 1 - score))) AS log_loss
    FROM scored GROUP BY append_date"""
