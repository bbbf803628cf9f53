"""Live views for the bank campaign. Each takes a message stream and a location for its tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield import bank
from callyield.functions.clock import utc_date
from callyield.models.logistic import LogisticModel
from callyield.operators.messages import decode
from callyield.operators.metrics import Count, filter_positives
from callyield.operators.shapes import all_null
from callyield.operators.topic_audits import MESSAGE_ID
from callyield.streaming.bursts import PublishBursts
from callyield.streaming.event_time import FinalisedHourlyCounts
from callyield.streaming.expectations import ActualVersusExpected
from callyield.streaming.frequent import FrequentSegments
from callyield.streaming.job import AppendOnlyView, LiveView
from callyield.streaming.milestones import MilestoneDetector
from callyield.streaming.online_bayes import OnlineBayes
from callyield.streaming.redeliveries import RedeliveryDeduplicator
from callyield.streaming.resends import ResendDetector
from callyield.streaming.totals import Leaderboard, RunningTotals, TrailingRate

BAYES_FIELDS = ("job", "marital", "education", "housing", "contact", "poutcome")


def channel_rates(messages: DataFrame, location: str) -> LiveView:
    """Track the cumulative subscription rate per contact channel."""
    return RunningTotals(
        _decode_outcome_and_fields(messages, "contact"), location, bank.BY_CONTACT
    )


def top_jobs(messages: DataFrame, location: str) -> LiveView:
    """Rank the top five jobs by subscription count for each education level."""
    metric = Count("top_jobs", ("education", "job"), "nb_depots", only=bank.SUBSCRIBED)
    return Leaderboard(
        _decode_outcome_and_fields(messages, *metric.keys), location, metric
    )


def closed_hours(messages: DataFrame, location: str) -> LiveView:
    """Emit final counts per hour and channel, with a two-hour watermark for late messages."""
    records = _decode_outcome_and_fields(messages, "contact")
    return FinalisedHourlyCounts(
        records, location, "msg_ts", ["contact"], bank.SUBSCRIBED
    )


def trailing_day_rate(messages: DataFrame, location: str) -> LiveView:
    """Track the subscription rate over a 24-hour window sliding hourly, including late data."""
    return TrailingRate(
        _decode_outcome_and_fields(messages), location, "msg_ts", bank.SUBSCRIBED
    )


def distinct_messages(messages: DataFrame, location: str) -> LiveView:
    """Deduplicate redelivered messages into a raw table with one record per message."""
    return RedeliveryDeduplicator(messages, location, bank.RECORD_SCHEMA)


def resent_messages(messages: DataFrame, location: str) -> LiveView:
    """Detect payloads that a producer republished at a new offset within ten minutes."""
    return ResendDetector(messages, location)


def publish_bursts(messages: DataFrame, location: str) -> LiveView:
    """Sessionize each partition's messages into bursts using a 30-second inactivity gap."""
    return PublishBursts(
        _decode_outcome_and_fields(messages), location, bank.SUBSCRIBED
    )


def job_milestones(messages: DataFrame, location: str) -> LiveView:
    """Emit an alert when a job's subscription count reaches 10, 100, 1000 and so on."""
    subscribers = filter_positives(
        _decode_outcome_and_fields(messages, "job"), bank.SUBSCRIBED
    )
    return MilestoneDetector(subscribers, location, "job", "append_ts")


def frequent_segments(messages: DataFrame, location: str) -> LiveView:
    """Find segments with at least 0.5% of subscriptions using a fixed-size summary."""
    segment_cols = ["job", "marital", "education"]
    subscribers = filter_positives(
        _decode_outcome_and_fields(messages, *segment_cols), bank.SUBSCRIBED
    )
    return FrequentSegments(subscribers, location, segment_cols)


def online_model(messages: DataFrame, location: str) -> LiveView:
    """Train an online model, evaluating accuracy on each day's data before training on it."""
    records = _decode_outcome_and_fields(messages, *BAYES_FIELDS)
    return OnlineBayes(
        records, location, utc_date("append_ts"), BAYES_FIELDS, bank.SUBSCRIBED
    )


def actual_versus_expected(
    messages: DataFrame, location: str, history: DataFrame
) -> LiveView:
    """Compare daily subscriptions with a historical baseline stratified by job and channel."""
    strata = ["job", "contact"]
    records = _decode_outcome_and_fields(messages, *strata).withColumn(
        "msg_date", utc_date("msg_ts")
    )
    return ActualVersusExpected(
        records, location, history, "msg_date", strata, bank.SUBSCRIBED
    )


def message_scores(messages: DataFrame, location: str, model: str) -> LiveView:
    """Score each message's subscription probability with a saved model (null if all fields are)."""
    loaded_model = LogisticModel.load(messages.sparkSession, model)
    records = decode(messages, bank.RECORD_SCHEMA, keep=MESSAGE_ID)
    score = F.when(~all_null(bank.RECORD_SCHEMA.names), loaded_model.score())
    return AppendOnlyView(
        records.select(*MESSAGE_ID, "deposit", score.alias("score")), location
    )


def _decode_outcome_and_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode only the outcome and ``fields``, keeping the message ID and timestamp columns."""
    metadata_cols = [name for name in messages.columns if name not in ("key", "value")]
    return decode(
        messages,
        bank.record_subschema(*fields, bank.SUBSCRIBED.column),
        keep=metadata_cols,
    )


VIEWS = {
    "channel-rates": channel_rates,
    "top-jobs": top_jobs,
    "closed-hours": closed_hours,
    "trailing-day-rate": trailing_day_rate,
    "distinct-messages": distinct_messages,
    "resent-messages": resent_messages,
    "publish-bursts": publish_bursts,
    "job-milestones": job_milestones,
    "frequent-segments": frequent_segments,
    "online-model": online_model,
    "actual-vs-expected": actual_versus_expected,
    "message-scores": message_scores,
}
