"""Readers for the campaign tables, each a ``<name>.parquet`` file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from callyield import bank
from callyield.operators.metrics import Metric
from callyield.sources.topics import TopicCapture

# Maps each metric to the table that holds its historical per-batch rows.
LOG_TABLES = {
    bank.BY_JOB: "job_log",
    bank.BY_MARITAL: "marital_log",
    bank.BY_EDUCATION: "education_log",
    bank.BY_CONTACT: "contact_log",
    bank.BY_HOUSING: "housing_log",
}

EXPORTS = ("bank_csv_lines", "deposit_csv_lines")

HISTORY_SCHEMA = StructType(
    [StructField("record_id", LongType()), *bank.STORED_RECORD_SCHEMA]
)
LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``bank_records``: all call records, with a unique but non-consecutive ``record_id``."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(
        table_path(data_dir, "bank_records")
    )


def read_trial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``trial_records``: call records with the history schema and a randomized channel."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(
        table_path(data_dir, "trial_records")
    )


def read_topic_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``topic_messages``: captured messages with the same columns as a live topic."""
    return TopicCapture(spark, table_path(data_dir, "topic_messages")).read()


def read_archived_lines(
    spark: SparkSession, data_dir: str, name: str = "bank_csv_lines"
) -> DataFrame:
    """Read ``bank_csv_lines`` or ``deposit_csv_lines``: a CSV export stored as one row per line."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, name))


def log(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    """Read a metric's log: one row per micro-batch and group, plus duplicates from retries."""
    schema = bank.outputs().log(metric).schema
    return spark.read.schema(schema).parquet(table_path(data_dir, LOG_TABLES[metric]))


def logs(spark: SparkSession, data_dir: str) -> dict[Metric, DataFrame]:
    return {metric: log(spark, data_dir, metric) for metric in LOG_TABLES}


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``events``: web events with ``event_id``, ``ts``, ``user_id`` and ``event_type``."""
    return spark.read.parquet(table_path(data_dir, "events"))
