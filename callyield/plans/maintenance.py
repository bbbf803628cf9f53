"""Upserts, compaction, backfills and deduplication for the raw table and metric logs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield import bank
from callyield.concurrency import run_concurrently
from callyield.jobs.report import union_metric_logs, read_metric_logs
from callyield.jobs.upkeep import RAW_FILE_BYTES, compact_logs, rebuild_logs
from callyield.operators.chunking import with_row_id
from callyield.operators.record_quality import deduplicate_records
from callyield.plans import sql_parts as sql
from callyield.sources import tables
from callyield.sources.backlog import Backlog
from callyield.storage.scratch import materialize, scratch_path
from callyield.storage.stores import BATCH_ID, ParquetStore
from callyield.streaming.totals import LogTotals

logger = logging.getLogger(__name__)


def upsert_job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a running total per job from each job log batch, counting retried batches once."""
    backlog = Backlog.of_rows(tables.log(spark, data_dir, bank.BY_JOB))
    totals = LogTotals(backlog.stream, scratch_path(spark, "job-totals"), bank.BY_JOB)
    backlog.feed(totals.catch_up)
    return totals.result()


UPSERT_JOB_TOTALS_SQL = """
    SELECT job, CAST(sum(nb_depots) AS BIGINT) AS nb_depots, count(*) AS n_batches,
        max(batch_id) AS last_batch_id
    FROM (SELECT DISTINCT * FROM job_log) GROUP BY job"""


def compact_partial_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact copies of the five logs, removing duplicates and merging old batches into one."""
    outputs = bank.outputs()
    store = ParquetStore(spark, scratch_path(spark, "logs"))
    logs = tables.logs(spark, data_dir)
    run_concurrently(
        spark, [partial(store.replace, outputs.log(m), log) for m, log in logs.items()]
    )
    compact_logs(store, outputs)
    input_names = {metric.name: name for metric, name in tables.LOG_TABLES.items()}
    compacted = union_metric_logs(read_metric_logs(store, outputs)).replace(
        input_names, subset="table_name"
    )
    return compacted.withColumnRenamed("table_name", "log_name")


COMPACT_PARTIAL_LOGS_SQL = f"""
    WITH {sql.LOG_ROWS},
    older AS (
        SELECT max(batch_id) AS newest
        FROM (SELECT DISTINCT batch_id FROM log_rows ORDER BY batch_id DESC OFFSET 10))
    SELECT *, yes_count / nullif(n, 0) AS yes_rate FROM (
        SELECT log_name, greatest(batch_id, (FROM older)) AS batch_id, label, deposit,
            CAST(sum(n) AS BIGINT) AS n, CAST(sum(yes_count) AS BIGINT) AS yes_count
        FROM (SELECT DISTINCT * FROM log_rows) GROUP BY 1, 2, 3, 4)"""


def compact_raw_table(
    spark: SparkSession,
    data_dir: str,
    batches: int = 50,
    file_bytes: int = RAW_FILE_BYTES,
) -> DataFrame:
    """Write historical records in batches, compact, retry the last batch, and compact again."""
    records = bank.with_wire_names(tables.history(spark, data_dir))
    table = bank.outputs(records.schema).raw
    store = ParquetStore(spark, scratch_path(spark, "raw"))
    total_rows = max(records.count(), 1)
    batch_id = F.expr(f"{batches} * row_id div {total_rows}")
    batched = with_row_id(records, ["record_id"]).withColumn(BATCH_ID, batch_id)
    store.replace(table, batched, retryable=range(batches))

    last_batch_id = batches * (total_rows - 1) // total_rows
    last_batch = store.read(table).filter(F.col(BATCH_ID) == last_batch_id)
    logger.info("%s", store.compact(table, file_bytes))
    store.put_batch(table, last_batch_id, last_batch)
    logger.info("%s", store.compact(table, file_bytes))
    return store.read(table).select("record_id", BATCH_ID, *bank.RECORD_SCHEMA.names)


COMPACT_RAW_TABLE_SQL = f"""
    SELECT record_id,
        50 * (row_number() OVER (ORDER BY record_id) - 1) // count(*) OVER () AS batch_id,
        {sql.STORED_AS_WIRE}
    FROM bank_records"""


def rebuild_logs_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five metric logs from the stored records, in batches of 1000 records."""
    outputs = bank.outputs()
    store = ParquetStore(spark, scratch_path(spark, "logs"))
    rebuild_logs(tables.history(spark, data_dir), "record_id", store, outputs)
    return union_metric_logs(read_metric_logs(store, outputs))


REBUILD_LOGS_FROM_RECORDS_SQL = f"""
    WITH batched AS (
        SELECT *, (row_number() OVER (ORDER BY record_id) - 1) // 1000 AS batch_id
        FROM bank_records)
    {sql.metric_rows("batched", per="batch_id")}"""


def dedupe_raw_records(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write deduplicated, non-empty records; return each one's copy count and first and last ID."""
    deduplicated = materialize(
        deduplicate_records(tables.history(spark, data_dir), "record_id"), keep
    )
    return deduplicated.select("record_id", "copies", "last_record_id")


DEDUPE_RAW_RECORDS_SQL = f"""
    SELECT min(record_id) AS record_id, count(*) AS copies, max(record_id) AS last_record_id
    FROM bank_records WHERE NOT ({sql.EMPTY_RECORD}) GROUP BY {sql.STORED_COLUMNS}"""
