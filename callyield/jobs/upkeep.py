"""Maintenance jobs for the output tables. Run these while the ingest job is stopped."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.concurrency import run_concurrently
from callyield.jobs.report import read_metric_logs
from callyield.operators.chunking import CHUNK_SIZE, with_chunk_id, with_row_id
from callyield.operators.metrics import Metric
from callyield.outputs import Outputs
from callyield.storage.scratch import materialize, short_lived_scratch
from callyield.storage.stores import BATCH_ID, ParquetStore, Store

RECENT_BATCHES = 10
RAW_FILE_BYTES = 256 * 1024 * 1024


def compact_logs(
    store: ParquetStore, outputs: Outputs, n_recent: int = RECENT_BATCHES
) -> None:
    """Deduplicate retried writes and merge all but the latest ``n_recent`` batches into one.

    Merged rows take the id of the newest batch they include, which is the same in every log.
    Each log is replaced as a whole, and compaction is idempotent.
    """
    if n_recent < 1:
        raise ValueError(
            "the last batch must stay apart, because a restart may write it again"
        )
    logs = read_metric_logs(store, outputs)
    ids_df = reduce(
        DataFrame.union, (df.select(BATCH_ID) for df in logs.values())
    ).distinct()
    latest_ids = [
        row[0] for row in ids_df.orderBy(F.desc(BATCH_ID)).limit(n_recent + 1).collect()
    ]
    if not latest_ids:
        return
    compacted_id = F.greatest(BATCH_ID, F.lit(latest_ids[-1])).alias(BATCH_ID)

    def compact_log(metric: Metric) -> None:
        compacted_df = metric.merge(logs[metric].distinct(), per=[compacted_id])
        store.replace(outputs.log(metric), compacted_df, retryable=latest_ids[:1])

    run_concurrently(store.spark, [partial(compact_log, metric) for metric in logs])


def rebuild_logs(
    df: DataFrame,
    key: str,
    store: Store,
    outputs: Outputs,
    batch_size: int = CHUNK_SIZE,
) -> None:
    """Overwrite the logs with counts from ``df``, batched in order of the unique ``key``.

    The new batch ids match no checkpoint, so the ingest job that owned the logs can no longer
    write to them.
    """
    metric_cols = outputs.counted_fields
    chunked_df = with_chunk_id(
        with_row_id(df.select(key, *metric_cols), [key]), batch_size
    )
    with short_lived_scratch(store.spark):
        batched_df = materialize(
            chunked_df.select(F.col("chunk_id").alias(BATCH_ID), *metric_cols)
        )
        store.set_owner(outputs.raw, "backfill")
        write_tasks = [
            partial(
                store.replace,
                outputs.log(metric),
                metric.of(batched_df, per=[BATCH_ID]),
            )
            for metric in outputs.metrics
        ]
        run_concurrently(store.spark, write_tasks)
