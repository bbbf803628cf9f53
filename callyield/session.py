"""Spark session setup for the CLI, and configuration helpers for any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
STATE_PARTITIONS_CONF = "spark.callyield.statePartitions"

# RocksDB keeps streaming aggregation state (one row per job title) off the executor heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session or create one. Master and resources are left to spark-submit."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for key, value in STREAM_DEFAULTS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def sized_for_state(spark: SparkSession) -> Iterator[None]:
    """Limit streaming aggregations started in this block to one state store per core by default.

    Spark opens one store per shuffle partition and commits each after every micro-batch. That
    partition count is sized for the input, while the state has only one row per group. A query
    copies the configuration on start, so the session's setting can be restored immediately.
    """
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    default = min(int(original_partitions), spark.sparkContext.defaultParallelism)
    spark.conf.set(
        SHUFFLE_PARTITIONS_CONF, spark.conf.get(STATE_PARTITIONS_CONF, str(default))
    )
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, original_partitions)


def get_conf_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix stripped."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }
