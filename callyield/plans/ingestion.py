"""Run the ingest job against each supported source and store, and query the output tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield import bank
from callyield.concurrency import run_concurrently
from callyield.functions.literals import literal_dataframe
from callyield.jobs.end_to_end import (
    run_csv_pipeline,
    ingest_topic,
    create_temp_topic,
    publish_and_ingest,
)
from callyield.jobs.publish import Outbox, publish_unordered
from callyield.jobs.replay import replay
from callyield.jobs.report import (
    PROFILE_SCHEMA,
    profile_columns,
    describe_tables,
    union_metric_logs,
    read_metric_logs,
)
from callyield.operators.chunking import CHUNK_SIZE
from callyield.operators.messages import decode
from callyield.operators.metrics import Outcome, Rate, outcome_counts
from callyield.operators.shapes import union_to_schema
from callyield.outputs import Outputs
from callyield.plans import sql_parts as sql
from callyield.sources import tables
from callyield.sources.backlog import Backlog
from callyield.sources.line_archive import restore_to_scratch
from callyield.storage.database import Database, DatabaseStore
from callyield.storage.scratch import scratch_path
from callyield.storage.stores import BATCH_ID, ParquetStore, Store
from callyield.streaming.ingest import Ingest, StrictIngest

DEPOSIT_EXPORT_SCHEMA = (
    "deposit_no bigint, account_ref decimal(22,0), term_months int, amount double,"
    " auto_renew boolean, opened_on date, signed_at timestamp_ltz, remark string"
)
PURCHASED = Outcome("event_type", positive="purchase")


def _create_store(spark: SparkSession) -> ParquetStore:
    return ParquetStore(spark, scratch_path(spark, "outputs"))


def _backlog_from_capture(spark: SparkSession, data_dir: str) -> Backlog:
    return Backlog.of_rows(tables.read_topic_capture(spark, data_dir).select("value"))


def _ingest_waves(backlog: Backlog, outputs: Outputs, store: Store) -> Ingest:
    """Ingest the backlog incrementally, restarting from the checkpoint for each wave."""
    records = decode(backlog.stream, outputs.record)
    job = Ingest(records, outputs, store, scratch_path(store.spark, "checkpoint"))
    backlog.feed(job.catch_up)
    return job


def ingest_and_aggregate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with the inferred CSV schema and aggregate all six tables across batches."""

    def infer_record_schema() -> StructType:
        return restore_to_scratch(
            tables.read_archived_lines(spark, data_dir)
        ).infer_schema(bank.RECORD_SCHEMA.names)

    record_schema, backlog = run_concurrently(
        spark, [infer_record_schema, partial(_backlog_from_capture, spark, data_dir)]
    )
    outputs = bank.outputs(record_schema)
    store = _create_store(spark)
    _ingest_waves(backlog, outputs, store)

    raw_count_df = store.read(outputs.raw).agg(
        F.lit(outputs.raw_name).alias("table_name"), F.count("*").alias("n")
    )
    totals = {
        metric: metric.merge(log)
        for metric, log in read_metric_logs(store, outputs).items()
    }
    return union_to_schema(
        [raw_count_df, union_metric_logs(totals)],
        "table_name string, label string, deposit string, n bigint, yes_count bigint",
    )


INGEST_AND_AGGREGATE_STREAM_SQL = f"""
    WITH {sql.MESSAGES}
    SELECT * EXCLUDE (yes_rate) FROM ({sql.metric_rows("messages")})
    UNION ALL SELECT 'bank_data', NULL, NULL, count(*), NULL FROM messages"""


def export_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV export, ingest it as a stream, and report from the output tables."""
    export = restore_to_scratch(tables.read_archived_lines(spark, data_dir))
    return run_csv_pipeline(
        export, _create_store(spark), names=bank.RECORD_SCHEMA.names
    )


EXPORT_TO_DASHBOARD_SQL = f"""
    WITH {sql.EXPORT}, raw AS (FROM export), totals AS ({sql.metric_rows("export")})
    {sql.FIGURES}"""


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after restarting ingestion for each wave, then with no new input."""
    outputs = bank.outputs()
    store = _create_store(spark)
    _ingest_waves(_backlog_from_capture(spark, data_dir), outputs, store).catch_up()
    return store.read(outputs.raw).drop(BATCH_ID)


INGEST_RESUME_AFTER_STOP_SQL = (
    f"WITH {sql.MESSAGES} SELECT {sql.WIRE_COLUMNS} FROM messages"
)


def _run_strict_ingest(spark: SparkSession, data_dir: str) -> StrictIngest:
    backlog = Backlog.of_rows(tables.read_topic_capture(spark, data_dir))
    store = _create_store(spark)
    checkpoint = scratch_path(spark, "checkpoint")
    job = StrictIngest(
        backlog.stream, bank.outputs(), bank.SUBSCRIBED, store, checkpoint
    )
    backlog.feed(job.catch_up)
    return job


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined messages with an unambiguous fix and add each to the six tables once."""
    job = _run_strict_ingest(spark, data_dir)
    return replay(job.store, job.outputs, bank.FLAG_FIELDS, bank.SUBSCRIBED)


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with validation and list each rejected message with its reason and delivery count."""
    job = _run_strict_ingest(spark, data_dir)
    rejected = job.store.read(job.quarantine)
    grouped = rejected.groupBy("msg_partition", "msg_offset", "reason", "field")
    return grouped.agg(F.count("*").alias("deliveries"))


INGEST_WITH_QUARANTINE_SQL = f"""
    WITH {sql.MESSAGES}, {sql.MEMBERS},
    mistyped AS (
        SELECT msg_partition, msg_offset,
            arg_min(field, list_position({bank.RECORD_SCHEMA.names}, field)) AS first_field
        FROM members
        WHERE status = 'wrong_type' OR
            (status = 'expected' AND json_type = 'integer' AND TRY_CAST(text AS INTEGER) IS NULL)
        GROUP BY ALL)
    SELECT msg_partition, msg_offset,
        CASE WHEN doc IS NULL THEN 'unreadable' WHEN first_field IS NOT NULL THEN 'wrong_type'
            WHEN deposit NOT IN ('yes', 'no') THEN 'bad_outcome' END AS reason,
        IF(reason = 'bad_outcome', 'deposit', first_field) AS field, count(*) AS deliveries
    FROM messages LEFT JOIN mistyped USING (msg_partition, msg_offset)
    WHERE reason IS NOT NULL GROUP BY 1, 2, 3, first_field"""


def ingest_csv_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new CSV file in a folder once; return the housing log merged across batches."""
    backlog = Backlog.of_csv_lines(
        tables.read_archived_lines(spark, data_dir), bank.RECORD_SCHEMA
    )
    outputs = bank.outputs()
    store = _create_store(spark)
    backlog.feed(
        Ingest(
            backlog.stream, outputs, store, scratch_path(spark, "checkpoint")
        ).catch_up
    )
    return bank.BY_HOUSING.merge(store.read(outputs.log(bank.BY_HOUSING)))


INGEST_CSV_DROP_FOLDER_SQL = f"""
    WITH {sql.EXPORT} SELECT housing, deposit, count(*) AS nb FROM export GROUP BY ALL"""


def stream_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into six database tables and read back the subscription rate per channel.

    Connects using the ``spark.callyield.jdbc.*`` settings, or uses an embedded database if unset.
    """
    outputs = bank.outputs()
    store = DatabaseStore(Database.from_settings(spark))
    _ingest_waves(_backlog_from_capture(spark, data_dir), outputs, store)
    return bank.BY_CONTACT.merge(store.read(outputs.log(bank.BY_CONTACT)))


STREAM_TO_DATABASE_SQL = (
    f"WITH {sql.MESSAGES} SELECT contact, {sql.RATES} FROM messages GROUP BY 1"
)


def wide_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest the signed deposits export, preserving its wider data types."""
    outputs = Outputs("deposits", StructType.fromDDL(DEPOSIT_EXPORT_SCHEMA))
    files = restore_to_scratch(
        tables.read_archived_lines(spark, data_dir, "deposit_csv_lines")
    )
    store = _create_store(spark)
    publish_and_ingest(files.read(outputs.record), outputs, store)
    return store.read(outputs.raw).drop(BATCH_ID)


WIDE_EXPORT_ROUNDTRIP_SQL = f"""
    SELECT {sql.parse_integer("cells[1]", "BIGINT")} AS deposit_no,
        {sql.parse_integer("cells[2]", "DECIMAL(22,0)")} AS account_ref,
        {sql.parse_integer("cells[3]")} AS term_months,
        IF(cells[4] SIMILAR TO '[-+.0-9eE]+', TRY_CAST(cells[4] AS DOUBLE), NULL) AS amount,
        CASE lower(cells[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS auto_renew,
        IF(cells[6] SIMILAR TO '....-..-..', TRY_CAST(cells[6] AS DATE), NULL) AS opened_on,
        make_timestamp(epoch_us(TRY_CAST(
            cells[7] || IF(cells[7] SIMILAR TO '.*T.*[-+Z].*', '', 'Z') AS TIMESTAMPTZ
        ))) AS signed_at,
        cells[8] AS remark
    FROM ({sql.csv_cells("deposit_csv_lines")}) WHERE NOT is_header"""


def ingest_by_published_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each export using only the topic's published schema and profile the stored columns."""

    def ingest_and_profile(source: str) -> DataFrame:
        files = restore_to_scratch(tables.read_archived_lines(spark, data_dir, source))
        if not (header := files.header()):
            return literal_dataframe(spark, [], f"source string, {PROFILE_SCHEMA}")
        topic = create_temp_topic(spark)
        store = _create_store(spark)
        publish_unordered(files.read(files.infer_schema(header)), topic)
        ingest_topic(topic, Outputs("received", topic.record()), store)
        profile = profile_columns(
            store.read(store.table("received")).drop(BATCH_ID), header
        )
        return profile.select(F.lit(source).alias("source"), "*")

    profiles = run_concurrently(
        spark, [partial(ingest_and_profile, source) for source in tables.EXPORTS]
    )
    return reduce(DataFrame.union, profiles)


def publish_ordered_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a consumer midway through publishing and count outcomes per block of 1000 offsets."""
    files = restore_to_scratch(tables.read_archived_lines(spark, data_dir))
    topic = create_temp_topic(spark)
    outbox = Outbox(spark, scratch_path(spark, "outbox"), topic)
    receipt = outbox.fill(lambda: files.read_numbered(names=bank.RECORD_SCHEMA.names))

    records = decode(topic.stream(), topic.record(), keep=["msg_offset"])
    outputs = Outputs("feed", records.schema)
    store = _create_store(spark)
    consumer = Ingest(records, outputs, store, scratch_path(spark, "checkpoint"))
    for end_chunk in (receipt.chunks // 2, receipt.chunks):
        outbox.send(stop_at=end_chunk)
        consumer.catch_up()
    block = F.expr(f"msg_offset div {CHUNK_SIZE} AS block_no")
    return outcome_counts(store.read(outputs.raw), [block, "contact"], bank.SUBSCRIBED)


PUBLISH_ORDERED_FEED_SQL = f"""
    WITH {sql.EXPORT}
    SELECT block_no, contact, {sql.COUNTS} FROM (
        SELECT *, (row_number() OVER (ORDER BY file_id, line_no) - 1) // 1000 AS block_no
        FROM export)
    GROUP BY block_no, contact"""


def event_conversion_stream(
    spark: SparkSession,
    data_dir: str,
    dimension: str = "user_id",
    outcome: Outcome = PURCHASED,
) -> DataFrame:
    """Stream web events and return the conversion rate and last event time per ``dimension``."""
    events = tables.read_events(spark, data_dir)
    rate = Rate(f"rate_by_{dimension}", (dimension,), outcome)
    outputs = Outputs("events", events.schema, (rate,))
    store = _create_store(spark)
    publish_and_ingest(events, outputs, store)

    rates = rate.merge(store.read(outputs.log(rate)))
    grouped = store.read(outputs.raw).groupBy(F.col(dimension).alias("seen"))
    last_seen = grouped.agg(F.max("ts").alias("last_ts"))
    return rates.join(last_seen, F.equal_null(dimension, "seen")).drop("seen")


EVENT_CONVERSION_STREAM_SQL = """
    SELECT user_id, count(*) AS total, count(*) FILTER (event_type = 'purchase') AS yes_count,
        yes_count / total AS yes_rate, max(ts) AS last_ts
    FROM events GROUP BY user_id"""


def declare_output_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the six tables before and after a load and return their schemas and row counts.

    The housing log is loaded in between. Declaration is idempotent, so its rows are preserved.
    """
    outputs = bank.outputs()
    store = _create_store(spark)
    store.declare(*outputs.tables)
    store.put_batch(
        outputs.log(bank.BY_HOUSING), 0, tables.log(spark, data_dir, bank.BY_HOUSING)
    )
    store.declare(*outputs.tables)
    return describe_tables(store, outputs.tables)


_RAW_COLUMNS = [
    f"{name} {'int' if name in sql.INT_FIELDS else 'string'}"
    for name in bank.RECORD_SCHEMA.names
]
DECLARE_OUTPUT_TABLES_SQL = f"""
    SELECT table_name, CAST(position AS INTEGER) AS position,
        split_part(definition, ' ', 1) AS column_name, split_part(definition, ' ', 2) AS data_type,
        IF(table_name = 'deposit_by_housing', (SELECT count(*) FROM housing_log), 0) AS n_rows
    FROM (
        SELECT table_name, unnest(columns) AS definition,
            generate_subscripts(columns, 1) AS position
        FROM (VALUES
            ('bank_data', {_RAW_COLUMNS}),
            ('deposit_by_job', ['job string', 'nb_depots bigint']),
            ('deposit_by_marital', ['marital string', 'nb_depots bigint']),
            ('deposit_by_education', ['education string', 'nb_depots bigint']),
            ('yes_rate_by_contact',
                ['contact string', 'total bigint', 'yes_count bigint', 'yes_rate double']),
            ('deposit_by_housing', ['housing string', 'deposit string', 'nb bigint'])
        ) AS declared(table_name, columns))"""
