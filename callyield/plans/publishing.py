"""Parsing, schema inference, chunking and message publishing for CSV files and stored records."""

import logging
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield import bank
from callyield.concurrency import run_concurrently
from callyield.functions.literals import literal_dataframe
from callyield.jobs.load import load_checked, load_summary
from callyield.jobs.publish import Outbox, publish
from callyield.operators.chunking import (
    chunk_sizes,
    get_chunk,
    with_chunk_id,
    with_row_id,
)
from callyield.operators.messages import decode, encode
from callyield.plans import sql_parts as sql
from callyield.sources import tables
from callyield.sources.csv_files import SOURCE_FILE
from callyield.sources.line_archive import restore_to_scratch
from callyield.sources.topics import MessageFolder
from callyield.storage.scratch import scratch_path
from callyield.storage.stores import ParquetStore

logger = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export as typed records, keeping malformed rows with invalid fields as null."""
    return restore_to_scratch(tables.read_archived_lines(spark, data_dir)).read(
        bank.RECORD_SCHEMA
    )


CSV_SCAN_SQL = f"WITH {sql.EXPORT} SELECT {sql.WIRE_COLUMNS} FROM export"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type that fits all values in each column of both exports."""

    def infer_columns(source: str) -> list[tuple]:
        files = restore_to_scratch(tables.read_archived_lines(spark, data_dir, source))
        header = files.header()
        fields = files.infer_schema(header) if header else []
        return [
            (source, position, name, field.dataType.simpleString().partition("(")[0])
            for position, (name, field) in enumerate(
                zip(header, fields, strict=True), start=1
            )
        ]

    rows = chain(
        *run_concurrently(
            spark, [partial(infer_columns, name) for name in tables.EXPORTS]
        )
    )
    schema = "source string, position int, column_name string, data_type string"
    return literal_dataframe(spark, rows, schema)


def _inferred_types_sql(table: str) -> str:
    def all_match(condition: str) -> str:
        return f"count(cell) = count(cell) FILTER ({condition})"

    return f"""
    SELECT position, CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN {all_match(sql.parse_integer("cell") + " IS NOT NULL")} THEN 'int'
        WHEN {all_match(sql.parse_integer("cell", "BIGINT") + " IS NOT NULL")} THEN 'bigint'
        WHEN {all_match("cell SIMILAR TO '[+-]?0*[0-9]{1,38}'")} THEN 'decimal'
        WHEN {all_match("cell SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'")}
            THEN 'double'
        WHEN {all_match("lower(cell) IN ('true', 'false')")} THEN 'boolean'
        WHEN {all_match("cell SIMILAR TO '....-..-..' AND TRY_CAST(cell AS DATE) IS NOT NULL")}
            THEN 'date'
        WHEN {all_match("cell SIMILAR TO '....-..-...*' AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL")}
            THEN 'timestamp'
        ELSE 'string' END AS data_type
    FROM (
        SELECT unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
        FROM ({sql.csv_cells(table)}) WHERE NOT is_header)
    GROUP BY position"""


INFER_CSV_SCHEMA_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, CAST(position AS INTEGER) AS position, column_name,
        coalesce(data_type, 'string') AS data_type
    FROM (
        SELECT unnest(cells) AS column_name, generate_subscripts(cells, 1) AS position
        FROM ({sql.csv_cells(table)} ORDER BY file_id, line_no LIMIT 1))
    LEFT JOIN ({_inferred_types_sql(table)}) USING (position)"""
    for table in tables.EXPORTS
)


def load_csv_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV rows into a typed table, quarantine the rest, and count both per file."""
    files = restore_to_scratch(tables.read_archived_lines(spark, data_dir))
    store = ParquetStore(spark, scratch_path(spark, "load"))
    loaded, quarantine = map(store.read, load_checked(files, bank.RECORD_SCHEMA, store))
    summary = load_summary(loaded, quarantine, bank.SUBSCRIBED)
    return summary.withColumnRenamed(SOURCE_FILE, "file_id").drop("n_bad_value")


_UNFIT_NUMBER = " OR ".join(
    f'(cells[{position}] IS NOT NULL AND "{name}" IS NULL)'
    for position, name in enumerate(bank.RECORD_SCHEMA.names, start=1)
    if name in sql.INT_FIELDS
)
LOAD_CSV_VALIDATED_SQL = f"""
    WITH {sql.EXPORT}
    SELECT file_id, count(*) AS n_lines,
        count(*) FILTER (verdict = 'wrong_width') AS n_wrong_width,
        count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
        count(*) FILTER (verdict = 'loaded') AS n_loaded,
        count(*) FILTER (verdict = 'loaded' AND deposit = 'yes') AS yes_count
    FROM (
        SELECT *, CASE WHEN len(cells) <> 17 THEN 'wrong_width'
            WHEN {_UNFIT_NUMBER} THEN 'bad_number' ELSE 'loaded' END AS verdict
        FROM export)
    GROUP BY file_id"""


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored records as messages with a null key and compact JSON using wire names."""
    return encode(
        bank.with_wire_names(tables.history(spark, data_dir)), keep=["record_id"]
    )


def _json_object_sql(values: list[str]) -> str:
    members = ", ".join(
        f"""'"{name}":' || {value}"""
        for name, value in zip(bank.RECORD_SCHEMA.names, values, strict=True)
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


JSON_ENCODE_SQL = f"""
    SELECT record_id, CAST(NULL AS VARCHAR) AS key,
        {_json_object_sql([f"to_json({name})" for name in bank.STORED_RECORD_SCHEMA.names])} AS value
    FROM bank_records"""


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse captured messages into typed columns, keeping malformed messages with null fields."""
    messages = tables.read_topic_capture(spark, data_dir)
    return decode(messages, bank.RECORD_SCHEMA, keep=["msg_partition", "msg_offset"])


JSON_DECODE_SQL = f"""
    WITH {sql.MESSAGES} SELECT msg_partition, msg_offset, {sql.WIRE_COLUMNS} FROM messages"""


def chunk_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs in ``record_id`` order, and a chunk ID per 1000 rows."""
    ids = tables.history(spark, data_dir).select("record_id")
    return with_chunk_id(with_row_id(ids, ["record_id"]))


CHUNK_ASSIGN_SQL = """
    SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS row_id,
        row_id // 1000 AS chunk_id
    FROM bank_records"""


def chunk_slice(spark: SparkSession, data_dir: str, chunk_id: int = 1) -> DataFrame:
    """Return the records in one chunk (the second by default), e.g. to republish them."""
    return get_chunk(tables.history(spark, data_dir), "record_id", chunk_id)


CHUNK_SLICE_SQL = "SELECT * FROM bank_records ORDER BY record_id LIMIT 1000 OFFSET 1000"


def chunk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, chunk count and last chunk size for a publishing run."""
    return chunk_sizes(tables.history(spark, data_dir))


CHUNK_COUNT_SQL = """
    SELECT count(*) AS total_rows, format('{:,}', total_rows) AS total_label,
        CAST(ceil(total_rows / 1000) AS BIGINT) AS num_chunks,
        total_rows - 1000 * greatest(num_chunks - 1, 0) AS last_chunk_rows
    FROM bank_records"""


def publish_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every row of the export with an inferred schema and return the topic's messages."""
    files = restore_to_scratch(tables.read_archived_lines(spark, data_dir))
    topic = MessageFolder(spark, scratch_path(spark, "topic"))
    receipt = publish(files.read_numbered(names=bank.RECORD_SCHEMA.names), topic)
    logger.info("published %d rows in %d chunks", receipt.rows, receipt.chunks)
    return topic.read()


_CELLS_AS_JSON = [
    f"""CASE (SELECT data_type FROM types WHERE position = {position})
        WHEN 'string' THEN to_json(cells[{position}])
        WHEN 'double' THEN to_json(CAST(cells[{position}] AS DOUBLE))
        ELSE to_json(CAST(cells[{position}] AS BIGINT)) END"""
    for position in range(1, len(bank.RECORD_SCHEMA) + 1)
]
PUBLISH_CSV_EXPORT_SQL = f"""
    WITH {sql.EXPORT}, types AS ({_inferred_types_sql("bank_csv_lines")})
    SELECT (row_number() OVER (ORDER BY file_id, line_no) - 1) // 1000 AS chunk_id,
        CAST(NULL AS VARCHAR) AS key, {_json_object_sql(_CELLS_AS_JSON)} AS value
    FROM export"""


def publish_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored records across two runs and return control totals per delivered chunk.

    The first run stops halfway. The second resumes and sends the rest, and a third is a no-op.
    """
    records = bank.with_wire_names(tables.history(spark, data_dir))
    topic = MessageFolder(spark, scratch_path(spark, "topic"))
    outbox_path = scratch_path(spark, "outbox")

    outbox = Outbox(spark, outbox_path, topic)
    receipt = outbox.fill(lambda: with_row_id(records, ["record_id"]).drop("record_id"))
    outbox.send(stop_at=receipt.chunks // 2)
    while chunks_sent := Outbox(spark, outbox_path, topic).send():
        logger.info("sent the %d chunks that were missing", chunks_sent)

    delivered = decode(
        topic.read(), bank.record_subschema("balance", "deposit"), keep=["chunk_id"]
    )
    return delivered.groupBy("chunk_id").agg(
        F.count("*").alias("n_messages"),
        F.count_if(bank.SUBSCRIBED.is_positive).alias("yes_count"),
        F.expr("nvl(sum(balance), 0) AS balance_sum"),
    )


PUBLISH_RESUME_AFTER_STOP_SQL = f"""
    SELECT chunk_id, count(*) AS n_messages, {sql.YES} AS yes_count,
        CAST(coalesce(sum(balance), 0) AS BIGINT) AS balance_sum
    FROM bank_records JOIN ({CHUNK_ASSIGN_SQL}) USING (record_id)
    GROUP BY chunk_id"""
