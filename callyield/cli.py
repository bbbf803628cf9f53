"""Publish call records, ingest them as a stream, and report subscription metrics."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callyield import bank
from callyield.jobs.end_to_end import run_csv_pipeline
from callyield.jobs.load import load_checked, load_summary
from callyield.jobs.publish import Outbox, publish, publish_unordered
from callyield.jobs.replay import replay
from callyield.jobs.report import build_dashboard_from_store
from callyield.jobs.train import train_message_model
from callyield.jobs.upkeep import (
    RAW_FILE_BYTES,
    RECENT_BATCHES,
    compact_logs,
    rebuild_logs,
)
from callyield.jobs.verify import find_count_mismatches
from callyield.operators.chunking import CHUNK_SIZE
from callyield.operators.messages import decode
from callyield.outputs import Outputs
from callyield.plans.catalog import QUERIES
from callyield.session import get_or_create_session, get_conf_by_prefix
from callyield.sources.csv_files import CsvFiles
from callyield.sources.topics import (
    TopicCapture,
    KafkaTopic,
    MessageFolder,
    Topic,
    UnknownRecord,
)
from callyield.storage.database import Database, DatabaseStore
from callyield.storage.folders import Folder
from callyield.storage.scratch import materialize
from callyield.storage.stores import BATCH_ID, ParquetStore, Store
from callyield.storage.versioned import superseded_versions
from callyield.streaming.bank_views import VIEWS
from callyield.streaming.ingest import Ingest, StrictIngest
from callyield.streaming.job import OutputsInUse, StreamJob

KAFKA_SCHEME = "kafka://"

Command = Callable[[SparkSession, argparse.Namespace], None]


def infer_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the inferred schema of CSV files as a DDL string for --schema."""
    print(_csv_source(spark, args).infer_schema().toDDL())


def publish_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each CSV row as a JSON message, in ordered chunks."""
    source = _csv_source(spark, args)
    topic = _topic(spark, args.topic)
    schema = StructType.fromDDL(args.schema) if args.schema else None
    if args.unordered:
        if args.progress or args.chunks_per_shipment:
            raise ValueError(
                "--unordered sends no chunks, so it cannot keep their progress"
            )
        publish_unordered(source.read(schema), topic)
        return
    if args.progress:
        outbox = Outbox(spark, args.progress, topic)
        stats = outbox.fill(lambda: source.read_numbered(schema), args.chunk_size)
        chunks_sent = outbox.send(args.chunks_per_shipment)
    elif args.chunks_per_shipment:
        raise ValueError("--chunks-per-shipment needs --progress")
    else:
        stats = publish(source.read_numbered(schema), topic, args.chunk_size)
        chunks_sent = stats.chunks
    print(
        f"{stats.rows:,} rows in {stats.chunks:,} chunks; sent {chunks_sent:,} chunks"
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a topic's records and their counts per micro-batch to the output tables."""
    topic = _topic(spark, args.topic, args.batch_limit)
    schema = _resolve_message_schema(spark, args, topic)
    messages_df = topic.stream()
    outputs = bank.outputs(schema)
    sink_args = (_store(spark, args), args.checkpoint, args.replace)
    if args.strict:
        _run_job(StrictIngest(messages_df, outputs, bank.SUBSCRIBED, *sink_args), args)
    else:
        _run_job(Ingest(decode(messages_df, schema), outputs, *sink_args), args)


def ingest_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream CSV files into the output tables as they land in a directory."""
    schema = _declared_schema(args)
    records_df = _csv_source(spark, args).stream(schema, args.batch_limit)
    job = Ingest(
        records_df,
        bank.outputs(schema),
        _store(spark, args),
        args.checkpoint,
        args.replace,
    )
    _run_job(job, args)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the dashboard metrics from the output tables."""
    store = _store(spark, args)
    _write_or_show(
        _sort_for_display(build_dashboard_from_store(store, _stored_outputs(store))),
        args,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish, ingest and report in a single run, overwriting the output tables."""
    dashboard_df = run_csv_pipeline(
        _csv_source(spark, args), _store(spark, args), args.chunk_size
    )
    _write_or_show(_sort_for_display(dashboard_df), args)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a streaming view of the messages and output its result once caught up."""
    if args.messages.startswith(KAFKA_SCHEME):
        messages_df = _topic(spark, args.messages, args.batch_limit).stream()
    else:
        messages_df = TopicCapture(spark, args.messages, args.batch_limit).stream()
    history_df = spark.read.parquet(args.history) if args.history else None
    view = _call_with_options(
        VIEWS[args.view],
        messages_df,
        args.location,
        history=history_df,
        model=args.model,
    )
    _run_job(view, args)
    _write_or_show(view.result(), args)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the model that the message-scores view uses, and save it."""
    model = train_message_model(spark.read.parquet(args.history), args.model)
    print(
        f"learned {len(model.terms)} traits from {model.intercept.n_records:,} records"
    )


def declare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing output tables."""
    _store(spark, args).declare(*bank.outputs(_declared_schema(args)).tables)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into a typed table, quarantining rows that do not match the schema."""
    store = _store(spark, args)
    tables = load_checked(
        _csv_source(spark, args), _declared_schema(args), store, slice_by=args.slice_by
    )
    _write_or_show(load_summary(*map(store.read, tables), bank.SUBSCRIBED), args)


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the metric logs with the raw table; list any count mismatches and fail."""
    store = _store(spark, args)
    mismatches_df = materialize(find_count_mismatches(store, _stored_outputs(store)))
    _write_or_show(mismatches_df, args)
    if not mismatches_df.isEmpty():
        raise SystemExit("callyield: the logs disagree with the raw table")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact old batches of the Parquet metric logs and raw table. Stop the ingest job first."""
    store = ParquetStore(spark, args.folder)
    outputs = _stored_outputs(store)
    compact_logs(store, outputs, args.recent)
    if args.raw:
        stats = store.compact(outputs.raw, args.file_bytes)
        print(
            f"raw table: {stats.files_before:,} files before, {stats.files_after:,} after"
        )


def replay_rejected(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined messages and add them to the Parquet tables. Stop the ingest job first."""
    store = ParquetStore(spark, args.folder)
    _write_or_show(
        replay(store, _stored_outputs(store), bank.FLAG_FIELDS, bank.SUBSCRIBED), args
    )


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List superseded versions under a table or view directory. These are safe to delete."""
    for path in superseded_versions(Folder(spark, args.folder)):
        print(path)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the metric logs with counts of historical records, one batch per chunk."""
    history_df = spark.read.parquet(args.history)
    rebuild_logs(
        history_df, "record_id", _store(spark, args), bank.outputs(), args.chunk_size
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    _write_or_show(
        _call_with_options(QUERIES[args.name], spark, args.data_dir, keep=args.keep),
        args,
    )


ARGUMENTS = {
    "csv": {"help": "a CSV file with a header, or a folder of them"},
    "topic": {
        "help": f"a message folder, or {KAFKA_SCHEME}HOST:PORT[,HOST:PORT]/TOPIC"
    },
    "messages": {"help": f"a folder of captured messages, or a {KAFKA_SCHEME} address"},
    "tables": {
        "help": "a folder, or a jdbc: URL with its options in spark.callyield.jdbc.*"
    },
    "folder": {"help": "the folder of the six tables"},
    "checkpoint": {"help": "the folder in which the stream keeps its position"},
    "history": {
        "help": "a Parquet table of stored records, such as bank_records.parquet"
    },
    "model": {"help": "the folder in which to save the model"},
    "view": {"choices": VIEWS, "metavar": "view", "help": "one of the views below"},
    "location": {"help": "the folder for the view's tables and checkpoint"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of the queries below"},
    "data_dir": {
        "help": "the folder that holds bank_records.parquet and the other tables"
    },
    "--separator": {"default": ",", "help": "the character between CSV cells"},
    "--schema": {"help": "the fields, such as 'age INT, job STRING'"},
    "--infer-from": {
        "metavar": "CSV",
        "help": "take the fields from these files instead",
    },
    "--chunk-size": {"type": int, "default": CHUNK_SIZE, "help": "rows per chunk"},
    "--progress": {
        "metavar": "FOLDER",
        "help": "keep progress here, so that a restart goes on",
    },
    "--chunks-per-shipment": {
        "type": int,
        "help": "with --progress: chunks sent at a time",
    },
    "--unordered": {
        "action": "store_true",
        "help": "send from all tasks at once, without chunks",
    },
    "--slice-by": {
        "default": BATCH_ID,
        "help": "a whole-number field to read a database by",
    },
    "--raw": {
        "action": "store_true",
        "help": "also rewrite the raw table into large files",
    },
    "--file-bytes": {
        "type": int,
        "default": RAW_FILE_BYTES,
        "help": "with --raw: their size",
    },
    "--batch-limit": {
        "type": int,
        "help": "the most files, or Kafka messages, per micro-batch",
    },
    "--replace": {
        "action": "store_true",
        "help": "let a new checkpoint clear earlier outputs",
    },
    "--strict": {"action": "store_true", "help": "quarantine faulty messages"},
    "--follow": {
        "action": "store_true",
        "help": "run until stopped, not until caught up",
    },
    "--every": {
        "default": "0 seconds",
        "help": "with --follow: the time between micro-batches",
    },
    "--history": {
        "metavar": "TABLE",
        "help": "for actual-vs-expected: the stored records",
    },
    "--model": {
        "metavar": "FOLDER",
        "help": "for message-scores: what the train command saved",
    },
    "--recent": {
        "type": int,
        "default": RECENT_BATCHES,
        "help": "batches to leave as they are",
    },
    "--keep": {
        "metavar": "FOLDER",
        "help": "a new folder for the table that the query builds",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new Parquet folder",
    },
    "--show": {
        "type": int,
        "default": 100,
        "help": "rows to print when there is no --output",
    },
}
_CSV_ARGS = ("csv", "--separator")
_CHUNK_ARGS = ("--chunk-size", "--progress", "--chunks-per-shipment", "--unordered")
_TRIGGER_ARGS = ("--batch-limit", "--follow", "--every")
_INGEST_ARGS = ("tables", "checkpoint", "--schema", "--replace", *_TRIGGER_ARGS)
_OUTPUT_ARGS = ("--output", "--show")
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "run": (run, (*_CSV_ARGS, "tables", "--chunk-size", *_OUTPUT_ARGS)),
    "publish": (publish_csv, (*_CSV_ARGS, "topic", "--schema", *_CHUNK_ARGS)),
    "ingest": (
        ingest,
        ("topic", *_INGEST_ARGS, "--infer-from", "--separator", "--strict"),
    ),
    "ingest-csv": (ingest_csv, (*_CSV_ARGS, *_INGEST_ARGS)),
    "report": (report, ("tables", *_OUTPUT_ARGS)),
    "watch": (
        watch,
        (
            "view",
            "messages",
            "location",
            "--history",
            "--model",
            *_TRIGGER_ARGS,
            *_OUTPUT_ARGS,
        ),
    ),
    "train": (train, ("history", "model")),
    "infer-schema": (infer_schema, _CSV_ARGS),
    "declare": (declare, ("tables", "--schema")),
    "load": (load, (*_CSV_ARGS, "tables", "--schema", "--slice-by", *_OUTPUT_ARGS)),
    "verify": (verify, ("tables", *_OUTPUT_ARGS)),
    "compact": (compact, ("folder", "--recent", "--raw", "--file-bytes")),
    "replay": (replay_rejected, ("folder", *_OUTPUT_ARGS)),
    "superseded": (superseded, ("folder",)),
    "backfill": (backfill, ("history", "tables", "--chunk-size")),
    "query": (query, ("name", "data_dir", "--keep", *_OUTPUT_ARGS)),
}
COMMAND_CHOICES = {"query": QUERIES, "watch": VIEWS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On argument or table errors, print a message and exit with status 1."""
    parser = argparse.ArgumentParser(prog="callyield", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, arguments) in COMMANDS.items():
        choices = COMMAND_CHOICES.get(name, {})
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog="\n".join(
                f"{key}\n    {_summary(func)}" for key, func in choices.items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callyield").setLevel(logging.INFO)
    command, _ = COMMANDS[args.command]
    try:
        command(get_or_create_session(f"callyield {args.command}"), args)
    except (AnalysisException, FileNotFoundError, OutputsInUse, ValueError) as error:
        parser.exit(1, f"callyield: {error}\n")


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _call_with_options[T](func: Callable[..., T], *args, **options) -> T:
    """Call a query or view with the non-None options; raise ValueError on a signature mismatch."""
    kwargs = {name: value for name, value in options.items() if value is not None}
    try:
        inspect.signature(func).bind(*args, **kwargs)
    except TypeError as error:
        raise ValueError(f"{func.__name__}: {error}") from None
    return func(*args, **kwargs)


def _csv_source(spark: SparkSession, args: argparse.Namespace) -> CsvFiles:
    return CsvFiles(spark, args.csv, args.separator)


def _declared_schema(args: argparse.Namespace) -> StructType:
    return StructType.fromDDL(args.schema) if args.schema else bank.RECORD_SCHEMA


def _resolve_message_schema(
    spark: SparkSession, args: argparse.Namespace, topic: Topic
) -> StructType:
    if args.infer_from:
        return CsvFiles(spark, args.infer_from, args.separator).infer_schema()
    try:
        return StructType.fromDDL(args.schema) if args.schema else topic.record()
    except UnknownRecord as error:
        raise ValueError(f"{error}; give --schema or --infer-from") from None


def _stored_outputs(store: Store) -> Outputs:
    """Return the output tables with the stored schema, falling back to the declared schema."""
    raw_table = bank.outputs().raw
    return bank.outputs(
        store.table(raw_table.name).columns
        if store.exists(raw_table)
        else raw_table.columns
    )


def _topic(spark: SparkSession, address: str, batch_limit: int | None = None) -> Topic:
    if not address.startswith(KAFKA_SCHEME):
        return MessageFolder(spark, address, files_per_batch=batch_limit)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"{address} is not of the form {KAFKA_SCHEME}HOST:PORT/TOPIC")
    options = get_conf_by_prefix(spark, "spark.callyield.topic.")
    if batch_limit:
        options["maxOffsetsPerTrigger"] = str(batch_limit)
    num_partitions = int(spark.conf.get("spark.callyield.topicPartitions", "1"))
    return KafkaTopic(spark, servers, name, options=options, partitions=num_partitions)


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.tables.startswith("jdbc:"):
        return DatabaseStore(Database.from_settings(spark, args.tables))
    return ParquetStore(spark, args.tables)


def _run_job(job: StreamJob, args: argparse.Namespace) -> None:
    if args.follow:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _sort_for_display(df: DataFrame) -> DataFrame:
    """Sort volume first and the long job ranking last, by descending count within each metric."""
    return df.orderBy(df.figure != "volume", "sort_pos", "figure", df.n.desc())


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=40)
