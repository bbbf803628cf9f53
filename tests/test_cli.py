"""End-to-end CLI tests, from CSV files to the dashboard. All customer data is synthetic."""

import shutil

import pytest

from callyield import bank
from callyield.cli import main
from callyield.plans.live import STREAM_ACTUAL_VS_EXPECTED_SQL
from callyield.plans.maintenance import DEDUPE_RAW_RECORDS_SQL
from callyield.sources.topics import KafkaTopic, MessageFolder
from callyield.storage.database import Database
from callyield.storage.stores import ParquetStore
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.plain_data import messages, records

CSV_LINES = [
    "41,clerk,single,primary,no,12,yes,no,cellular,5,may,90,1,-1,0,unknown,yes",
    "35,clerk,married,primary,no,0,no,no,cellular,6,may,40,2,-1,0,unknown,no",
    "58,nurse,married,primary,no,4294967296,no,no,telephone,7,jun,300,1,-1,0,unknown,yes",
]
EXPECTED_DASHBOARD_ROWS = [
    ("volume", "3", None, 3, None, None),
    ("job", "clerk", None, 1, None, 1),
    ("job", "nurse", None, 1, None, 2),
    ("marital", "single", None, 1, 0.5, None),
    ("marital", "married", None, 1, 0.5, None),
    ("education", "primary", None, 2, 1.0, None),
    ("contact", "cellular", None, 2, 0.5, None),
    ("contact", "telephone", None, 1, 1.0, None),
    ("housing", "yes", "yes", 1, None, None),
    ("housing", "yes", "no", 0, None, None),
    ("housing", "no", "yes", 1, None, None),
    ("housing", "no", "no", 1, None, None),
]


@pytest.fixture
def callyield(spark, awkward_dir, tmp_path, capsys):
    """Write ``{home}/export/calls.csv`` and provide a CLI runner that returns captured stdout."""
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "calls.csv").write_text(
        "\n".join([",".join(bank.RECORD_SCHEMA.names), *CSV_LINES])
    )

    def run_cli(command: str, *extra_args: str) -> str:
        main(
            [
                *(
                    arg.format(home=tmp_path, data=awkward_dir)
                    for arg in command.split()
                ),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_rerun_produces_same_report_regardless_of_column_order(
    callyield, written, tmp_path
):
    callyield("run {home}/export {home}/tables --output {home}/first")
    assert_rows_equal(written("first"), EXPECTED_DASHBOARD_ROWS)
    assert "telephone" in callyield("report {home}/tables")

    csv_path = tmp_path / "export" / "calls.csv"
    reordered_lines = (
        ";".join(reversed(line.split(",")))
        for line in csv_path.read_text().splitlines()
    )
    csv_path.write_text("\n".join(reordered_lines))
    callyield("run {home}/export {home}/tables --separator ; --output {home}/report")
    assert_rows_equal(written("report"), EXPECTED_DASHBOARD_ROWS)


def test_publish_ingest_compact_and_report_as_separate_jobs(callyield, written):
    publish_cmd = (
        "publish {home}/export {home}/topic --chunk-size 2 --progress {home}/progress"
    )
    assert "3 rows in 2 chunks; sent 2" in callyield(
        f"{publish_cmd} --chunks-per-shipment 1"
    )
    assert "sent 0" in callyield(publish_cmd)
    schema = callyield("infer-schema {home}/export")
    assert "balance BIGINT" in schema
    callyield(
        "ingest {home}/topic {home}/tables {home}/checkpoint --strict --schema", schema
    )
    callyield("compact {home}/tables")
    callyield("verify {home}/tables")
    callyield("report {home}/tables --output {home}/report")
    assert_rows_equal(written("report"), EXPECTED_DASHBOARD_ROWS)


def test_ingest_defaults_to_published_schema(spark, callyield, written, tmp_path):
    csv_path = tmp_path / "export" / "calls.csv"
    csv_path.write_text(csv_path.read_text().replace("4294967296", "n/a"))
    callyield("publish {home}/export {home}/topic")
    callyield("ingest {home}/topic {home}/tables {home}/checkpoint")
    callyield("verify {home}/tables")
    store = ParquetStore(spark, str(tmp_path / "tables"))
    assert_rows_equal(
        store.read(store.table("bank_data")).select("balance"), zip(["12", "0", "n/a"])
    )


@pytest.mark.parametrize("topic", ["{home}/topic", "kafka://a.example:1/calls"])
def test_ingest_rejects_topic_without_schema(callyield, capsys, topic):
    with pytest.raises(SystemExit, match="1"):
        callyield("ingest " + topic + " {home}/tables {home}/checkpoint")
    assert "give --schema or --infer-from" in capsys.readouterr().err


def test_replay_recovers_record_with_invalid_outcome(callyield, written, tmp_path):
    csv_path = tmp_path / "export" / "calls.csv"
    csv_path.write_text(csv_path.read_text().replace("unknown,yes", "unknown,YES", 1))
    callyield("publish {home}/export {home}/topic")
    callyield("ingest {home}/topic {home}/tables {home}/checkpoint --strict")
    assert "bad_outcome" in callyield("replay {home}/tables")
    assert "files before, 2 after" in callyield("compact {home}/tables --raw")
    callyield("report {home}/tables --output {home}/report")
    assert_rows_equal(written("report"), EXPECTED_DASHBOARD_ROWS)
    assert callyield("superseded {home}/tables") == ""


def test_ingest_csv_requires_replace_to_overwrite_previous_run(
    callyield, written, capsys
):
    callyield("declare {home}/tables")
    callyield("ingest-csv {home}/export {home}/tables {home}/first")
    with pytest.raises(SystemExit, match="1"):
        callyield("ingest-csv {home}/export {home}/tables {home}/second")
    assert "ask to replace them" in capsys.readouterr().err
    callyield("ingest-csv {home}/export {home}/tables {home}/second --replace")
    callyield("report {home}/tables --output {home}/report")
    assert_rows_equal(written("report"), EXPECTED_DASHBOARD_ROWS)


def test_output_tables_support_jdbc_storage(spark, callyield, written, settings):
    url = Database.embedded(spark).url
    settings({"spark.callyield.jdbc.pushDownPredicate": "false"})
    callyield("publish {home}/export {home}/topic --unordered")
    callyield(
        "ingest {home}/topic " + url + " {home}/checkpoint --infer-from {home}/export"
    )
    callyield("verify", url)
    callyield("report --output {home}/report", url)
    assert_rows_equal(written("report"), EXPECTED_DASHBOARD_ROWS)


def test_kafka_url_and_options_are_passed_to_connector(
    spark, callyield, settings, monkeypatch, tmp_path
):
    captured_options = {}

    def fake_stream(topic: KafkaTopic):
        captured_options.update(topic.read_options)
        return MessageFolder(spark, str(tmp_path / "topic")).stream()

    monkeypatch.setattr(KafkaTopic, "stream", fake_stream)
    settings({"spark.callyield.topic.failOnDataLoss": "true"})
    ingest_cmd = "ingest kafka://a.example:1,b.example:2/calls {home}/out {home}/at --batch-limit 9"
    callyield(ingest_cmd + " --infer-from {home}/export")
    assert captured_options["kafka.bootstrap.servers"] == "a.example:1,b.example:2"
    assert (
        captured_options["subscribe"],
        captured_options["maxOffsetsPerTrigger"],
    ) == ("calls", "9")
    assert captured_options["failOnDataLoss"] == "true"
    with pytest.raises(SystemExit, match="1"):
        callyield("ingest kafka://a.example:1 {home}/tables {home}/at")


def test_load_counts_invalid_rows(callyield, written):
    callyield("load {home}/export/calls.csv {home}/tables --output {home}/summary")
    assert_rows_equal(written("summary").select("n_bad_number", "n_loaded"), [(1, 2)])


def test_backfill_accounts_for_every_record(spark, callyield, awkward_dir, tmp_path):
    callyield("backfill {data}/bank_records.parquet {home}/tables --chunk-size 600")
    log_df = ParquetStore(spark, str(tmp_path / "tables")).read(
        bank.outputs().log(bank.BY_HOUSING)
    )
    assert_rows_equal(
        log_df.groupBy("batch_id").sum("nb"),
        [(0, 600), (1, len(records(awkward_dir)) - 600)],
    )

    callyield("declare {home}/tables")
    with pytest.raises(SystemExit, match="logs disagree with the raw table"):
        callyield("verify {home}/tables")


def test_watch_runs_views_on_captured_messages(
    callyield, written, awkward_dir, tmp_path
):
    (tmp_path / "capture").mkdir()
    shutil.copy(f"{awkward_dir}/topic_messages.parquet", tmp_path / "capture")
    history_option = "--history {data}/bank_records.parquet"
    callyield(
        "watch actual-vs-expected {home}/capture {home}/a --output {home}/days "
        + history_option
    )
    assert_matches_sql(written("days"), STREAM_ACTUAL_VS_EXPECTED_SQL, awkward_dir)

    scoring_cmd = "watch message-scores {home}/capture {home}/b --output {home}/scores"
    with pytest.raises(SystemExit, match="1"):
        callyield(scoring_cmd)
    assert "learned" in callyield("train {data}/bank_records.parquet {home}/model")
    callyield(scoring_cmd + " --model {home}/model")
    assert written("scores").count() == len(messages(awkward_dir))


def test_query_keep_option_persists_table(callyield, written, awkward_dir):
    callyield(
        "query dedupe_raw_records {data} --keep {home}/repaired --output {home}/kept"
    )
    assert_matches_sql(written("kept"), DEDUPE_RAW_RECORDS_SQL, awkward_dir)
    assert set(bank.STORED_RECORD_SCHEMA.names) < set(written("repaired").columns)


def test_help_includes_query_descriptions(callyield, capsys):
    with pytest.raises(SystemExit, match="0"):
        callyield("query --help")
    assert "job_ranking\n    All jobs ranked" in capsys.readouterr().out
