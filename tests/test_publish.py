"""Tests for exactly-once publishing of chunks, including recovery from interruptions."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from callyield.jobs.publish import Outbox, PublishStats, publish
from callyield.sources.topics import (
    TopicCapture,
    KafkaTopic,
    MessageFolder,
    from_kafka_records,
)
from tests.comparison import assert_rows_equal

EXPECTED = [(i // 10, None, f'{{"n":{i}}}') for i in range(45)]


class FlakyTopic:
    """Topic wrapper that fails on the second send, either before or after delivery."""

    def __init__(self, topic: MessageFolder, delivers: bool):
        self.topic = topic
        self.announce = topic.announce
        self.delivers = delivers
        self.shipments = 0

    def send(self, messages, batch_id):
        self.shipments += 1
        if self.shipments != 2 or self.delivers:
            self.topic.send(messages, batch_id)
        if self.shipments == 2:
            raise ConnectionError("the line dropped")


@pytest.fixture
def numbered(spark):
    return spark.range(45).selectExpr("id AS row_id", "id AS n")


@pytest.fixture
def topic(spark, tmp_path):
    return MessageFolder(spark, str(tmp_path / "topic"))


def test_publish_returns_row_and_chunk_counts(numbered, topic):
    assert publish(numbered, topic, chunk_size=10) == PublishStats(rows=45, chunks=5)
    assert_rows_equal(topic.read(), EXPECTED)


@pytest.mark.parametrize("chunks_per_shipment", [None, 2])
def test_topic_preserves_row_order_within_and_across_runs(
    numbered, topic, chunks_per_shipment
):
    topic = replace(topic, chunks_per_shipment=chunks_per_shipment)
    assert publish(numbered.limit(0), topic) == PublishStats(0, 0)
    for start_offset in (0, 45):
        shuffled_df = numbered.withColumn("n", numbered.n + start_offset).repartition(4)
        assert publish(shuffled_df, topic, chunk_size=10) == PublishStats(45, 5)
    stored_df = topic.spark.read.parquet(topic.path, recursiveFileLookup=True)
    assert_rows_equal(
        stored_df.select("msg_offset", "value"),
        [(i, f'{{"n":{i}}}') for i in range(90)],
    )


def test_topic_stores_schema_and_rejects_mismatch(numbered, topic):
    publish(numbered, topic)
    assert topic.record().simpleString() == "struct<n:bigint>"
    with pytest.raises(ValueError, match="other fields"):
        publish(numbered.withColumn("n", numbered.n.cast("string")), topic)


def test_kafka_batches_are_written_in_order_by_one_task_each(
    spark, numbered, monkeypatch
):
    batches = []
    fake_save = lambda writer: batches.append(writer._df.rdd.glom().collect())
    monkeypatch.setattr(type(numbered.write), "save", fake_save)
    kafka = KafkaTopic(spark, "broker.example:9092", "calls", chunks_per_shipment=2)
    publish(numbered.repartition(4), kafka, chunk_size=10)
    assert [len(task_rows) for [task_rows] in batches] == [20, 20, 5]
    assert [row for [task_rows] in batches for row in task_rows] == [
        message[1:] for message in EXPECTED
    ]


def test_kafka_partitions_are_written_in_parallel_preserving_order(
    spark, numbered, monkeypatch
):
    rows_by_task = []
    fake_save = lambda writer: rows_by_task.extend(writer._df.rdd.glom().collect())
    monkeypatch.setattr(type(numbered.write), "save", fake_save)
    kafka = KafkaTopic(spark, "broker.example:9092", "calls", partitions=3)
    publish(numbered.repartition(4), kafka, chunk_size=10)
    expected = [(key, value, chunk_id % 3) for chunk_id, key, value in EXPECTED]
    assert rows_by_task == [
        [row for row in expected if row[2] == partition] for partition in range(3)
    ]


def test_restart_sends_only_unsent_chunks(spark, numbered, topic, tmp_path):
    def restart(source_df) -> Outbox:
        outbox = Outbox(spark, str(tmp_path / "outbox"), topic)
        assert outbox.fill(lambda: source_df, chunk_size=10) == PublishStats(45, 5)
        return outbox

    assert restart(numbered).send(stop_at=2) == 2
    assert_rows_equal(topic.read(), EXPECTED[:20])
    modified_df = numbered.filter("n > 40")
    assert restart(modified_df).send(chunks_per_shipment=2) == 3
    assert restart(numbered).send() == 0
    assert_rows_equal(topic.read(), EXPECTED)


@pytest.mark.parametrize(
    "delivers", [False, True], ids=["before delivery", "after delivery"]
)
def test_crash_during_send_causes_no_data_loss_or_duplicates(
    spark, numbered, topic, tmp_path, delivers
):
    outbox = Outbox(spark, str(tmp_path / "outbox"), FlakyTopic(topic, delivers))
    outbox.fill(lambda: numbered, chunk_size=10)
    with pytest.raises(ConnectionError):
        outbox.send(chunks_per_shipment=2)
    assert (
        Outbox(spark, str(tmp_path / "outbox"), topic).send(chunks_per_shipment=3) == 3
    )
    assert_rows_equal(topic.read(), EXPECTED)


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "calls", options={"minPartitions": "64"}
    )
    assert topic.read_options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "calls",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.write_options["topic"] == "calls"


def test_kafka_records_are_mapped_to_capture_schema(spark, awkward_dir):
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "calls", 3, 17, datetime(2025, 3, 10, tzinfo=UTC))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(kafka_df)
    assert (
        messages_df.dtypes
        == TopicCapture(spark, f"{awkward_dir}/topic_messages.parquet").read().dtypes
    )
    assert_rows_equal(
        messages_df,
        [(17, 3, datetime(2025, 3, 10), datetime(2025, 3, 10), None, b"{}")],
    )
