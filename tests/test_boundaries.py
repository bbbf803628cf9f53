"""Hand-computed test cases at, and just past, each rule's boundary."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from callyield.bank import BY_JOB, SUBSCRIBED
from callyield.operators.log_audits import BATCHES_PER_BLOCK, rate_alerts
from callyield.operators.record_quality import reconcile
from callyield.operators.reports import pareto_summary
from callyield.operators.segments import rate_by_decile
from callyield.sources.topics import CAPTURE_SCHEMA, TopicCapture
from callyield.streaming.bank_views import VIEWS
from callyield.streaming.redeliveries import BUCKET_BITS
from callyield.streaming.totals import LEDGER_BUCKET_BITS, LogTotals
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.crashes import get_file_mtimes, delete_last_commit

START = datetime(2025, 3, 10, tzinfo=UTC)
TICK_SECONDS = 1e-6
SUBSCRIBER_MESSAGE = b'{"job":"clerk","deposit":"yes"}'


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that restarts a view and feeds it a ``(offset, seconds, value)`` batch."""

    def run_batch(view_name: str, messages):
        rows = [
            (offset, 0, START, START + timedelta(seconds=seconds), None, value)
            for offset, seconds, value in messages
        ]
        input_dir = str(tmp_path / "inbox")
        spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        view = VIEWS[view_name](
            TopicCapture(spark, input_dir).stream(), str(tmp_path / "view")
        )
        view.catch_up()
        return view

    return run_batch


def corrupt_bucket_files(bucket_dir) -> dict:
    """Corrupt a bucket's Parquet files so that any read fails, and return their mtimes."""
    files = list(bucket_dir.rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"made unreadable by the test")
    return get_file_mtimes(bucket_dir)


@pytest.mark.parametrize(
    ("second", "bars"), [(30, [50, 30, 20]), (29, [50, 29, 16, 5])]
)
def test_pareto_cutoff_is_exactly_80_percent(spark, second, bars):
    counts_df = spark.createDataFrame(
        zip("abcd", [50, second, 45 - second, 5]), "job string, n long"
    )
    result = pareto_summary(counts_df, "job", "n").orderBy("sort_pos").collect()
    assert [(row.n, row.is_tail) for row in result] == [
        (n, n == bars[-1]) for n in bars
    ]


@pytest.mark.parametrize(
    ("won", "is_alert"), [(65, False), (66, True), (35, False), (34, True)]
)
def test_alerts_only_beyond_three_sigma_with_baseline_spanning_blocks(
    spark, won, is_alert
):
    # The previous 20 batches convert at 50%, so sigma is 5 for the last batch's 100 records.
    yes_counts = [0] * (BATCHES_PER_BLOCK - 15) + [40] + [50] * 18 + [60, won]
    rows = [(3 * i, "cellular", 100, n_yes) for i, n_yes in enumerate(yes_counts)]
    log_df = spark.createDataFrame(
        rows, "batch_id long, contact string, total long, yes_count long"
    )
    assert_rows_equal(
        rate_alerts(log_df).filter(f"batch_id = {rows[-1][0]}"),
        [(rows[-1][0], 100, won, 0.5, 50.0, is_alert)],
    )


def test_reconcile_attributes_missing_to_later_duplicates_and_surplus_to_first(spark):
    rows = [
        (1, "twice"),
        (2, "twice"),
        (2, "twice"),
        (1, None),
        (2, None),
        (2, "never"),
    ]
    sent_df = spark.createDataFrame(rows, "file bigint, job string")
    stored_df = spark.createDataFrame(
        zip(["twice", "twice", None, None, None, "other"]), "job string"
    )
    assert_rows_equal(
        reconcile(sent_df, stored_df, "file"), [(1, 2, 2, 0, 1), (2, 4, 2, 2, 0)]
    )


def test_tied_values_share_lowest_decile(spark):
    ages = [20, 21, 22, 23, 23, 23, 24, *[30] * 12, 99, None]
    rows = [(age, "yes" if age == 23 else "no") for age in ages]
    records_df = spark.createDataFrame(rows, "age int, deposit string")
    deciles_df = rate_by_decile(records_df, ["age"], SUBSCRIBED)
    expected = [
        (0, None, None, 1, 0),
        (1, 20, 21, 2, 0),
        (2, 22, 23, 4, 3),
        (4, 24, 30, 13, 0),
    ]
    assert_rows_equal(
        deciles_df.drop("field", "yes_rate"), [*expected, (10, 99, 99, 1, 0)]
    )


def test_burst_ends_only_when_gap_exceeds_thirty_seconds(deliver):
    deliver("publish-bursts", [(0, 0, SUBSCRIBER_MESSAGE), (1, 30, None)])
    view = deliver(
        "publish-bursts",
        [(2, 10, None), (3, 60, None), (4, 90 + TICK_SECONDS, SUBSCRIBER_MESSAGE)],
    )
    assert_rows_equal(view.result().select("n_messages", "yes_count"), [(4, 1), (1, 1)])


def test_resend_detection_window_is_exactly_ten_minutes(deliver):
    deliver("resent-messages", [(0, 0, b"a"), (1, 0, b"b"), (2, 600, b"c")])
    view = deliver(
        "resent-messages",
        [(3, 600, b"a"), (4, 600 + TICK_SECONDS, b"b"), (5, 601, b"b")],
    )
    assert_rows_equal(view.result(), [(0, 3, 0, 0, 600_000_000), (0, 5, 0, 4, 999_999)])


@pytest.mark.parametrize(
    "name", ["publish-bursts", "job-milestones", "resent-messages", "online-model"]
)
def test_out_of_order_batch_fails_and_leaves_view_unchanged(deliver, name):
    view = deliver(
        name, [(offset, 86_400, SUBSCRIBER_MESSAGE) for offset in range(1, 11)]
    )
    rows_before = to_sorted_rows(view.result())
    with pytest.raises(StreamingQueryException, match="batch 1 goes back in time"):
        deliver(name, [(0, 86_400 - TICK_SECONDS, SUBSCRIBER_MESSAGE)])
    assert to_sorted_rows(view.result()) == rows_before != []


def test_late_redelivery_is_deduplicated_without_accessing_other_buckets(
    deliver, tmp_path
):
    other_bucket_offset = 5 << BUCKET_BITS
    deliver("distinct-messages", [(7, 0, SUBSCRIBER_MESSAGE)])
    deliver("distinct-messages", [(other_bucket_offset, 1, SUBSCRIBER_MESSAGE)])
    other_bucket = tmp_path / "view" / "offsets" / "bucket=b0_5"
    mtimes_before = corrupt_bucket_files(other_bucket)
    view = deliver(
        "distinct-messages", [(7, 0, SUBSCRIBER_MESSAGE), (8, 2, SUBSCRIBER_MESSAGE)]
    )
    assert_rows_equal(
        view.result().select("msg_offset"), [(7,), (8,), (other_bucket_offset,)]
    )
    assert get_file_mtimes(other_bucket) == mtimes_before


def test_late_log_row_is_counted_once_without_accessing_other_buckets(spark, tmp_path):
    schema = "batch_id bigint, job string, nb_depots bigint"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    log_stream = spark.readStream.schema(schema).parquet(str(input_dir))
    totals = LogTotals(log_stream, str(tmp_path / "totals"), BY_JOB)

    def merge_batches(*batch_ids: int) -> None:
        log_df = spark.createDataFrame(
            [(batch_id, "clerk", 1) for batch_id in batch_ids], schema
        )
        log_df.coalesce(1).write.parquet(str(input_dir), mode="append")
        totals.catch_up()

    other_bucket_batch_id = 5 << LEDGER_BUCKET_BITS
    ledger_dir = tmp_path / "totals" / "merged"
    merge_batches(1, other_bucket_batch_id)
    mtimes_before = corrupt_bucket_files(ledger_dir / "bucket=b5")
    merge_batches(1, 2)
    merge_batches(1, 3)
    delete_last_commit(totals.checkpoint)
    totals.catch_up()
    assert_rows_equal(totals.result(), [("clerk", 4, 4, other_bucket_batch_id)])
    assert get_file_mtimes(ledger_dir / "bucket=b5") == mtimes_before
    assert sorted(path.name for path in (ledger_dir / "bucket=b0").iterdir()) == [
        "batch=1",
        "batch=2",
    ]
