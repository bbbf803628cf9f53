"""Tests that live views are idempotent under batch replays and restarts with no new data."""

from functools import partial

import pytest

from callyield.bank import BY_JOB
from callyield.jobs.train import train_message_model
from callyield.plans.live import STREAM_RUNNING_TOTALS_SQL
from callyield.session import (
    SHUFFLE_PARTITIONS_CONF,
    STATE_PARTITIONS_CONF,
    STREAM_DEFAULTS,
)
from callyield.sources import tables
from callyield.sources.backlog import Backlog
from callyield.streaming.bank_views import VIEWS
from callyield.streaming.job import OutputsInUse
from callyield.streaming.totals import LogTotals
from tests.comparison import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.crashes import delete_last_commit


@pytest.fixture
def view_of(request, spark, awkward_dir, tmp_path):
    view_factory = VIEWS[request.param]
    history_df = tables.history(spark, awkward_dir)
    if request.param == "actual-vs-expected":
        return partial(view_factory, history=history_df)
    if request.param == "message-scores":
        train_message_model(history_df, str(tmp_path / "model"))
        return partial(view_factory, model=str(tmp_path / "model"))
    return view_factory


@pytest.mark.parametrize("view_of", VIEWS, indirect=True)
def test_restart_is_idempotent(spark, awkward_dir, tmp_path, view_of):
    backlog = Backlog.of_rows(
        tables.read_topic_capture(spark, awkward_dir), "append_ts", waves=2
    )
    view = view_of(backlog.stream, str(tmp_path / "view"))
    backlog.feed(view.catch_up)
    expected = to_sorted_rows(view.result())
    assert expected

    delete_last_commit(view.checkpoint)
    restarted_view = view_of(backlog.stream, str(tmp_path / "view"))
    for _ in range(2):
        restarted_view.catch_up()
        assert_rows_equal(restarted_view.result(), expected)


@pytest.mark.parametrize(
    "view_of", ["top-jobs", "closed-hours", "publish-bursts"], indirect=True
)
def test_view_is_empty_before_first_run(spark, awkward_dir, tmp_path, view_of):
    backlog = Backlog.of_rows(tables.read_topic_capture(spark, awkward_dir))
    assert view_of(backlog.stream, str(tmp_path / "view")).result().collect() == []


def test_view_rejects_existing_tables_without_checkpoint(spark, awkward_dir, tmp_path):
    (tmp_path / "current" / "v0").mkdir(parents=True)
    backlog = Backlog.of_rows(tables.read_topic_capture(spark, awkward_dir))
    with pytest.raises(OutputsInUse, match="no checkpoint"):
        VIEWS["channel-rates"](backlog.stream, str(tmp_path)).catch_up()


def test_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, awkward_dir, tmp_path, settings
):
    settings({**STREAM_DEFAULTS, STATE_PARTITIONS_CONF: 2})
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    backlog = Backlog.of_rows(tables.read_topic_capture(spark, awkward_dir), waves=2)
    view = VIEWS["channel-rates"](backlog.stream, str(tmp_path))
    backlog.feed(view.catch_up)
    assert_matches_sql(view.result(), STREAM_RUNNING_TOTALS_SQL, awkward_dir)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == original_partitions


def test_log_rows_redelivered_after_restart_are_deduplicated(spark, tmp_path):
    schema = "batch_id bigint, job string, nb_depots bigint"
    input_dir = str(tmp_path / "inbox")
    initial_rows = [(7, "clerk", 2), (7, None, 1), (7, None, 1)]
    for rows in (initial_rows, [*initial_rows, (3, None, 5), (9, "cook", 1)]):
        spark.createDataFrame(rows, schema).write.parquet(input_dir, mode="append")
        log_stream = spark.readStream.schema(schema).parquet(input_dir)
        totals = LogTotals(log_stream, str(tmp_path / "totals"), BY_JOB)
        totals.catch_up()
    assert_rows_equal(
        totals.result(), [("clerk", 2, 1, 7), (None, 6, 2, 7), ("cook", 1, 1, 9)]
    )
