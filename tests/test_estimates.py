"""Tests that sketches, samples and watermarked counts stay within their stated error bounds."""

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from operator import itemgetter

import pytest

from callyield.operators.sampling import stratified_sample
from callyield.plans import live, segments
from callyield.sources import tables
from callyield.sources.backlog import Backlog
from callyield.streaming.frequent import FrequentSegments
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.plain_data import group_by, messages, records, yes_count


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    rows = (row for row in records(data_dir) if row["balance"] is not None)
    groups = group_by(rows, lambda row: (row["job"], row["deposit"] == "yes"))
    result = segments.approx_balance_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in result) == {
        (*key, len(g)): 1 for key, g in groups.items()
    }
    for job, subscribed, size, *quartiles in result:
        balances = [row["balance"] for row in groups[job, subscribed]]
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert estimate in balances
            assert sum(balance < estimate for balance in balances) / size <= q + 0.01
            assert sum(balance <= estimate for balance in balances) / size >= q - 0.01


def test_daily_reach_is_within_two_percent(spark, data_dir):
    get_profile = itemgetter(*segments.PROFILE_FIELDS)
    rows_with_profile = (
        row for row in messages(data_dir) if set(get_profile(row)) != {None}
    )
    rows_by_day = group_by(rows_with_profile, lambda row: row["msg_ts"].date())
    result = to_sorted_rows(segments.approx_daily_reach(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (day, len(rows)) for day, rows in rows_by_day.items()
    )
    seen_profiles = set()
    for day, _, daily_reach, cumulative_reach in result:
        daily_profiles = set(map(get_profile, rows_by_day[day]))
        seen_profiles |= daily_profiles
        assert daily_reach == pytest.approx(len(daily_profiles), rel=0.02)
        assert cumulative_reach == pytest.approx(len(seen_profiles), rel=0.02)


def test_sample_is_representative_of_each_channel(spark, data_dir):
    rows_by_channel = group_by(records(data_dir), "contact")
    samples_by_channel = group_by(
        segments.sampled_rate_preview(spark, data_dir).collect(), "contact"
    )
    assert samples_by_channel.keys() == rows_by_channel.keys()
    for contact, rows in rows_by_channel.items():
        sample = samples_by_channel[contact]
        assert len(set(sample)) == len(sample) == min(1000, len(rows))
        assert {row.weight for row in sample} == {len(rows) / len(sample)}
        get_columns = itemgetter("record_id", "contact", "job", "deposit")
        assert set(map(get_columns, sample)) <= set(map(get_columns, rows))
        true_rate = yes_count(rows) / len(rows)
        assert yes_count(sample) / len(sample) == pytest.approx(true_rate, abs=0.05)
        percentile_by_id = {
            key: i / len(rows)
            for i, key in enumerate(sorted(r["record_id"] for r in rows))
        }
        for i, row in enumerate(sorted(sample)):
            assert percentile_by_id[row.record_id] == pytest.approx(
                i / len(sample), abs=0.06
            )


def test_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    history_df = tables.history(spark, awkward_dir)
    sample = to_sorted_rows(
        stratified_sample(history_df, "contact", "record_id", size=20)
    )
    assert_rows_equal(
        stratified_sample(history_df.repartition(7), "contact", "record_id", size=20),
        sample,
    )
    assert (
        to_sorted_rows(
            stratified_sample(history_df, "contact", "record_id", size=20, seed=1)
        )
        != sample
    )


def test_frequent_segments_are_all_reported(spark, data_dir):
    get_segment = itemgetter("job", "marital", "education")
    exact_counts = Counter(
        get_segment(row) for row in messages(data_dir) if row["deposit"] == "yes"
    )
    result = live.approx_frequent_segments(spark, data_dir).collect()
    total = exact_counts.total()
    assert {key for key, n in exact_counts.items() if 200 * n >= total} <= {
        row[:3] for row in result
    }
    for row in result:
        assert row.all_depots == total
        assert 250 * exact_counts[row[:3]] >= total
        assert 0 <= exact_counts[row[:3]] - row.nb_depots <= total / 2001


def test_sketch_at_capacity_respects_size_and_error_bounds(spark, tmp_path):
    rng = random.Random(5)
    jobs = [None] * 100 + [
        rng.choice([f"rare {i}", f"some {i % 9}"]) for i in range(700)
    ]
    jobs += ["near miss"] * 50 + ["late"] * 150
    df = spark.createDataFrame(enumerate(jobs), "at int, job string")
    backlog = Backlog.of_rows(df, "at", waves=4)
    view = FrequentSegments(
        backlog.stream, str(tmp_path), ["job"], Fraction(1, 10), counters=20
    )
    backlog.feed(view.catch_up)

    assert view.state.read().count() <= 21
    estimates = {row.job: (row.n, row.n_all) for row in view.result().collect()}
    assert estimates.keys() == {None, "late"}
    for job, (estimate, total) in estimates.items():
        assert total == 1000 and 0 < jobs.count(job) - estimate <= 1000 / 21


def test_closed_hourly_windows_count_all_on_time_messages(spark, data_dir):
    watermark_delay = timedelta(hours=2)
    window_duration = timedelta(hours=1)
    rows, max_event_time, on_time_rows = messages(data_dir), None, []
    for _, batch in sorted(group_by(rows, "append_ts").items()):
        max_event_time = max(
            filter(None, [max_event_time, *(row["msg_ts"] for row in batch)])
        )
        on_time_rows += [
            row for row in batch if max_event_time - row["msg_ts"] < watermark_delay
        ]

    def group_by_closed_window(input_rows):
        groups = group_by(
            input_rows,
            lambda r: (
                r["msg_ts"].replace(minute=0, second=0, microsecond=0),
                r["contact"],
            ),
        )
        return {
            key: group
            for key, group in groups.items()
            if key[0] + window_duration <= max_event_time - watermark_delay
        }

    on_time_groups = group_by_closed_window(on_time_rows)
    all_groups = group_by_closed_window(rows)
    result = to_sorted_rows(live.stream_closed_hours(spark, data_dir))
    counts = {row[:2]: row[2:] for row in result}
    assert len(counts) == len(result)
    assert on_time_groups.keys() <= counts.keys() <= all_groups.keys()
    for key, (total, n_yes) in counts.items():
        assert len(on_time_groups.get(key, [])) <= total <= len(all_groups[key])
        assert (
            yes_count(on_time_groups.get(key, []))
            <= n_yes
            <= yes_count(all_groups[key])
        )


@pytest.mark.parametrize("size", [1_000, 1_500])
def test_sample_reaches_requested_size_when_all_hashes_are_high(spark, size):
    df = (
        spark.range(100_000)
        .filter("xxhash64(0, id) > 7.4e18")
        .selectExpr("id", "id % 2 AS kind")
    )
    sample_df = stratified_sample(df, "kind", "id", size)
    assert_rows_equal(sample_df.groupBy("kind").count(), [(0, size), (1, size)])
    assert sample_df.groupBy().sum("weight").first()[0] == pytest.approx(df.count())


def test_sampling_filters_candidates_before_sorting(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(100_000).selectExpr(
        "id", "IF(id < 7, 2, nullif(id % 2, 0)) AS kind"
    )
    sample_df = stratified_sample(df, "kind", "id", size=50)
    rank_expr = (
        "row_number() OVER (PARTITION BY kind ORDER BY xxhash64(0, id)) AS place"
    )
    expected_df = df.selectExpr("id", rank_expr).filter("place <= 50")
    assert sorted(row.id for row in sample_df.collect()) == sorted(
        row.id for row in expected_df.collect()
    )

    plan_node = sample_df._jdf.queryExecution().executedPlan()
    row_counts = []
    while plan_node.children().nonEmpty():
        plan_node = plan_node.children().head()
        if plan_node.nodeName() == "Sort":
            row_counts.clear()
        elif plan_node.metrics().contains("numOutputRows"):
            row_counts.append(plan_node.metrics().apply("numOutputRows").value())
    first_sort_input_count = row_counts[0]
    assert 107 <= first_sort_input_count < 300
