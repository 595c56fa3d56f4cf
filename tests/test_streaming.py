"""Tests for streaming output timing, late data handling and state eviction."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chronofleet import jobs
from chronofleet.fleet import SHARED_DEVICEIDS
from chronofleet.functions.time import MINUTE
from chronofleet.jobs.timing import monitors
from chronofleet.operators.windows import assign_window
from chronofleet.session import TASK_ROWS
from chronofleet.sources.records import ACTION
from chronofleet.sources.tables import stream_actions
from chronofleet.storage.folders import Location
from chronofleet.streaming.job import (
    UNBOUNDED_LATENESS,
    BOUNDED_FEED,
    FeedConfig,
    InputEndedError,
    StreamJob,
)
from tests import fleets
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_normalized_arrow,
    collect_rows,
)
from tests.fleets import make_action, at, make_report

DAY_MINUTES = 24 * 60
ORDERED_STREAMS = (
    "live_over_aggregation",
    "live_pattern_recognition",
    "stream_user_sessions",
    "stream_device_silence",
    "stream_status_changes",
    "stream_unanswered_links",
)


class StreamingJobHarness:
    """Writes records to the history tables and broker log, and runs a job after each batch."""

    def __init__(self, spark, base_dir, job, feed=FeedConfig()):
        self._spark = spark
        self._folder = base_dir
        self._job = job
        self._feed = feed
        self._first_ids = itertools.count(0, 100)

    def after(self, *records, feed=None):
        actions = [record for record in records if "actionid" in record]
        reports = [record for record in records if "status" in record]
        data_dir = fleets.write(
            self._folder / "data",
            device_actions=fleets.make_history_rows(actions),
            device_status=fleets.make_history_rows(reports),
            broker_messages=fleets.messages(
                actions, "fleet/actions", next(self._first_ids)
            )
            + fleets.messages(reports, "fleet/status", next(self._first_ids)),
        )
        return self._job(
            self._spark,
            data_dir,
            out=str(self._folder / "out"),
            feed=feed or self._feed,
        )


def tick(minutes, deviceid=9):
    return make_action(0, 9, deviceid, "keepAlive", minutes)


def online(minutes, deviceid=9):
    return make_report(deviceid, "probe", "online", minutes)


@pytest.mark.parametrize(("disorder", "count"), [(timedelta(0), 1), (6 * MINUTE, 2)])
def test_late_row_for_closed_window_is_dropped(spark, tmp_path, disorder, count):
    harness = StreamingJobHarness(
        spark, tmp_path, jobs.live_tumbling_window, FeedConfig(disorder)
    )
    harness.after(tick(20), tick(35))
    counts_df = harness.after(tick(21), tick(31), tick(50))
    assert_rows_equal(counts_df, [(at(20), at(30), count), (at(30), at(40), 2)])


def test_cumulate_window_emits_steps_before_cycle_ends(spark, tmp_path):
    steps_df = StreamingJobHarness(spark, tmp_path, jobs.live_cumulate_window).after(
        tick(20), tick(24)
    )
    assert_rows_equal(steps_df, [(at(20), at(22), 1), (at(20), at(24), 1)])


def test_running_count_waits_for_rows_with_same_timestamp(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.live_over_aggregation)
    count_col = "number_of_results_per_device"
    assert_rows_equal(harness.after(tick(1), tick(2)).select(count_col), [(1,)])
    assert_rows_equal(
        harness.after(tick(2), tick(3, deviceid=8)).select(count_col),
        [(1,), (3,), (3,)],
    )


def test_unanswered_link_is_emitted_after_both_streams_pass_deadline(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.stream_unanswered_links)
    links = [make_action(1, 1, 1, "openLink", 0), make_action(2, 1, 2, "openLink", 0)]
    assert_rows_equal(harness.after(*links, tick(30), online(1)), [])
    alerts_df = harness.after(tick(31), online(2, deviceid=2), online(3))
    assert_rows_equal(alerts_df, [(1, 1, 1, at(0), at(2))])


def test_device_silence_is_emitted_on_detection_and_updated_when_it_ends(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, jobs.stream_device_silence)

    def make_heartbeats(minutes):
        return tick(minutes), online(minutes)

    assert_rows_equal(
        harness.after(tick(0, deviceid=1), *make_heartbeats(DAY_MINUTES)), []
    )
    assert_rows_equal(
        harness.after(*make_heartbeats(DAY_MINUTES + 5)), [(1, at(0), None)]
    )
    assert_rows_equal(
        harness.after(online(1500, deviceid=1), *make_heartbeats(1501)),
        [(1, at(0), at(1500))],
    )


def test_session_closes_without_another_action_from_same_user(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.stream_user_sessions)
    assert_rows_equal(
        harness.after(make_action(1, 1, 1, "raiseFault", 0), tick(10)), []
    )
    assert_rows_equal(
        harness.after(
            make_action(2, 1, 2, "reboot", 10),
            make_action(3, 1, 1, "reboot", 10),
            tick(20),
        ),
        [],
    )
    assert_rows_equal(harness.after(tick(21)), [(1, at(0), at(20), 3, 2, 1)])


def test_action_that_advances_watermark_closes_session(spark, tmp_path):
    sessions_df = StreamingJobHarness(spark, tmp_path, jobs.stream_user_sessions).after(
        tick(0), tick(60)
    )
    assert_rows_equal(sessions_df, [(9, at(0), at(10), 1, 1, 0)])


def test_late_record_is_assigned_to_first_open_changelog_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.changelog_user_counts)
    first_day = at(0).date()
    second_day = at(DAY_MINUTES).date()
    assert_rows_equal(
        harness.after(tick(0), tick(DAY_MINUTES)), [(first_day, "+I", 9, 1)]
    )
    assert_rows_equal(
        harness.after(tick(1), feed=FeedConfig(ends=True)),
        [(first_day, "+I", 9, 1), (second_day, "-U", 9, 1), (second_day, "+U", 9, 3)],
    )
    with pytest.raises(InputEndedError):
        harness.after(tick(2), feed=FeedConfig(ends=True))


@pytest.fixture
def started_queries(monkeypatch):
    queries, original_start = [], StreamJob.start

    def start_and_record(*args):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(StreamJob, "start", start_and_record)
    return queries


@pytest.mark.parametrize("name", ["live_window_join", "stream_recent_status_join"])
def test_time_bounded_joins_evict_expired_state(spark, tmp_path, started_queries, name):
    records = [
        make_record(minutes)
        for minutes in range(0, 400, 20)
        for make_record in (tick, online)
    ]
    assert (
        StreamingJobHarness(spark, tmp_path, getattr(jobs, name))
        .after(*records)
        .count()
        == 20
    )
    (join_metrics,) = started_queries[-1].lastProgress.stateOperators
    assert join_metrics.numRowsRemoved >= len(records) - 2


def test_join_salts_configured_hot_device_from_first_run(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.live_regular_join)
    harness.after(online(0), online(0, deviceid=8), feed=FeedConfig(hot_devices=(9,)))
    assert (
        harness.after(*map(tick, range(20)), tick(0, deviceid=8), online(1)).count()
        == 41
    )
    salt_grids_df = spark.read.parquet(f"{tmp_path}/out/join_spread/batch=0").drop(
        "query"
    )
    assert_rows_equal(
        salt_grids_df, [(9, 2, 2), *[(deviceid, 4, 1) for deviceid in SHARED_DEVICEIDS]]
    )


def test_gateway_is_salted_despite_few_rows_in_initial_backlog(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.live_regular_join)
    harness.after(online(0, deviceid=1))
    actions = [
        tick(minutes, deviceid=1 if minutes % 3 == 0 else 100 + minutes)
        for minutes in range(90)
    ]
    assert harness.after(*actions, online(1, deviceid=1)).count() == 60
    state_df = spark.read.load(
        f"{tmp_path}/out/checkpoints/result", "statestore", joinSide="left"
    )
    partition_counts = collect_rows(
        state_df.where("value.deviceid = 1").groupBy("partition_id").count()
    )
    assert (
        len(partition_counts) > 1 and sum(count for _, count in partition_counts) == 30
    )


@pytest.mark.parametrize("name", ["live_regular_join", "stream_recent_status_join"])
def test_resalting_splits_newly_hot_device_without_duplicate_pairs(
    spark, tmp_path, name
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "5")
    harness = StreamingJobHarness(session, tmp_path, getattr(jobs, name))
    harness.after(online(0))
    assert (
        harness.after(
            *[tick(n / 30) for n in range(31)], feed=FeedConfig(respread=True)
        ).count()
        == 31
    )
    joined_df = harness.after(tick(2), online(1))
    assert (
        joined_df.count()
        == joined_df.distinct().count()
        == (64 if name == "live_regular_join" else 34)
    )
    salt_grid = (
        spark.read.parquet(f"{tmp_path}/out/join_spread/batch=1")
        .where("deviceid = 9")
        .first()
    )
    assert salt_grid["_height"] > 1


@pytest.mark.parametrize("name", ORDERED_STREAMS)
def test_ordered_streams_do_not_use_state_store(spark, tmp_path, started_queries, name):
    StreamingJobHarness(
        spark, tmp_path, getattr(jobs, name), FeedConfig(UNBOUNDED_LATENESS)
    ).after(tick(0), online(0))
    assert not any(query.lastProgress.stateOperators for query in started_queries)


def test_backlog_with_bounded_lateness_is_split_into_micro_batches(
    spark, tmp_path, started_queries
):
    for part in range(6):
        actions = [tick(10 * part + minute) for minute in range(10)]
        data_dir = fleets.write(
            tmp_path, broker_messages=fleets.messages(actions, first_id=10 * part)
        )
        time.sleep(0.02)
    counts_df = jobs.live_tumbling_window(
        spark, data_dir, feed=FeedConfig(ends=True, max_files=2)
    )
    assert_rows_equal(
        counts_df, [(at(10 * part), at(10 * part + 10), 10) for part in range(6)]
    )
    batch_sizes = [
        progress.numInputRows for progress in started_queries[1].recentProgress
    ]
    assert batch_sizes[:3] == [20, 20, 20]


@pytest.mark.parametrize("ends", [True, False])
def test_state_uses_session_shuffle_partitions_even_for_small_input(
    spark, tmp_path, started_queries, ends
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", cores + 1)
    StreamingJobHarness(
        session, tmp_path, jobs.live_group_aggregation, FeedConfig(ends=ends)
    ).after(tick(0))
    (aggregation_metrics,) = started_queries[-1].lastProgress.stateOperators
    assert aggregation_metrics.numShufflePartitions == cores + 1


def test_ended_job_can_be_rerun_but_rejects_new_input(spark, tmp_path, started_queries):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    fleets.write(data_dir, broker_messages=fleets.messages([tick(0)]))
    for _ in range(2):
        assert_rows_equal(
            jobs.live_tumbling_window(spark, str(data_dir), out=output_dir),
            [(at(0), at(10), 1)],
        )
    started_queries.clear()
    with pytest.raises(InputEndedError):
        jobs.live_tumbling_window(
            spark, str(data_dir), out=output_dir, feed=FeedConfig()
        )
    fleets.write(data_dir, broker_messages=fleets.messages([tick(50)], first_id=2))
    for _ in range(2):
        with pytest.raises(InputEndedError):
            jobs.live_tumbling_window(spark, str(data_dir), out=output_dir)
    assert not started_queries


def test_polling_job_runs_until_stopped(spark, tmp_path):
    session = spark.newSession()
    data_dir = tmp_path / "data"
    result_dir = tmp_path / "out" / "result"

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    fleets.write(data_dir, broker_messages=fleets.messages([tick(0)]))
    options = {
        "out": str(result_dir.parent),
        "feed": FeedConfig(poll=timedelta(milliseconds=200)),
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.live_tumbling_window, session, str(data_dir), **options
        )
        try:
            wait_until(lambda: len(session.streams.active) == 2)
            fleets.write(
                data_dir, broker_messages=fleets.messages([tick(15)], first_id=2)
            )
            wait_until(
                lambda: spark.read.schema("n bigint").parquet(str(result_dir)).count()
                == 1
            )
            fleets.write(
                data_dir, broker_messages=fleets.messages([tick(25)], first_id=3)
            )
            wait_until(
                lambda: spark.read.schema("n bigint").parquet(str(result_dir)).count()
                == 2
            )
        finally:
            for query in session.streams.active:
                query.stop()
    assert_rows_equal(future.result(), [(at(0), at(10), 1), (at(10), at(20), 1)])


def test_filter_in_user_sql_does_not_stall_watermark(spark, tmp_path):
    records = [make_action(1, 1, 1, "reboot", 3), tick(4)]
    data_dir = fleets.write(tmp_path, device_actions=fleets.make_history_rows(records))
    statement = """
        SELECT window.end, count(*) FROM actions
        WHERE event_name = 'reboot' GROUP BY window(rowtime, '1 hour')
    """
    counts_df = jobs.stream_view_sql(
        spark, data_dir, statement=statement, feed=FeedConfig(ends=True)
    )
    assert_rows_equal(counts_df, [(at(60), 1)])


def test_user_sql_processes_rejects_or_drops_pre_epoch_records(spark, tmp_path):
    event_times = ("1969-12-31 23:59:00", "1970-01-01 00:01:00")
    data_dir = fleets.write(
        tmp_path,
        device_actions=fleets.make_history_rows(
            [tick(0) | {"event_time": t} for t in event_times]
        ),
    )
    statement = "SELECT count(*) FROM actions GROUP BY window(rowtime, '10 minutes', '5 minutes')"
    run = partial(jobs.stream_view_sql, spark, data_dir, statement=statement)
    assert_rows_equal(run(), [(1,), (2,), (1,)])
    with pytest.raises(StreamingQueryException, match="1969-12-31T23:59"):
        run(feed=FeedConfig())
    assert_rows_equal(
        run(feed=FeedConfig(ends=True), drop_before_1970=True), [(2,), (1,)]
    )


@pytest.mark.parametrize("feed", [BOUNDED_FEED, FeedConfig()])
def test_views_contain_all_records(spark, odd_dir, feed):
    reports_df = jobs.stream_view_sql(
        spark, odd_dir, statement="SELECT * FROM statuses", feed=feed
    )
    assert reports_df.columns == ["deviceid", "name", "status", "rowtime"]
    assert reports_df.count() == len(fleets.make_edge_case_fleet()["device_status"])


def test_streaming_window_assignment_matches_batch(spark, tmp_path, odd_dir):
    with StreamJob(Location(spark, tmp_path)) as job:
        actions_df = stream_actions(job, odd_dir).select(*ACTION.columns)
        table = job.append(assign_window(actions_df, 10 * MINUTE), "result")
    assert_matches_sql(table.read(), "window_assign", odd_dir)


@pytest.mark.parametrize("max_files", [None, 1])
def test_drop_monitor_determines_lateness_from_earlier_arrivals(
    spark, tmp_path, max_files
):
    # (event time, arrival time) in minutes. Rows that arrive together don't make each other late.
    timings_by_file = [
        [(20, 0), (35, 1), (21, 2), (40, 3)],
        [(39, 3), (29, 3), (39, 4), (41, 4)],
    ]
    for timings in timings_by_file:
        messages = fleets.messages([tick(minutes) for minutes, _ in timings])
        data_dir = fleets.write(
            tmp_path,
            broker_messages=[
                (*msg[:3], at(arrival)) for msg, (_, arrival) in zip(messages, timings)
            ],
        )
        time.sleep(0.02)
    output_dir = f"{tmp_path}/out"
    report_df = jobs.live_late_drop_monitor(
        spark, data_dir, out=output_dir, feed=FeedConfig(max_files=max_files)
    )
    assert_rows_equal(
        report_df.groupBy().sum("actions", "counted", "dropped"), [(8, 5, 3)]
    )
    counts_df = (
        spark.read.parquet(f"{output_dir}/window_increments")
        .groupBy("window_start")
        .sum("counted")
    )
    assert_rows_equal(counts_df, [(at(20), 1), (at(30), 2), (at(40), 2)])


def test_drop_monitor_tracks_late_rows_across_runs(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.live_late_drop_monitor)
    harness.after(tick(20), tick(35))
    harness.after(online(36))
    assert_rows_equal(
        harness.after(tick(21), tick(31)).select("actions", "dropped"), [(2, 0), (2, 1)]
    )


def test_lag_is_processing_time_minus_event_time(spark, tmp_path):
    messages = fleets.messages([tick(0), tick(10), b"not JSON"])
    lag_df = jobs.live_processing_lag(
        spark, fleets.write(tmp_path, broker_messages=messages)
    )
    lag_pdf = to_normalized_arrow(lag_df).to_pandas()
    assert (lag_pdf.messages.sum(), lag_pdf.rejected.sum()) == (3, 1)
    assert lag_pdf.max_lag_ms.max() - lag_pdf.min_lag_ms.min() == pytest.approx(
        600_000, abs=5000
    )
    processing_time = at(0) + timedelta(milliseconds=int(lag_pdf.max_lag_ms.max()))
    assert timedelta(0) <= processing_time - lag_pdf.processing_minute.min() < MINUTE


def test_throughput_is_message_count_divided_by_busy_time(spark, tmp_path, monkeypatch):
    def fake_wall_clock():
        return F.timestamp_seconds(2 * F.col("message_id"))

    monkeypatch.setattr(monitors, "_wall_clock", fake_wall_clock)
    messages = fleets.messages([tick(0)] * 41, first_id=0)
    lag_df = jobs.live_processing_lag(
        spark, fleets.write(tmp_path, broker_messages=messages)
    )
    expected = [(30, 58_001, 30_000 / 58_001), (11, 20_001, 11_000 / 20_001)]
    assert_rows_equal(
        lag_df.select("messages", "busy_ms", "messages_per_second"), expected
    )


@pytest.mark.parametrize(
    "settings", [{"disorder": -MINUTE}, {"ends": True, "poll": MINUTE}]
)
def test_feed_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        FeedConfig(**settings)
