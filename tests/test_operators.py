"""Test operators against brute-force implementations, with and without hot-key splitting."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronofleet import jobs
from chronofleet.functions.time import MINUTE
from chronofleet.operators import windows
from chronofleet.operators.graph import connected_components, page_rank
from chronofleet.operators.joins import as_of_join, interval_join, aggregate_lookback
from chronofleet.operators.patterns import match_runs, assign_sessions
from chronofleet.operators.ranking import mark_median, top_n
from chronofleet.operators.sequences import (
    MAX,
    SUM,
    KeyedSequences,
    running_totals,
    trailing_sums,
)
from chronofleet.operators.skew import GridSalting, split_hot_keys, spread_join
from chronofleet.session import SHUFFLE_PARTITIONS, TASK_ROWS
from tests.compare import STATEMENTS, assert_rows_equal, collect_rows, run_sql
from tests.fleets import at

EVENT = st.tuples(
    st.sampled_from([1, 1, 1, 2, None]),
    st.integers(0, 12).map(at),
    st.none() | st.integers(-3, 3),
)
EVENTS = st.lists(EVENT, min_size=25, max_size=60)
DUPLICATE_EVENTS = [(None, at(3), 1)] * 40 + [
    (None, at(1), None),
    (None, at(9), 2),
    (1, at(3), 5),
]


def over_events(test):
    hypothesis_settings = settings(
        max_examples=3,
        deadline=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    return hypothesis_settings(
        given(events=EVENTS)(example(events=DUPLICATE_EVENTS)(test))
    )


def make_events_df(spark, events):
    schema = pa.schema(
        {"key": pa.int64(), "rowtime": pa.timestamp("us", "UTC"), "v": pa.int64()}
    )
    rows = [dict(zip(schema.names, event)) for event in events]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def groups(events):
    """Yield the events for each key, sorted by time and then by value with nulls last."""
    for key in {event[0] for event in events}:
        group = [event for event in events if event[0] == key]
        yield sorted(
            group, key=lambda event: (event[1], event[2] is None, event[2] or 0)
        )


def values(events):
    return [v for _, _, v in events if v is not None]


def total(events):
    return sum(values(events)) if values(events) else None


@over_events
def test_chained_sequence_operations_use_consistent_ordering(any_spark, events):
    sequences = (
        KeyedSequences.of(make_events_df(any_spark, events), ["key"], ["rowtime", "v"])
        .with_columns(place=F.lit(1), so_far=F.col("v"), highest=F.col("v"))
        .running(place=SUM, so_far=SUM)
        .previous(before="v")
        .following(after="rowtime")
        .overall(highest=MAX)
    )
    expected = [
        (
            *event,
            i + 1,
            total(group[: i + 1]),
            max(values(group), default=None),
            group[i - 1][2] if i else None,
            group[i + 1][1] if i + 1 < len(group) else None,
        )
        for group in groups(events)
        for i, event in enumerate(group)
    ]
    assert_rows_equal(sequences.rows(), expected)


@over_events
def test_tied_rows_have_the_same_running_total(any_spark, events):
    expected = [
        (key, time, total([e for e in group if e[1] <= time]))
        for group in groups(events)
        for key, time, _ in group
    ]
    assert_rows_equal(
        running_totals(make_events_df(any_spark, events), ["key"], "rowtime", v=SUM),
        expected,
    )


@over_events
def test_lookback_bounds_are_inclusive(any_spark, events):
    df = make_events_df(any_spark, events)
    lookback = 2 * MINUTE
    aggregated_df = aggregate_lookback(
        df.drop("v"),
        df,
        ["key"],
        lookback,
        {"sum": F.col("v")},
        {"positive": F.col("v") > 0},
    )
    expected = []
    for group in groups(events):
        for key, time, _ in group:
            window_events = [e for e in group if time - lookback <= e[1] <= time]
            last_positive_time = max(
                (e[1] for e in window_events if (e[2] or 0) > 0), default=None
            )
            expected.append((key, time, sum(values(window_events)), last_positive_time))
    assert_rows_equal(aggregated_df, list(set(expected)))


@over_events
def test_trailing_sum_bounds_are_inclusive(any_spark, events):
    lookback = 2 * MINUTE
    df = (
        make_events_df(any_spark, events)
        .fillna({"v": 0})
        .withColumn("kept", F.col("v"))
    )
    expected = [
        (
            key,
            time,
            sum(values([e for e in group if time - lookback <= e[1] <= time])),
            v or 0,
        )
        for group in groups(events)
        for key, time, v in group
    ]
    assert_rows_equal(trailing_sums(df, ["key"], "rowtime", lookback, ["v"]), expected)


@over_events
def test_as_of_join_matches_latest_row_at_or_before_event_time(any_spark, events):
    left_rows = [*events, (1, None, 0)]
    right_rows = [event for event in events[::3] if event[2] is not None]
    joined_df = as_of_join(
        make_events_df(any_spark, left_rows),
        make_events_df(any_spark, right_rows),
        ["key"],
        "entry",
    )
    expected = []
    for key, time, v in left_rows:
        candidates = [
            e[1:] for e in right_rows if key and time and e[0] == key and e[1] <= time
        ]
        expected.append((key, time, v, max(candidates)[1] if candidates else None))
    assert_rows_equal(joined_df.withColumn("entry", F.col("entry.v")), expected)


@over_events
def test_mark_median_flags_lower_median(any_spark, events):
    medians_df = mark_median(make_events_df(any_spark, events), ["key"], "v").where(
        "is_median"
    )
    sorted_groups = [(group[0][0], sorted(values(group))) for group in groups(events)]
    expected = [
        (key, group[(len(group) - 1) // 2]) for key, group in sorted_groups if group
    ]
    assert_rows_equal(medians_df.select("key", "v"), expected)


@pytest.mark.parametrize("n", [2, 1200])
def test_top_n_with_small_and_large_n(spark, n):
    df = spark.range(20_000, numPartitions=4).withColumn("key", F.col("id") % 2)
    expected = [(19_998 + key - 2 * i, key, i + 1) for key in (0, 1) for i in range(n)]
    assert_rows_equal(top_n(df, n, [F.desc("id")], ["key"]), expected)


@over_events
def test_runs_end_at_first_non_matching_row(any_spark, events):
    runs_df = match_runs(
        make_events_df(any_spark, events),
        ["key"],
        ["rowtime", "v"],
        F.col("v") == 1,
        ["v"],
    )
    expected = []
    for group in groups(events):
        runs = [list(rows) for _, rows in itertools.groupby(group, lambda e: e[2] == 1)]
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            if run[0][2] == 1:
                expected.append(
                    (*run[0][:2], len(run), next_run[0][2] if next_run else None)
                )
    assert_rows_equal(runs_df.withColumn("next_row", F.col("next_row.v")), expected)


def test_gap_equal_to_idle_timeout_continues_session(any_spark):
    session_by_minute = {0: 1, 10: 1, 20: 1, 20.5: 1, 31: 2, 41: 2, 60: 3}
    df = make_events_df(any_spark, [(1, at(minute), 0) for minute in session_by_minute])
    sessions_df = assign_sessions(df, ["key"], 10 * MINUTE).select("rowtime", "session")
    assert_rows_equal(
        sessions_df,
        [(at(minute), session) for minute, session in session_by_minute.items()],
    )


@over_events
def test_salted_join_emits_each_pair_once(any_spark, events):
    right_df = make_events_df(any_spark, events[::2]).toDF("key", "other_time", "w")
    pairs = itertools.product(events, events[::2])
    expected = [(*a, *b[1:]) for a, b in pairs if a[0] is not None and a[0] == b[0]]
    assert_rows_equal(
        spread_join(make_events_df(any_spark, events), right_df, "key"), expected
    )


@pytest.mark.parametrize("max_age", [timedelta(0), 4 * MINUTE, timedelta(days=4)])
def test_interval_join_bounds_are_inclusive(any_spark, max_age):
    times = [at(0) + max_age * n + m * MINUTE for n in range(3) for m in (-1, 0, 1)]
    df = make_events_df(any_spark, [(1, time, 0) for time in times]).drop("v")
    joined_df = interval_join(
        df.toDF("key", "a"), df.toDF("key", "b"), ["key"], "a", "b", max_age
    )
    assert_rows_equal(
        joined_df, [(1, a, b) for a in times for b in times if b <= a <= b + max_age]
    )


def test_hot_keys_must_exceed_average_partition_size_and_task_size(spark, touchy_spark):
    events = [(None, at(0), 0)] * 100 + [(key % 20, at(0), 0) for key in range(200)]
    assert split_hot_keys(make_events_df(spark, events), ["key"])[1] is None
    regular_df, hot_df = split_hot_keys(make_events_df(touchy_spark, events), ["key"])
    assert_rows_equal(hot_df, events[:100])
    assert_rows_equal(regular_df, events[100:])


def test_grid_salting_distributes_duplicate_rows_on_both_sides(touchy_spark):
    duplicates_df = touchy_spark.range(640, numPartitions=64).select(
        F.lit(1).alias("key")
    )
    salting = GridSalting.measure(duplicates_df, duplicates_df, "key")
    left_df, right_df = salting.apply(duplicates_df, duplicates_df)
    pairs_per_cell = Counter(collect_rows(left_df.join(right_df, salting.join_keys)))
    assert pairs_per_cell.total() == 640 * 640
    assert max(pairs_per_cell.values()) < 640 * 640 / 4


def test_counts_are_consistent_across_window_types(spark):
    rng = random.Random(5)
    size = 10 * MINUTE
    count = F.count("*")
    df = make_events_df(
        spark, [(1, at(rng.randrange(200) / 2), 0) for _ in range(80)] + [(1, None, 0)]
    )
    tumbling = collect_rows(windows.aggregate_tumbling(df, size, count))
    hopping = collect_rows(windows.aggregate_hopping(df, size, 5 * MINUTE, count))
    cumulating = collect_rows(windows.aggregate_cumulating(df, size, 2 * MINUTE, count))
    assert sum(n for _, _, n in tumbling) == 80
    assert sum(n for _, _, n in hopping) == 160
    assert sorted(w for w in cumulating if w[1] - w[0] == size) == sorted(tumbling)
    with pytest.raises(ValueError, match="no multiple"):
        windows.aggregate_cumulating(df, size, 3 * MINUTE, count)


def make_edges_df(spark, edges):
    return spark.createDataFrame(
        pa.table(dict(zip(("src", "dst", "weight"), zip(*edges))))
    )


def test_connected_components_on_long_chain_star_and_self_loop(any_spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(leaf, 1000) for leaf in range(1001, 1200)]
    components_df = connected_components(
        make_edges_df(any_spark, [*chain, *star, (-5, -5), (-1, -2)])
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [(0, 150, 151), (1000, 1199, 200), (-5, -5, 1), (-2, -1, 2)]
    assert_rows_equal(summary_df.drop("component"), expected)


def exact_page_rank(edges):
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        transition_matrix[node_index[src], node_index[dst]] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(nodes, scores))


def test_page_rank_matches_exact_solution_within_tolerance(any_spark):
    rng = random.Random(2)
    hub_edges = [(0, node, rng.randint(1, 9)) for node in range(1, 50)]
    random_edges = [
        (node, rng.choice([0, node + 1]), rng.randint(1, 9)) for node in range(1, 40)
    ]
    rank_sink_edges = [(node, node + 1, 1) for node in range(50, 59)] + [(59, 58, 1)]
    edges = hub_edges + random_edges + rank_sink_edges
    scores = dict(collect_rows(page_rank(make_edges_df(any_spark, edges))))
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-3)


def test_page_rank_limits_task_count_on_small_skewed_graph(spark):
    session = spark.newSession()
    sc = spark.sparkContext
    num_partitions = 100
    session.conf.set(TASK_ROWS, "20")
    session.conf.set(SHUFFLE_PARTITIONS, num_partitions)
    edges = [(0, node, node) for node in range(1, 50)]
    edges_df = make_edges_df(session, edges).coalesce(1)
    assert (
        GridSalting.measure(edges_df, edges_df.select("src").distinct(), "src").grids
        is not None
    )

    sc.setLocalProperty("spark.jobGroup.id", "hub")
    try:
        ranks_df = page_rank(edges_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        exact_page_rank(edges), rel=1e-3
    )

    tracker = sc.statusTracker()
    job_infos = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup("hub")
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    ]
    assert (
        0 < sum(stage.numCompletedTasks for stage in stages if stage) < num_partitions
    )


def test_device_handover_rank_matches_exact_page_rank(spark, fleet_dir):
    edges = [
        row[:3]
        for row in collect_rows(
            run_sql(STATEMENTS["device_handover_counts"], fleet_dir)
        )
    ]
    ranks = collect_rows(jobs.device_handover_rank(spark, fleet_dir))
    assert {row[0]: row[1] for row in ranks} == pytest.approx(
        exact_page_rank(edges), rel=1e-3
    )
    inbound_counts = Counter()
    for _, deviceid, handovers in edges:
        inbound_counts[deviceid] += handovers
    assert all(
        handovers_in == inbound_counts[deviceid] for deviceid, _, handovers_in in ranks
    )
