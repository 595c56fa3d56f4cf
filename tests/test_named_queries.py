"""Test the named queries against hand-computed results for a small dataset."""

from datetime import timedelta

import pytest

from chronofleet import jobs
from chronofleet.jobs.named.entry import run_query
from chronofleet.plans.catalog import NAMED_QUERIES
from chronofleet.plans.queries import QueryParameters
from tests import fleets
from tests.compare import assert_rows_equal
from tests.fleets import make_action, at, make_report

ACTIONS = [
    make_action(1, 1, 1, "openLink", 20),
    make_action(2, 1, 1, "raiseFault", 25),
    make_action(4, 1, 2, "openLink", 28),
    make_action(3, 2, 3, "openLink", 30),
]
REPORTS = [
    make_report(2, "valve", "online", 28),
    make_report(1, "probe", "online", 20),
    make_report(2, "valve", "offline", 40),
]


def make_window_rows(*counts):
    return [(at(start), at(end), count) for start, end, count in counts]


INTERVAL_JOIN_ROWS = [
    (1, "openLink", at(20), "probe", "online", at(20)),
    (1, "raiseFault", at(25), "probe", "online", at(20)),
    (2, "openLink", at(28), "valve", "online", at(28)),
]
EXPECTED = {
    "projection": [("openLink",)] * 3 + [("raiseFault",)],
    "whereFilter": [
        (1, 1, 1, "openLink", at(20)),
        (2, 1, 1, "raiseFault", at(25)),
        (4, 1, 2, "openLink", at(28)),
    ],
    "groupAggregation": [(3, 1), (1, 2)],
    "havingFilter": [(2, 1), (3, 1)],
    "tumblingWindow": make_window_rows((20, 30, 3), (30, 40, 1)),
    "windowAggregation": make_window_rows((20, 30, 3), (30, 40, 1)),
    "hoppingWindow": make_window_rows(
        (15, 25, 1), (20, 30, 3), (25, 35, 3), (30, 40, 1)
    ),
    "cumulateWindow": make_window_rows(
        (20, 22, 1),
        (20, 24, 1),
        (20, 26, 2),
        (20, 28, 2),
        (20, 30, 3),
        *[(30, end, 1) for end in (32, 34, 36, 38, 40)],
    ),
    "overAggregation": [
        (1, 1, 1, "openLink", 1),
        (2, 1, 1, "raiseFault", 2),
        (4, 1, 2, "openLink", 1),
        (3, 2, 3, "openLink", 1),
    ],
    "topNFilter": [(3, 2, 3, "openLink", at(30), 1), (4, 1, 2, "openLink", at(28), 2)],
    "patternRecognition": [(1, 2, 1, 2, 4)],
    "regularJoin": [
        *INTERVAL_JOIN_ROWS,
        (2, "openLink", at(28), "valve", "offline", at(40)),
    ],
    "intervalJoin": INTERVAL_JOIN_ROWS,
    "windowJoin": [
        ("openLink", "probe", 1, at(20), at(30)),
        ("raiseFault", "probe", 1, at(20), at(30)),
        ("openLink", "valve", 2, at(20), at(30)),
    ],
}


def write_file_and_broker_inputs(data_dir, actions, reports=()):
    return fleets.write(
        data_dir,
        action_lines=fleets.lines([*actions, ""]),
        status_lines=fleets.lines(reports),
        broker_messages=fleets.messages(actions)
        + fleets.messages(reports, "fleet/status", 100),
    )


def test_every_named_query_has_expected_rows():
    assert set(EXPECTED) == {query.name for query in NAMED_QUERIES}


class TestBothEnvironments:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, side_by_side, spark, tmp_path_factory):
        data_dir = write_file_and_broker_inputs(
            tmp_path_factory.mktemp("sample"), ACTIONS, REPORTS
        )
        return side_by_side(
            lambda name: jobs.run_named_query(spark, data_dir, name=name.upper())
        )

    @pytest.mark.parametrize("name", EXPECTED)
    def test_query(self, results, name):
        expected = [
            (environment, *row)
            for environment in ("testing", "live")
            for row in EXPECTED[name]
        ]
        assert_rows_equal(results[name].result(), expected)


@pytest.mark.parametrize("environment", ["testing", "live"])
def test_multi_step_route_matches_only_consecutive_actions(
    touchy_spark, tmp_path, environment
):
    visits = [
        (1, 1),
        (1, 2),
        (1, 1),
        (1, 2),
        (1, 1),
        (1, 2),
        (1, None),
        (1, 1),
        (2, 2),
        (2, 1),
    ]
    actions = [
        make_action(i, user, device, "signIn", i)
        for i, (user, device) in enumerate(visits)
    ]
    matches_df = run_query(
        touchy_spark,
        write_file_and_broker_inputs(tmp_path, actions),
        environment,
        "patternRecognition",
        parameters=QueryParameters(route=(1, 2, 1)),
    )
    assert_rows_equal(matches_df, [(1, 2, 1, 1, 0, 1, 2), (1, 2, 1, 1, 2, 3, 4)])


@pytest.mark.parametrize("environment", ["testing", "live"])
def test_custom_size_windows_are_epoch_aligned(spark, tmp_path, environment):
    size = timedelta(minutes=17)
    start = at(20) - (at(20) - fleets.START.replace(1970, 1, 1, 0)) % size
    data_dir = write_file_and_broker_inputs(tmp_path, ACTIONS[:1])
    counts_df = run_query(
        spark, data_dir, environment, "tumblingWindow", parameters=QueryParameters(size)
    )
    assert_rows_equal(counts_df, [(start, start + size, 1)])


@pytest.mark.parametrize("environment", ["testing", "live"])
def test_min_and_max_valid_timestamps_are_retained(spark, tmp_path, environment):
    times = ["0001-01-01 00:00:00", "9999-12-31 23:59:59.999999999"]
    actions = [
        {**ACTIONS[0], "actionid": i, "event_time": time}
        for i, time in enumerate(times)
    ]
    counts_df = run_query(
        spark,
        write_file_and_broker_inputs(tmp_path, actions),
        environment,
        "overAggregation",
    )
    assert_rows_equal(counts_df, [(0, 1, 1, "openLink", 1), (1, 1, 1, "openLink", 2)])


def test_rerun_overwrites_result(spark, tmp_path):
    out = str(tmp_path / "out")
    jobs.file_projection(
        spark, write_file_and_broker_inputs(tmp_path / "first", ACTIONS), out=out
    )
    jobs.file_projection(
        spark, write_file_and_broker_inputs(tmp_path / "second", ACTIONS[1:2]), out=out
    )
    assert_rows_equal(spark.read.parquet(f"{out}/result"), [("raiseFault",)])


@pytest.mark.parametrize(
    ("environment", "name", "listed"),
    [
        ("Testing", "projection", "testing, live"),
        ("live", "top_n_filter", "topNFilter"),
    ],
)
def test_unknown_environment_or_query_raises_before_reading(environment, name, listed):
    with pytest.raises(ValueError, match=listed):
        run_query(None, "nowhere", environment, name)
