"""Tests that compare job output on small synthetic datasets with hand-computed results."""

import pytest

from chronofleet import jobs
from tests import fleets
from tests.compare import assert_rows_equal
from tests.fleets import (
    make_action,
    at,
    make_history_rows,
    lines,
    messages,
    make_report,
)

DAY_MINUTES = 24 * 60
MIDNIGHT = -15 * 60


def make_user(nameid, name, minutes):
    event_time = None if minutes is None else fleets.format_event_time(minutes)
    return {"nameid": nameid, "name": name, "timeValue": event_time}


def with_received_at(record: dict, minutes: float) -> tuple:
    return *record.values(), at(minutes)


USERS = {
    "user_lines": lines(
        [
            make_user(1, "a", 7),
            make_user("1", "A", 9),
            make_user(None, "n", 19),
            make_user(2, None, None),
            "[]",
        ]
    )
}
# The window starting at minute 10 contains only a null ID, so its count is 0.
USER_WINDOWS = [
    *[
        ("hop", at(start), at(start + 10), n)
        for start, n in ((0, 2), (5, 2), (10, 0), (15, 0))
    ],
    *[
        ("cumulate", at(start), at(end), n)
        for start, end, n in ((0, 8, 1), (0, 10, 2), (10, 20, 0))
    ],
]

# Action 3 arrives together with the action that closes its window, so it is on time. Action 4 arrives
# when the watermark equals its window end. Action 6 is behind the watermark, but its window is open.
ARRIVALS = {
    "device_actions": [
        with_received_at(make_action(actionid, 1, 1, "signIn", minutes), arrival)
        for actionid, (minutes, arrival) in enumerate(
            [(1, 1), (10, 11), (2, 11), (3, 12), (15, 13), (11, 14), (4, 14)], start=1
        )
    ],
    "device_status": [
        with_received_at(make_report(5, "x", "online", m), arrival)
        for m, arrival in ((12, 13), (0, 13.5))
    ],
}

TWO_DAYS = {
    "device_actions": [
        with_received_at(make_action(1, 1, 1, "signIn", 5), 5),
        with_received_at(make_action(2, None, 2, "reboot", 3), DAY_MINUTES),
        with_received_at(make_action(3, 1, 1, "signIn", 4), 2 * DAY_MINUTES),
    ]
}
DAYS = [at(n * DAY_MINUTES).date() for n in range(3)]

EXAMPLES = {
    "user_projection": (USERS, [("a",), ("A",), ("n",), (None,)]),
    "user_group_count": (USERS, [(2,), (1,), (1,)]),
    "user_tumbling_window": (USERS, [(at(0), at(10), 2), (at(10), at(20), 0)]),
    "user_window_report": (USERS, USER_WINDOWS),
    "stream_user_window_report": (USERS, USER_WINDOWS),
    "user_key_violations": (
        USERS,
        [(1, 2, 2, at(7), at(9)), (None, 1, 1, at(19), at(19))],
    ),
    "user_activity_summary": (
        USERS
        | {
            "device_actions": make_history_rows(
                [
                    make_action(1, u, d, "x", m)
                    for u, d, m in ((1, 4, 0), (1, 4, 2), (3, None, 1))
                ]
            )
        },
        [
            (1, True, "A", 2, 1, at(2)),
            (2, True, None, 0, 0, None),
            (3, False, None, 1, 0, at(1)),
        ],
    ),
    "on_time_window_counts": (
        ARRIVALS,
        [(at(0), at(10), 2, 2), (at(10), at(20), 3, 0)],
    ),
    "late_records": (
        ARRIVALS,
        [
            ("actions", 4, 1, at(3), at(12), at(10), 0),
            ("actions", 7, 1, at(4), at(14), at(15), 300_000),
            ("status", None, 5, at(0), at(13.5), at(12), 120_000),
        ],
    ),
    "watermark_progress": (
        ARRIVALS,
        [
            (at(1), at(1), None, None),
            *[(at(minute), at(10), None, None) for minute in (11, 12)],
            *[(at(minute), at(15), at(12), at(12)) for minute in (13, 14)],
        ],
    ),
    "watermark_delay_tradeoff": (
        ARRIVALS,
        [
            (0, 7, 2, 1, 2 / 7),
            *[(seconds, 7, 1, 1, 1 / 7) for seconds in (1, 10, 60)],
            *[(seconds, 7, 0, 0, 0) for seconds in (600, 3600, 86400)],
        ],
    ),
    "changelog_top_n": (
        TWO_DAYS,
        [
            (DAYS[0], "+I", 1, 1, 1, 1, "signIn", at(5)),
            (DAYS[1], "+I", 2, 2, None, 2, "reboot", at(3)),
            (DAYS[2], "-U", 2, 2, None, 2, "reboot", at(3)),
            (DAYS[2], "+U", 2, 3, 1, 1, "signIn", at(4)),
        ],
    ),
    "changelog_device_counts": (
        {
            "device_actions": make_history_rows(
                [
                    make_action(1, 1, d, "x", m)
                    for d, m in ((1, 0), (2, 0), (2, DAY_MINUTES), (2, DAY_MINUTES))
                ]
            )
        },
        [(DAYS[0], "+I", 2, 1), (DAYS[1], "-U", 2, 1), (DAYS[1], "+U", 2, 3)],
    ),
    "stream_fault_alerts": (
        {
            "device_actions": make_history_rows(
                [
                    make_action(actionid, 1, 1, "raiseFault", m)
                    for actionid, m in ((1, 4), (2, 6), (2, 6), (None, 9), (3, 15))
                ]
            )
        },
        [(1, at(0), at(10), 3, at(4), at(9))],
    ),
    "stream_status_changes": (
        {
            "device_status": [
                with_received_at(make_report(1, "x", status, minutes), arrival)
                for status, minutes, arrival in (
                    ("online", 2, 0),
                    ("online", 0, 1),
                    ("sleeping", 5, 2),
                    ("offline", 5, 3),
                )
            ]
        },
        [(1, at(0), "online", None, None), (1, at(5), "offline", "online", 300_000)],
    ),
    "stream_deduplicate_actions": (
        {
            "device_actions": [
                with_received_at(make_action(1, None, 1, name, 0), arrival)
                for name, arrival in (("x", 0), ("x", DAY_MINUTES), ("X", 0))
            ]
        },
        [(1, None, 1, "x", at(0)), (1, None, 1, "X", at(0))],
    ),
    "fleet_status_counts": (
        {
            "device_status": make_history_rows(
                [
                    make_report(d, "x", s, m)
                    for d, s, m in (
                        (1, "online", 1),
                        (2, "online", 10),
                        (1, "offline", 20),
                    )
                ]
            )
        },
        [(at(10), "online", 2), (at(20), "online", 1), (at(20), "offline", 1)],
    ),
    "device_join_coverage": (
        {
            "device_actions": make_history_rows(
                [
                    make_action(1, 1, d, "x", m)
                    for d, m in ((1, 1), (1, 5), (1, 10), (2, 0))
                ]
            ),
            "device_status": make_history_rows(
                [make_report(d, "x", "online", m) for d, m in ((1, 5), (1, 12), (3, 0))]
            ),
        },
        [(1, 3, 2, 6, 2, 3), (2, 1, 0, 0, 0, 0), (3, 0, 1, 0, 0, 0)],
    ),
    "feed_reconciliation": (
        {
            "action_lines": lines(
                [make_action(n, 1, 1, "x", 0) for n in (1, 1, 2, 3, None)]
            ),
            "broker_messages": messages(
                [
                    make_action(n, 1, 1, name, 0)
                    for n, name in ((1, "x"), (3, "y"), (4, "x"))
                ]
            ),
        },
        [(2, "file_only", 1, 0), (3, "differs", 1, 1), (4, "broker_only", 0, 1)],
    ),
    "broker_gaps": (
        {
            "broker_messages": [
                messages([b""], first_id=minute)[0] for minute in (0, 5, 11, 30)
            ],
            "action_lines": lines(
                [make_action(1, 1, 1, "x", minutes) for minutes in (3, 5, 6, 6, 11)]
            ),
        },
        [("fleet/actions", at(5), at(11), 2), ("fleet/actions", at(11), at(30), 0)],
    ),
    "daily_cumulative_users": (
        {
            "device_actions": make_history_rows(
                [
                    make_action(1, u, d, "x", m)
                    for u, d, m in ((1, 1, 360), (1, 2, 480), (None, 2, 539))
                ]
            )
        },
        [
            (at(MIDNIGHT), at(420), 1, 1, 1),
            (at(MIDNIGHT), at(480), 1, 1, 1),
            (at(MIDNIGHT), at(540), 3, 1, 2),
        ],
    ),
    "action_rollup": (
        {
            "device_actions": make_history_rows(
                [make_action(1, 1, 1, "x", 0), make_action(2, 1, 1, None, 10)]
            )
        },
        [
            ("ten_minutes", at(0), False, "x", 1, 1),
            ("ten_minutes", at(10), False, None, 1, 1),
            *[("ten_minutes", at(start), True, None, 1, 1) for start in (0, 10)],
            *[
                (grain, at(start), *row)
                for grain, start in (("hour", 0), ("day", MIDNIGHT))
                for row in ((False, "x", 1, 1), (False, None, 1, 1), (True, None, 2, 1))
            ],
        ],
    ),
    "window_count_anomalies": (
        {
            "device_actions": make_history_rows(
                [
                    make_action(1, 1, 1, "x", minutes)
                    for minutes, count in (
                        (0, 11),
                        (10, 10),
                        (DAY_MINUTES + 20, 11),
                        (2 * DAY_MINUTES + 20, 11),
                    )
                    for _ in range(count)
                ]
            )
        },
        [(at(0), 11, 0, "surge"), (at(20), 0, 11, "drop")],
    ),
}


class TestExamples:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, side_by_side, spark, tmp_path_factory):
        root = tmp_path_factory.mktemp("examples")

        def run_job(name):
            data_dir = fleets.write(root / name, **EXAMPLES[name][0])
            return getattr(jobs, name)(spark, data_dir).toArrow()

        return side_by_side(run_job)

    @pytest.mark.parametrize("name", EXAMPLES)
    def test_job_returns_expected_rows(self, results, name):
        assert_rows_equal(results[name].result(), EXAMPLES[name][1])
