"""Tests for jobs with user-defined topics, record types and SQL. All records are synthetic."""

import json
import math
import random
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from statistics import fmean

import pytest
from pyspark.errors import PySparkException

from chronofleet import jobs
from chronofleet.functions.time import MINUTE
from chronofleet.jobs.streams.views import Statement
from chronofleet.plans.queries import QueryParameters
from chronofleet.sources.declarations import RecordDeclaration
from chronofleet.streaming.job import FeedConfig
from tests import fleets
from tests.compare import assert_rows_equal, query_rows, collect_rows
from tests.fleets import make_action, at, make_report


def make_broker_messages(*messages: tuple[str, dict | bytes]) -> list[tuple]:
    """Build one broker message per (topic, payload) pair, with arrival times a minute apart."""
    return [
        fleets.messages([payload], topic, n)[0]
        for n, (topic, payload) in enumerate(messages)
    ]


def test_subscribed_query_reads_topics_matching_its_filters(spark, tmp_path):
    topics = """
        fleet/actions x/actions/ fleet/n/actions fleet//actions fleet/actions/actions $s/actions
        Fleet/n/actions
    """
    messages = make_broker_messages(
        ("fleet/status/a/b", make_report(1, "pump", "online", 0)),
        *[(topic, make_action(1, 1, 1, topic, 5)) for topic in topics.split()],
    )
    joined_df = jobs.run_subscribed_query(
        spark, fleets.write(tmp_path, broker_messages=messages)
    )
    expected = {
        "+/actions/#": ["fleet/actions", "x/actions/", "fleet/actions/actions"],
        "fleet/+/actions": [
            "fleet/n/actions",
            "fleet//actions",
            "fleet/actions/actions",
        ],
    }
    assert_rows_equal(
        joined_df,
        [(f, t, "pump", 1, at(0), at(10)) for f in expected for t in expected[f]],
    )


def test_message_matching_both_filters_is_decoded_as_both_record_types(spark, tmp_path):
    messages = make_broker_messages(
        ("all", {"deviceid": 1}), ("all", make_action(1, 1, 1, "reboot", 0))
    )
    data_dir = fleets.write(tmp_path, broker_messages=messages)
    joined_df = jobs.live_regular_join(
        spark, data_dir, action_filter="#", status_filter="+"
    )
    assert_rows_equal(joined_df.select("event_name"), [(None,), ("reboot",)])


@pytest.mark.parametrize(
    "filters", [[], [None], [""], ["fleet/#", "fleet/#/x"], ["fleet/a+"]]
)
def test_missing_or_invalid_topic_filter_is_rejected_before_reading(filters):
    with pytest.raises(ValueError, match="filter"):
        jobs.run_subscribed_query(None, "nowhere", action_filters=filters)


def test_sensor_readings_are_aggregated_by_topic_level_and_arrival_window(
    spark, tmp_path
):
    heat_topic = "fleet/north/sensor/heat"
    valid_payloads = [
        {"reading": 1},
        {"reading": "-2.5e0"},
        {"reading": 1},
        {"reading": None},
        {},
    ]
    invalid_payloads = [
        b'{"reading": 1e999}',
        {"reading": True},
        {"reading": [1]},
        {"reading": 1, "unit": "C"},
    ]
    messages = make_broker_messages(
        *[(heat_topic, payload) for payload in valid_payloads + invalid_payloads],
        ("fleet//sensor/", {"reading": 7}),
        (heat_topic, {"reading": 4}),
        (heat_topic + "/raw", {"reading": 9}),
    )
    data_dir = fleets.write(tmp_path, broker_messages=messages)
    out_dir = f"{tmp_path}/out"
    expected = [
        ("north", "heat", at(0), at(10), 3, -2.5, 1, -0.5 / 3),
        ("", "", at(0), at(10), 1, 7, 7, 7),
        ("north", "heat", at(10), at(20), 1, 4, 4, 4),
    ]
    assert_rows_equal(
        jobs.live_sensor_readings(spark, data_dir, out=out_dir, feed=FeedConfig()),
        expected[:2],
    )
    assert_rows_equal(
        jobs.live_sensor_readings(
            spark, data_dir, out=out_dir, feed=FeedConfig(ends=True)
        ),
        expected,
    )
    reasons_df = (
        spark.read.parquet(f"{out_dir}/decoded")
        .where("record_kind = 'rejected'")
        .select("reason")
    )
    assert_rows_equal(reasons_df, [("bad_value",)] * 3 + [("unknown_field",)])


def test_sensor_readings_match_python_reference(spark, fleet_dir):
    readings_by_window = defaultdict(list)
    for _, topic, payload, received_at in query_rows("FROM broker_messages", fleet_dir):
        if topic_match := re.fullmatch("fleet/([^/]*)/sensor/([^/]*)", topic):
            with suppress(ValueError, TypeError, AttributeError):
                ((name, value),) = json.loads(payload).items()
                if name == "reading" and math.isfinite(reading := float(str(value))):
                    start = received_at - (received_at - datetime.min) % (10 * MINUTE)
                    readings_by_window[
                        (*topic_match.groups(), start, start + 10 * MINUTE)
                    ].append(reading)
    actual = {
        row[:4]: row[4:]
        for row in collect_rows(jobs.live_sensor_readings(spark, fleet_dir))
    }
    assert readings_by_window and actual == {
        key: pytest.approx((len(values), min(values), max(values), fmean(values)))
        for key, values in readings_by_window.items()
    }


def test_declared_schema_supports_arbitrary_field_names_and_types(spark, tmp_path):
    fields = {
        "reason": "string",
        "a.b": "double",
        "line_no": "boolean",
        "at": "timestamp",
    }
    record = dict(zip(fields, ("why", "0.5", True, fleets.format_event_time(3))))
    records = [
        record,
        dict.fromkeys(fields),
        record | {"line_no": "perhaps"},
        {"reason": "only"},
    ]
    (tmp_path / "notes.parquet").write_text("\n".join(map(json.dumps, records)))
    tables = {"notes.parquet": RecordDeclaration("notes", fields, time_field="at")}
    options = {"tables": tables, "statement": "SELECT * FROM notes"}
    result_df = jobs.declared_tables_sql(spark, str(tmp_path), **options)
    assert result_df.columns == [*fields, "rowtime"]
    assert_rows_equal(result_df, [("why", 0.5, True, at(3), at(3)), (None,) * 5])
    with pytest.raises(PySparkException, match="line 3 of notes.parquet: bad_value"):
        jobs.declared_tables_sql(spark, str(tmp_path), strict=True, **options)


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        (
            Statement(
                "SELECT count(*) FROM actions UNION ALL SELECT deviceid FROM statuses"
            ),
            "one aggregation",
        ),
        (
            Statement(
                "SELECT max(n) FROM (SELECT count(*) n FROM actions GROUP BY userid)"
            ),
            "one aggregation",
        ),
        (Statement("SELECT count(*) FROM (SELECT * FROM actions LIMIT 3)"), "limit"),
        (
            Statement(
                "SELECT userid FROM actions GROUP BY userid HAVING count(*) = 1",
                ["userid"],
            ),
            "leave",
        ),
        (
            Statement(
                "SELECT userid, count(*) FROM actions GROUP BY userid, deviceid",
                ["userid"],
            ),
            "keys",
        ),
        (
            Statement("SELECT * FROM actions LEFT JOIN statuses USING (deviceid)"),
            "join",
        ),
    ],
)
def test_sql_that_cannot_be_updated_incrementally_is_rejected(
    spark, odd_dir, statement, reason
):
    with pytest.raises(ValueError, match=f"cannot be kept current: .*{reason}"):
        jobs.stream_updating_sql(spark, odd_dir, statement={"mine": statement})


def test_top_n_changelog_matches_recomputation_after_each_message(spark, tmp_path):
    rng = random.Random(3)
    actions = [
        (rng.randrange(3), 1, 1, "signIn", rng.randrange(n + 1)) for n in range(40)
    ]
    messages = fleets.messages([make_action(*row) for row in actions])
    expected = []
    ranking = []
    for message_id, row in enumerate(actions, start=1):
        prev_ranking = ranking
        ranking = sorted([*ranking, row], key=lambda r: (-r[4], r[0]))[:3]
        for index, new in enumerate(ranking):
            old = prev_ranking[index] if index < len(prev_ranking) else None
            ops = (
                [("+I", new)]
                if old is None
                else [("-U", old), ("+U", new)] * (old != new)
            )
            expected += [(message_id, op, *r[:4], at(r[4]), index + 1) for op, r in ops]

    callback_rows = []
    for batch in (messages[:2], messages[2:]):
        changes_df = jobs.live_query_changes(
            spark,
            fleets.write(tmp_path / "data", broker_messages=batch),
            name="topNFilter",
            parameters=QueryParameters(top=3),
            out=f"{tmp_path}/out",
            feed=FeedConfig(),
            on_changes=lambda df, _: callback_rows.extend(
                collect_rows(df.drop("received_at"))
            ),
        )
    assert_rows_equal(changes_df, expected)
    assert Counter(callback_rows) == Counter(expected)


def test_out_of_order_message_still_updates_result(spark, tmp_path):
    for first_id in (10, 1):
        messages = fleets.messages(
            [make_action(1, 7, 1, "signIn", 0)], first_id=first_id
        )
        data_dir = fleets.write(tmp_path / "data", broker_messages=messages)
        changes_df = jobs.live_query_changes(
            spark, data_dir, out=f"{tmp_path}/out", feed=FeedConfig()
        )
    assert_rows_equal(changes_df, [(10, "+I", 7, 1), (1, "-U", 7, 1), (1, "+U", 7, 2)])
