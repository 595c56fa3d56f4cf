"""Builders for small fleet test datasets. All records are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chronofleet.fleet import REGULAR_EVENTS

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", tz="UTC")
_LINE_FIELDS = {"file_name": _TEXT, "line_no": _ID, "line_text": _TEXT}
_ACTION_FIELDS = {
    "actionid": _ID,
    "userid": _ID,
    "deviceid": _ID,
    "event_name": _TEXT,
    "event_time": _TEXT,
}
_REPORT_FIELDS = {"deviceid": _ID, "name": _TEXT, "status": _TEXT, "event_time": _TEXT}
TABLES = {
    "device_actions": {**_ACTION_FIELDS, "received_at": _TIME},
    "device_status": {**_REPORT_FIELDS, "received_at": _TIME},
    "action_lines": _LINE_FIELDS,
    "status_lines": _LINE_FIELDS,
    "user_lines": _LINE_FIELDS,
    "broker_messages": {
        "message_id": _ID,
        "topic": _TEXT,
        "payload": pa.binary(),
        "received_at": _TIME,
    },
    "topic_subscriptions": {
        "subscription_id": _ID,
        "server_url": _TEXT,
        "client_id": _TEXT,
        "topic_filter": _TEXT,
    },
}

START = datetime(2025, 4, 2, 15)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def format_event_time(minutes: float) -> str:
    return at(minutes).isoformat(" ", "milliseconds")


def make_action(actionid, userid, deviceid, event_name, minutes: float) -> dict:
    return dict(
        zip(
            _ACTION_FIELDS,
            (actionid, userid, deviceid, event_name, format_event_time(minutes)),
        )
    )


def make_report(deviceid, name, status, minutes: float) -> dict:
    return dict(
        zip(_REPORT_FIELDS, (deviceid, name, status, format_event_time(minutes)))
    )


def make_history_rows(records: list[dict]) -> list[tuple]:
    """Build history table rows with ``received_at`` set to each record's event time."""
    return [(*r.values(), datetime.fromisoformat(r["event_time"])) for r in records]


def lines(records: list[dict | str], file_name: str = "a.jsonl") -> list[tuple]:
    texts = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return [(file_name, line_no, text) for line_no, text in enumerate(texts, start=1)]


def messages(
    records: list[dict | bytes], topic: str = "fleet/actions", first_id: int = 1
):
    payloads = [r if isinstance(r, bytes) else json.dumps(r).encode() for r in records]
    return [
        (i, topic, payload, at(i)) for i, payload in enumerate(payloads, start=first_id)
    ]


def write(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables empty."""
    for name, columns in TABLES.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
            file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
            temp_path = table_dir / f".{file_name}"
            pq.write_table(pa.Table.from_pylist(rows, pa.schema(columns)), temp_path)
            temp_path.rename(table_dir / file_name)
    return str(data_dir)


_EDGE_CASE_TIMES = [
    None,
    "",
    "not set",
    "2025-02-30 10:00:00",
    "2025-04-02 24:00:00",
    "2025-04-02 15:00:60",
    "2025-04-02T15:00:00",
    "2025-04-02 15:00:00\n",
    "0000-01-01 00:00:00",
    "2025-04-02 15:09:59.999999999",
    "2025-04-02 15:10:00",
    "2000-01-01 00:00:00.5",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59.9999",
    "1969-12-31 23:58:00",
    "1500-06-01 12:03:00",
]
_EDGE_CASE_IDS = [None, 0, -1, 2**63 - 1, -(2**63), 5_000_000_001]
_EDGE_CASE_NAMES = [
    None,
    "",
    "reboot ",
    "ONLINE",
    'a,"b"\\\t',
    "é",
    "\uff5e",
    "\U0001f600",
    "x" * 3000,
]
# Synthetic, deliberately malformed payloads.
_MALFORMED_PAYLOADS = [
    "",
    " \t",
    "null",
    "17",
    "[]",
    "{}",
    "restarted",
    '{"deviceid": 1, "name": "cut',
]
_INVALID_IDS = [True, "0x1f", "unset", [7], {"id": 7}, 2**63, str(-(2**63) - 1)]
_TOPIC_FILTERS = """
    # + +/# +/+ fleet/# fleet/+ fleet/actions fleet/actions fleet/actions/# fleet//+ /+/+
    $broker/# +/load Fleet/# fleet/v1.2/log fleet/#/log fleet/act+ fleet/status# #/#
""".split()
_OTHER_TOPICS = """
    fleet fleet/ fleet//actions /fleet/actions Fleet/Actions fleet/actions/ fleet/v1x2/log
    fleet/+ $broker/load
""".split()


def make_edge_case_fleet(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all fleet tables, filled with edge cases that tend to break jobs.

    Covers a hot user, a hot device, a stuck clock and many duplicates; ties, boundary values and
    pre-epoch timestamps; nulls and extreme IDs; and every kind of rejected line and message.
    """
    rng = random.Random(seed)

    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    def random_event_time() -> str | None:
        minutes = rng.choice([0, 0, 0, 530, 1440, 2900, 4300]) + rng.randrange(90) / 2
        return maybe_edge_case(_EDGE_CASE_TIMES, format_event_time(minutes))

    def random_deviceid() -> int | None:
        return maybe_edge_case(
            _EDGE_CASE_IDS, rng.choice([1, 1, 1, 2, 2, 3, rng.randrange(4, 40)])
        )

    def random_action() -> dict:
        deviceid = random_deviceid()
        userid = maybe_edge_case(
            _EDGE_CASE_IDS, rng.choice([1, 1, 2, 10 + (deviceid or 0) % 40 // 3])
        )
        name = rng.choice(
            ["raiseFault", "raiseFault", "openLink", rng.choice(REGULAR_EVENTS)]
        )
        values = (
            rng.randrange(900),
            userid,
            deviceid,
            maybe_edge_case(_EDGE_CASE_NAMES, name),
            random_event_time(),
        )
        return dict(
            zip(
                _ACTION_FIELDS,
                (maybe_edge_case(_EDGE_CASE_IDS, values[0]), *values[1:]),
            )
        )

    def random_report() -> dict:
        status = maybe_edge_case(
            _EDGE_CASE_NAMES, rng.choice(["online", "online", "offline", "degraded"])
        )
        values = (
            random_deviceid(),
            maybe_edge_case(_EDGE_CASE_NAMES, "probe"),
            status,
            random_event_time(),
        )
        return dict(zip(_REPORT_FIELDS, values))

    def random_user() -> dict:
        nameid = maybe_edge_case(_EDGE_CASE_IDS, rng.randrange(40))
        name = rng.choice(_EDGE_CASE_NAMES)
        return {"nameid": nameid, "name": name, "timeValue": random_event_time()}

    def random_arrival_time() -> datetime:
        return at(rng.randrange(480) * 9) + timedelta(
            microseconds=rng.choice([0, 0, 1, 999])
        )

    def to_fuzzed_json(record: dict) -> str:
        id_field = next(iter(record))
        variants = [
            rng.choice(_MALFORMED_PAYLOADS),
            json.dumps([record]),
            json.dumps(record)[:-1],
            json.dumps(dict(reversed(record.items())), ensure_ascii=False),
            json.dumps(dict(rng.sample(list(record.items()), 2))),
            json.dumps({**record, "relay": {id_field: 5}, "Fw": None}),
            json.dumps({name.title(): value for name, value in record.items()}),
            json.dumps({**record, id_field: rng.choice(_INVALID_IDS)}),
            json.dumps({**record, id_field: str(record[id_field] or 1)}),
        ]
        return rng.choice(variants) if rng.random() < 0.2 else json.dumps(record)

    def split_into_files(records: list[dict]) -> list[tuple]:
        texts = [to_fuzzed_json(record) for record in records]
        return [
            row for part in range(3) for row in lines(texts[part::3], f"{part}.jsonl")
        ]

    def sample_records(records: list[dict]) -> list[dict]:
        return rng.sample(records, len(records) * 4 // 5)

    same_time_actions = [
        {**random_action(), "deviceid": 1, "event_time": format_event_time(10)}
        for _ in range(80)
    ]
    duplicates = [make_action(5, 1, 1, "raiseFault", 20)] * 120
    recent_actions = (
        [random_action() for _ in range(350)] + same_time_actions + duplicates
    )
    recent_reports = [random_report() for _ in range(120)]
    past_actions = (
        [random_action() for _ in range(900)] + same_time_actions + duplicates
    )
    past_reports = [random_report() for _ in range(350)]

    published = [
        ("fleet/actions", to_fuzzed_json(r).encode())
        for r in sample_records(recent_actions)
    ]
    published += [
        ("fleet/status", to_fuzzed_json(r).encode())
        for r in sample_records(recent_reports)
    ]
    published += [(topic, b"{}") for topic in ["", *_OTHER_TOPICS]]
    published += [("fleet/north/sensor/heat", b'{"reading": 1.5}')]
    # Synthetic payloads with deliberately invalid UTF-8.
    published += [("fleet/actions", b'{"event_name": "a\xb5\xe2\x82"}')]
    published += [("fleet/status", b"\x89\xfe")]
    filters = [None, "", *_TOPIC_FILTERS]
    subscriptions = [
        ("tcp://broker.invalid", "reader", topic_filter) for topic_filter in filters
    ]
    subscriptions += [(None, "reader", "#"), ("tcp://broker.invalid", None, "#")]
    return {
        "device_actions": [
            (*record.values(), random_arrival_time()) for record in past_actions
        ],
        "device_status": [
            (*record.values(), random_arrival_time()) for record in past_reports
        ],
        "action_lines": split_into_files(sample_records(recent_actions)),
        "status_lines": split_into_files(sample_records(recent_reports)),
        "user_lines": split_into_files([random_user() for _ in range(150)]),
        "broker_messages": [
            (i, *message, random_arrival_time()) for i, message in enumerate(published)
        ],
        "topic_subscriptions": [
            (i, *settings) for i, settings in enumerate(subscriptions)
        ],
    }
