"""Tests for line and message validation, directory inputs and incremental ingestion.

The invalid lines and payloads are synthetic test data.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from chronofleet import jobs
from chronofleet.sources.lines import read_lines
from chronofleet.sources.records import ACTION
from chronofleet.storage.tables import BatchTable
from chronofleet.streaming.job import BOUNDED_FEED
from tests import fleets
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.fleets import make_action, at

VALID_ACTION = make_action(1, 2, 3, "signIn", 5)
PARSED_ACTION = (1, 2, 3, "signIn", at(5))
# (raw text, rejection reason as a line, rejection reason as a message)
VALIDATION_CASES = [
    (json.dumps(VALID_ACTION), None, None),
    (
        json.dumps(dict(reversed(VALID_ACTION.items())), indent="\t").replace("\n", ""),
        None,
        None,
    ),
    (json.dumps(VALID_ACTION).replace("s", "\\u0073"), None, None),
    (json.dumps({**VALID_ACTION, "userid": "2"}), None, None),
    (json.dumps({**VALID_ACTION, "fw": None}), None, "unknown_field"),
    (json.dumps({**VALID_ACTION, "relay": {"userid": 9}}), None, "unknown_field"),
    (
        json.dumps(VALID_ACTION).replace("userid", "userId"),
        "missing_field",
        "unknown_field",
    ),
    (json.dumps({**VALID_ACTION, "userid": True}), "bad_value", "bad_value"),
    (json.dumps({**VALID_ACTION, "userid": 2**63}), "bad_value", "bad_value"),
    (json.dumps({"userid": [7], "fw": 1}), "missing_field", "unknown_field"),
    (json.dumps([VALID_ACTION]), "malformed", "malformed"),
    (json.dumps(VALID_ACTION)[:-1], "malformed", "malformed"),
    (json.dumps(VALID_ACTION)[:-1] + "]", "malformed", "malformed"),
    (json.dumps(VALID_ACTION)[:-1] + " x}", "malformed", "malformed"),
    (json.dumps(json.dumps(VALID_ACTION)), "malformed", "malformed"),
    ("null", "malformed", "malformed"),
]


def write_file(path, texts, line_ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + line_ending for text in texts).encode())


def fail_once(monkeypatch, table_name, batch_id):
    """Inject a one-time failure just before the given batch is written to the named table."""
    original_write = BatchTable.write

    def failing_write(table, df, current_batch_id):
        if table.location.path.endswith(table_name) and current_batch_id == batch_id:
            monkeypatch.setattr(BatchTable, "write", original_write)
            raise InterruptedError
        original_write(table, df, current_batch_id)

    monkeypatch.setattr(BatchTable, "write", failing_write)


def test_lines_are_accepted_or_quarantined_with_reason(spark, tmp_path):
    data_dir = fleets.write(
        tmp_path,
        action_lines=fleets.lines([*[r[0] for r in VALIDATION_CASES], "", " \t\r"]),
    )
    loaded_df = jobs.ingest_action_files(spark, data_dir, out=f"{tmp_path}/out")
    numbered_cases = list(enumerate(VALIDATION_CASES, start=1))
    assert_rows_equal(
        loaded_df,
        [
            ("a.jsonl", n, *PARSED_ACTION)
            for n, (_, reason, _) in numbered_cases
            if not reason
        ],
    )
    rejected_df = spark.read.parquet(
        f"{tmp_path}/out/action_records/batch=0/verdict=rejected"
    )
    expected = [(n, text, reason) for n, (text, reason, _) in numbered_cases if reason]
    assert_rows_equal(rejected_df.select("line_no", "line_text", "reason"), expected)


def test_messages_are_decoded_or_dead_lettered_with_raw_payload(spark, tmp_path):
    cases = [(text.encode(), reason) for text, _, reason in VALIDATION_CASES]
    cases += [(b"", "malformed"), (b" ", "malformed"), (b"\x89\xfe", "malformed")]
    data_dir = fleets.write(
        tmp_path, broker_messages=fleets.messages([p for p, _ in cases])
    )
    numbered_cases = list(enumerate(cases, start=1))
    decoded_df = jobs.ingest_broker_messages(spark, data_dir).select(
        "message_id", *ACTION.columns
    )
    assert_rows_equal(
        decoded_df,
        [(n, *PARSED_ACTION) for n, (_, reason) in numbered_cases if not reason],
    )
    jobs.rejected_messages(spark, data_dir, out=f"{tmp_path}/out")
    dead_letters_df = spark.read.parquet(f"{tmp_path}/out/dead_letters")
    expected = [
        (n, payload, reason) for n, (payload, reason) in numbered_cases if reason
    ]
    assert_rows_equal(
        dead_letters_df.select("message_id", "payload", "reason"), expected
    )


def test_missing_message_fields_are_null(spark, tmp_path):
    data_dir = fleets.write(
        tmp_path, broker_messages=fleets.messages([{}, {"event_name": "reboot"}])
    )
    assert_rows_equal(jobs.live_projection(spark, data_dir), [(None,), ("reboot",)])


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        ("file_projection", "Rejected line 2 of a.jsonl: bad_value"),
        ("ingest_action_files", "Rejected line 2 of a.jsonl: bad_value"),
        ("rejected_file_lines", "Rejected line 2 of a.jsonl: bad_value"),
        ("live_projection", "Rejected message 2 on fleet/actions: bad_value"),
        ("ingest_broker_messages", "Rejected message 2 on fleet/actions: bad_value"),
    ],
)
def test_strict_mode_fails_only_on_rejected_records(spark, tmp_path, name, complaint):
    def run_strict(subdir, records):
        lines = fleets.lines([*records, ""])
        messages = fleets.messages(records)
        data_dir = fleets.write(
            tmp_path / subdir, action_lines=lines, broker_messages=messages
        )
        return getattr(jobs, name)(spark, data_dir, strict=True)

    run_strict("clean", [VALID_ACTION])
    with pytest.raises(PySparkException, match=complaint):
        run_strict("dirty", [VALID_ACTION, {**VALID_ACTION, "userid": "unset"}])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    files = {
        "actions/2025-04-07/c 1+%41[x].jsonl": [
            f"line {n}" * (n % 4) for n in range(300)
        ],
        "actions/süd.jsonl": ["a", "", "b\rc"],
    }
    for (name, texts), line_ending in zip(files.items(), ("\n", "\r\n")):
        write_file(tmp_path / "the data" / name, texts, line_ending)
    expected = [
        row for name, texts in files.items() for row in fleets.lines(texts, name)
    ]
    assert_rows_equal(read_lines(session, str(tmp_path / "the data"), ACTION), expected)


@pytest.mark.parametrize("feed", [None, BOUNDED_FEED])
def test_directory_input_matches_lines_table_input(spark, tmp_path, odd_dir, feed):
    tables = fleets.make_edge_case_fleet()
    for table, subdir in (("action_lines", "actions"), ("status_lines", "status")):
        for name in {row[0] for row in tables[table]}:
            write_file(
                tmp_path / subdir / name, [r[2] for r in tables[table] if r[0] == name]
            )
    joined_df = jobs.file_window_join(spark, str(tmp_path), feed=feed)
    assert_matches_sql(joined_df, "file_window_join", odd_dir)


@pytest.mark.parametrize("as_folder", [False, True])
def test_files_are_ingested_exactly_once_despite_failures(
    spark, tmp_path, monkeypatch, as_folder
):
    data_dir = tmp_path / "data"

    def add_input_file(actionid):
        name = f"actions/day [{actionid}] 100%.jsonl"
        record = {**VALID_ACTION, "actionid": actionid}
        if as_folder:
            write_file(data_dir / name, [json.dumps(record)])
        else:
            fleets.write(data_dir, action_lines=fleets.lines([record], name))

    def ingest():
        return jobs.ingest_action_files(
            spark, str(data_dir), out=f"{tmp_path}/out"
        ).select("actionid")

    add_input_file(1)
    assert_rows_equal(ingest(), [(1,)])
    assert_rows_equal(ingest(), [(1,)])
    add_input_file(1)
    add_input_file(2)
    fail_once(monkeypatch, "action_files", 1)
    with pytest.raises(InterruptedError):
        ingest()
    add_input_file(3)
    assert_rows_equal(ingest(), [(1,), (2,), (3,)])


def test_user_ingestion_adds_unenforced_primary_key_and_processing_time(
    spark, tmp_path
):
    user = {"nameid": 1, "name": "A", "timeValue": "2025-04-02 15:00:00.0009"}
    users = [user, user, dict.fromkeys(user), {**user, "timeValue": "not set"}]
    data_dir = fleets.write(tmp_path, user_lines=fleets.lines(users))
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    loaded_df = jobs.ingest_user_files(spark, data_dir, out=f"{tmp_path}/out")
    ended_at = datetime.now(timezone.utc).replace(tzinfo=None)

    expected = [(1, 1, "A", at(0)), (2, 1, "A", at(0)), (3, None, None, None)]
    assert_rows_equal(loaded_df.drop("file_name", "proctime"), expected)
    assert all(
        started_at <= time <= ended_at
        for (time,) in collect_rows(loaded_df.select("proctime"))
    )
    assert dict(loaded_df.dtypes)["time_value"] == "timestamp_ntz"
    for df in (loaded_df, spark.read.parquet(f"{tmp_path}/out/user_records")):
        assert df.schema["nameid"].metadata == {"primary_key": True, "enforced": False}


def test_window_count_upsert_is_idempotent_and_backfills_only_on_first_run(
    spark, tmp_path, monkeypatch, odd_dir
):
    tables = fleets.make_edge_case_fleet()
    out = f"{tmp_path}/out"
    first_file_lines = [row for row in tables["action_lines"] if row[0] == "0.jsonl"]
    data_dir = fleets.write(
        tmp_path / "a",
        device_actions=tables["device_actions"],
        action_lines=first_file_lines,
    )
    jobs.window_count_upsert(spark, data_dir, out=out)

    no_history_dir = fleets.write(tmp_path / "b", action_lines=tables["action_lines"])
    fail_once(monkeypatch, "window_counts/changes", 2)
    with pytest.raises(InterruptedError):
        jobs.window_count_upsert(spark, no_history_dir, out=out)
    for _ in range(2):
        counts_df = jobs.window_count_upsert(spark, no_history_dir, out=out)
        assert_matches_sql(counts_df, "window_count_upsert", odd_dir)


@pytest.mark.parametrize("as_folder", [False, True])
def test_appended_lines_are_ingested_incrementally(spark, tmp_path, as_folder):
    data_dir = tmp_path / "data"
    name = "actions/day.jsonl"
    texts = [
        json.dumps({**VALID_ACTION, "actionid": n}) if n % 2 else ""
        for n in range(1, 6)
    ]

    def ingest():
        loaded_df = jobs.ingest_action_files(
            spark, str(data_dir), out=f"{tmp_path}/out"
        )
        return loaded_df.select("line_no", "actionid")

    for start, end in ((0, 2), (2, 5)):
        if as_folder:
            write_file(data_dir / name, texts[:end])
        else:
            fleets.write(data_dir, action_lines=fleets.lines(texts, name)[start:end])
        assert_rows_equal(ingest(), [(n, n) for n in range(1, end + 1, 2)])
    if as_folder:
        write_file(data_dir / name, texts[:1])
        with pytest.raises(PySparkException, match="actions/day.jsonl is shorter"):
            ingest()


@pytest.mark.parametrize("feed", [None, BOUNDED_FEED])
def test_input_paths_can_be_overridden_per_source(spark, tmp_path, feed):
    write_file(tmp_path / "one [file].txt", [json.dumps(VALID_ACTION)])
    fleets.write(
        tmp_path / "other",
        user_lines=fleets.lines([fleets.make_report(3, "pump", "online", 6)]),
    )
    paths = {
        "action_path": "one [file].txt",
        "status_path": f"file:{tmp_path}/other/user_lines.parquet",
    }
    joined_df = jobs.file_window_join(spark, str(tmp_path), feed=feed, **paths)
    assert_rows_equal(joined_df, [("signIn", "pump", 3, at(0), at(10))])


def test_staging_keeps_only_rejected_lines_and_data_required_by_query(spark, tmp_path):
    lines = fleets.lines([VALID_ACTION, {**VALID_ACTION, "deviceid": 1}, "null"])
    jobs.file_having_filter(
        spark, fleets.write(tmp_path, action_lines=lines), out=f"{tmp_path}/out"
    )
    staged_df = spark.read.parquet(f"{tmp_path}/out/action_records")
    assert set(staged_df.columns) & set(ACTION.columns) == {"deviceid"}
    assert_rows_equal(staged_df.select("line_no", "deviceid"), [(None, 3), (3, None)])
