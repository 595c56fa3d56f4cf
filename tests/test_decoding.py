"""Fuzz the decoder against Python's JSON parser on thousands of corrupted records.

The records are synthetic and deliberately corrupted.
"""

import json
import random
import re
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronofleet.sources.files import validate_lines
from chronofleet.sources.messages import decode_messages
from chronofleet.sources.records import ACTION, STATUS
from tests.compare import assert_rows_equal
from tests.fleets import make_action

JSON_FRAGMENTS = [
    *'{}[]:,"\\ \t-019é\x00',
    "null",
    "true",
    '"x":1,',
    '"name":"n",',
    "\\u0031",
    "9" * 19,
]
ID_FIELDS = ("actionid", "userid", "deviceid")


class AmbiguousVerdict(Exception):
    """The validation rules allow more than one outcome for this record."""


def generate_corrupted_json(count):
    rng = random.Random(11)
    for _ in range(count):
        record = make_action(12, -3, rng.choice([456, "456", None]), "signIn", 5)
        text = json.dumps(
            dict(rng.sample(list(record.items()), rng.choice([5, 5, 5, 4])))
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text))
            end = start + rng.choice([0, 0, 1, 1, 3, 15])
            text = (
                text[:start] + rng.choice(["", rng.choice(JSON_FRAGMENTS)]) + text[end:]
            )
        yield text


def parse_object(text):
    def require_unique_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise AmbiguousVerdict
        return dict(pairs)

    text = text.strip(" \t")
    try:
        parsed, end = json.JSONDecoder(
            object_pairs_hook=require_unique_keys
        ).raw_decode(text)
    except ValueError:
        return None
    if end < len(text):
        raise AmbiguousVerdict
    return parsed if isinstance(parsed, dict) else None


def parse_expected_id(value):
    if isinstance(value, float):
        raise AmbiguousVerdict
    if type(value) not in (int, str) or not re.fullmatch(r"-?[0-9]+", str(value)):
        return None
    return int(value) if -(2**63) <= int(value) < 2**63 else None


def parse_expected_time(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?", text or ""
    ):
        return None
    try:
        return datetime.fromisoformat(
            (text if "." in text else f"{text}.").ljust(23, "0")[:23]
        )
    except ValueError:
        return None


def verdict(text, as_line):
    """Return the expected rejection reason and typed field values for a raw record."""
    null_values = (None,) * len(ACTION.fields)
    fields = parse_object(text)
    schema_fields = set(ACTION.field_names)
    if fields is None:
        return "malformed", *null_values
    if as_line and schema_fields - set(fields):
        return "missing_field", *null_values
    if not as_line and set(fields) - schema_fields:
        return "unknown_field", *null_values
    name = fields.get("event_name")
    time = fields.get("event_time")
    if not all(value is None or isinstance(value, str) for value in (name, time)):
        raise AmbiguousVerdict
    if any(
        fields.get(key) is not None and parse_expected_id(fields[key]) is None
        for key in ID_FIELDS
    ):
        return "bad_value", *null_values
    return (
        None,
        *[parse_expected_id(fields.get(key)) for key in ID_FIELDS],
        name,
        parse_expected_time(time),
    )


@pytest.mark.parametrize("as_line", [True, False], ids=["lines", "messages"])
def test_decoder_matches_reference_parser_on_corrupted_records(spark, as_line):
    texts, expected = [], []
    for text in generate_corrupted_json(20_000):
        try:
            expected.append((len(texts), *verdict(text, as_line)))
        except AmbiguousVerdict:
            continue
        texts.append(text)
    assert len({row[1] for row in expected}) == 4

    raw_df = spark.createDataFrame(
        pa.table({"number": range(len(texts)), "text": texts})
    )
    if as_line:
        lines_df = raw_df.toDF("line_no", "line_text").withColumn(
            "file_name", F.lit("a.jsonl")
        )
        decoded_df = validate_lines(lines_df, ACTION).select(
            "line_no", "reason", *ACTION.columns
        )
    else:
        messages_df = raw_df.select(
            "number", F.col("text").cast("binary"), F.lit(ACTION.topic)
        )
        decoded_df = decode_messages(
            messages_df.toDF("message_id", "payload", "topic"), [ACTION, STATUS]
        )
        decoded_df = decoded_df.select("message_id", "reason", *ACTION.columns)
    assert_rows_equal(decoded_df, expected)
