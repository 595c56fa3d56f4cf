"""Tests for timestamp, text and topic column expressions."""

import itertools
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronofleet.functions import time
from chronofleet.functions.json_fields import parse_id, utf8_text
from chronofleet.functions.topics import filter_fault
from chronofleet.operators.routing import match_topics
from tests.compare import assert_rows_equal, collect_rows

VALID_TIMESTAMPS = {
    "2025-04-06 02:15:00": datetime(2025, 4, 6, 2, 15),
    "2025-10-05 02:15:00.5": datetime(2025, 10, 5, 2, 15, 0, 500_000),
    "2024-02-29 23:59:59.999999999": datetime(2024, 2, 29, 23, 59, 59, 999_000),
    "1969-12-31 23:59:59.9999": datetime(1969, 12, 31, 23, 59, 59, 999_000),
    "1582-10-10 00:00:00": datetime(1582, 10, 10),
    "0001-01-01 00:00:00": datetime(1, 1, 1),
    "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-04-06",
    "2025-4-6 02:15:00",
    "2025-04-06T02:15:00",
    " 2025-04-06 02:15:00",
    "2025-04-06 02:15:00\n",
    "2025-04-06 02:15:00.",
    "2025-04-06 02:15:00Z",
    "2025-04-06 02:15:00.1234567890",
    "2025-02-29 02:15:00",
    "2025-04-06 24:00:00",
    "2016-12-31 23:59:60",
    "0000-01-01 00:00:00",
    "٢٠٢٥-04-06 02:15:00",
]


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


@pytest.mark.parametrize(
    "parse",
    [
        time.parse_instant,
        time.parse_wall_time,
        lambda text: time.to_instant(time.parse_wall_time(text)),
        lambda text: time.to_utc_ntz(time.parse_instant(text)),
    ],
)
def test_timestamps_are_parsed_as_utc_and_truncated_to_milliseconds(any_spark, parse):
    assert evaluate(any_spark, parse, VALID_TIMESTAMPS) == list(
        VALID_TIMESTAMPS.values()
    )
    assert set(evaluate(any_spark, parse, INVALID_TIMESTAMPS)) == {None}


def test_pre_epoch_timestamps_floor_towards_negative_infinity(any_spark):
    def evaluate_near_epoch(column_fn):
        texts = ["1969-12-31 23:55:00", "1970-01-01 00:00:00"]
        return evaluate(
            any_spark, lambda text: column_fn(time.parse_instant(text)), texts
        )

    size = timedelta(minutes=10)
    epoch = datetime(1970, 1, 1)
    assert evaluate_near_epoch(lambda t: time.floor_time(t, size)) == [
        epoch - size,
        epoch,
    ]
    assert evaluate_near_epoch(lambda t: time.ceil_time(t, size)) == [epoch, epoch]
    assert evaluate_near_epoch(lambda t: time.period_end(t, size)) == [
        epoch,
        epoch + size,
    ]
    assert evaluate_near_epoch(time.utc_date) == [date(1969, 12, 31), date(1970, 1, 1)]


def test_parse_id_accepts_only_64_bit_decimal_integers(spark):
    ids = [0, -1, 2**63 - 1, -(2**63)]
    assert evaluate(spark, parse_id, map(str, ids)) == ids
    assert set(
        evaluate(spark, parse_id, [str(2**63), "0x1f", "1.0", "1L", "true", "-"])
    ) == {None}


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    rng = random.Random(3)
    edge_case_bytes = b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    payloads = [bytes(rng.choices(edge_case_bytes, k=6)) for _ in range(2000)]
    expected = [payload.decode("utf-8", "replace") for payload in payloads]
    assert evaluate(spark, utf8_text, payloads) == expected


def test_topic_filter_validation_errors(spark):
    expected_errors = {
        "": "empty_filter",
        "a/b+": "wildcard_shares_level",
        "#a": "wildcard_shares_level",
        "++": "wildcard_shares_level",
        "a/#/b": "levels_after_wildcard",
        "#/": "levels_after_wildcard",
        "/": None,
        "+/+/#": None,
    }
    assert evaluate(spark, filter_fault, expected_errors) == list(
        expected_errors.values()
    )


def test_match_topics_agrees_with_reference_implementation(spark):
    def generate_paths(levels):
        tuples = (itertools.product(levels, repeat=depth) for depth in (1, 2, 3))
        return ["/".join(path) for path in itertools.chain(*tuples)]

    def is_match(filter_levels, topic_levels):
        if filter_levels[:1] == ["#"] or not (filter_levels and topic_levels):
            return filter_levels == ["#"] or filter_levels == topic_levels
        return filter_levels[0] in ("+", topic_levels[0]) and is_match(
            filter_levels[1:], topic_levels[1:]
        )

    topics = generate_paths(["a", "A", "", "$a", "+", "#"])
    multi_level_filters = [
        "#",
        *[f"{path}/#" for path in generate_paths(["a", "", "$a", "+"])],
    ]
    filters = [
        text
        for text in generate_paths(["a", "", "$a", "+"]) + multi_level_filters
        if text
    ]
    matches_df = match_topics(
        spark.createDataFrame(pa.table({"topic": topics})),
        spark.createDataFrame(pa.table({"topic_filter": filters})),
    )
    expected = [
        (topic, text)
        for topic, text in itertools.product(topics, filters)
        if is_match(text.split("/"), topic.split("/"))
        and not (topic[:1] == "$" and text[0] in "+#")
    ]
    assert_rows_equal(matches_df.select("topic", "topic_filter"), expected)
