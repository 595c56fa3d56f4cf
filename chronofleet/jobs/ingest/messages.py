"""Restartable streaming jobs that decode and route messages from the broker log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.operators.routing import validate_subscriptions, match_topics
from chronofleet.operators.sequences import SUM, aggregate_by_key
from chronofleet.operators.skew import lookup_join
from chronofleet.sources.messages import dead_letters, decode_messages, select_records
from chronofleet.sources.records import ACTION, STATUS
from chronofleet.sources.tables import BROKER_MESSAGES, TOPIC_SUBSCRIPTIONS
from chronofleet.storage.appended import AppendOnlyTable
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import replace_table
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob
from chronofleet.streaming.operators import stream_to_tables

_ENVELOPE_COLUMNS = ("message_id", "received_at", "record_kind")
_ROUTED_SCHEMA = (
    "subscription_id bigint, message_id bigint, client_id string, topic string, "
    "payload binary, received_at timestamp"
)


def ingest_broker_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    strict: bool = False,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Decode the action and status topics into separate tables and return their union.

    The tables are ``action_records`` and ``status_records``. Rejected messages go to
    ``dead_letters``; in ``strict`` mode they fail the job.
    """
    table_transforms = {
        "action_records": lambda df: select_records(df, ACTION, *_ENVELOPE_COLUMNS),
        "status_records": lambda df: select_records(df, STATUS, *_ENVELOPE_COLUMNS),
        "dead_letters": dead_letters,
    }
    with StreamJob(get_job_folder(spark, out, "ingest_broker_messages"), feed) as job:
        decoded = decode_messages(
            BROKER_MESSAGES.stream(job, data_dir), [ACTION, STATUS], strict
        )
        tables = stream_to_tables(job, decoded, "decoded", table_transforms)
    actions = tables["action_records"].read()
    reports = tables["status_records"].read()
    fields = [
        "actionid",
        "userid",
        "deviceid",
        "event_name",
        "name",
        "status",
        "rowtime",
    ]
    all_records = actions.unionByName(reports, allowMissingColumns=True)
    return all_records.select("message_id", "record_kind", *fields)


def rejected_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Write undecodable messages, with their raw payloads, to the ``dead_letters`` table."""
    with StreamJob(get_job_folder(spark, out, "rejected_messages"), feed) as job:
        decoded = decode_messages(
            BROKER_MESSAGES.stream(job, data_dir), [ACTION, STATUS]
        )
        dead_letter_table = job.append(dead_letters(decoded), "dead_letters")
    payload_size = F.length("payload").cast("bigint").alias("payload_bytes")
    return dead_letter_table.read().select(
        "message_id", "topic", "reason", "unknown_fields", payload_size
    )


def subscription_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topics, messages and bytes each subscription would receive, without routing.

    Use this to find filters that match nothing or are too broad. Invalid subscriptions are
    reported with zero traffic and a ``reason``.
    """
    subscriptions = validate_subscriptions(TOPIC_SUBSCRIPTIONS.read(spark, data_dir))
    topic_stats = (
        BROKER_MESSAGES.read(spark, data_dir)
        .groupBy("topic")
        .agg(
            F.lit(1).alias("topics"),
            F.count("*").alias("messages"),
            F.sum(F.length("payload")).alias("payload_bytes"),
        )
    )
    aggregations = dict.fromkeys(("topics", "messages", "payload_bytes"), SUM)
    matches = match_topics(topic_stats, subscriptions.where(F.col("reason").isNull()))
    traffic = aggregate_by_key(matches, ["subscription_id"], aggregations)
    return (
        subscriptions.drop("server_url")
        .join(traffic, "subscription_id", "left")
        .fillna(0)
    )


def topic_subscription_fanout(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Route each message to every valid subscription whose topic filter matches it.

    Messages and their payloads are written to the ``routed`` table. Subscriptions that fail
    validation are written to the ``invalid_subscriptions`` table.
    """
    folder = get_job_folder(spark, out, "topic_subscription_fanout")
    subscriptions = validate_subscriptions(TOPIC_SUBSCRIPTIONS.read(spark, data_dir))
    is_valid = F.col("reason").isNull()
    replace_table(subscriptions.where(~is_valid), folder / "invalid_subscriptions")
    routed_table = AppendOnlyTable(folder / "routed", _ROUTED_SCHEMA)

    def route_batch(messages: DataFrame, batch_id: int) -> None:
        matches = match_topics(
            messages.select("topic").distinct(), subscriptions.where(is_valid)
        )
        routes = matches.select("topic", "subscription_id", "client_id")
        routed_table.write(lookup_join(messages, routes, "topic"), batch_id)

    with StreamJob(folder, feed) as job:
        job.each_batch(BROKER_MESSAGES.stream(job, data_dir), "routed", route_batch)
    return routed_table.read().select(
        "subscription_id", "message_id", "client_id", "topic"
    )
