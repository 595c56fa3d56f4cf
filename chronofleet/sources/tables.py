"""Parquet input tables, each a file or directory named ``<table>.parquet`` in the data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronofleet.functions.columns import all_not_null, evaluate_once
from chronofleet.functions.time import parse_instant
from chronofleet.storage.folders import Location
from chronofleet.storage.tables import FolderTable
from chronofleet.streaming.job import StreamJob


@dataclass(frozen=True)
class InputTable:
    """A table that supports batch and streaming reads. Only the columns in its schema are read."""

    name: str
    schema: str

    def location(self, spark: SparkSession, data_dir: str) -> Location:
        return Location(spark, data_dir) / f"{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return FolderTable(
            self.location(spark, data_dir), StructType.fromDDL(self.schema)
        ).read()

    def stream(self, job: StreamJob, data_dir: str) -> DataFrame:
        return job.read_table(self.location(job.spark, data_dir), self.schema)


DEVICE_ACTIONS = InputTable(
    "device_actions",
    "actionid bigint, userid bigint, deviceid bigint, event_name string, event_time string, "
    "received_at timestamp",
)
DEVICE_STATUS = InputTable(
    "device_status",
    "deviceid bigint, name string, status string, event_time string, received_at timestamp",
)
BROKER_MESSAGES = InputTable(
    "broker_messages",
    "message_id bigint, topic string, payload binary, received_at timestamp",
)
TOPIC_SUBSCRIPTIONS = InputTable(
    "topic_subscriptions",
    "subscription_id bigint, server_url string, client_id string, topic_filter string",
)


def with_rowtime(df: DataFrame) -> DataFrame:
    """Add ``rowtime`` by parsing ``event_time`` as a timestamp. Unparseable values become null."""
    return df.withColumn("rowtime", evaluate_once(parse_instant(F.col("event_time"))))


def filter_with_rowtime(df: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows where ``rowtime`` and all ``required_columns`` are non-null."""
    return df.where(all_not_null(*required_columns, "rowtime"))


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the action history and parse its event time."""
    return with_rowtime(DEVICE_ACTIONS.read(spark, data_dir))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status history and parse its event time."""
    return with_rowtime(DEVICE_STATUS.read(spark, data_dir))


def stream_actions(job: StreamJob, data_dir: str) -> DataFrame:
    return with_rowtime(DEVICE_ACTIONS.stream(job, data_dir))


def stream_reports(job: StreamJob, data_dir: str) -> DataFrame:
    return with_rowtime(DEVICE_STATUS.stream(job, data_dir))


def get_arrival_range(df: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest ``received_at`` as literals, or nulls if ``df`` is empty."""
    arrival_micros = F.unix_micros("received_at")
    min_micros, max_micros = df.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    return (
        F.timestamp_micros(F.lit(min_micros).cast("bigint")),
        F.timestamp_micros(F.lit(max_micros).cast("bigint")),
    )
