"""Streaming jobs that clean up duplicate and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.operators.timeline import status_changes
from chronofleet.sources.records import ACTION
from chronofleet.sources.tables import stream_actions, stream_reports
from chronofleet.storage.appended import AppendOnlyTable
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import KeyedTable
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob
from chronofleet.streaming.operators import stream_distinct, union_with_state
from chronofleet.streaming.ordering import ReorderBuffer, ReleasedBatch

_CHANGES_SCHEMA = (
    "deviceid bigint, changed_at timestamp, status string, previous_status string, "
    "previous_ms bigint"
)
_LAST_CHANGES_SCHEMA = "deviceid bigint, rowtime timestamp, status string"


def stream_deduplicate_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Append each distinct action once, regardless of how late its duplicates arrive."""
    with StreamJob(
        get_job_folder(spark, out, "stream_deduplicate_actions"), feed
    ) as job:
        actions = stream_actions(job, data_dir).select(*ACTION.columns)
        table = stream_distinct(job, actions, "actions")
    return table.read()


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Append each device status transition once no earlier report can still arrive."""
    folder = get_job_folder(spark, out, "stream_status_changes")
    changes = AppendOnlyTable(folder / "changes", _CHANGES_SCHEMA)
    last_changes = KeyedTable(
        folder / "last_changes", _LAST_CHANGES_SCHEMA, ["deviceid"]
    )

    def process_batch(batch: ReleasedBatch) -> None:
        batch_id = batch.batch_id
        reports = union_with_state(batch.rows, last_changes, batch_id)
        changes.write(
            status_changes(reports, "remembered").where(~F.col("remembered")), batch_id
        )
        if batch.is_last:
            return
        latest_statuses = (
            changes.read_batches([batch_id])
            .groupBy("deviceid")
            .agg(
                F.max("changed_at").alias("rowtime"),
                F.max_by("status", "changed_at").alias("status"),
            )
        )
        last_changes.write(latest_statuses, batch_id)

    with StreamJob(folder, feed) as job:
        reports = stream_reports(job, data_dir).drop("name", "event_time")
        ReorderBuffer(job, [reports]).each_release("changes", process_batch)
    return changes.read()
