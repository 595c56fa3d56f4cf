"""Reconciliation, gap detection and backfill for the file archive and the broker log."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.functions.time import HOUR, MINUTE, floor_time, add_duration
from chronofleet.operators.sequences import KeyedSequences
from chronofleet.operators.skew import lookup_join
from chronofleet.operators.windows import explode_periods
from chronofleet.plans.queries import tumbling_window
from chronofleet.sources.files import read_records
from chronofleet.sources.loads import IncrementalFileLoader
from chronofleet.sources.messages import decode_messages, select_records, subscribe
from chronofleet.sources.records import ACTION, STATUS
from chronofleet.sources.tables import BROKER_MESSAGES, read_actions
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.scratch import materialize, scratch_scope
from chronofleet.storage.tables import BatchTable, KeyedTable
from chronofleet.streaming.job import FeedConfig, StreamJob

_CONTENT_COLUMNS = ("rowtime", "userid", "deviceid", "event_name")
_ORIGINS = ("history", "file", "broker")
_MERGED_SCHEMA = (
    "actionid bigint, userid bigint, deviceid bigint, event_name string, rowtime timestamp, "
    "origin string"
)
_WINDOW_COLUMNS = ["window_start", "window_end"]
_COUNTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, number_of_results bigint, added bigint, "
    "corrected boolean"
)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return action ids that are missing from the file or broker feed, or differ between them."""
    file_actions = read_records(spark, data_dir, ACTION).select(*ACTION.columns)
    broker_actions = select_records(
        decode_messages(BROKER_MESSAGES.read(spark, data_dir), [ACTION]), ACTION
    )
    in_files = F.col("file_copies") > 0
    in_broker = F.col("broker_copies") > 0
    counts_by_content = (
        file_actions.withColumn("from_file", F.lit(True))
        .unionByName(broker_actions.withColumn("from_file", F.lit(False)))
        .where(F.col("actionid").isNotNull())
        .groupBy("actionid", *_CONTENT_COLUMNS)
        .agg(
            F.count_if("from_file").alias("file_copies"),
            F.count_if(~F.col("from_file")).alias("broker_copies"),
        )
        .withColumn("one_sided", in_files != in_broker)
    )
    counts_by_id = counts_by_content.groupBy("actionid").agg(
        F.sum("file_copies").alias("file_copies"),
        F.sum("broker_copies").alias("broker_copies"),
        F.bool_or("one_sided").alias("disagrees"),
    )
    mismatch_type = (
        F.when(~in_broker, "file_only")
        .when(~in_files, "broker_only")
        .otherwise("differs")
    )
    return counts_by_id.where("disagrees").select(
        "actionid", mismatch_type.alias("verdict"), "file_copies", "broker_copies"
    )


def broker_gaps(
    spark: SparkSession, data_dir: str, *, gap_threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Detect outages per topic and count the archived file records within each outage."""
    gaps = materialize(_find_gaps(BROKER_MESSAGES.read(spark, data_dir), gap_threshold))
    actions, reports = (
        read_records(spark, data_dir, record_type).select(
            F.lit(record_type.topic).alias("topic"), "rowtime"
        )
        for record_type in (ACTION, STATUS)
    )
    join_key = F.struct("topic", "hour").alias("bucket")
    records = actions.unionByName(reports).withColumn(
        "hour", floor_time("rowtime", HOUR)
    )
    gap_hours = explode_periods(
        gaps, "hour", floor_time("gap_start", HOUR), F.col("gap_end"), HOUR
    )
    candidates = lookup_join(
        records.select(join_key, "rowtime"), gap_hours.select(join_key, "*"), "bucket"
    )
    in_gap = (F.col("gap_start") < F.col("rowtime")) & (
        F.col("rowtime") < F.col("gap_end")
    )
    gap_records = candidates.where(in_gap).select(*gaps.columns, "rowtime")
    return (
        gaps.unionByName(gap_records, allowMissingColumns=True)
        .groupBy("topic", "gap_start", "gap_end")
        .agg(F.count("rowtime").alias("file_records"))
    )


def _find_gaps(messages: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find arrival gaps longer than ``gap_threshold`` on the action and status topics.

    Such a gap cannot fit inside a time bucket of that size, so only the first and last arrivals
    of each bucket need sorting.
    """
    buckets = (
        messages.where(F.col("topic").isin(ACTION.topic, STATUS.topic))
        .groupBy("topic", floor_time("received_at", gap_threshold).alias("bucket"))
        .agg(
            F.min("received_at").alias("gap_end"),
            F.max("received_at").alias("last_arrival"),
        )
    )
    return (
        KeyedSequences.of(materialize(buckets), ["topic"], ["bucket"])
        .previous(gap_start="last_arrival")
        .rows()
        .where(F.col("gap_end") > add_duration("gap_start", gap_threshold))
        .select("topic", "gap_start", "gap_end")
    )


@scratch_scope()
def action_backfill_merge(
    spark: SparkSession, data_dir: str, *, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge files and messages into the action history, deduplicating by action id.

    Sources are merged in order: history, files, then messages. Each step appends only ids not
    yet in the ``actions`` table, so an interrupted merge is safe to rerun. Only the first run
    reads the history; later runs process new lines and messages incrementally. Invalid records
    and records with a null id are quarantined.
    """
    folder = get_job_folder(spark, out, "action_backfill_merge")
    tables_by_origin = {
        o: BatchTable(folder / "actions" / o, _MERGED_SCHEMA) for o in _ORIGINS
    }

    def merge_batch(origin: str, records: DataFrame, batch_id: int) -> None:
        has_id = F.col("actionid").isNotNull()
        quarantine = BatchTable(folder / "without_id" / origin, records.schema)
        quarantine.write(records.where(~has_id), batch_id)
        deduplicated = _deduplicate_by_id(records.where(has_id)).withColumn(
            "origin", F.lit(origin)
        )
        if origin != "history":
            existing = [
                table.read(batch_id if o == origin else None)
                for o, table in tables_by_origin.items()
            ]
            deduplicated = _exclude_existing_ids(
                materialize(deduplicated, spark), reduce(DataFrame.union, existing)
            )
        tables_by_origin[origin].write(deduplicated, batch_id)

    if not tables_by_origin["history"].batch_ids():
        merge_batch("history", read_actions(spark, data_dir), 0)
    loader = IncrementalFileLoader(folder, ACTION)
    loader.load_new(data_dir, strict)
    for load_id in loader.load_ids()[tables_by_origin["file"].next_batch_id() :]:
        merge_batch("file", loader.read([load_id]).accepted, load_id)
    with StreamJob(folder, FeedConfig()) as job:
        source = subscribe(job, data_dir, [ACTION], strict, ["message_id"])[ACTION]
        job.each_batch(source.stream(), "broker", partial(merge_batch, "broker"))
    return reduce(
        DataFrame.union, [table.read() for table in tables_by_origin.values()]
    )


def _deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Keep the first record per action id, ordered by the content columns with nulls last.

    The output is sorted by id within each file, which enables data skipping in later merges.
    """
    nulls_last_keys = [
        key for name in _CONTENT_COLUMNS for key in (F.isnull(name), F.col(name))
    ]
    deduplicated = records.groupBy("actionid").agg(
        F.min(F.struct(*nulls_last_keys)).alias("first")
    )
    return deduplicated.sortWithinPartitions("actionid").select(
        "actionid", *[f"first.{c}" for c in _CONTENT_COLUMNS]
    )


def _exclude_existing_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop incoming records whose id already exists, scanning only the incoming id range."""
    min_id, max_id = incoming.agg(F.min("actionid"), F.max("actionid")).first()
    ids_in_range = existing.select("actionid").where(
        F.col("actionid").between(min_id, max_id)
    )
    duplicate_ids = lookup_join(ids_in_range, incoming.select("actionid"), "actionid")
    return incoming.join(duplicate_ids, "actionid", "left_anti")


def window_count_upsert(
    spark: SparkSession, data_dir: str, *, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Incrementally update the stored 10-minute window counts from new action files.

    Only the first run reads the history. Each load of new files then upserts the affected
    windows. ``added`` counts a window's actions from files, and ``corrected`` indicates that
    they changed a window already published from the history.
    """
    folder = get_job_folder(spark, out, "window_count_upsert")
    counts = KeyedTable(folder / "window_counts", _COUNTS_SCHEMA, _WINDOW_COLUMNS)
    if counts.changes.next_batch_id() == 0:
        historical_counts = tumbling_window(read_actions(spark, data_dir))
        default_columns = {"added": F.lit(0).cast("bigint"), "corrected": F.lit(False)}
        counts.write(historical_counts.withColumns(default_columns), 0)

    loader = IncrementalFileLoader(folder, ACTION)
    loader.load_new(data_dir, strict)
    # The history is batch 0, so load N becomes batch N + 1.
    for load_id in loader.load_ids()[counts.changes.next_batch_id() - 1 :]:
        incoming_counts = tumbling_window(loader.read([load_id]).accepted)
        counts.write(_merge_counts(counts.read(), incoming_counts), load_id + 1)
    return counts.read()


def _merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    affected_windows = incoming.withColumnRenamed("number_of_results", "fresh").join(
        existing, _WINDOW_COLUMNS, "left"
    )
    updated_counts = {
        name: F.coalesce(name, F.lit(0)) + F.col("fresh")
        for name in ("number_of_results", "added")
    }
    return affected_windows.withColumns(updated_counts).withColumn(
        "corrected", F.col("number_of_results") > F.col("added")
    )
