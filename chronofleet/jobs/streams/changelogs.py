"""Updating results, published as changelogs with one set of changes per arrival day.

``op`` is ``+I`` for an insert, ``-U`` for the retraction of an old value and ``+U`` for the
value that replaces it. Replaying the ``changes`` table reconstructs the current result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofleet.functions.time import utc_date
from chronofleet.operators.changelog import to_changelog
from chronofleet.operators.ranking import top_n
from chronofleet.operators.sequences import SUM, aggregate_by_key
from chronofleet.plans.queries import latest_first, latest_first_key
from chronofleet.sources.records import ACTION
from chronofleet.sources.tables import (
    DEVICE_ACTIONS,
    stream_actions,
    filter_with_rowtime,
)
from chronofleet.storage.appended import AppendOnlyTable
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import KeyedTable, SnapshotTable
from chronofleet.streaming.deliveries import foreach_delivery
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob
from chronofleet.streaming.operators import union_with_state

_CHANGE_SCHEMA = "delivery_day date, op string"
_ACTION_SCHEMA = "actionid bigint, userid bigint, deviceid bigint, event_name string, rowtime timestamp"


def changelog_user_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Publish a changelog of action counts per user."""
    with StreamJob(get_job_folder(spark, out, "changelog_user_counts"), feed) as job:
        actions = DEVICE_ACTIONS.stream(job, data_dir)
        changes = _publish_counts(job, actions, "userid", "number_of_results_per_user")
    return changes.read()


def changelog_device_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    above_deviceid: int = 1,
) -> DataFrame:
    """Publish a changelog of action counts per device, for IDs greater than ``above_deviceid``."""
    with StreamJob(get_job_folder(spark, out, "changelog_device_counts"), feed) as job:
        actions = DEVICE_ACTIONS.stream(job, data_dir).where(
            F.col("deviceid") > above_deviceid
        )
        changes = _publish_counts(
            job, actions, "deviceid", "number_of_results_for_device"
        )
    return changes.read()


def _publish_counts(
    job: StreamJob, actions: DataFrame, key_col: str, count_col: str
) -> AppendOnlyTable:
    schema = f"{key_col} bigint, {count_col} bigint"
    changes = AppendOnlyTable(job.folder / "changes", f"{_CHANGE_SCHEMA}, {schema}")
    totals = KeyedTable(job.folder / "totals", schema, [key_col])

    def aggregate_daily_counts(df: DataFrame) -> DataFrame:
        return aggregate_by_key(df, [key_col, "day"], {count_col: SUM})

    def publish_changes(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = union_with_state(batch_df, totals, batch_id)
        changes.write(
            _build_count_changelog(daily_counts, key_col, count_col), batch_id
        )
        totals.write(
            aggregate_by_key(daily_counts, [key_col], {count_col: SUM}), batch_id
        )

    increments = actions.select(
        key_col, "received_at", F.lit(1).cast("bigint").alias(count_col)
    )
    foreach_delivery(
        job, increments, "changes", aggregate_daily_counts, publish_changes
    )
    return changes


def _build_count_changelog(
    daily_counts: DataFrame, key_col: str, count_col: str
) -> DataFrame:
    """Build a changelog of running totals from daily counts.

    The input has one row per key and day. A row with a null ``day`` holds the key's previously
    published total.
    """
    new_total = F.col("total")
    old_total = F.nullif(new_total - F.col(count_col), F.lit(0))
    running_total = F.sum(count_col).over(Window.partitionBy(key_col).orderBy("day"))
    daily_totals = daily_counts.withColumn("total", running_total).where(
        F.col("day").isNotNull()
    )
    return to_changelog(daily_totals, old_total, new_total).select(
        utc_date("day").alias("delivery_day"),
        "op",
        key_col,
        F.col("value").alias(count_col),
    )


def changelog_top_n(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    top: int = 2,
) -> DataFrame:
    """Publish a changelog of the ``top`` latest actions, keyed by rank."""
    folder = get_job_folder(spark, out, "changelog_top_n")
    schema = f"{_CHANGE_SCHEMA}, rownum bigint, {_ACTION_SCHEMA}"
    changes = AppendOnlyTable(folder / "changes", schema)
    top_actions = SnapshotTable(folder / "leaders", _ACTION_SCHEMA)

    def get_daily_top_n(actions: DataFrame) -> DataFrame:
        return top_n(filter_with_rowtime(actions), top, latest_first(), ["day"]).drop(
            "rownum"
        )

    def publish_changes(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.unionByName(
            top_actions.read(batch_id), allowMissingColumns=True
        )
        changes.write(_build_ranking_changelog(candidates, top), batch_id)
        top_actions.write(top_n(candidates, top, latest_first()), batch_id)

    with StreamJob(folder, feed) as job:
        actions = stream_actions(job, data_dir).select(*ACTION.columns, "received_at")
        foreach_delivery(job, actions, "changes", get_daily_top_n, publish_changes)
    return changes.read()


def _build_ranking_changelog(candidates: DataFrame, top: int) -> DataFrame:
    """Build a changelog by folding each day's candidates into the previous ranking.

    The input has at most ``top`` candidates per day, plus the previously published top rows with
    a null ``day``.
    """
    entry = F.struct(
        latest_first_key().alias("key"), F.struct(*ACTION.columns).alias("action")
    )
    daily_candidates = candidates.groupBy("day").agg(F.collect_list(entry).alias("new"))

    def append_daily_ranking(rankings: Column, day: Column) -> Column:
        old_ranking = F.coalesce(
            F.try_element_at(rankings, F.lit(-1))["new"], F.array()
        )
        new_ranking = F.slice(F.sort_array(F.concat(old_ranking, day["new"])), 1, top)
        return F.concat(
            rankings,
            F.array(day.withField("old", old_ranking).withField("new", new_ranking)),
        )

    sorted_days = F.sort_array(
        F.collect_list(F.struct("day", "new", F.col("new").alias("old")))
    )
    daily_ranks = (
        daily_candidates.agg(sorted_days.alias("days"))
        .select(
            F.inline(F.aggregate("days", F.slice("days", 1, 0), append_daily_ranking))
        )
        .where(F.col("day").isNotNull())
        .select("day", "old", F.posexplode("new.action").alias("place", "new"))
        .withColumn("old", F.get("old.action", "place"))
    )
    return to_changelog(daily_ranks, F.col("old"), F.col("new")).select(
        utc_date("day").alias("delivery_day"),
        "op",
        (F.col("place") + 1).cast("bigint").alias("rownum"),
        "value.*",
    )
