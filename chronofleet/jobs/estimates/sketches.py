"""Approximate distinct counts, quantiles and heavy hitters with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.functions.time import DAY, HOUR, floor_time, millis_between, utc_date
from chronofleet.operators.frequent import SUMMARY_SCHEMA, merge_frequent_items
from chronofleet.sources.tables import (
    DEVICE_ACTIONS,
    read_actions,
    read_reports,
    filter_with_rowtime,
)
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import SnapshotTable, replace_table
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob

# 2**14 registers take about 8 kB and give a standard error below 1%.
_SKETCH_BITS = 14
# The rank error of an approximate quantile is at most 1/10,000 of the group size.
_QUANTILE_ACCURACY = 10_000


def approx_active_devices(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Estimate distinct device and user counts per hour, per day and overall.

    Actions are scanned once and stored as HyperLogLog sketches in the ``hourly_summaries`` table.
    """
    summaries = (
        filter_with_rowtime(read_actions(spark, data_dir))
        .groupBy(floor_time("rowtime", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("actions"),
            F.hll_sketch_agg("deviceid", _SKETCH_BITS).alias("devices"),
            F.hll_sketch_agg("userid", _SKETCH_BITS).alias("users"),
        )
    )
    folder = get_job_folder(spark, out, "approx_active_devices")
    return merge_summaries(replace_table(summaries, folder / "hourly_summaries"))


def merge_summaries(hourly_summaries: DataFrame) -> DataFrame:
    """Roll up stored hourly sketches into hourly, daily and all-time estimates."""
    periods = F.map_from_arrays(
        F.array(F.lit("hour"), F.lit("day"), F.lit("all")),
        F.array("hour", floor_time("hour", DAY), F.lit(None)),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("devices", "users")
    ]
    return (
        hourly_summaries.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(F.sum("actions").alias("actions"), *estimates)
    )


def approx_delay_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    per_mille: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate arrival delay quantiles per stream and day, to help choose a watermark delay."""
    actions, reports = (
        filter_with_rowtime(reader(spark, data_dir)).select(
            F.lit(source).alias("source"),
            floor_time("received_at", DAY).alias("day"),
            millis_between("rowtime", "received_at").alias("delay_ms"),
        )
        for source, reader in (("actions", read_actions), ("status", read_reports))
    )
    quantiles = F.percentile_approx(
        "delay_ms", [p / 1000 for p in per_mille], _QUANTILE_ACCURACY
    )
    levels = F.array(*map(F.lit, per_mille)).cast("array<bigint>")
    return (
        actions.unionByName(reports)
        .groupBy("source", "day")
        .agg(
            F.count("*").alias("record_count"),
            F.map_from_arrays(levels, quantiles).alias("at"),
        )
        .select("*", F.explode("at").alias("per_mille", "delay_ms"))
        .select(
            "source",
            utc_date("day").alias("arrival_day"),
            "per_mille",
            "record_count",
            "delay_ms",
        )
    )


def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    accuracy: int = 1000,
) -> DataFrame:
    """Track the most frequent users and devices in the action stream using fixed-size state.

    Given N actions in total, every id with more than ``2 * N / accuracy`` actions is returned,
    and none with fewer than ``N / accuracy``. Estimates undercount by at most ``N / accuracy``.
    """
    folder = get_job_folder(spark, out, "approx_heavy_hitters")
    summary = SnapshotTable(folder / "summary", SUMMARY_SCHEMA)

    def merge_batch(ids: DataFrame, batch_id: int) -> None:
        summary.write(
            merge_frequent_items(summary.read(batch_id), ids, accuracy - 1), batch_id
        )

    with StreamJob(folder, feed) as job:
        ids_by_kind = F.create_map(
            F.lit("user"), F.col("userid"), F.lit("device"), F.col("deviceid")
        )
        actions = DEVICE_ACTIONS.stream(job, data_dir)
        ids = actions.select(F.explode(ids_by_kind).alias("id_kind", "entity_id"))
        job.each_batch(
            ids.where(F.col("entity_id").isNotNull()), "summary", merge_batch
        )
    heavy_hitters = summary.read().where(F.col("estimate") * accuracy >= F.col("total"))
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "estimated_actions", "total": "total_actions"}
    )
