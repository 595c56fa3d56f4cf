"""Jobs that correlate actions with device status reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.fleet import FAULT_EVENT, OFFLINE
from chronofleet.functions.time import MINUTE, floor_time
from chronofleet.operators.joins import as_of_join, aggregate_lookback
from chronofleet.operators.sequences import SUM, running_totals
from chronofleet.sources.records import ACTION
from chronofleet.sources.tables import read_actions, read_reports, filter_with_rowtime


def action_status_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each action to its device's status as of the action's event time.

    Ties between reports are broken by the latest ``received_at``, then the greatest status.
    """
    actions = read_actions(spark, data_dir).select(*ACTION.columns)
    reports = filter_with_rowtime(read_reports(spark, data_dir), "status")
    reports = reports.select("deviceid", "rowtime", "received_at", "status")
    return as_of_join(actions, reports, ["deviceid"], "report").select(
        "actionid",
        "userid",
        "deviceid",
        "event_name",
        F.col("rowtime").alias("action_time"),
        "report.status",
        F.col("report.rowtime").alias("device_status_time"),
    )


def faults_before_offline(
    spark: SparkSession, data_dir: str, *, span: timedelta = 30 * MINUTE
) -> DataFrame:
    """Count a device's actions and faults in the lookback window before each offline report."""
    reports = filter_with_rowtime(read_reports(spark, data_dir), "deviceid")
    offline_reports = reports.where(F.col("status") == OFFLINE)
    is_fault = F.col("event_name") == FAULT_EVENT
    lookback_stats = aggregate_lookback(
        offline_reports,
        filter_with_rowtime(read_actions(spark, data_dir), "deviceid"),
        ["deviceid"],
        span,
        sums={"actions": F.lit(1), "faults": is_fault},
        latest={"last_fault_time": is_fault},
    )
    return lookback_stats.withColumnRenamed("rowtime", "offline_time")


def device_join_coverage(
    spark: SparkSession, data_dir: str, *, window: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute the output row counts of the regular, interval and window joins per device.

    Shows which devices would be dropped or cause join fan-out, without running the joins.
    """
    actions, reports = (
        reader(spark, data_dir).select(
            "deviceid", "rowtime", F.lit(is_action).alias("is_action")
        )
        for reader, is_action in ((read_actions, True), (read_reports, False))
    )
    is_action = F.col("is_action")
    has_rowtime = F.col("rowtime").isNotNull()
    events = (
        actions.unionByName(reports)
        .where(F.col("deviceid").isNotNull())
        .withColumn("reports_so_far", (~is_action).cast("bigint"))
    )
    prior_report_count = F.when(
        is_action & has_rowtime, F.col("reports_so_far")
    ).otherwise(0)
    window_counts = (
        running_totals(events, ["deviceid"], "rowtime", reports_so_far=SUM)
        .groupBy("deviceid", floor_time("rowtime", window).alias("window_start"))
        .agg(
            F.count_if(is_action).alias("actions"),
            F.count_if(~is_action).alias("reports"),
            F.sum(prior_report_count).alias("interval_pairs"),
        )
    )
    window_pair_count = F.when(
        F.col("window_start").isNotNull(), F.col("actions") * F.col("reports")
    )
    return window_counts.groupBy("deviceid").agg(
        F.sum("actions").alias("actions"),
        F.sum("reports").alias("reports"),
        (F.sum("actions") * F.sum("reports")).alias("regular_pairs"),
        F.sum("interval_pairs").alias("interval_pairs"),
        F.sum(window_pair_count.otherwise(0)).alias("window_pairs"),
    )
