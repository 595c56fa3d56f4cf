"""Action sequence analysis per device and per user."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.fleet import FAULT_EVENT, RECOVERY_EVENTS
from chronofleet.functions.time import MINUTE, add_duration
from chronofleet.operators.patterns import match_runs
from chronofleet.operators.ranking import top_n
from chronofleet.operators.sequences import KeyedSequences, trailing_sums
from chronofleet.plans.queries import USER_ORDER, latest_first
from chronofleet.sources.records import ACTION
from chronofleet.sources.tables import read_actions, filter_with_rowtime


def latest_actions_per_device(
    spark: SparkSession, data_dir: str, *, top: int = 2
) -> DataFrame:
    """Return the latest actions for each device, ranked by event time."""
    actions = filter_with_rowtime(read_actions(spark, data_dir)).select(*ACTION.columns)
    return top_n(actions, top, latest_first(), ["deviceid"])


def device_trailing_counts(
    spark: SparkSession, data_dir: str, *, span: timedelta = 10 * MINUTE
) -> DataFrame:
    """For each action, count its device's actions and faults over a trailing window."""
    is_fault = F.col("event_name").eqNullSafe(FAULT_EVENT)
    conditions = {"recent_actions": F.lit(True), "recent_faults": is_fault}
    indicator_cols = [
        condition.cast("int").alias(name) for name, condition in conditions.items()
    ]
    actions = filter_with_rowtime(read_actions(spark, data_dir)).select(
        "actionid", "deviceid", "rowtime", *indicator_cols
    )
    return trailing_sums(actions, ["deviceid"], "rowtime", span, list(conditions))


def fault_recovery_pattern(
    spark: SparkSession,
    data_dir: str,
    *,
    min_faults: int = 2,
    within: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Find consecutive device faults directly followed by a retry or reboot within a time limit."""
    order_cols = ["rowtime", "actionid", "event_name"]
    actions = filter_with_rowtime(read_actions(spark, data_dir), "deviceid").select(
        "deviceid", *order_cols
    )
    is_fault = F.col("event_name") == FAULT_EVENT
    fault_runs = match_runs(
        actions, ["deviceid"], order_cols, is_fault, ["event_name", "rowtime"]
    ).select(
        "deviceid",
        F.col("run_start").alias("first_fault_time"),
        F.col("run_length").alias("faults"),
        F.col("next_row.event_name").alias("recovery_event"),
        F.col("next_row.rowtime").alias("recovery_time"),
    )
    return fault_runs.where(
        (F.col("faults") >= min_faults)
        & F.col("recovery_event").isin(*RECOVERY_EVENTS)
        & (F.col("recovery_time") <= add_duration("first_fault_time", within))
    )


def get_device_transitions(actions: DataFrame) -> DataFrame:
    """Return one row for each device change between a user's consecutive actions."""
    user_actions = filter_with_rowtime(actions, "userid").select("userid", *USER_ORDER)
    return (
        KeyedSequences.of(user_actions, ["userid"], USER_ORDER)
        .previous(from_deviceid="deviceid")
        .rows()
        .where(F.col("from_deviceid") != F.col("deviceid"))
        .select("userid", "from_deviceid", F.col("deviceid").alias("to_deviceid"))
    )


def device_handover_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers and distinct users for each source and destination device pair."""
    return (
        get_device_transitions(read_actions(spark, data_dir))
        .groupBy("from_deviceid", "to_deviceid")
        .agg(F.count("*").alias("handovers"), F.count_distinct("userid").alias("users"))
    )
