"""Graph analytics on user-device relationships and handovers between devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.fleet import MAX_SHARED_DEVICEID, SERVICE_USERID
from chronofleet.jobs.activity.sequences import get_device_transitions
from chronofleet.operators.graph import connected_components, page_rank
from chronofleet.operators.skew import lookup_join
from chronofleet.sources.tables import DEVICE_ACTIONS, read_actions
from chronofleet.storage.scratch import materialize


def user_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify installations as connected components of the user-device action graph.

    The service account, gateways and placeholder devices are excluded because they would
    merge all components. Each group is identified by its smallest device ID.
    """
    actions = DEVICE_ACTIONS.read(spark, data_dir).where(
        (F.col("userid") != SERVICE_USERID) & (F.col("deviceid") > MAX_SHARED_DEVICEID)
    )
    edges = actions.select(
        _build_member_struct("user", "userid").alias("src"),
        _build_member_struct("device", "deviceid").alias("dst"),
    )
    members = materialize(connected_components(edges).select("node.*", "component"))
    is_device = F.col("member_kind") == "device"
    groups = members.groupBy("component").agg(
        F.min(F.when(is_device, F.col("member_id"))).alias("group_id"),
        F.count_if(~is_device).alias("group_users"),
        F.count_if(is_device).alias("group_devices"),
    )
    return lookup_join(members, groups, "component").drop("component")


def _build_member_struct(kind: str, id_col: str) -> Column:
    return F.struct(F.lit(kind).alias("member_kind"), F.col(id_col).alias("member_id"))


def device_handover_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute each device's PageRank centrality in the handover graph."""
    transitions = get_device_transitions(read_actions(spark, data_dir))
    edge_cols = [F.col("from_deviceid").alias("src"), F.col("to_deviceid").alias("dst")]
    edges = materialize(
        transitions.groupBy(*edge_cols).agg(F.count("*").alias("weight"))
    )
    inbound_counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("handovers_in")
    )
    # Both sides have a row per device, so neither should be broadcast.
    ranked = page_rank(edges, damping).join(
        inbound_counts.hint("merge"), "node", "left"
    )
    return ranked.fillna({"handovers_in": 0}).withColumnRenamed("node", "deviceid")
