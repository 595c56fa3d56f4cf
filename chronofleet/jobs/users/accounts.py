"""Reports on user records. ``nameid`` is the declared key, but can be duplicated or null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.sources.files import read_records, stage_records
from chronofleet.sources.records import USER
from chronofleet.sources.tables import read_actions
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import replace_table


def user_projection(
    spark: SparkSession, data_dir: str, *, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Select the name from every user record."""
    folder = get_job_folder(spark, out, "user_projection")
    users = stage_records(data_dir, USER, folder, strict)
    return replace_table(users.select("name"), folder / "result")


def user_group_count(
    spark: SparkSession, data_dir: str, *, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Count the records per user id and return only the counts."""
    folder = get_job_folder(spark, out, "user_group_count")
    users = stage_records(data_dir, USER, folder, strict)
    counts = users.groupBy("nameid").agg(F.count("*").alias("number_of_results"))
    return replace_table(counts.drop("nameid"), folder / "result")


def user_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null user ids, which violate the declared key."""
    per_id = (
        read_records(spark, data_dir, USER)
        .groupBy("nameid")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("name").alias("distinct_names"),
            F.min("time_value").alias("first_time"),
            F.max("time_value").alias("last_time"),
        )
    )
    return per_id.where((F.col("record_count") > 1) | F.col("nameid").isNull())


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest name and activity, including inactive and unregistered users."""
    accounts = (
        read_records(spark, data_dir, USER)
        .where(F.col("nameid").isNotNull())
        .groupBy(F.col("nameid").alias("userid", metadata={}))
        .agg(
            F.lit(True).alias("registered"),
            F.max_by("name", F.struct("time_value", "file_name", "line_no")).alias(
                "name"
            ),
        )
    )
    activity = (
        read_actions(spark, data_dir)
        .where(F.col("userid").isNotNull())
        .groupBy("userid")
        .agg(
            F.count("*").alias("actions"),
            F.count_distinct("deviceid").alias("devices"),
            F.max("rowtime").alias("last_action_time"),
        )
    )
    summary = accounts.join(activity, "userid", "full")
    return summary.fillna({"registered": False, "actions": 0, "devices": 0})
