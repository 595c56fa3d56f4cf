"""Device status history, built from duplicate, conflicting and out-of-order reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.columns import all_not_null
from chronofleet.functions.time import millis_between
from chronofleet.operators.sequences import MAX, KeyedSequences


def build_status_timeline(reports_df: DataFrame, *extra_columns: str) -> KeyedSequences:
    """Sort each device's reports and deduplicate by ``rowtime``, retaining ``extra_columns``.

    Ties are resolved by the latest ``received_at``, then the greatest ``status``. Reports with
    a null device, status or event time are dropped.
    """
    order_by = ["rowtime", "received_at", "status"]
    valid_df = reports_df.where(all_not_null("deviceid", "status", "rowtime"))
    return (
        KeyedSequences.of(
            valid_df.select("deviceid", *order_by, *extra_columns),
            ["deviceid"],
            order_by,
        )
        .following(next_time="rowtime")
        .where(~F.col("next_time").eqNullSafe(F.col("rowtime")))
    )


def _is_status_change() -> Column:
    return ~F.col("status").eqNullSafe(F.col("previous_status"))


def status_spans(reports_df: DataFrame) -> DataFrame:
    """Return each timeline entry as an interval from ``valid_from`` to ``valid_to``.

    ``valid_to`` is null for a device's latest entry.
    """
    timeline_df = build_status_timeline(reports_df).rows().drop("received_at")
    return timeline_df.withColumnsRenamed(
        {"rowtime": "valid_from", "next_time": "valid_to"}
    )


def status_changes(reports_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each device's first timeline entry and every subsequent status change.

    ``previous_ms`` is the duration of the previous status.
    """
    changes = (
        build_status_timeline(reports_df, *extra_columns)
        .previous(previous_status="status")
        .where(_is_status_change())
        .previous(previous_change="rowtime")
    )
    return changes.rows().select(
        "deviceid",
        F.col("rowtime").alias("changed_at"),
        "status",
        "previous_status",
        millis_between("previous_change", "rowtime").alias("previous_ms"),
        *extra_columns,
    )


def status_periods(reports_df: DataFrame) -> DataFrame:
    """Merge each device's consecutive entries with the same status into one validity period."""
    timeline = (
        build_status_timeline(reports_df)
        .previous(previous_status="status")
        .with_columns(valid_from=F.when(_is_status_change(), F.col("rowtime")))
        .running(valid_from=MAX)
    )
    return (
        timeline.rows()
        .groupBy("deviceid", "valid_from", "status")
        .agg(
            F.max_by("next_time", "rowtime").alias("valid_to"),
            F.count("*").alias("report_count"),
        )
        .select("deviceid", "valid_from", "valid_to", "status", "report_count")
    )
