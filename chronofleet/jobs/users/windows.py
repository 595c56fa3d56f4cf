"""Windowed counts of user ids, by the timezone-naive time at which each account was saved.

Only non-null ids are counted, so a window that contains only null ids has a count of 0. Rejected
lines are quarantined with their reason; in ``strict`` mode they fail the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.functions.time import to_instant, to_utc_ntz
from chronofleet.operators import windows
from chronofleet.plans.queries import DEFAULT_PARAMETERS, QueryParameters
from chronofleet.sources.files import stage_records, ingest_file_stream
from chronofleet.sources.records import USER
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import replace_table
from chronofleet.streaming.event_time import EventClock
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob


def user_tumbling_window(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    strict: bool = False,
    parameters: QueryParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Count user ids per tumbling window (10 minutes by default)."""
    folder = get_job_folder(spark, out, "user_tumbling_window")
    users = _select_ids_with_rowtime(stage_records(data_dir, USER, folder, strict))
    counts = windows.aggregate_tumbling(users, parameters.window, _count_ids())
    return replace_table(_convert_bounds_to_ntz(counts), folder / "result")


def user_window_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    strict: bool = False,
    parameters: QueryParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Write user id counts per hopping and cumulating window to tables ``hop`` and ``cumulate``."""
    folder = get_job_folder(spark, out, "user_window_report")
    users = _select_ids_with_rowtime(stage_records(data_dir, USER, folder, strict))
    return _union_by_kind(
        {
            kind: replace_table(_convert_bounds_to_ntz(counts), folder / kind)
            for kind, counts in _count_by_window_kind(users, parameters).items()
        }
    )


def stream_user_window_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    strict: bool = False,
    parameters: QueryParameters = DEFAULT_PARAMETERS,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Run ``user_window_report`` as a restartable stream that appends each window as it closes."""
    with StreamJob(
        get_job_folder(spark, out, "stream_user_window_report"), feed
    ) as job:
        source = ingest_file_stream(job, data_dir, USER, strict)
        clock = EventClock(job, parameters.period)
        users = clock.enter(_select_ids_with_rowtime(source.stream()))
        counts = clock.leave(_union_by_kind(_count_by_window_kind(users, parameters)))
        report = job.append_files(
            _convert_bounds_to_ntz(counts), "result", partition_by=["window_kind"]
        )
    return report.read()


def _select_ids_with_rowtime(users: DataFrame) -> DataFrame:
    return users.select("nameid", to_instant(F.col("time_value")).alias("rowtime"))


def _count_ids() -> Column:
    return F.count("nameid").alias("number_of_results")


def _count_by_window_kind(
    users: DataFrame, parameters: QueryParameters
) -> dict[str, DataFrame]:
    return {
        "hop": windows.aggregate_hopping(
            users, parameters.window, parameters.slide, _count_ids()
        ),
        "cumulate": windows.aggregate_cumulating(
            users, parameters.window, parameters.step, _count_ids()
        ),
    }


def _union_by_kind(counts: dict[str, DataFrame]) -> DataFrame:
    labelled = [
        df.select(F.lit(kind).alias("window_kind"), "*") for kind, df in counts.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def _convert_bounds_to_ntz(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {name: to_utc_ntz(name) for name in ("window_start", "window_end")}
    )
