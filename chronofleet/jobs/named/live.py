"""Named streaming queries over the message log. Each job accepts the ``run_on_topics`` options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofleet.plans import catalog
from chronofleet.plans.live import StreamingRun
from chronofleet.plans.queries import DEFAULT_PARAMETERS, QueryParameters
from chronofleet.sources.messages import subscribe
from chronofleet.sources.records import ACTION, STATUS, RecordType
from chronofleet.storage.folders import get_job_folder
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob


def run_on_topics(
    spark: SparkSession,
    data_dir: str,
    query: catalog.NamedQuery,
    *,
    out: str | None = None,
    strict: bool = False,
    parameters: QueryParameters = DEFAULT_PARAMETERS,
    feed: FeedConfig = BOUNDED_FEED,
    action_filter: str = ACTION.topic,
    status_filter: str = STATUS.topic,
) -> DataFrame:
    """Run a query as a restartable stream from its topics to the ``result`` table.

    Rejected messages are quarantined with a reason; in ``strict`` mode they fail the job.
    ``feed`` sets the out-of-order tolerance: none for a live ``FeedConfig()``, and unlimited for
    ``BOUNDED_FEED``. Topic filters may contain wildcards; an invalid filter fails immediately.
    """
    record_types = get_subscribed_record_types(query, action_filter, status_filter)
    with StreamJob(get_job_folder(spark, out, f"live_{query.name}"), feed) as job:
        inputs = subscribe(
            job, data_dir, record_types, strict, demand=query.demand(parameters)
        )
        result = query.on_streams(StreamingRun(job, inputs, parameters))
    return result.read()


def get_subscribed_record_types(
    query: catalog.NamedQuery, action_filter: str, status_filter: str
) -> list[RecordType]:
    """Return the query's input record types, each bound to its topic filter."""
    record_types = {ACTION: ACTION.on(action_filter), STATUS: STATUS.on(status_filter)}
    return [record_types[record_type] for record_type in query.inputs]


def live_projection(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append the event name of each action as it arrives."""
    return run_on_topics(spark, data_dir, catalog.PROJECTION, **options)


def live_where_filter(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append a single user's actions as they arrive."""
    return run_on_topics(spark, data_dir, catalog.WHERE_FILTER, **options)


def live_group_aggregation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain the action count per user."""
    return run_on_topics(spark, data_dir, catalog.GROUP_AGGREGATION, **options)


def live_having_filter(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain the action count per device, for device IDs greater than 1."""
    return run_on_topics(spark, data_dir, catalog.HAVING_FILTER, **options)


def live_tumbling_window(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append the action count of each 10-minute tumbling window when it closes."""
    return run_on_topics(spark, data_dir, catalog.TUMBLING_WINDOW, **options)


def live_hopping_window(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append the action count of each 10-minute window (5-minute slide) when it closes."""
    return run_on_topics(spark, data_dir, catalog.HOPPING_WINDOW, **options)


def live_cumulate_window(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append cumulative action counts at 2-minute steps within each 10-minute window."""
    return run_on_topics(spark, data_dir, catalog.CUMULATE_WINDOW, **options)


def live_over_aggregation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append each action with its device's running count, once that count is final."""
    return run_on_topics(spark, data_dir, catalog.OVER_AGGREGATION, **options)


def live_top_n_filter(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain a global ranking of the two latest actions."""
    return run_on_topics(spark, data_dir, catalog.TOP_N_FILTER, **options)


def live_pattern_recognition(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Append each user's direct transitions from device 1 to device 2, once they are final."""
    return run_on_topics(spark, data_dir, catalog.PATTERN_RECOGNITION, **options)


def live_regular_join(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join each action to all status reports for its device, regardless of arrival order."""
    return run_on_topics(spark, data_dir, catalog.REGULAR_JOIN, **options)


def live_interval_join(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join each action to its device's reports up to the action time, however late they arrive."""
    return run_on_topics(spark, data_dir, catalog.INTERVAL_JOIN, **options)


def live_window_join(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join each action to its device's reports in the same 10-minute window."""
    return run_on_topics(spark, data_dir, catalog.WINDOW_JOIN, **options)
