"""Named query jobs over JSON-lines files. Each job accepts the options of ``run_on_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofleet.plans import catalog
from chronofleet.plans.live import RESULT, StreamingRun
from chronofleet.plans.queries import DEFAULT_PARAMETERS, QueryParameters
from chronofleet.sources.files import stage_records, ingest_file_stream
from chronofleet.sources.records import ACTION, STATUS
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.scratch import scratch_scope
from chronofleet.storage.tables import replace_table
from chronofleet.streaming.job import FeedConfig, StreamJob


@scratch_scope()
def run_on_files(
    spark: SparkSession,
    data_dir: str,
    query: catalog.NamedQuery,
    *,
    out: str | None = None,
    strict: bool = False,
    parameters: QueryParameters = DEFAULT_PARAMETERS,
    feed: FeedConfig | None = None,
    action_path: str | None = None,
    status_path: str | None = None,
) -> DataFrame:
    """Validate all files, run a query on the valid records and overwrite the ``result`` table.

    Invalid lines are quarantined with a rejection reason; in ``strict`` mode they fail the job.
    If ``feed`` is set, the files are instead read as a restartable stream, like topics.
    Each input path can be overridden with a file, a folder or a table of lines.
    """
    paths = {ACTION: action_path, STATUS: status_path}
    record_types = [record_type.at(paths[record_type]) for record_type in query.inputs]
    input_requirements = query.demand(parameters)
    if feed is None:
        folder = get_job_folder(spark, out, f"file_{query.name}")
        inputs = [
            stage_records(data_dir, record_type, folder, strict, input_requirements)
            for record_type in record_types
        ]
        return replace_table(query.on_tables(*inputs, parameters), folder / RESULT)
    with StreamJob(
        get_job_folder(spark, out, f"file_stream_{query.name}"), feed
    ) as job:
        sources = {
            record_type: ingest_file_stream(
                job, data_dir, record_type, strict, input_requirements
            )
            for record_type in record_types
        }
        result = query.on_streams(StreamingRun(job, sources, parameters))
    return result.read()


def file_projection(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Select the event name of every action."""
    return run_on_files(spark, data_dir, catalog.PROJECTION, **options)


def file_where_filter(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Filter actions to a single user."""
    return run_on_files(spark, data_dir, catalog.WHERE_FILTER, **options)


def file_group_aggregation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count actions per user."""
    return run_on_files(spark, data_dir, catalog.GROUP_AGGREGATION, **options)


def file_having_filter(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count actions per device, for device ids greater than 1."""
    return run_on_files(spark, data_dir, catalog.HAVING_FILTER, **options)


def file_tumbling_window(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count actions per 10-minute tumbling event-time window."""
    return run_on_files(spark, data_dir, catalog.TUMBLING_WINDOW, **options)


def file_hopping_window(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count actions per 10-minute hopping window with a 5-minute slide."""
    return run_on_files(spark, data_dir, catalog.HOPPING_WINDOW, **options)


def file_cumulate_window(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count actions per cumulative window with a 2-minute step and a 10-minute maximum size."""
    return run_on_files(spark, data_dir, catalog.CUMULATE_WINDOW, **options)


def file_over_aggregation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each action with its device's running count, ordered by event time."""
    return run_on_files(spark, data_dir, catalog.OVER_AGGREGATION, **options)


def file_top_n_filter(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the two latest actions overall, with their rank."""
    return run_on_files(spark, data_dir, catalog.TOP_N_FILTER, **options)


def file_pattern_recognition(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Detect each user's direct transitions from device 1 to device 2."""
    return run_on_files(spark, data_dir, catalog.PATTERN_RECOGNITION, **options)


def file_regular_join(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join each action to every status report for its device."""
    return run_on_files(spark, data_dir, catalog.REGULAR_JOIN, **options)


def file_interval_join(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join each action to its device's status reports at or before the action's event time."""
    return run_on_files(spark, data_dir, catalog.INTERVAL_JOIN, **options)


def file_window_join(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join each action to its device's status reports in the same 10-minute window."""
    return run_on_files(spark, data_dir, catalog.WINDOW_JOIN, **options)
