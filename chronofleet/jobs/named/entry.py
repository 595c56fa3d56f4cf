"""Entry points for running a named query by environment, by topic filter or as a changelog."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.jobs.named.files import run_on_files
from chronofleet.jobs.named.live import run_on_topics, get_subscribed_record_types
from chronofleet.plans.catalog import find_query
from chronofleet.plans.changes import MESSAGE_ORDER, ChangeLog
from chronofleet.plans.live import RESULT, StreamingRun
from chronofleet.plans.queries import DEFAULT_PARAMETERS, QueryParameters
from chronofleet.sources.messages import subscribe
from chronofleet.sources.records import ACTION, STATUS
from chronofleet.storage.folders import get_job_folder
from chronofleet.streaming.job import BOUNDED_FEED, BatchHandler, FeedConfig, StreamJob

ENVIRONMENTS = {"testing": run_on_files, "live": run_on_topics}


def get_environment_runner(name: str) -> Callable[..., DataFrame]:
    if name not in ENVIRONMENTS:
        valid_names = ", ".join(ENVIRONMENTS)
        raise ValueError(
            f"Unknown environment {name!r}. The environments are: {valid_names}."
        )
    return ENVIRONMENTS[name]


def run_query(
    spark: SparkSession, data_dir: str, environment: str, name: str, **options
) -> DataFrame:
    """Run a named query on files (``testing``) or topics (``live``).

    The query name is case-insensitive. An unknown environment or name raises an error before
    any data is read. Options are forwarded to ``run_on_files`` or ``run_on_topics``.
    """
    return get_environment_runner(environment)(
        spark, data_dir, find_query(name), **options
    )


def run_named_query(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "windowAggregation",
    environments: Sequence[str] = tuple(ENVIRONMENTS),
    out: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run a named query in each environment and union the results, tagged by ``environment``."""
    query = find_query(name)
    runners = {
        environment: get_environment_runner(environment) for environment in environments
    }
    folder = get_job_folder(spark, out, query.name)
    results = []
    for environment, runner in runners.items():
        result = runner(
            spark, data_dir, query, out=(folder / environment).path, strict=strict
        )
        results.append(result.select(F.lit(environment).alias("environment"), "*"))
    return reduce(DataFrame.unionByName, results)


def run_subscribed_query(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "windowJoin",
    action_filters: Sequence[str] = ("+/actions/#", "fleet/+/actions"),
    status_filter: str = "fleet/status/#",
    out: str | None = None,
    strict: bool = False,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Run a named live query per action filter and union the results, tagged by ``action_filter``.

    In a topic filter, ``+`` matches a single level and ``#`` matches all remaining levels. All
    filters are validated before any data is read. Runs are sequential, so a polled feed
    supports only one action filter.
    """
    query = find_query(name)
    for action_filter in action_filters or [None]:
        get_subscribed_record_types(query, action_filter, status_filter)
    if feed.poll is not None and len(action_filters) > 1:
        raise ValueError("A polled feed takes a single filter for the actions.")
    folder = get_job_folder(spark, out, f"subscribed_{query.name}")
    results = [
        run_on_topics(
            spark,
            data_dir,
            query,
            out=(folder / f"filter_{zlib.crc32(action_filter.encode()):08x}").path,
            strict=strict,
            feed=feed,
            action_filter=action_filter,
            status_filter=status_filter,
        ).select(F.lit(action_filter).alias("action_filter"), "*")
        for action_filter in action_filters
    ]
    return reduce(DataFrame.unionByName, results)


def live_query_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "groupAggregation",
    out: str | None = None,
    strict: bool = False,
    parameters: QueryParameters = DEFAULT_PARAMETERS,
    feed: FeedConfig = BOUNDED_FEED,
    action_filter: str = ACTION.topic,
    status_filter: str = STATUS.topic,
    on_changes: BatchHandler | None = None,
) -> DataFrame:
    """Emit a named live query's changelog: inserts (``+I``), retractions (``-U``), updates (``+U``).

    Messages are applied one at a time, ordered by ``received_at`` and ``message_id``, and changes
    are never merged. Messages are buffered for reordering up to the feed's out-of-order tolerance;
    later arrivals are still applied. Windows, joins, running counts and patterns are insert-only.
    Their rows do not derive from a single message, so they have no ``message_id``.

    ``on_changes`` is called with each micro-batch's changes while the stream runs. They are also
    persisted to the ``changes`` table; replay it ordered by ``batch``, ``received_at`` and
    ``message_id``, with retractions first.
    """
    if feed.respread:
        raise ValueError(
            "A join whose changes are followed keeps the spread of its first run."
        )
    query = find_query(name)
    record_types = get_subscribed_record_types(query, action_filter, status_filter)
    folder = get_job_folder(spark, out, f"changes_{query.name}")
    changelog = ChangeLog(folder / "changes", on_changes)
    envelope_columns = MESSAGE_ORDER if query.by_message else ()
    with StreamJob(folder, feed, followers={RESULT: changelog.insert}) as job:
        sources = subscribe(
            job,
            data_dir,
            record_types,
            strict,
            envelope_columns,
            query.demand(parameters),
        )
        run = StreamingRun(job, sources, parameters)
        if query.by_message:
            changes = changelog.trace(run, query.by_message(run))
        else:
            changes = changelog.table(query.on_streams(run).read().schema)
    return changes.read().drop("received_at")
