"""Command-line interface: ``python -m chronofleet list``, ``query`` or ``job``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet import jobs
from chronofleet.jobs.named.entry import ENVIRONMENTS, get_environment_runner
from chronofleet.plans.catalog import NAMED_QUERIES, find_query
from chronofleet.plans.changes import MESSAGE_ORDER
from chronofleet.session import build_session
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import replace_table
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig

JobFunction = Callable[..., DataFrame]

_PASSTHROUGH_OPTIONS = (
    "strict",
    "statement",
    "saved_model",
    "action_path",
    "status_path",
    "action_filter",
    "status_filter",
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    try:
        job = _resolve_job(args)
        options = _build_job_options(args, job)
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chronofleet").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "out" in options:
        result = job(spark, args.data, **options)
    else:
        folder = get_job_folder(spark, args.out, args.name)
        result = replace_table(job(spark, args.data, **options), folder / "result")
    result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder with the input tables or files"
    )
    common_parser.add_argument(
        "--out", required=True, help="folder for the job's tables and checkpoints"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless the environment sets it"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common_parser.add_argument(
        "--strict", action="store_true", help="fail on a rejected line or message"
    )
    input_group = common_parser.add_argument_group("inputs of named queries")
    for stream in ("action", "status"):
        input_group.add_argument(
            f"--{stream}-path", help="a file, folder or table of lines"
        )
        input_group.add_argument(
            f"--{stream}-filter", help="a topic filter; + and # are wildcards"
        )
    stream_group = common_parser.add_argument_group(
        "streams, which by default take their input as complete"
    )
    stream_group.add_argument(
        "--running", action="store_true", help="more input is still to come"
    )
    stream_group.add_argument(
        "--poll",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep running and look for more input",
    )
    stream_group.add_argument(
        "--disorder",
        type=_parse_seconds,
        metavar="SECONDS",
        help="tolerated disorder; by default none on a running feed and any on a complete one",
    )
    stream_group.add_argument(
        "--max-files", type=int, help="most input files per micro-batch"
    )
    stream_group.add_argument(
        "--hot-devices",
        type=int,
        nargs="+",
        default=(),
        help="devices that joins should spread",
    )
    stream_group.add_argument(
        "--respread",
        action="store_true",
        help="rebuild a join's state for the devices now hot",
    )

    parser = argparse.ArgumentParser(prog="chronofleet")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries and the jobs")
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run a named query"
    )
    query_parser.add_argument("environment", help=" or ".join(ENVIRONMENTS))
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--follow",
        action="store_true",
        help="print a live query's changes as they come",
    )
    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run any other job"
    )
    job_parser.add_argument("name")
    job_parser.add_argument(
        "--statement", help="the SQL for the jobs that run a statement"
    )
    job_parser.add_argument(
        "--saved-model", help="apply this model instead of training one"
    )
    return parser


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _get_non_query_jobs() -> dict[str, JobFunction]:
    """Return all jobs except those run by the ``query`` command."""
    query_modules = {runner.__module__ for runner in ENVIRONMENTS.values()}
    all_jobs = {name: getattr(jobs, name) for name in jobs.__all__}
    return {
        name: job
        for name, job in all_jobs.items()
        if job.__module__ not in query_modules
    }


def _print_catalog() -> None:
    sections = {
        "Named queries": {query.name: query.on_tables for query in NAMED_QUERIES},
        "Jobs": _get_non_query_jobs(),
    }
    for title, functions in sections.items():
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:28}{inspect.getdoc(function).splitlines()[0]}")


def _resolve_job(args: argparse.Namespace) -> JobFunction:
    if args.command == "query" and args.follow:
        if args.environment != "live":
            raise ValueError("Only a live query can be followed.")
        show_changes = partial(_show_changes, args.show)
        return partial(
            jobs.live_query_changes,
            name=find_query(args.name).name,
            on_changes=show_changes,
        )
    if args.command == "query":
        return partial(
            get_environment_runner(args.environment), query=find_query(args.name)
        )
    available_jobs = _get_non_query_jobs()
    if args.name not in available_jobs:
        raise ValueError(
            f"Unknown job {args.name!r}. The jobs are: {', '.join(available_jobs)}."
        )
    return available_jobs[args.name]


def _show_changes(rows: int, changes: DataFrame, batch_id: int) -> None:
    print(f"Micro-batch {batch_id}:")
    changes.orderBy(*MESSAGE_ORDER, F.desc("op")).show(rows, truncate=60)


def _build_job_options(args: argparse.Namespace, job: JobFunction) -> dict[str, object]:
    job_params = inspect.signature(job).parameters
    cli_options = {name: getattr(args, name, None) for name in _PASSTHROUGH_OPTIONS}
    options = {name: value for name, value in cli_options.items() if value}
    if (feed := _feed(args)) != BOUNDED_FEED:
        options["feed"] = feed
    if unsupported := [name for name in options if name not in job_params]:
        raise ValueError(f"{args.name} takes no options for: {', '.join(unsupported)}.")
    return {**options, "out": args.out} if "out" in job_params else options


def _feed(args: argparse.Namespace) -> FeedConfig:
    feed = (
        FeedConfig(poll=args.poll)
        if args.running or args.poll is not None
        else BOUNDED_FEED
    )
    disorder = feed.disorder if args.disorder is None else args.disorder
    skew_options = {"hot_devices": tuple(args.hot_devices), "respread": args.respread}
    return replace(feed, disorder=disorder, max_files=args.max_files, **skew_options)
