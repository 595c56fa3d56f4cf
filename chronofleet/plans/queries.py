"""DataFrame plans for the named queries over actions and status reports.

Actions have the columns ``actionid, userid, deviceid, event_name, rowtime`` and reports
``deviceid, name, status, rowtime``. Records are never deduplicated, null keys form their own
group, and time-based queries exclude records with a null event time.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.columns import asc_nulls_last
from chronofleet.functions.time import MICROSECOND, MINUTE, floor_time, to_micros
from chronofleet.operators import joins, windows
from chronofleet.operators.patterns import match_sequence
from chronofleet.operators.ranking import top_n
from chronofleet.operators.sequences import SUM, running_totals
from chronofleet.operators.skew import GridSalting
from chronofleet.sources.tables import filter_with_rowtime

USER_ORDER = ("rowtime", "actionid", "deviceid")
RUNNING_COUNT = "number_of_results_per_device"
_TIE_BREAKERS = ("actionid", "userid", "deviceid", "event_name")


@dataclass(frozen=True)
class QueryParameters:
    """Parameters for the named queries.

    Attributes:
        window: The window size, which is also the maximum size of a cumulating window.
        slide: The slide interval of hopping windows.
        step: The step size of cumulating windows.
        userid: The user whose actions ``where_filter`` keeps.
        above_deviceid: The exclusive lower bound on device IDs in ``having_filter``.
        top: The number of rows that ``top_n_filter`` returns.
        route: The sequence of device IDs that ``pattern_recognition`` matches for each user.
    """

    window: timedelta = 10 * MINUTE
    slide: timedelta = 5 * MINUTE
    step: timedelta = 2 * MINUTE
    userid: int = 1
    above_deviceid: int = 1
    top: int = 2
    route: tuple[int, ...] = (1, 2)

    @property
    def period(self) -> timedelta:
        """The interval at which all window boundaries repeat."""
        return math.lcm(to_micros(self.window), to_micros(self.slide)) * MICROSECOND


DEFAULT_PARAMETERS = QueryParameters()


def _number_of_results() -> Column:
    return F.count("*").alias("number_of_results")


def latest_first() -> list[Column]:
    """Return sort expressions for descending event time, with deterministic tie-breakers."""
    return [F.col("rowtime").desc(), *asc_nulls_last(*_TIE_BREAKERS)]


def latest_first_key() -> Column:
    """Return a single sort key whose ascending order matches ``latest_first``."""
    tie_breakers = [
        expr for name in _TIE_BREAKERS for expr in (F.isnull(name), F.col(name))
    ]
    return F.struct(-F.unix_micros("rowtime"), *tie_breakers)


def is_chosen_user(parameters: QueryParameters) -> Column:
    return F.col("userid") == parameters.userid


def is_chosen_device(parameters: QueryParameters) -> Column:
    return F.col("deviceid") > parameters.above_deviceid


def projection(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Select the event name of every action."""
    return actions.select("event_name")


def where_filter(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Filter actions to the configured user."""
    return actions.where(is_chosen_user(parameters))


def group_aggregation(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Count actions per user."""
    counts = actions.groupBy("userid").agg(
        F.count("*").alias("number_of_results_per_user")
    )
    return counts.select("number_of_results_per_user", "userid")


def having_filter(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Count actions per device, for device IDs greater than ``above_deviceid``."""
    filtered = actions.where(is_chosen_device(parameters))
    return filtered.groupBy("deviceid").agg(
        F.count("*").alias("number_of_results_for_device")
    )


def tumbling_window(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Count actions per tumbling window."""
    return windows.aggregate_tumbling(actions, parameters.window, _number_of_results())


def hopping_window(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Count actions per hopping window."""
    return windows.aggregate_hopping(
        actions, parameters.window, parameters.slide, _number_of_results()
    )


def cumulate_window(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Count actions per cumulating window."""
    size, step = parameters.window, parameters.step
    if actions.isStreaming:
        return windows.aggregate_cumulating(actions, size, step, _number_of_results())
    step_counts = actions.groupBy(floor_time("rowtime", step).alias("rowtime")).count()
    return windows.aggregate_cumulating(
        step_counts, size, step, F.sum("count").alias("number_of_results")
    )


def over_aggregation(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Add a running count of actions per device. Rows with the same event time share a count."""
    unit_counts = filter_with_rowtime(actions).withColumn(RUNNING_COUNT, F.lit(1))
    return running_totals(
        unit_counts, ["deviceid"], "rowtime", **{RUNNING_COUNT: SUM}
    ).drop("rowtime")


def top_n_filter(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Return the latest N actions by event time, with their rank."""
    return top_n(filter_with_rowtime(actions), parameters.top, latest_first())


def pattern_recognition(
    actions: DataFrame, parameters: QueryParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Find each sequence of consecutive actions by one user that matches the route.

    The steps are named a, b, and so on. For example, ``aid`` is the device ID and
    ``a_actionid`` the action ID of the first step.
    """
    steps = {
        string.ascii_lowercase[position]: F.col("deviceid") == deviceid
        for position, deviceid in enumerate(parameters.route)
    }
    events = filter_with_rowtime(actions).select("userid", *USER_ORDER)
    return match_sequence(
        events, ["userid"], USER_ORDER, steps, ["deviceid", "actionid"]
    ).select(
        *[F.col(step)["deviceid"].alias(f"{step}id") for step in steps],
        "userid",
        *[F.col(step)["actionid"].alias(f"{step}_actionid") for step in steps],
    )


def select_action_columns(actions: DataFrame) -> DataFrame:
    return actions.select(
        "deviceid", "event_name", F.col("rowtime").alias("action_time")
    )


def select_report_columns(reports: DataFrame) -> DataFrame:
    return reports.select(
        "deviceid", "name", "status", F.col("rowtime").alias("device_status_time")
    )


JOIN_OUTPUT_COLUMNS = (
    "deviceid",
    "event_name",
    "action_time",
    "name",
    "status",
    "device_status_time",
)
WINDOW_JOIN_OUTPUT_COLUMNS = (
    "event_name",
    "name",
    "deviceid",
    "window_start",
    "window_end",
)


def regular_join(
    actions: DataFrame,
    reports: DataFrame,
    parameters: QueryParameters = DEFAULT_PARAMETERS,
    spread: GridSalting | None = None,
) -> DataFrame:
    """Join actions to reports on device ID. Streams require explicit salting via ``spread``."""
    spread = spread or GridSalting.measure(actions, reports, "deviceid")
    left, right = spread.apply(
        select_action_columns(actions), select_report_columns(reports)
    )
    return left.join(right, spread.join_keys).select(*JOIN_OUTPUT_COLUMNS)


def interval_join(
    actions: DataFrame,
    reports: DataFrame,
    parameters: QueryParameters = DEFAULT_PARAMETERS,
    spread: GridSalting | None = None,
) -> DataFrame:
    """Join each action to all of its device's reports at or before the action time."""
    spread = spread or GridSalting.measure(actions, reports, "deviceid")
    left, right = spread.apply(
        select_action_columns(actions), select_report_columns(reports)
    )
    joined = joins.interval_join(
        left, right, spread.join_keys, "action_time", "device_status_time"
    )
    return joined.select(*JOIN_OUTPUT_COLUMNS)


def window_join(
    actions: DataFrame,
    reports: DataFrame,
    parameters: QueryParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Join each action to its device's reports in the same tumbling window."""
    window_start = floor_time("rowtime", parameters.window)
    salting = GridSalting.measure(
        filter_with_rowtime(actions),
        filter_with_rowtime(reports),
        "deviceid",
        window_start,
    )
    joined = joins.window_join(
        *salting.apply(actions, reports), salting.join_keys, parameters.window
    )
    return joined.select(*WINDOW_JOIN_OUTPUT_COLUMNS)
