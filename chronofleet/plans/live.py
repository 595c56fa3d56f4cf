"""Streaming implementations of the named queries, each maintaining a ``result`` table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.time import floor_time
from chronofleet.operators import joins
from chronofleet.operators.sequences import SUM
from chronofleet.operators.skew import GridSalting
from chronofleet.plans import queries
from chronofleet.plans.queries import RUNNING_COUNT, USER_ORDER, QueryParameters
from chronofleet.sources.records import ACTION, STATUS, RecordType
from chronofleet.sources.tables import filter_with_rowtime
from chronofleet.storage.tables import Table
from chronofleet.streaming.event_time import EventClock
from chronofleet.streaming.intake import IngestedRecords
from chronofleet.streaming.job import StreamJob
from chronofleet.streaming.joins import append_salted_join
from chronofleet.streaming.operators import (
    stream_matches,
    stream_running_totals,
    stream_top_n,
)
from chronofleet.streaming.ordering import ReorderBuffer

RESULT = "result"

Plan = Callable[..., DataFrame]


@dataclass(frozen=True)
class StreamingRun:
    """The context of a streaming query: its job, ingested records and query parameters."""

    job: StreamJob
    intakes: Mapping[RecordType, IngestedRecords]
    parameters: QueryParameters

    def stream(self, record_type: RecordType) -> DataFrame:
        return self.intakes[record_type].stream()

    def clock(self) -> EventClock:
        return EventClock(self.job, self.parameters.period)

    def append_join(
        self,
        build_join: Callable[[GridSalting], DataFrame],
        within: Column | None = None,
    ) -> Table:
        def read_backlogs() -> list[DataFrame]:
            return [
                self.intakes[record_type].backlog() for record_type in (ACTION, STATUS)
            ]

        return append_salted_join(self.job, RESULT, build_join, read_backlogs, within)


def row_by_row(plan: Plan, run: StreamingRun) -> Table:
    """Run a stateless query, appending each action's result immediately."""
    return run.job.append(plan(run.stream(ACTION), run.parameters), RESULT)


def upserted(plan: Plan, key: str, run: StreamingRun) -> Table:
    """Upsert the groups that each micro-batch changes."""
    return run.job.upsert(plan(run.stream(ACTION), run.parameters), RESULT, [key])


def windowed(plan: Plan, run: StreamingRun) -> Table:
    """Append each window when the watermark has passed its end."""
    counts_df = run.clock().run(
        lambda actions_df: plan(actions_df, run.parameters), run.stream(ACTION)
    )
    return run.job.append(counts_df, RESULT)


def joined_for_ever(plan: Plan, run: StreamingRun) -> Table:
    """Append each joined row once both of its input records have arrived.

    These joins have unbounded lookback, so they keep all records in state and use no watermark.
    """
    return run.append_join(
        partial(plan, run.stream(ACTION), run.stream(STATUS), run.parameters)
    )


def window_join(run: StreamingRun) -> Table:
    """Append each joined row once both records have arrived; evict state for closed windows."""
    size = run.parameters.window

    def build_join(salting: GridSalting) -> DataFrame:
        joined_df = run.clock().run(
            lambda actions_df, reports_df: joins.window_join(
                actions_df, reports_df, salting.join_keys, size
            ),
            *salting.apply(run.stream(ACTION), run.stream(STATUS)),
        )
        return joined_df.select(*queries.WINDOW_JOIN_OUTPUT_COLUMNS)

    return run.append_join(build_join, within=floor_time("rowtime", size))


def over_aggregation(run: StreamingRun) -> Table:
    """Append each action with its running count once no earlier or tied action can arrive."""
    actions_df = run.stream(ACTION)
    return stream_running_totals(
        ReorderBuffer(
            run.job, [actions_df.withColumn(RUNNING_COUNT, F.lit(1).cast("bigint"))]
        ),
        RESULT,
        ["deviceid"],
        finish=lambda totals_df: totals_df.select(
            *actions_df.drop("rowtime").columns, RUNNING_COUNT
        ),
        **{RUNNING_COUNT: SUM},
    )


def top_n_filter(run: StreamingRun) -> Table:
    """Overwrite the top-N ranking after every micro-batch."""
    actions_df = filter_with_rowtime(run.stream(ACTION))
    return stream_top_n(
        run.job, actions_df, RESULT, run.parameters.top, queries.latest_first()
    )


def pattern_recognition(run: StreamingRun) -> Table:
    """Append each pattern match once no out-of-order action can fall between its steps."""
    return stream_matches(
        ReorderBuffer(run.job, [run.stream(ACTION).select("userid", *USER_ORDER)]),
        RESULT,
        ["userid"],
        USER_ORDER,
        length=len(run.parameters.route),
        match=lambda actions_df: queries.pattern_recognition(
            actions_df, run.parameters
        ),
    )
