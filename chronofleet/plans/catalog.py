"""The catalog of named queries. Each has the same output columns in batch and streaming mode."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column

from chronofleet.plans import changes, live, queries
from chronofleet.plans.queries import QueryParameters
from chronofleet.sources.records import ACTION, READ_ALL, STATUS, ReadSpec, RecordType
from chronofleet.storage.tables import Table


@dataclass(frozen=True)
class NamedQuery:
    """A query with its batch, streaming and changelog implementations.

    Attributes:
        on_tables: The batch plan, which takes one DataFrame per input.
        on_streams: Runs the query in streaming mode.
        demand: Returns the columns and rows to read; no other input is stored for the query.
        by_message: Builds the change generator, if each change is caused by a single message.
    """

    name: str
    on_tables: live.Plan
    on_streams: Callable[[live.StreamingRun], Table]
    demand: Callable[[QueryParameters], ReadSpec] = lambda parameters: READ_ALL
    by_message: Callable[[live.StreamingRun], changes.ChangeGenerator] | None = None
    inputs: tuple[RecordType, ...] = (ACTION,)


def _make_read_spec(
    *columns: str, where: Callable[[QueryParameters], Column] | None = None
) -> Callable[[QueryParameters], ReadSpec]:
    return lambda parameters: ReadSpec(columns, where and where(parameters))


def _make_stateless_query(
    name: str, plan: live.Plan, get_read_spec: Callable[[QueryParameters], ReadSpec]
) -> NamedQuery:
    return NamedQuery(
        name, plan, partial(live.row_by_row, plan), get_read_spec, changes.inserts
    )


def _make_count_query(
    name: str, plan: live.Plan, key: str, **read_spec_kwargs
) -> NamedQuery:
    run_streaming = partial(live.upserted, plan, key)
    make_generator = partial(changes.counts, plan, key)
    return NamedQuery(
        name,
        plan,
        run_streaming,
        _make_read_spec(key, **read_spec_kwargs),
        make_generator,
    )


def _make_window_query(name: str, plan: live.Plan) -> NamedQuery:
    return NamedQuery(
        name, plan, partial(live.windowed, plan), _make_read_spec("rowtime")
    )


def _joined(
    name: str, plan: live.Plan, run_streaming: Callable[[live.StreamingRun], Table]
) -> NamedQuery:
    get_read_spec = _make_read_spec("event_name", *STATUS.columns)
    return NamedQuery(name, plan, run_streaming, get_read_spec, inputs=(ACTION, STATUS))


def _make_unbounded_join_query(name: str, plan: live.Plan) -> NamedQuery:
    return _joined(name, plan, partial(live.joined_for_ever, plan))


PROJECTION = _make_stateless_query(
    "projection", queries.projection, _make_read_spec("event_name")
)
WHERE_FILTER = _make_stateless_query(
    "whereFilter",
    queries.where_filter,
    _make_read_spec(*ACTION.columns, where=queries.is_chosen_user),
)
GROUP_AGGREGATION = _make_count_query(
    "groupAggregation", queries.group_aggregation, "userid"
)
HAVING_FILTER = _make_count_query(
    "havingFilter", queries.having_filter, "deviceid", where=queries.is_chosen_device
)
TUMBLING_WINDOW = _make_window_query("tumblingWindow", queries.tumbling_window)
WINDOW_AGGREGATION = replace(TUMBLING_WINDOW, name="windowAggregation")
HOPPING_WINDOW = _make_window_query("hoppingWindow", queries.hopping_window)
CUMULATE_WINDOW = _make_window_query("cumulateWindow", queries.cumulate_window)
OVER_AGGREGATION = NamedQuery(
    "overAggregation", queries.over_aggregation, live.over_aggregation
)
TOP_N_FILTER = NamedQuery(
    "topNFilter", queries.top_n_filter, live.top_n_filter, by_message=changes.ranking
)
PATTERN_RECOGNITION = NamedQuery(
    "patternRecognition",
    queries.pattern_recognition,
    live.pattern_recognition,
    _make_read_spec("userid", *queries.USER_ORDER),
)
REGULAR_JOIN = _make_unbounded_join_query("regularJoin", queries.regular_join)
INTERVAL_JOIN = _make_unbounded_join_query("intervalJoin", queries.interval_join)
WINDOW_JOIN = _joined("windowJoin", queries.window_join, live.window_join)

NAMED_QUERIES = (
    PROJECTION,
    WHERE_FILTER,
    GROUP_AGGREGATION,
    HAVING_FILTER,
    TUMBLING_WINDOW,
    WINDOW_AGGREGATION,
    HOPPING_WINDOW,
    CUMULATE_WINDOW,
    OVER_AGGREGATION,
    TOP_N_FILTER,
    PATTERN_RECOGNITION,
    REGULAR_JOIN,
    INTERVAL_JOIN,
    WINDOW_JOIN,
)


def find_query(name: str) -> NamedQuery:
    """Look up a query by name, ignoring case."""
    for query in NAMED_QUERIES:
        if query.name.lower() == name.lower():
            return query
    valid_names = ", ".join(query.name for query in NAMED_QUERIES)
    raise ValueError(f"Unknown query {name!r}. The queries are: {valid_names}.")
