"""A second-order Markov model that predicts each user's next action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.fleet import REGULAR_EVENTS, SERVICE_USERID
from chronofleet.operators.ranking import top_n
from chronofleet.operators.sequences import SUM, KeyedSequences
from chronofleet.session import DEFAULT_BROADCAST_ROWS
from chronofleet.sources.tables import filter_with_rowtime

_ORDER_COLUMNS = ("rowtime", "actionid", "deviceid", "event_name")
# Prediction contexts in backoff order. The first one with enough support is used.
_CONTEXT_COLUMNS = {
    "long": ["is_service", "previous_event", "event_name"],
    "short": ["event_name"],
}
_MIN_SUPPORT = {"long": 10, "short": 1}


def build_user_steps(actions: DataFrame) -> DataFrame:
    """Return each user's regular actions with ``step_no`` and the previous and next events."""
    regular_actions = filter_with_rowtime(actions, "userid").where(
        F.col("event_name").isin(*REGULAR_EVENTS)
    )
    return (
        KeyedSequences.of(
            regular_actions.select("userid", *_ORDER_COLUMNS),
            ["userid"],
            _ORDER_COLUMNS,
        )
        .with_columns(step_no=F.lit(1), is_service=F.col("userid") == SERVICE_USERID)
        .running(step_no=SUM)
        .previous(previous_event="event_name")
        .following(next_event="event_name", next_time="rowtime")
        .rows()
        .drop("actionid", "deviceid")
    )


def train(steps: DataFrame) -> DataFrame:
    """Build a lookup table of the most frequent next event per ``context`` type and values."""
    columns = _CONTEXT_COLUMNS["long"]
    transition_counts = steps.groupBy(*columns, "next_event").count()
    context_structs = [
        F.struct(
            F.lit(context).alias("context"),
            F.lit(_MIN_SUPPORT[context]).alias("min_support"),
            *[
                F.when(F.lit(name in context_cols), F.col(name)).alias(name)
                for name in columns
            ],
        )
        for context, context_cols in _CONTEXT_COLUMNS.items()
    ]
    candidates = (
        transition_counts.select(
            F.inline(F.array(*context_structs)), "next_event", "count"
        )
        .groupBy("context", "min_support", *columns, "next_event")
        .agg(F.sum("count").alias("support"))
        .where(F.col("support") >= F.col("min_support"))
    )
    best = top_n(
        candidates, 1, [F.desc("support"), F.asc("next_event")], ["context", *columns]
    )
    return best.select(
        "context", *columns, F.col("next_event").alias("prediction"), "support"
    )


def predict(model: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``predicted_event``. Model size is bounded by the number of regular event names."""
    if model.count() > DEFAULT_BROADCAST_ROWS:
        raise ValueError("This table is too large to be a model of the next action.")
    joined = steps
    for context, context_cols in _CONTEXT_COLUMNS.items():
        rules = model.where(F.col("context") == context)
        rules = rules.select(*context_cols, F.col("prediction").alias(context))
        joined = joined.join(F.broadcast(rules), context_cols, "left")
    prediction = F.coalesce(*_CONTEXT_COLUMNS, "event_name")
    return joined.select(*steps.columns, prediction.alias("predicted_event"))
