"""Row pattern matching and sessionization over each key's ordered rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.time import add_duration
from chronofleet.operators.sequences import SUM, KeyedSequences


def match_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, Column],
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per sequence of consecutive rows that match ``steps`` in order.

    Each match contains the keys and one struct per step, named after it, with the matching
    row's ``measures``. Matches must be strictly contiguous and may overlap.
    """
    sequences = KeyedSequences.of(df, keys, order_by)
    step_names: list[str] = []
    for name, condition in steps.items():
        if step_names:
            sequences = sequences.previous(**{step: step for step in step_names})
            condition = condition & F.col(step_names[-1]).isNotNull()
        sequences = sequences.with_columns(
            **{name: F.when(condition, F.struct(*measures))}
        )
        step_names.append(name)
    return (
        sequences.rows()
        .where(F.col(step_names[-1]).isNotNull())
        .select(*keys, *step_names)
    )


def match_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that satisfy ``condition``.

    ``run_start`` is the run's minimum value of the first ``order_by`` column and ``run_length``
    is its row count. ``next_row`` holds the ``measures`` of the first row after the run, or
    null if the key has no more rows.
    """
    in_run = F.col("_inside")
    numbered = (
        KeyedSequences.of(df, keys, order_by)
        .with_columns(_inside=condition.eqNullSafe(True))
        .with_columns(_breaks=(~in_run).cast("bigint"))
        .running(_breaks=SUM)
        .rows()
    )
    run_id = F.col("_breaks") - (~in_run).cast("bigint")
    runs = numbered.groupBy(*keys, run_id.alias("_run")).agg(
        F.min(F.when(in_run, F.col(order_by[0]))).alias("run_start"),
        F.count_if(in_run).alias("run_length"),
        F.max(F.when(~in_run, F.struct(*measures))).alias("next_row"),
    )
    return runs.where(F.col("run_length") > 0).drop("_run")


def assign_sessions(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta, time_col: str = "rowtime"
) -> DataFrame:
    """Add a per-key ``session`` number that increments after each gap longer than ``max_gap``."""
    is_same_session = F.col(time_col) <= add_duration("_time_before", max_gap)
    return (
        KeyedSequences.of(df, keys, [time_col])
        .previous(_time_before=time_col)
        .with_columns(session=F.when(is_same_session, 0).otherwise(1))
        .running(session=SUM)
        .rows()
        .drop("_time_before")
    )
