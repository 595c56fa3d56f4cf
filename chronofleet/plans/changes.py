"""Changelogs for named streaming queries, attributing each change to its source message."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronofleet.operators.changelog import INSERT, to_changelog
from chronofleet.operators.sequences import MIN, SUM, KeyedSequences, aggregate_by_key
from chronofleet.plans.live import StreamingRun, Plan
from chronofleet.plans.queries import latest_first, latest_first_key
from chronofleet.sources.records import ACTION
from chronofleet.storage.appended import AppendOnlyTable
from chronofleet.storage.folders import Location
from chronofleet.storage.scratch import materialize
from chronofleet.storage.tables import KeyedTable, SnapshotTable, create_empty_df
from chronofleet.streaming.job import BatchHandler
from chronofleet.streaming.operators import union_with_state
from chronofleet.streaming.ordering import ReorderBuffer, ReleasedBatch

MESSAGE_ORDER = ("received_at", "message_id")
_CHANGE_METADATA_SCHEMA = "received_at timestamp, message_id bigint, op string"
# Rows restored from state have no message, and sort before all rows that have one.
_PROCESSING_ORDER = ("is_message", *MESSAGE_ORDER)


@dataclass(frozen=True)
class ChangeGenerator:
    """Converts released actions to changes: message metadata, an ``op`` and a ``result`` row."""

    result: StructType
    changes: Callable[[ReleasedBatch], DataFrame]


class ChangeLog:
    """An append-only changelog table with an optional callback for each micro-batch."""

    def __init__(self, location: Location, on_changes: BatchHandler | None = None):
        self._location = location
        self._on_changes = on_changes
        self._table: AppendOnlyTable | None = None

    def table(self, result_schema: StructType) -> AppendOnlyTable:
        """Return the table, reusing one instance so it can track which directories to clean up."""
        if self._table is None:
            schema = StructType(
                [*StructType.fromDDL(_CHANGE_METADATA_SCHEMA), *result_schema]
            )
            self._table = AppendOnlyTable(
                self._location, schema, on_write=self._on_changes
            )
        return self._table

    def insert(self, df: DataFrame, batch_id: int) -> None:
        """Append inserts for final rows that cannot be attributed to a single message."""
        table = self.table(df.schema)
        empty_df = create_empty_df(df.sparkSession, table.schema)
        inserts_df = df.withColumn("op", F.lit(INSERT))
        table.write(
            empty_df.unionByName(inserts_df, allowMissingColumns=True), batch_id
        )

    def trace(self, run: StreamingRun, generator: ChangeGenerator) -> AppendOnlyTable:
        """Append the changes caused by each action, in arrival order."""
        table = self.table(generator.result)
        buffer = ReorderBuffer(
            run.job, [run.stream(ACTION)], time="received_at", lenient=True
        )
        buffer.each_release(
            "changes",
            lambda batch: table.write(generator.changes(batch), batch.batch_id),
        )
        return table


def inserts(run: StreamingRun) -> ChangeGenerator:
    """Build an insert-only change generator for a query that outputs exactly what it reads."""
    return ChangeGenerator(
        _action_schema(run), lambda batch: batch.rows.withColumn("op", F.lit(INSERT))
    )


def counts(plan: Plan, key: str, run: StreamingRun) -> ChangeGenerator:
    """Build a change generator for a count per ``key``, which each action increments by one."""
    result_df = plan(run.intakes[ACTION].backlog(), run.parameters)
    (count_column,) = result_df.drop(key).columns
    totals_table = KeyedTable(run.job.folder / "totals", result_df.schema, [key])

    def generate_changes(batch: ReleasedBatch) -> DataFrame:
        increments_df = batch.rows.withColumn(count_column, F.lit(1).cast("bigint"))
        df = _marked(union_with_state(increments_df, totals_table, batch.batch_id))
        if not batch.is_last:
            totals_table.write(
                aggregate_by_key(df, [key], {count_column: SUM}), batch.batch_id
            )
        running_df = (
            KeyedSequences.of(df, [key], _PROCESSING_ORDER)
            .running(**{count_column: SUM})
            .rows()
        )
        old_count = F.nullif(F.col(count_column) - 1, F.lit(0))
        new_count = F.col(count_column)
        return to_changelog(
            running_df.where("is_message"), old_count, new_count
        ).withColumn(count_column, F.col("value"))

    return ChangeGenerator(result_df.select(key, count_column).schema, generate_changes)


def ranking(run: StreamingRun) -> ChangeGenerator:
    """Build a change generator for the top N latest actions, computed one rank at a time.

    The entry at each rank is the running minimum, by sort key, of that rank's candidates.
    Whichever of the incoming and current entries ranks lower becomes a candidate for the next
    rank, attributed to the same message.
    """
    schema = _action_schema(run)
    top_n_table = SnapshotTable(run.job.folder / "leaders", schema)
    entry = F.struct(
        latest_first_key().alias("key"), F.struct(*ACTION.columns).alias("action")
    )

    def generate_changes(batch: ReleasedBatch) -> DataFrame:
        df = batch.rows.unionByName(
            top_n_table.read(batch.batch_id), allowMissingColumns=True
        )
        top_n_table.write(
            df.orderBy(*latest_first()).limit(run.parameters.top), batch.batch_id
        )
        candidates_df = _marked(df).select(*_PROCESSING_ORDER, entry.alias("entry"))
        changes_by_rank = []
        for rank in range(1, run.parameters.top + 1):
            ordered_candidates = KeyedSequences.of(candidates_df, [], _PROCESSING_ORDER)
            comparisons_df = materialize(
                ordered_candidates.previous(holder="entry").running(holder=MIN).rows()
            )
            changes_df = to_changelog(
                comparisons_df.where("is_message"),
                F.col("holder"),
                F.least("holder", "entry"),
            )
            rownum = F.lit(rank).cast("bigint").alias("rownum")
            changes_by_rank.append(
                changes_df.select(*MESSAGE_ORDER, "op", "value.action.*", rownum)
            )
            demoted_entry = F.greatest("holder", "entry").alias("entry")
            candidates_df = comparisons_df.where(F.col("holder").isNotNull()).select(
                *_PROCESSING_ORDER, demoted_entry
            )
        return reduce(DataFrame.union, changes_by_rank)

    return ChangeGenerator(
        StructType([*schema]).add("rownum", "long"), generate_changes
    )


def _action_schema(run: StreamingRun) -> StructType:
    return run.intakes[ACTION].backlog().drop(*MESSAGE_ORDER).schema


def _marked(df: DataFrame) -> DataFrame:
    return df.withColumn("is_message", F.col("message_id").isNotNull())
