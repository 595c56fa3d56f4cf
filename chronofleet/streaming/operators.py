"""Streaming versions of operators that Spark supports only in batch mode.

Order-dependent operators take a ``ReorderBuffer`` and apply the batch operator to each
released batch plus a few state rows per key. This splits a hot key across tasks just as in
batch mode, which keyed state functions cannot do.

Each operator writes to the job's table ``name``. A micro-batch reads the state left by earlier
batches and writes under its own batch ID, so retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.operators.ranking import top_n
from chronofleet.operators.sequences import (
    MAX,
    MergeableAggregate,
    aggregate_by_key,
    running_totals,
)
from chronofleet.storage.appended import AppendOnlyTable
from chronofleet.storage.scratch import materialize
from chronofleet.storage.tables import KeyedTable, SnapshotTable, create_empty_df
from chronofleet.streaming.job import StreamJob
from chronofleet.streaming.ordering import ReorderBuffer, ReleasedBatch


def foreach_materialized_batch(
    job: StreamJob,
    stream: DataFrame,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> None:
    """Call ``batch_fn`` on each non-empty micro-batch, materialized for repeated reads."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df, job.spark)
        if not materialized_df.isEmpty():
            batch_fn(materialized_df, batch_id)

    job.each_batch(stream, name, process_batch)


def stream_to_tables(
    job: StreamJob,
    stream: DataFrame,
    name: str,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> dict[str, AppendOnlyTable]:
    """Compute a stream once and append each transform's output to the table named by its key."""
    tables = {
        key: job.output(key, transform(stream).schema)
        for key, transform in transforms.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for key, transform in transforms.items():
            tables[key].write(transform(batch_df), batch_id)

    foreach_materialized_batch(job, stream, name, process_batch)
    return tables


def union_with_state(
    batch_df: DataFrame, state: KeyedTable, batch_id: int
) -> DataFrame:
    """Union a micro-batch with the state rows for its keys, which are flagged ``remembered``."""
    state_df = state.look_up(batch_df, batch_id)
    return batch_df.withColumn("remembered", F.lit(False)).unionByName(
        state_df.withColumn("remembered", F.lit(True)), allowMissingColumns=True
    )


def stream_running_totals(
    buffer: ReorderBuffer,
    name: str,
    keys: Sequence[str],
    finish: Callable[[DataFrame], DataFrame],
    **aggregates: MergeableAggregate,
) -> AppendOnlyTable:
    """Compute ``running_totals`` over ``rowtime``, keeping one state row of totals per key.

    ``finish`` transforms the rows and their running totals into the output to append.
    """

    def compute_key_totals(df: DataFrame) -> DataFrame:
        return aggregate_by_key(df, keys, {"rowtime": MAX, **aggregates})

    job = buffer.job
    empty_df = create_empty_df(job.spark, buffer.schema)
    output = job.output(name, finish(empty_df).schema)
    state = KeyedTable(
        job.folder / f"{name}_memory", compute_key_totals(empty_df).schema, keys
    )

    def process_batch(batch: ReleasedBatch) -> None:
        combined_df = union_with_state(batch.rows, state, batch.batch_id)
        totals_df = running_totals(combined_df, keys, "rowtime", **aggregates)
        output.write(finish(totals_df.where(~F.col("remembered"))), batch.batch_id)
        if not batch.is_last:
            state.write(compute_key_totals(combined_df), batch.batch_id)

    buffer.each_release(name, process_batch)
    return output


def stream_matches(
    buffer: ReorderBuffer,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    length: int,
    match: Callable[[DataFrame], DataFrame],
) -> AppendOnlyTable:
    """Append the matches that ``match`` finds for a pattern of ``length`` consecutive rows.

    The state holds the latest ``length - 1`` rows per key, so a match can span micro-batches
    without being emitted twice.
    """
    latest_first = [F.col(column).desc_nulls_first() for column in order_by]

    def get_latest_rows(df: DataFrame) -> DataFrame:
        return top_n(df, length - 1, latest_first, keys)

    job = buffer.job
    empty_df = create_empty_df(job.spark, buffer.schema)
    output = job.output(name, match(empty_df).schema)
    schema = get_latest_rows(empty_df).schema
    state = KeyedTable(
        job.folder / f"{name}_memory", schema, [*keys, "rownum"], lookup_keys=keys
    )

    def process_batch(batch: ReleasedBatch) -> None:
        combined_df = union_with_state(batch.rows, state, batch.batch_id).select(
            *empty_df.columns
        )
        output.write(match(combined_df), batch.batch_id)
        if not batch.is_last:
            state.write(get_latest_rows(combined_df), batch.batch_id)

    buffer.each_release(name, process_batch)
    return output


def stream_top_n(
    job: StreamJob, stream: DataFrame, name: str, n: int, order_by: Sequence[Column]
) -> SnapshotTable:
    """Maintain the ranked top ``n`` rows of a stream. No other state is kept."""
    empty_df = create_empty_df(job.spark, stream.schema)
    ranking = SnapshotTable(job.folder / name, top_n(empty_df, n, order_by).schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.unionByName(ranking.read(batch_id).drop("rownum"))
        ranking.write(top_n(candidates_df, n, order_by), batch_id)

    job.each_batch(stream, name, merge_batch)
    return ranking


def stream_distinct(job: StreamJob, stream: DataFrame, name: str) -> AppendOnlyTable:
    """Deduplicate a stream, appending each distinct row as soon as it is first seen.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines
    them before the shuffle: a row is new if all its occurrences share one micro-batch timestamp.
    """
    output = job.output(name, stream.schema)
    seen_times_df = (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
    )
    new_rows_df = seen_times_df.where(F.col("_first_seen") == F.col("_last_seen"))
    job.each_batch(new_rows_df, name, output.write, mode="update")
    return output
