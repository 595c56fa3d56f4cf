"""Buffer out-of-order streams and release their rows in event-time order.

Rows are buffered in Parquet files, one directory per micro-batch, instead of a state store. A
backlog of any size is therefore written once and read once, regardless of key distribution. The
only state between micro-batches is a few timestamps and the time range of each buffered batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronofleet.functions.time import to_micros
from chronofleet.storage.tables import (
    BatchMetadataStore,
    BatchTable,
    WrittenBatchTracker,
)
from chronofleet.streaming.job import UNBOUNDED_LATENESS, StreamJob

# Sentinel timestamps, in epoch microseconds, that lie before and after every watermark.
_BEGINNING = -2 * to_micros(UNBOUNDED_LATENESS)
_END = 2 * to_micros(UNBOUNDED_LATENESS)

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


@dataclass(frozen=True)
class ReleasedBatch:
    """The rows finalized by one watermark advance. They follow all earlier releases in event time.

    Attributes:
        woken: Rows, released now or earlier, whose timer (event time + ``wake_after``) just fired.
        reached: The watermark. Only rows at or after it can follow, and none after end of input.
        newest: The maximum event time seen across all streams.
    """

    batch_id: int
    rows: DataFrame
    woken: DataFrame
    reached: Column
    newest: Column
    is_first: bool
    is_last: bool


@dataclass(frozen=True)
class _BufferState:
    """State carried between micro-batches.

    Attributes:
        newest: The maximum event time of each stream.
        waiting: The ``(batch_id, min_time, max_time)`` of each buffered batch.
    """

    newest: list[int]
    reached: int
    waiting: list[tuple[int, int, int]]
    has_released: bool


@dataclass(frozen=True)
class ReorderBuffer:
    """Buffers stream rows until the watermark passes their ``time`` column.

    The slowest stream determines the watermark. Rows with a null event time are dropped, as are
    late rows that arrive behind the previous micro-batch's watermark.

    Attributes:
        wanted: Optional filter for the rows to release. Other rows only advance the watermark.
        wake_after: Timer delay, measured from a row's event time, after which it is emitted again.
        lenient: Release late rows immediately instead of dropping them, and don't wait for ties.
    """

    job: StreamJob
    streams: Sequence[DataFrame]
    time: str = "rowtime"
    wanted: Column | None = None
    wake_after: timedelta = timedelta(0)
    lenient: bool = False

    @property
    def schema(self) -> StructType:
        return reduce(_union, self.streams).schema

    def each_release(
        self, name: str, batch_fn: Callable[[ReleasedBatch], None]
    ) -> None:
        """Run the query ``name``, calling ``batch_fn`` whenever rows or timers may be due."""
        tagged_df = self._marked()
        table = BatchTable(self.job.folder / f"{name}_waiting", tagged_df.schema)
        tracker = WrittenBatchTracker(table)
        initial_state = _BufferState(
            [_BEGINNING] * len(self.streams), _BEGINNING, [], False
        )
        metadata = BatchMetadataStore(
            self.job.folder / f"{name}_progress", asdict(initial_state)
        )
        timer_delay = to_micros(self.wake_after)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            state = _BufferState(**metadata.left_for(batch_id))
            tracker.remove_all_but({buffered_id for buffered_id, _, _ in state.waiting})
            tracker.write(batch_df, batch_id)
            max_times, watermark, time_range = self._advance(
                state, table.read_batches([batch_id])
            )
            batch_ranges = state.waiting + (
                [(batch_id, *time_range)] if time_range else []
            )

            def read_range(start: int, end: int, candidates: list) -> DataFrame | None:
                batch_ids = [
                    n
                    for n, first, last in candidates
                    if max(first, start) <= min(last, end - 1)
                ]
                bounds = _timestamp_literal(start), _timestamp_literal(end - 1)
                predicate = F.col("_wanted") & F.col(self.time).between(*bounds)
                return (
                    table.read_batches(batch_ids).where(predicate)
                    if batch_ids
                    else None
                )

            ready_dfs = [read_range(state.reached, watermark, batch_ranges)]
            if self.lenient and time_range:
                ready_dfs.append(
                    read_range(_BEGINNING, state.reached, batch_ranges[-1:])
                )
            timer_dfs = [
                read_range(
                    state.reached - timer_delay, watermark - timer_delay, batch_ranges
                )
            ]
            should_release = any(df is not None for df in ready_dfs + timer_dfs)
            if should_release:
                released_dfs = [
                    self._joined(dfs, table) for dfs in (ready_dfs, timer_dfs)
                ]
                times = _timestamp_literal(watermark), _timestamp_literal(
                    max(max_times)
                )
                batch_fn(
                    ReleasedBatch(
                        batch_id,
                        *released_dfs,
                        *times,
                        not state.has_released,
                        watermark == _END,
                    )
                )
            pending = [
                entry for entry in batch_ranges if entry[2] + timer_delay >= watermark
            ]
            next_state = _BufferState(
                max_times, watermark, pending, state.has_released or should_release
            )
            metadata.write(asdict(next_state), batch_id)

        self.job.each_batch(tagged_df, name, process_batch)

    def _marked(self) -> DataFrame:
        """Tag the input streams and union them with the end-of-input marker."""
        tagged_dfs = [
            df.withColumn("_stream", F.lit(n)) for n, df in enumerate(self.streams)
        ]
        df = reduce(_union, tagged_dfs).where(F.col(self.time).isNotNull())
        df = df.withColumn(
            "_wanted", F.lit(True) if self.wanted is None else self.wanted
        )
        return _union(df, self.job.end_of_input().select(F.lit(True).alias("_ended")))

    def _advance(
        self, state: _BufferState, batch_df: DataFrame
    ) -> tuple[list[int], int, tuple | None]:
        """Return per-stream max event times, the watermark, and the ``wanted`` rows' time range."""
        event_time = F.unix_micros(self.time)
        wanted_time = F.when(F.col("_wanted"), event_time)
        max_exprs = [
            F.max(F.when(F.col("_stream") == n, event_time))
            for n in range(len(self.streams))
        ]
        stats_df = batch_df.agg(
            F.max("_ended"), F.min(wanted_time), F.max(wanted_time), *max_exprs
        )
        ended, first, last, *batch_max_times = stats_df.first()
        max_times = [
            old if new is None else max(old, new)
            for old, new in zip(state.newest, batch_max_times)
        ]
        watermark = max(
            state.reached,
            min(max_times) - to_micros(self.job.feed.disorder) + self.lenient,
        )
        return (
            max_times,
            _END if ended else watermark,
            None if first is None else (first, last),
        )

    def _joined(self, dfs: list[DataFrame | None], table: BatchTable) -> DataFrame:
        union_inputs = [df for df in dfs if df is not None] or [table.read_batches([])]
        return reduce(DataFrame.union, union_inputs).drop(
            "_stream", "_wanted", "_ended"
        )


def _timestamp_literal(epoch_micros: int) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros))
