"""Skew-tolerant window functions over the ordered rows of each key.

A plain SQL window sorts all rows of a key in one task. Regular keys still use that plan. The
rows of hot keys are range-partitioned into slices instead, and the window runs per slice.
Values that cross slice boundaries, such as the preceding row or the running sum, are derived
from one summary row per slice and key. The numbers of slices and hot keys are both bounded by
the number of shuffle partitions, so those summaries can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chronofleet.functions.columns import asc_nulls_last
from chronofleet.functions.time import MICROSECOND, add_duration
from chronofleet.operators.skew import null_safe_join, split_hot_keys
from chronofleet.session import get_shuffle_partitions
from chronofleet.storage.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that ignores nulls, with a function that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MAX = MergeableAggregate(F.max, F.greatest)
MIN = MergeableAggregate(F.min, F.least)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Group by ``keys`` and aggregate each named column, returning one row per key."""
    return df.groupBy(*keys).agg(
        *[agg.aggregate(name).alias(name) for name, agg in aggregates.items()]
    )


@dataclass(frozen=True)
class KeyedSequences:
    """Rows partitioned by key and sorted ascending, nulls last. Null keys form their own group.

    Chained operations share one shuffle and sort. Ties are ordered arbitrarily, but
    consistently across all operations.
    """

    keys: Sequence[str]
    order: Sequence[str]
    _whole: DataFrame
    _sliced: DataFrame | None
    _is_placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> KeyedSequences:
        regular_df, hot_df = split_hot_keys(df, keys)
        return cls(
            keys,
            order_by,
            regular_df,
            None if hot_df is None else _assign_slices(hot_df, keys, order_by),
        )

    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._whole
        return self._whole.unionByName(self._sliced.drop(_SLICE, _POSITION))

    def with_columns(self, **columns: Column) -> KeyedSequences:
        return self._step(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> KeyedSequences:
        return self._step(lambda df: df.where(condition))

    def previous(self, **columns: Column | str) -> KeyedSequences:
        """Add lag columns with values from the previous row; null in a key's first row."""
        return self._neighbour(columns, 1)

    def following(self, **columns: Column | str) -> KeyedSequences:
        """Add lead columns with values from the next row; null in a key's last row."""
        return self._neighbour(columns, -1)

    def running(self, **aggregates: MergeableAggregate) -> KeyedSequences:
        """Replace each named column with its running aggregate per key, including this row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._window_step(
            lambda df: _aggregate_over_window(df, running_window, aggregates),
            lambda df, repartitioned_df: _running_totals_across_slices(
                df, repartitioned_df, self.keys, aggregates
            ),
        )

    def overall(self, **aggregates: MergeableAggregate) -> KeyedSequences:
        """Replace each named column with its aggregate over all rows of the key."""
        unbounded_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._step(
            lambda df: _aggregate_over_window(df, unbounded_window, aggregates),
            lambda df: _key_totals_across_slices(df, self.keys, aggregates),
        )

    def _neighbour(
        self, columns: Mapping[str, Column | str], offset: int
    ) -> KeyedSequences:
        shifted_columns = {
            name: F.lag(col, offset).over(self._window())
            for name, col in columns.items()
        }
        return self._window_step(
            lambda df: df.withColumns(shifted_columns),
            lambda df, repartitioned_df: _shift_across_slices(
                df, repartitioned_df, self.keys, columns, offset
            ),
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*asc_nulls_last(*self.order))

    def _step(
        self,
        transform_regular: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame] | None = None,
    ) -> KeyedSequences:
        sliced_df = (
            None
            if self._sliced is None
            else (transform_sliced or transform_regular)(self._sliced)
        )
        return replace(self, _whole=transform_regular(self._whole), _sliced=sliced_df)

    def _window_step(
        self,
        transform_regular: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> KeyedSequences:
        """Apply a window operation to both regular and hot keys.

        ``transform_sliced`` receives the slices twice: unchanged, for computing summaries, and
        repartitioned by slice, for sorting.
        """

        def repartition_and_transform(df: DataFrame) -> DataFrame:
            return transform_sliced(
                df, df if self._is_placed else _repartition_by_slice(df)
            )

        return replace(
            self._step(transform_regular, repartition_and_transform), _is_placed=True
        )


def running_totals(
    df: DataFrame, keys: Sequence[str], time: str, **aggregates: MergeableAggregate
) -> DataFrame:
    """Replace each named column with its running aggregate per key, ordered by ``time``.

    Rows with the same timestamp get the same result, as in SQL's default ``RANGE`` frame.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    totals_df = _aggregate_over_window(
        regular_df, Window.partitionBy(*keys).orderBy(*asc_nulls_last(time)), aggregates
    )
    if hot_df is None:
        return totals_df
    sliced_df = _assign_slices(hot_df, keys, [time])
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(*asc_nulls_last(time))
    partial_df = _aggregate_over_window(
        _repartition_by_slice(sliced_df), slice_window, aggregates
    )
    running_df = _merge_partial_aggregates(
        partial_df,
        _aggregate_preceding_slices(sliced_df, keys, aggregates),
        keys,
        aggregates,
    )
    hot_totals_df = _merge_partial_aggregates(
        running_df,
        _aggregate_boundary_ties(sliced_df, keys, time, aggregates),
        [*keys, time],
        aggregates,
    )
    return totals_df.unionByName(hot_totals_df.drop(_SLICE, _POSITION))


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    lookback: timedelta,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Replace each of ``sum_columns`` with its rolling sum per key over the last ``lookback``.

    Both window bounds are inclusive, and ``time`` must not be null. Each row is added to a
    running sum at its timestamp and retracted once ``lookback`` has elapsed. Unlike with a
    sliding SQL frame, the cost therefore does not depend on the number of rows in a window.
    """

    def get_retraction_value(name: str) -> Column:
        if name in keys:
            return F.col(name)
        if name in sum_columns:
            return -F.col(name)
        return (
            add_duration(time, lookback + MICROSECOND) if name == time else F.lit(None)
        )

    addition = F.struct(*df.columns, F.lit(True).alias("_enters"))
    retraction = F.struct(
        *[get_retraction_value(name).alias(name) for name in df.columns],
        F.lit(False).alias("_enters"),
    )
    deltas_df = df.select(F.inline(F.array(addition, retraction)))
    totals_df = running_totals(deltas_df, keys, time, **dict.fromkeys(sum_columns, SUM))
    return totals_df.where("_enters").drop("_enters")


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into evenly sized slices, adding a slice ID and sort position.

    The source partition ID breaks ties, so large groups of identical rows are split too. The
    result is materialized because range boundaries can differ between evaluations.
    """
    sort_columns = asc_nulls_last(*keys, *order_by)
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_columns, "_origin"
        )
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
        .drop("_origin")
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition so that each slice runs in its own task.

    Sorted rows of one key compress so well that AQE would otherwise coalesce the slices.
    """
    return sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), _SLICE
    )


def _aggregate_over_window(
    df: DataFrame, window: WindowSpec, aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    return df.withColumns(
        {name: agg.aggregate(name).over(window) for name, agg in aggregates.items()}
    )


def _within_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_SLICE, *keys).orderBy(_POSITION)


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE)


def _join_slice_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_join(df, F.broadcast(summary_df), [_SLICE, *keys], "left")


def _shift_across_slices(
    df: DataFrame,
    repartitioned_df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Column | str],
    offset: int,
) -> DataFrame:
    value_struct = F.named_struct(
        *[arg for name, col in columns.items() for arg in (F.lit(name), col)]
    )
    boundary_value = (F.max_by if offset > 0 else F.min_by)(value_struct, _POSITION)
    boundaries_df = (
        df.groupBy(_SLICE, *keys)
        .agg(boundary_value.alias("_outside"))
        .withColumn(
            "_outside", F.lag("_outside", offset).over(_cross_slice_window(keys))
        )
    )
    shifted_df = repartitioned_df.withColumn(
        "_inside", F.lag(value_struct, offset).over(_within_slice_window(keys))
    )
    shifted_struct = F.coalesce("_inside", "_outside")
    return (
        _join_slice_summary(shifted_df, boundaries_df, keys)
        .withColumns({name: shifted_struct[name] for name in columns})
        .drop("_inside", "_outside")
    )


def _running_totals_across_slices(
    df: DataFrame,
    repartitioned_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    running_window = _within_slice_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = _aggregate_over_window(repartitioned_df, running_window, aggregates)
    return _merge_partial_aggregates(
        partial_df, _aggregate_preceding_slices(df, keys, aggregates), keys, aggregates
    )


def _aggregate_preceding_slices(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """For each slice and key, aggregate the key's rows in all preceding slices."""
    preceding_window = _cross_slice_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return _aggregate_over_window(
        aggregate_by_key(df, [_SLICE, *keys], aggregates), preceding_window, aggregates
    )


def _aggregate_boundary_ties(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """For timestamps that may span a slice boundary, aggregate the tied rows in later slices."""
    tie_keys = [*keys, time]
    slice_starts_df = (
        df.groupBy(_SLICE, *keys).agg(F.min(time).alias(time)).drop(_SLICE)
    )
    boundary_df = null_safe_join(
        df, F.broadcast(slice_starts_df), tie_keys, "left_semi"
    )
    descending_window = Window.partitionBy(*tie_keys).orderBy(F.desc(_SLICE))
    following_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return _aggregate_over_window(
        aggregate_by_key(boundary_df, [_SLICE, *tie_keys], aggregates),
        following_window,
        aggregates,
    )


def _merge_partial_aggregates(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    aliases = {name: f"_outside_{name}" for name in aggregates}
    merged_columns = {
        name: agg.merge(F.col(aliases[name]), F.col(name))
        for name, agg in aggregates.items()
    }
    joined_df = _join_slice_summary(df, summary_df.withColumnsRenamed(aliases), keys)
    return joined_df.withColumns(merged_columns).drop(*aliases.values())


def _key_totals_across_slices(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    totals_df = _aggregate_over_window(
        aggregate_by_key(df, [_SLICE, *keys], aggregates),
        Window.partitionBy(*keys),
        aggregates,
    )
    return _join_slice_summary(df.drop(*aggregates), totals_df, keys)
