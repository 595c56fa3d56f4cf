"""Hot key detection and salted joins for skewed data.

A key is hot if its weight exceeds both the average per shuffle partition and the setting
``spark.chronofleet.taskRows``. There are thus fewer hot keys than shuffle partitions, which
bounds the size of the hot key lists that are collected and broadcast here.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.columns import quoted
from chronofleet.session import (
    get_broadcast_row_threshold,
    get_shuffle_partitions,
    get_task_row_threshold,
)
from chronofleet.storage.scratch import materialize

_CELL = "_cell"
# Shuffling and sorting or storing an input row costs about as much as emitting this many pairs.
_PAIRS_PER_ROW = 10
# For every this many bytes of data, a row counts as one extra row toward the broadcast threshold.
_BYTES_PER_ROW = 128


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows; the latter is None if no key is hot.

    If ``keys`` is empty, all rows form one group.
    """
    if not keys:
        fits_one_task = df.count() <= get_task_row_threshold(df.sparkSession)
        return (df, None) if fits_one_task else (df.limit(0), df)
    weights_df = df.groupBy(*keys).agg(F.count("*").alias("_weight"))
    hot_keys_df = _materialize_hot_keys(_find_hot_keys(weights_df).select(*keys))
    if hot_keys_df is None:
        return df, None
    hot_keys_df = F.broadcast(hot_keys_df)
    return null_safe_join(df, hot_keys_df, keys, "left_anti"), null_safe_join(
        df, hot_keys_df, keys, "left_semi"
    )


def _find_hot_keys(weights_df: DataFrame) -> DataFrame:
    """Return the hot keys in ``weights_df``, each with its estimated task count in ``_tasks``."""
    spark = weights_df.sparkSession
    avg_partition_weight = weights_df.agg(
        F.sum("_weight") / get_shuffle_partitions(spark)
    ).scalar()
    num_tasks = F.col("_weight") / F.greatest(
        avg_partition_weight, F.lit(get_task_row_threshold(spark))
    )
    return weights_df.withColumn("_tasks", num_tasks).where(F.col("_tasks") > 1)


def _materialize_hot_keys(hot_keys_df: DataFrame) -> DataFrame | None:
    """Collect the hot keys once so all later stages see the same set. Return None if empty."""
    arrow_table = hot_keys_df.toArrow()
    return (
        hot_keys_df.sparkSession.createDataFrame(arrow_table)
        if arrow_table.num_rows
        else None
    )


@dataclass(frozen=True)
class GridSalting:
    """A salting scheme that distributes the hot keys of a many-to-many join across tasks.

    A hot key gets a grid of cells. Each left row is replicated across one grid row and each
    right row across one grid column, so every pair is joined in exactly one cell (Okcan and
    Riedewald, "Processing Theta-Joins using MapReduce", 2011). Other keys have a single cell.
    """

    key: str
    grids: DataFrame | None = None

    @classmethod
    def measure(
        cls, left: DataFrame, right: DataFrame, key: str, within: Column | None = None
    ) -> GridSalting:
        """Size the grids from the row counts of both sides; see ``compute_salt_grids``."""
        return cls.of(key, compute_salt_grids(left, right, key, within))

    @classmethod
    def of(cls, key: str, grids_df: DataFrame) -> GridSalting:
        return cls(key, _materialize_hot_keys(grids_df))

    @property
    def join_keys(self) -> list[str]:
        """The join keys for the two DataFrames returned by ``apply``."""
        return [self.key] if self.grids is None else [self.key, _CELL]

    def apply(
        self, left: DataFrame, right: DataFrame, *, many_to_one: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Salt both sides, batch or streaming, by replicating each row to its grid cells.

        A ``many_to_one`` join has one right row per key, so it emits at most one row per left
        row. Its tasks are sized by their input instead of fixed at one per shuffle partition.
        """
        if self.grids is None:
            return left, right
        height, width = (F.coalesce(name, F.lit(1)) for name in ("_height", "_width"))
        grid_row = F.pmod(_salt(left), height)
        grid_column = F.pmod(_salt(right), width)
        return (
            self._to_cells(
                left,
                F.sequence(grid_row * width, (grid_row + 1) * width - 1),
                many_to_one,
            ),
            self._to_cells(
                right, F.sequence(grid_column, height * width - 1, width), many_to_one
            ),
        )

    def _to_cells(
        self, df: DataFrame, cell_ids: Column, many_to_one: bool
    ) -> DataFrame:
        with_grid_df = df.join(F.broadcast(self.grids), self.key, "left")
        salted_df = with_grid_df.select(
            *map(quoted, df.columns), F.explode(cell_ids).alias(_CELL)
        )
        if df.isStreaming or many_to_one:
            return salted_df
        # AQE only sees input size, and would coalesce small cells that produce many output rows.
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *self.join_keys
        )


def compute_salt_grids(
    left: DataFrame, right: DataFrame, key: str, within: Column | None = None
) -> DataFrame:
    """Compute the grid dimensions of each hot join key from its input and output row counts.

    ``within`` is an additional equi-join expression, such as the time window. It already splits
    a key's rows into groups, so the largest group determines the grid. The grid's aspect ratio
    follows the size ratio of the two sides, which keeps replication low.
    """
    subkey = (F.lit(0) if within is None else within).alias("_part")
    combined_df = left.select(key, subkey, F.lit(True).alias("_is_left")).unionByName(
        right.select(key, subkey, F.lit(False).alias("_is_left"))
    )
    left_count = F.col("_lefts")
    right_count = F.col("_rights")
    weights_df = (
        combined_df.where(F.col(key).isNotNull())
        .groupBy(key, "_part")
        .agg(
            F.count_if("_is_left").cast("double").alias("_lefts"),
            F.count_if(~F.col("_is_left")).cast("double").alias("_rights"),
        )
        .withColumn(
            "_weight",
            left_count + right_count + left_count * right_count / _PAIRS_PER_ROW,
        )
    )
    hot_keys_df = (
        _find_hot_keys(weights_df)
        .groupBy(key)
        .agg(*[F.max(name).alias(name) for name in ("_tasks", "_lefts", "_rights")])
    )
    num_cells = F.ceil(2 * F.col("_tasks"))
    ideal_height = F.round(
        F.sqrt(num_cells * left_count / F.greatest(right_count, F.lit(1)))
    )
    height = F.least(F.greatest(ideal_height, F.lit(1)), num_cells).cast("bigint")
    return hot_keys_df.select(
        key, height.alias("_height"), F.ceil(num_cells / height).alias("_width")
    )


def add_expected_hot_keys(
    grids_df: DataFrame, key: str, key_values: Sequence[int]
) -> DataFrame:
    """Assign each expected hot key a square grid that covers all shuffle partitions."""
    if not key_values:
        return grids_df
    spark = grids_df.sparkSession
    side_length = F.ceil(F.sqrt(F.lit(get_shuffle_partitions(spark))))
    expected_grids_df = spark.range(1).select(
        F.explode(F.lit(sorted(set(key_values)))), side_length, side_length
    )
    return grids_df.where(~F.col(key).isin(*key_values)).union(expected_grids_df)


def add_left_skewed_keys(
    grids_df: DataFrame, key: str, key_values: Sequence[int]
) -> DataFrame:
    """Add a single-column grid for each key with expected left-side skew and no grid yet.

    A single column avoids replicating the left rows.
    """
    spark = grids_df.sparkSession
    height = F.lit(get_shuffle_partitions(spark))
    new_grids_df = spark.range(1).select(
        F.explode(F.lit(list(key_values))).alias(key), height, F.lit(1)
    )
    return grids_df.union(new_grids_df.join(grids_df, key, "left_anti"))


def _salt(df: DataFrame) -> Column:
    """Return a row hash that separates duplicates by partition and is stable on task retry."""
    hashable_columns = [
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    return F.xxhash64(*hashable_columns, F.spark_partition_id())


def spread_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two batch DataFrames on ``key``, salting the hot keys of either side."""
    salting = GridSalting.measure(left, right, key)
    left, right = salting.apply(left, right)
    return left.join(right, salting.join_keys).drop(_CELL)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join with every key of ``df`` salted, without measuring skew first.

    A key's lookup rows are replicated once per salt value that actually occurs, so rare keys
    add no overhead. ``df`` is read twice; rows with equal ``salt_by`` values get the same salt.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn(_CELL, F.pmod(F.xxhash64(salt_by), F.lit(num_buckets)))
    replicated_lookup_df = salted_df.select(key, _CELL).distinct().join(lookup_df, key)
    return salted_df.join(replicated_lookup_df, [key, _CELL]).drop(_CELL)


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join with a typically small lookup table, which is materialized and counted first.

    If it passes ``fits_broadcast``, ``df`` is not shuffled. Otherwise, use ``spread_join``.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key)
    return spread_join(df, lookup_df, key)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within ``spark.chronofleet.broadcastRows``; wide rows count more."""
    byte_lengths = [
        F.octet_length(F.col(quoted(name)).cast("string"))
        for name, dtype in df.dtypes
        if re.search("string|binary|array|map", dtype)
    ]
    row_bytes = sum((F.coalesce(length, F.lit(0)) for length in byte_lengths), F.lit(0))
    (weighted_count,) = df.agg(F.sum(1 + F.floor(row_bytes / _BYTES_PER_ROW))).first()
    return (weighted_count or 0) <= get_broadcast_row_threshold(df.sparkSession)
