"""Global and per-group top-N ranking, and per-group medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofleet.operators.sequences import SUM, KeyedSequences


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per key, or overall, with a 1-based rank in ``rownum``.

    Each input partition is limited to ``n`` rows per key before the final shuffle, so hot keys
    add no cost. Spark does this automatically, except for per-key ranking with a large ``n``.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    elif n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = _rank_and_limit(with_partition_id, n, order_by, [*keys, "_task"]).drop(
            "_task"
        )
    return _rank_and_limit(df, n, order_by, keys).withColumn(
        "rownum", F.col("rownum").cast("bigint")
    )


def _rank_and_limit(
    df: DataFrame, n: int, order_by: Sequence[Column], keys: Sequence[str]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rownum", rank).where(F.col("rownum") <= n)


def mark_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``is_median``, true for the one row per key with the lower median of ``value_col``.

    Nulls are ignored. Unlike Spark's exact percentile, this never collects all of a key's
    values in a single task.
    """
    non_null_flag = F.col(value_col).isNotNull().cast("bigint")
    ranked = (
        KeyedSequences.of(df, keys, [value_col])
        .with_columns(_rank=non_null_flag, _values=non_null_flag)
        .running(_rank=SUM)
        .overall(_values=SUM)
        .rows()
    )
    is_middle_rank = F.col("_rank") == F.shiftright(F.col("_values") + 1, 1)
    is_median = F.col(value_col).isNotNull() & is_middle_rank
    return ranked.withColumn("is_median", is_median).drop("_rank", "_values")
