"""Filter documents against a stored key table, avoiding a shuffle of their texts if possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.workers import get_temp_column_name
from chronofleet.session import get_broadcast_row_threshold


def row_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or not unique."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def exclude_rows_by_key(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is not in ``row_keys``."""
    join_key = get_temp_column_name(docs)
    lookup = broadcast_if_small(row_keys.select(F.col("row_key").alias(join_key)))
    return docs.join(lookup, row_key() == F.col(join_key), "anti")


def select_rows_by_key(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` in ``row_keys``, with that table's other columns."""
    join_key = get_temp_column_name(docs)
    lookup = broadcast_if_small(row_keys.withColumnRenamed("row_key", join_key))
    return (
        docs.join(lookup, row_key() == F.col(join_key))
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``spark.chronofleet.broadcastRows`` rows.

    Assumes fixed-width rows. Larger inputs are left to a shuffle join.
    """
    can_broadcast = df.count() <= get_broadcast_row_threshold(df.sparkSession)
    return F.broadcast(df) if can_broadcast else df
