"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chronofleet.session import get_shuffle_partitions
from chronofleet.storage.folders import Location, get_shared_root

_MAX_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"
_scoped_scratch_paths: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a new scratch table and read it back, using ``spark`` if given.

    This truncates the lineage and gives the planner accurate size statistics for choosing
    between a broadcast and a shuffle join. The table is deleted when the enclosing
    ``scratch_scope`` exits or, if there is none, when the application exits.
    """
    spark = spark or df.sparkSession
    with _scratch_path(spark) as folder:
        df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so that joins and aggregations on ``key`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so each partition should hold few keys.
    """
    spark = df.sparkSession
    table_name = f"chronofleet_scratch_{uuid.uuid4().hex}"
    num_buckets = min(get_shuffle_partitions(spark), int(spark.conf.get(_MAX_BUCKETS)))
    with _scratch_path(spark) as folder:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=folder.path
        )
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog entry. The files and resolved plan remain valid after the drop.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def _scratch_path(spark: SparkSession) -> Iterator[Location]:
    """Yield a new shared path for the caller to create, deleted on scope or application exit."""
    location = get_shared_root(spark) / f"scratch-{uuid.uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(location)
    yield location
    if scoped_paths is None:
        file_system, path = location.hadoop()
        file_system.deleteOnExit(path)


def materialize_result(
    compute: Callable[[], DataFrame], spark: SparkSession
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    with _scratch_path(spark) as folder, scratch_scope():
        df = compute()
        df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch tables that ``materialize`` creates in the block and delete them on exit.

    Also works as a decorator, provided the function's result does not depend on those tables.
    """
    scoped_paths: list[Location] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scoped_paths:
            file_system, path = folder.hadoop()
            file_system.delete(path, True)
