"""Salting for stream-stream joins, to distribute hot devices across state partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.fleet import SHARED_DEVICEIDS
from chronofleet.operators.skew import (
    GridSalting,
    compute_salt_grids,
    add_expected_hot_keys,
    add_left_skewed_keys,
)
from chronofleet.storage.scratch import materialize
from chronofleet.storage.tables import BatchTable, FolderTable, Table
from chronofleet.streaming.job import StreamJob

_SALT_GRIDS_SCHEMA = "deviceid bigint, _height bigint, _width bigint, query string"


@dataclass(frozen=True)
class _MultiGenerationTable:
    tables: Sequence[Table]

    def read(self) -> DataFrame:
        return reduce(DataFrame.union, [table.read() for table in self.tables])


def append_salted_join(
    job: StreamJob,
    name: str,
    join_fn: Callable[[GridSalting], DataFrame],
    read_backlog: Callable[[], Sequence[DataFrame]],
    within: Column | None = None,
) -> Table:
    """Append the output of a join on ``deviceid``, salted according to the stored backlog's skew.

    Shared devices receive many actions in every fleet, so they are salted even if the initial
    backlog is empty. Rows in the join state keep their salts, so later runs reuse the salt grids.

    If the feed sets ``respread``, the grids are recomputed and the stored input is replayed to
    build the state of a new query. The replay's output is discarded because it was already written.
    The new query takes over on the next run and appends to a table named after it.
    """
    grids_table = BatchTable(job.folder / "join_spread", _SALT_GRIDS_SCHEMA)

    def build_salt_grids(query_name: str) -> DataFrame:
        observed_df = compute_salt_grids(*read_backlog(), "deviceid", within)
        with_shared_df = add_left_skewed_keys(observed_df, "deviceid", SHARED_DEVICEIDS)
        with_expected_df = add_expected_hot_keys(
            with_shared_df, "deviceid", job.feed.hot_devices
        )
        return with_expected_df.withColumn("query", F.lit(query_name))

    def build_salted_join(grids_df: DataFrame) -> DataFrame:
        return join_fn(GridSalting.of("deviceid", grids_df.drop("query")))

    if not grids_table.batch_ids():
        grids_table.write(build_salt_grids(name), 0)
    generations = [
        grids_table.read_batches([batch_id]) for batch_id in grids_table.batch_ids()
    ]
    successor_names = [grids_df.first()["query"] for grids_df in generations[1:]]
    backlog_counts = (
        [df.count() for df in read_backlog()] if job.feed.respread else None
    )

    pairs = build_salted_join(generations[-1])
    if successor_names:
        tables = [FolderTable(job.folder / name, pairs.schema)]
        tables += [
            job.output(query_name, pairs.schema) for query_name in successor_names
        ]
        job.each_batch(pairs, successor_names[-1], tables[-1].write)
    else:
        tables = [job.append(pairs, name)]

    if job.feed.respread:
        successor_name = f"{name}_{uuid.uuid4().hex[:8]}"
        grids_df = materialize(build_salt_grids(successor_name))
        job.each_batch(build_salted_join(grids_df), successor_name, _write_to_noop_sink)
        if backlog_counts != [df.count() for df in read_backlog()]:
            raise RuntimeError(
                "The input grew while it was replayed, so the old spread stays."
            )
        grids_table.write(grids_df, len(generations))
    return _MultiGenerationTable(tables)


def _write_to_noop_sink(pairs: DataFrame, batch_id: int) -> None:
    pairs.write.format("noop").mode("append").save()
