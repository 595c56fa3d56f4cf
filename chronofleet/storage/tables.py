"""Plain Parquet output tables that stay consistent when a write is interrupted or retried.

Incremental tables are written in numbered batches, each to its own ``batch=N`` folder. A batch
is committed once Spark writes its ``_SUCCESS`` marker, and writing it again overwrites it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Container, Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronofleet.functions.columns import quoted
from chronofleet.operators.skew import null_safe_join
from chronofleet.storage.folders import Location

_BUCKET, _BUCKETS = "_bucket", 4096


class Table(Protocol):
    def read(self) -> DataFrame:
        """Return the table's current rows."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def replace_table(
    df: DataFrame, location: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` and read it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        location.path, partitionBy=list(partition_by) or None
    )
    return FolderTable(location, df.schema).read()


class FolderTable:
    """A folder of Parquet files with an explicit schema, readable even when empty."""

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema

    def read(self) -> DataFrame:
        reader = self.location.spark.read.schema(self.schema)
        return reader.parquet(self.location.path).select(
            *map(quoted, self.schema.names)
        )


class BatchTable:
    """A table appended to in numbered batches. ``on_write`` is called with each written batch."""

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        on_write: Callable[[DataFrame, int], None] | None = None,
    ):
        self.location = location
        self.schema = _parse_schema(schema)
        self._partition_by = list(partition_by) or None
        self._on_write = on_write

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = self.location.matches("batch=*/_SUCCESS")
        ids = (int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers)
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def has_batch(self, batch_id: int) -> bool:
        return (self.batch_folder(batch_id) / "_SUCCESS").exists()

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def batch_folder(self, batch_id: int) -> Location:
        return self.location / f"batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.select(*map(quoted, self.schema.names))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self.batch_folder(batch_id).path, partitionBy=self._partition_by)
        )
        if self._on_write is not None:
            self._on_write(self.read_batches([batch_id]), batch_id)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        spark = self.location.spark
        if not batch_ids:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.location.path)
        folders = [self.batch_folder(batch_id).path for batch_id in batch_ids]
        return reader.parquet(*folders).select(*map(quoted, self.schema.names))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self.read_batches(self.batch_ids(before))


class SnapshotTable:
    """A table where each batch writes a full snapshot.

    The previous snapshot is retained because a retried batch reads from it. Older snapshots
    are deleted only if this instance wrote them; those from earlier runs are left in place.
    """

    def __init__(self, location: Location, schema: StructType | str):
        self.versions = BatchTable(location, schema)
        self._own = WrittenBatchTracker(self.versions)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._own.write(df, batch_id)
        self._own.remove_before(
            max(self.versions.batch_ids(batch_id), default=batch_id)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest with a batch ID less than ``before``."""
        return self.versions.read_batches(self.versions.batch_ids(before)[-1:])


class KeyedTable:
    """A merge-on-read upsert table with one row per key. Null is a valid key value.

    Each batch writes only its changed rows. Reads merge those changes with the latest full
    snapshot, and a new snapshot is written every ``compact_after`` batches. Files are sorted
    by a hash bucket of ``lookup_keys`` (all keys by default), so that selective lookups can
    skip the row groups and pages of all other buckets.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 10,
        lookup_keys: Sequence[str] | None = None,
    ):
        storage_schema = StructType([*_parse_schema(schema)]).add(_BUCKET, "long")
        self.changes = BatchTable(location / "changes", storage_schema)
        self._own_changes = WrittenBatchTracker(self.changes)
        self._full = SnapshotTable(location / "full", storage_schema)
        self._keys = list(keys)
        self._lookup_keys = list(lookup_keys or keys)
        self._compact_after = compact_after

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        bucketed_df = df.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(
            _BUCKET
        )
        self._own_changes.write(bucketed_df, batch_id)
        snapshot_id, change_ids = self._layers(before=batch_id)
        if len(change_ids) + 1 >= self._compact_after:
            merged_df = self._merge(snapshot_id, [*change_ids, batch_id])
            self._full.write(merged_df.orderBy(_BUCKET), batch_id)
            if snapshot_id is not None:
                self._own_changes.remove_before(snapshot_id + 1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state at the start of batch ``before``."""
        return self._merge(*self._layers(before)).drop(_BUCKET)

    def look_up(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows whose lookup keys appear in ``lookup_df``."""
        keys_df = lookup_df.select(*self._lookup_keys)
        return self._merge(*self._layers(before), keys_df).drop(_BUCKET)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._lookup_keys), F.lit(_BUCKETS))

    def _layers(self, before: int | None) -> tuple[int | None, list[int]]:
        snapshot_id = max(self._full.versions.batch_ids(before), default=None)
        change_ids = self.changes.batch_ids(before)
        return snapshot_id, [
            i for i in change_ids if snapshot_id is None or i > snapshot_id
        ]

    def _merge(
        self,
        snapshot_id: int | None,
        change_ids: list[int],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        layers = [self.changes.read_batches([batch_id]) for batch_id in change_ids]
        if snapshot_id is not None:
            layers.insert(0, self._full.versions.read_batches([snapshot_id]))
        if not layers:
            return self.changes.read_batches([])
        indexed_layers = [
            layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)
        ]
        df = reduce(DataFrame.unionByName, indexed_layers)
        if keys_df is not None:
            (buckets,) = keys_df.agg(
                F.array_join(F.collect_set(self._bucket()), ",")
            ).first()
            pruned_df = df.where(f"{_BUCKET} IN ({buckets or 'NULL'})")
            df = null_safe_join(
                pruned_df, keys_df.distinct(), self._lookup_keys, "left_semi"
            )
        if len(layers) == 1:
            return df.drop("_layer")
        latest_row = F.max_by(
            F.struct(*map(quoted, self.changes.schema.names)), "_layer"
        )
        return df.groupBy(*self._keys).agg(latest_row.alias("_row")).select("_row.*")


class WrittenBatchTracker:
    """Tracks the batches written in this run, which are the only ones eligible for deletion."""

    def __init__(self, table: BatchTable):
        self._table = table
        self._written: set[int] = set()

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._table.write(df, batch_id)
        self._written.add(batch_id)

    def remove_before(self, cutoff_id: int) -> None:
        self.remove_all_but(
            {batch_id for batch_id in self._written if batch_id >= cutoff_id}
        )

    def remove_all_but(self, retained_ids: Container[int]) -> None:
        for batch_id in sorted(i for i in self._written if i not in retained_ids):
            file_system, path = self._table.batch_folder(batch_id).hadoop()
            file_system.delete(path, True)
            self._written.remove(batch_id)


class BatchMetadataStore:
    """Persists a small JSON value per micro-batch for the next micro-batch to read."""

    def __init__(self, location: Location, initial: object):
        self._location = location
        self._initial = initial
        self._first_own: int | None = None

    def left_for(self, batch_id: int):
        return (
            json.loads(self._file(batch_id - 1).read_text())
            if batch_id
            else self._initial
        )

    def write(self, value: object, batch_id: int) -> None:
        """Store a value, keep the previous one for retries and prune this instance's older ones."""
        self._file(batch_id).write_text(json.dumps(value), replace=True)
        if self._first_own is None:
            self._first_own = batch_id
        if batch_id - 2 >= self._first_own:
            file_system, path = self._file(batch_id - 2).hadoop()
            file_system.delete(path, False)

    def _file(self, batch_id: int) -> Location:
        return self._location / f"{batch_id}.json"


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
