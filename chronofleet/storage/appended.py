"""Append-only tables that compact small batches to support long-running streams.

batch=N/                        the rows of micro-batch N
merged=N/                       compacted small batches before N, with ``batch`` as a column
merged=N/_large_folders.json    manifest of the directories holding the other batches before N
merged=N/_MERGED                commit marker for the compaction
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronofleet.session import get_compaction_interval
from chronofleet.storage.folders import Location
from chronofleet.storage.tables import BatchTable, create_empty_df

_MARK = "_MERGED"
_LARGE_FOLDERS = "_large_folders.json"


class AppendOnlyTable(BatchTable):
    """A ``BatchTable`` whose directory count scales with data size rather than batch count.

    Every ``spark.chronofleet.mergeAfter`` batches, directories smaller than ``small_bytes`` are
    compacted into one. The latest batch is excluded because it may be replayed. Superseded
    directories are deleted by the next compaction, which gives readers time to finish, and only
    if this instance wrote them.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        on_write: Callable[[DataFrame, int], None] | None = None,
        small_bytes: int = 64 << 20,
    ):
        super().__init__(location, schema, on_write=on_write)
        self._small_bytes = small_bytes
        self._own: set[str] = set()
        self._replaced: set[str] = set()

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        self._own.add(f"batch={batch_id}")
        if (
            0
            < get_compaction_interval(self.location.spark)
            <= batch_id - self._last_merge()
        ):
            self._merge_before(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those written before the given batch ID."""
        df = self.read_numbered()
        return (df if before is None else df.where(F.col("batch") < before)).drop(
            "batch"
        )

    def read_numbered(self) -> DataFrame:
        """Read all rows, with their batch ID in the ``batch`` column."""
        large_dirs, recent_dirs = self._folders()
        return self._read_folders(large_dirs + recent_dirs)

    def _last_merge(self) -> int:
        markers = self.location.matches(f"merged=*/{_MARK}")
        return max(
            (int(marker.split("/")[-2].removeprefix("merged=")) for marker in markers),
            default=0,
        )

    def _folders(self, before: int | None = None) -> tuple[list[str], list[str]]:
        """Return the directories the last compaction listed as large, and those not yet sized."""
        last_compaction_id = self._last_merge()
        batch_dirs = [
            f"batch={batch_id}"
            for batch_id in self.batch_ids(before)
            if batch_id >= last_compaction_id
        ]
        if not last_compaction_id:
            return [], batch_dirs
        compacted_dir = f"merged={last_compaction_id}"
        return json.loads(
            (self.location / compacted_dir / _LARGE_FOLDERS).read_text()
        ), [compacted_dir, *batch_dirs]

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        schema = StructType([*self.schema]).add("batch", "long")
        batch_paths, compacted_paths = (
            [(self.location / name).path for name in names if name.startswith(prefix)]
            for prefix in ("batch=", "merged=")
        )
        batch_reader = spark.read.schema(schema).option("basePath", self.location.path)
        df = (
            batch_reader.parquet(*batch_paths)
            if batch_paths
            else create_empty_df(spark, schema)
        )
        return (
            df.union(spark.read.schema(schema).parquet(*compacted_paths))
            if compacted_paths
            else df
        )

    def _merge_before(self, batch_id: int) -> None:
        large_dirs, recent_dirs = self._folders(batch_id)
        sizes = {name: (self.location / name).extent()[1] for name in recent_dirs}
        small_dirs = [name for name in recent_dirs if sizes[name] < self._small_bytes]
        large_dirs += [name for name in recent_dirs if name not in small_dirs]
        num_files = max(sum(sizes[name] for name in small_dirs) // self._small_bytes, 1)

        compacted_dir = f"merged={batch_id}"
        target = self.location / compacted_dir
        self._read_folders(small_dirs).coalesce(num_files).write.mode(
            "overwrite"
        ).parquet(target.path)
        (target / _LARGE_FOLDERS).write_text(json.dumps(large_dirs))
        (target / _MARK).write_text("")

        for name in self._replaced:
            file_system, path = (self.location / name).hadoop()
            file_system.delete(path, True)
        self._replaced = self._own.intersection(small_dirs)
        self._own = self._own.difference(recent_dirs) | {compacted_dir}
