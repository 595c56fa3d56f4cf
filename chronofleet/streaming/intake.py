"""A job's ingestion stage, which parses raw input into a table that downstream stages consume."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.storage.tables import FolderTable
from chronofleet.streaming.job import StreamJob


@dataclass(frozen=True)
class IngestedRecords:
    """Records that are parsed once, with valid and rejected rows committed together."""

    _job: StreamJob
    _table: FolderTable
    _max_files: int | None
    _select: Callable[[DataFrame], DataFrame]

    @classmethod
    def start(
        cls, job: StreamJob, parsed_df: DataFrame, name: str, partition_by: str
    ) -> IngestedRecords:
        """Add a processing-time column and append the stream to the job's table ``name``."""
        timestamped_df = parsed_df.withColumn("proctime", F.current_timestamp())
        table = job.append_files(timestamped_df, name, [partition_by])
        rate_limited = job.feed.max_files is not None and job.feed.poll is None
        return cls(
            job,
            table,
            _max_files_per_batch(table) if rate_limited else None,
            lambda df: df,
        )

    def of(self, selector: Callable[[DataFrame], DataFrame]) -> IngestedRecords:
        """Return a view of the ingested table, filtered and projected by ``selector``."""
        return replace(self, _select=selector)

    def backlog(self) -> DataFrame:
        return self._select(self._table.read())

    def stream(self) -> DataFrame:
        reader = self._job.reader(self._max_files).schema(self._table.schema)
        return self._select(reader.parquet(self._table.location.path))


def _max_files_per_batch(table: FolderTable) -> int | None:
    """Return the maximum number of files written by a single micro-batch.

    Reading this many files per trigger splits an upstream micro-batch across at most two downstream
    ones. That makes no extra rows late, as Spark uses the previous micro-batch's watermark.
    """
    files = table.read().select("proctime", F.input_file_name()).distinct()
    return files.groupBy("proctime").count().agg(F.max("count")).first()[0]
