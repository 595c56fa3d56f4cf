"""A restartable streaming job that keeps its query checkpoints and tables in one folder."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from chronofleet.session import temporary_settings
from chronofleet.storage.appended import AppendOnlyTable
from chronofleet.storage.folders import Location, escape_glob
from chronofleet.storage.scratch import scratch_scope
from chronofleet.storage.tables import FolderTable, KeyedTable, Table

log = logging.getLogger(__name__)

# Exceeds the gap between any two supported timestamps, so no row is ever late.
UNBOUNDED_LATENESS = timedelta(days=366 * 10_000)

BatchHandler = Callable[[DataFrame, int], None]

_NO_DATA_MICRO_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keep state on executor disks, checkpoint only each micro-batch's changelog, and use one
# state store instead of four for both sides of a stream-stream join.
_ROCKSDB_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class FeedConfig:
    """Configuration for a job's input feed.

    Attributes:
        disorder: Allowed lateness, i.e. how far a row may lag behind the latest event time.
        ends: Whether the input is bounded, so that reaching its end finalizes every window.
        poll: Trigger interval for a long-running job. If unset, the job processes the
            available input and stops; the next run resumes from that point.
        max_files: Maximum number of input files per micro-batch.
        hot_devices: Devices a join should treat as skewed, in addition to shared devices and
            hot keys detected in the backlog. Applies on the first run and with ``respread``.
        respread: Make a join detect its hot devices again and rebuild its state accordingly.
        max_file_age: Maximum age of a file to read, relative to the newest file. The names of
            all files within that age are kept in memory, so set this for long-running feeds.
    """

    disorder: timedelta = timedelta(0)
    ends: bool = False
    poll: timedelta | None = None
    max_files: int | None = None
    hot_devices: tuple[int, ...] = ()
    respread: bool = False
    max_file_age: timedelta = timedelta(days=36_500)

    def __post_init__(self) -> None:
        if not timedelta(0) <= self.disorder <= UNBOUNDED_LATENESS:
            raise ValueError(f"The tolerated disorder {self.disorder} is out of range.")
        if self.ends and self.poll is not None:
            raise ValueError("An input that has ended cannot be polled for more.")
        if self.respread and (self.ends or self.poll is not None):
            raise ValueError(
                "Respreading needs a run of its own, which neither ends nor polls."
            )

    @property
    def lossless(self) -> bool:
        return self.disorder == UNBOUNDED_LATENESS


BOUNDED_FEED = FeedConfig(disorder=UNBOUNDED_LATENESS, ends=True)


class InputEndedError(RuntimeError):
    """Raised when a job's input changes after the end of input has finalized its windows."""

    def __init__(self, folder: Location):
        super().__init__(
            f"The input of {folder} has ended; more of it needs a new folder."
        )


def log_progress(progress: StreamingQueryProgress) -> None:
    log.info(
        "%s: micro-batch %d read %d rows in %d ms, and left %d in state.",
        progress.sink.description,
        progress.batchId,
        progress.numInputRows,
        progress.batchDuration,
        sum(operator.numRowsTotal for operator in progress.stateOperators),
    )


class StreamJob:
    """Runs a job's streaming queries, each with a checkpoint in the job's folder.

    Running a query blocks until its backlog is processed. On a polled feed the query then
    keeps running, and exiting the ``with`` block waits until any query terminates.
    Progress is logged for every non-empty micro-batch, and each callback in ``followers``
    receives the rows appended to its output table.
    """

    def __init__(
        self,
        folder: Location,
        feed: FeedConfig = BOUNDED_FEED,
        followers: Mapping[str, BatchHandler] | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.feed = feed
        self._end_marks = folder / "end_of_input"
        self._awaits_end = False
        self._inputs: list[tuple[Location, str]] = []
        self._followers = followers or {}
        self._running: list[StreamingQuery] = []
        self._last_reported: dict[uuid.UUID, int] = {}

    def __enter__(self) -> StreamJob:
        if not self.feed.ends and self._end_marks.matches("*.txt"):
            raise InputEndedError(self.folder)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            while exc_value is None and self._running:
                if any(self._has_stopped(query) for query in self._running):
                    break
        finally:
            for query in self._running:
                query.stop()

    def reader(self, max_files: int | None) -> DataStreamReader:
        max_age_seconds = self.feed.max_file_age // timedelta(seconds=1)
        reader = self.spark.readStream.option("maxFileAge", f"{max_age_seconds}s")
        return reader.option("maxFilesPerTrigger", max_files) if max_files else reader

    def read_text(self, location: Location) -> DataFrame:
        """Read a text file, or all files under a folder, as a stream of lines."""
        reader = self.reader(self.feed.max_files)
        return reader.text(
            self._admit(location), lineSep="\n", recursiveFileLookup=True
        )

    def read_table(self, location: Location, schema: str) -> DataFrame:
        """Read a Parquet file or folder as a stream."""
        parsed_schema = StructType.fromDDL(schema)
        reader = self.reader(self.feed.max_files).schema(parsed_schema)
        return reader.parquet(self._admit(location)).select(*parsed_schema.names)

    def _admit(self, location: Location) -> str:
        """Register an input and return its reader path. Raise if it changed after it ended."""
        if self.feed.ends:
            index = len(self._inputs)
            marker = _input_size_marker_name(index, location)
            if self._end_marks.matches(
                f"_input_{index}_*"
            ) and not self._end_marks.matches(marker):
                raise InputEndedError(self.folder)
            self._inputs.append((location, marker))
        if not location.is_file():
            return location.path
        # Streaming sources accept only folders and globs, so wrap a single file name in a glob.
        parent, _, name = escape_glob(location.path).rpartition("/")
        return f"{parent}/{{{name}}}"

    def end_of_input(self) -> DataFrame:
        """Return a stream that emits a marker row only once the input is complete."""
        if self.spark.conf.get(_NO_DATA_MICRO_BATCHES).lower() != "true":
            raise ValueError(
                f"Closing the last windows needs {_NO_DATA_MICRO_BATCHES}."
            )
        self._end_marks.make_folder()
        self._awaits_end = True
        return self.spark.readStream.text(self._end_marks.path)

    def output(self, name: str, schema: StructType) -> AppendOnlyTable:
        """Return the job's append-only output table ``name``."""
        return AppendOnlyTable(
            self.folder / name, schema, on_write=self._followers.get(name)
        )

    def append(self, stream: DataFrame, name: str) -> Table:
        """Append each finalized row of a stream exactly once to the job's table ``name``."""
        if name not in self._followers:
            return self.append_files(stream, name)
        table = self.output(name, stream.schema)
        self.each_batch(stream, name, table.write)
        return table

    def append_files(
        self, stream: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> FolderTable:
        """Like ``append``, but use Spark's file sink so that another stream can read the table."""
        table = FolderTable(self.folder / name, stream.schema)
        writer = stream.writeStream.format("parquet").option(
            "path", table.location.path
        )
        self.run(writer.partitionBy(*partition_by) if partition_by else writer, name)
        return table

    def upsert(self, stream: DataFrame, name: str, keys: Sequence[str]) -> KeyedTable:
        """Upsert the updated rows of a streaming aggregation into the job's table ``name``."""
        table = KeyedTable(self.folder / name, stream.schema, keys)
        self.each_batch(stream, name, table.write, mode="update")
        return table

    def each_batch(
        self, stream: DataFrame, name: str, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. A restart may replay a batch."""

        def handle_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        self.run(
            stream.writeStream.outputMode(mode).foreachBatch(handle_in_scope), name
        )

    def run(self, writer: DataStreamWriter, name: str) -> None:
        """Process a query's backlog and, on a polled feed, leave the query running."""
        if self.feed.ends and self._awaits_end:
            self._drain_and_close(writer, name)
        else:
            self._drain(writer, name)
        if self.feed.poll is not None:
            interval = f"{self.feed.poll // timedelta(milliseconds=1)} milliseconds"
            self._running.append(
                self.start(writer.trigger(processingTime=interval), name)
            )

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a caller-managed query with its checkpoint in the job's folder.

        Uses RocksDB unless the session configures another state store. The number of state
        partitions is fixed to the session's shuffle partition count on the query's first run.
        """
        use_rocksdb = self.spark.conf.get(_STATE_STORE, None) in (
            None,
            _ROCKSDB_SETTINGS[_STATE_STORE],
        )
        with temporary_settings(
            self.spark, _ROCKSDB_SETTINGS if use_rocksdb else {}, {}
        ):
            return writer.start(
                checkpointLocation=(self.folder / "checkpoints" / name).path
            )

    def _report_progress(self, query: StreamingQuery) -> None:
        """Log the query's non-empty micro-batches completed since the last report."""
        for progress in query.recentProgress:
            is_new = progress.batchId > self._last_reported.get(progress.id, -1)
            if is_new and progress.numInputRows:
                self._last_reported[progress.id] = progress.batchId
                log_progress(progress)

    def _has_stopped(self, query: StreamingQuery) -> bool:
        """Wait up to a second for a query to terminate, raising its exception if it failed."""
        stopped = query.awaitTermination(1)
        self._report_progress(query)
        return stopped

    def _drain(self, writer: DataStreamWriter, name: str) -> None:
        query = self.start(writer.trigger(availableNow=True), name)
        try:
            while not self._has_stopped(query):
                continue
        finally:
            query.stop()

    def _drain_and_close(self, writer: DataStreamWriter, name: str) -> None:
        """Drain the query, ensuring the end-of-input marker is read with or after the last files.

        Every run writes a new marker to force a micro-batch, which is needed if the query was
        stopped after reading the previous marker but before emitting its windows. Input sizes
        are recorded first, so that later runs reject additional data before consuming any.
        """
        if self.feed.max_files:
            self._drain(writer, name)
        for _, marker in self._inputs:
            (self._end_marks / marker).write_text("", replace=True)
        (self._end_marks / f"{uuid.uuid4().hex}.txt").write_text("end\n")
        self._drain(writer, name)
        if any(
            marker != _input_size_marker_name(i, location)
            for i, (location, marker) in enumerate(self._inputs)
        ):
            raise InputEndedError(self.folder)


def _input_size_marker_name(index: int, location: Location) -> str:
    """Return the marker file name that encodes an input's file count and total size."""
    return "_input_{}_of_{}_files_and_{}_bytes".format(index, *location.extent())
