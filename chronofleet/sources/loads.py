"""Incremental loading of JSON-lines files, ingesting each line exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronofleet.operators.sequences import MAX, aggregate_by_key
from chronofleet.sources.files import ValidatedLines, validate_lines
from chronofleet.sources.lines import LINES_SCHEMA, PROGRESS_SCHEMA, read_new_lines
from chronofleet.sources.records import RecordType
from chronofleet.storage.folders import Location
from chronofleet.storage.scratch import scratch_scope
from chronofleet.storage.tables import BatchTable, create_empty_df


class IncrementalFileLoader:
    """Appends one batch of new lines to a typed table per load.

    Each load writes its records, then commits by writing its file manifest. An interrupted
    load is invisible to readers and is overwritten by the next one. Files are identified
    by name, and complete lines may be appended to them between loads.
    """

    def __init__(
        self, folder: Location, record: RecordType, processing_time: bool = False
    ):
        self._spark = folder.spark
        self._record = record
        self._processing_time = processing_time
        empty_df = create_empty_df(self._spark, StructType.fromDDL(LINES_SCHEMA))
        self._records = BatchTable(
            folder / f"{record.kind}_records",
            self._check(empty_df, strict=False).schema,
            partition_by=["verdict"],
        )
        self._files = BatchTable(folder / f"{record.kind}_files", PROGRESS_SCHEMA)

    def load_ids(self) -> list[int]:
        return self._files.batch_ids()

    @scratch_scope()
    def load_new(self, data_dir: str, strict: bool = False) -> None:
        """Append the lines that have not been loaded yet."""
        load_id = self._files.next_batch_id()
        lines, files = read_new_lines(
            self._spark, data_dir, self._record, self._files.read()
        )
        if files.isEmpty():
            return
        self._records.write(self._check(lines, strict), load_id)
        written = self._records.read_batches([load_id]).withColumnRenamed(
            "line_no", "last_line_no"
        )
        progress = files.unionByName(written, allowMissingColumns=True)
        aggregations = {"size": MAX, "last_line_no": MAX}
        self._files.write(
            aggregate_by_key(progress, ["file_name"], aggregations), load_id
        )

    def read(self, load_ids: list[int] | None = None) -> ValidatedLines:
        """Read the lines from the given loads, or from all committed loads by default."""
        batch_ids = self.load_ids() if load_ids is None else load_ids
        return ValidatedLines(self._records.read_batches(batch_ids))

    def _check(self, lines: DataFrame, strict: bool) -> DataFrame:
        validated = validate_lines(lines, self._record, strict)
        if self._processing_time:
            return validated.withColumn("proctime", F.current_timestamp())
        return validated
