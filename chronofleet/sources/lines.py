"""Read JSON-lines input with line numbers, from a lines table or a directory of text files."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofleet.operators.skew import lookup_join
from chronofleet.sources.records import RecordType
from chronofleet.storage.folders import Location, escape_glob
from chronofleet.storage.scratch import materialize
from chronofleet.streaming.job import StreamJob

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
# Read progress per file. The size is in bytes for text files and in lines for a lines table.
PROGRESS_SCHEMA = "file_name string, size bigint, last_line_no bigint"


@dataclass(frozen=True)
class _LineSource:
    """The source of a record type's lines. Text file names are paths relative to ``root``."""

    location: Location
    root: Location
    is_table: bool

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, record: RecordType) -> _LineSource:
        root = Location(spark, data_dir)
        if record.path is not None:
            location = root.resolve(record.path)
            parent = Location(spark, posixpath.dirname(location.path))
            return cls(location, parent, location.holds_parquet())
        table = root / f"{record.lines_table}.parquet"
        return (
            cls(table, root, True)
            if table.exists()
            else cls(root / record.source, root, False)
        )

    def lines(self, modified_since: Column | None = None) -> DataFrame:
        reader = self.root.spark.read
        path = escape_glob(self.location.path)
        if self.is_table:
            return reader.schema(LINES_SCHEMA).parquet(path)
        raw_lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
        if modified_since is not None:
            raw_lines = raw_lines.where(
                F.col("_metadata.file_modification_time") >= modified_since
            )
        block_start = F.col("_metadata.file_block_start").alias("start")
        split = F.struct(self.file_name(), block_start).alias("split")
        position = F.monotonically_increasing_id().alias("position")
        return _add_line_numbers(raw_lines.select(split, position, _line_text()))

    def file_name(self) -> Column:
        return _relative_path(self.root).alias("file_name")


def read_lines(spark: SparkSession, data_dir: str, record: RecordType) -> DataFrame:
    """Read a record type's lines from its explicit path, lines table or source directory."""
    return _LineSource.of(spark, data_dir, record).lines()


def read_new_lines(
    spark: SparkSession, data_dir: str, record: RecordType, progress: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lines added since each file's ``progress``, and the files that contain them.

    Each file has its current ``size`` and the previously read ``last_line_no``. Changes are
    detected by name and size only, and the changed files' name or modification time range prunes
    the scan. Text files must be append-only: a file that has shrunk fails the job.
    """
    source = _LineSource.of(spark, data_dir, record)
    latest_progress = progress.groupBy("file_name").agg(
        F.max("size").alias("known_size"), F.max("last_line_no").alias("last_line_no")
    )
    size_delta = F.col("size") - F.coalesce("known_size", F.lit(0))
    if source.is_table:
        lines = source.lines()
        sizes = lines.groupBy("file_name").agg(F.max("line_no").alias("size"))
        changed_files = materialize(
            sizes.join(latest_progress, "file_name", "left").where(size_delta > 0)
        )
        min_name, max_name = changed_files.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        lines = lines.where(F.col("file_name").between(min_name, max_name))
    else:
        path = escape_glob(source.location.path)
        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        sizes = listing.select(
            source.file_name(), F.col("length").alias("size"), "modificationTime"
        )
        error_message = F.format_string(
            "%s is shorter than when it was loaded.", "file_name"
        )
        has_grown = F.when(size_delta < 0, F.raise_error(error_message)).otherwise(
            size_delta > 0
        )
        changed_files = materialize(
            sizes.join(latest_progress, "file_name", "left").where(has_grown)
        )
        (min_mtime,) = changed_files.agg(
            F.min(F.unix_micros("modificationTime"))
        ).first()
        lines = source.lines(F.timestamp_micros(F.lit(min_mtime).cast("bigint")))
    new_lines = lookup_join(
        lines, changed_files.select("file_name", "last_line_no"), "file_name"
    ).where(F.col("last_line_no").isNull() | (F.col("line_no") > F.col("last_line_no")))
    return new_lines.drop("last_line_no"), changed_files.select(
        "file_name", "size", "last_line_no"
    )


def stream_lines(job: StreamJob, data_dir: str, record: RecordType) -> DataFrame:
    """Streaming version of ``read_lines``. Text files must be complete and get null line numbers."""
    source = _LineSource.of(job.spark, data_dir, record)
    if source.is_table:
        return job.read_table(source.location, LINES_SCHEMA)
    null_line_no = F.lit(None).cast("bigint").alias("line_no")
    return job.read_text(source.location).select(
        source.file_name(), null_line_no, _line_text()
    )


def _line_text() -> Column:
    return F.regexp_replace("value", r"\r\z", "").alias("line_text")


def _relative_path(root: Location) -> Column:
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^/]+:(//[^/]*)?", "")
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(absolute_path, F.lit(len(root.absolute().rstrip("/")) + 2))


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number lines using per-split row counts, to avoid processing a whole file in one task."""
    lines = materialize(lines)
    split_stats = lines.groupBy("split").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("split.file_name").orderBy("split.start")
    )
    offsets = split_stats.select(
        "split", (last_line_no - F.col("last_position")).alias("offset")
    )
    return lookup_join(lines, offsets, "split").select(
        "split.file_name",
        (F.col("position") + F.col("offset")).alias("line_no"),
        "line_text",
    )
