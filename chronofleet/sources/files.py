"""Read JSON-lines files and validate each line against a declared record type.

Blank lines are skipped. Any other line is rejected for the first reason that applies:

* ``malformed``: it is not a JSON object;
* ``missing_field``: a declared field is missing at the top level;
* ``bad_value``: a validated field, such as an ID, has an unparseable value.

Extra fields are ignored and explicit nulls are accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.functions.json_fields import (
    absent_fields,
    is_blank,
    format_field_names,
)
from chronofleet.sources.decoding import decode
from chronofleet.sources.lines import read_lines, stream_lines
from chronofleet.sources.records import READ_ALL, ReadSpec, RecordType
from chronofleet.storage.folders import Location
from chronofleet.storage.scratch import scratch_scope
from chronofleet.storage.tables import replace_table
from chronofleet.streaming.intake import IngestedRecords
from chronofleet.streaming.job import StreamJob

_ORIGIN_COLUMNS = ("file_name", "line_no")
_REJECTION_COLUMNS = ("reason", "missing_fields", "line_text")


def validate_lines(
    lines: DataFrame, record: RecordType, strict: bool = False
) -> DataFrame:
    """Validate each non-blank line and record the outcome in ``verdict``.

    An ``accepted`` line populates the record's typed columns. A ``rejected`` line keeps its raw
    text and rejection reason or, in ``strict`` mode, fails the job.
    """
    text = F.col("line_text")
    decoded = decode(
        lines.where(~is_blank(text)),
        text,
        {record: F.lit(True)},
        absent_fields,
        "missing_field",
    )
    is_valid = F.col("reason").isNull()
    error_message = F.format_string(
        "Rejected line %d of %s: %s", "line_no", "file_name", "reason"
    )
    return decoded.select(
        "file_name",
        "line_no",
        *record.columns,
        "reason",
        format_field_names(F.col("wrong_fields")).alias("missing_fields"),
        F.when(~is_valid, text).alias("line_text"),
        F.when(is_valid, "accepted")
        .otherwise(F.raise_error(error_message) if strict else "rejected")
        .alias("verdict"),
    )


@dataclass(frozen=True)
class ValidatedLines:
    """The accepted and rejected rows of a ``validate_lines`` result."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where(F.col("verdict") == "accepted").drop(
            "verdict", *_REJECTION_COLUMNS
        )

    @property
    def rejected(self) -> DataFrame:
        rejected = self.rows.where(F.col("verdict") == "rejected")
        return rejected.select(*_ORIGIN_COLUMNS, *_REJECTION_COLUMNS)


def read_records(spark: SparkSession, data_dir: str, record: RecordType) -> DataFrame:
    """Read the accepted records from all files. Intended for reports that scan them once."""
    return ValidatedLines(
        validate_lines(read_lines(spark, data_dir, record), record)
    ).accepted


@scratch_scope()
def stage_records(
    data_dir: str,
    record: RecordType,
    folder: Location,
    strict: bool = False,
    demand: ReadSpec = READ_ALL,
) -> DataFrame:
    """Parse all files once and stage the rows and columns that a query needs under ``folder``.

    Rejected lines are quarantined in the table's ``verdict=rejected`` partition.
    """
    validated = validate_lines(
        read_lines(folder.spark, data_dir, record), record, strict
    )
    pruned = demand.narrow(validated, [record], _ORIGIN_COLUMNS)
    staged = replace_table(
        pruned, folder / f"{record.kind}_records", partition_by=["verdict"]
    )
    return ValidatedLines(staged).accepted.drop(*_ORIGIN_COLUMNS)


def ingest_file_stream(
    job: StreamJob,
    data_dir: str,
    record: RecordType,
    strict: bool = False,
    demand: ReadSpec = READ_ALL,
) -> IngestedRecords:
    """Start a job's ingestion stage, the streaming equivalent of ``stage_records``."""
    validated = validate_lines(stream_lines(job, data_dir, record), record, strict)
    pruned = demand.narrow(validated, [record], _ORIGIN_COLUMNS)
    ingested = IngestedRecords.start(
        job, pruned, f"{record.kind}_records", partition_by="verdict"
    )
    return ingested.of(
        lambda df: ValidatedLines(df).accepted.select(*demand.columns_of(record))
    )
