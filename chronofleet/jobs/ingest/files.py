"""Jobs that load and validate JSON-lines files.

Loads are incremental: each appends the lines added since the last run with the same ``out``
folder, and an interrupted run neither loses nor duplicates rows. Invalid lines are quarantined
with a rejection reason; in ``strict`` mode they fail the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.sources.files import ValidatedLines, validate_lines, read_lines
from chronofleet.sources.loads import IncrementalFileLoader
from chronofleet.sources.records import ACTION, STATUS, USER
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import replace_table


def ingest_action_files(
    spark: SparkSession, data_dir: str, *, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Load new action files into a typed table with event time."""
    loader = IncrementalFileLoader(
        get_job_folder(spark, out, "ingest_action_files"), ACTION
    )
    loader.load_new(data_dir, strict)
    return loader.read().accepted


def ingest_status_files(
    spark: SparkSession, data_dir: str, *, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Load new status files into a typed history table with event time."""
    loader = IncrementalFileLoader(
        get_job_folder(spark, out, "ingest_status_files"), STATUS
    )
    loader.load_new(data_dir, strict)
    return loader.read().accepted


def ingest_user_files(
    spark: SparkSession, data_dir: str, *, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Load new user files into a typed table with an unenforced key and processing time."""
    loader = IncrementalFileLoader(
        get_job_folder(spark, out, "ingest_user_files"), USER, processing_time=True
    )
    loader.load_new(data_dir, strict)
    return loader.read().accepted


def rejected_file_lines(
    spark: SparkSession, data_dir: str, *, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate all files and quarantine every line that would fail a strict read."""
    rejected = []
    for record_type in (ACTION, STATUS, USER):
        validated = ValidatedLines(
            validate_lines(
                read_lines(spark, data_dir, record_type), record_type, strict
            )
        )
        rejected.append(
            validated.rejected.select(F.lit(record_type.source).alias("source"), "*")
        )
    quarantine = get_job_folder(spark, out, "rejected_file_lines") / "quarantine"
    return replace_table(reduce(DataFrame.unionByName, rejected), quarantine)
