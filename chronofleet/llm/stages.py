"""Run a corpus through pipeline stages, each reading the previous stage's materialized output."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chronofleet.llm.tables import read_table, table_location
from chronofleet.storage.folders import Location, get_job_folder, escape_glob
from chronofleet.storage.scratch import materialize_result, scratch_scope

# A stage name and a transform taking the session, the input documents and the data directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_TABLES = ("documents", "labels", "benchmark")
_COMPLETION_MARKER = "_COMPLETE"


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to a scratch table in shared storage.

    Once a stage is written, its own scratch tables and the previous stage's result are deleted,
    so at most two results are stored at a time.
    """
    if not stages:
        return read_table(spark, data_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    return materialize_result(
        lambda: last_stage(
            spark, run_stages(spark, data_dir, upstream_stages), data_dir
        ),
        spark,
    )


def resume_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage], output_dir: str
) -> DataFrame:
    """Like ``run_stages``, but checkpoint results under ``output_dir`` and skip completed stages.

    Each attempt writes a new directory under the stage's name and is committed by a ``_COMPLETE``
    marker file. Results are never overwritten. Raises ``ValueError`` if the stage names or input
    table sizes differ from those of the first run.
    """
    job_dir = get_job_folder(spark, output_dir, "corpus_pipeline")
    _validate_run_manifest(job_dir, data_dir, [name for name, _ in stages])
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        if not (job_dir / name).matches(f"*/{_COMPLETION_MARKER}"):
            attempt_dir = job_dir / name / uuid.uuid4().hex
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(attempt_dir.path)
            (attempt_dir / _COMPLETION_MARKER).write_text("")
        marker_path = min((job_dir / name).matches(f"*/{_COMPLETION_MARKER}"))
        docs = spark.read.parquet(escape_glob(posixpath.dirname(marker_path)))
    return docs


def _validate_run_manifest(
    job_dir: Location, data_dir: str, stage_names: list[str]
) -> None:
    if len(set(stage_names)) < len(stage_names):
        raise ValueError("Stages whose results are kept need different names.")
    tables = {
        name: table_location(job_dir.spark, data_dir, name) for name in _INPUT_TABLES
    }
    sizes = {name: table.extent() for name, table in tables.items() if table.exists()}
    manifest = json.dumps({"stages": stage_names, "files_and_bytes": sizes})
    manifest_file = job_dir / "run.json"
    if not job_dir.matches(f"*/*/{_COMPLETION_MARKER}"):
        manifest_file.write_text(manifest, replace=True)
    elif manifest_file.read_text() != manifest:
        raise ValueError(
            f"{job_dir} holds results of other stages or inputs; take a new folder."
        )
