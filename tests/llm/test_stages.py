"""Tests for cleaning up intermediate stage outputs and resuming after a failure."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chronofleet.llm.stages import resume_stages, run_stages
from chronofleet.storage.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents_df


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_documents_df(spark, [(1, "a"), (2, None)]).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data"


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_stage_output_is_deleted_after_next_stage_is_written(spark, data_dir):
    folders, existing_per_stage = [], []

    def stage(spark, docs, data_dir):
        scratch_df = materialize(docs.withColumn("text", F.concat("text", F.lit("+"))))
        folders.extend([get_table_folder(docs), get_table_folder(scratch_df)])
        existing_per_stage.append(
            [index for index, folder in enumerate(folders) if folder.exists()]
        )
        return scratch_df

    assert_rows_equal(
        run_stages(spark, data_dir, [("stage", stage)] * 3), [(1, "a+++"), (2, None)]
    )
    assert existing_per_stage == [[0, 1], [0, 2, 3], [0, 4, 5]]
    assert [folder for folder in folders if folder.exists()] == [
        Path(data_dir, "documents.parquet")
    ]


def test_failed_run_resumes_from_incomplete_stage(spark, data_dir, tmp_path):
    calls, output_dir = [], f"{tmp_path}/out"

    def make_append_stage(name, suffix):
        def stage(spark, docs, data_dir):
            calls.append(name)
            return docs.withColumn("text", F.concat("text", suffix))

        return name, stage

    first = make_append_stage("first", F.lit("1"))
    second = make_append_stage("second", F.lit("2"))
    failing_stage = make_append_stage("second", F.raise_error("stopped").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        resume_stages(spark, data_dir, [first, failing_stage], output_dir)
    for _ in range(2):
        assert_rows_equal(
            resume_stages(spark, data_dir, [first, second], output_dir),
            [(1, "a12"), (2, None)],
        )
    assert calls == ["first", "second", "second"]

    with pytest.raises(ValueError, match="other stages or inputs"):
        resume_stages(spark, data_dir, [second, first], output_dir)
    make_documents_df(spark, [(3, "b")]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other stages or inputs"):
        resume_stages(spark, data_dir, [first, second], output_dir)
