"""Tests that append-only tables preserve their rows when small batches are compacted."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from chronofleet.session import MERGE_AFTER
from chronofleet.storage.appended import AppendOnlyTable
from chronofleet.storage.folders import Location
from tests.compare import assert_rows_equal


def session_with_compaction_interval(spark, n_batches: int):
    session = spark.newSession()
    session.conf.set(MERGE_AFTER, str(n_batches))
    return session


def append(table: AppendOnlyTable, *batch_ids: int) -> None:
    for batch_id in batch_ids:
        table.write(
            table.location.spark.range(batch_id, batch_id + 1, numPartitions=1),
            batch_id,
        )


def list_folders(root: Path) -> set[str]:
    return {path.name for path in root.iterdir()}


def test_batch_ids_are_preserved_across_compactions_and_retries(spark, tmp_path):
    table = AppendOnlyTable(
        Location(session_with_compaction_interval(spark, 2), tmp_path), "id bigint"
    )
    assert_rows_equal(table.read(), [])
    append(table, 0, 1, 2, 2, 4, 5, 6, 6)
    assert_rows_equal(
        table.read_numbered(), [(batch_id, batch_id) for batch_id in (0, 1, 2, 4, 5, 6)]
    )
    assert_rows_equal(table.read(before=2), [(0,), (1,)])
    assert list_folders(tmp_path) == {
        "merged=4",
        "batch=4",
        "batch=5",
        "merged=6",
        "batch=6",
    }


def test_compaction_retains_large_batches_and_batches_from_earlier_runs(
    spark, tmp_path
):
    location = Location(session_with_compaction_interval(spark, 2), tmp_path)
    first_run, second_run = (
        AppendOnlyTable(location, "id bigint", small_bytes=20_000) for _ in range(2)
    )
    first_run.write(spark.range(5000).select(F.xxhash64("id").alias("id")), 0)
    append(first_run, 1)
    append(second_run, 2, 4, 6)
    counts_df = second_run.read_numbered().groupBy("batch").count()
    assert_rows_equal(counts_df, [(0, 5000), (1, 1), (2, 1), (4, 1), (6, 1)])
    assert spark.read.parquet(f"{tmp_path}/merged=6").count() == 3
    assert list_folders(tmp_path) & {"batch=0", "batch=1", "batch=2"} == {
        "batch=0",
        "batch=1",
    }


def test_uncommitted_compaction_is_ignored(spark, tmp_path):
    table = AppendOnlyTable(
        Location(session_with_compaction_interval(spark, 1), tmp_path), "id bigint"
    )
    append(table, 0, 1)
    (tmp_path / "merged=1" / "_MERGED").unlink()
    resumed = AppendOnlyTable(table.location, "id bigint")
    assert_rows_equal(resumed.read(), [(0,), (1,)])
    append(resumed, 1)
    assert_rows_equal(resumed.read(), [(0,), (1,)])
    assert (tmp_path / "merged=1" / "_MERGED").exists()


def test_compaction_can_be_disabled(spark, tmp_path):
    append(
        AppendOnlyTable(
            Location(session_with_compaction_interval(spark, 0), tmp_path), "id bigint"
        ),
        0,
        500,
    )
    assert list_folders(tmp_path) == {"batch=0", "batch=500"}
