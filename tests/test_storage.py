"""Tests for output tables under retried and incomplete writes, and for safe cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from chronofleet.session import temporary_settings
from chronofleet.storage.folders import Location, get_job_folder, get_shared_root
from chronofleet.storage.scratch import materialize, scratch_scope
from chronofleet.storage.tables import BatchTable, KeyedTable, SnapshotTable
from tests.compare import assert_rows_equal

SCHEMA = "key bigint, value bigint"


def make_key_value_df(spark, values: dict):
    columns = {"key": list(values), "value": list(values.values())}
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )


def test_batch_writes_are_idempotent_and_visible_only_when_committed(spark, tmp_path):
    table = BatchTable(Location(spark, tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    for batch_id in (0, 1, 1, 2):
        table.write(make_key_value_df(spark, {batch_id: 0}), batch_id)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(0, 0), (1, 0)])
    assert_rows_equal(table.read(before=1), [(0, 0)])
    assert table.next_batch_id() == 2


def test_upserts_match_dict_updates_across_retries_and_compactions(spark, tmp_path):
    table = KeyedTable(Location(spark, tmp_path), SCHEMA, ["key"], compact_after=3)
    expected = {}
    for batch_id in range(10):
        updates = {
            batch_id % 4 or None: batch_id,
            10 + batch_id // 2: batch_id % 2 or None,
        }
        for _ in range(2):
            assert_rows_equal(table.read(before=batch_id), list(expected.items()))
            table.write(make_key_value_df(spark, updates), batch_id)
        expected |= updates
    assert_rows_equal(
        KeyedTable(Location(spark, tmp_path), SCHEMA, ["key"]).read(),
        [*expected.items()],
    )
    assert table.changes.batch_ids() == [6, 7, 8, 9]


def test_snapshots_from_previous_runs_are_retained(spark, tmp_path):
    for run_batch_ids in ([0, 1], [2, 3, 4]):
        table = SnapshotTable(Location(spark, tmp_path), SCHEMA)
        for batch_id in run_batch_ids:
            table.write(make_key_value_df(spark, {1: batch_id}), batch_id)
    assert table.versions.batch_ids() == [0, 1, 3, 4]
    assert_rows_equal(table.read(), [(1, 4)])


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_folder(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_folder = get_table_folder(materialize(spark.range(3)))
    with scratch_scope():
        scoped_folder = get_table_folder(materialize(spark.range(3)))
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()
    assert unscoped_folder.parent == Path(get_shared_root(spark).absolute())


def test_default_job_folder_is_unique_under_shared_root(spark):
    first_path, second_path = (
        get_job_folder(spark, None, "job").path for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        get_shared_root(spark).path
    )


def test_job_rejects_folder_it_does_not_own(spark, tmp_path):
    job_folder = tmp_path / "own"
    for _ in range(2):
        assert get_job_folder(spark, str(job_folder), "job").path == str(job_folder)
    for unowned_folder, job_name in ((job_folder, "other_job"), (tmp_path, "job")):
        with pytest.raises(FileExistsError):
            get_job_folder(spark, str(unowned_folder), job_name)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_root(session).path == "hdfs:///shared/chronofleet"


def test_temporary_settings_restore_original_config(spark):
    session = spark.newSession()
    keys = ("spark.test.open", "spark.test.chosen", "spark.test.overridden")
    for key in keys[1:]:
        session.conf.set(key, "own")
    with temporary_settings(
        session, dict.fromkeys(keys, "default"), {keys[2]: "forced"}
    ):
        assert [session.conf.get(key) for key in keys] == ["default", "own", "forced"]
    assert [session.conf.get(key, None) for key in keys] == [None, "own", "own"]
