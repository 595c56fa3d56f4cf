"""Tests for compacting archive files, rejecting a lossy compaction and replaying archived days."""

from datetime import timedelta

import pytest

from chronofleet import jobs
from chronofleet.jobs.ingest.archive import restore_message_log
from chronofleet.storage.archive import ArchiveMismatchError, MessageArchive
from chronofleet.storage.folders import Location
from chronofleet.storage.tables import BatchTable
from chronofleet.streaming.job import FeedConfig
from tests import fleets
from tests.compare import assert_rows_equal
from tests.fleets import make_action, at

DAYS = [at(0).date() + timedelta(days=n) for n in range(3)]


def make_messages_for_day(day_offset: int, minute: int) -> list[tuple]:
    minutes = 24 * 60 * day_offset + minute
    return fleets.messages([make_action(1, 1, 1, "signIn", minutes)], first_id=minutes)


def test_compacts_only_fragmented_days_and_rejects_data_loss(
    spark, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"
    archive = MessageArchive(Location(spark, output_dir))
    first_batch = (
        make_messages_for_day(0, 0)
        + make_messages_for_day(1, 0)
        + make_messages_for_day(2, 0)
    )
    second_batch = make_messages_for_day(1, 1)
    jobs.archive_message_log(
        spark, fleets.write(tmp_path, broker_messages=first_batch), out=output_dir
    )
    untouched_files = archive.read(DAYS[::2]).inputFiles()
    data_dir = fleets.write(tmp_path, broker_messages=second_batch)
    original_write = BatchTable.write

    def write_with_data_loss(table, df, batch_id):
        original_write(
            table,
            df.limit(1) if table.location.path.endswith("merged") else df,
            batch_id,
        )

    with monkeypatch.context() as patched, pytest.raises(ArchiveMismatchError):
        patched.setattr(BatchTable, "write", write_with_data_loss)
        jobs.archive_message_log(spark, data_dir, out=output_dir)
    assert_rows_equal(archive.read(DAYS), first_batch + second_batch)

    manifest_df = jobs.archive_message_log(spark, data_dir, out=output_dir)
    assert_rows_equal(
        manifest_df.select("arrival_day", "messages"), list(zip(DAYS, (1, 2, 1)))
    )
    assert_rows_equal(archive.read(DAYS), first_batch + second_batch)
    assert len(archive.read(DAYS[1:2]).inputFiles()) == 1
    assert archive.read(DAYS[::2]).inputFiles() == untouched_files

    restored_dir = restore_message_log(spark, output_dir, first_day=DAYS[1])
    counts_df = jobs.live_tumbling_window(
        spark, restored_dir, feed=FeedConfig(ends=True, max_files=1)
    )
    assert_rows_equal(
        counts_df.drop("window_end"), [(at(24 * 60), 2), (at(48 * 60), 1)]
    )
