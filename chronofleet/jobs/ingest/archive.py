"""Jobs that archive the full message log and restore it from the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chronofleet.sources.tables import BROKER_MESSAGES
from chronofleet.storage.archive import MessageArchive
from chronofleet.storage.folders import Location, get_job_folder
from chronofleet.storage.tables import BatchTable
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob


def archive_message_log(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    small_file_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Archive all raw messages, partitioned by arrival date, and return the archive manifest.

    A partition is compacted if its average file size is below ``small_file_bytes``. For a polled
    feed this happens as soon as a later day begins; otherwise it happens at the end of the run.
    Compacted files replace the originals only after validation against the manifest.
    """
    folder = get_job_folder(spark, out, "archive_message_log")
    archive = MessageArchive(folder)

    def archive_batch(messages: DataFrame, batch_id: int) -> None:
        archive.append(messages, batch_id)
        if feed.poll is not None:
            archive.merge_small_files(small_file_bytes, spare_newest=True)

    with StreamJob(folder, feed) as job:
        job.each_batch(BROKER_MESSAGES.stream(job, data_dir), "archive", archive_batch)
    archive.merge_small_files(small_file_bytes)
    return archive.manifest()


def restore_message_log(
    spark: SparkSession,
    archive_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
    out: str | None = None,
) -> str:
    """Restore a date range of archived messages to a data folder that any live query can read.

    Days are written oldest first, which is the order in which a stream consumes them. An
    interrupted run resumes from the first missing day.
    """
    archive = MessageArchive(Location(spark, archive_dir))
    folder = get_job_folder(spark, out, "restore_message_log")
    message_log = BatchTable(
        BROKER_MESSAGES.location(spark, folder.path), BROKER_MESSAGES.schema
    )
    message_log.location.make_folder()
    restored_batch_ids = message_log.batch_ids()
    for day in archive.days():
        if first_day <= day <= last_day and day.toordinal() not in restored_batch_ids:
            message_log.write(archive.read([day]), day.toordinal())
    return folder.path
