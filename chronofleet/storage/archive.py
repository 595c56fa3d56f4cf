"""A message archive partitioned by arrival day, with verified small-file compaction.

    parts/batch=N/arrival_day=D/     messages ingested in micro-batch N
    manifest/batch=N/                their counts and checksums; writing these commits batch N
    merged/batch=M/arrival_day=D/    all messages for a day, compacted into a few files
    merged/batch=M/_covers_N         marks compaction M as verified and covering batches up to N

Each day is read from its latest verified compaction plus any later batches. Files superseded
by a compaction are no longer read, and their cleanup is left to the retention policy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.time import utc_date
from chronofleet.operators.sequences import MAX, MIN, SUM, aggregate_by_key
from chronofleet.storage.folders import Location, escape_glob
from chronofleet.storage.tables import BatchTable

_MESSAGES_SCHEMA = (
    "message_id bigint, topic string, payload binary, received_at timestamp"
)
_MANIFEST_SCHEMA = (
    "arrival_day date, topic string, messages bigint, payload_bytes bigint, "
    "payload_checksum bigint, first_received_at timestamp, last_received_at timestamp"
)
_MANIFEST_KEYS = ["arrival_day", "topic"]
_MANIFEST_AGGREGATES = {
    "messages": SUM,
    "payload_bytes": SUM,
    "payload_checksum": SUM,
    "first_received_at": MIN,
    "last_received_at": MAX,
}


class ArchiveMismatchError(RuntimeError):
    """Raised when compacted files do not match the manifest."""


class MessageArchive:
    """A message archive rooted at the given folder."""

    def __init__(self, folder: Location):
        table_spec = f"{_MESSAGES_SCHEMA}, arrival_day date", ["arrival_day"]
        self._spark = folder.spark
        self._parts = BatchTable(folder / "parts", *table_spec)
        self._merged = BatchTable(folder / "merged", *table_spec)
        self._manifest = BatchTable(folder / "manifest", _MANIFEST_SCHEMA)

    def append(self, messages: DataFrame, batch_id: int) -> None:
        """Archive a micro-batch idempotently. Its manifest is computed from the source data."""
        if not self._manifest.has_batch(batch_id):
            self._parts.write(_with_arrival_day(messages), batch_id)
            self._manifest.write(_build_manifest(messages), batch_id)

    def manifest(self) -> DataFrame:
        """Return the message count, payload size, CRC-32 sum and time range per day and topic."""
        return aggregate_by_key(
            self._manifest.read(), _MANIFEST_KEYS, _MANIFEST_AGGREGATES
        )

    def days(self) -> list[date]:
        return sorted(self._folders())

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the messages that arrived on the given days."""
        folders = self._folders()
        paths = [escape_glob(folder) for day in days for folder in folders.get(day, [])]
        return self._spark.read.schema(_MESSAGES_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def merge_small_files(
        self, threshold_bytes: int, spare_newest: bool = False
    ) -> None:
        """Compact days that have new files and an average file size below ``threshold_bytes``.

        The output file size follows the session's AQE advisory partition size.
        """
        folders = self._folders()
        candidates = sorted(folders)[: -1 if spare_newest else None]
        days = [
            day
            for day in candidates
            if self._is_fragmented(folders[day], threshold_bytes)
        ]
        if not days:
            return
        last_batch_id = self._manifest.batch_ids()[-1]
        compaction_id = max(self._verified(), default=-1) + 1
        df = _with_arrival_day(self.read(days)).hint("rebalance", "arrival_day")
        self._merged.write(
            df.sortWithinPartitions("arrival_day", "received_at"), compaction_id
        )
        actual_manifest = _build_manifest(self._merged.read_batches([compaction_id]))
        combined = actual_manifest.union(
            self.manifest().where(F.col("arrival_day").isin(days))
        )
        mismatch = (
            combined.groupBy(*combined.columns)
            .count()
            .where(F.col("count") != 2)
            .first()
        )
        if mismatch is not None:
            raise ArchiveMismatchError(
                f"The files of {mismatch.arrival_day} differ from the manifest "
                f"on the topic {mismatch.topic!r}."
            )
        (
            self._merged.batch_folder(compaction_id) / f"_covers_{last_batch_id}"
        ).write_text("")

    def _is_fragmented(self, folders: list[str], threshold_bytes: int) -> bool:
        locations = [Location(self._spark, folder) for folder in folders]
        file_count, total_bytes = map(
            sum, zip(*[location.extent() for location in locations])
        )
        has_new_files = folders[-1].split("/")[-3] == "parts"
        return (
            has_new_files
            and file_count > 1
            and total_bytes < file_count * threshold_bytes
        )

    def _verified(self) -> dict[int, int]:
        """Map each verified compaction ID to the last batch ID it covers."""
        markers = self._merged.location.matches("batch=*/_covers_*")
        return {
            _parse_batch_id(marker): int(marker.rpartition("_")[2])
            for marker in markers
        }

    def _folders(self) -> dict[date, list[str]]:
        """Map each day to its active partition folders."""
        verified = self._verified()
        committed = set(self._manifest.batch_ids())
        folders, compacted_through = defaultdict(list), {}
        for folder in sorted(
            self._merged.location.matches("batch=*/arrival_day=*"), key=_parse_batch_id
        ):
            if _parse_batch_id(folder) in verified:
                folders[_parse_partition_date(folder)] = [folder]
                compacted_through[_parse_partition_date(folder)] = verified[
                    _parse_batch_id(folder)
                ]
        for folder in self._parts.location.matches("batch=*/arrival_day=*"):
            batch_id = _parse_batch_id(folder)
            day = _parse_partition_date(folder)
            if batch_id in committed and batch_id > compacted_through.get(day, -1):
                folders[day].append(folder)
        return folders


def _parse_batch_id(path: str) -> int:
    return int(path.split("/")[-2].removeprefix("batch="))


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _with_arrival_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn("arrival_day", utc_date("received_at"))


def _build_manifest(messages: DataFrame) -> DataFrame:
    entries = _with_arrival_day(messages).withColumns(
        {
            "messages": F.lit(1),
            "payload_bytes": F.length("payload"),
            "payload_checksum": F.crc32("payload"),
            "first_received_at": F.col("received_at"),
            "last_received_at": F.col("received_at"),
        }
    )
    return aggregate_by_key(entries, _MANIFEST_KEYS, _MANIFEST_AGGREGATES)
