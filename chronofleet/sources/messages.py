"""Subscribe to topics in a broker's message log and decode their payloads.

A payload is read as UTF-8 and rejected for the first reason that applies:

* ``malformed``: it is blank or not a JSON object;
* ``unknown_field``: it has a top-level field that its record type does not declare;
* ``bad_value``: an ID is not a 64-bit integer.

Missing fields are null.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.json_fields import (
    format_field_names,
    undeclared_fields,
    utf8_text,
)
from chronofleet.functions.topics import matches_filter
from chronofleet.sources.decoding import decode
from chronofleet.sources.records import READ_ALL, ReadSpec, RecordType
from chronofleet.sources.tables import BROKER_MESSAGES
from chronofleet.streaming.intake import IngestedRecords
from chronofleet.streaming.job import StreamJob

REJECTED = "rejected"
_ENVELOPE_COLUMNS = ("message_id", "topic", "received_at")


def decode_messages(
    messages: DataFrame, records: Sequence[RecordType], strict: bool = False
) -> DataFrame:
    """Decode the messages that match the record types' topic filters.

    ``record_kind`` identifies each row's record type. An invalid message is marked ``rejected``
    and keeps its payload and rejection reason or, in ``strict`` mode, fails the job.
    A message that matches several record types is decoded once for each.
    """
    topic_matches = {
        record.kind: matches_filter(F.col("topic"), record.topic) for record in records
    }
    kind = F.col("_kind")
    subscribed = (
        messages.where(reduce(operator.or_, topic_matches.values()))
        .withColumn(
            "_kind",
            F.explode(F.array(*[F.when(c, k) for k, c in topic_matches.items()])),
        )
        .where(kind.isNotNull())
    )
    record_conditions = {record: kind == record.kind for record in records}
    text = utf8_text(F.col("payload"))
    decoded = decode(
        subscribed, text, record_conditions, undeclared_fields, "unknown_field"
    )
    is_valid = F.col("reason").isNull()
    error_message = F.format_string(
        "Rejected message %d on %s: %s", "message_id", "topic", "reason"
    )
    return decoded.withColumns(
        {
            "payload": F.when(~is_valid, F.col("payload")),
            "unknown_fields": format_field_names(F.col("wrong_fields")),
            "record_kind": F.when(is_valid, kind).otherwise(
                F.raise_error(error_message) if strict else REJECTED
            ),
        }
    ).drop("wrong_fields", "_kind")


def select_records(decoded: DataFrame, record: RecordType, *envelope: str) -> DataFrame:
    """Select one record type from decoded messages, with the given ``envelope`` columns."""
    return decoded.where(F.col("record_kind") == record.kind).select(
        *record.columns, *envelope
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw payloads."""
    return decoded.where(F.col("record_kind") == REJECTED).select(
        "message_id", "topic", "received_at", "reason", "unknown_fields", "payload"
    )


def subscribe(
    job: StreamJob,
    data_dir: str,
    records: Sequence[RecordType],
    strict: bool = False,
    envelope: Sequence[str] = (),
    demand: ReadSpec = READ_ALL,
) -> dict[RecordType, IngestedRecords]:
    """Stream the message log into the job's ``decoded`` table, partitioned by ``record_kind``.

    Accepted messages are pruned to the rows and columns that the query needs, plus the ``envelope``
    columns. Rejected messages are quarantined in full in the ``record_kind=rejected`` partition.
    """
    decoded = decode_messages(BROKER_MESSAGES.stream(job, data_dir), records, strict)
    pruned = demand.narrow(
        decoded, records, [name for name in _ENVELOPE_COLUMNS if name not in envelope]
    )
    ingested = IngestedRecords.start(job, pruned, "decoded", partition_by="record_kind")

    def select_record_type(record: RecordType) -> IngestedRecords:
        matches_kind = F.col("record_kind") == record.kind
        columns = demand.columns_of(record)
        return ingested.of(
            lambda df: df.where(matches_kind).select(*columns, *envelope)
        )

    return {record: select_record_type(record) for record in records}
