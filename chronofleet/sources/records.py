"""Record type definitions that map declared JSON fields to typed columns."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.time import parse_instant, parse_wall_time
from chronofleet.functions.topics import validate_filter


@dataclass(frozen=True)
class Field:
    """A declared JSON field and its output column. All fields are nullable.

    Attributes:
        is_id: Whether the value is a base-10, 64-bit integer (quoted or not) rather than a string.
        parse: Converts the raw string to the column's type, or to null if it is unparseable.
        checked: Whether an unparseable value causes the record to be rejected.
        key: Whether the column's metadata marks it as the primary key. This is not enforced.
    """

    name: str
    column: str
    is_id: bool = False
    parse: Callable[[Column], Column] | None = None
    checked: bool = False
    key: bool = False

    @property
    def metadata(self) -> dict[str, bool]:
        return {"primary_key": True, "enforced": False} if self.key else {}


def id_field(name: str, key: bool = False) -> Field:
    return Field(name, name, is_id=True, checked=True, key=key)


def text_field(name: str) -> Field:
    return Field(name, name)


EVENT_TIME = Field("event_time", "rowtime", parse=parse_instant)


@dataclass(frozen=True)
class RecordType:
    """A record schema and its source locations.

    Files are read from the ``source`` directory or, one row per line, from ``lines_table``.
    If set, ``path`` overrides both and may point to either format. Messages are selected by the
    ``topic`` filter. Source locations are ignored when comparing record types.
    """

    kind: str
    fields: tuple[Field, ...]
    source: str | None = dataclasses.field(default=None, compare=False)
    lines_table: str | None = dataclasses.field(default=None, compare=False)
    topic: str | None = dataclasses.field(default=None, compare=False)
    path: str | None = dataclasses.field(default=None, compare=False)

    def at(self, path: str | None) -> RecordType:
        """Return a copy that reads from the file, directory or lines table at ``path``."""
        return dataclasses.replace(self, path=path)

    def on(self, topic_filter: str | None) -> RecordType:
        """Return a copy with the given topic filter. Raise if the filter is missing or invalid."""
        validate_filter(topic_filter)
        return dataclasses.replace(self, topic=topic_filter)

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


@dataclass(frozen=True)
class ReadSpec:
    """A query's column projection and row filter for accepted records. Reads all by default."""

    columns: Sequence[str] | None = None
    condition: Column | None = None

    def columns_of(self, record: RecordType) -> list[str]:
        return [
            name
            for name in record.columns
            if self.columns is None or name in self.columns
        ]

    def narrow(
        self,
        df: DataFrame,
        records: Sequence[RecordType],
        origin_columns: Sequence[str],
    ) -> DataFrame:
        """Filter accepted rows and prune columns. Only rejected rows keep ``origin_columns`` values."""
        is_rejected = F.col("reason").isNotNull()
        if self.condition is not None:
            df = df.where(is_rejected | self.condition)
        unused_columns = {
            name
            for r in records
            for name in r.columns
            if name not in self.columns_of(r)
        }
        return df.drop(*unused_columns).withColumns(
            {n: F.when(is_rejected, F.col(n)) for n in origin_columns}
        )


READ_ALL = ReadSpec()

ACTION = RecordType(
    kind="action",
    fields=(
        id_field("actionid"),
        id_field("userid"),
        id_field("deviceid"),
        text_field("event_name"),
        EVENT_TIME,
    ),
    source="actions",
    lines_table="action_lines",
    topic="fleet/actions",
)

STATUS = RecordType(
    kind="status",
    fields=(id_field("deviceid"), text_field("name"), text_field("status"), EVENT_TIME),
    source="status",
    lines_table="status_lines",
    topic="fleet/status",
)

USER = RecordType(
    kind="user",
    fields=(
        id_field("nameid", key=True),
        text_field("name"),
        Field("timeValue", "time_value", parse=parse_wall_time, checked=True),
    ),
    source="users",
    lines_table="user_lines",
)
