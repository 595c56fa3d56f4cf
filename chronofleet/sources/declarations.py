"""User-defined record types, declared by field name and data type."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronofleet.functions.json_fields import parse_flag, parse_number
from chronofleet.functions.time import parse_instant, parse_wall_time, to_instant
from chronofleet.sources.records import Field, RecordType

# Parsing options for each data type. A record with an unparseable value is rejected.
_FIELD_TYPE_OPTIONS = {
    "string": {},
    "bigint": {"is_id": True, "checked": True},
    "double": {"parse": parse_number, "checked": True},
    "boolean": {"parse": parse_flag, "checked": True},
    "timestamp": {"parse": parse_instant, "checked": True},
    "timestamp_ntz": {"parse": parse_wall_time, "checked": True},
}
_EVENT_TIME_CONVERTERS = {
    "string": parse_instant,
    "timestamp_ntz": to_instant,
    "timestamp": lambda t: t,
}


@dataclass(frozen=True)
class RecordDeclaration:
    """A user-defined record schema, where ``fields`` maps field names to data types.

    Setting ``time_field`` adds a ``rowtime`` column. If that field is a ``string``, a record with
    an unparseable timestamp is accepted with a null ``rowtime``.
    """

    name: str
    fields: Mapping[str, str]
    time_field: str | None = None

    def __post_init__(self) -> None:
        if not self.name.isidentifier() or not self.fields:
            raise ValueError(
                f"{self.name!r} needs to be a plain name, with at least one field."
            )
        if unknown_types := set(self.fields.values()) - set(_FIELD_TYPE_OPTIONS):
            raise ValueError(
                f"Unknown types {sorted(unknown_types)}. The types are: {', '.join(_FIELD_TYPE_OPTIONS)}."
            )
        if (
            self.time_field is not None
            and self.fields.get(self.time_field) not in _EVENT_TIME_CONVERTERS
        ):
            raise ValueError(
                f"{self.time_field!r} is not a declared text or time of {self.name}."
            )

    @property
    def record(self) -> RecordType:
        """The record type, with positional column names to avoid clashing with decoder columns."""
        indexed = enumerate(self.fields.items())
        fields = [
            Field(name, f"field_{i}", **_FIELD_TYPE_OPTIONS[dtype])
            for i, (name, dtype) in indexed
        ]
        return RecordType(f"declared_{self.name}", tuple(fields))

    def columns(self) -> dict[str, Column]:
        """Return column expressions for decoded records, keyed by declared name."""
        columns = {field.name: F.col(field.column) for field in self.record.fields}
        if self.time_field is not None:
            to_event_time = _EVENT_TIME_CONVERTERS[self.fields[self.time_field]]
            columns["rowtime"] = to_event_time(columns[self.time_field])
        return columns
