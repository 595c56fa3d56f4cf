"""Helpers to parse JSON objects and to validate and cast their top-level fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"


def is_blank(text: Column) -> Column:
    """Check for empty or whitespace-only text. The prefix check skips the regex for most rows."""
    return ~text.startswith("{") & text.rlike(_BLANK_PATTERN)


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def has_at_most_commas(text: Column, max_commas: int) -> Column:
    return F.substring_index(text, ",", max_commas + 1) == text


def parse_struct(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct using ``schema``. Unparseable fields are null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_fields(text: Column) -> Column:
    """Parse a JSON object into a string-to-string map, or return null for any other input.

    Unlike a struct, a map distinguishes missing fields from explicit nulls and retains
    undeclared fields.
    """
    return F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)


def parse_id(text: Column) -> Column:
    """Parse a decimal integer as a bigint, or return null if invalid or out of range."""
    return F.when(text.rlike(_DECIMAL_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a JSON number as a finite double, or return null if invalid or out of range."""
    number = F.when(text.rlike(_JSON_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_flag(text: Column) -> Column:
    """Parse JSON ``true`` or ``false`` as a boolean, or return null for any other input."""
    return F.when(text.isin("true", "false"), text == "true")


def absent_fields(fields: Column, declared: Sequence[str]) -> Column:
    return F.array_except(F.array(*map(F.lit, declared)), F.map_keys(fields))


def undeclared_fields(fields: Column, declared: Sequence[str]) -> Column:
    return F.array_except(F.map_keys(fields), F.array(*map(F.lit, declared)))


def format_field_names(names: Column) -> Column:
    """Format field names as a sorted, comma-separated string, or null if the array is empty."""
    return F.when(F.size(names) > 0, F.array_join(F.sort_array(names), ","))
