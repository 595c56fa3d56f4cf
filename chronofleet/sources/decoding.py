"""JSON decoding into declared record types, shared by the file and message sources."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.columns import evaluate_once, quoted
from chronofleet.functions.json_fields import (
    has_at_most_commas,
    parse_fields,
    parse_id,
    parse_struct,
)
from chronofleet.sources.records import Field, RecordType

FieldRule = Callable[[Column, list[str]], Column]


def decode(
    df: DataFrame,
    text: Column,
    record_conditions: Mapping[RecordType, Column],
    find_invalid_fields: FieldRule,
    invalid_fields_reason: str,
) -> DataFrame:
    """Add the records' typed columns, ``reason`` and ``wrong_fields`` without a shuffle.

    ``reason`` is the first applicable of ``malformed``, the given ``invalid_fields_reason`` and
    ``bad_value``. The typed columns are populated only where ``reason`` is null.

    Most rows contain exactly the declared fields with correctly typed values, and need only a
    schema-based parse. The remaining rows are parsed again into a map of all their fields, which
    takes twice as long.

    Args:
        record_conditions: Maps each expected record type to the condition that selects its rows.
        find_invalid_fields: Returns the field names that cause a row to be rejected, given its
            field map and the declared names.
    """

    def by_record_type(build_expr: Callable[[RecordType], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(cond, build_expr(record))
                for record, cond in record_conditions.items()
            ]
        )

    fields = list(
        {
            field.name: field for record in record_conditions for field in record.fields
        }.values()
    )
    struct = F.col("_typed")
    matches_schema = F.col("_is_plain")
    field_map = F.col("_fields")
    parsed = (
        df.withColumn("_text", text)
        .withColumn("_typed", parse_struct(F.col("_text"), _json_schema(fields)))
        .withColumn(
            "_is_plain",
            by_record_type(
                lambda r: _has_only_declared_fields(r, struct, F.col("_text"))
            ),
        )
        .withColumn(
            "_fields",
            evaluate_once(F.when(~matches_schema, parse_fields(F.col("_text")))),
        )
        .select(
            "*",
            *[
                _extract_field_value(field, struct, matches_schema, field_map).alias(
                    field.column
                )
                for field in fields
            ],
            by_record_type(
                lambda r: find_invalid_fields(field_map, r.field_names)
            ).alias("wrong_fields"),
        )
    )
    parse_failures = [
        F.col(f.column).isNull()
        & (struct[f.name].isNotNull() | field_map[f.name].isNotNull())
        for f in fields
        if f.checked
    ]
    reason = (
        F.when(~matches_schema & field_map.isNull(), "malformed")
        .when(F.size("wrong_fields") > 0, invalid_fields_reason)
        .when(reduce(operator.or_, parse_failures, F.lit(False)), "bad_value")
    )
    is_valid = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        *df.columns,
        *[
            F.when(is_valid, F.col(f.column)).alias(f.column, metadata=f.metadata)
            for f in fields
        ],
        "reason",
        "wrong_fields",
    )


def _json_schema(fields: Iterable[Field]) -> str:
    return ", ".join(
        f"{quoted(f.name)} {'bigint' if f.is_id else 'string'}" for f in fields
    )


def _has_only_declared_fields(
    record: RecordType, struct: Column, text: Column
) -> Column:
    """Check that all declared fields are non-null and the comma count rules out extra fields."""
    not_null_checks = [struct[name].isNotNull() for name in record.field_names]
    return reduce(operator.and_, not_null_checks) & has_at_most_commas(
        text, len(not_null_checks) - 1
    )


def _extract_field_value(
    field: Field, struct: Column, matches_schema: Column, field_map: Column
) -> Column:
    text = field_map[field.name]
    value = F.when(matches_schema, struct[field.name]).otherwise(
        parse_id(text) if field.is_id else text
    )
    return field.parse(value) if field.parse else value
