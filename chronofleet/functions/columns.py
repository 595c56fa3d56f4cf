"""Helpers that control how Spark evaluates and sorts columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(column: Column) -> Column:
    """Evaluate ``column`` once per row, even if several downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter, which would parse
    the same string repeatedly. The optimizer does not inline generator output.
    """
    return F.explode(F.array(column))


def nullable(column: Column) -> Column:
    """Mark ``column`` as nullable in a way that the optimizer preserves."""
    return F.explode_outer(F.array(column))


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in names])


def asc_nulls_last(*names: str) -> list[Column]:
    """Return the library's standard tie-breaking sort order: ascending, nulls last."""
    return [F.col(name).asc_nulls_last() for name in names]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
