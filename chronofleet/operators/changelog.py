"""Changelogs that express state changes as inserts, retractions and updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "+I"
RETRACT = "-U"
UPDATE = "+U"


def to_changelog(df: DataFrame, old: Column, new: Column) -> DataFrame:
    """Emit one row per change from ``old`` to ``new``, adding ``op`` and ``value``.

    A null ``old`` emits an insert of the new value. A changed value emits a retraction of the
    old value and an update to the new one. Unchanged rows are dropped.
    """

    def build_change(op: str, value: Column) -> Column:
        return F.struct(F.lit(op).alias("op"), value.alias("value"))

    changes = F.when(old.isNull(), F.array(build_change(INSERT, new))).when(
        old != new, F.array(build_change(RETRACT, old), build_change(UPDATE, new))
    )
    return df.select("*", F.inline(changes))
