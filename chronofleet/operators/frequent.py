"""A frequent-items summary whose size is independent of ID cardinality.

Implements the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).
With k counters over n rows, estimates never overcount, and they undercount by at most
n / (k + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofleet.operators.ranking import top_n

SUMMARY_SCHEMA = "id_kind string, entity_id bigint, estimate bigint, total bigint"


def merge_frequent_items(
    summary: DataFrame, ids: DataFrame, num_counters: int
) -> DataFrame:
    """Merge ``(id_kind, entity_id)`` rows into a summary with ``num_counters`` counters per kind.

    Each summary row stores the exact ``total`` for its kind. One extra row beyond the counters
    is retained with an estimate of 0, so the total is never lost.
    """
    weighted = ids.select(
        "id_kind", "entity_id", F.lit(1).alias("estimate")
    ).unionByName(summary.drop("total"))
    counts = weighted.groupBy("id_kind", "entity_id").agg(
        F.sum("estimate").alias("estimate")
    )
    top_items = top_n(
        counts, num_counters + 1, [F.desc("estimate"), F.asc("entity_id")], ["id_kind"]
    )
    cutoff_count = F.when(F.col("rownum") > num_counters, F.col("estimate")).otherwise(
        0
    )
    decremented = F.col("estimate") - F.max(cutoff_count).over(
        Window.partitionBy("id_kind")
    )

    totals = (
        ids.select("id_kind", F.lit(1).alias("total"))
        .unionByName(summary.select("id_kind", "total").distinct())
        .groupBy("id_kind")
        .agg(F.sum("total").alias("total"))
    )
    return top_items.select("id_kind", "entity_id", decremented.alias("estimate")).join(
        totals, "id_kind"
    )
