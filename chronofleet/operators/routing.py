"""Topic matching against subscription filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.topics import (
    filter_fault,
    apply_wildcard_mask,
    get_wildcard_mask,
    split_levels,
)
from chronofleet.operators.skew import lookup_join

_REQUIRED_SETTINGS = ("server_url", "client_id", "topic_filter")


def validate_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Add ``reason``: the first missing setting or topic filter error, or null if valid."""
    missing_errors = [
        F.when(F.col(name).isNull(), f"missing_{name}") for name in _REQUIRED_SETTINGS
    ]
    filter_error = filter_fault(F.col("topic_filter"))
    return subscriptions.withColumn("reason", F.coalesce(*missing_errors, filter_error))


def match_topics(topics: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Join each ``topic`` to the valid subscriptions whose ``topic_filter`` matches it.

    Filters share few distinct wildcard masks. Applying a mask to a topic gives the only filter
    with that mask that could match, so an equi-join replaces pairwise comparison.
    """
    with_mask = subscriptions.withColumn("_shape", get_wildcard_mask("topic_filter"))
    first_level = split_levels("topic_filter")[0]
    root = F.when(first_level == "#", "+").otherwise(first_level)
    candidate_roots = F.array_distinct(F.array(split_levels("topic")[0], F.lit("+")))
    masks = with_mask.select(root.alias("_root"), "_shape").distinct()
    candidates = lookup_join(
        topics.withColumn("_root", F.explode(candidate_roots)), masks, "_root"
    )
    candidates = candidates.withColumn(
        "topic_filter", apply_wildcard_mask(F.col("topic"), F.col("_shape"))
    )
    join_key = F.struct("topic_filter", "_shape").alias("_wanted")
    join_inputs = candidates.select(*topics.columns, join_key), with_mask.select(
        *subscriptions.columns, join_key
    )
    return lookup_join(*join_inputs, "_wanted").drop("_wanted")
