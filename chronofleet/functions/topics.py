"""Topic filter validation and matching. ``/`` separates levels; ``+`` and ``#`` are wildcards."""

from __future__ import annotations

import re
from itertools import takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each validation error to a regex that detects it in both Python and Spark.
_INVALID_FILTER_PATTERNS = {
    "empty_filter": r"(?s)\A(?!.)",
    "wildcard_shares_level": "[^/][+#]|[+#][^/]",
    "levels_after_wildcard": "#/",
}


def split_levels(topic: Column | str) -> Column:
    """Split a topic or filter into levels, preserving empty levels."""
    return F.split(topic, "/", -1)


def filter_fault(topic_filter: Column) -> Column:
    """Return a filter's validation error, or null if it is valid."""
    return F.coalesce(
        *[
            F.when(topic_filter.rlike(p), error)
            for error, p in _INVALID_FILTER_PATTERNS.items()
        ]
    )


def validate_filter(topic_filter: str | None) -> None:
    """Raise ``ValueError`` if the filter is missing or invalid."""
    if topic_filter is None:
        raise ValueError("A topic filter is missing.")
    for error, pattern in _INVALID_FILTER_PATTERNS.items():
        if re.search(pattern, topic_filter):
            raise ValueError(f"The topic filter {topic_filter!r} is invalid: {error}.")


def matches_filter(topic: Column, topic_filter: str) -> Column:
    """Check a topic against a valid filter. The literal prefix is pushed down to the scan."""
    filter_levels = topic_filter.split("/")
    literal_prefix = list(
        takewhile(lambda level: level not in ("+", "#"), filter_levels)
    )
    if literal_prefix == filter_levels:
        return topic == topic_filter
    # The pattern for each level includes its leading slash.
    wildcard_patterns = {"+": "/[^/]*", "#": "(/.*)?"}
    pattern = "".join(
        wildcard_patterns.get(level, "/" + re.escape(level)) for level in filter_levels
    )
    matches_prefix = (
        topic.startswith("/".join(literal_prefix))
        if literal_prefix
        else ~topic.startswith("$")
    )
    return matches_prefix & F.concat(F.lit("/"), topic).rlike(rf"(?s)\A{pattern}\z")


def get_wildcard_mask(topic_filter: Column | str) -> Column:
    """Return a filter's levels, keeping wildcards and replacing literals with null."""
    return F.transform(
        split_levels(topic_filter), lambda level: F.when(level.isin("+", "#"), level)
    )


def apply_wildcard_mask(topic: Column, mask: Column) -> Column:
    """Return the unique filter with this wildcard mask that matches the topic, or null if none.

    ``+`` matches exactly one level and ``#`` matches zero or more trailing levels. A filter
    that starts with a wildcard never matches a topic that starts with ``$``.
    """
    topic_levels = split_levels(topic)
    extra_levels = F.size(topic_levels) - F.size(mask)
    is_multi_level = F.element_at(mask, -1).eqNullSafe("#")
    matches_depth = F.when(is_multi_level, extra_levels >= -1).otherwise(
        extra_levels == 0
    )
    is_excluded = topic.startswith("$") & mask[0].isNotNull()
    masked_levels = F.zip_with(
        mask,
        F.slice(topic_levels, 1, F.size(mask)),
        lambda wildcard, level: F.coalesce(wildcard, level),
    )
    return F.when(matches_depth & ~is_excluded, F.array_join(masked_levels, "/"))
