"""Run user SQL against batch or streaming DataFrames registered as temporary views."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame

_views_lock = threading.Lock()


def sql_with_views(views: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register the views and resolve the statement, locking so no other job can replace them."""
    with _views_lock:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return df.sparkSession.sql(statement)
