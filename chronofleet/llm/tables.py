"""Locate and read the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofleet.storage.folders import Location


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following Parquet tables, including any extra columns.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents
    - ``benchmark``: ``item_id``, ``text``
    - ``pages``: ``page_id``, ``url``, ``html``
    """
    return spark.read.parquet(table_location(spark, data_dir, name).path)
