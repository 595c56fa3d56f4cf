"""Helpers for comparing job results with each other and with their equivalent SQL."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chronofleet.jobs.equivalent_sql import prepend_ctes, load_equivalent_sql

STATEMENTS = load_equivalent_sql()


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in to_normalized_arrow(result).columns])
    )


def query_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    """Return the rows of a test query, which may reference the library's shared CTEs."""
    return collect_rows(run_sql(prepend_ctes(statement), data_dir))


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, ignoring order but counting duplicates."""
    actual_counts = Counter(collect_rows(result))
    expected_counts = Counter(expected)
    missing = expected_counts - actual_counts
    extra = actual_counts - expected_counts
    assert not missing and not extra, (
        f"{missing.total()} rows missing, such as {list(missing)[:3]}; "
        f"{extra.total()} rows too many, such as {list(extra)[:3]}"
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same schema and rows as the job's equivalent SQL."""
    actual = to_normalized_arrow(result)
    expected = to_normalized_arrow(run_sql(STATEMENTS[job_name], data_dir))
    assert actual.schema == expected.schema, f"{actual.schema} is not {expected.schema}"
    assert_rows_equal(actual, collect_rows(expected))
