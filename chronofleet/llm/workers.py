"""Helpers for running Arrow functions on executors over memory-bounded chunks of text."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chronofleet.llm.arrays import lengths_to_offsets
from chronofleet.storage.folders import get_shared_root

MEBIBYTE = 1 << 20
CHUNK_BYTES = 2 * MEBIBYTE

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipped_contexts_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so executors do not need it installed."""
    with _shipped_contexts_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        location = get_shared_root(spark) / f"library-{uuid.uuid4().hex}.zip"
        location.write_bytes(buffer.getvalue())
        file_system, path = location.hadoop()
        file_system.deleteOnExit(path)
        spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
        _shipped_contexts.add(spark.sparkContext)


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split on row boundaries into balanced chunks with a total size of up to about ``limit``."""
    offsets = lengths_to_offsets(sizes)
    target_offsets = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)[1:-1]
    boundaries = np.unique(
        [0, *np.searchsorted(offsets, target_offsets), len(sizes)]
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def _get_value_sizes(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def _sanitize_utf8_text() -> Column:
    """Replace invalid UTF-8 in ``text``, which Spark allows but Arrow does not."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., dict],
    schema: pa.Schema,
    input_cols: Iterable[str] = ("text",),
    portion: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF.

    ``func`` receives ``input_cols`` as Arrow arrays, chunked by the size of the first column,
    and returns one array per output column. No other columns are serialized to Python.
    """
    ship_library(df.sparkSession)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(func(*[column[chunk] for column in columns]), schema)
            for chunk in iter_chunk_slices(_get_value_sizes(columns[0]), portion)
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on it.
    udf = F.arrow_udf(process_batch, from_arrow_schema(schema)).asNondeterministic()
    temp_col = get_temp_column_name(df)
    fields = {name: F.col(temp_col)[name] for name in schema.names}
    input_cols = [
        _sanitize_utf8_text() if name == "text" else name for name in input_cols
    ]
    return df.withColumn(temp_col, udf(*input_cols)).withColumns(fields).drop(temp_col)


def map_chunks(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
    portion: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each partition to any number of rows, passing ``func`` chunks sized by ``text``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return func(
            batch[chunk]
            for batch in _coalesce_batches(portion * 3 // 4, batches)
            for chunk in iter_chunk_slices(_get_value_sizes(batch["text"]), portion)
        )

    return map_batches(
        docs.withColumn("text", _sanitize_utf8_text()), process_partition, schema
    )


def _coalesce_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, since Spark caps their row count even when texts are short."""
    buffer = []

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
        buffer.clear()
        return combined

    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= size:
            yield flush()
    if buffer:
        yield flush()


@contextmanager
def batches_of(size: int, spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``size`` bytes, unless the session already sets a limit.

    The JVM keeps two off-heap copies of each batch, which count against executor memory overhead.
    """
    was_unset = spark.conf.get(_BATCH_BYTES_CONF, None) is None
    if was_unset:
        spark.conf.set(_BATCH_BYTES_CONF, size)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_CONF)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of arrays matching ``schema``."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (pa.record_batch(columns, schema) for columns in func(batches))
        # Workers are reused and would otherwise retain peak memory that JVM stages need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_working"
    while name in {column.lower() for column in df.columns}:
        name += "_"
    return name
