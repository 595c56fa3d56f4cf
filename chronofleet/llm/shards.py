"""Corpus-wide lookups that avoid shuffling the documents.

Joining every word or n-gram of a corpus to a table would shuffle several times the corpus size
and cause skew on hot keys. Instead, adjacent documents are stored together as a *shard*: one
dictionary-encoded row with their distinct keys and each occurrence's index (slot) into those keys.
Only the distinct keys are shuffled, so a hot key costs one entry per shard. Responses are
returned in slot order and therefore do not need to include the keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from chronofleet.llm.arrays import (
    to_blobs,
    encode_varints,
    from_blobs,
    decode_varints,
    reduce_rows,
    mark_run_starts,
)
from chronofleet.llm.workers import batches_of, map_batches, map_chunks
from chronofleet.session import get_shuffle_partitions
from chronofleet.storage.scratch import materialize_bucketed

_KEYS_PER_RANGE = 1_000_000
_ROUTING_FIELDS = [("shard", pa.int64()), ("key_range", pa.int32())]
_REQUESTS_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("keys", pa.binary()), ("counts", pa.binary())]
)
_RESPONSES_SCHEMA = pa.schema([*_ROUTING_FIELDS, ("totals", pa.binary())])


def write_shards(
    docs: DataFrame,
    build_shard: Callable[[pa.RecordBatch], dict],
    schema: pa.Schema,
    shard_bytes: int,
) -> DataFrame:
    """Split documents into shards and write one row per ``shard``, built by ``build_shard``.

    The rows are materialized in shared storage, so shards stay the same if executors are lost.
    """

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        for chunk_index, chunk in enumerate(chunks):
            row = {"shard": chunk_index << 32 | partition_id, **build_shard(chunk)}
            yield {name: [value] for name, value in row.items()}

    shard_schema = schema.insert(0, pa.field("shard", pa.int64()))
    with batches_of(max(shard_bytes // 5, 1), docs.sparkSession):
        return materialize_bucketed(
            map_chunks(docs, process_partition, shard_schema, shard_bytes), "shard"
        )


def map_shards_with_responses(
    shards: DataFrame,
    responses: DataFrame,
    map_shard: Callable[[dict, pa.Table], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup each shard with its ``responses`` and apply ``map_shard`` to produce output rows."""

    def process_cogroup(shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
        batches = map_shard(shard.to_pylist()[0], shard_responses)
        return pa.Table.from_batches(
            [pa.record_batch(batch, schema) for batch in batches], schema
        )

    cogrouped = shards.groupBy("shard").cogroup(responses.groupBy("shard"))
    return cogrouped.applyInArrow(process_cogroup, from_arrow_schema(schema))


def map_shards_with_totals(
    shards: DataFrame,
    count_keys: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    map_shard: Callable[[dict, np.ndarray], Iterator[dict]],
    schema: pa.Schema,
    max_keys: int,
) -> DataFrame:
    """Sum counts by key across all shards, then map each shard with the totals for its keys.

    ``count_keys`` returns a shard's distinct 64-bit hashes in ascending order, with one or more
    counts for each. ``map_shard`` receives the flattened totals in the same order. ``max_keys`` is
    an upper bound on the combined key count of all shards and determines the number of key ranges.
    """
    num_partitions = get_shuffle_partitions(shards.sparkSession)
    num_ranges = num_partitions * max(
        math.ceil(max_keys / _KEYS_PER_RANGE / num_partitions), 1
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in iter_rows(batches):
            keys, counts = count_keys(shard)
            key_ranges = ((keys >> 32) * num_ranges >> 32).view(np.int64)
            range_starts = np.flatnonzero(mark_run_starts(key_ranges))
            offsets = np.append(range_starts, len(keys))
            yield {
                "shard": np.full(len(range_starts), shard["shard"]),
                "key_range": key_ranges[range_starts],
                "keys": to_blobs(keys, offsets),
                "counts": encode_varints(counts, offsets),
            }

    def apply_totals(shard: dict, responses: pa.Table) -> Iterator[dict]:
        return map_shard(
            shard, decode_varints(responses.sort_by("key_range")["totals"])
        )

    requests = map_batches(shards, build_requests, _REQUESTS_SCHEMA).repartitionById(
        num_partitions, "key_range"
    )
    responses = requests.groupBy("key_range").applyInArrow(
        _sum_counts, from_arrow_schema(_RESPONSES_SCHEMA)
    )
    return map_shards_with_responses(shards, responses, apply_totals, schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because rows can be large."""
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def _sum_counts(requests: pa.Table) -> pa.Table:
    keys, offsets = from_blobs(requests["keys"], np.uint64)
    counts = decode_varints(requests["counts"]).reshape(len(keys), -1)
    order = np.argsort(keys)
    run_offsets = np.append(np.flatnonzero(mark_run_starts(keys[order])), len(keys))
    sums = reduce_rows(counts.take(order, axis=0), run_offsets, dtype=np.int64)
    totals = np.empty(counts.shape, np.int64)
    totals[order] = np.repeat(sums, np.diff(run_offsets), axis=0)
    routing_columns = requests["shard"], requests["key_range"]
    return pa.table(
        [*routing_columns, encode_varints(totals, offsets)], _RESPONSES_SCHEMA
    )
