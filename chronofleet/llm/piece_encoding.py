"""SentencePiece encoding and decoding of whole documents.

Documents are stored as shards. The distinct words of each shard group are shuffled into buckets,
segmented once by the relational lattice, and their pieces are joined back to the shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    compress_ints,
    decompress_ints,
)
from chronofleet.llm.lattice import (
    END_OF_WORD,
    MAX_WORD_LENGTH,
    segment_words,
    unpack_words,
)
from chronofleet.llm.pieces import SPACE_MARK, PieceModel
from chronofleet.llm.shards import write_shards
from chronofleet.llm.text import hash_strings
from chronofleet.llm.workers import (
    MEBIBYTE,
    with_arrow_columns,
    map_batches,
    iter_chunk_slices,
)

# Also the number of shards per shard group, so each bucket holds about one shard's worth of words.
_NUM_BUCKETS = 256
_WORDS_PER_TASK = 75_000
_WORDS_PER_BATCH = 250_000
_SHARDS_SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("text_hashes", pa.list_(pa.int64())),
        ("word_counts", pa.binary()),
        ("slots", pa.binary()),
        ("listed_slots", pa.binary()),
        ("n_words", pa.int64()),
        ("words", pa.list_(pa.string())),
        ("overlong_words", pa.list_(pa.string())),
    ]
)
_ENCODED_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("piece_ids", pa.list_(pa.int32())),
        ("decoded", pa.string()),
    ]
)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    shard_bytes: int = 40 * MEBIBYTE,
) -> DataFrame:
    """Tokenize each row of ``docs`` and return ``doc_id``, ``piece_ids`` and ``n_pieces``.

    With ``verify``, also return the ``decoded`` text and a ``round_trip`` flag indicating whether
    it matches the input. The flag is false if the model's normalisation changed the text.

    Null text yields nulls, empty text yields no pieces, and empty input yields no rows. Rows with
    a null or duplicate ``doc_id`` are encoded normally, and extra columns are ignored. Texts may
    have any length. Unsplittable runs of over ``MAX_WORD_LENGTH`` characters, such as one repeated
    letter, are too large for the lattice and fall back to the native tokenizer.
    """
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", text_hash)
    shards = write_shards(
        texts, partial(_build_shard, model), _SHARDS_SCHEMA, shard_bytes
    )
    segmented = shards.drop("words").join(
        _segment_shard_words(shards, model).hint("merge"), "shard", "left"
    )
    encoded = map_batches(
        segmented, partial(_assemble_documents, model, verify), _ENCODED_SCHEMA
    )

    columns = {
        "piece_ids": F.col("piece_ids"),
        "n_pieces": F.size("piece_ids").cast("bigint"),
    }
    if verify:
        columns["decoded"] = F.col("decoded")
        columns["round_trip"] = F.xxhash64("decoded") == F.col("text_hash")
    has_text = F.col("text_hash").isNotNull()
    return encoded.select(
        "doc_id",
        *[F.when(has_text, expr).alias(name) for name, expr in columns.items()],
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing any existing column of that name.

    Null input yields null. Control ids are dropped, null and out-of-vocabulary ids decode as
    the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    schema = pa.schema([("text", pa.string())])
    return with_arrow_columns(
        encoded, lambda ids: {"text": model.decode(ids)}, schema, ["piece_ids"]
    )


def _build_shard(model: PieceModel, docs: pa.RecordBatch) -> dict:
    """Build a shard row with its distinct words grouped by hash bucket.

    Overlong words go into an extra bucket that stays with the shard. Each bucket's words are
    sorted for better compression and joined by a delimiter that normalisation removed from them.
    """
    words, slots, word_counts = model.split(docs["text"])
    pa.default_memory_pool().release_unused()
    slots = compress_ints(slots)
    buckets = (hash_strings(words) % _NUM_BUCKETS).astype(np.int16)
    buckets[pc.utf8_length(words).to_numpy() > MAX_WORD_LENGTH] = _NUM_BUCKETS
    offsets = lengths_to_offsets(np.bincount(buckets, minlength=_NUM_BUCKETS + 1))
    order = pc.sort_indices(words).to_numpy()
    order = order[np.argsort(buckets[order], kind="stable")]
    words_by_bucket = to_list_array(words.take(order), offsets)
    return {
        "doc_ids": docs["doc_id"].to_pylist(),
        "text_hashes": docs["text_hash"].to_pylist(),
        "word_counts": compress_ints(word_counts),
        "slots": slots,
        "listed_slots": compress_ints(order),
        "n_words": len(words),
        "words": pc.binary_join(words_by_bucket[:_NUM_BUCKETS], SPACE_MARK).to_pylist(),
        "overlong_words": words_by_bucket[_NUM_BUCKETS].as_py(),
    }


def _segment_shard_words(shards: DataFrame, model: PieceModel) -> DataFrame:
    """Return the packed ``piece_ids`` of each shard's words, in their stored order."""
    total_words = shards.agg(F.sum("n_words")).first()[0] or 0
    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(total_words / _WORDS_PER_TASK))
    index_in_group = F.col("shard") % _NUM_BUCKETS
    # Pack the shard's index in its group and the word's position in its list into one integer.
    request_id = F.col("place") * _NUM_BUCKETS + index_in_group.cast("int")
    words = (
        shards.select("shard", F.posexplode("words").alias("bucket", "words"))
        .where(F.col("words") != "")
        .withColumn(
            "task",
            F.pmod(F.hash(F.col("shard") - index_in_group), num_tasks)
            + F.col("bucket"),
        )
        .withColumn("bucket", F.col("shard") - index_in_group + F.col("bucket"))
        .repartitionById(num_tasks, "task")
        .select("*", F.posexplode(F.split("words", SPACE_MARK)).alias("place", "word"))
        .groupBy("word", "task", "bucket")
        .agg(F.collect_list(request_id).alias("requests"))
    )
    shard_id = (
        F.col("bucket")
        - F.col("bucket") % _NUM_BUCKETS
        + F.col("request") % _NUM_BUCKETS
    )

    def concat_piece_ids(sort_column: str) -> Column:
        sorted_entries = F.sort_array(
            F.collect_list(F.struct(sort_column, "piece_ids"))
        )
        return F.array_join(sorted_entries["piece_ids"], END_OF_WORD).alias("piece_ids")

    return (
        segment_words(words, model)
        .select("task", "bucket", "piece_ids", F.explode("requests").alias("request"))
        .groupBy(shard_id.alias("shard"), "task", "bucket")
        .agg(concat_piece_ids("request"))
        .repartition("shard")
        .groupBy("shard")
        .agg(concat_piece_ids("bucket"))
    )


def _assemble_documents(
    model: PieceModel, verify: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        pieces = _get_pieces_by_slot(model, shard)
        slots, word_counts = (
            decompress_ints(shard[name].as_py()) for name in ("slots", "word_counts")
        )
        offsets = lengths_to_offsets(word_counts)
        for chunk in iter_chunk_slices(word_counts, _WORDS_PER_BATCH):
            bounds = offsets[chunk.start : chunk.stop + 1]
            word_pieces = pieces.take(slots[bounds[0] : bounds[-1]])
            ids = to_list_array(
                word_pieces.values, word_pieces.offsets.to_numpy()[bounds - bounds[0]]
            )
            yield {
                "doc_id": shard["doc_ids"].values[chunk],
                "text_hash": shard["text_hashes"].values[chunk],
                "piece_ids": ids,
                "decoded": (
                    model.decode(ids) if verify else pa.nulls(len(ids), pa.string())
                ),
            }


def _get_pieces_by_slot(model: PieceModel, shard: pa.StructScalar) -> pa.ListArray:
    overlong_ids = [model.encode_word(word) for word in shard["overlong_words"].as_py()]
    packed = shard["piece_ids"].as_py()
    lattice_ids = unpack_words(packed + END_OF_WORD if packed else "")
    all_ids = pa.concat_arrays([lattice_ids, pa.array(overlong_ids, lattice_ids.type)])
    return all_ids.take(np.argsort(decompress_ints(shard["listed_slots"].as_py())))
