"""Detection and removal of benchmark contamination in training documents.

Each task builds an FM-index per shard of its documents and searches it for the benchmark's
phrases, so the corpus is read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chronofleet.llm.arrays import (
    to_list_array,
    count_pairs,
    from_blobs,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
)
from chronofleet.llm.fm_index import FmIndex
from chronofleet.llm.rows import exclude_rows_by_key, row_key
from chronofleet.llm.text import PUNCTUATION_SEPARATORS, TokenizedTexts
from chronofleet.llm.workers import MEBIBYTE, with_arrow_columns, get_temp_column_name
from chronofleet.storage.scratch import materialize

# FM-index symbols: 0 terminates the shard, 1 terminates a document, and word ids start at 2.
_END_OF_TEXT, _FIRST_WORD = 1, 2
_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "n_words", "start", "end")]
)
_CONTAMINATION_COLUMNS = ("n_words", "n_hit", "spans", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 3 * MEBIBYTE,
    block_bytes: int = 16 * MEBIBYTE,
) -> DataFrame:
    """Annotate each text with its overlap with the ``benchmark`` items (``item_id``, ``text``).

    Words are split on non-alphanumeric ASCII characters, and A-Z are lower-cased. A phrase is
    any ``window`` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it lies within an occurrence of a phrase. The added columns are:

    - ``n_words`` and ``n_hit``;
    - ``spans``: each run of hits, with its ``first_word``, ``n_words``, and the character
      offsets ``start`` and ``end``; all positions are zero-based;
    - ``item_ids``: the distinct, sorted ids of the items with a phrase in the text.

    Null texts have no words, and items without words have no phrases. An item with a null id
    produces hits but is not listed. All rows are kept, including duplicates and rows with nulls
    in other columns. Texts are never split, and existing columns with these names are replaced.
    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass over the
    documents per block.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    annotated = docs.withColumns(
        {
            "spans": F.array().cast(from_arrow_type(pa.list_(_SPAN_TYPE))),
            "item_ids": F.array().cast(f"array<{dict(benchmark.dtypes)['item_id']}>"),
        }
    )
    broadcast = None
    for block in _split_benchmark(benchmark, block_bytes):
        if broadcast is not None:
            annotated = materialize(annotated)
            broadcast.destroy()
        phrases = _Phrases.of(block.toArrow(), window)
        broadcast = docs.sparkSession.sparkContext.broadcast(phrases)
        annotated = _search_block(
            annotated, broadcast, phrases.item_ids.type, shard_bytes
        )
    return annotated.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    updates: dict[str, Column] | None = None,
) -> DataFrame:
    """Return ``docs`` with the spans found by ``find_contamination`` removed from their texts.

    If the remaining text forms a new benchmark phrase, that is removed too, with another pass over
    only those documents, until no match remains. A document is dropped only if this removes all
    its words. ``updates`` sets other columns of the modified documents, such as their length.
    Documents without hits, including null texts, are unchanged.
    """
    keyed = docs.select(F.struct("*").alias("row"), "text", row_key().alias("row_key"))
    annotated = find_contamination(keyed, benchmark, window).where(F.col("n_hit") > 0)
    pending = materialize(
        annotated.select("row", "row_key", _remove_spans().alias("text"))
    )
    clean_docs = exclude_rows_by_key(docs, pending)
    while not pending.isEmpty():
        annotated = find_contamination(pending, benchmark, window).where(
            F.col("n_words") > 0
        )
        rescanned = materialize(
            annotated.select("row", "n_hit", _remove_spans().alias("text"))
        )
        decontaminated = (
            rescanned.where(F.col("n_hit") == 0)
            .select(F.col("row").withField("text", F.col("text")).alias("row"))
            .select("row.*")
        )
        clean_docs = clean_docs.union(decontaminated.withColumns(updates or {}))
        pending = rescanned.where(F.col("n_hit") > 0)
    return clean_docs


def _remove_spans() -> Column:
    """Remove ``spans`` from ``text``. Offsets assume invalid UTF-8 is replaced, as in the search."""
    text = F.make_valid_utf8("text")
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length(text))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.array_join(segments, "")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    items = benchmark.select("item_id", "text").where(F.col("text") != "").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    return (
        items.where(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == i)
        for i in range(n_blocks)
    )


@dataclass(frozen=True)
class _Phrases:
    """Benchmark phrases: ``i`` spans ``lengths[i]`` words from ``starts[i]``, in ``items[i]``."""

    vocabulary: pa.Array
    slots: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> _Phrases:
        words = TokenizedTexts.of(benchmark["text"], PUNCTUATION_SEPARATORS)
        lengths = np.minimum(words.counts, window)
        phrases_per_item = np.where(lengths, words.counts - lengths + 1, 0)
        items = offsets_to_row_indices(lengths_to_offsets(phrases_per_item)).astype(
            np.int32
        )
        starts = concat_ranges(words.offsets[:-1], phrases_per_item).astype(np.int32)
        ids = benchmark["item_id"].combine_chunks()
        return cls(
            words.vocabulary,
            words.slots,
            starts,
            lengths.astype(np.int32)[items],
            items,
            ids,
        )

    def search(self, index: FmIndex, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the matching phrases, each with its first FM-index row and occurrence count."""
        word_ids = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.slots]
        )
        oov_cumsum = lengths_to_offsets(word_ids < 0)
        phrases = np.flatnonzero(
            oov_cumsum[self.starts] == oov_cumsum[self.starts + self.lengths]
        )
        rows, counts = index.search(
            word_ids + _FIRST_WORD, self.starts[phrases], self.lengths[phrases]
        )
        return phrases[counts > 0], rows[counts > 0], counts[counts > 0]


def _search_block(
    docs: DataFrame, broadcast: Broadcast, id_type: pa.DataType, shard_bytes: int
) -> DataFrame:
    """Merge one block's matches into the ``spans`` and ``item_ids`` from previous blocks."""
    types = pa.int64(), pa.int64(), pa.list_(_SPAN_TYPE), pa.list_(id_type)
    prev_ids_col = get_temp_column_name(docs)
    annotated = with_arrow_columns(
        docs.withColumnRenamed("item_ids", prev_ids_col),
        lambda texts, spans: _search_shard(texts, spans, broadcast.value),
        pa.schema(zip(_CONTAMINATION_COLUMNS, types)),
        ["text", "spans"],
        shard_bytes,
    )
    return annotated.withColumn("item_ids", F.concat(prev_ids_col, "item_ids")).drop(
        prev_ids_col
    )


def _search_shard(texts: pa.Array, prev_spans: pa.ListArray, phrases: _Phrases) -> dict:
    words = TokenizedTexts.of(texts, PUNCTUATION_SEPARATORS)
    index = FmIndex(
        np.insert(words.slots + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)
    )
    matched_phrases, rows, counts = phrases.search(index, words.vocabulary)

    # Identical phrases have the same rows and length. Deduplicate them to locate each match once.
    lengths = phrases.lengths[matched_phrases]
    _, matches, phrase_to_match = np.unique(
        rows << 32 | lengths, return_index=True, return_inverse=True
    )
    positions = index.locate(concat_ranges(rows[matches], counts[matches]))
    match_idx = offsets_to_row_indices(lengths_to_offsets(counts[matches]))
    text_idx = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )

    prev_flat = prev_spans.flatten()
    prev_text_idx = offsets_to_row_indices(
        lengths_to_offsets(prev_spans.value_lengths().to_numpy())
    )
    is_hit = _build_coverage_mask(
        np.append(
            positions - text_idx,
            words.offsets[prev_text_idx] + prev_flat.field("first_word"),
        ),
        np.append(lengths[matches][match_idx], prev_flat.field("n_words")),
        len(words.slots),
    )
    item_text_idx, items = _get_text_item_pairs(
        text_idx, match_idx, phrase_to_match, phrases.items[matched_phrases]
    )
    item_offsets = np.searchsorted(item_text_idx, np.arange(len(words.offsets)))
    return {
        "n_words": words.counts,
        "n_hit": reduce_rows(is_hit, words.offsets, dtype=np.int64),
        "spans": _merge_hit_spans(texts, words, is_hit),
        "item_ids": to_list_array(phrases.item_ids.take(items), item_offsets),
    }


def _build_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the positions covered by at least one interval."""
    n_starts, n_ends = (
        np.bincount(pos, minlength=size + 1) for pos in (starts, starts + lengths)
    )
    return np.cumsum(n_starts - n_ends)[:size] > 0


def _get_text_item_pairs(
    text_idx: np.ndarray,
    match_idx: np.ndarray,
    phrase_to_match: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, item) pairs that share a match."""
    texts, matches, _ = count_pairs(text_idx, match_idx)
    item_matches, items, _ = count_pairs(phrase_to_match, items)
    starts = np.searchsorted(item_matches, matches)
    counts = np.searchsorted(item_matches, matches, "right") - starts
    return count_pairs(np.repeat(texts, counts), items[concat_ranges(starts, counts)])[
        :2
    ]


def _merge_hit_spans(
    texts: pa.Array, words: TokenizedTexts, is_hit: np.ndarray
) -> pa.ListArray:
    """Merge adjacent hits within each text into spans."""
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[1:] & is_hit[:-1]
    continues_span[words.offsets] = False
    first_words = np.flatnonzero(is_hit & ~continues_span[:-1])
    last_words = np.flatnonzero(is_hit & ~continues_span[1:])
    offsets = np.searchsorted(first_words, words.offsets)
    text_idx = offsets_to_row_indices(offsets)
    text_bytes, byte_offsets = from_blobs(texts)
    utf8_continuations = np.flatnonzero(text_bytes & 0xC0 == 0x80)

    def to_char_positions(byte_positions: np.ndarray) -> np.ndarray:
        return byte_positions - np.searchsorted(utf8_continuations, byte_positions)

    text_starts = to_char_positions(byte_offsets[text_idx])
    fields = (
        first_words - words.offsets[text_idx],
        last_words - first_words + 1,
        to_char_positions(words.starts[first_words]) - text_starts,
        to_char_positions(words.ends[last_words]) - text_starts,
    )
    spans = pa.StructArray.from_arrays(
        [f.astype(np.int32) for f in fields], type=_SPAN_TYPE
    )
    return to_list_array(spans, offsets)
