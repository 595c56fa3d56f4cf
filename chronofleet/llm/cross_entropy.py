"""Document scoring by the cross-entropy difference between a target and a background model.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data", 2010.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    compress_ints,
    reduce_rows,
    mark_run_starts,
    decompress_ints,
)
from chronofleet.llm.shards import write_shards, map_shards_with_totals
from chronofleet.llm.text import (
    PUNCTUATION_SEPARATORS,
    TokenizedTexts,
    fold_unicode,
    hash_strings,
    mix64,
    hash_ngrams,
)
from chronofleet.llm.workers import MEBIBYTE, iter_chunk_slices
from chronofleet.storage.scratch import materialize

_UNKNOWN_WORD, _END_OF_TEXT = mix64(np.array([1, 2], np.uint64))
_TOKENS_PER_CHUNK = 200_000
_SHARDS_SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("is_target", pa.list_(pa.bool_())),
        ("word_counts", pa.binary()),
        ("slots", pa.binary()),
        ("words", pa.binary()),
        ("n_texts", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
    ]
)
_VOCABULARY_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("is_known", pa.binary()), ("share", pa.float64())]
)
_SCORES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("target_loss", pa.float64()),
        ("background_loss", pa.float64()),
    ]
)


@dataclass(frozen=True)
class NgramConfig:
    """Settings shared by the target and background n-gram models.

    The vocabulary contains the words that occur at least ``min_target_count`` times in the target.
    Each order's estimate is smoothed towards the next lower one by ``prior_weight`` pseudo-counts.
    """

    order: int = 2
    min_target_count: int = 2
    prior_weight: float = 1000.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.min_target_count < 1 or self.prior_weight <= 0:
            raise ValueError(
                "The order, the least count and the prior weight must be positive."
            )


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus sizes. Like all counts here, ``texts`` and ``tokens`` hold (target, background)."""

    vocabulary: int
    texts: np.ndarray
    tokens: np.ndarray


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    settings: NgramConfig = NgramConfig(),
    shard_bytes: int = 12 * MEBIBYTE,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    The target model counts n-grams in the rows where ``is_target`` is true, and the background
    model in all rows, without pruning. Losses are mean bits per token. ``score`` is the target
    loss minus the background loss, so lower means more similar to the target. Scoring is
    leave-one-out: a row's own n-grams are subtracted from both models to prevent memorisation.

    Tokens are the lower-cased words plus an end-of-text token; out-of-vocabulary words map to one
    unknown token. Null text is treated as empty and has only the end-of-text token. A null
    ``is_target`` is treated as false; with no target rows, the vocabulary is empty. Duplicate
    rows are counted and returned once per occurrence, null ids are kept, extra columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.coalesce(is_target, F.lit(False)).alias("target"),
    )
    shards = write_shards(texts, _build_shard, _SHARDS_SCHEMA, shard_bytes)
    sums = [
        F.sum(F.col(name)[model])
        for name in ("n_texts", "n_tokens")
        for model in (0, 1)
    ]
    n_texts, n_tokens = np.reshape(
        [total or 0 for total in shards.agg(*sums).first()], (2, 2)
    )
    total_tokens = int(n_tokens[1])

    select_vocab = partial(_select_vocabulary, settings)
    vocabulary = materialize(
        map_shards_with_totals(
            shards, _count_words, select_vocab, _VOCABULARY_SCHEMA, total_tokens
        )
    )
    n_known_words = round(vocabulary.agg(F.sum("share")).first()[0] or 0)
    scores = map_shards_with_totals(
        shards.join(vocabulary.hint("merge"), "shard"),
        partial(_count_ngrams, settings),
        partial(
            _score_shard, settings, _CorpusStats(n_known_words + 2, n_texts, n_tokens)
        ),
        _SCORES_SCHEMA,
        total_tokens * settings.order,
    )
    return scores.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _build_shard(docs: pa.RecordBatch) -> dict:
    words = TokenizedTexts.of(fold_unicode(docs["text"]), PUNCTUATION_SEPARATORS)
    is_target = docs["target"].to_numpy(zero_copy_only=False)
    token_counts = words.counts + 1
    return {
        "doc_ids": docs["doc_id"].to_pylist(),
        "is_target": is_target,
        "word_counts": compress_ints(words.counts),
        "slots": compress_ints(words.slots),
        "words": hash_strings(words.vocabulary).tobytes(),
        "n_texts": [is_target.sum(), len(docs)],
        "n_tokens": [token_counts[is_target].sum(), token_counts.sum()],
    }


def _count_keys(
    background: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of ``background`` and their (target, background) counts."""
    keys, counts = np.unique(background, return_counts=True)
    target_keys, target_counts = np.unique(target, return_counts=True)
    pairs = np.zeros((len(keys), 2), np.int32)
    pairs[np.searchsorted(keys, target_keys), 0] = target_counts
    pairs[:, 1] = counts
    return keys, pairs


def _count_words(shard: dict) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(shard["words"], np.uint64).take(
        decompress_ints(shard["slots"])
    )
    return _count_keys(
        words,
        words[np.repeat(shard["is_target"], decompress_ints(shard["word_counts"]))],
    )


def _select_vocabulary(
    settings: NgramConfig, shard: dict, totals: np.ndarray
) -> Iterator[dict]:
    """Flag a shard's in-vocabulary words. Across shards, ``share`` sums to the vocabulary size."""
    words = np.frombuffer(shard["words"], np.uint64)
    word_ids = decompress_ints(shard["slots"])
    target_counts, background_counts = totals.reshape(-1, 2)[
        np.argsort(np.argsort(words))
    ].T
    is_known = target_counts >= settings.min_target_count
    share = (np.bincount(word_ids) / background_counts)[is_known].sum()
    yield {
        "shard": [shard["shard"]],
        "is_known": [is_known.tobytes()],
        "share": [share],
    }


def _get_shard_tokens(shard: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's hashed tokens and the offsets of its texts."""
    is_known = np.frombuffer(shard["is_known"], bool)
    words = np.where(is_known, np.frombuffer(shard["words"], np.uint64), _UNKNOWN_WORD)
    counts = decompress_ints(shard["word_counts"])
    tokens = np.insert(
        words.take(decompress_ints(shard["slots"])), np.cumsum(counts), _END_OF_TEXT
    )
    return tokens, lengths_to_offsets(counts + 1)


def _count_ngrams(settings: NgramConfig, shard: dict) -> tuple[np.ndarray, np.ndarray]:
    tokens, offsets = _get_shard_tokens(shard)
    ngrams = np.array(list(hash_ngrams(tokens, offsets, settings.order)))
    return _count_keys(
        ngrams, ngrams.compress(np.repeat(shard["is_target"], np.diff(offsets)), axis=1)
    )


def _score_shard(
    settings: NgramConfig, sizes: _CorpusStats, shard: dict, totals: np.ndarray
) -> Iterator[dict]:
    tokens, offsets = _get_shard_tokens(shard)
    ngrams = np.array(list(hash_ngrams(tokens, offsets, settings.order)))
    keys = np.sort(ngrams, axis=None)
    keys = keys[mark_run_starts(keys)]
    for chunk in iter_chunk_slices(np.diff(offsets), _TOKENS_PER_CHUNK):
        bounds = offsets[chunk.start : chunk.stop + 1]
        chunk_offsets = bounds - bounds[0]
        lookups = [
            _look_up_ngrams(hashes, chunk_offsets, keys)
            for hashes in ngrams[:, bounds[0] : bounds[-1]]
        ]
        scores = {"doc_id": shard["doc_ids"][chunk], "n_tokens": np.diff(chunk_offsets)}
        for model, name in enumerate(("target_loss", "background_loss")):
            text_in_model = np.logical_or(shard["is_target"][chunk], model)
            token_in_model = np.repeat(text_in_model, np.diff(chunk_offsets))
            probs = _compute_token_probabilities(
                [
                    totals[2 * indices + model] - own_counts * token_in_model
                    for indices, own_counts in lookups
                ],
                chunk_offsets,
                sizes.tokens[model] - text_in_model * np.diff(chunk_offsets),
                sizes.texts[model] - text_in_model,
                1 / sizes.vocabulary,
                settings.prior_weight,
            )
            scores[name] = -reduce_rows(np.log2(probs), chunk_offsets) / np.diff(
                chunk_offsets
            )
        yield scores


def _look_up_ngrams(
    ngrams: np.ndarray, offsets: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each n-gram's index in ``keys`` and its count within its own text."""
    order = np.argsort(ngrams)
    indices = np.empty(len(ngrams), np.int64)
    indices[order] = np.searchsorted(keys, ngrams[order])
    order = np.sort(indices << 32 | np.arange(len(ngrams))) & 0xFFFFFFFF
    run_starts = np.flatnonzero(
        mark_run_starts(indices[order])
        | mark_run_starts(offsets_to_row_indices(offsets)[order])
    )
    run_lengths = np.diff(run_starts, append=len(ngrams))
    own_counts = np.empty(len(ngrams), np.int64)
    own_counts[order] = np.repeat(run_lengths, run_lengths)
    return indices, own_counts


def _compute_token_probabilities(
    counts_by_order: list[np.ndarray],
    offsets: np.ndarray,
    n_tokens: np.ndarray,
    n_texts: np.ndarray,
    uniform_prob: float,
    prior_weight: float,
) -> np.ndarray:
    """Return each token's Dirichlet-smoothed probability. Corpus totals are passed per text.

    An n-gram's context is the (n-1)-gram ending at the previous token, or the start of the text.
    """
    probs = uniform_prob
    context_counts = np.repeat(n_tokens, np.diff(offsets))
    for counts in counts_by_order:
        probs = (counts + prior_weight * probs) / (context_counts + prior_weight)
        context_counts = np.roll(counts, 1)
        context_counts[offsets[:-1]] = n_texts
    return probs
