"""Language identification with error-correcting output codes.

Each language has a codeword, and a binary classifier over character n-grams predicts each of its
bits. A text still decodes to the correct codeword if a few bits are wrong. Decoding is weighted as
in Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output
Codes", 2010.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.arrays import to_list_array, from_blobs, reduce_rows
from chronofleet.llm.text import (
    NON_LETTER_SEPARATORS,
    TokenizedTexts,
    fold_unicode,
    mix64,
    hash_ngrams,
)
from chronofleet.llm.training import fit_logistic
from chronofleet.llm.workers import MEBIBYTE, with_arrow_columns, map_chunks
from chronofleet.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_LANGUAGES = 256
_SMOOTHING = 0.01
_CHUNK_BYTES = 4 * MEBIBYTE
_COUNTS_SCHEMA = pa.schema(
    [("lang", pa.string()), ("feature", pa.int32()), ("count", pa.float64())]
)
_MARGINS_SCHEMA = pa.schema([("margins", pa.list_(pa.float64()))])
_PREDICTIONS_SCHEMA = pa.schema(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codewords`` and ``trust`` have one row per language, and ``weights`` has one per n-gram
    feature. The rows of ``calibration`` are the slope and intercept that convert a margin to log
    odds. All four have one column per bit. ``trust`` holds the decoding weights, which reflect
    how accurately each bit is predicted for each language.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability, based on the weighted loss of its codeword."""
        log_odds = margins * self.calibration[0] + self.calibration[1]
        losses = np.logaddexp(0, -log_odds) @ (self.trust * self.codewords).T
        losses += np.logaddexp(0, log_odds) @ (self.trust * ~self.codewords).T
        # Scale by 2: codewords differ in about half their bits, which all use the same evidence.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to five languages, otherwise the best of 50 random codes."""
    if num_languages <= 5:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1).astype(bool)
    balanced_splits = np.tile(
        np.arange(num_languages)[:, None] % 2 == 0,
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)

    def min_hamming_distance(code: np.ndarray) -> int:
        return (
            (code[:, None] != code).sum(axis=2)[np.triu_indices(num_languages, 1)].min()
        )

    return max(
        (rng.permuted(balanced_splits, axis=0) for _ in range(50)),
        key=min_hamming_distance,
    )


@scratch_scope()
def fit_language_model(
    docs: DataFrame, max_calibration_rows: int = 20_000
) -> LanguageModel:
    """Fit a model on rows with non-null ``text`` and ``lang``. Supports up to 256 languages.

    Each bit's classifier weights an n-gram by the log ratio of its maximum frequencies among the
    positive and negative languages. Frequencies are computed from all rows. Calibration and
    decoding weights are fitted on the ``max_calibration_rows`` distinct rows with the lowest hashes.
    """
    examples = docs.select("text", F.col("lang").cast("string")).dropna()
    languages, log_frequencies = _build_ngram_profiles(examples)
    codewords = generate_codewords(len(languages))
    weights = np.zeros((_NUM_FEATURES, codewords.shape[1]), np.float32)
    for bit, is_positive in enumerate(codewords.T):
        weights[:, bit] = log_frequencies[is_positive].max(axis=0) - log_frequencies[
            ~is_positive
        ].max(axis=0)

    margins, labels = _sample_margins(
        examples, languages, weights, max_calibration_rows
    )
    calibration = np.zeros((2, codewords.shape[1]))
    for bit, is_positive in enumerate(codewords.T):
        calibration[:, bit] = fit_logistic(
            margins[:, bit], is_positive[labels], np.array([1.0, 0.0])
        )
    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts,
        labels,
        (margins * calibration[0] + calibration[1] > 0) == codewords[labels],
    )
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codewords, weights, calibration, decoding_weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Only
    ``text`` is used, without truncation. Ties go to the language that sorts first. A text that is
    null or has no letters gets ``und`` with score 0, as does every text if the model is empty.
    All rows are kept, including duplicates, and existing output columns are overwritten.
    """

    def predict(texts: pa.Array) -> dict:
        probs = np.zeros((len(texts), len(model.languages) + 1))
        if model.languages:
            probs[:, 1:] = model.decode(_compute_margins(texts, model.weights))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        probs *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        top_two = np.sort(probs, axis=1)[:, -2:]
        return {
            "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
                probs.argmax(axis=1)
            ),
            "score": top_two[:, -1],
            "ambiguous": np.ptp(top_two, axis=1) < min_score_gap,
        }

    return with_arrow_columns(docs, predict, _PREDICTIONS_SCHEMA, portion=_CHUNK_BYTES)


def _extract_ngram_features(
    words: TokenizedTexts,
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the vocabulary's feature IDs (one array per n-gram length) and word offsets."""
    padded = pc.binary_join_element_wise(words.vocabulary, " ", "")
    content, offsets = from_blobs(padded)
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<u4")
    offsets -= np.searchsorted(np.flatnonzero(content & 0xC0 == 0x80), offsets)
    hashes = hash_ngrams(
        mix64(code_points.astype(np.uint64)), offsets, _MAX_NGRAM_LENGTH
    )
    return (
        (ngrams >> (64 - _FEATURE_BITS)).view(np.int64) for ngrams in hashes
    ), offsets


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(fold_unicode(texts), NON_LETTER_SEPARATORS)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum the n-gram weights per text and bit, and divide by the square root of the word count."""
    words = _words(texts)
    features, offsets = _extract_ngram_features(words)
    features = list(features)
    margins = np.zeros((len(texts), weights.shape[1]))
    for bit, feature_weights in enumerate(np.ascontiguousarray(weights.T)):
        word_scores = reduce_rows(
            sum(feature_weights.take(feature_ids) for feature_ids in features), offsets
        )
        margins[:, bit] = reduce_rows(word_scores.take(words.slots), words.offsets)
    return margins / np.sqrt(np.maximum(words.counts, 1))[:, None]


def _count_ngrams(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES))
    for batch in parts:
        for lang in batch["lang"].unique():
            words = _words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            features, offsets = _extract_ngram_features(words)
            occurrences = np.repeat(
                np.bincount(words.slots).astype(float), np.diff(offsets)
            )
            for feature_ids in features:
                counts[lang.as_py()] += np.bincount(
                    feature_ids, occurrences, _NUM_FEATURES
                )
            if len(counts) > _MAX_LANGUAGES:
                raise ValueError(f"There are more than {_MAX_LANGUAGES} languages.")
    for lang, feature_counts in counts.items():
        nonzero = np.flatnonzero(feature_counts)
        yield {
            "lang": pa.repeat(lang, len(nonzero)),
            "feature": nonzero,
            "count": feature_counts[nonzero],
        }


def _build_ngram_profiles(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the sorted languages and the smoothed log frequency of each feature per language."""
    counts = map_chunks(examples, _count_ngrams, _COUNTS_SCHEMA, _CHUNK_BYTES)
    counts = materialize(
        counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    distinct_langs = (
        counts.select("lang").distinct().limit(_MAX_LANGUAGES + 1).toArrow()["lang"]
    )
    if len(distinct_langs) > _MAX_LANGUAGES:
        raise ValueError(f"There are more than {_MAX_LANGUAGES} languages.")
    languages = sorted(distinct_langs.to_pylist())
    table = counts.withColumn("lang", _get_language_index(languages)).toArrow()
    frequencies = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    frequencies[table["lang"].to_numpy(), table["feature"].to_numpy()] = table[
        "count"
    ].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    return languages, np.log(frequencies + _SMOOTHING / _NUM_FEATURES)


def _get_language_index(languages: list[str]) -> Column:
    return F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1


def _sample_margins(
    examples: DataFrame, languages: list[str], weights: np.ndarray, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the margins and true language indices for a hash-based sample of rows."""
    hashed = examples.select(
        "text",
        F.xxhash64("text", "lang").alias("hash"),
        _get_language_index(languages).alias("truth"),
    ).where(F.col("truth") >= 0)
    lowest_hashes = hashed.select("hash").distinct().orderBy("hash").limit(max_rows)
    sample = hashed.where(
        F.col("hash") <= F.lit(lowest_hashes.agg(F.max("hash")).first()[0])
    )

    def score_batch(texts: pa.Array) -> dict:
        offsets = np.arange(len(texts) + 1) * weights.shape[1]
        return {
            "margins": to_list_array(_compute_margins(texts, weights).ravel(), offsets)
        }

    scored = (
        with_arrow_columns(sample, score_batch, _MARGINS_SCHEMA)
        .drop("text")
        .dropDuplicates(["hash"])
    )
    table = scored.toArrow().sort_by("hash")
    margins = (
        pc.list_flatten(table["margins"])
        .to_numpy()
        .reshape(len(table), weights.shape[1])
    )
    return margins, table["truth"].to_numpy()
