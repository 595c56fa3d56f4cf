"""An interpretable quality classifier built from lookup tables over simple text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.additive_model import AdditiveModel, BoostingConfig
from chronofleet.llm.arrays import (
    count_pairs,
    from_blobs,
    offsets_to_row_indices,
    reduce_rows,
    mark_run_starts,
)
from chronofleet.llm.text import WHITESPACE_SEPARATORS, TokenizedTexts, hash_ngrams
from chronofleet.llm.training import labelled_sample
from chronofleet.llm.workers import with_arrow_columns
from chronofleet.storage.scratch import scratch_scope

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(
        None, f"{_PROSE_PUNCTUATION}!?".encode()
    ),
    "line_breaks": b"\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "short_words",
    "plain_words",
    "sentence_ends",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_phrases",
)
_SCORES_SCHEMA = pa.schema([("score", pa.float64())])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` on a sample of at most ``max_training_rows`` documents.

    Features are extracted from the full texts on the executors; the texts are not collected.
    Rows are deduplicated, and those without words, an id or a label are dropped. If no training
    rows remain, the model scores every text with words as 0.5.
    """
    schema = pa.schema([(name, pa.float64()) for name in FEATURES])
    with scratch_scope():
        sample = labelled_sample(docs, labels, "quality", max_training_rows)
        sample_features = with_arrow_columns(sample, text_features, schema).where(
            F.col("log_words") > 0
        )
        table = (
            sample_features.drop("text")
            .distinct()
            .orderBy("doc_id", *FEATURES)
            .limit(max_training_rows)
            .toArrow()
        )
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return AdditiveModel.fit(features, table["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text, which is never truncated. Null texts and texts without
    words score 0. All rows are kept, including duplicates; existing output columns are replaced.
    """

    def score_batch(texts: pa.Array) -> dict:
        features = text_features(texts)
        probabilities = model.chances(
            np.column_stack([features[name] for name in FEATURES])
        )
        return {"score": np.where(features["log_words"] > 0, probabilities, 0.0)}

    scored = with_arrow_columns(docs, score_batch, _SCORES_SCHEMA)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Extract ``FEATURES`` from each text. Most are fractions of its byte or word count."""
    return _extract_byte_features(texts) | _extract_word_features(
        TokenizedTexts.of(texts, WHITESPACE_SEPARATORS)
    )


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = from_blobs(texts)
    counts = np.bincount(
        offsets_to_row_indices(offsets) << 8 | content, minlength=256 * len(texts)
    )
    freqs = counts.reshape(-1, 256) / np.maximum(np.diff(offsets), 1)[:, None]
    features = {
        name: freqs[:, list(codes)].sum(1) for name, codes in _BYTE_CLASSES.items()
    }
    return features | {
        "byte_entropy": -(freqs * np.log2(np.where(freqs, freqs, 1))).sum(1)
    }


def _extract_word_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    total_words = np.maximum(words.counts, 1)
    text_indices = offsets_to_row_indices(words.offsets)

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False).take(words.slots)
        return reduce_rows(values, words.offsets) / total_words

    def fraction_matching(pattern: str) -> np.ndarray:
        return mean_per_text(pc.match_substring_regex(words.vocabulary, pattern))

    def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of each distinct value per text, and per-text offsets into the counts."""
        row_indices, _, counts = count_pairs(text_indices, values)
        return counts, np.searchsorted(row_indices, np.arange(len(words.offsets)))

    counts, offsets = count_values(words.slots)
    *_, ngram_hashes = hash_ngrams(words.hashes(), words.offsets, 4)
    distinct_ngrams = np.diff(count_values((ngram_hashes >> 33).view(np.int64))[1])
    repeats_previous = ~mark_run_starts(words.slots) & ~mark_run_starts(text_indices)
    return {
        "log_words": np.log1p(words.counts),
        "word_length": np.log1p(mean_per_text(pc.utf8_length(words.vocabulary))),
        "short_words": fraction_matching(r"^\pL{1,3}$"),
        "plain_words": fraction_matching(r"^[\pL\pM'’-]+[.,;:!?]?$"),
        "sentence_ends": mean_per_text(pc.ends_with(words.vocabulary, ".")),
        "distinct_words": np.diff(offsets) / total_words,
        "top_word": reduce_rows(counts - 1, offsets, np.maximum) / total_words,
        "doubled_words": reduce_rows(repeats_previous, words.offsets) / total_words,
        "repeated_phrases": (words.counts - distinct_ngrams) / total_words,
    }
