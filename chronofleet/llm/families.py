"""Clustering of exact and near duplicates in a training sample, so each cluster can count once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.arrays import to_blobs, from_blobs, reduce_rows
from chronofleet.llm.text import (
    PUNCTUATION_SEPARATORS,
    TokenizedTexts,
    mix64,
    hash_ngrams,
)
from chronofleet.llm.workers import with_arrow_columns

_SHINGLE_WORDS = 3
_BANDS = 20
_HASHES_PER_BAND = 4


def with_families(sample: DataFrame) -> DataFrame:
    """Add a cluster id (``family``) and a singleton flag (``is_alone``) to a ``labelled_sample``.

    Texts with the same label are linked if they share a MinHash LSH band, which is almost certain
    at a Jaccard similarity of 0.8 or more over three-word shingles. Each connected component is a
    family. The bands of every distinct text are collected to the driver, so the sample must be
    bounded.
    """
    keyed = sample.withColumn("text_key", F.xxhash64("text", "label"))
    texts = (
        with_arrow_columns(
            keyed,
            _compute_minhash_bands,
            pa.schema([("bands", pa.binary())]),
            ["text", "label"],
        )
        .groupBy("text_key", "bands")
        .count()
        .toArrow()
        .sort_by("text_key")
    )
    keys = texts["text_key"].to_numpy()
    roots = _find_band_components(
        from_blobs(texts["bands"], np.uint64)[0].reshape(-1, _BANDS)
    )
    is_duplicate = np.bincount(roots, texts["count"].to_numpy())[roots] > 1
    duplicates = pa.table(
        {"text_key": keys[is_duplicate], "family": keys[roots[is_duplicate]]}
    )
    return (
        keyed.join(
            F.broadcast(sample.sparkSession.createDataFrame(duplicates)),
            "text_key",
            "left",
        )
        .withColumn("is_alone", F.col("family").isNull())
        .withColumn("family", F.coalesce("family", "text_key"))
        .drop("text_key")
    )


def _compute_minhash_bands(texts: pa.Array, labels: pa.Array) -> dict:
    words = TokenizedTexts.of(texts, PUNCTUATION_SEPARATORS)
    *_, shingles = hash_ngrams(words.hashes(), words.offsets, _SHINGLE_WORDS)
    bands = np.zeros((len(texts), _BANDS), np.uint64)
    bands[labels.to_numpy(zero_copy_only=False)] = 1
    multipliers = mix64(np.arange(_BANDS * _HASHES_PER_BAND, dtype=np.uint64) + 1) | 1
    for i, multiplier in enumerate(multipliers):
        minhashes = reduce_rows(
            shingles * multiplier, words.offsets, np.minimum, np.uint64
        )
        bands[:, i % _BANDS] = mix64(bands[:, i % _BANDS] + minhashes)
    return {"bands": to_blobs(bands, np.arange(len(texts) + 1))}


def _find_band_components(bands: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component; equal bands link rows."""
    buckets_by_band = [np.unique(band, return_inverse=True)[1] for band in bands.T]
    roots = np.arange(len(bands))
    while True:
        prev_roots = roots.copy()
        for buckets in buckets_by_band:
            min_roots = np.full(len(bands), len(bands))
            np.minimum.at(min_roots, buckets, prev_roots)
            np.minimum.at(roots, prev_roots, min_roots[buckets])
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        if np.array_equal(roots, prev_roots):
            return roots
