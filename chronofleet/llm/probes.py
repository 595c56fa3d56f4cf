"""Jaccard similarity settings and prefix filtering on rare shingles to find all matching pairs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    compress_ints,
    concat_ranges,
    decompress_ints,
)
from chronofleet.llm.incidence import IncidenceMatrix
from chronofleet.llm.rows import row_key
from chronofleet.llm.shards import write_shards, map_shards_with_totals
from chronofleet.llm.workers import MEBIBYTE

_SHARDS_SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("text_hashes", pa.list_(pa.int64())),
        ("digests", pa.list_(pa.binary())),
        ("sizes", pa.binary()),
        ("slots", pa.binary()),
        ("keys", pa.binary()),
        ("n_keys", pa.int64()),
    ]
)
_PROBES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("digest", pa.binary()),
        ("n_shingles", pa.int64()),
        ("probes", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle ``width`` in words and the Jaccard ``threshold`` at which documents match."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0, up to 1."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, intersection, union):
        """Check ``intersection / union >= threshold`` for integer arrays or columns."""
        return intersection * self.ratio.denominator >= union * self.ratio.numerator

    @property
    def _sketch_share(self) -> Fraction:
        return min(max(3 * (1 - self.ratio), Fraction(1, 10)), Fraction(1))

    def sketch_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's bottom-k sketch size. Only sketch hashes are counted corpus-wide."""
        return _multiply_ceil(sizes, self._sketch_share)

    def probe_counts(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of each sketch's rarest shingles must be probed to find every match.

        Matching sets overlap by at least ``threshold`` times the larger size. Of that overlap,
        each sketch omits at most ``1 - _sketch_share`` times its set's size, always the highest
        hashes. The rest is in both sketches, and its rarest shingle must fall within this prefix.
        """
        return (
            self.sketch_sizes(sizes)
            - _multiply_ceil(sizes, self.ratio - 1 + self._sketch_share)
            + 1
        )


def _multiply_ceil(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Multiply ``sizes`` by ``fraction`` and round up."""
    return -(-sizes.astype(np.int64) * fraction.numerator // fraction.denominator)


def with_probes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``row`` id, shingle set ``digest`` and size, and ``probes``.

    Probes that occur in no other document's sketch are dropped.
    """

    def build_shard(docs: pa.RecordBatch) -> dict:
        sets = IncidenceMatrix.of(docs["text"], similarity.width)
        sketches = sets.shingles[
            concat_ranges(sets.offsets[:-1], similarity.sketch_sizes(sets.sizes))
        ]
        keys, slots = np.unique(sketches, return_inverse=True)
        return {
            "doc_ids": docs["doc_id"].to_pylist(),
            "text_hashes": docs["text_hash"].to_pylist(),
            "digests": [
                hashlib.blake2b(row, digest_size=16).digest() for row in sets.rows()
            ],
            "sizes": compress_ints(sets.sizes),
            "slots": compress_ints(slots),
            "keys": keys.tobytes(),
            "n_keys": len(keys),
        }

    def count_shingles(shard: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(shard["keys"], np.uint64), np.bincount(
            decompress_ints(shard["slots"])
        )

    def select_probes(shard: dict, frequencies: np.ndarray) -> Iterator[dict]:
        sizes = decompress_ints(shard["sizes"])
        slots = decompress_ints(shard["slots"])
        offsets = lengths_to_offsets(similarity.sketch_sizes(sizes))
        # Slots are in hash order, so every shard breaks frequency ties the same way.
        sort_keys = np.minimum(frequencies, 1 << 30)[slots] << 32 | slots
        for sketch in np.split(sort_keys, offsets[1:-1]):
            sketch.sort()
        counts = similarity.probe_counts(sizes)
        counts[sizes == 0] = 0
        probes = sort_keys[concat_ranges(offsets[:-1], counts)]
        shared_indices = np.flatnonzero(probes >> 32 > 1)
        hashes = np.frombuffer(shard["keys"], np.int64)[
            probes[shared_indices] & 0xFFFFFFFF
        ]
        yield {
            "doc_id": shard["doc_ids"],
            "text_hash": shard["text_hashes"],
            "digest": shard["digests"],
            "n_shingles": sizes,
            "probes": to_list_array(
                hashes, np.searchsorted(shared_indices, lengths_to_offsets(counts))
            ),
        }

    keyed_texts = texts.select(
        "doc_id", row_key()["text_hash"].alias("text_hash"), "text"
    )
    shards = write_shards(keyed_texts, build_shard, _SHARDS_SCHEMA, 6 * MEBIBYTE)
    key_count = shards.agg(F.sum("n_keys")).first()[0] or 0
    doc_probes = map_shards_with_totals(
        shards, count_shingles, select_probes, _PROBES_SCHEMA, key_count
    )
    return doc_probes.withColumn("row", F.monotonically_increasing_id())
