"""I-Match fingerprints implemented with native Spark expressions.

Very common terms say little about a document, and very rare ones are often noise. I-Match hashes
the sorted set of mid-frequency terms, so edits to any other terms leave the hash unchanged.
Additional hashes over random subsets of that lexicon are robust to edits outside each subset
(Kołcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection
via Lexicon Randomization", 2004). A large cluster of near-duplicates makes all its terms common,
so texts with few mid-frequency terms also use the common ones as a secondary lexicon.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.columns import evaluate_once
from chronofleet.operators.skew import GridSalting
from chronofleet.session import get_broadcast_row_threshold
from chronofleet.storage.scratch import materialize

# Number of times the lexicon is halved for each hash. Sparse subsets tolerate heavier edits,
# and long documents need them in order to have any subset with few terms.
HALVINGS = (
    0,
    1,
    1,
    2,
    2,
    2,
    *[halvings for halvings in range(3, 11) for _ in range(6)],
)
# Sparse subsets are sampled from a pool that is this many halvings denser, not from all terms.
_POOL_HALVINGS = 3
# Common terms are used only if their ratio to in-band terms exceeds the first value and their
# count reaches the second, so that unrelated texts are unlikely to have the same set.
_COMMON_PER_BAND_TERM, _LEAST_COMMON = 4, 8


def _terms() -> Column:
    """Split ``text`` into distinct lowercase alphanumeric tokens."""
    return F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"))


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = (3.0, 9.0)
) -> DataFrame:
    """Return the hashed ``term`` of every word whose IDF is within or below ``idf_band``.

    Terms below the band are flagged ``is_common``. Inverse document frequency (IDF) is
    ln(distinct texts / distinct texts containing the word); null is treated as empty text.
    The result is materialized; reuse it to fingerprint later documents consistently.
    """
    texts, num_texts = _deduplicate_texts(docs)
    max_doc_freq, min_doc_freq = (num_texts * math.exp(-bound) for bound in idf_band)
    return materialize(
        texts.select(F.explode_outer(_terms()).alias("word"))
        .where(F.col("word") != "")
        .groupBy(F.xxhash64("word").alias("term"))
        .count()
        .where(F.col("count") >= min_doc_freq)
        .select("term", (F.col("count") > max_doc_freq).alias("is_common"))
    )


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. If few are duplicated, only those are shuffled."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    counts = materialize(texts.groupBy("text_hash").count())
    duplicate_hashes = counts.where(F.col("count") > 1).select("text_hash")
    if duplicate_hashes.count() > get_broadcast_row_threshold(docs.sparkSession):
        return texts.distinct(), counts.count()
    unique, duplicates = (
        texts.join(F.broadcast(duplicate_hashes), "text_hash", how)
        for how in ("anti", "semi")
    )
    return unique.union(duplicates.distinct()), counts.count()


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    carry: Sequence[str] = (),
    halvings: Sequence[int] = HALVINGS,
) -> DataFrame:
    """Return the ``keys``, the ``carry`` passthrough columns and each full text's ``fingerprint``.

    A fingerprint has one hash per entry of ``halvings``, separated by colons and left blank where
    the text has no term in that subset. By default the first hash covers the whole lexicon and is
    the I-Match grouping key for near-duplicates. Common terms are used only if a text has at
    least eight, and more than four per in-band term. A text with no usable terms falls back to a
    single hash of its content, so it matches only exact duplicates. Null is treated as empty text.

    Rows are deduplicated by keys and text; null keys are treated like any other value. Other
    columns are ignored, and empty input gives empty output. No shuffle is needed if the lexicon is
    small enough to broadcast and the input is partitioned by a subset of the keys.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = docs.select(
        *[F.col(key).alias(name) for key, name in zip(keys, key_aliases)],
        F.struct(F.lit(True), *carry).alias("carried"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # A generator forces one evaluation of the hash; otherwise it is recomputed for every term.
    terms = (
        terms.withColumn("text_hash", evaluate_once(F.xxhash64("text")))
        .select(
            *key_aliases,
            "text_hash",
            "carried",
            F.posexplode_outer(_terms()).alias("place", "word"),
        )
        .select(
            *key_aliases,
            "text_hash",
            F.when(F.col("place") == 0, F.col("carried")).alias("carried"),
            F.xxhash64("word").alias("term"),
        )
    )
    term_sets = (
        _mark_lexicon_terms(terms, lexicon)
        .where(F.col("kept").isNotNull() | F.col("carried").isNotNull())
        .groupBy("text_hash", *key_aliases)
        .agg(
            F.collect_set(F.when(~F.col("is_common"), F.col("kept"))).alias("in_band"),
            F.collect_set(F.when(F.col("is_common"), F.col("kept"))).alias("common"),
            F.first("carried", ignorenulls=True).alias("carried"),
        )
        .withColumn("pool_0", F.sort_array(_select_fingerprint_terms()))
    )
    for level in range(max(halvings) - _POOL_HALVINGS):
        term_sets = term_sets.withColumn(
            f"pool_{level + 1}", _filter_by_bitmask(f"pool_{level}", 1 << level, 0)
        )
    hashes = [
        _hash_subset(count, halvings[:i].count(count))
        for i, count in enumerate(halvings)
    ]
    fingerprint = F.when(F.size("pool_0") > 0, F.concat_ws(":", *hashes))
    return term_sets.select(
        *[F.col(name).alias(key) for key, name in zip(keys, key_aliases)],
        *[F.col("carried")[name].alias(name) for name in carry],
        fingerprint.otherwise(F.hex("text_hash")).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes, ignoring positions blank in both fingerprints.

    The result is null if either fingerprint is null or neither contains a hash.
    """
    comparisons = F.zip_with(
        F.split(left, ":"),
        F.split(right, ":"),
        lambda a, b: F.when((a != "") | (b != ""), a.eqNullSafe(b)),
    )
    matches = F.filter(comparisons, lambda is_equal: is_equal)
    return F.try_divide(
        F.array_size(matches), F.array_size(F.array_compact(comparisons))
    )


def _select_fingerprint_terms() -> Column:
    num_common = F.size("common")
    use_common = (num_common >= _LEAST_COMMON) & (
        num_common > _COMMON_PER_BAND_TERM * F.size("in_band")
    )
    return F.when(use_common, F.concat("in_band", "common")).otherwise(F.col("in_band"))


def _mark_lexicon_terms(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``kept``: the term if it is in the lexicon. Salt hot keys if the lexicon is large."""
    if "is_common" not in lexicon.columns:
        lexicon = lexicon.withColumn("is_common", F.lit(False))
    lookup = lexicon.select("term", F.col("term").alias("kept"), "is_common")
    if lexicon.count() <= get_broadcast_row_threshold(terms.sparkSession):
        return terms.join(F.broadcast(lookup), "term", "left")
    salting = GridSalting.measure(terms, lookup, "term")
    terms, lookup = salting.apply(terms, lookup)
    return terms.join(lookup, salting.join_keys, "left")


def _filter_by_bitmask(terms_col: str, mask: int, expected: int) -> Column:
    return (
        F.filter(terms_col, lambda term: term.bitwiseAND(mask) == expected)
        if mask
        else F.col(terms_col)
    )


def _hash_subset(halvings: int, subset_index: int) -> Column:
    """Hash the subset of terms selected by fixing one hash bit per halving.

    Low bits select the pool. To minimize overlap, subsets of equal density exhaust all values
    of one group of high bits before moving to another.
    """
    num_high_bits = min(halvings, _POOL_HALVINGS)
    bit_group, bit_values = divmod(subset_index, 1 << num_high_bits)
    shift = 32 + _POOL_HALVINGS * ((halvings + 7 * bit_group) % 10)
    subset = _filter_by_bitmask(
        f"pool_{halvings - num_high_bits}",
        (1 << num_high_bits) - 1 << shift,
        bit_values << shift,
    )
    empty_hash_pattern = F.format_string(
        "^%X$", F.xxhash64(F.array().cast("array<bigint>"))
    )
    return F.regexp_replace(F.hex(F.xxhash64(subset)), empty_hash_pattern, "")
