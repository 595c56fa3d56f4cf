"""Tests for I-Match fingerprints: lexicon building, invariance and sensitivity to edits."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from chronofleet.llm.fingerprints import (
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.test_plans import explain_plan

BAND = (0.5, 4.0)


def terms(text: str | None) -> frozenset:
    return frozenset(regex.findall(r"[\pL\pM\pN]+", (text or "").lower()))


def make_corpus() -> list[tuple]:
    rng = random.Random(9)
    texts = [generate_text(rng, 300) + " the" for _ in range(60)]
    words = texts[0].split()
    reordered = " ".join(reversed(words)).upper() + " the the unheardof"
    edited = [
        " ".join(words[:prefix_len] + texts[1].split()[prefix_len:])
        for prefix_len in (285, 150)
    ]
    return [
        *enumerate(texts),
        *enumerate([reordered, *edited], start=100),
        *make_edge_case_rows(),
    ]


def test_fingerprints_match_iff_terms_in_idf_range_match(any_spark):
    rows = make_corpus()
    docs = with_conflicting_columns(make_documents_df(any_spark, rows))
    texts = {text or "" for _, text in rows}
    doc_frequencies = Counter(term for text in texts for term in terms(text))
    idf = {
        term: math.log(len(texts) / count) for term, count in doc_frequencies.items()
    }
    in_range_terms = {term for term in idf if BAND[0] <= idf[term] <= BAND[1]}
    lexicon = build_lexicon(docs, BAND)
    assert lexicon.where("NOT is_common").count() == len(in_range_terms)
    assert lexicon.where("is_common").count() == sum(
        value < BAND[0] for value in idf.values()
    )

    fingerprints_df = fingerprint_texts(docs, lexicon, carry=["text", "term"])
    assert not regex.search("Python|Pandas|InArrow", explain_plan(fingerprints_df))
    actual = collect_rows(fingerprints_df)
    assert Counter(row[:3] for row in actual) == Counter(
        {(*row, "term") for row in rows}
    )
    classes = {
        (terms(text) & in_range_terms or text or "", fingerprint)
        for _, text, _, fingerprint in actual
    }
    assert (
        len(classes)
        == len(dict(classes))
        == len({fingerprint for _, fingerprint in classes})
    )


def test_similarity_decreases_with_edit_size(spark):
    docs = make_documents_df(spark, make_corpus())
    fingerprints = dict(
        collect_rows(fingerprint_texts(docs, build_lexicon(docs, BAND)))
    )
    pairs = [(0, 100), (0, 101), (0, 102), (0, 2), (0, -1), (-1, -2)]
    pairs_df = make_df(
        spark,
        [(fingerprints[a], fingerprints[b]) for a, b in pairs],
        a=pa.string(),
        b=pa.string(),
    )
    same_terms, small_edit, large_edit, unrelated, one_empty, both_empty = (
        v for (v,) in collect_rows(pairs_df.select(fingerprint_similarity("a", "b")))
    )
    assert (
        same_terms == both_empty == 1
        and same_terms > small_edit > large_edit > unrelated >= one_empty == 0
    )


@pytest.mark.parametrize("ending", ["", " copy{}"])
def test_near_duplicates_of_heavily_duplicated_text_are_similar(spark, ending):
    rng = random.Random(10)
    original = generate_text(rng, 100)
    texts = [
        f"{original} first",
        f"{original} second",
        *[generate_text(rng, 100) for _ in range(100)],
    ]
    texts += [original + ending.format(n) for n in range(50)]
    docs = make_documents_df(spark, list(enumerate(texts)))
    fingerprints = dict(collect_rows(fingerprint_texts(docs, build_lexicon(docs))))
    pairs_df = make_df(
        spark,
        [(fingerprints[0], fingerprints[n]) for n in (1, 2)],
        a=pa.string(),
        b=pa.string(),
    )
    (near_duplicate,), (unrelated,) = collect_rows(
        pairs_df.select(fingerprint_similarity("a", "b"))
    )
    assert near_duplicate > 0.5 and unrelated < 0.1


def test_similarity_ignores_subsets_empty_in_both_texts(spark):
    assert_rows_equal(
        spark.range(1).select(
            fingerprint_similarity(F.lit("A:B::C:"), F.lit("A:X:::D"))
        ),
        [(0.25,)],
    )


def test_similarity_is_null_without_comparable_hashes(spark):
    pairs_df = make_df(
        spark, [("::", "::"), ("A:B", None)], a=pa.string(), b=pa.string()
    )
    assert_rows_equal(
        pairs_df.select(fingerprint_similarity("a", "b")), [(None,), (None,)]
    )


def test_first_hash_covers_all_sorted_terms(spark):
    docs = make_documents_df(spark, [(n, f"a{n} b{n}") for n in range(200)])
    fingerprints_df = fingerprint_texts(docs, build_lexicon(docs), halvings=[0])
    hashes = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    assert_rows_equal(
        fingerprints_df,
        collect_rows(docs.select("doc_id", F.hex(F.xxhash64(F.sort_array(hashes))))),
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    assert_rows_equal(fingerprint_texts(empty_df, build_lexicon(empty_df)), [])
