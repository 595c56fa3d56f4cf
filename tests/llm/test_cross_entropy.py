"""Test cross-entropy differences against brute-force leave-one-out n-gram models."""

import math
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from chronofleet.llm.cross_entropy import NgramConfig, cross_entropy_difference
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_cross_entropy(
    rows: list[tuple], is_target, settings: NgramConfig
) -> list[tuple]:
    doc_words = [
        regex.findall(r"[\pL\pM\pN]+", (text or "").lower()) for _, text in rows
    ]
    target_indices = [n for n, (doc_id, _) in enumerate(rows) if is_target(doc_id)]
    target_counts = Counter(word for n in target_indices for word in doc_words[n])
    vocab = {
        word
        for word, count in target_counts.items()
        if count >= settings.min_target_count
    }

    def extract_ngrams(words):
        tokens = (
            ["<s>"] * settings.order
            + [w if w in vocab else "<unk>" for w in words]
            + ["</s>"]
        )
        ends = range(settings.order, len(tokens))
        return [
            [tuple(tokens[end - n : end + 1]) for n in range(settings.order)]
            for end in ends
        ]

    doc_ngrams = [extract_ngrams(words) for words in doc_words]
    doc_counts = [
        Counter(
            key
            for ngrams in doc
            for ngram in ngrams
            for key in (ngram, (*ngram[:-1], None))
        )
        for doc in doc_ngrams
    ]

    def compute_losses(train_indices):
        total = Counter()
        for index in train_indices:
            total.update(doc_counts[index])
        for index, doc in enumerate(doc_ngrams):
            held_out, bits = (
                doc_counts[index] if index in train_indices else Counter()
            ), 0
            for ngrams in doc:
                prob = 1 / (len(vocab) + 2)
                for ngram in ngrams:
                    ngram_count, context_count = (
                        total[key] - held_out[key]
                        for key in (ngram, (*ngram[:-1], None))
                    )
                    prob = (ngram_count + settings.prior_weight * prob) / (
                        context_count + settings.prior_weight
                    )
                bits -= math.log2(prob)
            yield bits / len(doc)

    scored = zip(
        rows,
        doc_ngrams,
        compute_losses(target_indices),
        compute_losses(range(len(rows))),
    )
    return [
        (row[0], len(doc), target_ce, corpus_ce, target_ce - corpus_ce)
        for row, doc, target_ce, corpus_ce in scored
    ]


@pytest.mark.parametrize("settings", [NgramConfig(), NgramConfig(3, 1, 2.5)])
def test_losses_match_brute_force_and_favour_target_domain(spark, settings):
    rng = random.Random(8)
    domains = SYLLABLES[:3], SYLLABLES[1:5]
    rows = [
        (n, generate_text(rng, 80, domains[n % 2])) for n in range(80)
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = collect_rows(
        cross_entropy_difference(
            docs, F.col("doc_id").isin(*range(0, 80, 4)), settings, 4000
        )
    )
    expected = brute_force_cross_entropy(
        rows, lambda doc_id: doc_id in range(0, 80, 4), settings
    )

    def sort_scores(scores):
        return sorted(scores, key=lambda row: (str(row[0]), row[1], round(row[2], 6)))

    assert sort_scores(actual) == [pytest.approx(row) for row in sort_scores(expected)]
    in_domain, out_of_domain = (
        [row[4] for row in actual if row[0] in range(n, 80, 2)] for n in (0, 1)
    )
    assert max(in_domain) < min(out_of_domain)


def test_handles_null_text_and_empty_input(spark):
    scored_df = cross_entropy_difference(
        make_documents_df(spark, [(1, None)]), F.lit(None)
    )
    assert_rows_equal(scored_df, [(1, 1, 1.0, 1.0, 0.0)])
    assert_rows_equal(
        cross_entropy_difference(make_documents_df(spark, []), F.lit(True)), []
    )
