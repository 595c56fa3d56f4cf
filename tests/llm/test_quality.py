"""Tests for the additive model and the quality classifier on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chronofleet.llm.additive_model import AdditiveModel, BoostingConfig
from chronofleet.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    text_features,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_learns_interaction_not_captured_by_main_effects():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0.5)

    def fit_and_evaluate(interactions):
        model = AdditiveModel.fit(
            features[:3000], labels[:3000], BoostingConfig(interactions=interactions)
        )
        return model, np.mean((model.chances(features[3000:]) > 0.5) == labels[3000:])

    (_, baseline_accuracy), (model, interaction_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert (
        (1, 3) in model.tables
        and baseline_accuracy < 0.8
        and interaction_accuracy > 0.95
    )


def test_text_features_are_independent_of_adjacent_rows():
    features = text_features(
        pa.array(["go go", "GO go go go go 7$ end.", None, "end."])
    )
    assert set(features) == set(FEATURES)
    counts = {
        "distinct_words": 3,
        "top_word": 4,
        "doubled_words": 4,
        "repeated_phrases": 1,
    }
    expected = {name: count / 7 for name, count in counts.items()}
    expected |= {
        "upper_case": 2 / 22,
        "digits": 1 / 22,
        "symbols": 1 / 22,
        "plain_words": 6 / 7,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)


def test_classifies_quality_of_held_out_texts(spark):
    rng = random.Random(1)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text[:20] * 30,
    ]
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(400)]
    rows = [
        (n, text if n % 4 else corruptions[n % 3](text)) for n, text in enumerate(texts)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (2, 0),
        (None, 1),
        (-1, 1),
        (-5, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    model = fit_quality_model(
        docs, make_labels_df(spark, "quality", label_rows), max_training_rows=250
    )
    scored_rows = collect_rows(
        score_quality(docs, model).select("doc_id", "text", "score", "predicted")
    )

    assert len(scored_rows) == len(rows) + len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored_rows
    )
    assert {score for _, text, score, _ in scored_rows if not (text or "").strip()} == {
        0
    }
    assert all(
        predicted == (n % 4 > 0)
        for n, _, _, predicted in scored_rows
        if n in range(300, 400)
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(empty_df, make_labels_df(spark, "quality", []))
    assert_rows_equal(score_quality(empty_df, model), [])
    assert_rows_equal(
        score_quality(make_documents_df(spark, [(1, "text")]), model),
        [(1, "text", 0.5, 1)],
    )
