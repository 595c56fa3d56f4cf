"""Tests for error-correcting codewords and language identification on held-out synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chronofleet.llm.language import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    identify_language,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


@pytest.mark.parametrize("count", [4, 5, 9, 40])
def test_decoding_corrects_bit_errors(count):
    codewords = generate_codewords(count)
    n_bits = codewords.shape[1]
    correctable_bits = (
        min((a != b).sum() for a, b in combinations(codewords, 2)) - 1
    ) // 2
    assert (
        correctable_bits >= 1
        and codewords.any(axis=0).all()
        and not codewords.all(axis=0).any()
    )
    calibration = np.tile([[1.0], [0.0]], n_bits)
    bit_weights = np.full(codewords.shape, 1 / n_bits)
    model = LanguageModel(
        list(map(str, range(count))), codewords, np.zeros(0), calibration, bit_weights
    )
    margins = np.where(codewords, 5.0, -5.0)
    margins[:, :correctable_bits] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(count))


def test_identifies_language_of_held_out_texts(spark):
    rng = random.Random(6)
    syllable_pool = [
        consonant + vowel for consonant in "bdgklmnprstжλ" for vowel in "aeiouéя"
    ]
    syllables = {f"l{index}": rng.sample(syllable_pool, 15) for index in range(8)}
    rows = [
        (n, generate_text(rng, 25, syllables[lang]), lang)
        for n, lang in enumerate([*syllables] * 40)
    ]
    edge_cases = [
        (doc_id, text, None if text else "l0") for doc_id, text in make_edge_case_rows()
    ]
    model = fit_language_model(
        make_labelled_df(spark, rows[:240] + edge_cases), max_calibration_rows=200
    )
    assert model.languages == list(syllables)

    docs = with_conflicting_columns(
        make_labelled_df(spark, [*rows[240:], *edge_cases, (-9, "ꙮ", None)])
    )
    predictions = collect_rows(
        identify_language(docs, model).select(
            "doc_id", "text", "lang_pred", "score", "ambiguous"
        )
    )
    assert len(predictions) == docs.count() and all(
        0 <= row[3] <= 1 for row in predictions
    )
    assert {row[:3] for row in predictions if not row[4]} >= set(rows[240:])
    for doc_id, text, lang, score, is_ambiguous in predictions:
        has_letter = any(char.isalpha() for char in text or "")
        assert (
            (lang in syllables)
            if has_letter
            else (
                lang,
                score,
                is_ambiguous,
            )
            == ("und", 0, True)
        )
        assert is_ambiguous or doc_id != -9


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0, True)), ([(1, "ba", "x")], ("x", 1, False))]
)
def test_zero_or_one_training_language(spark, known, expected):
    model = fit_language_model(make_labelled_df(spark, known))
    assert_rows_equal(
        identify_language(make_labelled_df(spark, [(2, "de", None)]), model),
        [(2, "de", None, *expected)],
    )
    assert_rows_equal(identify_language(make_labelled_df(spark, []), model), [])
