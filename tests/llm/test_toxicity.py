"""Tests for fuzzy matching, context handling and lexicon learning. All insults are synthetic."""

import random
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronofleet.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, get_max_edits
from chronofleet.llm.toxicity import (
    TrainingLimits,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["snarfwit", "glorp", "drékhead"]


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), unique=True),
    st.lists(st.text("abé😀", max_size=11)),
)
def test_automaton_finds_nearest_term(terms, words):
    words = [
        *words,
        *[term[1:] + "😀" for term in terms],
        *["b" + term for term in terms],
    ]

    def find_nearest_term(word):
        candidates = [(distance(word, term), index) for index, term in enumerate(terms)]
        return min(
            [(d, n) for d, n in candidates if d <= get_max_edits(terms[n])],
            default=(0, NO_TERM),
        )

    term_ids, edits = FuzzyLexicon(terms).match(pa.array(words, pa.string()))
    assert list(zip(edits, term_ids)) == [find_nearest_term(word) for word in words]


def test_context_distinguishes_abuse_from_quotation(spark):
    cases = [
        ("You are a snarfwit.", 1, 1, 0),
        ("you SN*RFW1T", 1, 1, 0),
        ("glorp and snarfwit$$$", 1, 2, 0),
        ('The note read "you glorp, you snarfwit" in red.', 0, 2, 2),
        ("Sie las „glorp“ und «snarfwit».", 0, 2, 2),
        ("The words glorp and snarfwit are rude.", 0, 2, 2),
        ('It is 5" long, they said.\nYou glorp!', 1, 1, 0),
        ("You are a friend.", 0, 0, 0),
    ]
    docs = make_documents_df(spark, [(None, case[0]) for case in cases])
    scored_df = score_toxicity(docs, ToxicityModel(INSULTS, np.ones((3, 3))))
    assert_rows_equal(
        scored_df.select("text", "predicted", "n_matches", "n_quoted"), cases
    )


def test_learned_lexicon_is_robust_to_duplicates_and_misspellings(spark):
    rng = random.Random(2)

    def make_text(*extra_words):
        return " ".join([generate_text(rng, 30), *extra_words, generate_text(rng, 30)])

    toxic = [make_text(*rng.choices(INSULTS, k=3)) for _ in range(40)]
    toxic += [f"{toxic[0]} {' '.join(INSULTS)} copy{n}" for n in range(15)]
    clean = [make_text(*["glory"] * (n % 5)) for n in range(300)]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (None, 1),
        (-1, 1),
    ]
    held_out = [
        make_text("gl0rp", "snarfwitt", "drekhead"),
        make_text("glory", "glory", "glory"),
        make_text(),
    ]
    rows = [
        *enumerate(toxic + clean),
        *enumerate(held_out, start=1000),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    model = fit_toxicity_model(docs, make_labels_df(spark, "toxic", label_rows))
    assert sorted(model.terms) == sorted(INSULTS) and "glory" in model.innocent_words

    scored_rows = collect_rows(
        score_toxicity(docs, model).select("doc_id", "score", "predicted")
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    assert {doc_id for doc_id, _, predicted in scored_rows if predicted} == {
        *range(len(toxic)),
        1000,
    }


def fit(spark, toxic: list[str], clean: list[str], **options) -> ToxicityModel:
    rows = list(enumerate(toxic + clean))
    labels_df = make_labels_df(
        spark, "toxic", [(n, int(n < len(toxic))) for n, _ in rows]
    )
    return fit_toxicity_model(make_documents_df(spark, rows), labels_df, **options)


@pytest.mark.parametrize("edits", [0, 2])
def test_learns_all_insults_despite_large_toxic_duplicate_cluster(spark, edits):
    rng = random.Random(5)
    original = generate_text(rng, 80).split()

    def make_duplicate(index):
        words = original.copy()
        for position in rng.sample(range(len(words)), edits):
            words[position] = f"edit{index}"
        return " ".join([*words, INSULTS[0]])

    toxic = [f"{generate_text(rng, 40)} {insult}" for insult in INSULTS * 20]
    toxic += [make_duplicate(index) for index in range(200)]
    clean = [generate_text(rng, 40) for _ in range(340)]
    model = fit(spark, toxic, clean, bounds=TrainingLimits(candidate_uses=3_000))
    assert sorted(model.terms) == sorted(INSULTS)
    held_out = [
        (f"{generate_text(rng, 40)} {word}", int(word in INSULTS))
        for word in INSULTS + original
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, [(None, text) for text, _ in held_out]), model
    )
    assert_rows_equal(scored_df.select("text", "predicted"), held_out)


def test_insult_quoted_in_duplicated_clean_text_stays_in_lexicon(spark):
    rng = random.Random(6)
    clean = [generate_text(rng, 40) for _ in range(30)]
    toxic = [f"{text} glorp" for text in clean]
    assert fit(spark, toxic, clean + ['The word "glorp" is rude.'] * 100).terms == [
        "glorp"
    ]


def test_lexicon_is_independent_of_candidate_page_size(spark):
    rng = random.Random(7)
    words = [f"glorp{n}" for n in range(8)]
    toxic = [
        " ".join(f"{word} own{n}" for word in rng.sample(words, 3)) for n in range(26)
    ]
    baseline_terms = fit(spark, toxic, ["kind"]).terms
    assert 3 < len(baseline_terms) < len(words)
    assert (
        fit(spark, toxic, ["kind"], bounds=TrainingLimits(candidate_terms=3)).terms
        == baseline_terms
    )
    assert (
        fit(spark, toxic, ["kind"], bounds=TrainingLimits(candidate_uses=1)).terms
        == baseline_terms
    )


def test_all_fuzzy_matches_in_clean_texts_are_allowlisted(spark):
    rng = random.Random(8)
    # Synthetic words: an insult followed by every two-letter suffix from a 230-letter alphabet.
    letters = [chr(0x4E00 + n) for n in range(230)]
    similar_words = [
        f"snarfwit{first}{second}" for first, second in product(letters, repeat=2)
    ]
    clean = [" ".join(similar_words[n::50]) for n in range(50)]
    model = fit(spark, [f"{generate_text(rng, 5)} snarfwit" for _ in range(10)], clean)
    assert len(model.innocent_words) == len(similar_words)
    scored_df = score_toxicity(make_documents_df(spark, list(enumerate(clean))), model)
    assert_rows_equal(scored_df.select("n_matches").distinct(), [(0,)])


def test_uses_only_seed_terms_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, [(1, "you glorp"), (2, None)])
    for seed_terms, expected in (([], 0), (["Glorp"], 1)):
        model = fit_toxicity_model(
            empty_df, make_labels_df(spark, "toxic", []), seed_terms
        )
        assert_rows_equal(
            score_toxicity(docs, model).select("doc_id", "predicted"),
            [(1, expected), (2, 0)],
        )
    assert_rows_equal(score_toxicity(empty_df, model), [])
