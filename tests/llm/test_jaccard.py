"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronofleet.llm import tiles
from chronofleet.llm.incidence import IncidenceMatrix
from chronofleet.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    neighbours = [
        {n for n, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    expected = []
    for index, (doc_id, _) in enumerate(rows):
        component = {index}
        while (
            expanded := component.union(*[neighbours[n] for n in component])
        ) != component:
            component = expanded
        ids = [rows[n][0] for n in component if rows[n][0] is not None]
        expected.append(
            (
                doc_id,
                len(shingle_sets[index]),
                min(ids, default=None),
                len(neighbours[index] - {index}),
            )
        )
    return expected


def make_near_duplicate_corpus() -> list[tuple]:
    """Build rows with duplicates, a large near-duplicate cluster, a long chain, exact ties and shared passages."""
    rng = random.Random(5)
    base, long_text, passage = (
        generate_text(rng, n_words).split() for n_words in (90, 400, 50)
    )
    near_duplicates = [[*base[:n], f"edit{n}", *base[n + 1 :]] for n in range(0, 90, 2)]
    chain = [long_text[start : start + 100] for start in range(0, 200, 5)]
    ties = [
        [f"w{n}" for n in range(length)] for length in (1, 2, 3, 10, 11, 12, 14, 22)
    ]
    with_shared_prefix = [
        passage + generate_text(rng, n_words).split() for n_words in range(30)
    ]
    texts = [
        " ".join(words)
        for words in [
            *[base] * 60,
            *near_duplicates,
            *chain,
            *ties,
            *with_shared_prefix,
        ]
    ]
    texts += [" ".join(base).upper(), "\n".join(base), "W1  W2", "w1 w2"]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts), (None, " ".join(base))]


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(3, "0.9", 1500), (5, "0.8", 500_000)]
)
def test_edges_and_components_match_brute_force(
    spark, touchy_spark, width, threshold, block
):
    rows = make_near_duplicate_corpus()
    docs = with_conflicting_columns(
        make_documents_df(touchy_spark if width == 3 else spark, rows)
    )
    components_df = jaccard_components(
        docs, SimilarityConfig(width, float(threshold)), block
    )
    assert_rows_equal(
        components_df, brute_force_jaccard(rows, width, Fraction(threshold))
    )


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    visit_counts, original_visits = [], tiles._visits

    def count_visits(*args):
        visit_counts.append(original_visits(*args).count())
        return original_visits(*args)

    monkeypatch.setattr(tiles, "_visits", count_visits)
    text = generate_text(random.Random(1), 100)
    rows = [(n, f"{text} copy{n}") for n in range(3000)] + [
        (-1, f"{text} a b c d e f g h")
    ]
    components_df = jaccard_components(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.9), block_shingles=5000
    )
    assert_rows_equal(
        components_df.drop("n_shingles"), [(doc_id, -1, 3000) for doc_id, _ in rows]
    )
    assert visit_counts[0] < 2 * len(rows)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(random.Random(1), 60)
    duplicates = [
        (4, text + " more"),
        (4, text + " more"),
        (9, text),
        (None, text.upper()),
    ]
    singletons = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "on its own"),
        (9, "another text"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, duplicates + singletons))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "node"),
        [(*row, "node") for row in duplicates[:1] + singletons],
    )


@settings(deadline=None)
@given(st.integers(1, 100), st.integers(1, 400), st.randoms(use_true_random=True))
def test_similar_sets_share_a_probe_for_any_frequency_order(
    threshold_pct, union_size, rng
):
    config = SimilarityConfig(1, threshold_pct / 100)
    elements = list(range(union_size))
    if rng.random() < 0.5:
        rng.shuffle(elements)
    n_unshared = union_size - -(-union_size * threshold_pct // 100)
    split_index = rng.randint(0, n_unshared)
    ranks = {element: rank for rank, element in enumerate(elements)}

    def select_probes(members: list[int]) -> set[int]:
        size = np.array([len(members)])
        sketch = sorted(members)[: config.sketch_sizes(size)[0]]
        return set(sorted(sketch, key=ranks.get)[: config.probe_counts(size)[0]])

    assert select_probes(
        elements[:split_index] + elements[n_unshared:]
    ) & select_probes(elements[split_index:])


@pytest.mark.parametrize("heights", [(200, 150), (3, 0), (0, 3)])
def test_block_products_with_rare_and_common_shingles(heights):
    rng = random.Random(2)
    blocks = [
        [generate_text(rng, rng.randrange(150)) for _ in range(count)]
        for count in heights
    ]
    left, right = (
        IncidenceMatrix.of(pa.chunked_array([texts], pa.string()), 1)
        for texts in blocks
    )
    left_sets, right_sets = ([shingles(text, 1) for text in texts] for texts in blocks)
    assert left.overlaps(right).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]


@pytest.mark.parametrize("settings", [(0, 0.5), (3, 0), (3, 1.5)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
