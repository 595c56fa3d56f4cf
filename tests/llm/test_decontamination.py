"""Test the FM-index and benchmark contamination search against brute-force scans."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronofleet.llm.arrays import lengths_to_offsets
from chronofleet.llm.decontamination import find_contamination, remove_contamination
from chronofleet.llm.fm_index import FmIndex
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SYMBOLS = st.sampled_from([1, 2, 2, 2, 3, 70_000])


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


@settings(deadline=None)
@given(
    st.lists(SYMBOLS),
    st.integers(1, 30),
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=4), min_size=1),
)
def test_fm_index_locates_every_occurrence(segment, repeats, phrases):
    symbols = [*segment * repeats, 70_000]
    index = FmIndex(np.array(symbols))
    lengths = np.array([len(phrase) for phrase in phrases])
    rows, counts = index.search(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, row, count in zip(phrases, rows, counts):
        expected = [
            n for n in range(len(symbols)) if symbols[n : n + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    def tokenize(content):
        matches = list(re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", content or ""))
        return [match[0].encode().lower() for match in matches], matches

    ids_by_phrase = {}
    for item_id, content in items:
        words = tokenize(content)[0]
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_phrase.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    words, word_matches = tokenize(text)
    hit_mask, matched_ids = ["."] * len(words), set()
    for length in set(map(len, ids_by_phrase)):
        for start in range(len(words) - length + 1):
            if (phrase := tuple(words[start : start + length])) in ids_by_phrase:
                hit_mask[start : start + length] = "x" * length
                matched_ids |= ids_by_phrase[phrase]
    spans = [
        dict(
            first_word=a,
            n_words=b - a,
            start=word_matches[a].start(),
            end=word_matches[b - 1].end(),
        )
        for a, b in (run.span() for run in re.finditer("x+", "".join(hit_mask)))
    ]
    return len(words), hit_mask.count("x"), spans, sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (500, 400)]
)
def test_matches_brute_force_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(4)
    long_items = [
        generate_text(rng, n_words, ["é", "b", "日", "Ko"]) for n_words in (10, 25, 40)
    ]
    items = [
        *enumerate(long_items),
        (10, long_items[1]),
        (11, "Two words"),
        (11, "Two words"),
    ]
    items += [
        (12, None),
        (13, "..."),
        (None, "nameless"),
        (14, "la " * 12),
        (15, "two words more"),
    ]
    texts = [
        "TWO-words",
        "two",
        "words",
        "é nameless",
        "la " * 30,
        "la " * 9,
        "two words more",
    ]
    for _ in range(60):
        words = rng.choice(long_items).split()
        start = rng.randrange(len(words))
        excerpt = " ".join(words[start : start + rng.randint(8, 20)])
        texts.append(
            f"{generate_text(rng, 3, ['ß'])} {excerpt}\n{rng.choice([excerpt, 'x'])}"
        )
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = find_contamination(
        docs, make_benchmark_df(spark, items), 10, shard_bytes, block_bytes
    )
    actual = collect_rows(
        actual.select("doc_id", "n_words", "n_hit", "spans", "item_ids")
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 10)) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_removes_contaminated_passages_and_preserves_other_data(spark):
    texts = [
        "Él dijo: one two three. Fin",
        "one two three!",
        "one one two three two three",
        "one two",
        None,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, list(enumerate(texts)))
    ).withColumn("size", F.lit(-1))
    benchmark_df = make_benchmark_df(spark, [(1, "one two three")])
    cleaned_df = remove_contamination(
        docs, benchmark_df, updates={"size": F.length("text")}
    )
    assert cleaned_df.columns == docs.columns
    expected = [(0, "Él dijo: . Fin", 14), (3, "one two", -1), (4, None, -1)]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "size", "spans"),
        [(*r, "spans") for r in expected],
    )


def test_removes_nested_passages_until_text_is_clean(spark):
    rows = [(n, f"Keep {'one ' * n}{'two three ' * n}this") for n in (0, 1, 2, 2, 4)]
    docs = make_documents_df(spark, rows).withColumn("size", F.length("text"))
    benchmark_df = make_benchmark_df(spark, [(1, "one two three")])
    cleaned_df = remove_contamination(
        docs, benchmark_df, updates={"size": F.length("text")}
    )
    actual = [
        (n, text.split(), size == len(text))
        for n, text, size in collect_rows(cleaned_df)
    ]
    assert sorted(actual) == [(n, ["Keep", "this"], True) for n, _ in rows]


def test_invalid_utf8_does_not_shift_removal_offsets(spark):
    # Synthetic text with deliberately invalid UTF-8.
    text = F.lit(b"\xf0 " * 6 + b"keep leak").cast("string")
    docs = spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))
    cleaned_df = remove_contamination(docs, make_benchmark_df(spark, [(1, "leak")]))
    assert_rows_equal(cleaned_df, [(0, "\ufffd " * 6 + "keep ")])


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_rows(result_df.select("n_words", "n_hit", "spans", "item_ids")) == [
        (2, 0, [], [])
    ]
    assert_rows_equal(
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ),
        [],
    )
