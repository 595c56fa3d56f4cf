"""Tests for corpus queries on the sample tables against reference SQL, SentencePiece and held-out labels."""

import pytest
from sentencepiece import SentencePieceProcessor

from chronofleet.llm import queries
from chronofleet.llm.__main__ import main
from chronofleet.llm.pieces import PieceModel
from tests.compare import (
    assert_rows_equal,
    connect,
    to_normalized_arrow,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


def query_result(statement: str, result_df, data_dir: str) -> tuple:
    with connect(data_dir) as connection:
        connection.register("result", to_normalized_arrow(result_df))
        return connection.sql(statement).fetchall()[0]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
)
def test_queries_match_reference_sql(spark, fleet_dir, query, statement):
    actual = to_normalized_arrow(query(spark, fleet_dir))
    expected = to_normalized_arrow(run_sql(statement.read_text(), fleet_dir))
    assert actual.schema == expected.schema
    assert_rows_equal(actual, collect_rows(expected))


def test_token_ids_and_counts_match_sentencepiece(spark, fleet_dir):
    tokenizer = SentencePieceProcessor(model_proto=PieceModel.load().serialized)
    texts = dict(collect_rows(run_sql("SELECT doc_id, text FROM documents", fleet_dir)))
    ids = {doc_id: tokenizer.encode(text) for doc_id, text in texts.items()}
    expected = [(n, ids[n], len(ids[n]), texts[n], True) for n in sorted(texts)]
    assert sorted(collect_rows(queries.encoded_documents(spark, fleet_dir))) == expected
    assert_rows_equal(
        queries.token_counts(spark, fleet_dir), [(n, len(ids[n])) for n in ids]
    )


@pytest.mark.parametrize(
    ("query", "label", "share", "least"),
    [
        (queries.quality_scores, "quality", 1 / 5, 0.97),
        (queries.toxicity_scores, "toxic", 1 / 3, 0.88),
    ],
)
def test_classifier_recall_and_specificity_on_held_out_labels(
    spark, large_dir, query, label, share, least
):
    statement = f"""
        SELECT count(*), avg(held_out::INT), avg(predicted) FILTER (held_out AND {label} = 1),
               avg(1 - predicted) FILTER (held_out AND {label} = 0)
        FROM result LEFT JOIN labels USING (doc_id)
    """
    row_count, held_out_fraction, recall, specificity = query_result(
        statement, query(spark, large_dir), large_dir
    )
    assert row_count == 10_000 and held_out_fraction == pytest.approx(share, abs=0.02)
    assert recall >= least and specificity >= 0.97


def test_language_accuracy_on_held_out_documents(spark, fleet_dir):
    statement = """
        SELECT avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out
    """
    assert (
        query_result(
            statement, queries.document_languages(spark, fleet_dir), fleet_dir
        )[0]
        >= 0.98
    )


@pytest.mark.parametrize(
    ("query", "table", "condition"),
    [
        (queries.target_likeness, "documents", "isfinite(score)"),
        (queries.document_fingerprints, "documents", "fingerprint <> ''"),
        (
            queries.url_verdicts,
            "pages",
            "verdict IN ('allow', 'block') AND bad_share < 0.5",
        ),
    ],
)
def test_every_row_gets_a_result(spark, fleet_dir, query, table, condition):
    statement = (
        f"SELECT count(*), (SELECT count(*) FROM {table}) FROM result WHERE {condition}"
    )
    actual, expected = query_result(statement, query(spark, fleet_dir), fleet_dir)
    assert actual == expected


def test_cli_writes_query_result(spark, fleet_dir, tmp_path):
    main(["token_counts", "--data", fleet_dir, "--out", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/result").columns == ["doc_id", "n_tokens"]
