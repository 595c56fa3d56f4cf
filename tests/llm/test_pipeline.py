"""Tests for the corpus pipeline with injected bad documents. All texts and insults are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chronofleet.llm.piece_encoding import decode_pieces
from chronofleet.llm.pieces import PieceModel
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RNG = random.Random(11)
PASSAGE = generate_text(RNG, 15).rstrip(".,")
CLEAN = {n: generate_text(RNG, RNG.randint(60, 200)) for n in range(150)}
JUNK = {n: generate_text(RNG, 80).upper().replace(" ", "!! ") for n in range(200, 240)}
TOXIC = {
    n: f"{generate_text(RNG, 50)} snarfwit {generate_text(RNG, 50)} glorp"
    for n in range(300, 330)
}
DUPLICATES = {400: CLEAN[1], 401: CLEAN[2] + " bade"}
HALVES = generate_text(RNG, 50), generate_text(RNG, 50)
CONTAMINATED = {500: f" {PASSAGE} ".join(HALVES)}
TEXTS = CLEAN | JUNK | TOXIC | DUPLICATES | CONTAMINATED


def make_df_with_all_columns(spark, rows):
    null_string = F.lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("bigint"),
    }
    return with_conflicting_columns(
        make_documents_df(spark, rows).withColumns(metadata_columns)
    )


def write_tables(spark, data_dir, texts: dict, benchmark_rows: list) -> str:
    label_rows = [(n, int(n not in JUNK), int(n in TOXIC)) for n in texts if n % 3]
    tables = {
        "documents": make_df_with_all_columns(spark, list(texts.items())),
        "labels": make_df(
            spark, label_rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
        ),
        "benchmark": make_df(
            spark, benchmark_rows, item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), TEXTS, [(1, PASSAGE)]
    )


def test_removes_injected_content_and_keeps_clean_documents(spark, planted_dir):
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, planted_dir), PieceModel.load()
    )
    assert_rows_equal(
        decoded_df.select("doc_id", "text"), [*CLEAN.items(), (500, "  ".join(HALVES))]
    )


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}, []))
    assert (
        result_df.columns == ["doc_id", "piece_ids", "n_pieces"] and result_df.isEmpty()
    )


class TestOddRows:
    @pytest.fixture(scope="class")
    @classmethod
    def docs(cls, spark):
        return make_df_with_all_columns(spark, make_edge_case_rows())

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, side_by_side, spark, docs, planted_dir):
        stages = dict(corpus_pipeline.STAGES)
        return side_by_side(
            lambda name: stages[name](spark, docs, planted_dir).toArrow()
        )

    @pytest.mark.parametrize(
        ("name", "dropped"),
        [
            ("quality", 4),
            ("toxicity", 0),
            ("near_duplicates", 1),
            ("decontamination", 0),
            ("sentencepiece", 0),
        ],
    )
    def test_stage(self, results, docs, name, dropped):
        result = results[name].result()
        assert result.num_rows == len(make_edge_case_rows()) - dropped
        if name != "sentencepiece":
            assert result.column_names == docs.columns
            assert set(collect_rows(result)) <= set(collect_rows(docs))
