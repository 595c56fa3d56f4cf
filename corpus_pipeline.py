"""Pipeline that turns raw documents into token IDs for training.

Each stage takes a session, the previous stage's output, and the data directory containing the
labels and the benchmark. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.llm.decontamination import remove_contamination
from chronofleet.llm.jaccard import drop_near_duplicates
from chronofleet.llm.piece_encoding import encode_pieces
from chronofleet.llm.pieces import PieceModel
from chronofleet.llm.quality import fit_quality_model, score_quality
from chronofleet.llm.stages import resume_stages, run_stages
from chronofleet.llm.tables import read_table
from chronofleet.llm.toxicity import fit_toxicity_model, score_toxicity


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including those with null or blank text."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_wrap_row_in_struct(docs), model)
        .where(F.col("predicted") == 1)
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or blank text are kept."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_wrap_row_in_struct(docs), model)
        .where(F.col("predicted") == 0)
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles.
    Duplicate rows are reduced to one. Texts with no words never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and update ``n_chars`` for the modified documents.

    A document is dropped only if no clean text remains. Null and blank texts are kept.
    """
    updates = {"n_chars": F.length("text")} if "n_chars" in docs.columns else {}
    return remove_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), updates=updates
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``piece_ids`` and ``n_pieces``. Null text yields nulls."""
    return encode_pieces(docs, PieceModel.load())


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, out: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output to Parquet and reading it back.

    If ``out`` is set, all outputs are kept there and a rerun resumes at the first unfinished stage.
    Otherwise they go to the shared directory, where each is deleted once the next is written.
    """
    if out is None:
        return run_stages(spark, sf_dir, STAGES)
    return resume_stages(spark, sf_dir, STAGES, out)


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct, so a classifier cannot overwrite the input columns."""
    return docs.select(F.struct("*").alias("row"), "text")
