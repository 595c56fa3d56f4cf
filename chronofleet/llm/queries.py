"""Queries that run each operator on a data directory's full tables with production settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.llm.cross_entropy import cross_entropy_difference
from chronofleet.llm.decontamination import find_contamination
from chronofleet.llm.fingerprints import build_lexicon, fingerprint_texts
from chronofleet.llm.jaccard import SimilarityConfig, jaccard_components
from chronofleet.llm.language import fit_language_model, identify_language
from chronofleet.llm.piece_encoding import encode_pieces
from chronofleet.llm.pieces import PieceModel
from chronofleet.llm.quality import fit_quality_model, score_quality
from chronofleet.llm.rows import broadcast_if_small
from chronofleet.llm.tables import read_table
from chronofleet.llm.token_counts import count_tokens
from chronofleet.llm.toxicity import fit_toxicity_model, score_toxicity
from chronofleet.llm.training import in_fold
from chronofleet.llm.url_reputation import (
    UrlRule,
    fit_reputation,
    classify_urls,
    extract_url_path,
)

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# DuckDB reference implementations used to validate two of the queries.
NEAR_DUPLICATE_GROUPS_SQL = Path(__file__).with_name("near_duplicate_groups.sql")
BENCHMARK_OVERLAP_SQL = Path(__file__).with_name("benchmark_overlap.sql")


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and their decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, PieceModel.load(model_path), verify=True)


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, PieceModel.load(model_path)).select("doc_id", "n_tokens")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.9)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one of five folds from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(5, 0)
    scored = score_quality(docs, fit_quality_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out the labels of one of three folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(3, 1)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.where(~held_out)))
    result_columns = "score", "predicted", "n_matches", "n_quoted"
    return scored.select("doc_id", held_out.alias("held_out"), *result_columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarise matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy differences, with high-quality, non-toxic documents as the target."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    targets = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0))
    targets = targets.select("doc_id", F.lit(True).alias("is_wanted")).distinct()
    flagged_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(targets), "doc_id", "left"
    )
    return cross_entropy_difference(flagged_docs, F.col("is_wanted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a corpus-wide lexicon."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprint_texts(docs, build_lexicon(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    A page whose file name is the id of a labelled document inherits that document's outcome:
    it is bad if the document is toxic or low quality.
    """
    pages, labels = (read_table(spark, data_dir, name) for name in ("pages", "labels"))
    pages = pages.select("page_id", "url")
    doc_id = F.regexp_extract(
        extract_url_path("url"), r"/(\d+)(\.\w+|/)?$", 1
    ).try_cast("bigint")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = pages.select("url", doc_id.alias("doc_id")).join(
        labels.select("doc_id", is_bad.alias("is_bad")), "doc_id"
    )
    classified = classify_urls(pages, fit_reputation(outcomes), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )
