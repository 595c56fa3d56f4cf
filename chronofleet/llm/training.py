"""Shared classifier utilities: held-out folds, bounded training samples and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.storage.scratch import materialize


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for at most ``max_rows`` labelled ids.

    The ids with the lowest hashes are selected, so the sample is independent of partitioning
    and row order. Labels other than 0 and 1 are ignored, as are ids with conflicting labels.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("mean"))
        .where(F.col("mean").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
        .select("doc_id", (F.col("mean") == 1).alias("label"))
    )
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(materialize(sample)), "doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights with L2 regularization towards ``prior``.

    The last weight is the intercept. Uses Newton's method with a backtracking line search.
    """
    features = np.column_stack([features, np.ones(len(labels))])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum()
        return log_loss + np.square(weights - prior).sum() / 2

    weights = prior.astype(float)
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + weights - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights
