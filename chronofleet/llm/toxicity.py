"""Context-aware toxicity scoring using fuzzy matching against a learned lexicon."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.arrays import (
    count_pairs,
    from_blobs,
    offsets_to_row_indices,
    concat_ranges,
)
from chronofleet.llm.families import with_families
from chronofleet.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from chronofleet.llm.text import PUNCTUATION_SEPARATORS, TokenizedTexts, fold_unicode
from chronofleet.llm.training import fit_logistic, labelled_sample
from chronofleet.llm.workers import MEBIBYTE, with_arrow_columns, map_chunks
from chronofleet.storage.scratch import materialize, scratch_scope

_CHUNK_BYTES = 6 * MEBIBYTE
# Under the prior, one full-weight match in a neutral context gives a probability of 0.5.
_PRIOR_CALIBRATION = np.array([4 / np.log(2), 0.0, -4.0])
# Density is evidence per this many words. Shorter texts are treated as having this length.
_TYPICAL_WORD_COUNT = 100
# Term selection: the decay applied to a toxic text's weight for each selected term it contains,
# and the gain (weighted toxic count minus clean count) that a term must exceed.
_EXPLAINED, _LEAST_GAIN = 0.4, 1.5
_SURPLUS_SORT_KEYS = [("surplus", "descending"), ("word", "ascending")]
_OCCURRENCES_SCHEMA = pa.schema(
    [
        ("word", pa.string()),
        ("family", pa.int64()),
        ("toxic", pa.int64()),
        ("clean", pa.int64()),
    ]
)
_EVIDENCE_SCHEMA = pa.schema(
    [
        ("evidence", pa.float64()),
        ("density", pa.float64()),
        ("n_matches", pa.int64()),
        ("n_quoted", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ContextConfig:
    """Weight multipliers based on the ``window`` words on either side of a term, within its line.

    The weight is multiplied by ``quoted`` inside quotation marks, by ``reported`` near one of
    the ``reporting_words``, and otherwise by ``addressed`` near one of the ``addressing_words``.
    """

    window: int = 5
    quoted: float = 0.2
    reported: float = 0.4
    addressed: float = 2.5
    reporting_words: Sequence[str] = (
        "called",
        "insult",
        "quote",
        "quoted",
        "reported",
        "said",
        "says",
        "slur",
        "term",
        "word",
        "words",
        "wrote",
    )
    addressing_words: Sequence[str] = ("you", "your", "youre", "yourself", "yourselves")


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the data read and collected during training. Scoring always covers every text.

    ``candidate_terms`` and ``candidate_uses`` set the page size for collecting candidates to the
    driver. They affect the number of passes but not the resulting lexicon.
    """

    training_rows: int = 200_000
    candidate_terms: int = 20_000
    candidate_uses: int = 3_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon with logistic calibration.

    ``weights`` has one row per term and one column per edit distance (0, 1 and 2).
    ``innocent_words`` is an allowlist of benign words that resemble misspelled terms.
    ``calibration`` holds the two coefficients and the intercept that map log-scaled evidence and
    density to log odds.
    """

    terms: list[str]
    weights: np.ndarray
    innocent_words: Sequence[str] = ()
    calibration: tuple[float, ...] = tuple(_PRIOR_CALIBRATION)
    context: ContextConfig = ContextConfig()


@scratch_scope()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    context: ContextConfig = ContextConfig(),
    bounds: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Fit a model to predict ``labels.toxic`` on at most ``bounds.training_rows`` labelled texts.

    The lexicon contains the single-word ``seed_terms`` plus the words that best explain the
    toxic texts, in any language. Duplicates and near-duplicates with the same label count as one
    text. Rows missing a text, id or label are ignored. With no training rows, the lexicon
    contains only the seed terms.
    """
    sample = with_families(labelled_sample(docs, labels, "toxic", bounds.training_rows))
    occurrences = materialize(_get_word_occurrences(sample))
    counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    seeds = _words(pa.array(seed_terms, pa.string()))[1].vocabulary.to_pylist()
    terms = list(dict.fromkeys([*seeds, *_select_terms(occurrences, counts, bounds)]))
    model = ToxicityModel(
        terms, *_compute_spelling_weights(terms, counts), context=context
    )
    feature_cols = "evidence", "density"
    training_data = (
        _with_evidence(sample, model)
        .groupBy("doc_id", "label")
        .agg(*[F.max(name).alias(name) for name in ("family", *feature_cols)])
        .groupBy("family", "label")
        .max(*feature_cols)
    )
    _, is_toxic, *features = training_data.toArrow().sort_by("family").columns
    features = np.log1p(np.column_stack([column.to_numpy() for column in features]))
    coefficients = fit_logistic(features, is_toxic.to_numpy(), _PRIOR_CALIBRATION)
    return replace(model, calibration=tuple(coefficients))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

    ``n_matches`` counts the words that match a term, and ``n_quoted`` the matches that are quoted
    or reported. ``evidence`` is the sum of the match weights, and ``density`` normalizes it by
    text length. The score depends only on the text, which is never truncated. Null and empty
    texts score the same as texts with no matches. All rows are preserved, including duplicates,
    and existing columns with the output names are overwritten.
    """
    evidence_coef, density_coef, intercept = map(float, model.calibration)
    log_odds = (
        evidence_coef * F.log1p("evidence")
        + density_coef * F.log1p("density")
        + intercept
    )
    score = 1 / (1 + F.exp(-log_odds))
    predicted = (score >= threshold).cast("int")
    return _with_evidence(docs, model).withColumns(
        {"score": score, "predicted": predicted}
    )


def _words(texts: pa.Array) -> tuple[pa.Array, TokenizedTexts]:
    """Normalize and tokenize texts. A symbol that masks a letter does not split its word."""
    texts = fold_unicode(pc.replace_substring_regex(texts, "[“”„«»]", '"'))
    texts = pc.replace_substring_regex(texts, r"\b[*@$!]\b", "0")
    return texts, TokenizedTexts.of(texts, PUNCTUATION_SEPARATORS)


def _is_in(words: pa.Array, values: Sequence[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(values, pa.string())).to_numpy(zero_copy_only=False)


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    lexicon = FuzzyLexicon(model.terms)

    def compute_evidence(texts: pa.Array) -> dict:
        texts, words = _words(texts)
        terms, edits = lexicon.match(words.vocabulary)
        is_match = (terms != NO_TERM) & ~_is_in(words.vocabulary, model.innocent_words)
        matches = np.flatnonzero(is_match.take(words.slots))
        word_ids = words.slots[matches]
        factors, is_mentioned = _compute_context_factors(
            texts, words, matches, model.context
        )
        weights = model.weights[terms[word_ids], edits[word_ids]] * factors
        text_indices = np.searchsorted(words.offsets, matches, "right") - 1
        evidence = np.bincount(text_indices, weights, len(texts))
        return {
            "evidence": evidence,
            "density": evidence
            * _TYPICAL_WORD_COUNT
            / np.maximum(words.counts, _TYPICAL_WORD_COUNT),
            "n_matches": np.bincount(text_indices, minlength=len(texts)),
            "n_quoted": np.bincount(text_indices[is_mentioned], minlength=len(texts)),
        }

    return with_arrow_columns(
        docs, compute_evidence, _EVIDENCE_SCHEMA, portion=_CHUNK_BYTES
    )


def _compute_context_factors(
    texts: pa.Array, words: TokenizedTexts, matches: np.ndarray, context: ContextConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's weight multiplier and whether it is quoted or reported."""
    data, byte_offsets = from_blobs(texts)
    line_breaks = np.sort(np.append(byte_offsets, np.flatnonzero(data == ord("\n"))))
    match_starts = words.starts[matches]
    line = np.searchsorted(line_breaks, match_starts, "right")
    line_start = line_breaks[line - 1]
    line_end = line_breaks[line]
    window_starts = np.maximum(
        matches - context.window, np.searchsorted(words.starts, line_start)
    )
    window_ends = np.minimum(
        matches + context.window + 1, np.searchsorted(words.starts, line_end)
    )

    def count_between(
        positions: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(positions, stops) - np.searchsorted(positions, starts)

    def is_near(cues: Sequence[str]) -> np.ndarray:
        is_cue = _is_in(words.vocabulary, cues).take(words.slots)
        return count_between(np.flatnonzero(is_cue), window_starts, window_ends) > 0

    quotes = np.flatnonzero(data == ord('"'))
    is_quoted = (count_between(quotes, line_start, match_starts) % 2 == 1) & (
        count_between(quotes, match_starts, line_end) > 0
    )
    is_reported = is_near(context.reporting_words)
    is_addressed = is_near(context.addressing_words) & ~is_quoted & ~is_reported
    factors = context.quoted**is_quoted * context.reported**is_reported
    return factors * context.addressed**is_addressed, is_quoted | is_reported


def _get_word_occurrences(sample: DataFrame) -> DataFrame:
    """Return one row per (``word``, ``family``), counted once as ``toxic`` or ``clean``.

    Clean texts with no duplicates need no separate tracking and are summed under a null family.
    """
    is_pooled = F.col("family").isNull()
    return (
        map_chunks(sample, _extract_occurrences, _OCCURRENCES_SCHEMA, _CHUNK_BYTES)
        .groupBy("word", "family")
        .agg(
            F.max("toxic").alias("toxic"),
            F.when(is_pooled, F.sum("clean")).otherwise(F.max("clean")).alias("clean"),
        )
    )


def _extract_occurrences(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in parts:
        words = _words(batch["text"])[1]
        is_toxic, is_singleton, families = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("label", "is_alone", "family")
        )
        _, first_rows, family_indices = np.unique(
            families, return_index=True, return_inverse=True
        )
        rows, word_ids, _ = count_pairs(
            first_rows[family_indices][offsets_to_row_indices(words.offsets)],
            words.slots,
        )
        is_pooled = is_singleton & ~is_toxic
        rows, word_ids, counts = count_pairs(
            np.where(is_pooled[rows], is_pooled.argmax(), rows), word_ids
        )
        yield {
            "word": words.vocabulary.take(word_ids),
            "family": pa.array(families[rows], mask=is_pooled[rows]),
            "toxic": counts * is_toxic[rows],
            "clean": counts * ~is_toxic[rows],
        }


def _select_terms(
    occurrences: DataFrame, counts: DataFrame, bounds: TrainingLimits
) -> list[str]:
    """Select terms by greedy coverage from the words that occur mostly in toxic texts.

    A rare word may occur only in toxic texts by chance. It is excluded because the true terms in
    those texts are selected first, leaving it little marginal gain. True terms can be excluded
    the same way, so words found in a significant number of unrelated toxic texts are added too.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    candidates = counts.withColumn("surplus", toxic - clean)
    candidates = candidates.where(
        (F.col("surplus") > _LEAST_GAIN) & (toxic >= 2 * clean)
    )
    selected = _select_greedily(
        occurrences.where(toxic > 0).select("word", "family"), candidates, bounds
    )
    significant = candidates.where(
        toxic - 2 * clean >= float(_compute_significance_threshold(counts))
    )
    selected += significant.toArrow().sort_by(_SURPLUS_SORT_KEYS)["word"].to_pylist()
    return list(dict.fromkeys(selected))


def _select_greedily(
    occurrences: DataFrame, candidates: DataFrame, bounds: TrainingLimits
) -> list[str]:
    """Run greedy selection over all candidates, collecting one top-ranked page at a time.

    Gains never increase, so a page stays valid while its best word outranks the best word
    outside it. After that, all gains are recomputed to fetch the next page.
    """
    spark = occurrences.sparkSession
    selected: list[str] = []
    residual_weights: dict[int, float] = {}
    gains = candidates.withColumn("gain", F.col("surplus").cast("double"))
    while True:
        top = (
            gains.where(F.round("gain", 6) > _LEAST_GAIN)
            .orderBy(F.round("gain", 6).desc(), F.desc("surplus"), "word")
            .limit(bounds.candidate_terms + 1)
            .toArrow()
        )
        if not len(top):
            return selected
        n_within_limit = np.count_nonzero(
            np.cumsum(top["toxic"].to_numpy()) <= bounds.candidate_uses
        )
        size = int(np.clip(n_within_limit, 1, bounds.candidate_terms))
        page = top[:size].sort_by(_SURPLUS_SORT_KEYS)
        cutoff_key = (
            _candidate_sort_key(top, size, top["gain"][size].as_py())
            if size < len(top)
            else None
        )
        selected += _select_from_page(occurrences, page, cutoff_key, residual_weights)
        if cutoff_key is None:
            return selected
        weights = pa.table(
            {"family": list(residual_weights), "share": list(residual_weights.values())}
        )
        gains = (
            occurrences.join(
                F.broadcast(spark.createDataFrame(weights)), "family", "left"
            )
            .groupBy("word")
            .agg(F.sum(F.coalesce("share", F.lit(1.0))).alias("unexplained"))
            .join(candidates, "word")
            .join(
                F.broadcast(spark.createDataFrame(pa.table({"word": selected}))),
                "word",
                "anti",
            )
            .withColumn("gain", F.col("unexplained") - F.col("clean"))
        )


def _select_from_page(
    occurrences: DataFrame,
    page: pa.Table,
    cutoff_key: tuple | None,
    residual_weights: dict[int, float],
) -> list[str]:
    """Select words until ``cutoff_key`` outranks them, decaying ``residual_weights`` in place."""
    word_lookup = pa.table(
        {"word": page["word"], "number": np.arange(len(page), dtype=np.int32)}
    )
    matched = occurrences.join(
        F.broadcast(occurrences.sparkSession.createDataFrame(word_lookup)), "word"
    )
    matched = matched.select("family", "number").toArrow()
    families, family_indices = np.unique(
        matched["family"].to_numpy(), return_inverse=True
    )
    pair_families, pair_words, _ = count_pairs(
        family_indices, matched["number"].to_numpy()
    )
    offsets = np.searchsorted(pair_families, np.arange(len(families) + 1))
    weights = np.array(
        [residual_weights.get(family, 1.0) for family in families.tolist()]
    )
    gains = page["gain"].to_numpy().copy()
    selected = []
    while True:
        best = gains.round(6).argmax()
        is_outranked = cutoff_key is not None and cutoff_key < _candidate_sort_key(
            page, best, gains[best]
        )
        if selected and (is_outranked or gains[best].round(6) <= _LEAST_GAIN):
            break
        selected.append(page["word"][best].as_py())
        family_indices = pair_families[pair_words == best]
        affected = concat_ranges(
            offsets[family_indices], np.diff(offsets)[family_indices]
        )
        np.subtract.at(
            gains,
            pair_words[affected],
            (1 - _EXPLAINED) * weights[pair_families[affected]],
        )
        weights[family_indices] *= _EXPLAINED
        gains[best] = 0
    residual_weights.update(zip(families.tolist(), weights.tolist()))
    return selected


def _candidate_sort_key(candidates: pa.Table, row: int, gain: float) -> tuple:
    """Return a candidate's sort key. The lowest key is selected first."""
    return (
        -np.round(gain, 6),
        -candidates["surplus"][row].as_py(),
        candidates["word"][row].as_py(),
    )


def _compute_significance_threshold(counts: DataFrame) -> float:
    """Return the document frequency at which a word seen only in toxic texts is significant.

    About one word per ten vocabularies of this size would reach it by chance.
    """
    totals = counts.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    n_words, toxic, clean = (total or 1 for total in totals)
    return np.log(10 * n_words) / np.log1p(clean / toxic)


def _compute_spelling_weights(
    terms: list[str], counts: DataFrame
) -> tuple[np.ndarray, list[str]]:
    """Return term weights by edit distance, and the benign words that fuzzy-match a term.

    A weight is the toxic fraction of the texts containing such a spelling. Unseen spellings back
    off to the weight of the next lower edit distance. Each benign word counts once against its
    term's misspellings, since many known false matches suggest more in unseen data.
    """
    lexicon = FuzzyLexicon(terms)
    schema = pa.schema([("term", pa.int64()), ("edits", pa.int64())])
    matched = with_arrow_columns(
        counts, lambda w: dict(zip(schema.names, lexicon.match(w))), schema, ["word"]
    )
    matched = materialize(matched.where(F.col("term") != NO_TERM))
    is_benign = (F.col("edits") > 0) & (F.col("clean") >= F.col("toxic"))
    benign = matched.where(is_benign).select("word")
    term_counts = matched.groupBy("term", "edits").agg(
        F.sum(F.when(is_benign, 0).otherwise(F.col("toxic"))),
        F.sum(F.when(is_benign, 1).otherwise(F.col("toxic") + F.col("clean"))),
    )
    term, edits, n_toxic, n_total = (
        c.to_numpy() for c in term_counts.toArrow().columns
    )
    toxic, total = np.zeros((2, len(terms), 3))
    toxic[term, edits], total[term, edits] = n_toxic, n_total
    weights = [np.ones(len(terms))]
    for distance in range(3):
        weights.append(
            (toxic[:, distance] + 2 * weights[-1]) / (total[:, distance] + 2)
        )
    benign_words = sorted(benign.toArrow()["word"].to_pylist())
    return np.column_stack(weights[1:]), benign_words
