"""Subword segmentation using joins and an array fold, all in native Spark expressions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.arrays import to_list_array
from chronofleet.llm.pieces import PieceGains, PieceModel

MAX_WORD_LENGTH = 256
END_OF_WORD = "\0"
_MAX_PIECES = 1_000_000
# Start and size of the Unicode surrogate range, whose code points are not valid in text.
_SURROGATES, _SURROGATE_COUNT = 0xD800, 0x800


def pack_ids(ids: list[int]) -> str:
    """Encode each ID as a character. Strings are much cheaper to extend and shuffle than arrays."""
    return "".join(chr(n + 1 + _SURROGATE_COUNT * (n + 1 >= _SURROGATES)) for n in ids)


def unpack_words(packed: str) -> pa.ListArray:
    """Decode packed words, each terminated by ``END_OF_WORD``, into one list of IDs per word."""
    code_points = np.frombuffer(packed.encode("utf-32-le"), "<i4")
    ends = np.flatnonzero(code_points == 0)
    code_points = code_points[code_points != 0]
    code_points[code_points >= _SURROGATES] -= _SURROGATE_COUNT
    return to_list_array(code_points - 1, np.append(0, ends - np.arange(len(ends))))


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``piece_ids`` of each ``word``, in ``pack_ids`` format. Rows must be distinct.

    Every substring up to the length of the longest piece is joined to the piece table. The
    matches are the edges of the word's lattice, over which ``aggregate`` runs the Viterbi
    algorithm. No shuffle is needed if the input is partitioned by any of its columns.
    Words must have between 1 and ``MAX_WORD_LENGTH`` characters, which bounds the lattice size.
    """
    if len(model.ids) > _MAX_PIECES:
        raise ValueError(
            f"A piece table of over {_MAX_PIECES} rows is too large to broadcast."
        )
    gains = model.gains(MAX_WORD_LENGTH)
    # Sorting by a hash first avoids most full-key comparisons.
    lattices = (
        _build_edges(words, model, gains)
        .groupBy(F.xxhash64("word"), *words.columns)
        .agg(F.collect_list("edge").alias("edges"))
    )
    best_path = _find_best_path(F.sort_array("edges"), model, gains)
    return lattices.select(*words.columns, best_path.alias("piece_ids"))


def _build_edges(words: DataFrame, model: PieceModel, gains: PieceGains) -> DataFrame:
    """Return one row per lattice ``edge``, including fallbacks for out-of-vocabulary characters."""
    gain_type = pa.list_(pa.int64()) if model.is_bpe else pa.float64()
    pieces = words.sparkSession.createDataFrame(
        pa.table(
            {
                "piece": list(gains.of_piece),
                "ids": [pack_ids([model.ids[piece]]) for piece in gains.of_piece],
                "gain": pa.array(gains.of_piece.values(), gain_type),
            }
        )
    )
    start, end = F.col("start"), F.col("end")
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "start",
            F.explode(F.sequence(F.greatest(end - model.longest, F.lit(0)), end - 1)),
        )
        .withColumn("piece", F.substring("word", start + 1, end - start))
    )
    unknown_gain = F.lit(gains.unknown).cast(pieces.schema["gain"].dataType)
    edge = F.struct(
        end,
        start,
        F.coalesce("ids", _get_fallback_ids(F.col("piece"), model)).alias("ids"),
        F.coalesce("gain", unknown_gain).alias("gain"),
    )
    return (
        substrings.join(F.broadcast(pieces), "piece", "left")
        .where(F.col("ids").isNotNull() | (end - start == 1))
        .select(*words.columns, edge.alias("edge"))
    )


def _find_best_path(edges: Column, model: PieceModel, gains: PieceGains) -> Column:
    """Return the IDs on the Viterbi path. ``edges`` must be sorted by end, then by start.

    The accumulator holds one cell with the best path to each finalized position, plus the best
    candidate for the next. A position is finalized by its last edge, which spans one character.
    Ties go to the path with the longer last piece, matching the tokenizer.
    """

    def make_cell(score: Column, last_start: Column, ids: Column) -> Column:
        return F.struct(
            score.alias("score"), (-last_start).alias("reach"), ids.alias("ids")
        )

    def make_state(cells: Column, best: Column) -> Column:
        return F.struct(cells.alias("cells"), best.alias("best"))

    def relax_edge(acc: Column, edge: Column) -> Column:
        predecessor = acc["cells"][edge["start"]]

        def select_best(score: Column) -> Column:
            ids = F.concat(predecessor["ids"], edge["ids"])
            return F.greatest(acc["best"], make_cell(score, edge["start"], ids))

        if model.is_bpe:
            merges = F.transform(
                edge["gain"], lambda merge: merge - edge["start"] * gains.step
            )
            piece_score = F.sort_array(
                F.concat(predecessor["score"], merges), asc=False
            )
            char_score = predecessor["score"]
        else:
            piece_score = char_score = predecessor["score"] + edge["gain"]
        finalized = make_state(
            F.array_append(acc["cells"], select_best(char_score)), F.lit(None)
        )
        is_last_edge = edge["end"] == edge["start"] + 1
        return F.when(is_last_edge, finalized).otherwise(
            make_state(acc["cells"], select_best(piece_score))
        )

    score_type, initial_score = (
        ("array<bigint>", F.array()) if model.is_bpe else ("double", F.lit(0))
    )
    cell_type = f"struct<score: {score_type}, reach: int, ids: string>"
    initial_state = make_state(
        F.array(make_cell(initial_score, F.lit(0), F.lit(""))), F.lit(None)
    )
    initial_state = initial_state.cast(
        f"struct<cells: array<{cell_type}>, best: {cell_type}>"
    )
    return F.element_at(F.aggregate(edges, initial_state, relax_edge)["cells"], -1)[
        "ids"
    ]


def _get_fallback_ids(character: Column, model: PieceModel) -> Column:
    """Return up to four byte-fallback IDs for an out-of-vocabulary character, or the unknown ID."""
    if model.byte_ids is None:
        return F.lit(pack_ids([model.unknown_id]))
    byte_values = [
        F.conv(F.substring(F.hex(character), pos, 2), 16, 10).cast("int")
        for pos in (1, 3, 5, 7)
    ]
    ids = [
        F.substring(F.lit(pack_ids(model.byte_ids)), byte + 1, 1)
        for byte in byte_values
    ]
    return F.concat_ws("", *ids)
