"""A SentencePiece vocabulary, scored so that a word's best lattice path is its encoding.

Unigram models use their log probabilities as scores. BPE models only define a merge order, and
summing merge ranks does not reproduce the tokenizer's output. BPE encoding is still a best-path
problem if each path is scored by the sorted list of all merges that build its pieces, compared
lexicographically: BPE always applies the best available merge, so its list beats that of any
other path at the first difference.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chronofleet.llm.arrays import (
    to_blobs,
    to_list_array,
    from_blobs,
    lengths_to_offsets,
)
from chronofleet.llm.workers import CHUNK_BYTES, iter_chunk_slices

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest score.
SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
# This byte never occurs in valid UTF-8.
_NO_TEXT_SENTINEL = b"\xff"

_Piece = ModelProto.SentencePiece
_Merge = tuple[int, int]


@dataclass(frozen=True)
class PieceGains:
    """Each piece's contribution to a path score; higher is better.

    In a unigram model a gain is a scalar. In a BPE model it is a descending list with one value
    per merge. Each value drops by ``step`` for every character before the piece, because ties
    go to the leftmost merge. ``unknown`` is the gain of an out-of-vocabulary character.
    """

    of_piece: Mapping[str, float | list[int]]
    unknown: float | list[int]
    step: int = 0


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece ``.model`` file. Pieces are exposed with plain spaces."""

    serialized: bytes

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model from the submitting machine, defaulting to the one in ``TOKENIZER_DIR``."""
        model_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        return cls(model_file.read_bytes())

    def __post_init__(self) -> None:
        trainer_spec = self._proto.trainer_spec
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
            or any(
                p.type in (_Piece.USER_DEFINED, _Piece.UNUSED)
                for p in self._proto.pieces
            )
        ):
            raise ValueError(
                "Only unigram and BPE models are supported, with spaces in front of words "
                "and without user-defined or unused pieces."
            )

    def __getstate__(self) -> dict:
        return {"serialized": self.serialized}

    @cached_property
    def _proto(self) -> ModelProto:
        return ModelProto.FromString(self.serialized)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @property
    def is_bpe(self) -> bool:
        return self._proto.trainer_spec.model_type == TrainerSpec.BPE

    @property
    def unknown_id(self) -> int:
        return self._processor.unk_id()

    @cached_property
    def ids(self) -> dict[str, int]:
        """The id of each piece that can match text."""
        return {
            piece.piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(self._proto.pieces)
            if piece.type == _Piece.NORMAL
        }

    @cached_property
    def longest(self) -> int:
        """The maximum piece length in characters."""
        return max(map(len, self.ids))

    @cached_property
    def byte_ids(self) -> list[int] | None:
        """The piece id of each byte, or None if byte fallback is disabled."""
        if not self._proto.trainer_spec.byte_fallback:
            return None
        return [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    def gains(self, max_word_length: int) -> PieceGains:
        """Compute the piece gains for words of at most ``max_word_length`` characters."""
        scores = {
            piece: self._proto.pieces[piece_id].score
            for piece, piece_id in self.ids.items()
        }
        if self.is_bpe:
            return _compute_merge_gains(scores, max_word_length)
        return PieceGains(scores, min(scores.values()) - _UNKNOWN_PENALTY)

    def split(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """Normalise texts and split them into words at boundaries that no piece can span.

        Returns the distinct words, each occurrence's slot (dictionary index), and each text's
        word count.
        """
        words, counts = [], []
        for chunk in iter_chunk_slices(np.diff(from_blobs(texts)[1]), CHUNK_BYTES):
            content, text_offsets = from_blobs(
                self._normalize(texts[chunk].cast(pa.string()))
            )
            is_boundary = np.ones(len(content) + 1, bool)
            is_boundary[1:-1] = self._separable.take(_get_byte_pairs(content))
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            words.append(
                to_blobs(content, word_offsets, pa.string()).dictionary_encode()
            )
            counts.append(np.diff(np.searchsorted(word_offsets, text_offsets)))
        encoded = pa.concat_arrays(words)
        return encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(counts)

    @cached_property
    def _separable(self) -> np.ndarray:
        """A mask of byte pairs that occur in no piece and whose second byte starts a character."""
        separable = (np.arange(1 << 16) & 0xC0) != 0x80
        vocab_bytes = _NO_TEXT_SENTINEL.join(piece.encode() for piece in self.ids)
        separable[_get_byte_pairs(np.frombuffer(vocab_bytes, np.uint8))] = False
        return separable

    def _normalize(self, texts: pa.Array) -> pa.Array:
        normalizer_spec = self._proto.normalizer_spec
        texts = texts.fill_null("")
        if (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        ):
            texts = pa.array(
                map(self._processor.normalize, texts.to_pylist()), pa.string()
            )
        elif normalizer_spec.add_dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.byte_ids is None:
            texts = pc.replace_substring_regex(texts, self._unknown_run, r"\1")
        return texts

    @cached_property
    def _unknown_run(self) -> str:
        """A regex for consecutive unknown characters, which the tokenizer maps to a single id."""
        known_chars = "".join(
            f"\\x{{{ord(char):x}}}" for char in sorted(set("".join(self.ids)))
        )
        return f"([^{known_chars}])[^{known_chars}]+"

    def encode_word(self, word: str) -> list[int]:
        """Encode one word from ``split`` using the native tokenizer's sequential search."""
        return self._word_processor.encode(word)

    @cached_property
    def _word_processor(self) -> SentencePieceProcessor:
        proto = ModelProto.FromString(self.serialized)
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        return SentencePieceProcessor(model_proto=proto.SerializeToString())

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        raw_texts = pc.binary_join(
            to_list_array(self._surfaces.take(ids), offsets), b""
        ).to_pylist()
        normalizer_spec = self._proto.normalizer_spec
        if normalizer_spec.remove_extra_whitespaces:
            raw_texts = [content.lstrip(_NO_TEXT_SENTINEL) for content in raw_texts]
        elif normalizer_spec.add_dummy_prefix:
            raw_texts = [
                content.removeprefix(_NO_TEXT_SENTINEL) for content in raw_texts
            ]
        texts = [
            content.replace(_NO_TEXT_SENTINEL, b" ").decode(errors="replace")
            for content in raw_texts
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        """The surface form of each id.

        Spaces in normal pieces become a sentinel, because only those may be stripped from the
        start of a decoded text.
        """
        surfaces = [b""] * len(self._proto.pieces)
        surfaces[self.unknown_id] = self._proto.trainer_spec.unk_surface.encode()
        for piece, piece_id in self.ids.items():
            surfaces[piece_id] = piece.encode().replace(b" ", _NO_TEXT_SENTINEL)
        for byte, piece_id in enumerate(self.byte_ids or []):
            surfaces[piece_id] = bytes([byte]).replace(
                _NO_TEXT_SENTINEL, "\ufffd".encode()
            )
        return pa.array(surfaces)


def _get_byte_pairs(content: np.ndarray) -> np.ndarray:
    return content[:-1].astype(np.uint16) << 8 | content[1:]


def _compute_merge_gains(
    scores: Mapping[str, float], max_word_length: int
) -> PieceGains:
    """Score the merges that build each piece by rank, position and follow-up merges."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    piece_merges = {piece: _trace_merges(piece, ranks) for piece in ranks}
    piece_merges = {
        piece: merges for piece, merges in piece_merges.items() if merges is not None
    }
    distinct_followups = {
        followups for merges in piece_merges.values() for _, followups in merges
    }
    # If one sequence is a prefix of another, the longer sorts first, as its next merge is sooner.
    sorted_followups = sorted(
        distinct_followups, key=lambda followups: (*followups, (len(ranks), 0))
    )
    followup_ranks = {
        followups: index for index, followups in enumerate(sorted_followups)
    }
    gains_by_piece = {
        piece: [
            -(
                (rank * max_word_length + position) * len(followup_ranks)
                + followup_ranks[followups]
            )
            for (rank, position), followups in merges
        ]
        for piece, merges in piece_merges.items()
    }
    return PieceGains(gains_by_piece, [], len(followup_ranks))


def _trace_merges(
    piece: str, ranks: Mapping[str, int]
) -> list[tuple[_Merge, tuple[_Merge, ...]]] | None:
    """Return the (rank, position) of each merge that builds a piece, or None if it is unreachable.

    A merge can enable higher-priority merges, which BPE applies immediately. These are recorded
    as its follow-ups, with positions relative to it.
    """
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        pairs = [
            (piece[start:end], start) for start, end in zip(boundaries, boundaries[2:])
        ]
        candidates = [(ranks[pair], start) for pair, start in pairs if pair in ranks]
        if not candidates:
            return None
        rank, start = min(candidates)
        del boundaries[boundaries.index(start) + 1]
        if merges and (rank, start) <= merges[-1][0]:
            head, followups = merges[-1]
            merges[-1] = head, (*followups, (rank, start - head[1]))
        else:
            merges.append(((rank, start), ()))
    return merges
