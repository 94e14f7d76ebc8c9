"""SentencePiece encoding and decoding by shared-prefix Viterbi search.

Each task encodes a distinct word once and caches the result. The uncached words in a batch slice are sorted, which
gives a depth-first traversal of their trie. The forward-pass state is kept along the current path, so each prefix is
computed once for all words that share it.

For a unigram model, the forward pass maximises the sum of piece scores. BPE scores are merge ranks and cannot be
meaningfully summed, so the pass validates transitions instead: two pieces may be adjacent only if applying BPE merges
to their characters yields exactly those two pieces. Exactly one path consists solely of valid transitions, and it
matches the BPE tokenization (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Both methods produce
the same ids as SentencePiece.
"""

import math
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from patronage.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    compute_columns,
    to_binary_array,
    texts_to_byte_buffer,
)
from patronage.llm.columns import text_or_empty

_WORD_BOUNDARY_MARKER = "▁"
_TOKEN_IDS_SCHEMA = "token_ids array<int>"
# Each per-task cache (words, transitions, etc.) evicts entries once it exceeds this size.
_MAX_CACHE_SIZE = 400_000
_DECODE_BATCH_SIZE = 2**19
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Trie node: (last piece of the best path, score of that path, longest suffix that is a proper prefix of a piece).
_Node = tuple[str, float, str]


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the word boundary marker replaced by a plain space in its pieces.

    ``surfaces`` holds the decoded bytes of each id, followed by an empty sentinel entry for out-of-range ids.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    unknown_score: float
    byte_ids: list[int]
    surfaces: pa.Array
    merges_pairs: bool
    adds_space: bool


def load_model(path: str | Path) -> PieceModel:
    """Load a lossless unigram or BPE model, which must have byte fallback and no normalisation."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    piece_type = ModelProto.SentencePiece
    normalizer = proto.normalizer_spec
    trainer = proto.trainer_spec
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not trainer.byte_fallback
    ):
        raise ValueError(
            "The model must have byte fallback and must not normalise text."
        )
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("The model must be a unigram or BPE model.")

    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = [b""] * len(proto.pieces)
    for piece_id, entry in enumerate(proto.pieces):
        piece = entry.piece.replace(_WORD_BOUNDARY_MARKER, " ")
        if entry.type == piece_type.USER_DEFINED or " " in piece.lstrip(" "):
            raise ValueError(
                f"The piece {entry.piece!r} is user-defined or spans words."
            )
        if entry.type == piece_type.NORMAL:
            ids[piece], scores[piece], surfaces[piece_id] = (
                piece_id,
                entry.score,
                piece.encode(),
            )
        elif entry.type == piece_type.BYTE:
            surfaces[piece_id] = bytes([int(piece[1:-1], 16)])
            byte_ids[surfaces[piece_id][0]] = piece_id
        elif entry.type == piece_type.UNKNOWN:
            surfaces[piece_id] = trainer.unk_surface.encode()
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    is_bpe = trainer.model_type == TrainerSpec.BPE
    surfaces = pa.array([*surfaces, b""], pa.large_binary())
    return PieceModel(
        ids,
        scores,
        unknown_score,
        byte_ids,
        surfaces,
        is_bpe,
        normalizer.add_dummy_prefix,
    )


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``token_ids`` of every row, preserving order and duplicates without a shuffle.

    Null or empty text yields no tokens. Text is never truncated, and out-of-vocabulary characters use byte fallback.
    A ``keep`` column named ``token_ids`` is overwritten.
    """
    return compute_columns(
        docs, text_or_empty(text_col), keep, _TOKEN_IDS_SCHEMA, _Encoder(model).encode
    )


def encode_with_round_trip_check(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode like :func:`encode`, and in the same pass set ``round_trip`` to whether decoding restores the text."""
    encoder = _Encoder(model)

    def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
        [ids] = encoder.encode(texts)
        return [ids, pc.equal(_decode_token_ids(model, ids), texts)]

    return compute_columns(
        docs,
        text_or_empty(text_col),
        keep,
        f"{_TOKEN_IDS_SCHEMA}, round_trip boolean",
        encode_and_verify,
    )


def decode(
    df: DataFrame,
    model: PieceModel,
    *,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the decoded ``text`` of every row.

    This is the inverse of :func:`encode`, except that the word boundary marker U+2581 decodes to a space. Null arrays,
    null ids, control ids and out-of-range ids produce no text, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = F.col(ids_col).cast("array<int>")
    return compute_columns(
        df,
        ids,
        keep,
        "text string",
        lambda id_lists: [_decode_token_ids(model, id_lists)],
        _DECODE_BATCH_SIZE,
    )


def _decode_token_ids(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = texts_to_byte_buffer(
        model.surfaces.take(np.minimum(ids.view(np.uint32), len(model.surfaces) - 1))
    )
    offsets = offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    decoded = (
        str(data[start:end].data, "utf-8", "replace")
        for start, end in pairwise(offsets)
    )
    return pa.array(
        [text.removeprefix(" " * model.adds_space) for text in decoded], pa.string()
    )


class _MemoCache(dict):
    """A memoization cache that computes values on first access and is cleared when full."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) > _MAX_CACHE_SIZE:
            self.clear()
        result = self[key] = self.compute(key)
        return result


class _Encoder:
    """A SentencePiece encoder with per-task caches."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.beginnings = {
            piece[:end] for piece in model.ids for end in range(len(piece))
        }
        self.words: dict[str, bytes] = {}
        self.endings, self.transitions, self.histories = map(
            _MemoCache, (self._endings, self._may_follow, self._history)
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        texts = pc.replace_substring(texts, _WORD_BOUNDARY_MARKER, " ")
        if self.model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = texts_to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = (
            to_binary_array(data, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )

        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.words) > _MAX_CACHE_SIZE:
            self.words = {
                word: self.words[word] for word in distinct_words if word in self.words
            }
        self.words.update(
            self._walk(
                sorted(word for word in distinct_words if word not in self.words)
            )
        )
        ids, id_offsets = texts_to_byte_buffer(
            pa.array(map(self.words.get, distinct_words), pa.large_binary()).take(
                dict_encoded.indices
            )
        )
        return [
            to_list_array(
                ids.view(np.int32),
                id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
            )
        ]

    def _walk(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each of the sorted words with its packed ids. ``path[n]`` is the node for the first n characters."""
        step = self._allowed_step if self.model.merges_pairs else self._best_step
        path, prev_word = [("", 0.0, "")], ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for character in word[prefix_len:]:
                path.append(step(path, character))
            prev_word = word
            yield word, self._trace_back(path)

    def _trace_back(self, path: list[_Node]) -> bytes:
        vocab = self.model.ids
        ids = array("i")
        end = len(path) - 1
        while end:
            piece = path[end][0]
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids.extend(
                    self.model.byte_ids[byte] for byte in reversed(piece.encode())
                )
            end -= len(piece)
        ids.reverse()
        return ids.tobytes()

    def _endings(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that is a proper prefix of a piece, and all multi-character suffix pieces."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        partial_match = next(suffix for suffix in suffixes if suffix in self.beginnings)
        return partial_match, [
            suffix for suffix in suffixes[:-2] if suffix in self.model.ids
        ]

    def _best_step(self, path: list[_Node], character: str) -> _Node:
        partial_match, candidates = self.endings[path[-1][2] + character]
        nodes = (
            (
                piece,
                path[-len(piece)][1]
                + self.model.scores.get(piece, self.model.unknown_score),
                partial_match,
            )
            for piece in [*candidates, character]
        )
        return max(nodes, key=lambda node: node[1])

    def _allowed_step(self, path: list[_Node], character: str) -> _Node:
        partial_match, candidates = self.endings[path[-1][2] + character]
        for piece in candidates:
            if self.transitions[path[-len(piece)][0], piece]:
                return piece, 0.0, partial_match
        return character, 0.0, partial_match

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Check that BPE can produce the right piece and no cross-boundary merge applies before both are complete."""
        left, right = pair
        if self.histories[right][-1][0] != right:
            return False
        if not left:
            return True
        left_states = iter(self.histories[left])
        right_states = iter(self.histories[right])
        (_, last, left_score), (first, _, right_score) = next(left_states), next(
            right_states
        )
        while True:
            boundary_score = self.model.scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, last, left_score = next(left_states)
            else:
                first, _, right_score = next(right_states)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a piece in isolation."""
        symbols, states = list(piece), []
        while not states or states[-1][2] > -math.inf:
            scores = [
                self.model.scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ] or [-math.inf]
            states.append((symbols[0], symbols[-1], max(scores)))
            merge_index = scores.index(max(scores))
            symbols[merge_index : merge_index + 2] = [
                "".join(symbols[merge_index : merge_index + 2])
            ]
        return states
