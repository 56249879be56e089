"""A SentencePiece model as a cascade of weighted transducers over the tropical semiring.

    text ∘ normaliser ∘ (pieces ∪ byte fallback)* ∘ merge filter

In a unigram model, each piece is weighted by its negative log probability and there is no filter.
BPE scores are merge ranks, so summing them is meaningless. However, a sequence is the BPE encoding
if and only if BPE reproduces each adjacent pair in isolation (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The filter assigns infinite weight to all other pairs, so the
shortest path matches the model's own encoding in both cases.
"""

import re
from array import array
from collections.abc import Iterable
from functools import partial
from heapq import heappop, heappush, heappushpop
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceNormalizer
from sentencepiece import sentencepiece_model_pb2 as model_format

from cartlake.llm.batches import (
    BoundedCache,
    offsets_and_bytes,
    to_python_strings,
    strings_from_buffers,
)

SPACE_MARKER = "▁"
FALLBACK_PENALTY = 10.0
PATH_CACHE_BYTES = 96 << 20


def _escape_char_class(characters: set[str]) -> str:
    return re.escape("".join(sorted(characters)))


class Normaliser:
    """The deterministic first stage: longest-match rewrite rules, then whitespace handling."""

    def __init__(self, rules: dict[str, str], adds_prefix: bool, collapse_spaces: bool):
        self.adds_prefix = adds_prefix
        self._rules = rules
        self._squeezes_spaces = collapse_spaces
        self._longest = max(map(len, rules), default=0)
        single_chars = _escape_char_class(
            {source for source in rules if len(source) == 1}
        )
        suffix_chars = _escape_char_class(
            {char for source in rules for char in source[1:]}
        )
        patterns = [
            suffix_chars and f".?[{suffix_chars}]+",
            single_chars and f"[{single_chars}]",
        ]
        self._rewritable = re.compile("|".join(filter(None, patterns)), re.DOTALL)

    def _rewrite(self, match: re.Match) -> str:
        text, offset, output = match[0], 0, []
        while offset < len(text):
            candidates = (
                text[offset : offset + length] for length in range(self._longest, 0, -1)
            )
            source = next(filter(self._rules.__contains__, candidates), text[offset])
            output.append(self._rules.get(source, source))
            offset += len(source)
        return "".join(output)

    def __call__(self, text: str) -> str:
        if self._rules:
            text = self._rewritable.sub(self._rewrite, text)
        if self._squeezes_spaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(f" {SPACE_MARKER}")
        return (f" {text}" if text and self.adds_prefix else text).replace(
            SPACE_MARKER, " "
        )


def _arcs_by_state(
    weights: dict[str, float], fallback_weight: float
) -> dict[str, tuple]:
    """Map each piece prefix to the arcs along its path, by lowest weight and then longest piece.

    The arcs form a linked list of (weight, piece, next arc).
    """
    arcs = {}
    for state in {
        piece[:length] for piece in weights for length in range(1, len(piece) + 1)
    }:
        prefixes = [state[:length] for length in range(2, len(state) + 1)]
        state_arcs = [(weights.get(state[0], fallback_weight), state[0])]
        state_arcs += [
            (weights[piece], piece) for piece in prefixes if piece in weights
        ]
        for weight, piece in sorted(state_arcs, key=lambda arc: -arc[0]):
            arcs[state] = (weight, piece, arcs.get(state))
    return arcs


def _splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of byte pairs that no piece or character spans, so every path splits them."""
    splittable = np.ones((256, 256), bool)
    splittable[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        splittable[pair] = False
    return splittable


def _passes_merge_filter(scores: dict[str, float], pair: tuple[str, str]) -> bool:
    """Return whether BPE reproduces `pair`. The full filter is far too large to precompute."""
    parts = list("".join(pair))
    while len(parts) > 1:
        ranks = [scores.get(left + right, -inf) for left, right in pairwise(parts)]
        merge_index = ranks.index(max(ranks))
        if ranks[merge_index] == -inf:
            break
        parts[merge_index : merge_index + 2] = [
            parts[merge_index] + parts[merge_index + 1]
        ]
    return parts == [piece for piece in pair if piece]


class _Lattice:
    """The loop over pieces and byte fallback, followed by the merge filter if the model is BPE."""

    def __init__(
        self, scores: dict[str, float], ids: dict[str | int, int], merges: bool
    ):
        """Build the lattice. `ids` is keyed by text for normal pieces, by value for byte pieces."""
        weights = {piece: 0.0 if merges else -score for piece, score in scores.items()}
        self._fallback = max(weights.values()) + FALLBACK_PENALTY
        self._arcs = _arcs_by_state(weights, self._fallback)
        self._ids = ids
        self._filter = (
            BoundedCache(partial(_passes_merge_filter, scores)) if merges else None
        )

    def _search(self, segment: str) -> dict[int, str]:
        """Run Dijkstra's algorithm and return the best path's last piece at each settled position.

        The segment is composed with the cascade lazily, as the search advances. Ties are broken
        in favour of the path that has consumed the most input.
        """
        arcs = self._arcs
        merge_filter = self._filter
        length = len(segment)
        distance = 0.0
        end = 0
        queue = []
        last_pieces = {0: ""}
        while end < length:
            start, stop, state = end, end + 1, segment[end]
            while stop < length and (next_state := segment[start : stop + 1]) in arcs:
                stop, state = stop + 1, next_state
            arc = arcs.get(state) or (self._fallback, state, None)
            best = heappushpop(queue, (distance + arc[0], -start, distance, arc))
            while True:
                distance, neg_start, start_distance, (_, piece, arc) = best
                if arc:
                    heappush(
                        queue, (start_distance + arc[0], neg_start, start_distance, arc)
                    )
                start, end = -neg_start, len(piece) - neg_start
                if end not in last_pieces and (
                    merge_filter is None or merge_filter[last_pieces[start], piece]
                ):
                    break
                best = heappop(queue)
            last_pieces[end] = piece
        return last_pieces

    def shortest_path(self, segment: str) -> bytes:
        """Return the token ids on a segment's shortest path, packed as 32-bit integers."""
        last_pieces = self._search(segment)
        end = len(segment)
        ids = array("i")
        while end:
            piece = last_pieces[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1].tobytes()


def _parse_supported_model(model_bytes: bytes) -> "model_format.ModelProto":
    model = model_format.ModelProto.FromString(model_bytes)
    piece_types = model.SentencePiece
    trainer_spec = model.trainer_spec
    if (
        trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
        or not (trainer_spec.byte_fallback and model.normalizer_spec.escape_whitespaces)
        or trainer_spec.treat_whitespace_as_suffix
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        )
    ):
        raise ValueError(
            "Only plain unigram and BPE models with byte fallback are supported"
        )
    return model


class PieceTransducer:
    """The compiled cascade for a unigram or BPE model, with the surface bytes of each token id."""

    def __init__(self, model_bytes: bytes):
        model = _parse_supported_model(model_bytes)
        rules = {}
        trainer_spec = model.trainer_spec
        norm_spec = model.normalizer_spec
        if norm_spec.precompiled_charsmap:
            rules = dict(SentencePieceNormalizer(model_proto=model_bytes).decompile())
        self.normaliser = Normaliser(
            rules, norm_spec.add_dummy_prefix, norm_spec.remove_extra_whitespaces
        )
        self.surfaces: list[bytes] = []
        ids, scores = {}, {}
        for token_id, entry in enumerate(model.pieces):
            surface = (
                trainer_spec.unk_surface.encode()
                if entry.type == entry.UNKNOWN
                else b""
            )
            if entry.type == entry.BYTE:
                surface = bytes.fromhex(entry.piece[3:5])
                ids[surface[0]] = token_id
            elif entry.type == entry.NORMAL:
                piece = entry.piece.replace(SPACE_MARKER, " ")
                surface, ids[piece], scores[piece] = (
                    piece.encode(),
                    token_id,
                    entry.score,
                )
            self.surfaces.append(surface)
        lattice = _Lattice(
            scores, ids, merges=trainer_spec.model_type == trainer_spec.BPE
        )
        self._paths = BoundedCache(lattice.shortest_path, PATH_CACHE_BYTES)
        self._unspanned = _splittable_byte_pairs(scores)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Texts are split at boundaries common to all paths, and duplicate segments share one search.
        """
        normalised = pa.array(
            map(self.normaliser, texts.to_pylist()), pa.large_string()
        )
        offsets, data = offsets_and_bytes(normalised)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._unspanned[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = strings_from_buffers(boundaries, data).dictionary_encode()
        paths = map(self._paths.__getitem__, to_python_strings(segments.dictionary))
        path_offsets, ids = offsets_and_bytes(
            pa.array(paths, pa.large_binary()).take(segments.indices)
        )
        list_offsets = path_offsets[np.searchsorted(boundaries, offsets)] // 4
        return pa.ListArray.from_arrays(list_offsets, ids.view(np.int32))
