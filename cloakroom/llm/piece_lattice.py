"""SentencePiece segmentation as a best-path search that can be split into max-plus transfer matrices.

Lattice nodes are the occurrences of vocabulary pieces in the normalized text. In a unigram model, a transition
is scored by its piece. BPE models fit the same formulation: a sequence of pieces is the BPE encoding of its text
if and only if every adjacent pair, encoded in isolation, yields the same two pieces. A transition within such a
pair costs 1 and all other transitions are invalid, so the only remaining path matches SentencePiece's output.

The *state* at a chunk boundary is the last piece that starts before it, stored as start and end offsets relative
to the boundary. A chunk's *transfer matrix* holds the best score from each entry state to each exit state.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache, reduce
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

type State = tuple[int, int]
type Matrix = dict[tuple[State, State], float]

NO_PIECE: State = (0, 0)

# Appending these protobuf fields to a model disables its character map, dummy prefix and whitespace trimming.
_WITHOUT_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# A unigram model scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10


class Chunk(NamedTuple):
    """Covers the pieces that start in ``context[first:last]``, with one maximum piece length of context per side."""

    context: str
    first: int
    last: int


class PieceModel:
    """A BPE or unigram SentencePiece model. Only the serialized model is pickled; workers rebuild derived state."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized

    def __reduce__(self):
        return PieceModel, (self._serialized,)

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> PieceModel:
        """Load a ``.model`` file. The file does not need to exist on the executors."""
        return cls(Path(path).read_bytes())

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    def split(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Normalize a text and split it into evenly sized chunks, ignoring piece boundaries."""
        text, overlap = self.processor.normalize(text), self._longest
        num_chunks = max(1, math.ceil(len(text) / max(chunk_chars, 4 * overlap)))
        chunks = []
        for first, last in pairwise(
            len(text) * i // num_chunks for i in range(num_chunks + 1)
        ):
            start = max(0, first - overlap)
            chunks.append(
                Chunk(text[start : last + overlap], first - start, last - start)
            )
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> Matrix:
        """Score the valid entry-to-exit transitions, up to a shared constant that does not affect the best path.

        Every path passes through each *seam*, a split point that no piece spans. If the chunk contains one, the
        matrix has rank one, and only the text before the first seam and after the last needs to be searched.
        """
        text, first, last = chunk
        seams = self._outer_seams(chunk)
        tail_scores = (
            self._search(text, (seams[1],) * 2, last).scores() if seams else {}
        )
        matrix = {}
        for entry in self._covering(text, first):
            if seams:
                head_score = max(
                    self._search(text, entry, seams[0]).scores().values(), default=None
                )
                exits = (
                    {}
                    if head_score is None
                    else {
                        piece: head_score + score
                        for piece, score in tail_scores.items()
                    }
                )
            else:
                exits = self._search(text, entry, last).scores()
            matrix |= {
                (_shift_state(entry, -first), _shift_state(piece, -last)): score
                for piece, score in exits.items()
            }
        return matrix

    def backtrace(self, chunk: Chunk, entry: State, exit: State) -> np.ndarray:
        """Return the piece ids on the best path between two states. SentencePiece encodes the text between seams."""
        text, first, last = chunk
        entry = _shift_state(entry, first)
        exit = _shift_state(exit, last)
        if seams := self._outer_seams(chunk):
            head_paths = self._search(text, entry, seams[0])
            scores = head_paths.scores()
            segments = [
                *map(self._ids, head_paths.pieces(max(scores, key=scores.get))),
                self._bare.encode_as_numpy(text[seams[0] : seams[1]]),
                *map(self._ids, self._search(text, (seams[1],) * 2, last).pieces(exit)),
            ]
        else:
            segments = [*map(self._ids, self._search(text, entry, last).pieces(exit))]
        # SentencePiece collapses consecutive unknown characters into one id. The run may start in the previous chunk.
        ids = np.concatenate(
            [self._ids(text[slice(*entry)])[-1:] or [-1], *segments]
        ).astype(np.int32)
        is_unknown = ids == self.processor.unk_id()
        return ids[1:][~(is_unknown[1:] & is_unknown[:-1])]

    def _search(self, text: str, entry: State, stop: int) -> _ViterbiPaths:
        """Run a Viterbi search from the ``entry`` piece to every piece that reaches ``stop``."""
        best: dict[int, dict[int, tuple[float, int]]] = defaultdict(
            dict, {entry[1]: {entry[0]: (0.0, -1)}}
        )
        for start in range(entry[1], stop):
            if incoming := best.get(start):
                for end in self._ends(text, start):
                    piece = text[start:end]
                    steps = [
                        (score + self._step(text[prev:start], piece), prev)
                        for prev, (score, _) in incoming.items()
                    ]
                    if (best_step := max(steps))[0] > -math.inf:
                        best[end][start] = best_step
        return _ViterbiPaths(text, entry, stop, best)

    def _ends(self, text: str, start: int) -> Iterator[int]:
        """Yield the end offset of each piece at ``start``. A single character is always a piece, even if unknown."""
        yield start + 1
        for end in range(start + 2, len(text) + 1):
            if text[start:end] not in self._prefixes:
                return
            if text[start:end] in self._pieces:
                yield end

    def _covering(self, text: str, offset: int) -> list[State]:
        """Return the pieces that contain the character before ``offset``."""
        starts = range(max(0, offset - self._longest), offset)
        return [
            (start, end)
            for start in starts
            for end in self._ends(text, start)
            if end >= offset
        ] or [NO_PIECE]

    def _outer_seams(self, chunk: Chunk) -> tuple[int, int] | None:
        def is_seam(offset: int) -> bool:
            starts = reversed(range(max(0, offset - self._longest), offset))
            return not any(
                end > offset
                for start in starts
                for end in self._ends(chunk.context, start)
            )

        offsets = range(chunk.first, chunk.last)
        first = next(filter(is_seam, offsets), None)
        return (
            None if first is None else (first, next(filter(is_seam, reversed(offsets))))
        )

    def _ids(self, piece: str) -> list[int]:
        return (
            [self._pieces[piece]] if piece in self._pieces else self._bare.encode(piece)
        )

    @cached_property
    def _step(self) -> Callable[[str, str], float]:
        """The transition function, which scores a piece given the previous piece."""
        try:
            self._bare.nbest_encode("a", nbest_size=1)
        except RuntimeError:
            return lru_cache(2**16)(self._merge_step)
        scores = {
            piece: self.processor.get_score(piece_id)
            for piece, piece_id in self._pieces.items()
        }
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        return lambda _, piece: scores.get(piece, unknown_score)

    def _merge_step(self, prev_piece: str, piece: str) -> float:
        pair_ids = self._ids(prev_piece) + self._ids(piece)
        is_valid = (
            self._bare.encode(prev_piece + piece) == pair_ids
            or pair_ids == [self.processor.unk_id()] * 2
        )
        return -1.0 if is_valid else -math.inf

    @cached_property
    def _bare(self) -> SentencePieceProcessor:
        """A processor with normalization disabled, for encoding spans of already normalized text."""
        return SentencePieceProcessor(
            model_proto=self._serialized + _WITHOUT_NORMALIZATION
        )

    @cached_property
    def _pieces(self) -> dict[str, int]:
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = (
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        )
        return {model.id_to_piece(piece_id): piece_id for piece_id in piece_ids}

    @cached_property
    def _prefixes(self) -> set[str]:
        return {
            piece[:length]
            for piece in self._pieces
            for length in range(2, len(piece) + 1)
        }

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self._pieces))


class _ViterbiPaths(NamedTuple):
    """Viterbi table. ``best[end][start]`` holds a piece's best path score and its predecessor's start offset."""

    text: str
    entry: State
    stop: int
    best: dict[int, dict[int, tuple[float, int]]]

    def scores(self) -> dict[State, float]:
        final_ends = (end for end in self.best if end >= self.stop)
        return {
            (start, end): score
            for end in final_ends
            for start, (score, _) in self.best[end].items()
        }

    def pieces(self, exit: State) -> list[str]:
        """Return the pieces on the best path from the entry (exclusive) to ``exit`` (inclusive)."""
        pieces, (start, end) = [], exit
        while (start, end) != self.entry:
            pieces.append(self.text[start:end])
            start, end = self.best[end][start][1], start
        return pieces[::-1]


def boundary_states(matrices: Sequence[Matrix]) -> list[State]:
    """Return the ``len(matrices) + 1`` chunk boundary states on a document's best path.

    Adjacent matrices are multiplied in the max-plus semiring using a balanced tree reduction. Each cell of a
    product records the intermediate states that produced its score.
    """
    level = [
        {cell: (score, ()) for cell, score in matrix.items()} for matrix in matrices
    ]
    while len(level) > 1:
        level = [reduce(_max_plus_product, pair) for pair in batched(level, 2)]
    (entry, exit), (_, inner_states) = max(
        level[0].items(), key=lambda cell: cell[1][0]
    )
    return [entry, *inner_states, exit]


def _max_plus_product(left: dict, right: dict) -> dict:
    right_rows = defaultdict(list)
    for (middle, exit), value in right.items():
        right_rows[middle].append((exit, *value))
    product = {}
    for (entry, middle), (left_score, left_states) in left.items():
        for exit, right_score, right_states in right_rows[middle]:
            if (entry, exit) not in product or left_score + right_score > product[
                entry, exit
            ][0]:
                product[entry, exit] = (
                    left_score + right_score,
                    (*left_states, middle, *right_states),
                )
    return product


def _shift_state(state: State, offset: int) -> State:
    return state[0] + offset, state[1] + offset
