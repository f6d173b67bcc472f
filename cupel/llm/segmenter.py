"""Single-pass subword segmentation: an Aho-Corasick automaton finds the pieces that end at each position,
and the Viterbi algorithm tracks the best path to that position.

For a unigram model, the best path has the highest total score. A BPE model's scores only define the merge
order, so its paths have an extra constraint: two pieces may be adjacent only if running BPE on their
concatenation yields the same two pieces. Exactly one path satisfies it, and that path equals the result of
running BPE on the whole text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import math
from collections import deque
from itertools import pairwise

from cupel.llm.piece_models import BYTE, NORMAL, UNKNOWN, PieceModel

_NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 500_000


class Segmenter:
    """A subword tokenizer backed by an Aho-Corasick automaton over the vocabulary of ``model``."""

    def __init__(self, model: PieceModel):
        self._model = model
        normal_piece_ids = {
            model.pieces[piece_id]: piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == NORMAL
        }
        self._piece_scores = {
            piece: model.scores[piece_id]
            for piece, piece_id in normal_piece_ids.items()
        }
        self._byte_ids = {
            int(model.pieces[piece_id][1:-1], 16): piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == BYTE
        }
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._unknown_score = (
            min(self._piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        self._neighbours = _BpePairCache(model.pieces, self._piece_scores)
        self._lengths = [len(piece) for piece in model.pieces]

        self._children: list[dict[str, int]] = [{}]
        self._piece_at = [_NO_PIECE]
        for piece, piece_id in normal_piece_ids.items():
            self._insert(piece, piece_id)
        self._link_states()

    def _insert(self, piece: str, piece_id: int) -> None:
        state = 0
        for character in piece:
            if character not in self._children[state]:
                self._children[state][character] = len(self._children)
                self._children.append({})
                self._piece_at.append(_NO_PIECE)
            state = self._children[state][character]
        self._piece_at[state] = piece_id

    def _link_states(self) -> None:
        """Build each state's failure link (longest proper suffix) and output link (longest one that is a piece)."""
        self._failure, self._output = [0] * len(self._children), [0] * len(
            self._children
        )
        queue = deque(self._children[0].values())
        while queue:
            state = queue.popleft()
            for character, child in self._children[state].items():
                suffix = self._failure[child] = self._advance(
                    self._failure[state], character
                )
                self._output[child] = (
                    suffix
                    if self._piece_at[suffix] != _NO_PIECE
                    else self._output[suffix]
                )
                queue.append(child)

    def _advance(self, state: int, character: str) -> int:
        while state and character not in self._children[state]:
            state = self._failure[state]
        return self._children[state].get(character, 0)

    def encode(self, text: str) -> list[int]:
        """Return the piece ids of the best segmentation of ``text``, which must already be normalized."""
        scores = self._model.scores
        is_bpe = self._model.merges_pairs
        lengths = self._lengths
        piece_at = self._piece_at
        output_links = self._output
        is_valid_pair = self._neighbours
        best_scores = [0.0]
        backpointers = [_NO_PIECE]
        state = 0
        for character in text:
            state = match = self._children[state].get(character) or self._advance(
                state, character
            )
            best_score, best_id = -math.inf, _NO_PIECE
            while match:
                piece_id = piece_at[match]
                match = output_links[match]
                if (
                    piece_id == _NO_PIECE
                    or (
                        candidate_score := best_scores[-lengths[piece_id]]
                        + scores[piece_id]
                    )
                    <= best_score
                ):
                    continue
                if not is_bpe:
                    best_score, best_id = candidate_score, piece_id
                elif is_valid_pair[backpointers[-lengths[piece_id]] << 32 | piece_id]:
                    best_score, best_id = candidate_score, piece_id
                    break
            may_be_unknown = not is_bpe and character not in self._piece_scores
            if best_id == _NO_PIECE or (
                may_be_unknown and best_scores[-1] + self._unknown_score > best_score
            ):
                best_score = best_scores[-1] + self._unknown_score
                best_id = _NO_PIECE
            best_scores.append(best_score)
            backpointers.append(best_id)
        return self._path(text, backpointers)

    def _path(self, text: str, backpointers: list[int]) -> list[int]:
        """Backtrack to recover the piece ids. Unknown characters fall back to bytes, or to one unknown id per run."""
        reversed_ids, end = [], len(text)
        while end:
            if backpointers[end] != _NO_PIECE:
                reversed_ids.append(backpointers[end])
                end -= len(self._model.pieces[backpointers[end]])
                continue
            end -= 1
            if self._byte_ids:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                ]
            elif reversed_ids[-1:] != [self._unknown_id]:
                reversed_ids.append(self._unknown_id)
        return reversed_ids[::-1]


class _BpePairCache(dict):
    """A lazy cache of whether two pieces can be adjacent in BPE output. Each key packs both ids into one integer."""

    def __init__(self, pieces: list[str], scores: dict[str, float]):
        self._pieces, self._scores = pieces, scores

    def __missing__(self, key: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        pair = [
            self._pieces[piece_id]
            for piece_id in divmod(key, 1 << 32)
            if piece_id != _NO_PIECE
        ]
        return self.setdefault(key, self._merged("".join(pair)) == pair)

    def _merged(self, text: str) -> list[str]:
        symbols, get_score = list(text), self._scores.get
        while len(symbols) > 1:
            scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols
