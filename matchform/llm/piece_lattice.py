"""Streaming Viterbi segmentation for SentencePiece models.

A unigram model scores a path by its pieces' log probabilities. A BPE model has merge ranks instead,
but its encoding is the unique path on which every adjacent pair of pieces is the BPE encoding of
their concatenation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each BPE
transition therefore scores either 0 or -inf, and the same search yields exactly the BPE ids. Each
boundary has only one valid incoming transition, so the rest can be skipped once it is found.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import add

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

_CACHED_PAIRS = 1 << 17

# The best path to a boundary is stored as the list [position, score, last piece, backpointer],
# where the backpointer is the path preceding the last piece.
_POSITION, _SCORE, _PIECE, _BACK = range(4)


class PieceLattice:
    """Segments text into the pieces in ``scores``, falling back to single characters."""

    def __init__(self, scores: dict[str, float], merging: bool):
        self._scores = scores
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._gain = (
            lru_cache(_CACHED_PAIRS)(self._merge_gain)
            if merging
            else self._unigram_gain
        )
        self._merging = merging
        self._longest = max(map(len, scores))

    def split(self, characters: Iterable[str]) -> Iterator[str]:
        """Incrementally yield the pieces of the best path over a stream of characters.

        The window holds the boundaries where an incomplete piece may start, so its size is bounded
        by the maximum piece length. The best path must pass through one of them regardless of later
        input. Once their backpointers converge on one boundary, the pieces before it are final.
        """
        scores = self._scores
        prefixes = self._beginnings
        gain = self._gain
        is_bpe, neg_inf = self._merging, -math.inf
        max_score = 0.0 if is_bpe else math.inf
        best_path = [0, 0.0, "", None]
        # Defer the first convergence check until the window can be full.
        window = [("", best_path)]
        next_check = self._longest
        for position, character in enumerate(characters, 1):
            next_window, best_score = [], neg_inf
            for prefix, path in window:
                piece = prefix + character
                if best_score < max_score and (piece in scores or not prefix):
                    # The single character is tried last, after BPE has ruled out all longer pieces.
                    is_fallback = is_bpe and not prefix
                    score = (
                        0.0 if is_fallback else path[_SCORE] + gain(path[_PIECE], piece)
                    )
                    if score > best_score:
                        best_path = [position, score, piece, path]
                        best_score = score
                if piece in prefixes:
                    next_window.append((piece, path))
            next_window.append(("", best_path))
            window = next_window
            if position >= next_check:
                ancestor = _find_convergence_point(window)
                if ancestor[_BACK]:
                    yield from _commit(ancestor)
                # Back off exponentially while the paths have not converged, to keep runtime linear.
                next_check = 2 * position - ancestor[_POSITION]
        yield from _commit(best_path)

    def _unigram_gain(self, _previous: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_gain(self, previous: str, piece: str) -> float:
        """Return 0 if BPE encodes ``previous + piece`` as exactly these pieces, otherwise -inf.

        Merges are applied highest score first, with ties broken by the leftmost position.
        """
        get_rank, neg_inf = self._scores.get, -math.inf
        symbols = list(previous + piece)
        boundary = len(previous) - 1
        ranks = [get_rank(pair, neg_inf) for pair in map(add, symbols, symbols[1:])]
        while ranks and (best_rank := max(ranks)) > neg_inf:
            idx = ranks.index(best_rank)
            if idx == boundary:
                return neg_inf
            boundary -= idx < boundary
            symbols[idx] += symbols.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank(symbols[idx - 1] + symbols[idx], neg_inf)
            if idx < len(ranks):
                ranks[idx] = get_rank(symbols[idx] + symbols[idx + 1], neg_inf)
        return (
            0.0 if symbols == ([previous, piece] if previous else [piece]) else neg_inf
        )


def _find_convergence_point(window: list[tuple[str, list]]) -> list:
    """Return the latest common ancestor of all paths in the window."""
    ancestor = window[0][1]
    for _, path in window:
        while path is not ancestor:
            if path[_POSITION] > ancestor[_POSITION]:
                path = path[_BACK]
            else:
                ancestor = ancestor[_BACK]
    return ancestor


def _commit(end_node: list) -> list[str]:
    """Return the pieces since the previous commit and release their backpointers."""
    pieces, path = [], end_node
    while path[_BACK]:
        pieces.append(path[_PIECE])
        path = path[_BACK]
    end_node[_BACK] = None
    return pieces[::-1]
