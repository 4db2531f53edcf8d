"""A character language model that packs n-grams into integers for vectorized scoring."""

import math

import numpy as np
import pyarrow.compute as pc

NGRAM_ORDER = 5
# An n-gram is packed into one integer, with its last character in the lowest bits. Words are padded
# with boundary symbols.
SYMBOL_BITS = 12
WORD_BOUNDARY = 1
MASKS = [(1 << SYMBOL_BITS * length) - 1 for length in range(1, NGRAM_ORDER + 1)]
WORD_START = sum(
    WORD_BOUNDARY << SYMBOL_BITS * position for position in range(NGRAM_ORDER - 1)
)

_LETTER_SYMBOLS = (1 << SYMBOL_BITS) - 2
# Weight of the lower-order estimate, as a pseudocount.
_SMOOTHING = 4.0
_UNIFORM_PRIOR = 1 / 32


class LetterModel:
    """N-gram and context counts, keyed by the packed n-gram or the context's bitwise complement."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys, kind="stable")
        # A sentinel key larger than all others keeps binary search results in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._counts = np.append(counts[order], 0)

    def with_counts(self, keys: np.ndarray, counts: np.ndarray) -> "LetterModel":
        """Return a copy of this model with additional counts."""
        return LetterModel(
            np.append(self._keys[:-1], keys), np.append(self._counts[:-1], counts)
        )

    def missing_keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the keys needed to score ``ngrams`` that have no count in this model."""
        suffixes = (ngrams[:, None] & MASKS).ravel()
        keys = np.sort(
            pc.unique(np.append(suffixes, ~(suffixes >> SYMBOL_BITS))).to_numpy()
        )
        return keys[self._count(keys) == 0]

    def evidence(self, ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the counts of n-gram suffixes and their contexts, shortest first; 0 if missing."""
        counts_by_order, indices = [], slice(None)
        for mask in reversed(MASKS):
            ngrams, inverse = np.unique(ngrams & mask, return_inverse=True)
            indices = inverse[indices]
            counts_by_order.append(
                (
                    self._count(ngrams)[indices],
                    self._count(~(ngrams >> SYMBOL_BITS))[indices],
                )
            )
        return counts_by_order[::-1]

    def _count(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._counts[indices], 0)


def ngram_costs(evidence: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Return the negative log probability of each n-gram's last character given its context."""
    probability = _UNIFORM_PRIOR
    for ngram_count, context_count in evidence:
        probability = (ngram_count + _SMOOTHING * probability) / (
            context_count + _SMOOTHING
        )
    # Rounding in NumPy's log is CPU-dependent, which could make executors break ties differently.
    return -np.fromiter(map(math.log, probability.tolist()), float, len(probability))


def cost_bounds(
    evidence: list[tuple[np.ndarray, np.ndarray]], max_rare_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on ``ngram_costs``.

    Each missing count may take any value up to ``max_rare_count``.
    """
    max_prob = min_prob = _UNIFORM_PRIOR
    for ngram_count, context_count in evidence:
        total = np.where(context_count > 0, context_count, max_rare_count) + _SMOOTHING
        max_prob = (
            np.where(ngram_count > 0, ngram_count, max_rare_count)
            + _SMOOTHING * max_prob
        ) / total
        min_prob = (ngram_count + _SMOOTHING * min_prob) / total
    return -np.log(max_prob), -np.log(min_prob)


def to_symbol(code_point: int | np.ndarray) -> int | np.ndarray:
    """Map a code point to a symbol ID.

    Letters far beyond the Latin range can collide, but no candidate reading depends on them.
    """
    return code_point % _LETTER_SYMBOLS + WORD_BOUNDARY + 1


def advance_context(context: int, text: str) -> tuple[int, list[int]]:
    """Return the context after ``text`` and the n-grams it produces. Any non-letter ends a word."""
    ngrams = []
    for character in text:
        if character.isalpha():
            ngrams.append(context << SYMBOL_BITS | to_symbol(ord(character)))
            context = ngrams[-1] & MASKS[-2]
        elif context != WORD_START:
            ngrams.append(context << SYMBOL_BITS | WORD_BOUNDARY)
            context = WORD_START
    return context, ngrams
