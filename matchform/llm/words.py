"""Split batches of texts into words and compute rolling hashes of word n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from matchform.llm.arrays import to_byte_buffer, from_byte_buffer

WHITE_SPACE = b"\t\n\v\f\r "
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class WordBatch:
    """Texts split into words on ASCII ``separators``, with words indexed across the whole batch.

    Text ``i`` covers the word indices ``bounds[i]:bounds[i + 1]``; a null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, text_offsets = to_byte_buffer(texts)
        to_space = bytes.maketrans(separators, b" " * len(separators))
        normalized = (
            np.insert(data, text_offsets[1:], ord(" ")).tobytes().translate(to_space)
        )
        data = np.frombuffer(normalized, np.uint8)
        in_word = data != ord(" ")
        prev_in_word = np.roll(in_word, 1)
        self._text_starts = text_offsets + np.arange(len(text_offsets))
        self._text_places = np.flatnonzero(in_word & ~prev_in_word)
        self._joined = data[in_word | prev_in_word]
        self._places = np.concatenate(
            [[0], np.flatnonzero(self._joined == ord(" ")) + 1]
        )
        self.bounds = np.searchsorted(self._text_places, self._text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def byte_offsets(self, text_index: int) -> np.ndarray:
        """Return the UTF-8 byte offset of each word within the given text."""
        word_starts = self._text_places[
            self.bounds[text_index] : self.bounds[text_index + 1]
        ]
        return word_starts - self._text_starts[text_index]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each ``[start, end)`` range, joined by single spaces."""
        joined = self._joined.tobytes()
        byte_ranges = zip(
            self._places[starts].tolist(), (self._places[ends] - 1).clip(0).tolist()
        )
        return (joined[start:end] for start, end in byte_ranges)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary of distinct words and each word's index into it."""
        encoded = from_byte_buffer(self._joined, self._places).dictionary_encode()
        data, offsets = to_byte_buffer(encoded.dictionary)
        vocab = from_byte_buffer(
            data[data != ord(" ")], offsets - np.arange(len(offsets))
        )
        return vocab, encoded.indices.to_numpy()


class RollingHasher:
    """Computes the 64-bit hash of any word n-gram in constant time from polynomial prefix sums."""

    def __init__(self, words: WordBatch):
        vocab, word_ids = words.vocabulary()
        vocab_bytes = vocab.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            word_ids
        ]
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, len(hashes)), out=self._sums[1:])
        self._shifts = _powers(pow(_BASE, -1, 1 << 64), len(hashes))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix_hash(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, returning signed values that fit a Spark long."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return (values ^ (values >> 31)).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
