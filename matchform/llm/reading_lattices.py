"""Batched Viterbi decoding over the candidate readings of words.

A state is the n-gram context after a run of identical characters, and an edge is one candidate
reading of that run. No states are pruned, so a lattice's required n-grams (``grams``) can be listed
before their costs are known. Ties between paths are broken by reading order, then by state order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchform.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    to_code_points,
    from_code_points,
    concat_ranges,
)
from matchform.llm.letter_model import (
    WORD_BOUNDARY,
    MASKS,
    SYMBOL_BITS,
    WORD_START,
    advance_context,
    to_symbol,
)

# Words up to this length are decoded in vectorized batches of about _BATCH_CHARS characters.
LONGEST_SHORT_WORD = 48
_BATCH_CHARS = 1 << 16
# Upper bound on the floating-point error in a short word's path cost.
_ROUNDING_TOLERANCE = 1e-9

# Maps a character and its run length to (reading, cost) pairs. Each reading repeats one character.
Channel = Callable[[str, int], list[tuple[str, float]]]


@dataclass(frozen=True)
class _LatticeStep:
    """Lattice edges for the n-th character run of every word with at least n runs."""

    sources: np.ndarray
    targets: np.ndarray
    readings: np.ndarray
    # Per character position in a reading: the edges that emit an n-gram and their n-gram list slice.
    charges: list[tuple[np.ndarray, slice]]
    # Offsets delimiting each word's states after the run.
    states: np.ndarray


class ShortWordLattices:
    """Lattices for up to 65,536 short words, decoded together with vectorized operations."""

    def __init__(self, words: pa.Array, channel: Channel):
        code_points, offsets = to_code_points(words)
        is_start = np.diff(code_points, prepend=-1, append=-1) != 0
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        run_bounds = np.searchsorted(starts, offsets)
        # Append a zero-length sentinel run to each word, which decodes to the end-of-word boundary.
        runs = np.insert(
            np.diff(starts) << 32 | code_points[starts[:-1]], run_bounds[1:], 0
        )
        self._run_bounds = run_bounds + np.arange(len(offsets))
        unique_runs, run_ids = _dictionary_encode(runs)
        run_readings = [
            channel(chr(run & 0xFFFFFFFF), run >> 32) if run else [(" ", 0.0)]
            for run in unique_runs.tolist()
        ]
        texts, channel_costs = zip(
            *(reading for readings in run_readings for reading in readings)
        )
        self._channel_costs = np.array(channel_costs)
        self._lengths = np.array([len(text) for text in texts])
        self._points = np.array([ord(text[:1] or " ") for text in texts])
        self._symbols = np.where(
            [text.isalpha() for text in texts], to_symbol(self._points), WORD_BOUNDARY
        )
        # Sort by descending run count so that the active words at each step form a prefix.
        self._order = np.argsort(-np.diff(self._run_bounds), kind="stable")
        choices = np.array([len(readings) for readings in run_readings])
        self._steps, all_ngrams = self._connect(
            sizes_to_offsets(choices)[run_ids], choices[run_ids]
        )
        self.grams, self._gram_of = _dictionary_encode(all_ngrams)

    def decode(self, costs: np.ndarray) -> pa.Array:
        """Return the minimum-cost reading of each word, given the ``costs`` of ``grams``."""
        best_readings = np.empty(self._run_bounds[-1], int)
        first_runs = self._run_bounds[self._order]
        for step_idx, (step, edges) in enumerate(
            zip(self._steps, self._cheapest(costs))
        ):
            best_readings[first_runs[: len(edges)] + step_idx] = step.readings[edges]
        lengths = self._lengths[best_readings]
        lengths[self._run_bounds[1:] - 1] = 0
        code_points = np.repeat(self._points[best_readings], lengths)
        return from_code_points(
            code_points, sizes_to_offsets(lengths)[self._run_bounds]
        )

    def may_change(
        self, costs: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Flag words whose decoding could change if ``costs`` varied between ``low`` and ``high``.

        A word is stable if its best path remains optimal with its own edges at maximum cost and all
        other edges at minimum cost.
        """
        path = self._cheapest(costs)
        penalties = []
        cost_ranges = (high - low)[self._gram_of]
        for step, edges in zip(self._steps, path):
            max_increase = np.full(len(step.sources), _ROUNDING_TOLERANCE)
            penalty = np.zeros(len(step.sources))
            for active_edges, ngram_slice in step.charges:
                max_increase[active_edges] += cost_ranges[ngram_slice]
            penalty[edges] = max_increase[edges]
            penalties.append(penalty)
        changed = np.zeros(len(self._order), bool)
        for edges, worst_case_edges in zip(path, self._cheapest(low, penalties)):
            changed[self._order[np.flatnonzero(edges != worst_case_edges)]] = True
        return changed

    def _connect(
        self, reading_offsets: np.ndarray, choices: np.ndarray
    ) -> tuple[list[_LatticeStep], np.ndarray]:
        """Build the lattice steps and n-gram list from each run's reading offset and reading count."""
        run_counts = np.diff(self._run_bounds)
        first_runs = self._run_bounds[self._order]
        contexts = np.full(len(first_runs), WORD_START)
        state_offsets = np.arange(len(first_runs) + 1)
        steps = []
        ngrams = [np.empty(0, np.int64)]
        ngram_offset = 0
        for step_idx in range(run_counts.max()):
            runs = first_runs[: np.count_nonzero(run_counts > step_idx)] + step_idx
            word_ids = np.repeat(np.arange(len(runs)), choices[runs])
            state_counts = np.diff(state_offsets)[word_ids]
            sources = concat_ranges(state_offsets[word_ids], state_counts)
            readings = np.repeat(
                concat_ranges(reading_offsets[runs], choices[runs]), state_counts
            )
            contexts = contexts[sources]
            symbols = self._symbols[readings]
            is_boundary = symbols == WORD_BOUNDARY
            ngram_counts = self._lengths[readings]
            ngram_counts = np.where(
                is_boundary,
                np.minimum(ngram_counts, contexts != WORD_START),
                ngram_counts,
            )
            active_edges = np.flatnonzero(ngram_counts)
            emissions = []
            while len(active_edges):
                ngrams.append(
                    contexts[active_edges] << SYMBOL_BITS | symbols[active_edges]
                )
                contexts[active_edges] = np.where(
                    is_boundary[active_edges], WORD_START, ngrams[-1] & MASKS[-2]
                )
                emissions.append(
                    (
                        active_edges,
                        slice(ngram_offset, ngram_offset + len(active_edges)),
                    )
                )
                ngram_offset += len(active_edges)
                active_edges = active_edges[ngram_counts[active_edges] > len(emissions)]
            edge_word_ids = np.repeat(word_ids, state_counts)
            state_keys, targets = _dictionary_encode(contexts << 16 | edge_word_ids)
            contexts = state_keys >> 16 & MASKS[-2]
            state_offsets = sizes_to_offsets(np.bincount(state_keys & 0xFFFF))
            steps.append(
                _LatticeStep(sources, targets, readings, emissions, state_offsets)
            )
        return steps, np.concatenate(ngrams)

    def _cheapest(
        self, costs: np.ndarray, penalties: list[np.ndarray] | None = None
    ) -> list[np.ndarray]:
        """Run Viterbi and return, for each step, the edge on each word's minimum-cost path."""
        costs = costs[self._gram_of]
        best_costs = np.zeros(len(self._order))
        backpointers = []
        for step_idx, step in enumerate(self._steps):
            path_costs = best_costs[step.sources] + self._channel_costs[step.readings]
            for active_edges, ngram_slice in step.charges:
                path_costs[active_edges] += costs[ngram_slice]
            if penalties:
                path_costs += penalties[step_idx]
            best_costs = np.full(step.states[-1], np.inf)
            np.minimum.at(best_costs, step.targets, path_costs)
            best_edges = np.flatnonzero(path_costs == best_costs[step.targets])
            backpointers.append(np.full(len(best_costs), len(path_costs)))
            np.minimum.at(backpointers[-1], step.targets[best_edges], best_edges)
        path, states = [], np.empty(0, int)
        for step, step_backpointers in zip(
            reversed(self._steps), reversed(backpointers)
        ):
            path.append(
                step_backpointers[np.append(states, step.states[len(states) : -1])]
            )
            states = step.sources[path[-1]]
        return path[::-1]


class LongWordLattices:
    """Viterbi decoder for words of any length. Decodes one word at a time without storing edges."""

    def __init__(self, words: pa.Array, channel: Channel):
        self._words = words.to_pylist()
        self._channel = channel
        seen_ngrams = set()
        for word in self._words:
            contexts = {WORD_START}
            for readings in self._runs(word):
                edges = [
                    advance_context(context, text)
                    for text, _ in readings
                    for context in contexts
                ]
                contexts = {context for context, _ in edges}
                seen_ngrams.update(*(ngrams for _, ngrams in edges))
        self.grams = np.fromiter(seen_ngrams, np.int64)

    def decode(self, costs: np.ndarray) -> pa.Array:
        """Return the minimum-cost reading of each word, given the ``costs`` of ``grams``."""
        cost_by_ngram = dict(zip(self.grams.tolist(), costs.tolist()))
        return pa.array(
            [self._cheapest(word, cost_by_ngram) for word in self._words], pa.string()
        )

    def may_change(
        self, costs: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Flag every word, since long words are rare and their decodings are seldom provably stable."""
        return np.ones(len(self._words), bool)

    def _runs(self, word: str) -> Iterator[list[tuple[str, float]]]:
        for character, run in groupby(word):
            yield self._channel(character, len(list(run)))
        yield [(" ", 0.0)]

    def _cheapest(self, word: str, cost_by_ngram: dict[int, float]) -> str:
        paths = {WORD_START: (0.0, None)}
        for readings in self._runs(word):
            next_paths = {}
            for reading, channel_cost in readings:
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    context, ngrams = advance_context(context, reading)
                    for ngram in ngrams:
                        cost += cost_by_ngram[ngram]
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, (reading, backpointer))
            paths = next_paths
        parts, (_, path) = [], paths[WORD_START][1]
        while path:
            reading, path = path
            parts.append(reading)
        return "".join(reversed(parts))


def iter_lattice_batches(
    words: pa.Array, channel: Channel
) -> Iterator[tuple[np.ndarray, ShortWordLattices | LongWordLattices]]:
    """Yield (word indices, lattices) for all ``words`` in batches of bounded size."""
    sizes = pc.utf8_length(words).to_numpy() + 1
    order = np.argsort(sizes, kind="stable")
    short_indices, long_indices = np.split(
        order, [np.count_nonzero(sizes <= LONGEST_SHORT_WORD + 1)]
    )
    for lattice_cls, indices in (
        (ShortWordLattices, short_indices),
        (LongWordLattices, long_indices),
    ):
        for batch in chunk_slices(sizes_to_offsets(sizes[indices]), _BATCH_CHARS):
            yield indices[batch], lattice_cls(words.take(indices[batch]), channel)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first occurrence and each input's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)
