"""Cache expensive text transformations per distinct fragment in each Python worker."""

from collections.abc import Callable, Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from matchform.llm.arrays import to_byte_buffer, from_byte_buffer

# Together these limit a cache to tens of MB. They affect performance only, never results.
CACHED_FRAGMENTS = 600_000
MAX_CACHED_FRAGMENT_BYTES = 48

_FRAGMENTS_PER_CALL = 256


class FragmentCache:
    """Translates texts as independent fragments, such as words, and caches the results."""

    def __init__(self, translate: Callable[[list[str]], Iterable[bytes]]):
        self._translate = translate
        # Use two flat arrays, because a dict has over 100 bytes of object overhead per entry.
        self._fragments = pa.array([], pa.binary())
        self._known = pa.array([], pa.large_binary())

    def translate(
        self, texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated translation bytes and each text's offsets into them.

        ``find_boundaries`` takes the texts' bytes and returns a mask of whether a split is allowed
        between each adjacent pair.
        """
        fragments, text_offsets = split_fragments(texts, find_boundaries)
        translations = self._answers(fragments.dictionary)
        data, byte_offsets = to_byte_buffer(translations.take(fragments.indices))
        return data, byte_offsets[text_offsets]

    def _answers(self, fragments: pa.Array) -> pa.Array:
        if len(self._fragments) >= CACHED_FRAGMENTS:
            # Frequent fragments appear early, so keep the oldest entries and evict the newest.
            oldest = slice(CACHED_FRAGMENTS * 3 // 4)
            self._fragments, self._known = self._fragments[oldest], self._known[oldest]
        input_indices = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[hits]] = hits
        misses = fragments.filter(cache_indices < 0)
        translated = []
        for batch in batched(
            misses.to_numpy(zero_copy_only=False), _FRAGMENTS_PER_CALL
        ):
            translated += self._translate(
                [fragment.decode(errors="replace") for fragment in batch]
            )
        new_translations = pa.array(translated, pa.large_binary())
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        translations = pa.concat_arrays([self._known, new_translations]).take(
            cache_indices
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(misses), MAX_CACHED_FRAGMENT_BYTES
        )
        self._fragments = pa.concat_arrays(
            [self._fragments, misses.filter(is_cacheable)]
        )
        self._known = pa.concat_arrays(
            [self._known, new_translations.filter(is_cacheable)]
        )
        return translations


def split_fragments(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded fragments of all texts and each text's offsets into them."""
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def once_per_worker[Source, Built](
    spark: SparkSession, build: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Return a getter for use in tasks that evaluates ``build(source)`` once per Python worker.

    ``source`` is broadcast, so it must be plain data of bounded size. Workers retain broadcast
    values between tasks, and the built object is cached inside the broadcast value.
    """
    cache_bc = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = cache_bc.value
        if "built" not in cache:
            # A reused worker's memory pools still hold memory freed by tasks from earlier stages.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build
