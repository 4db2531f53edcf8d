"""Restore obfuscated words with a noisy-channel model.

The channel substitutes look-alikes for letters, inserts separators between letters and repeats
them. Each run of a character therefore has a few candidate readings, which form a lattice. Viterbi
search finds the reading with the lowest combined cost under the channel and a character language
model of the corpus.

The model grows with the corpus, so only the frequent n-gram counts are broadcast. The rare counts
are too small to affect how most words decode. They stay in a table that is joined to the lattice
n-grams of the remaining, uncertain words. When the full model decodes a word differently from the
broadcast model, that correction is applied to the texts containing the word.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    chunk_slices,
    to_code_points,
    from_byte_buffer,
    map_texts,
    concat_ranges,
    rebatch_by_text_size,
)
from matchform.llm.bounded import most_frequent
from matchform.llm.fragments import split_fragments
from matchform.llm.letter_model import (
    WORD_BOUNDARY,
    MASKS,
    NGRAM_ORDER,
    SYMBOL_BITS,
    WORD_START,
    LetterModel,
    cost_bounds,
    ngram_costs,
    advance_context,
    to_symbol,
)
from matchform.llm.reading_lattices import iter_lattice_batches
from matchform.llm.words import NOT_LETTERS, WordBatch
from matchform.scaling.groups import partition_count
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize_as_table, temporary_tables

# Maximum number of n-grams to broadcast. Affects performance only, never the restored text.
MAX_NGRAMS = 300_000

# The letters that digits and symbols represent in leetspeak.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "α": "a",
    "ι": "i",
    "ο": "o",
}
# Characters inserted between letters: space, punctuation, soft hyphen and zero-width characters.
SEPARATORS = " *-./_~\u00ad\u200b\u200c\u200d"

# Channel costs, as negative natural log probabilities.
SUBSTITUTION_COST = 2.5
SEPARATION_COST = 1.5
DOUBLING_COST = 6.0
REPETITION_COST = 3.0
SIGN_COST = 3.0

_MIN_SPACED_LETTERS = 3
# Words share many n-grams, so counts are looked up per word batch of roughly this many bytes.
_WORD_BATCH_BYTES = 1 << 15

_LOOKALIKES = LEETSPEAK | HOMOGLYPHS
_LETTER = re.compile(r"[^\W\d_]")
_WORD_TERMINATORS = " \t\r\n,."


@dataclass(frozen=True)
class NgramCounts:
    """Language model counts. The ``key`` is a packed n-gram or the bitwise complement of a context.

    Counts not in ``frequent`` are in the ``rare`` table, which is None if there are none. No rare
    count exceeds ``highest_rare``.
    """

    frequent: dict[int, int]
    rare: DataFrame | None
    highest_rare: int


def count_ngrams(documents: DataFrame, max_grams: int = MAX_NGRAMS) -> NgramCounts:
    """Count character n-grams of up to ``NGRAM_ORDER`` letters across all documents.

    No counts are discarded. At most ``max_grams`` n-grams, plus the contexts that meet the same
    frequency threshold, are collected for broadcast.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = [
                _count_batch_ngrams(chunk["text"])
                for chunk in rebatch_by_text_size([batch])
            ]
            yield from _sum_ngram_counts(pa.concat_tables(chunk_counts)).to_batches()

    partial_counts = documents.select(valid_utf8_text()).mapInArrow(
        count_partition, "gram long, n long"
    )
    max_order_counts = partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    suffix_exprs = ", ".join(f"gram & {mask}L" for mask in MASKS)
    ngrams = max_order_counts.selectExpr(f"explode(array({suffix_exprs})) AS gram", "n")
    with temporary_tables(documents.sparkSession) as materialize:
        totals = materialize(
            ngrams.groupBy(F.col("gram").alias("key")).agg(F.sum("n").alias("n"))
        )
        by_context = totals.groupBy(F.expr(f"~shiftright(key, {SYMBOL_BITS}) AS key"))
        counts = totals.union(by_context.agg(F.sum("n")))
        min_count, num_frequent = (
            most_frequent(totals, "n", max_grams)
            .selectExpr("min(n)", "count(1)")
            .first()
        )
        is_frequent = F.col("n") >= min_count if num_frequent else F.lit(False)
        frequent = counts.filter(is_frequent).toArrow()
        rare = (
            materialize_as_table(counts.filter(~is_frequent))
            if num_frequent < totals.count()
            else None
        )
    max_rare_count = 0 if rare is None else rare.agg(F.max("n")).first()[0]
    return NgramCounts(dict(zip(*frequent.to_pydict().values())), rare, max_rare_count)


def deobfuscate_documents(documents: DataFrame, ngram_counts: NgramCounts) -> DataFrame:
    """Return each row's ``doc_id`` and lowercased, deobfuscated ``text``. Null text becomes empty."""
    restored = map_deobfuscated(
        documents.select("doc_id", "text"), ngram_counts, lambda text: text, "string"
    )
    return restored.selectExpr("row.doc_id", "outcome AS text")


def map_deobfuscated(
    documents: DataFrame,
    ngram_counts: NgramCounts,
    func: Callable[[pa.Array], pa.Array],
    kind: str,
) -> DataFrame:
    """Apply ``func`` to the deobfuscated texts and return each input ``row`` with its ``outcome``.

    ``kind`` is the Spark data type of ``outcome``. If there are rare counts, ``documents`` is read
    twice.
    """
    deobfuscator_bc = documents.sparkSession.sparkContext.broadcast(
        Deobfuscator(ngram_counts.frequent)
    )
    rows = documents.selectExpr("struct(*) AS row")
    text = F.make_valid_utf8("row.text")
    if ngram_counts.rare is None:
        outcome = map_texts(
            lambda texts: func(deobfuscator_bc.value.restore(texts)), text, kind
        )
        return rows.select("row", outcome.alias("outcome"))

    @F.arrow_udf(kind)
    def apply_with_corrections(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, corrections in batches:
            for chunk in chunk_slices(to_byte_buffer(texts)[1]):
                yield func(
                    deobfuscator_bc.value.restore(
                        texts[chunk], corrections[chunk].flatten()
                    )
                )

    hashed = rows.withColumn("text_hash", F.xxhash64("row.text"))
    text_corrections = _corrections_by_text(documents, ngram_counts, deobfuscator_bc)
    joined = join_lookup(hashed, text_corrections, ["text_hash"], "left")
    return joined.select(
        "row", apply_with_corrections(text, "corrections").alias("outcome")
    )


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8("text").alias("text")


class Deobfuscator:
    """Decodes texts using n-gram and context counts, keyed as in ``NgramCounts``.

    The counts are stored as two arrays. No state is kept between batches.
    """

    def __init__(self, counts: dict[int, int]):
        keys = np.fromiter(counts.keys(), np.int64)
        self._model = LetterModel(keys, np.fromiter(counts.values(), np.int64))

    def restore(
        self, texts: pa.Array, corrections: pa.StructArray | None = None
    ) -> pa.Array:
        """Deobfuscate a batch of texts.

        The model's context resets at each word, so words and runs of spaced letters are decoded
        independently. ``corrections`` must contain every ``word`` in ``texts`` that decodes
        differently with the additional counts, along with its ``restored`` form.
        """
        fragmented = _FragmentedTexts(texts)
        decoded = _decode_words(fragmented.words, self._model)
        if corrections:
            indices = pc.index_in(fragmented.words, corrections.field("word"))
            decoded = pc.coalesce(corrections.field("restored").take(indices), decoded)
        return fragmented.with_words(decoded)

    def decode(self, observed: str) -> str:
        """Return the lowest-cost lattice path, using the n-gram context as the Viterbi state."""
        return _decode_words(pa.array([observed]), self._model)[0].as_py()

    def language_cost(self, text: str) -> float:
        """Return the negative log probability of ``text`` under the language model."""
        _, ngrams = advance_context(WORD_START, f"{text} ")
        return float(
            ngram_costs(self._model.evidence(np.array(ngrams, np.int64))).sum()
        )

    def doubtful(self, words: pa.Array, max_rare_count: int) -> np.ndarray:
        """Flag words whose decoding could change given missing counts up to ``max_rare_count``."""
        is_uncertain = np.zeros(len(words), bool)
        for indices, batch in iter_lattice_batches(words, readings):
            evidence = self._model.evidence(batch.grams)
            is_uncertain[indices] = batch.may_change(
                ngram_costs(evidence), *cost_bounds(evidence, max_rare_count)
            )
        return is_uncertain

    def missing_keys(self, words: pa.Array) -> np.ndarray:
        """Return the keys needed to decode ``words`` that have no count in this model."""
        ngrams = [batch.grams for _, batch in iter_lattice_batches(words, readings)]
        return self._model.missing_keys(np.concatenate(ngrams))

    def corrections(
        self, words: pa.Array, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Return ``word`` and ``restored`` for words whose decoding changes with extra ``counts``."""
        restored = _decode_words(words, self._model.with_counts(keys, counts))
        changed = pc.not_equal(restored, _decode_words(words, self._model))
        return pa.record_batch({"word": words, "restored": restored}).filter(changed)


class _FragmentedTexts:
    """Lowercased texts split into fragments. ``words`` holds the distinct words to decode."""

    def __init__(self, texts: pa.Array):
        fragments, self._bounds = split_fragments(
            pc.utf8_lower(texts), _fragment_boundaries
        )
        self._places = fragments.indices.to_numpy()
        self._distinct = _normalize_fragments(fragments.dictionary.view(pa.string()))
        self._ambiguous = np.flatnonzero(_ambiguous_mask(self._distinct))
        trimmed = pc.ascii_rtrim(
            self._distinct.take(self._ambiguous), _WORD_TERMINATORS
        )
        encoded = trimmed.dictionary_encode()
        self.words = encoded.dictionary
        self._word_of = encoded.indices.to_numpy()

    def with_words(self, decoded: pa.Array) -> pa.Array:
        """Rebuild the texts, replacing ``words`` with ``decoded``."""
        data, offsets = to_byte_buffer(self._distinct)
        starts = (
            offsets[self._ambiguous]
            + pc.binary_length(self.words).to_numpy()[self._word_of]
        )
        sizes = offsets[self._ambiguous + 1] - starts
        suffixes = from_byte_buffer(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ).view(pa.string())
        words = decoded.cast(pa.string()).take(self._word_of)
        fragments = pa.concat_arrays(
            [self._distinct, pc.binary_join_element_wise(words, suffixes, "")]
        )
        index_map = np.arange(len(self._distinct))
        index_map[self._ambiguous] = np.arange(len(self._distinct), len(fragments))
        restored, restored_offsets = to_byte_buffer(
            fragments.take(index_map[self._places])
        )
        return from_byte_buffer(restored, restored_offsets[self._bounds]).view(
            pa.string()
        )

    def uses(self, word_mask: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (text index, word) pairs for the words selected by ``word_mask``."""
        word_indices = np.full(len(self._distinct), -1)
        word_indices[self._ambiguous] = np.where(
            word_mask[self._word_of], self._word_of, -1
        )
        positions = np.flatnonzero((word_indices >= 0)[self._places])
        text_indices = np.searchsorted(self._bounds, positions, "right") - 1
        pairs = np.unique(text_indices << 32 | word_indices[self._places[positions]])
        return pairs >> 32, self.words.take(pairs & 0xFFFFFFFF)


def readings(character: str, repeats: int) -> list[tuple[str, float]]:
    """Return the candidate readings for a run of one character, each with its channel cost."""
    is_letter = character.isalpha()
    candidates = [
        (character * repeats, 0.0 if is_letter or character.isspace() else SIGN_COST)
    ]
    if character in SEPARATORS:
        candidates.append(("", SEPARATION_COST))
    substitutions = [
        (letter, SUBSTITUTION_COST) for letter in _LOOKALIKES.get(character, "")
    ]
    candidates += [(letter * repeats, cost * repeats) for letter, cost in substitutions]
    if repeats > 1:
        repetition_cost = DOUBLING_COST if repeats == 2 else REPETITION_COST
        for letter, cost in [(character, 0.0)] * is_letter + substitutions:
            candidates += [
                (letter * n, cost + repetition_cost) for n in (1, 2) if n < repeats
            ]
    return candidates


def _decode_words(words: pa.Array, model: LetterModel) -> pa.Array:
    index_chunks = [np.empty(0, int)]
    decoded_chunks = [pa.array([], pa.string())]
    for indices, batch in iter_lattice_batches(words, readings):
        index_chunks.append(indices)
        decoded_chunks.append(batch.decode(ngram_costs(model.evidence(batch.grams))))
    return pa.concat_arrays(decoded_chunks).take(
        np.argsort(np.concatenate(index_chunks), kind="stable")
    )


def _corrections_by_text(
    documents: DataFrame, ngram_counts: NgramCounts, deobfuscator_bc: Broadcast
) -> DataFrame:
    """Compute the ``corrections`` for each ``text_hash``.

    A correction is valid in any text, so hash collisions are harmless.
    """
    with temporary_tables(documents.sparkSession) as materialize:
        occurrences = materialize(
            _find_uncertain_words(documents, deobfuscator_bc, ngram_counts.highest_rare)
        )
        # Decoding is CPU-heavy for its input size, so Spark must not coalesce these partitions.
        num_partitions = partition_count(occurrences)
        word_batches = materialize(
            _build_word_batches(
                occurrences.select("word").distinct().repartition(num_partitions),
                deobfuscator_bc,
            )
        )
        rare_counts = join_lookup(
            word_batches.select("bundle", "key"), ngram_counts.rare, ["key"]
        )
        batch_counts = rare_counts.repartition(num_partitions, "bundle").groupBy(
            "bundle"
        )
        batch_counts = batch_counts.agg(
            F.collect_list(F.struct("key", "n")).alias("counts")
        )
        words_by_batch = (
            word_batches.filter("word IS NOT NULL")
            .repartition(num_partitions, "bundle")
            .groupBy("bundle")
        )
        batches_with_counts = words_by_batch.agg(
            F.collect_list("word").alias("words")
        ).join(batch_counts, "bundle")
        corrections = materialize(
            _compute_corrections(batches_with_counts, deobfuscator_bc)
        )
        by_text = join_lookup(occurrences, corrections, ["word"]).groupBy("text_hash")
        pairs = F.collect_set(F.struct("word", "restored"))
        return materialize_as_table(by_text.agg(pairs.alias("corrections")))


def _find_uncertain_words(
    documents: DataFrame, deobfuscator_bc: Broadcast, max_rare_count: int
) -> DataFrame:
    """Return each text's ``text_hash`` with every distinct ``word`` that rare counts may affect."""

    def find_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            fragmented = _FragmentedTexts(batch["text"])
            text_indices, words = fragmented.uses(
                deobfuscator_bc.value.doubtful(fragmented.words, max_rare_count)
            )
            yield pa.record_batch(
                {"text_hash": batch["text_hash"].take(text_indices), "word": words}
            )

    texts = documents.select(F.xxhash64("text").alias("text_hash"), valid_utf8_text())
    return texts.mapInArrow(find_in_partition, "text_hash long, word string")


def _build_word_batches(words: DataFrame, deobfuscator_bc: Broadcast) -> DataFrame:
    """Batch words under a ``bundle`` ID, with one row per ``word`` and per ``key`` to look up."""

    def batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk in chunk_slices(
                to_byte_buffer(batch["word"])[1], _WORD_BATCH_BYTES
            ):
                chunk_words = batch["word"][chunk]
                batch_id = batch_id + 1
                keys = pa.array(deobfuscator_bc.value.missing_keys(chunk_words))
                yield pa.record_batch(
                    {
                        "bundle": np.full(len(chunk_words) + len(keys), batch_id),
                        "word": pa.concat_arrays(
                            [chunk_words, pa.nulls(len(keys), chunk_words.type)]
                        ),
                        "key": pa.concat_arrays(
                            [pa.nulls(len(chunk_words), keys.type), keys]
                        ),
                    }
                )

    return words.mapInArrow(batch_words, "bundle long, word string, key long")


def _compute_corrections(
    word_batches: DataFrame, deobfuscator_bc: Broadcast
) -> DataFrame:
    """Return ``word`` and ``restored`` wherever a batch's rare ``counts`` change the decoding."""

    def correct_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, rare_counts in zip(batch["words"], batch["counts"]):
                keys, counts = (
                    column.to_numpy() for column in rare_counts.values.flatten()
                )
                yield deobfuscator_bc.value.corrections(words.values, keys, counts)

    return word_batches.mapInArrow(correct_partition, "word string, restored string")


def _normalize_fragments(fragments: pa.Array) -> pa.Array:
    is_non_ascii = pc.invert(pc.string_is_ascii(fragments))
    non_ascii = fragments.filter(is_non_ascii).to_numpy(zero_copy_only=False)
    normalized = [
        unicodedata.normalize("NFKC", fragment).lower() for fragment in non_ascii
    ]
    return pc.replace_with_mask(
        fragments, is_non_ascii, pa.array(normalized, pa.string())
    )


def _ambiguous_mask(fragments: pa.Array) -> np.ndarray:
    """Flag fragments containing a letter that is doubled, separated or next to a look-alike."""
    code_points, offsets = to_code_points(fragments)
    letter_bit, leet_bit, separator_bit, homoglyph_bit, latin_bit = (
        1 << bit for bit in range(5)
    )
    char_counts = np.bincount(code_points)
    flag_table = np.zeros(len(char_counts), np.uint8)
    for character in map(chr, np.flatnonzero(char_counts)):
        flag_table[ord(character)] = (
            letter_bit * bool(_LETTER.match(character))
            | leet_bit * (character in LEETSPEAK)
            | separator_bit * (character in SEPARATORS)
            | homoglyph_bit * (character in HOMOGLYPHS)
            | latin_bit * ("a" <= character <= "z")
        )
    flags = flag_table[code_points]
    positions = np.flatnonzero(flags & separator_bit == 0)
    code_points, flags, is_adjacent = (
        code_points[positions],
        flags[positions],
        np.diff(positions) == 1,
    )

    def match_pairs(first_bit: int, second_bit: int) -> np.ndarray:
        return (flags[:-1] & first_bit > 0) & (flags[1:] & second_bit > 0)

    pairs = np.flatnonzero(
        match_pairs(letter_bit, letter_bit)
        & (~is_adjacent | (code_points[:-1] == code_points[1:]))
        | match_pairs(letter_bit, leet_bit)
        | match_pairs(leet_bit, letter_bit)
        | is_adjacent
        & (
            match_pairs(latin_bit, homoglyph_bit)
            | match_pairs(homoglyph_bit, latin_bit)
        )
    )
    fragment_indices = np.searchsorted(offsets, positions[pairs], "right") - 1
    return (
        np.bincount(
            fragment_indices[positions[pairs + 1] < offsets[fragment_indices + 1]],
            minlength=len(fragments),
        )
        > 0
    )


def _fragment_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark a split before each word, except within runs of words with at most one letter or digit."""
    is_space = data <= ord(" ")
    is_boundary = is_space[:-1] & ~is_space[1:]
    starts = np.flatnonzero(is_boundary) + 1
    if len(starts) >= _MIN_SPACED_LETTERS - 1:
        is_alnum = (
            ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0xC0)
        )
        is_short_word = (
            np.add.reduceat(is_alnum, np.append(0, starts), dtype=np.int32) <= 1
        )
        runs = np.lib.stride_tricks.sliding_window_view(
            is_short_word, _MIN_SPACED_LETTERS
        ).all(axis=1)
        inside_run = np.convolve(runs, np.ones(_MIN_SPACED_LETTERS - 1, bool))
        is_boundary[starts[inside_run] - 1] = False
    return is_boundary


def _count_batch_ngrams(texts: pa.Array) -> pa.Table:
    """Count the highest-order n-grams, extracting them only once per distinct word."""
    vocab, vocab_indices = WordBatch(pc.utf8_lower(texts), NOT_LETTERS).vocabulary()
    padding = b" " * (NGRAM_ORDER - 1)
    padded_words = padding + padding.join(vocab.to_numpy(zero_copy_only=False)) + b" "
    code_points = np.frombuffer(
        padded_words.decode().encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    in_word = code_points != ord(" ")
    symbols = np.where(in_word, to_symbol(code_points), WORD_BOUNDARY)
    after_letter = np.roll(in_word, 1)
    ends = np.flatnonzero(in_word | after_letter)
    ngrams = sum(symbols[ends - lag] << SYMBOL_BITS * lag for lag in range(NGRAM_ORDER))
    word_indices = np.cumsum(in_word & ~after_letter)[ends] - 1
    return _sum_ngram_counts(
        pa.table({"gram": ngrams, "n": np.bincount(vocab_indices)[word_indices]})
    )


def _sum_ngram_counts(counts: pa.Table) -> pa.Table:
    totals = counts.group_by("gram", use_threads=False).aggregate([("n", "sum")])
    return pa.table({"gram": totals["gram"], "n": totals["n_sum"]})
