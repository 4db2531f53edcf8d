"""Tests for batched word decoding. The obfuscated words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from matchform.llm import deobfuscation, reading_lattices
from tests.llm.helpers import create_document_df


def generate_random_strings(count: int) -> list[str]:
    rng = random.Random(7)
    alphabet = "ttheeaisn10$!.-_éо\u200b"
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 14))) for _ in range(count)]


@pytest.fixture(scope="module")
def counts(spark, documents) -> dict[int, int]:
    return deobfuscation.count_ngrams(create_document_df(spark, documents)).frequent


def test_batched_decoding_matches_per_word_decoding(counts, monkeypatch):
    deobfuscator = deobfuscation.Deobfuscator(counts)
    texts = pa.array([None, "", *generate_random_strings(3000)])
    batched = deobfuscator.restore(texts)
    monkeypatch.setattr(reading_lattices, "LONGEST_SHORT_WORD", 0)
    assert batched == deobfuscator.restore(texts) and batched[2:] != texts[2:]


def test_channel_model_is_called_once_per_distinct_run(counts, monkeypatch):
    calls, readings = [], deobfuscation.readings
    monkeypatch.setattr(
        deobfuscation, "readings", lambda *args: calls.append(args) or readings(*args)
    )
    deobfuscation.Deobfuscator(counts).restore(pa.array(generate_random_strings(3000)))
    assert 0 < len(calls) == len(set(calls))


@pytest.mark.parametrize("highest_rare", [1, 5, 200])
def test_words_corrected_by_rare_ngrams_are_flagged_ambiguous(counts, highest_rare):
    words = pa.array([*generate_random_strings(5000), "1d10t" * 20])
    deobfuscator = deobfuscation.Deobfuscator(
        {key: n for key, n in counts.items() if n > highest_rare}
    )
    rare_counts = np.array([(key, n) for key, n in counts.items() if n <= highest_rare])
    corrected = set(deobfuscator.corrections(words, *rare_counts.T)["word"].to_pylist())
    ambiguous = set(
        words.filter(deobfuscator.doubtful(words, highest_rare)).to_pylist()
    )
    assert corrected and corrected <= ambiguous


def test_plain_words_are_rarely_flagged_ambiguous(counts, documents):
    words = pa.array(
        [word for _, text in documents[:200] for word in text.lower().split()]
    )
    assert deobfuscation.Deobfuscator(counts).doubtful(words, 1).mean() < 0.01
