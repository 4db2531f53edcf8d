"""Test that CachingTokenizer produces the same token IDs as the tokenizers library."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchform.llm import fragments
from matchform.llm.queries import vocabulary_file
from matchform.llm.tokens import CachingTokenizer
from tests.llm.helpers import EDGE_CASE_TEXTS, generate_text, token_bytes

EDGE_CASE_TEXT_STRATEGY = st.text(
    "abs tST'\n\r\t.,1é\u00a0\u0085\u2003\u3000\u0301İΣ日\x1c", max_size=25
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_splitting_into_fragments_preserves_token_ids(name):
    tokenizer = CachingTokenizer(Path(vocabulary_file(name)).read_text())

    @settings(max_examples=400, deadline=None, derandomize=True)
    @given(
        st.lists(
            EDGE_CASE_TEXT_STRATEGY
            | st.text(max_size=20)
            | st.sampled_from(EDGE_CASE_TEXTS),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        encoded = tokenizer.encode(pa.array(texts, pa.string()), 7).to_pylist()
        assert encoded == [token_bytes(name, text, 7) for text in texts]

    assert_matches_reference()


def test_cache_overflow_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(fragments, "CACHED_FRAGMENTS", 8)
    tokenizer = CachingTokenizer(Path(vocabulary_file("byte_bpe_50k.json")).read_text())
    for text in (generate_text(seed, 200, 50) for seed in range(4)):
        [encoded] = tokenizer.encode(pa.array([text]), 2).to_pylist()
        assert encoded == token_bytes("byte_bpe_50k.json", text, 2)


def test_context_dependent_tokenizer_encodes_text_without_splitting():
    config = json.loads(Path(vocabulary_file("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one,two\nthree"
    config = json.dumps(config)
    [encoded] = CachingTokenizer(config).encode(pa.array([text]), 2).to_pylist()
    expected = Tokenizer.from_str(config).encode(text).ids
    assert list(memoryview(encoded).cast("I")) == [*expected, 2]
