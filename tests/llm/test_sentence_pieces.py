"""Test that the streaming encoder matches the sentencepiece library and that its ids round-trip."""

import math
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from matchform.llm import queries
from matchform.llm.piece_lattice import PieceLattice
from matchform.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_document_df,
    generate_text,
)

# Protobuf fields that override the model type when appended to a serialized model.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.vocabulary_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def test_codec_matches_sentencepiece_on_arbitrary_text(model_file, library):
    codec = PieceCodec(Path(model_file).read_bytes())

    @settings(max_examples=400, deadline=None, derandomize=True)
    @given(st.lists(st.text() | st.text("  theinga=-.\n▁", max_size=70), min_size=1))
    def check(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == library.encode(texts)
        assert codec.decode(ids).to_pylist() == [
            library.decode(row) for row in ids.to_pylist()
        ]

    check()


def test_unigram_path_scores_match_sentencepiece(model_file, library, documents):
    model = Path(model_file).read_bytes() + AS_UNIGRAM
    unigram = SentencePieceProcessor(model_proto=model)
    words = documents[0][1].split()
    actual = PieceCodec(model).encode(pa.array(words)).to_pylist()
    assert actual != library.encode(words)
    for word, ids in zip(words, actual):
        assert unigram.decode(ids) == word
        assert sum(map(unigram.get_score, ids)) == sum(
            map(unigram.get_score, unigram.encode(word))
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-9, -1), max_size=12
    ),
    st.text("ab", max_size=60),
)
def test_early_commits_preserve_optimal_path_score(multi_char_scores, text):
    scores = {"a": -3, "b": -4} | multi_char_scores
    best_scores = [0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(best_scores[i] + scores.get(text[i:end], -math.inf) for i in range(end))
        )
    pieces = list(PieceLattice(scores, merging=False).split(text))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_scores[-1]


@pytest.mark.parametrize("merging", [False, True])
def test_emits_pieces_before_stream_is_exhausted(merging):
    lattice = PieceLattice(
        {"a": -5, "b": -5, "c": -5, "ab": -2, "abc": -1, "ca": -6}, merging
    )
    stream = islice(cycle("abc"), 3000)
    assert list(islice(lattice.split(stream), 100)) == ["abc"] * 100
    assert len(list(stream)) >= 3000 - 310


def test_corpus_token_ids_match_sentencepiece(spark, corpus_dir, documents, library):
    actual = queries.sentencepiece_ids(spark, corpus_dir).collect()
    assert {row.doc_id: row.ids for row in actual} == {
        i: library.encode(t) for i, t in documents
    }
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in actual)


def test_edge_case_documents_round_trip(spark, model_file, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 30_000)),
        (20, "the" * 20_000),
        (21, " " * 999),
    ]
    rows += [(22, "twice"), (22, "twice")]
    encoded_df = encode_documents(
        create_document_df(spark, rows, "ids", "encoded"), model_file
    )
    actual = [(row.doc_id, row.lossless, *row.ids) for row in encoded_df.collect()]
    assert to_multiset(actual) == to_multiset(
        [(i, True, *library.encode(text or "")) for i, text in rows]
    )
    assert to_multiset(decode_documents(encoded_df, model_file)) == to_multiset(
        [(i, text or "") for i, text in rows]
    )


def test_flags_lossy_encoding_and_decodes_invalid_ids(spark, model_file, library):
    [row] = encode_documents(
        create_document_df(spark, [(1, "a▁b")]), model_file
    ).collect()
    assert not row.lossless
    ids = [
        (1, None),
        (2, [1, *library.encode("a"), 10**6, None, library.piece_to_id("<0xFF>"), 2]),
    ]
    encoded_df = spark.createDataFrame(ids, "doc_id long, ids array<int>")
    decoded_df = decode_documents(encoded_df, model_file)
    assert to_multiset(decoded_df) == to_multiset([(1, ""), (2, "a ⁇  ⁇ \ufffd")])


def test_handles_empty_input_and_rejects_unsupported_models(
    spark, model_file, tmp_path
):
    empty_df = create_document_df(spark, [])
    assert (
        decode_documents(encode_documents(empty_df, model_file), model_file).collect()
        == []
    )
    (tmp_path / "words.model").write_bytes(
        Path(model_file).read_bytes() + AS_WORD_MODEL
    )
    with pytest.raises(ValueError, match="unigram and BPE"):
        encode_documents(empty_df, str(tmp_path / "words.model"))
