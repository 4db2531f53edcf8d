"""Test substring deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from matchform.llm import queries, substrings
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_document_df,
    reference_deduplicate_substrings,
    generate_text,
    split_words,
)

CONFLICTING_COLUMNS = (
    "version",
    "row",
    "cut",
    "requests",
    "start",
    "n_words",
    "spans",
    "a.b",
)


def assert_dedup_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    result_rows = substrings.remove_repeated_spans(
        create_document_df(spark, rows, *CONFLICTING_COLUMNS), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in result_rows
    ]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            *kept_words,
        )
        for (doc_id, text), kept_words in zip(
            rows, reference_deduplicate_substrings(rows, window)
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert to_multiset(actual) == to_multiset(expected)


def test_corpus_dedup_matches_reference(spark, corpus_dir, documents):
    expected = []
    for (doc_id, text), kept_words in zip(
        documents, reference_deduplicate_substrings(documents)
    ):
        word_count = len(split_words(text))
        digest = sha256(" ".join(kept_words).encode()).hexdigest()
        expected.append((doc_id, word_count, word_count - len(kept_words), digest))
    assert to_multiset(queries.removed_passages(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("window, vocabulary", [(2, 90), (7, 4), (13, 2)])
def test_dedup_handles_graph_with_branches_and_cycles(spark, window, vocabulary):
    rng = random.Random(window)
    rows = [
        (rng.randrange(150), generate_text(n, rng.randrange(80), vocabulary))
        for n in range(200)
    ]
    assert_dedup_matches_brute_force(spark, rows, window)


def test_dedup_handles_edge_case_documents(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"before {passage} after"),
        (10, passage),
        (10, passage),
    ]
    rows += [
        (11, passage.replace(" ", "\r\n\t")),
        (12, passage.upper()),
        (None, passage),
    ]
    rows += [
        (13, passage.rsplit(" ", 1)[0]),
        (14, long_text),
        (15, f"x {long_text[1000:200_000]} y"),
    ]
    rows += [
        (16, "la " * 300),
        (17, "la " * 50 + "end"),
        (18, "ta da " * 90),
        (19, "da ta " * 40),
    ]
    rows += [
        (20, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
        (-1, "ta da " * 30),
    ]
    rows += [
        (100 + n, f"{generate_text(100 + n, 20)} {passage} {generate_text(n, 9)}")
        for n in range(300)
    ]
    assert_dedup_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("copies", [(1, 1, 2), (2, 3, 4)])
def test_duplicate_rows_do_not_affect_branch_detection(spark, copies):
    prefix = generate_text(1, 100)
    suffix = generate_text(2, 100)
    other_suffix = generate_text(3, 100)
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {suffix}"),
        (3, f"{prefix} {other_suffix}"),
    ]
    duplicated_rows = [row for row, count in zip(rows, copies) for _ in range(count)]
    assert_dedup_matches_brute_force(spark, duplicated_rows, 50)


def test_dedup_handles_branching_graph_with_all_rows_duplicated(spark):
    rows = [(n, generate_text(n, 60, 4)) for n in range(100)]
    assert_dedup_matches_brute_force(spark, rows * 2, 7)


def test_spans_split_only_at_branches(spark):
    shared_text = generate_text(1, 400)
    continuation = generate_text(2, 100)
    rows = [
        (1, f"a b {shared_text} {continuation}"),
        (2, f"c\n{shared_text} {continuation}\td"),
        (3, f"{shared_text} e"),
    ]
    result_rows = substrings.remove_repeated_spans(
        create_document_df(spark, rows)
    ).collect()
    by_id = {row.doc_id: row for row in result_rows}
    assert by_id[1].spans == [] and by_id[1].text == rows[0][1]
    assert list(map(tuple, by_id[2].spans)) == [(1, 400, 1, 2), (352, 149, 1, 353)]
    assert list(map(tuple, by_id[3].spans)) == [(0, 400, 1, 2)]
    assert (by_id[2].text, by_id[3].text) == ("c\nd", "e")


def test_span_is_not_removed_on_digest_mismatch():
    span = {"start": 1, "length": 2, "digest": sha256(b"b c").digest()[:16]}
    texts = pa.array(["a b\nc d", "a b x d", "a b"])
    result = substrings.remove_verified_spans(texts, pa.array([[span]] * 3))
    assert result.field("text").to_pylist() == ["a d", "a b x d", "a b"]


def test_normalises_whitespace_when_keep_spacing_is_false():
    span = {"start": 1, "length": 2, "digest": sha256(b"b c").digest()[:16]}
    texts_without_spans = [" \n", "\tx \v y\u00a0z\x1c\r\n", *EDGE_CASE_TEXTS]
    texts = pa.array([*texts_without_spans, " a\tb\nc  d\fe ", "a b c"])
    spans = pa.array([None] * len(texts_without_spans) + [[span]] * 2)
    result = substrings.remove_verified_spans(texts, spans, keep_spacing=False)
    normalised_texts = [
        text and " ".join(split_words(text)) for text in texts_without_spans
    ]
    assert result.field("text").to_pylist() == [*normalised_texts, "a d e", "a"]


def test_dedup_preserves_schema_and_drops_fully_removed_documents(spark):
    passage = generate_text(1, 60)
    rows = [(1, passage), (2, passage), (3, f"new {passage}"), (4, None), (5, "")]
    documents_df = create_document_df(spark, rows, *CONFLICTING_COLUMNS)
    deduplicated_df = substrings.deduplicate_substrings(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(1, passage), (3, "new "), (4, None), (5, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.remove_repeated_spans(create_document_df(spark, [])).collect() == []
    )
