"""Tests for sum-of-squares sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict

from matchform.llm import packing, queries
from tests.helpers import create_df, to_records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_document_df,
    generate_text,
    token_bytes,
    with_conflicting_columns,
)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = token_bytes("word_bpe_49k.json", text, 1)
        for piece_index, start in enumerate(range(0, len(ids) // 4, capacity)):
            chunk = ids[4 * start : 4 * (start + capacity)]
            pieces.append((doc_id, piece_index, start, len(chunk) // 4, chunk))
    return pieces


def sequence_lengths(packed_pieces: list[dict], capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_placement_minimizes_sum_of_squares():
    capacity, rng = 30, random.Random(1)
    sequences, gaps = packing.OpenSequences(capacity), {}

    def compute_cost(sequence: int, length: int) -> int:
        counts = Counter((gaps | {sequence: gaps[sequence] - length}).values())
        return sum(count**2 for gap, count in counts.items() if gap)

    non_best_fit_count = 0
    for length in (rng.randint(1, capacity) for _ in range(1500)):
        candidates = [
            (compute_cost(s, length), gap) for s, gap in gaps.items() if gap >= length
        ]
        sequence, offset = sequences.place(length)
        if candidates:
            assert (compute_cost(sequence, length), gaps[sequence]) == min(candidates)
            non_best_fit_count += gaps[sequence] > min(gap for _, gap in candidates)
        assert offset == capacity - gaps.get(sequence, capacity)
        gaps[sequence] = capacity - offset - length
        gaps = {s: gap for s, gap in gaps.items() if gap}
    assert non_best_fit_count, "plain best fit would have passed too"


def test_corpus_packing_is_complete_and_near_optimal(spark, corpus_dir, documents):
    packed_pieces = to_records(queries.packed_pieces(spark, corpus_dir))
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(documents, 4096)
    ]
    assert to_multiset(
        [list(piece.values())[:5] for piece in packed_pieces]
    ) == to_multiset(expected)
    lengths = sequence_lengths(packed_pieces, 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_splits_packs_and_assembles_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 30_000)),
        (21, "a " * 63),
        (22, "a " * 64),
    ]
    rows += [(None, "no id"), (23, "twice"), (23, "twice"), (23, "another text")]
    documents_df = create_document_df(
        spark, rows, "piece", "start", "length", "ids", "all_ids", "offset"
    )
    pieces_df = packing.split_into_pieces(
        documents_df, queries.packing_encoder(spark), 64
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    assert to_multiset(packed_df, *pieces_df.columns) == to_multiset(
        expected_pieces(rows, 64)
    )
    packed_pieces = to_records(packed_df)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == len(sequence_lengths(packed_pieces, 64))
    for piece in packed_pieces:
        sequence = sequences[piece["sequence_id"]]
        assert sequence.ids[4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence.doc_ids[sequence.offsets.index(piece["offset"])] == piece["doc_id"]
        )


def test_pieces_with_invalid_length_get_null_offset(spark):
    pieces_df = create_df(spark, "length bigint", [(None,), (0,), (11,), (10,)])
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "sequence_id", "a.b"), 10
    )
    assert packed_df.columns == ["length", "a.b", "sequence_id", "offset"]
    assert to_multiset(packed_df, "length", "offset") == to_multiset(
        [(None, None), (0, None), (11, None), (10, 0)]
    )


def test_handles_empty_input(spark):
    pieces_df = packing.split_into_pieces(
        create_document_df(spark, []), queries.packing_encoder(spark)
    )
    assert packing.assemble_sequences(packing.pack_pieces(pieces_df)).collect() == []
