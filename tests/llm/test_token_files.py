"""Test writing and reading token IDs in byte- and bit-shuffled files."""

import zlib

import numpy as np
import pytest
import zstandard

from matchform.llm import queries
from matchform.llm.files import open_file, read_footer
from matchform.llm.token_files import (
    MAGIC,
    BlockLayout,
    read_token_files,
    write_token_files,
)
from matchform.llm.tokens import load_encoder
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_document_df,
    generate_text,
    token_bytes,
)

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encode(spark):
    return load_encoder(spark, queries.vocabulary_file(VOCABULARY), end_id=2)


def expected_token_stream(rows: list[tuple]) -> list[tuple]:
    stream, offset = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        encoded = token_bytes(VOCABULARY, text, 2)
        stream.append((doc_id, offset, len(encoded) // 4, encoded))
        offset += len(encoded) // 4
    return stream


def test_to_planes_transposes_token_ids():
    ids = np.array([0x04030201, 0xFFFFFFFF, 2], "<u4")
    assert BlockLayout().to_planes(ids).tolist() == [
        [1, 255, 2],
        [2, 255, 0],
        [3, 255, 0],
        [4, 255, 0],
    ]
    bit_planes = BlockLayout(plane_bits=1).to_planes(ids)
    assert bit_planes.shape == (32, 1) and bit_planes[:3, 0].tolist() == [
        0b11000000,
        0b01100000,
        0b01000000,
    ]
    assert (
        BlockLayout(plane_bits=1).from_planes(list(bit_planes), 3).tolist()
        == ids.tolist()
    )


def test_corpus_round_trips_in_doc_id_order(spark, corpus_dir, documents):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_token_stream(documents)
    ]
    assert to_multiset(queries.stored_token_ids(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_documents_round_trip_across_multiple_files(
    spark, encode, tmp_path, plane_bits
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, "first"),
        (None, "no id"),
        (30, "twice"),
        (30, "twice"),
    ]
    rows += [(10 + i, "long " * 300_000) for i in range(2)]
    output_dir = tmp_path / "a folder"
    documents_df = create_document_df(spark, rows, "start", "ids", "file").repartition(
        3
    )
    write_token_files(
        documents_df,
        encode,
        str(output_dir),
        BlockLayout(1001, plane_bits),
        file_ids=10,
    )
    assert len(list(output_dir.glob("*.planes"))) > 1
    assert to_multiset(read_token_files(spark, str(output_dir))) == to_multiset(
        expected_token_stream(rows)
    )


def test_doc_id_range_reads_only_matching_blocks(spark, encode, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(40)]
    write_token_files(
        create_document_df(spark, rows), encode, str(tmp_path), BlockLayout(64)
    )
    path = min(tmp_path.glob("*.planes"))
    with open_file(tmp_path.as_uri(), path.name) as file:
        frame_end = read_footer(file, MAGIC)["frame_bounds"][1].as_py()
    file_bytes = path.read_bytes()
    assert (
        zstandard.decompress(file_bytes[:frame_end])
        == expected_token_stream(rows)[0][3][:256:4]
    )

    # Corrupt the first frame so that only reads that skip it succeed.
    path.write_bytes(bytes(frame_end) + file_bytes[frame_end:])
    assert to_multiset(read_token_files(spark, str(tmp_path), (5, 9))) == to_multiset(
        expected_token_stream(rows)[5:10]
    )
    with pytest.raises(Exception, match="ZstdError"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, encode, tmp_path):
    write_token_files(create_document_df(spark, []), encode, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
