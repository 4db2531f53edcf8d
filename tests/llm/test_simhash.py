"""Test SimHash clustering against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from matchform.llm import queries, simhash
from tests.helpers import create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_document_df,
    reference_components,
    generate_text,
    reference_simhash,
)

CONFLICTING_COLUMNS = (
    "fingerprint",
    "root",
    "component_id",
    "key",
    "row",
    "copy",
    "a.b",
)
LONG_TEXT = generate_text(1, 70_000)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[
        (20, LONG_TEXT),
        (21, LONG_TEXT.upper() + " end"),
        (None, LONG_TEXT),
        (None, "alone without an id"),
    ],
    *[(22, "said twice"), (22, "said twice"), (22, "the same id with another text")],
]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def random_bit_mask(rng: random.Random, num_bits: int) -> int:
    return sum(1 << bit for bit in rng.sample(range(64), num_bits))


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_components([value for _, value in fingerprints])
    component_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        component_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, component_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 4, 6])
def test_ring_filter_accepts_exactly_the_pairs_within_max_distance(max_distance):
    ring = simhash.Ring(max_distance)
    rng = random.Random(2)
    distances = np.array([rng.randint(0, max_distance + 2) for _ in range(5000)])
    differences = np.array(
        [random_bit_mask(rng, distance) for distance in distances], np.uint64
    )
    for segments in range(1, min(ring.size, 5) + 1):
        is_match = np.zeros(len(distances), bool)
        for start, mask in ring.keys(segments):
            candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
            passed = ring.within_budgets(
                differences[candidates], np.full(len(candidates), start)
            )
            is_match[candidates[passed]] = True
        assert (is_match == (distances <= max_distance)).all()


def test_prunes_over_budget_chain_despite_matching_first_segment():
    two_bits_in_second_segment = np.array([0b11 << 15], np.uint64)
    match_counts = [
        len(
            simhash.Ring(4).within_budgets(
                two_bits_in_second_segment, np.array([start])
            )
        )
        for start in (0, 2)
    ]
    assert match_counts == [0, 1]


def test_key_length_grows_with_corpus_size():
    lengths = [simhash.Ring(4).key_segments_for(10**power) for power in (3, 7, 9, 11)]
    assert lengths == [1, 2, 3, 4]


@pytest.mark.parametrize("key_segments, tile_rows", [(1, 40), (3, 2048)])
def test_dense_clusters_and_long_chains_match_brute_force(
    spark, key_segments, tile_rows
):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(500)]
    fingerprints += [
        fingerprints[0] ^ random_bit_mask(rng, rng.randint(1, 6)) for _ in range(500)
    ]
    for _ in range(40):
        fingerprints.append(fingerprints[-1] ^ random_bit_mask(rng, 4))
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(signed(value),) for value in fingerprints]
    )
    roots = {
        signed(value): min(map(signed, component))
        for value, component in reference_components(fingerprints).items()
    }
    actual_df = simhash.cluster_fingerprints(
        fingerprints_df, 4, key_segments, tile_rows
    )
    assert to_multiset(actual_df) == to_multiset(
        [pair for pair in roots.items() if pair[0] != pair[1]]
    )


def test_corpus_near_duplicates_match_brute_force(spark, corpus_dir, documents):
    expected = [
        (i, f"{value:016x}", component_id)
        for i, value, component_id in expected_groups(documents)
    ]
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert to_multiset(queries.near_duplicate_groups(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_edge_case_near_duplicates_match_brute_force(spark):
    actual_df = simhash.find_near_duplicates(
        create_document_df(spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMNS)
    )
    expected = [
        (i, signed(value), component_id)
        for i, value, component_id in expected_groups(EDGE_CASE_ROWS)
    ]
    assert to_multiset(actual_df) == to_multiset(expected)


def test_deduplication_keeps_one_full_row_per_component(spark):
    documents_df = create_document_df(spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMNS)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    duplicates = [
        *EDGE_CASE_ROWS[1:3],
        (21, LONG_TEXT.upper() + " end"),
        (None, LONG_TEXT),
        (22, "said twice"),
    ]
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        EDGE_CASE_ROWS
    ) - to_multiset(duplicates)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    documents_df = create_document_df(spark, rows)
    assert to_multiset(simhash.find_near_duplicates(documents_df)) == to_multiset(
        [(1, 0, 1)] * len(rows)
    )
    assert to_multiset(simhash.drop_near_duplicates(documents_df)) == to_multiset(rows)
