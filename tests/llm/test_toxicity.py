"""Test deobfuscation and toxicity scoring. All insults and obfuscations are synthetic test data."""

import itertools
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchform.llm import deobfuscation, queries, toxicity
from tests.helpers import create_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_document_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "$tup1d,": "stupid,",
    "M0R0N!": "moron!",
    "the w o r t h l e s s one": "the worthless one",
    "p.a.t.h.e.t.i.c": "pathetic",
    "looooserrr": "loser",
    "d 1 s g u 5 t 1 n g": "disgusting",
    "clоwn": "clown",
    "ｓｃｕｍ": "scum",
    "tr\u200bash": "trash",
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir) -> toxicity.ToxicityModel:
    return queries.toxicity_model(
        queries.read_table(spark, corpus_dir, "documents"), corpus_dir
    )


def test_counts_ngrams_across_all_documents(spark):
    texts = ["Abc abc, abd", None, "bcdefgh 12 é"] * 3
    documents_df = create_document_df(spark, list(enumerate(texts)))
    counts = deobfuscation.count_ngrams(documents_df)
    ngram_counts = {key: count for key, count in counts.frequent.items() if key > 0}
    padded_words = [
        f"    {word} " for text in texts for word in re.findall(r"[^\W\d]+", text or "")
    ]
    expected = Counter(
        word[end - length : end].lower()
        for word in padded_words
        for end in range(5, len(word) + 1)
        for length in range(1, 6)
    )
    assert sorted(ngram_counts.values()) == sorted(expected.values())
    frequent_counts = {
        ngram: count for ngram, count in ngram_counts.items() if count > 3
    }
    context_counts = Counter(ngram[:-1] for ngram in expected.elements())
    assert sorted(n for key, n in counts.frequent.items() if key < 0) == sorted(
        context_counts.values()
    )
    split_counts = deobfuscation.count_ngrams(documents_df, len(frequent_counts) + 1)
    assert {
        key: count for key, count in split_counts.frequent.items() if key > 0
    } == frequent_counts
    assert (
        counts.rare is None
        and split_counts.frequent | dict(split_counts.rare.collect()) == counts.frequent
    )


@pytest.mark.parametrize("max_grams", [0, 500])
def test_broadcast_limit_does_not_affect_deobfuscation(spark, documents, max_grams):
    rows = [
        *documents[:150],
        *enumerate([*OBFUSCATION_CASES, *EDGE_CASE_TEXTS]),
        (None, "1d10t"),
        (0, "1d10t"),
    ]
    documents_df = create_document_df(
        spark, rows + [(-1, " ".join(OBFUSCATION_CASES.values()))] * 5
    )
    expected = to_multiset(
        deobfuscation.deobfuscate_documents(
            documents_df, deobfuscation.count_ngrams(documents_df)
        )
    )
    split_counts = deobfuscation.count_ngrams(documents_df, max_grams)
    assert expected[0, "idiot"] == 2
    assert (
        to_multiset(deobfuscation.deobfuscate_documents(documents_df, split_counts))
        == expected
    )


def test_broadcast_limit_does_not_affect_scores(spark, corpus_dir, model):
    documents_df = queries.read_table(spark, corpus_dir, "documents")
    labels_df = queries.read_table(spark, corpus_dir, "labels").filter(
        ~queries.held_out()
    )
    limited_model = toxicity.train_toxicity(documents_df, labels_df, max_grams=500)
    assert limited_model.lexicon == model.lexicon
    expected = dict(
        toxicity.score_documents(documents_df, model).drop("predicted").collect()
    )
    scores = dict(
        toxicity.score_documents(documents_df, limited_model)
        .drop("predicted")
        .collect()
    )
    assert scores == pytest.approx(expected)
    input_df = with_conflicting_columns(
        documents_df.select("doc_id", "text"), "row", "text_hash", "corrections"
    )
    assert to_multiset(toxicity.drop_toxic(input_df, limited_model)) == to_multiset(
        toxicity.drop_toxic(input_df, model)
    )
    assert (
        toxicity.score_documents(create_document_df(spark, []), limited_model).collect()
        == []
    )


def test_viterbi_finds_minimum_cost_decoding(model):
    deobfuscator = deobfuscation.Deobfuscator(model.grams.frequent)

    @settings(max_examples=200, deadline=None, derandomize=True)
    @given(st.text("tthe1o0$. ", max_size=8))
    def assert_minimum_cost(observed):
        runs = [
            (character, len(list(run)))
            for character, run in itertools.groupby(observed)
        ]
        costs = {}
        for path in itertools.product(*itertools.starmap(deobfuscation.readings, runs)):
            text = "".join(candidate for candidate, _ in path)
            cost = sum(cost for _, cost in path) + deobfuscator.language_cost(text)
            costs[text] = min(cost, costs.get(text, cost))
        assert costs[deobfuscator.decode(observed)] == pytest.approx(
            min(costs.values())
        )

    assert_minimum_cost()


def test_restores_obfuscated_text(spark, model):
    cases = OBFUSCATION_CASES | {
        "In 2024, 15 of the 70": "in 2024, 15 of the 70",
        None: "",
    }
    documents_df = create_document_df(spark, list(enumerate(cases)))
    restored_df = deobfuscation.deobfuscate_documents(documents_df, model.grams)
    assert dict(restored_df.collect()) == dict(enumerate(cases.values()))


def test_deobfuscation_rarely_changes_ordinary_words(model, documents):
    words = [word.lower() for _, text in documents[:200] for word in text.split()]
    restored = (
        deobfuscation.Deobfuscator(model.grams.frequent)
        .restore(pa.array(words))
        .to_pylist()
    )
    assert sum(before != after for before, after in zip(words, restored)) < 0.01 * len(
        words
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = pq.read_table(data_dir / "labels.parquet").to_pydict()
    labels_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    scored_rows = queries.toxicity_scores(spark, str(data_dir)).collect()
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    confusion_matrix = Counter(
        (labels_by_id.get(row.doc_id), row.predicted)
        for row in scored_rows
        if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, model, tmp_path):
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = queries.read_table(spark, corpus_dir, "documents")
    retrained_model = queries.toxicity_model(documents_df, str(tmp_path))
    assert (
        retrained_model.lexicon == model.lexicon
        and retrained_model.weights == pytest.approx(model.weights)
    )


def test_drops_obfuscated_insults_and_keeps_edge_case_documents(spark, model):
    clean_text = "It is the one that was with this and that. " * 5
    toxic_rows = [
        (
            30,
            " and ".join([clean_text, *list(OBFUSCATION_CASES)[n : n + 4], clean_text]),
        )
        for n in (0, 3, 6)
    ]
    toxic_rows += [(31, clean_text * 1000 + " the idiot and stupid moron" * 300)]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (20, clean_text),
        (20, clean_text),
        (21, "a" * 100_000),
    ]
    documents_df = create_document_df(
        spark, clean_rows + toxic_rows, "score", "predicted", "toxic", "restored"
    )
    scored_rows = toxicity.score_documents(documents_df, model).collect()
    expected = [(doc_id, 0) for doc_id, _ in clean_rows] + [
        (doc_id, 1) for doc_id, _ in toxic_rows
    ]
    assert to_multiset(
        [(row.doc_id, row.predicted) for row in scored_rows]
    ) == to_multiset(expected)
    assert len({row.score for row in scored_rows if row.doc_id in (0, 1, 2)}) == 1
    filtered_df = toxicity.drop_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes and to_multiset(
        filtered_df, "doc_id", "text"
    ) == to_multiset(clean_rows)


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    words = ["".join(letters) for letters in itertools.permutations("bcdfgh")]
    shared_text = " ".join(words[:300])
    rows = [(n, f"{shared_text} {words[n + 300]} zounds") for n in range(60)]
    rows += [(n, f"{words[n + 300]} {words[n + 400]} zounds") for n in range(60, 70)]
    rows += [(n, f"{words[n + 300]} {words[n + 400]}") for n in range(70, 160)]
    labels = [(n, int(n < 70)) for n in range(160)] + [
        (None, 1),
        (80, None),
        (81, 7),
        (60, 0),
    ]
    documents_df = create_document_df(spark, rows + rows[:3], "toxic", "example")
    trained_model = toxicity.train_toxicity(
        documents_df, create_df(spark, LABELS_SCHEMA, labels)
    )
    assert set(trained_model.lexicon["term"].to_pylist()) == {"zounds", "zoun"}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "some text")]])
def test_training_without_labels_yields_default_score(spark, rows):
    documents_df = create_document_df(spark, rows)
    untrained_model = toxicity.train_toxicity(
        documents_df, create_df(spark, LABELS_SCHEMA, [])
    )
    scores = [
        row.score
        for row in toxicity.score_documents(documents_df, untrained_model).collect()
    ]
    assert scores == pytest.approx([1 / 3] * len(rows))
