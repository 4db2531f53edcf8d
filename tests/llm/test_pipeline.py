"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pytest

import corpus_pipeline
from matchform.llm.arrays import BATCH_BYTES_SETTING
from matchform.llm.queries import read_table
from matchform.scaling.lineage import materialize_as_table
from tests.helpers import create_df, to_records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_document_df,
    reference_components,
    reference_deduplicate_substrings,
    generate_text,
    reference_simhash,
    split_words,
)
from tests.llm.test_packing import expected_pieces, sequence_lengths

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    tables = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize_as_table(stage(spark, tables[-1], corpus_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduplicated, trimmed = (
        dict(t.select("doc_id", "text").collect()) for t in tables[:-1]
    )

    labels = read_table(spark, corpus_dir, "labels").collect()
    for label, min_retention, max_retention in ((0, 0.99, 1.0), (1, 0.0, 0.35)):
        is_retained = [row.doc_id in filtered for row in labels if row.toxic == label]
        assert min_retention <= sum(is_retained) / len(is_retained) <= max_retention
    assert filtered.items() <= raw.items()

    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in filtered.items()
    }
    components = reference_components(list(fingerprints.values()))
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    assert (
        deduplicated
        == {doc_id: filtered[doc_id] for doc_id in min_doc_ids.values()}
        != filtered
    )

    expected_words = dict(
        zip(deduplicated, reference_deduplicate_substrings(list(deduplicated.items())))
    )
    assert {i: split_words(text) for i, text in trimmed.items()} == {
        i: w for i, w in expected_words.items() if w
    }
    assert (
        trimmed != deduplicated
        and tables[3].filter("n_chars <> length(text)").isEmpty()
    )

    assert to_multiset(tables[4], *PIECE_COLUMNS) == to_multiset(
        expected_pieces(list(trimmed.items()), 4096)
    )
    sequence_lengths(to_records(tables[4]), 4096)


@pytest.mark.parametrize("empty", [False, True])
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, empty):
    passage = generate_text(1, 80)
    unique_text = generate_text(2, 20_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (10, passage), (10, passage)]
    rows += [(11, f"{unique_text} {passage}")]
    expected = [rows[0], *rows[3:10], (11, unique_text)]
    if empty:
        rows = expected = []
    documents_df = create_document_df(
        spark, rows, "row", "key", "cut", "ids", "score", "offset"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", [(10, 0)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)), *PIECE_COLUMNS
    ) == to_multiset(expected_pieces(expected, 4096))


def test_limits_arrow_batch_size_for_long_texts(spark, corpus_dir):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(BATCH_BYTES_SETTING)
    documents_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat(id, 40000) AS text"
    )
    corpus_pipeline.pack_sequences(spark, documents_df, corpus_dir)
    batch_sizes = [
        size
        for (size,) in documents_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert sum(batch_sizes) > 16 << 20 and max(batch_sizes) < 5 << 20
