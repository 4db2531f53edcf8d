"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each window of k words is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix, so a
document is a walk in the graph. Edges shared by multiple documents are merged into unitigs (maximal
non-branching paths). A unitig's source position is the document and word offset of its first
occurrence. Later occurrences are removed once their words have been verified against the source.

One row per edge would be several times the size of the corpus, so edges are bucketed by minimizer
(the window's lowest-hashing short n-gram), as in Chikhi et al., "Compacting de Bruijn graphs from
sequencing data quickly and in low memory" (2016). Identical windows have the same minimizer, and
consecutive edges that share one are stored as a single row, called a segment. The graph can branch
only where different segments share a minimizer, so only those segments are exploded into edges.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    chunk_slices,
    concat_ranges,
    rebatch_by_text_size,
)
from matchform.llm.words import RollingHasher, WordBatch
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize_as_table, temporary_tables

WINDOW_WORDS = 50

# A hash of the text distinguishes rows that share a doc_id.
_VERSION_EXPR = "xxhash64(text) AS version"
_DOCUMENT_KEY = ["doc_id", "version"]
_SEGMENT_KEY = ["minimizer", "spelling"]
_ARC_KEY = ["minimizer", "tail", "head"]
_SPAN_TYPE = "struct<start: int, length: int, source_doc_id: long, source_start: int>"
_DIGEST_BYTES = 16


def remove_repeated_spans(
    documents: DataFrame, window: int = WINDOW_WORDS, keep_spacing: bool = True
) -> DataFrame:
    """Remove each run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id``, remaining ``text``, ``n_words`` before removal, ``n_removed``,
    and the removed ``spans`` with their source positions.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single document are kept. Each word is removed
    along with its trailing whitespace. The rest of the text is unchanged, unless ``keep_spacing``
    is false, in which case the remaining words are joined by single spaces.

    Null text stays null and has no words. Rows that share a ``doc_id`` are all returned and are not
    deduplicated against each other. Rows with a null ``doc_id`` are excluded from matching. Other
    columns are ignored, and empty input returns no rows. ``documents`` is scanned three times.
    """
    results = _with_spans_removed(
        documents.select("doc_id", "text"), window, keep_spacing
    )
    return results.select("row.doc_id", "cut.*")


def deduplicate_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_spans``, preserving all other columns.

    Documents that have all their words removed are dropped.
    """
    retained = _with_spans_removed(documents, window).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    updated_row = F.col("row").withField("text", F.col("cut.text"))
    return retained.select(updated_row.alias("row")).select("row.*")


def find_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find unitig occurrences in documents after the source, each with the source span's digest."""
    if window < 2:
        raise ValueError("A window needs at least two words")
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", _VERSION_EXPR, "text"
    )
    with temporary_tables(documents.sparkSession) as materialize:
        # Deduplicate first: position sets are hashed with XOR, so duplicate rows would cancel out.
        segments = materialize(
            _filter_shared_minimizers(
                materialize(_extract_segments(texts, window))
            ).distinct()
        )
        segment_requests = _join_span_requests(texts, _deduplicate_segments(segments))
        sources = materialize(segment_requests.dropDuplicates(_DOCUMENT_KEY))
        arcs = _build_arcs(
            materialize(
                _map_span_requests(
                    sources, partial(_hash_nodes, window), "nodes", "array<long>"
                )
            )
        )
        unitigs = _build_unitigs(materialize(_find_repeated_arcs(arcs)), window)
        unitig_requests = _join_span_requests(
            sources.drop("requests"), materialize(unitigs)
        )
        unitigs = materialize(
            _map_span_requests(unitig_requests, _span_digests, "digest", "binary")
        )
        return materialize_as_table(_find_later_occurrences(unitigs, arcs, segments))


def _extract_segments(texts: DataFrame, window: int) -> DataFrame:
    """Split documents into segments, each with a ``start``, edge count and identifying hashes."""
    ngram_size = max(1, window // 3)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = WordBatch(batch["text"])
            edges = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
            )
            if not len(edges):
                continue
            hasher = RollingHasher(words)
            ngram_hashes = hasher(
                np.arange(words.bounds[-1] - ngram_size + 1), ngram_size
            )
            minimizer_indices = _minimizer_positions(
                ngram_hashes, window - ngram_size + 1
            )[edges]
            offsets = np.flatnonzero(np.diff(minimizer_indices, prepend=-1))
            starts = edges[offsets]
            sizes = np.diff(offsets, append=len(edges))
            row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in _DOCUMENT_KEY},
                    "start": (starts - words.bounds[row_indices]).astype(np.int32),
                    "edges": sizes.astype(np.int32),
                    "minimizer": ngram_hashes[minimizer_indices[offsets]],
                    "spelling": hasher(starts, sizes + window - 1),
                }
            )

    schema = (
        "doc_id long, version long, start int, edges int, minimizer long, spelling long"
    )
    return texts.mapInArrow(segment_batches, schema)


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFFFFFF


def _filter_shared_minimizers(segments: DataFrame) -> DataFrame:
    """Keep segments whose minimizer is in multiple documents; others cannot have repeated edges."""
    buckets = segments.groupBy("minimizer").agg(
        F.expr("min(doc_id) < max(doc_id) AS shared"),
        F.expr("min(spelling) < max(spelling) AS branching"),
    )
    return join_lookup(segments, buckets.filter("shared").drop("shared"), ["minimizer"])


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with the position of its first occurrence.

    ``entering`` and ``leaving`` hash the sets of start and end positions of all its occurrences.
    """
    return (
        segments.groupBy(*_SEGMENT_KEY, "edges", "branching")
        .agg(
            F.expr("min(struct(doc_id, version, start)) AS source"),
            F.expr("max(doc_id) AS last_doc_id"),
            F.expr("bit_xor(xxhash64(doc_id, version, start)) AS entering"),
            F.expr("bit_xor(xxhash64(doc_id, version, start + edges)) AS leaving"),
        )
        .selectExpr("*", "source.*", "if(branching, 1, edges) AS arc_edges")
        .drop("source", "branching")
    )


def _hash_nodes(
    window: int, words: WordBatch, starts: np.ndarray, stretches: pa.RecordBatch
) -> pa.Array:
    """Hash the start and end nodes of the arcs in each segment."""
    steps = stretches["arc_edges"].to_numpy()
    counts = stretches["edges"].to_numpy() // steps + 1
    positions = np.repeat(starts, counts) + np.repeat(steps, counts) * concat_ranges(
        0, counts
    )
    hashes = RollingHasher(words)(positions, window - 1)
    return pa.ListArray.from_arrays(sizes_to_offsets(counts).astype(np.int32), hashes)


def _build_arcs(stretches: DataFrame) -> DataFrame:
    """Explode segments into arcs: one per edge where the graph may branch, else one per segment."""
    return stretches.selectExpr(
        "*", "explode(sequence(0, size(nodes) - 2)) AS step"
    ).selectExpr(
        *_SEGMENT_KEY,
        "step",
        "arc_edges",
        "nodes[step] AS tail",
        "nodes[step + 1] AS head",
        "if(step = 0, entering, xxhash64(spelling, step)) AS entering",
        "if(step = size(nodes) - 2, leaving, xxhash64(spelling, step + 1)) AS leaving",
        "struct(doc_id, version, start + step AS start) AS source",
        "last_doc_id",
    )


def _find_repeated_arcs(arcs: DataFrame) -> DataFrame:
    """Return the distinct arcs that occur in multiple documents, with their source positions."""
    return (
        arcs.groupBy(*_ARC_KEY, "arc_edges")
        .agg(
            F.min("source").alias("source"),
            F.max("last_doc_id").alias("last_doc_id"),
            F.bit_xor("entering").alias("entering"),
            F.bit_xor("leaving").alias("leaving"),
        )
        .filter("source.doc_id < last_doc_id")
        .select(*_ARC_KEY, "arc_edges", "entering", "leaving", "source.*")
    )


def _build_unitigs(arcs: DataFrame, window: int) -> DataFrame:
    """Merge arcs into unitigs, each with its first arc, source position and ``length`` in words.

    A self-join merges two arcs at a node if the walks leaving one are exactly those entering the
    other, meaning no walk branches, starts or ends there. Merged arcs are adjacent in their source
    document, so sorting by word offset orders each path without further joins.
    """
    predecessors = arcs.selectExpr(
        "head AS tail", "leaving AS entering", "true AS glued"
    )
    source_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    is_first_arc = F.col("glued").isNull()
    return (
        arcs.join(predecessors, ["tail", "entering"], "left")
        .withColumn(
            "start", F.max(F.when(is_first_arc, F.col("start"))).over(source_window)
        )
        .groupBy(*_DOCUMENT_KEY, "start")
        .agg(
            F.expr(f"int(sum(arc_edges) + {window - 1}) AS length"),
            *(
                F.max(F.when(is_first_arc, F.col(name))).alias(name)
                for name in _ARC_KEY
            ),
        )
    )


def _find_later_occurrences(
    unitigs: DataFrame, arcs: DataFrame, segments: DataFrame
) -> DataFrame:
    """Find occurrences of each unitig in documents after its source.

    Joining on the first arc is sufficient, since any walk through it traverses the whole unitig.
    """
    source_spans = unitigs.selectExpr(
        *_ARC_KEY,
        "length",
        "digest",
        "doc_id AS source_doc_id",
        "start AS source_start",
    )
    first_arcs = arcs.select(*_ARC_KEY, "spelling", "step").join(source_spans, _ARC_KEY)
    duplicates = segments.join(first_arcs, _SEGMENT_KEY).filter(
        "source_doc_id < doc_id"
    )
    return duplicates.selectExpr(
        *_DOCUMENT_KEY,
        "start + step AS start",
        "length",
        "source_doc_id",
        "source_start",
        "digest",
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into a ``requests`` array sorted by ``start``.

    At most one span starts at each word.
    """
    value_columns = [
        name for name in spans.columns if name not in (*_DOCUMENT_KEY, "start")
    ]
    requests = F.sort_array(F.collect_list(F.struct("start", *value_columns)))
    return (
        spans.repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(requests.alias("requests"))
    )


def _join_span_requests(texts: DataFrame, spans: DataFrame) -> DataFrame:
    return texts.join(_group_spans_by_document(spans), _DOCUMENT_KEY)


def _flatten_requests(requests: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return each request's parent row index and the flattened requests as a record batch."""
    sizes = requests.value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(requests)), sizes)
    return row_indices, pa.RecordBatch.from_struct_array(requests.flatten())


def _map_span_requests(
    documents: DataFrame,
    compute: Callable[[WordBatch, np.ndarray, pa.RecordBatch], pa.Array],
    name: str,
    dtype: str,
) -> DataFrame:
    """Return one row per request, adding a column computed from the words at its ``start``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = WordBatch(batch["text"])
            row_indices, spans = _flatten_requests(batch["requests"])
            values = compute(
                words, words.bounds[row_indices] + spans["start"].to_numpy(), spans
            )
            for column in _DOCUMENT_KEY:
                spans = spans.append_column(column, batch[column].take(row_indices))
            yield spans.append_column(name, values)

    template = documents.selectExpr(
        "inline_outer(requests)", *_DOCUMENT_KEY, f"NULL::{dtype} AS {name}"
    )
    return documents.mapInArrow(process_batches, template.schema)


def _span_digests(
    words: WordBatch, starts: np.ndarray, spans: pa.RecordBatch
) -> pa.Array:
    ends = starts + spans["length"].to_numpy()
    texts = words.spans(
        np.minimum(starts, words.bounds[-1]), np.minimum(ends, words.bounds[-1])
    )
    return pa.array(
        [sha256(text).digest()[:_DIGEST_BYTES] for text in texts], pa.binary()
    )


def _with_spans_removed(
    documents: DataFrame, window: int, keep_spacing: bool = True
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its span removal result in ``cut``."""

    @F.arrow_udf(
        f"text string, n_words long, n_removed long, spans array<{_SPAN_TYPE}>"
    )
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, requests in batches:
            for chunk in chunk_slices(to_byte_buffer(texts)[1]):
                yield remove_verified_spans(texts[chunk], requests[chunk], keep_spacing)

    spans = _group_spans_by_document(find_repeated_spans(documents, window))
    rows = documents.selectExpr(
        "bigint(doc_id) AS doc_id", _VERSION_EXPR, "struct(*) AS row"
    )
    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    result = remove_spans.asNondeterministic()("row.text", "requests")
    return rows.join(spans, _DOCUMENT_KEY, "left").select("row", result.alias("cut"))


def remove_verified_spans(
    texts: pa.Array, requests: pa.Array, keep_spacing: bool = True
) -> pa.StructArray:
    """Remove only the requested spans whose digest matches that of their source span."""
    words = WordBatch(texts)
    row_indices, spans = _flatten_requests(requests)
    starts = words.bounds[row_indices] + spans["start"].to_numpy()
    digest_matches = pc.equal(_span_digests(words, starts, spans), spans["digest"])
    verified = np.flatnonzero(digest_matches.to_numpy(zero_copy_only=False))
    row_indices = row_indices[verified]
    starts = starts[verified]
    spans = spans.take(verified)

    start_counts = np.bincount(starts, minlength=words.bounds[-1] + 1)
    end_counts = np.bincount(
        starts + spans["length"].to_numpy(), minlength=len(start_counts)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    output_texts = texts.cast(pa.binary()).to_pylist()
    affected_rows = np.unique(row_indices)
    for row in affected_rows:
        data = np.frombuffer(output_texts[row], np.uint8)
        sizes = np.diff(words.byte_offsets(row), prepend=0, append=len(data))
        keep_mask = np.append(
            True, ~is_removed[words.bounds[row] : words.bounds[row + 1]]
        )
        text = data[np.repeat(keep_mask, sizes)].tobytes()
        output_texts[row] = text if keep_spacing else b" ".join(text.split())
    if not keep_spacing:
        intact = np.setdiff1d(np.flatnonzero(texts.is_valid()), affected_rows)
        for row, text in zip(
            intact, words.spans(words.bounds[intact], words.bounds[intact + 1])
        ):
            output_texts[row] = text

    span_offsets = sizes_to_offsets(
        np.bincount(row_indices, minlength=len(texts))
    ).astype(np.int32)
    removed_spans = spans.drop_columns("digest").to_struct_array()
    result = {
        "text": pa.array(output_texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(is_removed)[words.bounds]),
        "spans": pa.ListArray.from_arrays(span_offsets, removed_spans),
    }
    return pa.record_batch(result).to_struct_array()
