"""Toxicity scoring for deobfuscated text.

There is no built-in word list. Words and stems are counted in the toxic and clean training texts,
and those that occur almost exclusively in toxic texts form a lexicon. A logistic regression is
then fitted on lexicon matches and text length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.arrays import sizes_to_offsets, concat_ranges, rebatch_by_text_size
from matchform.llm.bounded import sample_by_key
from matchform.llm.deobfuscation import (
    MAX_NGRAMS,
    NgramCounts,
    count_ngrams,
    map_deobfuscated,
)
from matchform.llm.words import NOT_LETTERS, RollingHasher, WordBatch, mix_hash
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import temporary_tables

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 200_000
MAX_TERMS = 50_000
# Prefix lengths used as terms; 0 means the whole word.
STEM_LENGTHS = (0, 4, 6)

# Each term is modelled as either abusive or neutral. An abusive term has this share of its
# occurrences in toxic texts. The prior is the log-odds that a term is abusive.
_ABUSIVE_SHARE = 0.95
_PRIOR_LOG_ODDS = -8.0
_MIN_LOG_ODDS = -3.0

_NUM_FEATURES = 2 + 2 * len(STEM_LENGTHS)
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 100
_SIGNATURE_BANDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The n-gram language model, the lexicon with its term counts, and the regression weights."""

    grams: NgramCounts
    lexicon: pa.Table
    toxic_share: float
    weights: np.ndarray


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    max_grams: int = MAX_NGRAMS,
) -> ToxicityModel:
    """Fit the language model on all ``documents`` and the classifier on those with ``labels``.

    ``labels`` has ``doc_id`` and ``toxic``. At most ``max_training_rows`` labels are sampled by id
    hash, and the lexicon keeps the top ``max_terms`` terms by log-odds. Labels that are null or not
    0 or 1 are ignored, and conflicting labels resolve to toxic. Exact and near duplicates count
    once. Without labels, every text scores 1/3. ``max_grams`` limits only the broadcast part of
    the language model and does not affect scores.
    """
    spark = documents.sparkSession
    ngrams = count_ngrams(documents, max_grams)
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("max(int(toxic)) AS toxic")
    )
    with temporary_tables(spark) as materialize:
        sampled_labels = materialize(
            sample_by_key(materialize(valid_labels), "doc_id", max_training_rows)
        )
        labelled = documents.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        deobfuscated = materialize(_deobfuscate_examples(labelled, ngrams))
        # Apply the limit again, since a labelled id can match any number of rows.
        deduplicated = materialize(
            _deduplicate_examples(deobfuscated)
            .orderBy("example")
            .limit(max_training_rows)
        )
        examples = deobfuscated.join(F.broadcast(deduplicated), "example").select(
            "text", "toxic"
        )
        num_toxic, num_examples = examples.selectExpr(
            "count_if(toxic = 1)", "count(1)"
        ).first()
        toxic_share = min((num_toxic + 1) / (num_examples + 3), _ABUSIVE_SHARE)
        lexicon = _build_lexicon(examples, toxic_share, max_terms)
        features, targets = _collect_training_features(examples, lexicon, toxic_share)
    return ToxicityModel(
        ngrams, lexicon, toxic_share, _fit_regression(features, targets, toxic_share)
    )


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``THRESHOLD``. The score depends only on the full
    text, and null text is treated as empty. Rows with null or duplicate ids are scored normally,
    other columns are ignored, and empty input produces empty output.
    """
    scored = _with_scores(documents.select("doc_id", "text"), model).select(
        "row.doc_id", "score"
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_documents`` predicts to be clean, unchanged."""
    return (
        _with_scores(documents, model)
        .filter(F.col("score") < THRESHOLD)
        .select("row.*")
    )


def _with_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``score``."""
    lexicon = model.lexicon
    toxic_share = model.toxic_share
    weights = model.weights

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, lexicon, toxic_share)
        return pa.array(_logistic((features * weights).sum(axis=1)))

    return map_deobfuscated(documents, model.grams, score_batch, "double").toDF(
        "row", "score"
    )


def _deobfuscate_examples(labelled: DataFrame, ngrams: NgramCounts) -> DataFrame:
    """Return deobfuscated texts with their label, ``signature`` and a unique ``example`` key."""

    def add_signatures(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [texts, _signatures(texts)], ["text", "signature"]
        )

    with_signatures = map_deobfuscated(
        labelled, ngrams, add_signatures, "text string, signature array<long>"
    )
    return with_signatures.selectExpr(
        "row.doc_id", "row.toxic", "outcome AS restored"
    ).selectExpr(
        "struct(doc_id, hash(restored.text) AS version, monotonically_increasing_id() AS serial)"
        " AS example",
        "toxic",
        "restored.*",
    )


def _signatures(texts: pa.Array) -> pa.Array:
    """Compute MinHash LSH bands per text. Only near duplicates are likely to share a band."""
    words = WordBatch(texts)
    has_words = words.counts > 0
    shingle_sizes = np.minimum(words.counts[has_words], 3)
    shingle_counts = words.counts[has_words] - shingle_sizes + 1
    hashes = RollingHasher(words)(
        concat_ranges(words.bounds[:-1][has_words], shingle_counts),
        np.repeat(shingle_sizes, shingle_counts),
    )
    bands = np.zeros((len(texts), _SIGNATURE_BANDS), np.int64)
    for seed in range(2 * _SIGNATURE_BANDS):
        bands[has_words, seed // 2] ^= np.minimum.reduceat(
            mix_hash(hashes + seed), sizes_to_offsets(shingle_counts)[:-1]
        )
    offsets = np.arange(0, bands.size + 1, _SIGNATURE_BANDS, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, bands.ravel())


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the keys of examples that have no earlier near duplicate with the same label.

    Without deduplication, every word of a heavily duplicated toxic text would look abusive.
    """
    banded = examples.selectExpr("example", "toxic", "explode(signature) AS band")
    earliest_per_band = banded.groupBy("toxic", "band").agg(
        F.min("example").alias("earliest")
    )
    by_example = join_lookup(banded, earliest_per_band, ["toxic", "band"]).groupBy(
        "example"
    )
    flagged = by_example.agg(F.expr("every(example = earliest) AS original"))
    return flagged.filter("original").select("example")


def _dictionary_encode_words(words: WordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary with non-letters stripped, and each word's index into it."""
    vocab, word_ids = words.vocabulary()
    return pc.replace_substring_regex(vocab.view(pa.string()), r"\PL+", ""), word_ids


def _log_odds[Counts: (Column, np.ndarray)](
    toxic_counts: Counts, clean_counts: Counts, toxic_share: float
) -> Counts:
    """Return the posterior log-odds that a term is abusive, given the base rate ``toxic_share``."""
    toxic_log_ratio = math.log(_ABUSIVE_SHARE / toxic_share)
    clean_log_ratio = math.log((1 - _ABUSIVE_SHARE) / (1 - toxic_share))
    return (
        toxic_counts * toxic_log_ratio
        + clean_counts * clean_log_ratio
        + _PRIOR_LOG_ODDS
    )


def _build_lexicon(examples: DataFrame, toxic_share: float, max_terms: int) -> pa.Table:
    """Return candidate abusive terms with their occurrence counts in toxic and clean texts.

    Each distinct word is counted once per text.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = WordBatch(batch["text"], NOT_LETTERS)
            is_toxic = batch["toxic"].to_numpy() == 1
            vocab, word_ids = _dictionary_encode_words(words)
            text_word_pairs = np.sort(words.owners() << 32 | word_ids)
            pair_text_ids, pair_word_ids = np.divmod(
                text_word_pairs[np.diff(text_word_pairs, prepend=-1) > 0], 1 << 32
            )
            toxic_counts = np.bincount(
                pair_word_ids[is_toxic[pair_text_ids]], minlength=len(vocab)
            )
            yield pa.record_batch(
                {
                    "word": vocab,
                    "toxic": toxic_counts,
                    "clean": np.bincount(pair_word_ids) - toxic_counts,
                }
            )

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    term = F.expr("if(length = 0, word, left(word, length)) AS term")
    term_counts = (
        examples.mapInArrow(count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(*sums)
        .withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .groupBy("length", term)
        .agg(*sums)
    )
    # Subtract one clean occurrence: the best case for the regression's leave-one-out features.
    max_log_odds = _log_odds(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), toxic_share
    )
    candidates = term_counts.filter(max_log_odds >= _MIN_LOG_ODDS)
    return (
        candidates.orderBy(max_log_odds.desc(), "length", "term")
        .limit(max_terms)
        .toArrow()
    )


def _extract_features(
    texts: pa.Array,
    lexicon: pa.Table,
    toxic_share: float,
    labels: np.ndarray | None = None,
) -> np.ndarray:
    """Build the features: intercept, text length, and total weight and density per stem length.

    Pass ``labels`` for training texts. Each text's own occurrences are then subtracted from the
    counts (leave-one-out), so that its features resemble those of an unseen text.
    """
    words = WordBatch(texts, NOT_LETTERS)
    text_ids, (vocab, word_ids) = words.owners(), _dictionary_encode_words(words)
    columns = [np.ones(len(texts)), np.log1p(words.counts / 100)]
    for stem_length in STEM_LENGTHS:
        entries = lexicon.filter(pc.equal(lexicon["length"], stem_length))
        terms = pc.utf8_slice_codeunits(vocab, 0, stem_length) if stem_length else vocab
        word_to_entry = (
            pc.index_in(terms, entries["term"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        in_lexicon = word_to_entry[word_ids] >= 0
        text_word_pairs, pair_counts = np.unique(
            text_ids[in_lexicon] << 32 | word_ids[in_lexicon], return_counts=True
        )
        pair_text_ids, entry_ids = (
            text_word_pairs >> 32,
            word_to_entry[text_word_pairs & 0xFFFFFFFF],
        )
        toxic_counts, clean_counts = (
            entries[name].to_numpy()[entry_ids] for name in ("toxic", "clean")
        )
        if labels is not None:
            text_terms = np.unique_all(pair_text_ids << 32 | entry_ids)
            own_counts = text_terms.counts[text_terms.inverse_indices]
            toxic_counts = toxic_counts - own_counts * labels[pair_text_ids]
            clean_counts = clean_counts - own_counts * (1 - labels[pair_text_ids])
        abusive_prob = _logistic(_log_odds(toxic_counts, clean_counts, toxic_share))
        weights = abusive_prob * (toxic_counts + 1) / (toxic_counts + clean_counts + 2)
        total_weight = np.bincount(pair_text_ids, weights * pair_counts, len(texts))
        columns += [
            np.log1p(total_weight),
            np.log1p(100 * total_weight / (words.counts + 50)),
        ]
    return np.stack(columns, axis=1)


def _collect_training_features(
    examples: DataFrame, lexicon: pa.Table, toxic_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of the size-limited training sample to the driver."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            features = _extract_features(
                batch["text"], lexicon, toxic_share, batch["toxic"].to_numpy()
            )
            yield pa.record_batch(
                {"toxic": batch["toxic"], "features": features.tolist()}
            )

    feature_table = examples.mapInArrow(
        featurize, "toxic int, features array<double>"
    ).toArrow()
    features = (
        pc.list_flatten(feature_table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    return features, feature_table["toxic"].to_numpy()


def _fit_regression(
    features: np.ndarray, targets: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps.

    The ridge penalty shrinks every score towards ``toxic_share``.
    """
    prior = np.zeros(_NUM_FEATURES)
    prior[0] = math.log(toxic_share / (1 - toxic_share))

    def loss(weights: np.ndarray) -> float:
        margins = (1 - 2 * targets) * (features @ weights)
        return (
            np.logaddexp(0, margins).sum()
            + _RIDGE_PENALTY * np.square(weights - prior).sum() / 2
        )

    weights = prior
    for _ in range(_NEWTON_STEPS):
        scores = _logistic(features @ weights)
        gradient = features.T @ (scores - targets) + _RIDGE_PENALTY * (weights - prior)
        hessian = (
            features.T * scores * (1 - scores)
        ) @ features + _RIDGE_PENALTY * np.eye(_NUM_FEATURES)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
