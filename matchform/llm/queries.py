"""Queries that run each operator on a full table in a data directory, with production parameters.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. Vocabulary files are loaded
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import (
    capture_index,
    multi_index,
    packing,
    pivot_search,
    sentence_pieces,
    simhash,
    substrings,
    token_files,
    toxicity,
    warc,
)
from matchform.llm.tokens import Encoder, load_encoder
from matchform.scaling.lineage import new_scratch_dir

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path to a tokenizer vocabulary file."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(vocab_dir, name)


def packing_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> Encoder:
    """Load the word-level BPE encoder for sequence packing, with end-of-document token id 1."""
    return load_encoder(
        spark, vocabulary_file("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def held_out() -> Column:
    """Return a predicate that selects the 20% evaluation holdout by hashing ``doc_id``."""
    return F.expr(f"crc32(string(doc_id)) % {NUM_FOLDS} <=> 0")


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``documents``, excluding the held-out labels."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(documents, labels.filter(~held_out()))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence id and offset."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(documents, packing_encoder(spark, tokenizer_dir))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model_file = vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    encoded = sentence_pieces.encode_documents(
        read_table(spark, data_dir, "documents"), model_file
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "lossless", "ids"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th embedding by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = pivot_search.build_pivot_index(vectors)
    return pivot_search.top_inner_products(
        _select_query_vectors(vectors), index, NUM_NEIGHBOURS
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages in ``output_dir``, then look up and read back each WARC record."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = output_dir or new_scratch_dir(spark)
    archive_dir = f"{output_dir}/archives"
    index_dir = f"{output_dir}/index"
    capture_index.write_index(warc.write_archives(pages, archive_dir), index_dir)
    return warc.read_captures(
        capture_index.find_urls(pages, index_dir), archive_dir
    ).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = substrings.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), keep_spacing=False
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 5 neighbours of every 50th embedding by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = multi_index.build_code_index(vectors)
    return multi_index.nearest_neighbours(
        _select_query_vectors(vectors), index, NUM_NEIGHBOURS
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's byte-level BPE ids to ``output_dir``, then read back and checksum them."""
    encode = load_encoder(
        spark, vocabulary_file("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    output_dir = output_dir or new_scratch_dir(spark)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), encode, output_dir
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(documents, toxicity_model(documents, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
