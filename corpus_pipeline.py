"""Pipeline that converts raw documents into packed training sequences.

The stages filter toxic documents, drop near duplicates, remove passages that appear in an earlier
document, then tokenize and pack the remaining text. Each stage consumes the full output of the
previous one. See each operator for its handling of null or empty text, null or duplicate IDs and
empty tables. All stages except the last preserve the input columns, including extra ones. Every
stage reduces the session's Arrow batch size; ``run`` restores the original setting on exit.

Usage: ``spark-submit corpus_pipeline.py DATA OUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import packing, simhash, substrings, toxicity
from matchform.llm.arrays import BATCH_BYTES_SETTING, use_small_batches
from matchform.llm.queries import packing_encoder, read_table, toxicity_model
from matchform.scaling.lineage import materialize_as_table, temporary_tables
from matchform.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the ``labels`` in ``sf_dir``."""
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row per SimHash group. Exact duplicates share a group, as do blank texts."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document.

    Documents that lose all their words are dropped. ``n_chars`` is recomputed if present.
    """
    use_small_batches(spark)
    deduped = substrings.deduplicate_substrings(docs)
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(deduped.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids``, checksum and position."""
    use_small_batches(spark)
    packed = packing.pack_pieces(
        packing.split_into_pieces(docs, packing_encoder(spark))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    try:
        with temporary_tables(spark) as materialize_temp:
            for _, stage in cleaning_stages:
                docs = materialize_temp(stage(spark, docs, sf_dir))
            return materialize_as_table(final_stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, original_batch_bytes)


def main() -> None:
    """Write the packed sequences of a corpus, one row per sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the sequences as Parquet")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.data)).write.parquet(
        arguments.out
    )


if __name__ == "__main__":
    main()
