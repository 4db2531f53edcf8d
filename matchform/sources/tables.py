"""Read source tables, each a ``<name>.parquet`` file or directory with a declared schema."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, returned in the order of ``names``."""
    return [read_source(spark, data_dir, name) for name in names]


def read_season(spark: SparkSession, data_dir: str, season: str) -> DataFrame:
    """Read one season's match results. The filter is pushed down to the Parquet scan."""
    return read_source(spark, data_dir, "match_results").filter(
        F.col("season") == season
    )


def stream_source(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob, and a glob also handles single-file tables.
    return reader.parquet(f"{glob_literal(data_dir)}/{{{name}.parquet}}")


def read_whole_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Read each matching file as one row of ``id``, ``path``, ``fetched_at`` and ``content``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS id",
        "path",
        "convert_timezone('UTC', modificationTime) AS fetched_at",
        "content",
    )


def glob_literal(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)
