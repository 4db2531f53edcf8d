"""Checkpointing and persistence of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="matchform-")
        )
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, giving later steps pruning and accurate size estimates.

    Use this in loops: a checkpoint retains its size estimate, which each later join multiplies.
    """
    return _write_and_read(rows, new_scratch_dir(rows.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_as_table`` whose tables are deleted on exit.

    Within the context, each step's shuffle files are removed as soon as it finishes. The tables are
    written to a new scratch directory, so the job's result must be saved elsewhere before exiting.
    """
    scratch_dir = new_scratch_dir(spark)
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda rows: _write_and_read(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def kept_in_place(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on executor disks until exit, preserving partitioning, order and lineage."""
    persisted = rows.persist(StorageLevel.DISK_ONLY)
    try:
        persisted.count()
        yield persisted
    finally:
        persisted.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
