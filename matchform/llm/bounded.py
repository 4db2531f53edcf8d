"""Select size-bounded subsets of large tables for model fitting.

A plain ``orderBy(...).limit(n)`` sends n rows from every partition to a single task. These
functions filter first, so only about n rows are shuffled in total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS_PER_DOUBLING = 16


def sample_by_key(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of a materialized ``df`` by hashing its unique ``key_col``."""
    hash_bucket = F.pmod(F.xxhash64(key_col), F.lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < max_rows).orderBy(hash_bucket, key_col).limit(max_rows)
    )


def most_frequent(df: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows of a materialized ``df`` with the highest positive counts.

    The cutoff comes from a log-scale histogram of ``count_col``, so rows with equal counts are kept
    or dropped together.
    """
    log_bin = F.floor(_BINS_PER_DOUBLING * F.log2(count_col))
    for bin_index, row_count in sorted(
        df.groupBy(log_bin).count().collect(), reverse=True
    ):
        max_rows -= row_count
        if max_rows < 0:
            return df.filter(log_bin > bin_index)
    return df
