"""Join helpers, including skew-aware, null-safe and as-of joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000

_BITS_PER_HASH = 3
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` has at most ``MAX_BROADCAST_ROWS`` rows.

    This triggers a count and ignores row width, so ``rows`` should be materialized and narrow.
    """
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive execution can always split skewed partitions.

    Spark skips skew join optimization if one side comes directly from an aggregation on the join
    keys, or if the next step relies on the join's partitioning. Adding the key hash as a join key
    forces a dedicated shuffle. A small lookup is still broadcast. Key types must match on both
    sides.
    """
    key_hash = F.xxhash64(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def split_by_key_hashes(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``xxhash64`` of ``keys`` may be in ``hashes``, and the rest.

    The split needs no shuffle, so only the candidates have to be shuffled for an exact join or
    aggregation. Uses a blocked Bloom filter: each hash sets a few bits of one word in a broadcast
    table of bounded size, and a row is a candidate if all its bits are set. A saturated filter
    only produces more false positives.
    """

    def bloom_filter_exprs(hash_expr: str) -> tuple[str, list[str]]:
        word_index = (
            f"pmod(shiftright({hash_expr}, {6 * _BITS_PER_HASH}), {MAX_BROADCAST_ROWS})"
        )
        positions = [
            f"int(shiftright({hash_expr}, {6 * n}) & 63)" for n in range(_BITS_PER_HASH)
        ]
        return word_index, [f"shiftleft(1L, {position})" for position in positions]

    word_index, masks = bloom_filter_exprs("_hash")
    hashes_by_word = hashes.toDF("_hash").groupBy(F.expr(f"{word_index} AS _word"))
    bloom_filter = F.broadcast(
        hashes_by_word.agg(F.expr(f"bit_or({' | '.join(masks)}) AS _bits"))
    )
    word_index, masks = bloom_filter_exprs(
        f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    )
    might_contain = F.expr(
        " AND ".join(
            [f"_word = {word_index}", *(f"(_bits & {mask}) <> 0" for mask in masks)]
        )
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily let inputs co-partitioned on a subset of the join keys join without a shuffle."""
    previous_value = spark.conf.get(_ALL_KEYS_SETTING)
    spark.conf.set(_ALL_KEYS_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_ALL_KEYS_SETTING, previous_value)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The key columns come from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    day: str,
    forward: bool = False,
) -> DataFrame:
    """Join each ``left`` row on ``keys`` to the latest ``right`` row on or before its ``day``.

    With ``forward``, use the earliest row on or after that day. Unmatched rows get nulls.
    ``right`` must be unique on ``keys`` and ``day``. The lookups from ``left`` are deduplicated to
    the same grain and merged with it in one sorted pass, so window size is bounded by the number
    of days and no range join is needed.
    """
    join_keys = [*keys, day]
    value_cols = [column for column in right.columns if column not in join_keys]
    right_values = right.select(*join_keys, F.struct(*value_cols).alias("_found"))
    left_keys = (
        left.select(*join_keys).dropna().distinct().withColumn("_asked", F.lit(True))
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(day) if forward else F.asc(day), F.asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_values = (
        right_values.unionByName(left_keys, allowMissingColumns=True)
        .withColumn("_found", F.last("_found", ignorenulls=True).over(fill_window))
        .filter("_asked")
        .select(*join_keys, "_found.*")
    )
    return left.join(as_of_values, join_keys, "left")
