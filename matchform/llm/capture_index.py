"""A two-level index from URLs to their captures in WARC archives.

Captures are range-partitioned and sorted by a key that starts with the reversed host, so a site and
its subdomains are stored together. Each task writes one shard: compressed blocks of index entries,
followed by a footer with a sparse index of each block's first and last key. A lookup
binary-searches the shards and then their block indexes, and reads only the blocks that can contain
its keys.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.arrays import map_rows
from matchform.llm.files import (
    ContentAddressedWriter,
    open_file,
    read_footer,
    resolve_folder_uri,
)
from matchform.llm.warc import LOCATION_TYPE

MAGIC = b"CAPTURE1"
BLOCK_ENTRIES = 1000

# Captures host, port, and path plus query. Skips the scheme, user info, leading www and fragment.
_URL_PATTERN = (
    r"(?is)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?/?([^#]*)"
)
_DEFAULT_PORTS = ("", "80", "443")
_MAX_UNICODE_CHAR = chr(0x10FFFF)
_ENTRY_SCHEMA = f"url string, record {LOCATION_TYPE}, content {LOCATION_TYPE}"


def url_key(url: Column | str) -> Column:
    """``https://www.Shop.example.com/a?b#c`` becomes ``com,example,shop)/a?b``. Null is empty."""
    url_or_empty = F.coalesce(url, F.lit(""))
    host, port, path_query = (
        F.regexp_extract(url_or_empty, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    reversed_host = F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")
    non_default_port = F.when(~port.isin(*_DEFAULT_PORTS), port)
    return F.concat(
        F.concat_ws(":", reversed_host, non_default_port), F.lit(")/"), path_query
    )


def write_index(
    captures: DataFrame, folder: str, block_entries: int = BLOCK_ENTRIES
) -> None:
    """Write an index of the captures returned by ``write_archives`` to a new ``folder``.

    Captures of the same URL are sorted by record location, so a hot key can span blocks and shards.
    The ``shards`` Parquet table is written last and commits the index.
    """
    uri = resolve_folder_uri(captures.sparkSession, folder)

    def write_shard(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            writer = ContentAddressedWriter(uri)
            block_index = []
            for block in batched(chain([first_row], rows), block_entries):
                keys = [row["key"] for row in block]
                entries = [row["entry"] for row in block]
                compressed = zstandard.compress(json.dumps([keys, entries]).encode())
                block_index.append((keys[0], keys[-1], *writer.append(compressed)))
            first_keys, last_keys, offsets, lengths = map(pa.array, zip(*block_index))
            writer.append_footer(
                MAGIC, first=first_keys, last=last_keys, offset=offsets, length=lengths
            )
            filename = writer.publish(
                f"captures-{TaskContext.get().partitionId():06}", ".index"
            )
            yield {
                "first": block_index[0][0],
                "last": block_index[-1][1],
                "shard": filename,
            }

    keyed = captures.select(url_key("url").alias("key"), "url", "record", "content")
    entries = keyed.orderBy("key", "record").selectExpr(
        "key", "to_json(struct(url, record, content)) AS entry"
    )
    shards = map_rows(entries, write_shard, "first string, last string, shard string")
    shards.write.parquet(f"{folder}/shards")


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Return each capture matching the key of any ``url`` once, as input for ``read_captures``."""
    keys = urls.select(url_key("url").alias("low")).distinct()
    return _scan_key_ranges(keys.selectExpr("low", "low AS high"), folder)


def find_prefixes(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return captures for each distinct key ``prefix``, such as ``com,example,`` for subdomains."""
    keys = prefixes.selectExpr("prefix AS low").dropna().distinct()
    return _scan_key_ranges(
        keys.withColumn("high", F.concat("low", F.lit(_MAX_UNICODE_CHAR))), folder
    )


def _scan_key_ranges(key_ranges: DataFrame, folder: str) -> DataFrame:
    """Return the entries in each ``[low, high]`` range. Each block is read once, by one task."""
    spark = key_ranges.sparkSession
    uri = resolve_folder_uri(spark, folder)
    # Small enough to collect: one row per task that wrote the index.
    shards = (
        spark.read.parquet(f"{folder}/shards").toArrow().sort_by("shard").to_pydict()
    )

    def locate_blocks(requests: Iterator[dict]) -> Iterator[dict]:
        @lru_cache(maxsize=4)
        def load_block_index(shard: str) -> dict[str, list]:
            with open_file(uri, shard) as file:
                return {
                    name: array.to_pylist()
                    for name, array in read_footer(file, MAGIC).items()
                }

        for request in requests:
            for shard in shards["shard"][
                _overlapping_slice(shards["first"], shards["last"], request)
            ]:
                block_index = load_block_index(shard)
                blocks = _overlapping_slice(
                    block_index["first"], block_index["last"], request
                )
                for offset, length in zip(
                    block_index["offset"][blocks], block_index["length"][blocks]
                ):
                    yield {
                        **request,
                        "shard": shard,
                        "offset": offset,
                        "length": length,
                    }

    def read_entries(requests: Iterator[dict]) -> Iterator[dict]:
        requests_by_block = groupby(requests, itemgetter("shard", "offset", "length"))
        for (shard, offset, length), block_requests in requests_by_block:
            with open_file(uri, shard) as file:
                keys, entries = json.loads(
                    zstandard.decompress(file.read_at(length, offset))
                )
            for request in block_requests:
                yield from (
                    {"entry": entry}
                    for entry in entries[_overlapping_slice(keys, keys, request)]
                )

    schema = "low string, high string, shard string, offset long, length long"
    block_locations = map_rows(key_ranges.orderBy("low"), locate_blocks, schema)
    partitioned = block_locations.repartition("shard", "offset").sortWithinPartitions(
        "shard", "offset"
    )
    matches = map_rows(partitioned, read_entries, "entry string")
    return matches.select(F.inline(F.array(F.from_json("entry", _ENTRY_SCHEMA))))


def _overlapping_slice(
    first_keys: list[str], last_keys: list[str], request: dict
) -> slice:
    """Return the slice of sorted, consecutive key ranges that overlap the requested range."""
    return slice(
        bisect_left(last_keys, request["low"]),
        bisect_right(first_keys, request["high"]),
    )
