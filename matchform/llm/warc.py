"""Read and write web pages as WARC 1.1 archives, one gzip member per record for random access."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.arrays import map_rows
from matchform.llm.files import ContentAddressedWriter, open_file, resolve_folder_uri
from matchform.scaling.groups import Transform
from matchform.scaling.joins import join_lookup
from matchform.scaling.lineage import materialize_as_table, temporary_tables

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Roll over at the conventional archive size, or at a record count a task can track in memory.
ARCHIVE_BYTES = 10**9
ARCHIVE_RECORDS = 200_000
LOCATION_TYPE = "struct<file: string, offset: long, length: long>"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BYTES_PER_READER = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each ``page_id``, ``url`` and ``html``, dated ``captured_at`` or now.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the rest become revisit records. Returns each
    capture's ``url``, its ``record`` location and the location of the record with its ``content``.

    Null HTML and URLs are treated as empty; characters not allowed in a header are percent-encoded.
    A page with a null id is always a response and is never referenced by a revisit. Duplicate rows
    produce duplicate records. Other columns are ignored, and empty input writes no archives.
    """
    spark = pages.sparkSession
    uri = resolve_folder_uri(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("digest", F.sha2("payload", 256))

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for archive_index, first_page in enumerate(rows):
            stem = f"pages-{TaskContext.get().partitionId():06}-{archive_index:04}"
            writer, written = ContentAddressedWriter(uri), []
            writer.append(_build_warcinfo_record(f"{uri}/{stem}", date))
            for page in chain([first_page], rows):
                location = writer.append(_build_page_record(page, date))
                written.append(({**page, "payload": None}, location))
                if writer.size >= archive_bytes or len(written) >= ARCHIVE_RECORDS:
                    break
            file_name = writer.publish(stem, ".warc.gz")
            yield from (
                {**page, "record": (file_name, *location)} for page, location in written
            )

    with temporary_tables(spark) as materialize:
        revisits = materialize(_find_revisits(payloads, min_revisit_bytes, materialize))
        with_revisits = payloads.join(revisits, ["page_id", "digest"], "left")
        schema = f"url string, digest string, refers_to long, record {LOCATION_TYPE}"
        return _with_content_locations(
            materialize_as_table(map_rows(with_revisits, write_partition, schema))
        )


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch captures from their archives with range reads, grouping nearby records in one task.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``, as stored
    in the records. A revisit's payload is read from the response it refers to.
    """
    uri = resolve_folder_uri(captures.sparkSession, folder)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        @lru_cache(maxsize=8)
        def open_archive(file_name: str) -> pa.NativeFile:
            return open_file(uri, file_name)

        @lru_cache(maxsize=2)
        def read_record(
            file: str, offset: int, length: int
        ) -> tuple[dict[str, str], bytes]:
            return parse_record(
                zlib.decompress(open_archive(file).read_at(length, offset), _GZIP_WBITS)
            )

        for capture in rows:
            headers, _ = read_record(**capture["record"])
            _, block = read_record(**capture["content"])
            page_id = headers.get("Page-ID")
            refers_to = headers.get("Refers-To-Page-ID")
            yield {
                "page_id": page_id and int(page_id),
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "refers_to": refers_to and int(refers_to),
                "payload": block.partition(b"\r\n\r\n")[2],
            }

    # Set the partition count explicitly, or Spark would coalesce these small rows into a few tasks.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_captures = (
        captures.select("record", "content")
        .repartition(
            num_partitions,
            "record.file",
            F.expr(f"record.offset DIV {_BYTES_PER_READER}"),
        )
        .sortWithinPartitions("record")
    )
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload binary"
    )
    return map_rows(sorted_captures, read_partition, schema)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one uncompressed WARC record into its headers and content block."""
    head, _, body = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {
        name: value.strip() for name, value in (line.split(":", 1) for line in lines)
    }
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError("These bytes are not exactly one WARC record")
    return headers, body[:length]


def _find_revisits(
    payloads: DataFrame, min_bytes: int, materialize: Transform
) -> DataFrame:
    """Find pages that duplicate another page's payload.

    Only digests are grouped, so a heavily duplicated payload stays spread across partitions.
    """
    eligible = payloads.filter(
        f"page_id IS NOT NULL AND length(payload) >= {min_bytes}"
    )
    digests = materialize(eligible.select("page_id", "digest", "url"))
    originals = (
        digests.groupBy("digest")
        .agg(
            F.expr("min(struct(page_id, url)) AS original"),
            F.max("page_id").alias("last"),
        )
        .filter("original.page_id < last")
        .selectExpr(
            "digest", "original.page_id AS refers_to", "original.url AS refers_to_url"
        )
    )
    duplicates = join_lookup(digests.drop("url"), originals, ["digest"])
    return duplicates.filter("refers_to < page_id").distinct()


def _with_content_locations(captures: DataFrame) -> DataFrame:
    responses = captures.filter("refers_to IS NULL")
    content_locations = responses.groupBy("digest").agg(
        F.min("record").alias("content")
    )
    revisits = join_lookup(
        captures.filter("refers_to IS NOT NULL"), content_locations, ["digest"]
    )
    response_locations = responses.selectExpr("url", "record", "record AS content")
    return response_locations.unionByName(revisits.select(response_locations.columns))


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original_id = page["refers_to"]
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(date, page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _quote_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original_id is None:
        return _serialize_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original_id, page["refers_to_url"], digest),
        "WARC-Refers-To-Target-URI": _quote_url(page["refers_to_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id,
    }
    return _serialize_record(headers | revisit_headers, http_head)


def _build_warcinfo_record(archive_uri: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, archive_uri),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: matchform\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(headers: dict, block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    head = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(head.encode() + block + b"\r\n\r\n", 1, _GZIP_WBITS)


def _record_id(*key_parts: object) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _quote_url(url: str | None) -> str:
    return quote(url or "", safe=punctuation)
