"""Test WARC archives and their capture index. All URLs and pages are synthetic test data."""

import gzip
import re
from datetime import UTC, datetime
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from matchform.llm import capture_index, queries, warc
from matchform.llm.files import ContentAddressedWriter, open_file, read_footer
from tests.helpers import create_df
from tests.llm.helpers import to_multiset, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
FORGED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + "é" * 40
EDGE_CASE_PAGES = [
    *[
        (1, None, None),
        (2, "", ""),
        (3, "http://a.test/x\r\nWARC-Type: revisit", "é" * 49 + "x"),
    ],
    *[
        (4, "no address", "é" * 49 + "x"),
        (6, "http://ü.test/🙂", "é" * 50),
        (0, "x:", "é" * 50),
    ],
    *[
        (7, "http://a.test/", FORGED_WARC_RECORD),
        (7, "http://a.test/", FORGED_WARC_RECORD),
        (8, "http://a.test", FORGED_WARC_RECORD),
    ],
    *[
        (8, "http://a.test", FORGED_WARC_RECORD),
        (None, "http://a.test/", FORGED_WARC_RECORD),
        (9, "b", "big" * 1_000_000),
    ],
    *[(100 + n, "https://www.hot.test/same#part", "hot " * 99) for n in range(60)],
    *[(200 + n, f"http://s{n % 7}.site.test/{n}", f"page {n}") for n in range(90)],
]


def expected_captures(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    first_id_by_payload = {}
    for page_id, payload in sorted(row for row in payloads if row[0] is not None):
        first_id_by_payload.setdefault(payload, page_id)
    captures = []
    for page_id, payload in payloads:
        is_revisit = (
            page_id is not None
            and len(payload) >= 100
            and first_id_by_payload[payload] < page_id
        )
        record_fields = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        captures.append((page_id, payload, *record_fields))
    return captures


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES),
        "payload",
        "digest",
        "record",
        "key",
    )
    capture_time = datetime(2025, 3, 1, tzinfo=UTC)
    captures_df = warc.write_archives(
        pages_df, str(archive_dir), capture_time, archive_bytes=3000
    )
    capture_index.write_index(captures_df, str(archive_dir / "index"), block_entries=8)
    return archive_dir


def test_sample_pages_round_trip(spark, corpus_dir):
    pages = list(
        zip(*pq.read_table(f"{corpus_dir}/pages.parquet").to_pydict().values())
    )
    expected = [
        (page_id, len(payload), sha256(payload).hexdigest(), *record_fields)
        for page_id, payload, *record_fields in expected_captures(pages)
    ]
    assert to_multiset(queries.archived_pages(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_edge_case_pages_round_trip(spark, archive):
    index_entries_df = capture_index.find_urls(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES), str(archive / "index")
    )
    captures_df = warc.read_captures(index_entries_df, str(archive))
    expected = expected_captures(EDGE_CASE_PAGES)
    assert to_multiset(
        captures_df, "page_id", "payload", "record_type", "refers_to"
    ) == to_multiset(expected)


def test_archives_are_valid_gzipped_warc(archive):
    records = []
    files = list(archive.glob("*.warc.gz"))
    for file in files:
        buffer = gzip.decompress(file.read_bytes())
        assert buffer.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while buffer:
            header, _, buffer = buffer.partition(b"\r\n\r\n")
            records.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            length = int(records[-1]["Content-Length"])
            assert buffer[length : length + 4] == b"\r\n\r\n"
            buffer = buffer[length + 4 :]
    assert len(files) > 8 and len(records) == len(EDGE_CASE_PAGES) + len(files)
    assert {record["WARC-Date"] for record in records} == {"2025-03-01T00:00:00Z"}
    by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(revisits) == 62
    for revisit in revisits:
        response = by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert int(revisit["Content-Length"]) <= int(response["Content-Length"]) - 100


def test_url_key_starts_with_reversed_host(spark):
    expected_keys = {
        "https://www.Shop.example.com/A?b=1#c": "com,example,shop)/A?b=1",
        "http://someone@example.com:8080": "com,example:8080)/",
        "HTTP://example.com:80?q": "com,example)/?q",
        "example.com/a": "com,example)/a",
        "http://[::1]/a": "[::1])/a",
        None: ")/",
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected_keys])
    assert (
        dict(urls_df.select("url", capture_index.url_key("url")).collect())
        == expected_keys
    )


def test_lookup_skips_blocks_outside_key_range(spark, tmp_path):
    captures_df = warc.write_archives(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[12:]), str(tmp_path)
    )
    index_dir = tmp_path / "index"
    capture_index.write_index(captures_df, str(index_dir), block_entries=8)
    shard = min(index_dir.glob("*.index"))
    with open_file(index_dir.as_uri(), shard.name) as file:
        footer = read_footer(file, capture_index.MAGIC)
    assert footer["last"][0].as_py() == "test,hot)/same"
    # Corrupt the first block so that only lookups that skip it succeed.
    length = footer["length"][0].as_py()
    shard.write_bytes(bytes(length) + shard.read_bytes()[length:])

    urls_df = create_df(
        spark, "url string", [("https://s3.site.test/10",), ("http://s3.site.test/11",)]
    )
    [capture] = capture_index.find_urls(urls_df, str(index_dir)).collect()
    assert capture.url == "http://s3.site.test/10"
    prefixes_df = create_df(spark, "prefix string", [("test,site,",), ("zz",), (None,)])
    assert capture_index.find_prefixes(prefixes_df, str(index_dir)).count() == 90


def test_retried_or_abandoned_writes_leave_one_published_file(tmp_path):
    writers = [ContentAddressedWriter(tmp_path.as_uri()) for _ in range(3)]
    for writer in writers:
        writer.append(b"the same records")
    names = {writer.publish("part", ".bin") for writer in writers[1:]}
    assert [path.name for path in tmp_path.glob("part*")] == list(names) and len(
        names
    ) == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
