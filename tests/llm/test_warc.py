"""Tests for WARC archives: valid format, lossless round trips and index lookups that read only the required bytes."""

import gzip
import json
import re
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from flagfall.llm import queries
from flagfall.llm.capture_index import url_key
from flagfall.llm.warc import WebArchive
from tests.compare import assert_same_rows, column_values, to_rows
from tests.llm.corpus import assert_query_matches_sql, table, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_URL = "http://long.test/" + "x" * 1_000
# Rows are (page_id, url, html, expected refers_to). The embedded line breaks and WARC markers are intentional.
EDGE_CASE_PAGES = [
    (1, "https://www.example.test/a#top", "<p>same</p>", 3),
    (3, "http://blog.example.test/b", "<p>same</p>", None),
    (None, "http://example.test:8080/c", "<p>same</p>", 3),
    (4, None, None, 5),
    (5, "", "", None),
    (
        6,
        "http://examples.test/a b\r\nWARC-Type: revisit",
        "é😀\r\n\r\nWARC/1.1\r\n\r\n\0",
        None,
    ),
    *[(7, "http://twice.test/", "twice", None)] * 2,
    (8, LONG_URL + "a", "long " * 500_000, None),
    (9, LONG_URL + "b", "other", None),
    *((n, "http://hot.test/", f"capture {n}", None) for n in range(100, 160)),
    *(
        (n, f"http://site{n}.test/", "copy", None if n == 259 else 259)
        for n in range(200, 260)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("archive") / "with space"
    pages = add_conflicting_columns(
        table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA),
        "payload",
        "page",
        "original",
        "twins",
    ).repartition(3)
    captured_at = datetime(2030, 1, 2, 3, 4, 5, tzinfo=UTC)
    WebArchive(spark, str(path)).write(
        pages, captured_at=captured_at, file_bytes=5_000, block_lines=4
    )
    return path


@pytest.fixture
def archive(spark, folder) -> WebArchive:
    return WebArchive(spark, str(folder))


def ids(captures) -> list:
    return sorted(column_values(captures, "page_id"), key=lambda page_id: page_id or 0)


def test_round_trip_preserves_all_pages_and_payloads(spark, archive):
    records = archive.read(archive.find(table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)))
    expected = [
        (
            page_id,
            url,
            "revisit" if refers_to else "response",
            refers_to,
            (html or "").encode(),
        )
        for page_id, url, html, refers_to in EDGE_CASE_PAGES
    ]
    assert_same_rows(
        to_rows(
            records.select("page_id", "url", "record_type", "refers_to", "payload")
        ),
        expected,
    )


def test_records_match_with_broadcast_joins_disabled(
    spark, archive, without_broadcasts, tmp_path
):
    def read_records(web_archive: WebArchive) -> list:
        return to_rows(
            web_archive.read(web_archive.captures()).drop("record_id", "captured_at")
        )

    no_broadcast_archive = WebArchive(spark, str(tmp_path))
    no_broadcast_archive.write(
        table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).repartition(3)
    )
    assert_same_rows(read_records(no_broadcast_archive), read_records(archive))


def test_warc_files_parse_sequentially_without_index(folder):
    records = []
    for path in (folder / "warc").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            records.append(
                fields := dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            )
            remaining = remaining[int(fields["Content-Length"]) :]
            assert header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]

    response_digests = {
        record["WARC-Record-ID"]: record["WARC-Payload-Digest"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (
        len(records) - len(EDGE_CASE_PAGES)
        == len(list((folder / "warc").iterdir()))
        > 3
    )
    assert len(revisits) == sum(1 for *_, refers_to in EDGE_CASE_PAGES if refers_to)
    assert all(
        response_digests[record["WARC-Refers-To"]] == record["WARC-Payload-Digest"]
        for record in revisits
    )
    assert {record["WARC-Date"] for record in records} == {"2030-01-02T03:04:05Z"}


def test_url_key_reverses_host(spark):
    expected_keys = {
        "https://user@WWW.Blog.Example.com:443/A?b#c": "com,example,blog)/A?b",
        "http://example.com:8080": "com,example:8080)/",
        "example.com?a b": "com,example)/?a%20b",
        None: ")/",
    }
    assert (
        dict(
            to_rows(
                table(spark, zip(expected_keys), "url string").select(
                    "url", url_key(col("url"))
                )
            )
        )
        == expected_keys
    )


def test_finds_captures_by_url_and_domain(spark, archive):
    lookup_urls = [
        "http://EXAMPLE.test/a",
        "example.test/a",
        "https://hot.test",
        LONG_URL + "b",
        "absent.test/",
        "zz",
    ]
    assert ids(archive.find(table(spark, zip(lookup_urls), "url string"))) == [
        1,
        9,
        *range(100, 160),
    ]
    domains = table(spark, zip(["example.test", "blog.example.test"]), "domain string")
    assert ids(archive.find_domains(domains)) == [None, 1, 3]
    assert archive.captures().count() == len(EDGE_CASE_PAGES)


def test_lookup_reads_only_required_blocks_and_records(
    spark, archive, folder, tmp_path
):
    lookup_urls = table(spark, [("http://site259.test/",)], "url string")
    required_ranges = to_rows(
        archive.find(lookup_urls).select("filename", "offset", "length")
    )
    for block_index_path in folder.glob("index/*.blocks.json.gz"):
        blocks = json.loads(gzip.decompress(block_index_path.read_bytes()))
        required_ranges += [
            byte_range
            for first_key, last_key, *byte_range in blocks
            if first_key <= "test,site259)/" <= last_key
        ]
    assert len(required_ranges) == 2

    # In a copy, zero out all other records and index blocks so that reading them fails.
    copy_dir = Path(shutil.copytree(folder, tmp_path / "copy"))
    for path in [*copy_dir.glob("warc/*.gz"), *copy_dir.glob("index/*.cdxj.gz")]:
        content = path.read_bytes()
        masked_content = bytearray(len(content))
        for _, offset, length in (
            byte_range for byte_range in required_ranges if byte_range[0] == path.name
        ):
            masked_content[offset : offset + length] = content[offset : offset + length]
        path.write_bytes(masked_content)

    corrupted_archive = WebArchive(spark, str(copy_dir))
    assert column_values(
        corrupted_archive.read(corrupted_archive.find(lookup_urls)), "payload"
    ) == [b"copy"]
    with pytest.raises(PythonException):
        corrupted_archive.read(archive.captures()).collect()


def test_small_payloads_are_not_deduplicated_and_orphan_files_are_ignored(
    spark, folder, tmp_path
):
    shutil.copytree(folder / "warc", tmp_path / "warc")
    archive = WebArchive(spark, str(tmp_path))
    pages = table(
        spark, [(n, "http://a.test/", "é" * (n // 2)) for n in range(2, 6)], PAGE_SCHEMA
    )
    archive.write(pages, min_revisit_bytes=4)
    records = archive.read(archive.captures())
    assert sorted(to_rows(records.select("page_id", "refers_to"))) == [
        (2, None),
        (3, None),
        (4, 5),
        (5, None),
    ]


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(table(spark, [], PAGE_SCHEMA))
    assert to_rows(archive.read(archive.captures())) == []
    with pytest.raises(FileExistsError):
        archive.write(table(spark, [], PAGE_SCHEMA))


def test_archive_round_trip_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, queries.archive_round_trip, sample_dir)
