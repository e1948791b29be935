"""Tests that pages round-trip through a WARC archive and lookups read only the required data."""

import gzip
import re
import shutil
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from twinclock.llm import capture_index
from twinclock.llm.capture_index import search_part, url_key
from twinclock.llm.warc import (
    fetch_domains,
    fetch_urls,
    format_record,
    list_captures,
    parse_record,
    read_records,
    resolve_revisits,
    write_archive,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages, some with URLs and bodies that mimic WARC headers and record delimiters.
ROWS = [
    *[
        (n, f"https://s{n % 9}.example.com/{n}", f"<p>{n % 150}é</p>")
        for n in range(200)
    ],
    *[(n, "http://example.org/hot", f"<p>{n}</p>") for n in range(300, 400)],
    (500, None, None),
    (501, "", ""),
    (
        502,
        "http://example.com/a b\r\nWARC-Type: revisit\r\n\r\né",
        "\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (503, "http://example.community/", "\U0001f600" * 300_000),
    (504, "http://[::1", "twice"),
    (504, "http://[::1", "twice"),
    (None, "http://example.com-x.net/", "twice"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    conflicting_columns = dict.fromkeys(
        ["payload", "content", "first", "original", "file"], F.lit("x")
    )
    pages_df = (
        session.createDataFrame(ROWS, PAGES_SCHEMA)
        .coalesce(3)
        .withColumns(conflicting_columns)
    )
    write_archive(
        pages_df,
        archive_dir,
        datetime(2026, 1, 2, tzinfo=UTC),
        file_bytes=9000,
        block_size=7,
    )
    return archive_dir


def test_pages_round_trip_with_deduplicated_payloads(spark, archive):
    first_id_by_html = {html or "": page_id for page_id, _, html in reversed(ROWS[:-1])}
    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = first_id_by_html[html or ""]
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *record_fields,
        ] += 1
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    actual = (
        fetch_urls(spark.createDataFrame(ROWS, PAGES_SCHEMA), archive)
        .select(columns)
        .collect()
    )
    assert Counter(map(tuple, actual)) == expected


@pytest.mark.parametrize(
    "wanted", [ROWS, ROWS[150:200], []], ids=["all", "revisits", "none"]
)
def test_resolve_revisits_restores_html_for_every_page(spark, archive, wanted):
    records_df = resolve_revisits(
        fetch_urls(spark.createDataFrame(wanted, PAGES_SCHEMA), archive), archive
    )
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in wanted)
    assert (
        Counter(map(tuple, records_df.select("page_id", "payload").collect()))
        == expected
    )


def test_warc_files_are_well_formed_and_revisits_reference_responses(archive):
    headers = []
    for file in Path(archive).glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                headers.append(
                    dict(line.decode().strip().split(": ", 1) for line in lines)
                )
                stream.read(int(headers[-1]["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    assert len(headers) == len(ROWS)
    assert {header["WARC-Date"] for header in headers} == {"2026-01-02T00:00:00Z"}
    responses = {
        header["WARC-Record-ID"]: header
        for header in headers
        if header["WARC-Type"] == "response"
    }
    for header in headers:
        original = responses[header.get("WARC-Refers-To", header["WARC-Record-ID"])]
        assert original["WARC-Payload-Digest"] == header["WARC-Payload-Digest"]


def test_url_and_domain_lookups_ignore_orphan_files_from_failed_tasks(
    spark, archive, tmp_path
):
    def collect_page_ids(records_df) -> list[int]:
        return sorted(row["page_id"] for row in records_df.select("page_id").collect())

    archive_dir = shutil.copytree(archive, f"{tmp_path}/copy")
    for file in list(Path(archive_dir).rglob("*.gz*")):
        shutil.copy(file, file.with_name(f"retried-{file.name}"))
    urls = [
        "HTTP://www.S7.example.com:80/7#top",
        "example.org/hot",
        "http://example.org/ho",
        "zzz",
    ]
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    assert collect_page_ids(fetch_urls(urls_df, archive_dir)) == [7, *range(300, 400)]
    domains_df = spark.createDataFrame(
        [("example.com",), ("s1.example.com",)], "domain string"
    )
    assert collect_page_ids(fetch_domains(domains_df, archive_dir)) == [
        *range(200),
        502,
    ]


def test_index_search_decompresses_only_block_directory_and_one_block(
    archive, monkeypatch
):
    calls, decompress = [], capture_index._unpacked
    monkeypatch.setattr(
        capture_index, "_unpacked", lambda data: calls.append(1) or decompress(data)
    )
    parts = list(Path(archive, "index").glob("*.cdx.gz"))
    key = "com,example,s7)/7"
    index_dir = f"{archive}/index"
    key_ranges = [(key, key + "\0")]
    matches = [
        row for part in parts for row in search_part(index_dir, part.name, key_ranges)
    ]
    assert [row[1] for row in matches] == [7]
    assert len(parts) > 1 and len(calls) == len(parts) + 1


def test_url_key_reverses_host_and_sorts_query_params(spark):
    expected = {
        "https://user@www.Example.com/A?z=1&b=2#top": "com,example)/A?b=2&z=1",
        "http://a.b.example.com.:8080": "com,example,b,a):8080/",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", "x" * (3 + n // 2)) for n in range(4)], PAGES_SCHEMA
    )
    write_archive(pages_df, tmp_path.as_uri(), min_revisit_bytes=4)
    actual = (
        fetch_urls(pages_df, tmp_path.as_uri()).select("page_id", "refers_to").collect()
    )
    assert dict(actual) == {0: None, 1: None, 2: None, 3: 2}


def test_lookup_in_empty_archive_returns_no_rows(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert (
        fetch_urls(
            spark.createDataFrame(ROWS[:1], PAGES_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )


def test_rejects_corrupt_record():
    # The record is corrupted on purpose.
    record = format_record(1, "http://example.com/", b"body", "2026-01-02T00:00:00Z")
    for corrupt_record in (record[:-5], re.sub(b"body", b"b0dy", record)):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_read_task_count_scales_with_record_bytes(spark, archive):
    captures_df = list_captures(spark, archive)
    total_bytes = captures_df.agg(F.sum("length")).first()[0]
    for num_tasks in (3, 12):
        records_df = read_records(
            captures_df, archive, task_bytes=total_bytes // num_tasks + 1
        )
        assert records_df.select(F.spark_partition_id()).distinct().count() == num_tasks


@pytest.mark.parametrize(
    "kind, content_type, block, payload",
    [
        ("warcinfo", "application/warc-fields", b"software: x\r\n", b"software: x\r\n"),
        (
            "request",
            "application/http; msgtype=request",
            b"GET / HTTP/1.1\r\n\r\n",
            b"",
        ),
        (
            "response",
            "application/http",
            b"HTTP/1.1 200 OK\r\nServer: \xe9\r\n\r\nhi",
            b"hi",
        ),
    ],
)
def test_parses_records_from_third_party_writers(kind, content_type, block, payload):
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content_type}\r\n"
    record = (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )
    digest = b32encode(sha1(payload).digest()).decode()
    assert parse_record(record) == (
        None,
        None,
        kind,
        None,
        len(payload),
        digest,
        payload,
    )
