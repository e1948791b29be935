"""Read and write WARC 1.1 web archives with payload deduplication and a URL index.

An archive is a directory, given as an absolute path or URI, that all executors can access. Each
record is a separate gzip member, so it can be fetched with a single byte-range read.
"""

import gzip
import math
import string
import uuid
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from hashlib import sha1
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinclock.llm.capture_index import (
    CAPTURE_SCHEMA,
    domain_range,
    lookup_captures,
    url_key,
    url_range,
    write_index,
)
from twinclock.llm.frames import (
    map_rows,
    materialize_with_broadcast_hint,
    materialize,
    to_utf8_bytes,
)
from twinclock.llm.task_files import create, unique_file_name, open_random_access

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
# Approximate number of record bytes that each task reads, in file order.
TASK_BYTES = 8 << 20


def _format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date}').urn}>"


def _payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: Mapping | None = None,
) -> bytes:
    """Serialize a response record, or a revisit if ``original`` gives a ``page_id`` and ``url``.

    A revisit omits the payload but keeps the HTTP header, including the payload length.
    """
    digest = _payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple:
    """Parse a record into a ``RECORD_SCHEMA`` tuple, raising if it is truncated or corrupt.

    Records from other WARC writers are supported. If a record has no HTTP message (for example,
    ``warcinfo``), its entire content block is the payload. Missing fields are null.
    """
    fields, body = _parse_header(record)
    if (
        not record.startswith(b"WARC/")
        or body[_get_int_field(fields, "content-length") :] != _BLANK_LINE
    ):
        raise ValueError("not a whole WARC record")
    http_headers = {}
    payload = body.removesuffix(_BLANK_LINE)
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_header(payload)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    record_type = fields["warc-type"]
    declared_digest = declared_digest if algorithm == "sha1" else None
    if record_type == "revisit":
        size = _get_int_field(http_headers, "content-length")
        digest = declared_digest
        payload = None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    if declared_digest not in (None, digest):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id = _get_int_field(fields, "page-id")
    refers_to = _get_int_field(fields, "refers-to-page-id")
    return (
        page_id,
        fields.get("warc-target-uri"),
        record_type,
        refers_to,
        size,
        digest,
        payload,
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the page whose payload each row duplicates, if any."""
    page_key = F.struct(F.col("page_id").isNull().alias("nameless"), "page_id", "url")
    pages = pages.withColumn("content", F.sha2("payload", 256))
    duplicate_groups = materialize_with_broadcast_hint(
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(page_key).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = F.when(page_key != F.col("first"), F.col("first"))
    return pages.join(duplicate_groups, "content", "left").withColumn(
        "original", original
    )


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    block_size: int = 1000,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first row by ID (nulls last), then URL, is written
    as a response, as are exact duplicates of that row. The rest become revisits that refer to it.
    Characters not allowed in a header are percent-encoded, and a missing URL becomes
    ``about:blank``. Extra columns are ignored, and empty input produces a valid empty archive.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        row = next(rows, None)
        while row:
            file_name = unique_file_name(".warc.gz")
            with create(archive_dir, file_name) as out:
                while row and out.tell() <= file_bytes:
                    key, page_id, url, payload, original = row
                    record = format_record(page_id, url, payload, date, original)
                    gzip_member = gzip.compress(record, compresslevel=5, mtime=0)
                    yield key, page_id, file_name, out.tell(), out.write(gzip_member)
                    row = next(rows, None)

    encoded_pages = pages.select(
        F.col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
    )
    records = _with_originals(encoded_pages, min_revisit_bytes).select(
        url_key(F.col("url")).alias("url_key"), "page_id", "url", "payload", "original"
    )
    map_rows(records, write_files, CAPTURE_SCHEMA).write.parquet(
        f"{archive_dir}/captures"
    )
    write_index(
        list_captures(pages.sparkSession, archive_dir),
        f"{archive_dir}/index",
        block_size,
    )


def list_captures(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the location of every record. Unlisted WARC files are orphans from failed tasks."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(f"{archive_dir}/captures")


def read_records(
    captures: DataFrame, archive_dir: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read each capture's byte range into a ``RECORD_SCHEMA`` row. Revisits have a null ``payload``.

    The partition count is based on the total size of the referenced records. Otherwise, Spark would
    see only the small capture rows and assign them all to a single task.
    """

    def read_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, file_captures in groupby(rows, itemgetter(0)):
            with open_random_access(archive_dir, file_name) as file:
                for _, offset, length in file_captures:
                    yield parse_record(gzip.decompress(file.read_at(length, offset)))

    byte_ranges = materialize(captures.select("file", "offset", "length"))
    num_partitions = math.ceil(
        (byte_ranges.agg(F.sum("length")).first()[0] or 1) / task_bytes
    )
    partitioned = byte_ranges.repartitionByRange(num_partitions, "file", "offset")
    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"), read_files, RECORD_SCHEMA
    )


def fetch_urls(urls: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records whose URL key matches any input ``url``, returning each record once."""
    return read_records(
        lookup_captures(urls.select(url_range(F.col("url"))), f"{archive_dir}/index"),
        archive_dir,
    )


def fetch_domains(domains: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records for any input ``domain`` or its subdomains, returning each record once."""
    key_ranges = domains.select(domain_range(F.col("domain")))
    return read_records(
        lookup_captures(key_ranges, f"{archive_dir}/index").distinct(), archive_dir
    )


def resolve_revisits(records: DataFrame, archive_dir: str) -> DataFrame:
    """Fill in the ``payload`` of each revisit record from the response it refers to.

    Each response is read once, however many revisits refer to it, and need not be in ``records``.
    """
    records = materialize(records)
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop("payload")
    referenced_ids = materialize_with_broadcast_hint(
        revisits.select("refers_to").distinct()
    )
    captures = list_captures(records.sparkSession, archive_dir)
    captures = captures.join(
        referenced_ids, F.col("page_id").eqNullSafe(F.col("refers_to")), "left_semi"
    )
    payloads = (
        read_records(captures, archive_dir)
        .where(~is_revisit)
        .select("payload_digest", "payload")
    )
    payloads = materialize_with_broadcast_hint(
        payloads.dropDuplicates(["payload_digest"])
    )
    return records.where(~is_revisit).unionByName(
        revisits.join(payloads, "payload_digest", "left")
    )
