"""A two-level index that maps URLs to the file locations of their captures.

Captures are sorted by a key that starts with the reversed host, so a site and its subdomains are
contiguous. Each key range is stored as a file of independently compressed blocks, plus a sparse
index with one entry per block. A lookup binary-searches it and reads only the blocks it needs.
"""

import gzip
import json
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.llm.expressions import null_to_empty
from twinclock.llm.frames import map_rows
from twinclock.llm.task_files import create, unique_file_name, open_random_access

CAPTURE_SCHEMA = "url_key string, page_id long, file string, offset long, length long"

# The groups are host, port, path and query.
_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"

# Target minimum number of blocks per index file. Each file is written, and searched, by one task.
_BLOCKS_PER_PART = 16

_FIRST, _LAST = itemgetter(0), itemgetter(1)


def _reversed_host(url: Column) -> Column:
    host = F.regexp_replace(
        F.lower(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1)),
        r"^www\.|\.$",
        "",
    )
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def url_key(url: Column) -> Column:
    """Normalize a URL into a SURT-style sort key.

    ``https://www.Example.com/a?z=1&b=2#top`` becomes ``com,example)/a?b=2&z=1``, and null
    becomes ``)/``.
    """
    port, path, query = (
        F.regexp_extract(null_to_empty(url), _URL_PATTERN, group) for group in (2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        _reversed_host(url),
        F.lit(")"),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def url_range(url: Column) -> list[Column]:
    """Return the ``low`` and ``high`` key bounds for a single URL."""
    return [
        url_key(url).alias("low"),
        F.concat(url_key(url), F.lit("\0")).alias("high"),
    ]


def domain_range(domain: Column) -> list[Column]:
    """Return the ``low`` and ``high`` key bounds for a host and its subdomains."""
    host = _reversed_host(domain)
    return [
        F.concat(host, F.lit(")")).alias("low"),
        F.concat(host, F.lit("-")).alias("high"),
    ]


def find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the entries overlapping ``[low, high)``, given sorted ``(first, last, ...)`` entries."""
    return entries[
        bisect_left(entries, low, key=_LAST) : bisect_left(entries, high, key=_FIRST)
    ]


def _compress_entries(entries: Sequence[Sequence]) -> bytes:
    return gzip.compress(json.dumps(entries).encode(), compresslevel=6, mtime=0)


def _unpacked(data: bytes) -> list[list]:
    return json.loads(gzip.decompress(data))


def write_index(captures: DataFrame, index_dir: str, block_size: int = 1000) -> None:
    """Write a capture index to a new directory. One URL may span multiple blocks and files."""

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        block = list(islice(rows, block_size))
        if not block:
            return
        name = unique_file_name(".cdx.gz")
        block_index = []
        with create(index_dir, name) as out:
            while block:
                block_index.append(
                    (
                        block[0][0],
                        block[-1][0],
                        out.tell(),
                        out.write(_compress_entries(block)),
                    )
                )
                block = list(islice(rows, block_size))
        with create(index_dir, f"{name}.directory") as out:
            out.write(_compress_entries(block_index))
        yield block_index[0][0], block_index[-1][1], name

    sort_cols = ["url_key", "page_id", "file", "offset"]
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        num_partitions,
        math.ceil((captures.count() or 1) / (block_size * _BLOCKS_PER_PART)),
    )
    partitioned = captures.select(*sort_cols, "length").repartitionByRange(
        num_partitions, *sort_cols
    )
    schema = "first string, last string, name string"
    parts = map_rows(
        partitioned.sortWithinPartitions(*sort_cols), write_partition, schema
    )
    parts.write.parquet(f"{index_dir}/parts")


def search_part(
    index_dir: str, name: str, ranges: Iterable[Sequence[str]]
) -> Iterator[list]:
    """Yield one index file's captures in the given key ranges. Sorted ranges share block reads."""
    with open_random_access(index_dir, f"{name}.directory") as file:
        block_index = _unpacked(file.read())
    cached_offset, block = None, []
    with open_random_access(index_dir, name) as file:
        for low, high in ranges:
            for _, _, offset, length in find_overlapping_entries(
                block_index, low, high
            ):
                if offset != cached_offset:
                    cached_offset, block = offset, _unpacked(
                        file.read_at(length, offset)
                    )
                start, end = (
                    bisect_left(block, key, key=_FIRST) for key in (low, high)
                )
                yield from block[start:end]


def lookup_captures(ranges: DataFrame, index_dir: str) -> DataFrame:
    """Return the captures with keys in ``[low, high)`` for each distinct range."""
    # Small enough to collect: there is one part per task that wrote the index.
    parts = sorted(
        map(tuple, ranges.sparkSession.read.parquet(f"{index_dir}/parts").collect())
    )

    def route_to_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for low, high in rows:
            for _, _, name in find_overlapping_entries(parts, low, high):
                yield name, low, high

    def search_parts(rows: Iterator[tuple]) -> Iterator[list]:
        for name, part_rows in groupby(rows, _FIRST):
            yield from search_part(index_dir, name, (row[1:] for row in part_rows))

    distinct_ranges = ranges.select("low", "high").distinct()
    routed = map_rows(
        distinct_ranges, route_to_parts, "name string, low string, high string"
    )
    partitioned = routed.repartition(2 * len(parts) + 1, "name")
    return map_rows(
        partitioned.sortWithinPartitions("name", "low"), search_parts, CAPTURE_SCHEMA
    )
