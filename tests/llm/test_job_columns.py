"""Check every output column of the jobs against reference implementations on the recorded tables."""

import re
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction
from hashlib import sha1, sha256
from html import unescape

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import split_words
from tests.llm.test_decontamination import brute_force_overlaps, tokenize
from tests.llm.test_manifest import reference_proofs, count_proof_rows
from tests.llm.test_mixing import reference_quotas
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_trie import reference_trie_nodes
from twinclock.llm import jobs
from twinclock.llm.edit_distance import banded_distance
from twinclock.llm.quality import QualityRules


def sort_by_first_column(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: list(row.values())[0])


def source_mixture(found: list[dict], read) -> None:
    domains = {
        source: name for name, sources in jobs.DOMAINS.items() for source in sources
    }
    docs = {
        row["doc_id"]: (domains.get(row["source"], "web"), row["lang"], row["source"])
        + (len(split_words(row["text"])),)
        for row in read("documents")
    }
    available = Counter()
    sampled = Counter()
    max_doc_size = Counter()
    for *path, size in docs.values():
        available[*path] += size
    for doc_id, *path, epoch, size in map(dict.values, found):
        assert docs[doc_id] == (*path, size) and epoch in (0, 1)
        sampled[*path] += size
        max_doc_size[*path] = max(max_doc_size[*path], size)
    assert len({(row["doc_id"], row["epoch"]) for row in found}) == len(found)
    quotas = reference_quotas(
        Fraction(available.total() * 4, 5), available + available, jobs.MIXTURE.weights
    )
    assert all(
        -3 < sampled[path] - quota < max_doc_size[path] + 3
        for path, quota in quotas.items()
    )


def benchmark_contamination(found: list[dict], read) -> None:
    def four_grams(tokens: list[str]) -> set[tuple]:
        """Return 4-grams for prefiltering: a 13-token match with two substitutions retains one."""
        return set(zip(*[tokens[offset:] for offset in range(4)]))

    items = {row["item_id"]: tokenize(row["text"]) for row in read("benchmark")}
    expected = []
    for row in read("documents"):
        doc_ngrams = four_grams(tokenize(row["text"]))
        spans = brute_force_overlaps(
            row["text"],
            {
                n: tokens
                for n, tokens in items.items()
                if four_grams(tokens) & doc_ngrams
            },
        )
        longest = max((end - start for start, end, _ in spans), default=0)
        expected.append(
            [row["doc_id"], bool(spans), len({span[2] for span in spans}), longest, 0]
        )
    assert [list(row.values()) for row in sort_by_first_column(found)] == expected
    assert any(row["contaminated"] for row in found)


def line_dedup(found: list[dict], read) -> None:
    first_seen, expected = {}, []
    for row in read("documents"):
        lines, kept_lines, n_near_duplicates, origins = (
            row["text"].split("\n"),
            [],
            0,
            set(),
        )
        for line in lines:
            matching_ids = [
                doc_id
                for earlier, doc_id in first_seen.items()
                if banded_distance(
                    line, earlier, 2 * (min(len(line), len(earlier)) >= 20)
                )
                is not None
            ]
            n_near_duplicates += bool(matching_ids) and line not in first_seen
            origins.update(matching_ids[:1])
            kept_lines += [line] * (not matching_ids)
            if split_words(line):
                first_seen.setdefault(line, row["doc_id"])
        n_short = sum(len(line) < 20 for line in lines if split_words(line))
        counts = len(lines), n_short, len(lines) - len(kept_lines), n_near_duplicates
        digest = sha256("\n".join(kept_lines).encode()).hexdigest()
        expected.append([row["doc_id"], *counts, sorted(origins), digest])
    assert [list(row.values()) for row in sort_by_first_column(found)] == expected


def warc_round_trip(found: list[dict], read) -> None:
    first_seen, expected = {}, []
    for row in read("pages"):
        payload = row["html"].encode()
        record_fields = (
            ("revisit", first_seen[payload])
            if payload in first_seen
            else ("response", None)
        )
        first_seen.setdefault(payload, row["page_id"])
        digest = b32encode(sha1(payload).digest()).decode()
        expected.append([row["page_id"], len(payload), digest, *record_fields])
    assert [list(row.values()) for row in sort_by_first_column(found)] == expected


def quality_verdicts(found: list[dict], read) -> None:
    for row, doc in zip(sort_by_first_column(found), read("documents"), strict=True):
        assert (
            {"doc_id": doc["doc_id"]} | reference_quality_metrics(doc["text"])
        ).items() <= row.items()
        assert row["kept"] is (
            not row["base_failed"] and row["score"] >= QualityRules().min_score
        )


def reference_hilbert_index(cell: list[int], bits: int) -> int:
    """Compute the Hilbert index by reorienting each level's sub-cube and decoding its Gray code."""
    n_dims, entry, axis, index = len(cell), 0, 0, 0

    def rotate_left(value: int, shift: int) -> int:
        return sum((value >> i & 1) << (i + shift) % n_dims for i in range(n_dims))

    gray_codes = [position ^ position >> 1 for position in range(2**n_dims)]
    for bit in reversed(range(bits)):
        corner = sum((coord >> bit & 1) << i for i, coord in enumerate(cell))
        position = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        index = index << n_dims | position
        if position:
            entry ^= rotate_left(gray_codes[(position - 1) // 2 * 2], axis + 1)
            digits = bin(position if position % 2 else position - 1)
            axis += len(digits) - len(digits.rstrip("1"))
        axis += 1
    return index


def hilbert_shards(found: list[dict], read) -> None:
    docs = read("documents")
    expected = []
    slots = Counter()
    columns = {
        name: sorted(row[name] for row in docs) for name in jobs.SHARD_DIMENSIONS
    }

    def curve_index(row: dict) -> int:
        ranks = [
            bisect_left(values, row[name]) + bisect_right(values, row[name])
            for name, values in columns.items()
        ]
        return reference_hilbert_index(
            [128 * doubled_rank // len(docs) for doubled_rank in ranks], 8
        )

    for rank, row in enumerate(sorted(docs, key=curve_index)):
        text = row["text"].encode()
        shard = rank * 8 // len(docs)
        placement = "rows", shard, slots[shard], None, curve_index(row)
        expected.append([row["doc_id"], len(text) + 1, zlib.crc32(text), *placement])
        slots[shard] += 1
    assert [list(row.values()) for row in sort_by_first_column(found)] == sorted(
        expected
    )


def main_text(found: list[dict], read) -> None:
    expected = []
    for row in read("pages"):
        fragments = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>.*</article>", row["html"])[0]
        )
        blocks = [
            " ".join(unescape(re.sub("<.*?>", " ", fragment)).split())
            for fragment in fragments
        ]
        text = "\n".join(filter(None, blocks))
        expected.append([row["page_id"], row["url"], text, len(text)])
    assert [list(row.values()) for row in sort_by_first_column(found)] == expected


def merkle_manifest(found: list[dict], read) -> None:
    assert count_proof_rows(found) == count_proof_rows(
        reference_proofs(read("documents"))
    )


def conversation_trie(found: list[dict], read) -> None:
    conversations = {}
    for row in sorted(read("conversations"), key=lambda row: row["turn"]):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert Counter(tuple(row.values())[:-2] for row in found) == reference_trie_nodes(
        conversations
    )


@pytest.mark.parametrize(
    "check",
    [
        source_mixture,
        benchmark_contamination,
        line_dedup,
        warc_round_trip,
        quality_verdicts,
        hilbert_shards,
        main_text,
        merkle_manifest,
        conversation_trie,
    ],
)
def test_job_output_matches_reference(spark, recorded, overlapped, check):
    def read(table: str) -> list[dict]:
        return sort_by_first_column(
            pq.read_table(f"{recorded}/{table}.parquet").to_pylist()
        )

    actual = overlapped(
        lambda check: getattr(jobs, check.__name__)(spark, recorded).toArrow()
    )
    check(actual.to_pylist(), read)
