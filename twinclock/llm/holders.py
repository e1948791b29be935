"""Find the hashes shared by multiple documents in a very large set of mostly unique hashes.

One row per hash would needlessly fill Spark's aggregation tables. Instead, tasks sort and merge the
hashes as arrays and emit one array per hash *range*. This map-side combine reduces a frequent hash
to one entry before the shuffle, and each range is small enough to merge in memory.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.llm.hashing import run_starts

_ROWS_AT_ONCE = 512
_HASHES_PER_RANGE = 250_000
_INT64_MAX = np.iinfo(np.int64).max


def _merge_entries_by_hash(entries: np.ndarray) -> np.ndarray:
    """Merge (hash, first document, its block, last document) entries into one entry per hash."""
    hashes, first_ids, blocks, last_ids = entries[np.argsort(entries[:, 0])].T
    starts = run_starts(hashes)
    min_ids = np.minimum.reduceat(first_ids, starts)
    is_first = first_ids == np.repeat(min_ids, np.diff(starts, append=len(hashes)))
    min_blocks = np.minimum.reduceat(np.where(is_first, blocks, _INT64_MAX), starts)
    return np.stack(
        [hashes[starts], min_ids, min_blocks, np.maximum.reduceat(last_ids, starts)],
        axis=1,
    )


def _partition_by_hash_range(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            *location_cols, hashes = batch.slice(start, _ROWS_AT_ONCE).columns
            ids, blocks = (
                np.repeat(column, hashes.value_lengths()) for column in location_cols
            )
            entries = _merge_entries_by_hash(
                np.stack([hashes.flatten(), ids, blocks, ids], axis=1)
            )
            ranges = entries[:, 0] // width
            starts = run_starts(ranges)
            offsets = 4 * np.append(starts, len(ranges)).astype(np.int32)
            packed = pa.ListArray.from_arrays(offsets, entries.ravel())
            yield pa.record_batch({"range": ranges[starts], "entries": packed})


def _iter_range_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        ranges = batch["range"].to_numpy()
        packed = batch["entries"]
        for start, end in pairwise([*run_starts(ranges).tolist(), len(ranges)]):
            yield ranges[start], packed[start:end].flatten().to_numpy().reshape(-1, 4)


def _reduce_shared_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(_iter_range_entries(batches), itemgetter(0)):
        buffer, n_unmerged = [], 0
        for _, entries in group:
            buffer.append(entries)
            if (n_unmerged := n_unmerged + len(entries)) > 4 * _HASHES_PER_RANGE:
                buffer = [_merge_entries_by_hash(np.concatenate(buffer))]
                n_unmerged = 0
        hashes, first_ids, blocks, last_ids = _merge_entries_by_hash(
            np.concatenate(buffer)
        ).T
        yield pa.record_batch(
            {"hash": hashes, "owner": first_ids, "home": blocks}
        ).filter(last_ids > first_ids)


def find_shared_hashes(block_hashes: DataFrame) -> DataFrame:
    """Return each shared ``hash``, with its first document (``owner``) and block in it (``home``).

    ``block_hashes`` has a document id, a block and a non-empty array of hashes, and is read twice.
    """
    n_hashes = block_hashes.agg(F.sum(F.size(block_hashes.columns[-1]))).first()[0] or 0
    n_partitions = int(
        block_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    width = 2**64 // max(n_hashes // _HASHES_PER_RANGE, 4 * n_partitions)
    packed = block_hashes.mapInArrow(
        lambda batches: _partition_by_hash_range(batches, width),
        "range long, entries array<long>",
    )
    sorted_by_range = packed.repartition("range").sortWithinPartitions("range")
    return sorted_by_range.mapInArrow(
        _reduce_shared_hashes, "hash long, owner long, home long"
    )
