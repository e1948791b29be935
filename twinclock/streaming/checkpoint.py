"""Look up a micro-batch's input files in the checkpoint logs Spark writes before running it."""

import json
from collections.abc import Iterator
from itertools import zip_longest
from urllib.parse import unquote

from twinclock.sources.files import Folder


def _read_source_offsets(checkpoint: Folder, batch_id: int) -> list[int]:
    """Return each source's end offset for a batch, skipping the offset log's two header lines."""
    lines = (
        checkpoint.read_text(f"offsets/{batch_id}").splitlines()[2:]
        if batch_id >= 0
        else []
    )
    return [-1 if line == "-" else json.loads(line)["logOffset"] for line in lines]


def iter_batch_files(checkpoint: Folder, batch_id: int) -> Iterator[str]:
    """Yield the input paths of one batch across all of a query's file sources."""
    offset_ranges = zip_longest(
        *[_read_source_offsets(checkpoint, i) for i in (batch_id - 1, batch_id)],
        fillvalue=-1,
    )
    for source_id, (previous_offset, end_offset) in enumerate(offset_ranges):
        for offset in range(previous_offset + 1, end_offset + 1):
            log_path = f"sources/{source_id}/{offset}"
            # Spark periodically compacts the log. A compacted entry also lists all earlier files.
            log = checkpoint.read_text(
                log_path if checkpoint.exists(log_path) else f"{log_path}.compact"
            )
            entries = map(json.loads, log.splitlines()[1:])
            yield from (
                unquote(entry["path"])
                for entry in entries
                if entry["batchId"] == offset
            )
