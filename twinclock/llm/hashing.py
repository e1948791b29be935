"""Word-level text hashing that runs on the executors."""

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# The odd number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(words: Sequence[bytes], ngram_size: int) -> np.ndarray:
    """Return a signed hash of each n-gram of ``ngram_size`` words, in text order."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        prefix_hashes = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) + hashes[step:]
        current_size += step
    return hashes.view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def digest_of_words(text: Column) -> Column:
    """Return the word ``count`` of a binary column and the ``sha256`` of its space-joined words."""

    @F.arrow_udf("count long, sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        word_lists = (value.as_py().split() for value in texts)
        results = [
            (len(words), sha256(b" ".join(words)).hexdigest()) for words in word_lists
        ]
        return pa.array(
            results, pa.struct({"count": pa.int64(), "sha256": pa.string()})
        )

    return digest(text)
