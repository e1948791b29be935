"""A Bloom filter built from DataFrame functions to pre-filter the large side of a selective join.

When there are too many join keys to broadcast, the whole corpus would be shuffled only to drop
most of it. The filter has a fixed maximum size, so it can be broadcast for any number of keys.
It is a blocked Bloom filter with all of a key's bits in one word (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007), so a membership test takes a single lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.llm.frames import materialize, unique_column_name

# Each row of the filter is a page of 64-bit words. The total size is at most 16 MB.
MAX_PAGES = 1 << 16
_PAGE_WORDS = 32
_KEYS_PER_PAGE = 64


def _word_index(key_hash: Column) -> Column:
    return F.shiftright(key_hash, 18).bitwiseAND(_PAGE_WORDS - 1).cast("int")


def _page_index(key_hash: Column, num_pages: int) -> Column:
    return F.shiftrightunsigned(key_hash, 32) % num_pages


def _bit_mask(key_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _build_bloom_pages(keys: DataFrame, key_hash: Column, num_pages: int) -> DataFrame:
    keys_by_word = keys.groupBy(
        _page_index(key_hash, num_pages).alias("page"),
        _word_index(key_hash).alias("word"),
    )
    bits_by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "held"
    )
    word_indices = F.sequence(F.lit(0), F.lit(_PAGE_WORDS - 1))
    dense_words = F.transform(
        word_indices, lambda word: F.coalesce(F.col("held")[word], F.lit(0))
    )
    sparse_pages = (
        keys_by_word.agg(F.bit_or(_bit_mask(key_hash)).alias("bits"))
        .groupBy("page")
        .agg(bits_by_word)
    )
    return materialize(sparse_pages.select("page", dense_words.alias("words")))


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key_hash: Column, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Keep rows whose 64-bit hash is in ``keys``, plus false positives, without shuffling ``df``.

    ``key_hash`` is evaluated on both DataFrames, and ``keys`` is read twice. The false positive
    rate is under 1% for up to 8 million keys and about 1 in 7 for 30 million. Rows with a null
    hash are always dropped.
    """
    num_pages = min(keys.count() // _KEYS_PER_PAGE + 1, max_pages)
    page_col = unique_column_name(df, "page")
    words_col = unique_column_name(df, "words")
    bloom_df = F.broadcast(
        _build_bloom_pages(keys, key_hash, num_pages).toDF(page_col, words_col)
    )
    might_contain = F.col(words_col)[_word_index(key_hash)].bitwiseAND(
        _bit_mask(key_hash)
    ) == _bit_mask(key_hash)
    return df.join(
        bloom_df,
        (_page_index(key_hash, num_pages) == F.col(page_col)) & might_contain,
        "left_semi",
    )
