"""Shared column expressions for text and arrays."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression referenced inside an array function is otherwise re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def index_array(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def regex_matches(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, or an empty array for null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def words(text: Column | str) -> Column:
    return regex_matches(text, WORD_PATTERN)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def hash_tokens(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.xxhash64(token))
