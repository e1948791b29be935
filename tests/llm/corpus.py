"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    *(
        "keys",
        "_keys",
        "entry",
        "fields",
        "place",
        "given",
        "path",
        "node",
        "root",
        "size",
    ),
    *(
        "text_hash",
        "digest",
        "tokens",
        "count",
        "start",
        "first",
        "cut",
        "a",
        "odd.name",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_word_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_removed] = [f"x{rng.randrange(50)}"] * num_added
    return words


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with nulls, blanks, unusual characters, long texts and duplicate rows and ids."""
    shared_text = " ".join(generate_words(-1, 40))
    long_text_words = generate_words(-2, 30_000)
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "oNE\n"),
        (9005, "É a b c \x00 \U0001f600\x85x \x1c"),
        (9006, "é a b c \x00 \U0001f600\x85x \x1c"),
        (9007, shared_text),
        (9007, shared_text),
        (9007, " ".join(generate_words(-3, 40))),
        (9008, f"  {shared_text}\r\n"),
        (9008, f"  {shared_text}\r\n"),
        (None, shared_text),
        (None, None),
        (9009, " ".join(long_text_words)),
        (
            2**62,
            " ".join(long_text_words[:15_000] + ["changed"] + long_text_words[15_001:]),
        ),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]) tuples and add ``COLLIDING_COLUMNS``."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    colliding_columns = [F.lit(name).alias(name) for name in COLLIDING_COLUMNS]
    return (
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)
        .coalesce(num_partitions)
        .select("*", *colliding_columns)
    )


def collect_and_check_rows(df: DataFrame) -> list[dict]:
    """Collect the rows, assert that ``COLLIDING_COLUMNS`` are unchanged and drop those columns."""
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def count_by_columns(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
