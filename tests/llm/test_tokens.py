"""Tests that token counts match the encoding lengths from the reference tokenizer libraries."""

import os
from base64 import b64decode
from functools import partial
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from tests.llm.corpus import collect_and_check_rows, documents, edge_case_texts
from twinclock.llm.jobs import TOKENIZER, read_table, token_counts
from twinclock.llm.tokens import (
    COUNTERS,
    TIKTOKEN_WORD_PATTERN,
    TokenCounter,
    count_merges,
    count_pieces,
    count_tokens,
)

VOCABULARIES = [
    TOKENIZER,
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_multi_50k.tiktoken",
]
FRAGMENTS = [" ", " " * 17, "▁", "the", "ing", "<s>", "=", "'ll", "\n", "</w>"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|StartOfText|>"]


def vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path: Path):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    if path.suffix == ".json":
        return partial(Tokenizer.from_file(str(path)).encode, add_special_tokens=False)
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {b64decode(piece): int(rank) for piece, rank in entries}
    encoding = tiktoken.Encoding(
        "own", pat_str=TIKTOKEN_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module", params=VOCABULARIES)
def model_file(request) -> Path:
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def encode(model_file):
    return load_reference_encoder(model_file)


@pytest.fixture(scope="module")
def counter(model_file) -> TokenCounter:
    return COUNTERS[model_file.suffix](model_file.read_bytes())


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    char_ranks = {"a": 9, "b": 9, "c": 9}
    assert count_pieces("abc", char_ranks | {"ab": 2, "bc": 1, "abc": 3}) == 1
    assert count_pieces("abca", char_ranks | {"ab": 2, "bc": 1, "ca": 2}) == 3
    assert count_pieces("aaab", char_ranks | {"aa": 1, "ab": 2}) == 2
    assert count_pieces("aé", char_ranks) == 3
    assert count_pieces("", char_ranks) == 0


def test_merge_rule_applies_only_to_exact_token_pair():
    assert count_merges(list("abc"), {"b c": 1, "ab c": 2}, " ") == 1
    assert count_merges(list("abc"), {"b c": 1, "a bc": 2}, " ") == 2


def test_rejects_unsupported_vocabulary(spark, tmp_path):
    for name in ("words.json", "words.txt"):
        Tokenizer(WordLevel({"?": 0}, unk_token="?")).save(str(tmp_path / name))
        with pytest.raises(ValueError, match="byte-pair"):
            count_tokens(documents(spark, []), tmp_path / name)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text(max_size=6) | st.sampled_from(FRAGMENTS)))
def test_counts_match_reference_for_arbitrary_text(counter, encode, parts):
    assert counter.count("".join(parts)) == len(encode("".join(parts)))


def test_counts_match_reference_for_edge_case_documents(spark, model_file, encode):
    rows = [
        *edge_case_texts(),
        (1, "<unk> <0x41></s>"),
        (2, "ab" * 40_000),
        (3, " " * 1001),
    ]
    actual = collect_and_check_rows(count_tokens(documents(spark, rows), model_file))
    assert [row["n_tokens"] for row in actual] == [
        len(encode(text or "")) for _, text in rows
    ]
    assert collect_and_check_rows(count_tokens(documents(spark, []), model_file)) == []


def test_counts_match_reference_for_recorded_documents(spark, recorded):
    encode = load_reference_encoder(vocabulary_path(TOKENIZER))
    texts = read_table(spark, recorded, "documents").select("doc_id", "text").collect()
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert sorted(token_counts(spark, recorded).collect()) == sorted(expected)
