"""Count byte-pair encoding (BPE) tokens without producing token IDs.

Vocabulary formats differ in how they split text into words and initial symbols, and in how they
rank pairs. All of them share the same merge algorithm.
"""

import json
import re
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from heapq import heappop, heappush
from itertools import filterfalse, pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from twinclock.llm.expressions import null_to_empty

# SentencePiece encodes a space as this character.
SPACE_MARK = "▁"
# GPT-2 pre-tokenization pattern, defined here because tiktoken rank files do not include one.
TIKTOKEN_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64
_PROBE_TEXT = (
    "A probe:  naïve tokenizers split\tunbelievably 1234 words, 言葉 and \U0001fae8.\n"
)


def count_merges(
    symbols: list[str], ranks: Mapping[str, int], separator: str = ""
) -> int:
    """Merge adjacent symbols in place until no ranked pair remains, and return the merge count.

    Symbols form a linked list, and a heap orders candidate pairs by rank, then position. Each entry
    packs both into one integer, which compares faster than a tuple. Merges leave stale entries in
    the heap; these are skipped because they no longer match ``active_entries`` at their position.

    Args:
        ranks: positive merge ranks, keyed by the two symbols joined with ``separator``.
    """
    size, get_rank = len(symbols), ranks.get
    next_idx = list(range(1, size + 1))
    prev_idx = list(range(-1, size))
    pairs = map(separator.join, pairwise(symbols))
    active_entries = [
        rank and rank * size + i for i, rank in enumerate(map(get_rank, pairs))
    ] + [None]
    heap = sorted(filter(None, active_entries))
    merge_count = 0
    while heap:
        entry = heappop(heap)
        left = entry % size
        if active_entries[left] != entry:
            continue
        merge_count += 1
        before, right = prev_idx[left], next_idx[left]
        next_idx[left] = after = next_idx[right]
        prev_idx[after] = left
        symbols[left] = merged = symbols[left] + symbols[right]
        active_entries[left] = active_entries[right] = active_entries[before] = None
        if before >= 0 and (rank := get_rank(symbols[before] + separator + merged)):
            active_entries[before] = entry = rank * size + before
            heappush(heap, entry)
        if after < size and (rank := get_rank(merged + separator + symbols[after])):
            active_entries[left] = entry = rank * size + left
            heappush(heap, entry)
    return merge_count


def count_pieces(text: str, ranks: Mapping[str, int]) -> int:
    """Count the tokens in normalized text, ranking each pair by the piece it merges into.

    Out-of-vocabulary characters fall back to one symbol per UTF-8 byte.
    """
    unknown_chars = "".join(filterfalse(ranks.__contains__, text))
    symbol_count = len(text) - len(unknown_chars) + len(unknown_chars.encode())
    return symbol_count - count_merges(list(text), ranks)


class TokenCounter(dict):
    """Base token counter with a bounded cache of per-word counts."""

    def words(self, text: str) -> Iterable[str]:
        """Pre-tokenize text into words. Merges never cross word boundaries."""
        raise NotImplementedError

    def count_word(self, word: str) -> int:
        raise NotImplementedError

    def is_faithful(self) -> bool:
        """Return whether plain BPE merging reproduces this vocabulary's token counts."""
        raise NotImplementedError

    def __missing__(self, word: str) -> int:
        count = self.count_word(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.words(text)))


class SentencePieceCounter(TokenCounter):
    """Counter for SentencePiece models with byte fallback. Treats special tokens as plain text."""

    def __init__(self, model: bytes) -> None:
        self.processor = sp = SentencePieceProcessor(model_proto=model)
        scores = {
            sp.id_to_piece(piece_id): sp.get_score(piece_id)
            for piece_id in range(len(sp))
            if not (
                sp.is_byte(piece_id)
                or sp.is_control(piece_id)
                or sp.is_unknown(piece_id)
            )
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()})[::-1], 1)
        }
        self.ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        # Words can be tokenized independently only if no piece spans a word boundary.
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores)
        word_pattern = f"{SPACE_MARK}*[^{SPACE_MARK}]*"
        self.split = re.compile("(?s).+" if spans_words else word_pattern).findall

    def words(self, text: str) -> list[str]:
        return self.split(self.processor.normalize(text))

    def count_word(self, word: str) -> int:
        return count_pieces(word, self.ranks)

    def is_faithful(self) -> bool:
        probe = _PROBE_TEXT + "".join(self.ranks)
        return self.count(probe) == len(self.processor.encode(probe))


class MergeListCounter(TokenCounter):
    """Counter for ``tokenizers`` files with a ranked merge list. Each special token counts as one."""

    # A lone surrogate is a safe separator because it cannot occur in a UTF-8 vocabulary file.
    _JOINT = "\ud800"

    def __init__(self, model: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(self.tokenizer.to_str())
        merges = config["model"].get("merges", ())
        self.ranks = {
            self._JOINT.join(pair): rank for rank, pair in enumerate(merges, 1)
        }
        self.word_end = config["model"].get("end_of_word_suffix") or ""
        self.added = {
            token["content"]: token["normalized"] for token in config["added_tokens"]
        }
        self.split_raw, self.split_normalized = self._around_added(
            False
        ), self._around_added(True)

    def _around_added(self, normalized: bool) -> Callable[[str], list[str]]:
        tokens = [
            token
            for token, is_normalized in self.added.items()
            if is_normalized == normalized
        ]
        pattern = "|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        return re.compile(pattern or "(?!)").split

    def words(self, text: str) -> list[str]:
        splitter = self.tokenizer.pre_tokenizer
        return (
            [text]
            if splitter is None
            else [word for word, _ in splitter.pre_tokenize_str(text)]
        )

    def count(self, text: str) -> int:
        """Count tokens, matching each special token before or after normalization as configured."""
        parts, normalizer = self.split_raw(text), self.tokenizer.normalizer
        if normalizer is not None:
            parts = map(normalizer.normalize_str, parts)
        parts = [segment for part in parts for segment in self.split_normalized(part)]
        return len(parts) - 1 + sum(map(super().count, parts))

    def count_word(self, word: str) -> int:
        symbols = list(word)
        if symbols:
            symbols[-1] += self.word_end
        return len(word) - count_merges(symbols, self.ranks, self._JOINT)

    def is_faithful(self) -> bool:
        probe = " ".join([_PROBE_TEXT, *self.added, _PROBE_TEXT.upper()])
        encoded = self.tokenizer.encode(probe, add_special_tokens=False)
        return bool(self.ranks) and self.count(probe) == len(encoded)


class TiktokenCounter(TokenCounter):
    """Counter for ``tiktoken`` files of ranked byte strings. Does not recognize special tokens."""

    def __init__(self, model: bytes) -> None:
        # Latin-1 maps bytes to characters one-to-one.
        entries = map(bytes.split, model.splitlines())
        self.ranks = {
            b64decode(piece).decode("latin-1"): int(rank) + 1 for piece, rank in entries
        }
        self.split = regex.compile(TIKTOKEN_WORD_PATTERN).findall

    def words(self, text: str) -> list[str]:
        return self.split(text)

    def count_word(self, word: str) -> int:
        byte_chars = word.encode().decode("latin-1")
        return 1 if byte_chars in self.ranks else count_pieces(byte_chars, self.ranks)

    def is_faithful(self) -> bool:
        return all(chr(byte) in self.ranks for byte in range(256))


COUNTERS = {
    ".model": SentencePieceCounter,
    ".json": MergeListCounter,
    ".tiktoken": TiktokenCounter,
}


@lru_cache(maxsize=4)
def _validate_model(suffix: str, model: bytes) -> None:
    if suffix not in COUNTERS or not COUNTERS[suffix](model).is_faithful():
        raise ValueError(
            f"not a plain byte-pair vocabulary of a kind in {sorted(COUNTERS)}"
        )


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``n_tokens`` column with the BPE token count of each text.

    The file suffix selects a counter from ``COUNTERS``; see each class for its special token
    handling. BOS and EOS tokens are not added, and null or empty text has zero tokens. No shuffle
    is required. The model file only needs to exist on the driver. A vocabulary that plain BPE
    merging cannot reproduce is rejected.
    """
    suffix = Path(model_file).suffix
    model = Path(model_file).read_bytes()
    _validate_model(suffix, model)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = COUNTERS[suffix](model)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(null_to_empty("text")))
