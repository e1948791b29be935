"""Bounded edit distance, with segment and bitmap filters for pruning candidate line pairs."""

from collections.abc import Iterator

import numpy as np

# The most bits a substitution can flip in each of a line's bitmaps. Other edits flip one fewer.
PARITY_COLUMNS = {"characters": 2, "pairs": 4}


def banded_distance(a: str, b: str, limit: int) -> int | None:
    """Return the Levenshtein distance between two strings, or None if it exceeds ``limit``.

    Each matrix column is stored as bit vectors of vertical deltas on the 2 * limit + 1 relevant
    diagonals. The band slides down one row per column, and the score tracks the diagonal that ends
    in the last cell. Scores never decrease along a diagonal, which allows an early exit.
    """
    if len(a) < len(b):
        a, b = b, a
    distance = len(a) - len(b)
    if distance > limit:
        return None
    band_mask = (2 << 2 * limit) - 1
    high_bit = 1 << 2 * limit
    score_bit = 1 << limit + distance
    v_neg = (1 << limit) - 1
    v_pos = band_mask ^ v_neg
    # Each character's position bitmask within the band, and the column where it was last updated.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(b)):
        if column + limit < len(a):
            next_char = a[column + limit]
            mask, last_column = char_masks.get(next_char, (0, column))
            char_masks[next_char] = (mask >> column - last_column | high_bit, column)
        if column < 0:
            continue
        mask, last_column = char_masks.get(b[column], (0, column))
        match_mask = mask >> column - last_column
        diag_zero = (
            ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        ) & band_mask
        distance += not diag_zero & score_bit
        if distance > limit:
            return None
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_pos = (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask
        v_neg = diag_zero >> 1 & h_pos
    return distance


def segment_shifts(length_diff: int, max_edits: int) -> list[tuple[int, int]]:
    """Return the (segment index, shift) pairs at which a shorter line's segments can match.

    Some segment i is unchanged, with i edits before it and at most ``max_edits`` - i after it,
    which bounds its shift. Unshifted segments are listed first.
    """
    return [
        (segment, shift)
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs)
        for segment in range(max_edits + 1)
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]


def compute_parity_bitmaps(text: bytes) -> Iterator[tuple[int, int]]:
    """Return two parity bitmaps per line, flipping one bit per character and per bigram.

    They rule out most lines that share a segment but are many edits apart, without comparing text.
    """
    padded = f"\n{text.decode(errors='replace')}\n".encode("utf-32-le")
    codes = np.frombuffer(padded, np.uint32)
    bigram_hashes = (codes[:-1] * np.uint32(0x85EBCA6B) ^ codes[1:]) * np.uint32(
        0x9E3779B1
    ) >> 26
    masks = np.int64(1) << np.stack([codes[:-1] & 63, bigram_hashes])
    line_starts = np.flatnonzero(codes[:-1] == ord("\n"))
    return zip(*np.bitwise_xor.reduceat(masks, line_starts, axis=1).tolist())
