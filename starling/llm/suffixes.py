"""Suffix arrays by prefix doubling, with whole-array sorts."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> tuple[np.ndarray, int]:
    """The symbols from each place on, as many as fit in one integer, and their number. After the end come zeros."""
    bits = max(1, int(text.max()).bit_length())
    width = max(1, 63 // bits)
    words = text.astype(np.int64)
    padded = np.append(words, np.zeros(width, np.int64))
    for ahead in range(1, width):
        words <<= bits
        words |= padded[ahead:ahead + len(text)]
    return words, width


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of the suffixes of `text` in ascending order.

    `text` holds small integers from 0; its last one must be smaller than all others.

    Suffixes are sorted by their first symbols. Those that tie are sorted again by the rank of
    what follows, which doubles the compared length each time.
    """
    if len(text) < 2:
        return np.arange(len(text))
    keys, length = _words(text)
    order = np.argsort(keys)
    rank = np.empty(len(text), np.int64)
    place, tied, keys = np.arange(len(text)), order, keys[order]
    while True:
        first = np.append(True, keys[1:] != keys[:-1])
        leader = place[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
        rank[tied] = leader
        more = ~(first & np.append(first[1:], True))
        if not more.any():
            return order
        place, tied = place[more], tied[more]
        # Tied suffixes go on for `length` symbols at least, as the last symbol stands nowhere else.
        keys = leader[more] * len(text) + rank[tied + length]
        again = np.argsort(keys)
        tied, keys = tied[again], keys[again]
        order[place] = tied
        length *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int | None = None) -> np.ndarray:
    """For each place of the suffix array, the length of the prefix shared with the suffix before it.

    With a `limit`, longer prefixes are not followed further: their length is `limit`. Suffixes
    are taken in text order, as neighbours there mostly have neighbours before them.
    """
    lengths = np.zeros(len(text), np.int64)
    if len(text) < 2:
        return lengths
    limit = len(text) if limit is None else limit
    words, width = _words(text)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    same = np.flatnonzero(before >= 0)
    left, right = before[same], same
    while len(same):
        equal = words[left] == words[right]
        ends, a, b = same[~equal], left[~equal], right[~equal]
        while len(ends):  # less than a word is left
            equal_symbol = text[a] == text[b]
            ends, a, b = ends[equal_symbol], a[equal_symbol] + 1, b[equal_symbol] + 1
            lengths[ends] += 1
        same, left, right = same[equal], left[equal] + width, right[equal] + width
        lengths[same] += width
        short = lengths[same] < limit
        same, left, right = same[short], left[short], right[short]
    return np.minimum(lengths, limit)[order]
