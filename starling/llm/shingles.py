"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

from starling.llm.textbytes import lower_ascii, mix, prefix_sums, span_hashes, word_spans

SHINGLE_WORDS = 5
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of `size` words, given the words' hashes; with fewer words, of the whole run."""
    size = min(size, len(words))
    if not size:
        return words
    runs = len(words) - size + 1
    return mix(sum(words[i:i + runs] * _PLACES[i] for i in range(size)))


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted different shingle hashes of each text between `bounds`; A-Z count as lower case."""
    data = lower_ascii(data)
    starts, ends, words = word_spans(data, bounds)
    hashes = span_hashes(prefix_sums(data), starts, ends)
    if not len(hashes):
        return [hashes] * (len(bounds) - 1)
    counts = np.diff(words)
    runs = shingle_hashes(hashes, size)  # over all texts; those that reach into the next text are left out
    return [np.unique(runs[a:a + n - size + 1]) if n >= size else np.unique(shingle_hashes(hashes[a:a + n], size))
            for a, n in zip(words[:-1].tolist(), counts.tolist(), strict=True)]
