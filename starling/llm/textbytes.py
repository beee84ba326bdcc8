"""Work on the UTF-8 bytes of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, as the arrays for a slice take many times its memory.
SLICE_BYTES = 1 << 20

# ASCII white space: blank and the bytes 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True

# All of ASCII but letters and digits.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of about `limit` bytes; a longer text comes whole.

    Gives (first row, bytes, bounds): row i of the run has bytes[bounds[i]:bounds[i + 1]].
    Null texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWER_BITS = 16


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.full((1 << _POWER_BITS) - 1, b)))
                 for b in (_BASE, inverse))


def _inverse_powers(places: np.ndarray) -> np.ndarray:
    """The inverse of the hash base to the power of each place, from two small tables."""
    low = _powers()[1]
    block = places >> _POWER_BITS
    step = low[-1:] * low[1:2]
    high = np.multiply.accumulate(np.append(np.ones(1, np.uint64), step.repeat(block.max(initial=0))))
    return low[places & (1 << _POWER_BITS) - 1] * high[block]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` gets the hash of any span of `data`."""
    powers, size = _powers()[0], 1 << _POWER_BITS
    sums, before, factor = np.zeros(len(data) + 1, np.uint64), np.uint64(0), np.ones(1, np.uint64)
    for start in range(0, len(data), size):
        part = _BYTE_VALUES[data[start:start + size]] * powers[:len(data) - start]
        own = sums[start + 1:start + 1 + len(part)]
        np.cumsum(part, out=own)
        own *= factor
        own += before
        before, factor = own[-1], factor * powers[-1:] * _BASE
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans' bytes, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _inverse_powers(starts) + (ends - starts).astype(np.uint64))


def gather(pool: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate pool[offset:offset + count] for all pairs."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(offsets - ends + counts, counts) + np.arange(total)]


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the memory of values[bounds[i]:bounds[i + 1]]."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                   [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return column.cast(pa.binary())


def word_spans(data: np.ndarray, bounds: np.ndarray,
               is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between gap bytes in all texts, and each text's bounds in them."""
    inside = ~is_gap[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_text = bounds[:-1][bounds[:-1] < len(data)]
    first[starts_text] = inside[starts_text]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends_text = bounds[1:][bounds[1:] > 0] - 1
    last[ends_text] = inside[ends_text]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]
