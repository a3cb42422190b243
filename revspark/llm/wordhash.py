"""Vectorised word hashing over whole Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

# For terms: runs of digits, letters and non-ASCII bytes, in which A to Z count as a to z.
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
TERM_VALUES = _BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, exponents 0 to n."""
    if len(_powers["up"]) <= n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first, end) row ranges holding about ``limit`` bytes of text each; a longer text stands alone."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield first, end
        first = end


def hash_words(texts: pa.Array, word_bytes: np.ndarray = _NOT_SPACE, values: np.ndarray = _BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of ``word_bytes``, by default of non-whitespace) and the rows' bounds in them.

    Row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.  A null text has no
    words.  Words are polynomial hashes of their bytes, taken from one prefix
    sum over the whole column.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    rows = offsets - offsets[0]
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = word_bytes[raw]
    cut = np.ones(len(raw) + 1, bool)  # whether a word may not run on from the byte before
    cut[1:-1] = ~inside[:-1]
    cut[rows] = True
    starts = np.flatnonzero(inside & cut[:-1])
    cut[:-1] |= ~inside
    ends = np.flatnonzero(inside & cut[1:]) + 1
    up, down = _base_powers(len(raw))
    prefix = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * up[: len(raw)], out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * down[starts])
    return hashes, np.searchsorted(starts, rows)


def window_hashes(hashes: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes, runs across rows included."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= np.uint64(base)
        out += hashes[k : k + n]
    return mix(out)


def span_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from each ``start`` to each ``end``, independent of where they stand."""
    up, down = _base_powers(len(hashes))
    prefix = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * up[: len(hashes)], out=prefix[1:])
    return mix((prefix[end] - prefix[start]) * down[start])
