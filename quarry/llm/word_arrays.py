"""Words of many texts as numpy arrays of 64-bit hashes, taken straight from Arrow buffers.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed and
carriage return. Hashes depend on the bytes only, so they agree between all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text held as arrays at a time, so small that memory is reused; a single longer text is held whole.
SLICE_BYTES = 1_500_000
SLICE_TEXTS = 60_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _keys(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


@lru_cache(maxsize=2)
def _byte_keys(lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, and which bytes belong to words."""
    keys = _keys(256, 1)
    if lower:
        keys[ord("A") : ord("Z") + 1] = keys[ord("a") : ord("z") + 1]
    visible = np.ones(256, bool)
    visible[[9, 10, 11, 12, 13, 32]] = False
    return keys, visible


@lru_cache(maxsize=1)
def _place_keys(size: int) -> np.ndarray:
    return _keys(size, 2) | np.uint64(1)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes in slices: first row, bytes, and where each text begins and ends in them."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(texts))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each word begins. ``ends`` are the texts' boundaries, which no word crosses."""
    visible = _byte_keys(False)[1][data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    at = ends[:-1][ends[:-1] < len(data)]
    begins[at] = visible[at]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, ends: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the boundaries of each text among the words. ``lower`` folds A-Z."""
    starts = word_starts(data, ends)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    keys, visible = _byte_keys(lower)
    used = data[starts[0] :]
    place = np.arange(len(used)) - np.repeat(starts - starts[0], np.diff(np.r_[starts, len(data)]))
    size = 1 << int(place.max() + 1).bit_length()
    values = keys[used] * _place_keys(max(size, 4096))[place] * visible[used]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, ends)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` adjacent words, built from runs of half the length."""
    if length == 1:
        return words
    half = run_hashes(words, length // 2)
    n = max(0, len(words) - length + 1)
    runs = half[:n] * np.uint64(0x9E3779B97F4A7C15) + half[length // 2 : length // 2 + n]
    if length % 2:
        runs = mix(runs) * np.uint64(0xD6E8FEB86659FD93) + words[length - 1 : length - 1 + n]
    return mix(runs)


def inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """The starts of all runs of ``length`` words that lie within one text."""
    room = np.maximum(np.diff(bounds) - length + 1, 0)
    return np.arange(room.sum()) + np.repeat(bounds[:-1] - (np.cumsum(room) - room), room)
