"""Texts cut into pieces that a byte-level tokenizer handles one by one, as arrays of bytes.

Most pieces are a word with the blank before it, or a run of punctuation. A cut lies only where no token can reach
across, whatever surrounds it; where that is hard to tell, the piece is longer. Pieces are known by 64-bit hashes, and
what has been worked out for a piece is remembered in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np

from quarry.llm.tokenizer_file import Vocabulary
from quarry.llm.word_arrays import mix

#: Pieces that a task remembers, 16 bytes each.
SLOTS = 1 << 21
_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


#: Kinds of ASCII bytes; those outside ASCII, and control characters, have none.
_SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE = range(1, 6)


@lru_cache(maxsize=1)
def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and for two bytes in a row whether a piece ends between them."""
    kind = np.zeros(256, np.uint8)
    kind[ord("!") : 127] = _MARK
    for ranges, name in ((("AZ", "az"), _LETTER), (("09",), _DIGIT), (("\t\r", "  "), _SPACE), (("''",), _APOSTROPHE)):
        for first, last in ranges:
            kind[ord(first) : ord(last) + 1] = name
    ends = np.zeros((256, 256), bool)
    ends[:, kind == _SPACE] = True
    ends[[*range(9, 14), *range(28, 33)]] = False  # white space stays with what follows
    for one, other in ((_LETTER, _DIGIT), (_LETTER, _MARK), (_DIGIT, _MARK)):
        ends |= (kind[:, None] == one) & (kind == other) | (kind[:, None] == other) & (kind == one)
    # An apostrophe may belong to the letters after it, as in "it's".
    ends |= np.isin(kind, (_LETTER, _DIGIT))[:, None] & (kind == _APOSTROPHE)
    return kind, ends


def piece_starts(data: np.ndarray, ends: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """Where each piece begins. ``ends`` are the texts' boundaries. Special tokens are pieces of their own."""
    kind, between = _kinds()
    begins = np.zeros(len(data), bool)
    begins[1:] = between.ravel()[data[:-1].astype(np.int32) << 8 | data[1:]]
    # White space outside ASCII ends in C2 85, C2 A0, or has three bytes from E1 9A, E2 80, E2 81 or E3 80 on.
    wide = np.flatnonzero(begins[1:] & (data[:-1] >= 128)) + 1
    last, middle, first = data[wide - 1], data[wide - 2], data[wide - 3]
    blank = (middle == 0xC2) & np.isin(last, (0x85, 0xA0)) | (first >= 0xE1) & (first <= 0xE3) & np.isin(middle, (0x80, 0x81, 0x9A))
    begins[wide[blank]] = False
    # A single line break or tab between visible characters is a piece of its own.
    breaks = np.flatnonzero(begins[:-1] & (kind[data[:-1]] == _SPACE) & (data[:-1] != ord(" ")))
    begins[breaks[kind[data[breaks + 1]] > _SPACE] + 1] = True
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    if vocab.special_bytes.search(data):
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            for match in vocab.special_bytes.finditer(data[a:b]):
                begins[a + match.start() : a + match.end()] = False
                begins[a + match.start()] = True
                if a + match.end() < b:
                    begins[a + match.end()] = True
    return np.flatnonzero(begins)


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each piece, all its bytes counted."""
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    keys = mix(np.arange(place.max() + 1, dtype=np.uint64) + np.uint64(1 << 32)) | np.uint64(1)
    return mix(np.add.reduceat(_KEYS[data] * keys[place], starts))


class PieceMemory:
    """A number for each piece met before. Pieces that share a slot displace each other, so its size is fixed."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.hashes, self.values = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64)

    def find(self, hashes: np.ndarray, work_out: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The number of each piece; ``work_out`` gets the places of unknown pieces, each distinct one once."""
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        values = self.values[slots]
        unknown = np.flatnonzero(self.hashes[slots] != hashes)
        if len(unknown):
            _, example, same = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            fresh = work_out(unknown[example])
            values[unknown] = fresh[same]
            # One after another, so that slot and number stay together where two new pieces share a slot.
            for slot, place, value in zip(slots[unknown[example]].tolist(), unknown[example].tolist(), fresh.tolist(), strict=True):
                self.hashes[slot], self.values[slot] = hashes[place], value
        return values
