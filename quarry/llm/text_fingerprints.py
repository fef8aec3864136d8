"""Fingerprints of documents that stay comparable when the documents are very unequal in length.

A document's shingles, runs of five words, are hashed, and every hash below a fixed fraction of their range is kept. The
fingerprint so grows with the text, and the part of a short text found in a long one can be read from the two
fingerprints alone, unlike with sketches of equal size. Fingerprints of parts can be merged into that of the whole.
A text with few hashes below the limit keeps its ``FEWEST`` smallest ones, which are merged and compared just as exactly.

All functions take and return columns, so they work in any query. Hashes depend on the bytes of the text only.

Odd input: null counts as empty. An empty text, or one of blanks, has an empty fingerprint, which is like another
empty one and unlike any other. Fewer than five words are one shingle. Repeated shingles count once, equal texts have
equal fingerprints, and a very long text is read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quarry.llm.word_arrays import inside, run_hashes, slices, word_hashes

SHINGLE_WORDS = 5
#: One in so many hashes is kept.
SPACING = 8
FEWEST = 8
_BITS = np.uint64(32)
_LIMIT = (1 << 32) // SPACING


def _shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all shingles, and the text that each belongs to."""
    starts = inside(bounds, SHINGLE_WORDS)
    hashes, owners = [run_hashes(words, SHINGLE_WORDS)[starts]], [np.searchsorted(bounds, starts, "right") - 1]
    for length in range(1, SHINGLE_WORDS):
        if len(short := np.flatnonzero(np.diff(bounds) == length)):
            hashes.append(run_hashes(words, length)[bounds[short]])
            owners.append(short)
    return np.concatenate(hashes) >> _BITS, np.concatenate(owners)


def _kept(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """The hashes to keep, each with its text in the upper half, in ascending order."""
    keys = (owner.astype(np.uint64) << _BITS) | hashes
    low = np.unique(keys[hashes < _LIMIT])
    few = np.bincount((low >> _BITS).astype(np.int64), minlength=n_texts) < FEWEST
    rest = np.unique(keys[few[owner]])
    text = (rest >> _BITS).astype(np.int64)
    rest = rest[np.arange(len(rest)) - np.searchsorted(text, text) < FEWEST]
    return np.sort(np.r_[low[~few[(low >> _BITS).astype(np.int64)]], rest])


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, as ascending whole numbers."""
    sizes, values = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
    for _, data, ends in slices(texts):
        words, bounds = word_hashes(data, ends)
        kept = _kept(*_shingles(words, bounds), len(ends) - 1)
        sizes.append(np.bincount((kept >> _BITS).astype(np.int64), minlength=len(ends) - 1))
        values.append(kept & np.uint64(0xFFFFFFFF))
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values).astype(np.int64)))


@F.arrow_udf(returnType=ArrayType(LongType()))
def fingerprint(texts: pa.Array) -> pa.Array:
    """A column with the fingerprint of each text."""
    return fingerprint_texts(texts)


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts taken together, but for shingles that would lie across both."""
    both = F.sort_array(F.array_distinct(F.concat(a, b)))
    return F.filter(both, lambda h, place: (h < _LIMIT) | (place < FEWEST))


def _common(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Sizes of both fingerprints and of what they share, in the range in which both are complete."""
    complete = F.least(*(F.greatest(F.lit(_LIMIT), F.coalesce(F.array_max(x), F.lit(0))) for x in (a, b)))
    size = lambda x: F.size(F.filter(x, lambda h: h <= complete))
    return size(a), size(b), size(F.array_intersect(a, b))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too; null if ``part`` has none."""
    size, _, shared = _common(part, whole)
    return F.when(F.size(part) > 0, shared / F.greatest(size, F.lit(1)))


def likeness(a: Column, b: Column) -> Column:
    """The containment of the text with fewer shingles in the other one, from 0 to 1."""
    size_a, size_b, shared = _common(a, b)
    both_empty = (F.size(a) == 0) & (F.size(b) == 0)
    return F.when(both_empty, 1.0).otherwise(shared / F.greatest(F.least(size_a, size_b), F.lit(1)))


def as_text(prints: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(prints, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")
