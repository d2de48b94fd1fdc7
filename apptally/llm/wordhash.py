"""64-bit hashes of words and word shingles for whole Arrow columns at a time.

Words are runs of bytes other than white space, with A-Z lowered. A word's
hash adds up a scrambled number for each byte and its place in the word, so a
few passes of array arithmetic hash every word of many documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A random odd value for each byte.
BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = BYTES.copy()
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES[_SPACE] = 0
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_NEXT = 0xD6E8FEB86659FD93

#: Documents are hashed together up to about so many bytes.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, UTF-8 bytes, where each row begins and the last ends) for slices of rows; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES)) - 1)
        last = min(last, len(texts))
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def segment_hashes(part: np.ndarray, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the segments that begin at these places, from a value for each byte; zero values don't count."""
    if not len(at):
        return np.zeros(0, np.uint64)
    codes, at = values[part[at[0] :]], at - at[0]
    places = np.arange(len(codes)) - np.repeat(at, np.diff(at, append=len(codes)))
    terms = mix(codes + places.astype(np.uint64) * _PLACE)
    terms[codes == 0] = 0
    return mix(np.add.reduceat(terms, at))


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, word hashes, offsets of each row's words) for slices of rows; null is empty."""
    for first, part, rows in slices(texts):
        word = ~_SPACE[part]
        start = word.copy()
        start[1:] &= ~word[:-1]
        inner = rows[:-1][rows[:-1] < len(part)]
        start[inner] = word[inner]
        at = np.flatnonzero(start)
        yield first, segment_hashes(part, at, _BYTES), np.searchsorted(at, rows)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yields (row, sorted distinct hashes of its shingles).

    A row with fewer words than a shingle has its whole word sequence as the
    only one; a row without words has none.
    """
    for first, hashes, rows in hashed_words(texts):
        run = hashes.copy()
        for k in range(1, words):
            run[: max(0, len(run) - k)] += hashes[k:] * np.uint64(pow(_NEXT, k, 2**64))
        run = mix(run)
        for i in range(len(rows) - 1):
            a, b = int(rows[i]), int(rows[i + 1])
            if b - a >= words:
                yield first + i, np.unique(run[a : b - words + 1])
            elif b > a:
                total = np.zeros(1, np.uint64)
                for k in range(a, b):
                    total = total * np.uint64(_NEXT) + hashes[k]
                yield first + i, mix(total ^ np.uint64(b - a))
            else:
                yield first + i, run[:0]
