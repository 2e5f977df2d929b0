"""Vectorised text handling inside Spark tasks: words, shingles and lines straight from Arrow buffers.

White space is the ASCII space and the control characters 9 to 13; only the letters A to Z are
lower-cased. Nulls count as empty texts. Words are identified by 64-bit hashes, computed for a whole
piece of a buffer at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 17  # bytes hashed at a time, so that the arrays stay in the processor's cache
GROUP_BYTES = 4 << 20  # of whole texts hashed together
SHINGLE_WORDS = 5

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240501)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[SPACES] = 0
_SHINGLE_FACTORS = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** 0 … base ** (n - 1)`` modulo 2**64; the longest table is kept."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, PIECE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of an Arrow column, and where each text begins (one end more)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of pieces of about PIECE_BYTES that end at white space, so that no word is cut."""
    start = 0
    while start < len(data):
        stop = min(start + PIECE_BYTES, len(data))
        while stop < len(data) and not SPACES[data[stop]]:
            blanks = np.flatnonzero(SPACES[data[stop:stop + PIECE_BYTES]])
            stop = stop + int(blanks[0]) if len(blanks) else min(stop + PIECE_BYTES, len(data))
        yield start, stop
        start = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word; words also end where a text ends."""
    starts_out, hashes_out = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start, stop in _pieces(data):
        piece = data[start:stop]
        letters = ~((piece == 32) | (piece - np.uint8(9) < 5))
        first = letters.copy()
        first[1:] &= ~letters[:-1]
        cuts = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)] - start
        first[cuts] = letters[cuts]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        running = np.cumsum(_BYTE_VALUES[piece] * _powers_of(_BASE, len(piece)))
        sums = np.diff(running[starts - 1], append=running[-1])
        sums[0] = running[starts[1] - 1] if len(starts) > 1 else running[-1]
        starts_out.append(starts + start)
        hashes_out.append(mix(sums * _powers_of(_INVERSE, len(piece))[starts]))
    return np.concatenate(starts_out), np.concatenate(hashes_out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorts its argument, which is faster here than ``np.unique``."""
    values.sort()
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; a shorter text is one shingle."""
    if not len(words):
        return words
    if len(words) < SHINGLE_WORDS:
        return mix((words * _SHINGLE_FACTORS[:len(words)]).sum(keepdims=True, dtype=np.uint64)
                   + np.uint64(len(words)))
    n = len(words) - SHINGLE_WORDS + 1
    total = words[:n] * _SHINGLE_FACTORS[0]
    for i in range(1, SHINGLE_WORDS):
        total += words[i:n + i] * _SHINGLE_FACTORS[i]
    return distinct(mix(total))


def text_words(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text of an Arrow column, in order; hashes a few megabytes at a time."""
    data, offsets = text_buffer(column)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
        begins = offsets[row:stop + 1] - offsets[row]
        starts, hashes = word_hashes(data[offsets[row]:offsets[stop]], begins)
        ends = np.searchsorted(starts, begins)
        for i in range(stop - row):
            yield hashes[ends[i]:ends[i + 1]]
        row = stop
