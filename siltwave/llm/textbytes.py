"""Words and hashes of whole text columns, computed on Arrow buffers with numpy.

A batch of texts is one array of UTF-8 bytes with row offsets.  Words are byte
spans; a short span's hash is a difference of prefix sums, so hashing costs a
few vector operations per byte however many words there are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 1 << 20  # bytes hashed at a time
LONGEST_SUM = 64  # bytes of a span that is hashed by prefix sums
_BASE = 0x9E3779B97F4A7C15 | 1
_WHITESPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]
SOLID = np.ones(256, dtype=bool)
SOLID[list(_WHITESPACE)] = False

_powers: list[np.ndarray] = []


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < length:
        size = max(length, STEP + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the row offsets of a string column; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the index of its first word.

    A word is a run of bytes other than space, tab, line and form feeds,
    vertical tab and carriage return; it never crosses a row.
    """
    solid = SOLID[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = np.unique(offsets)
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """64-bit hashes of byte spans that are in ascending order.

    Some pairs of long spans have equal sums modulo a power of two whatever
    the codes are, so long spans get a cryptographic hash each.
    """
    found = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, base + STEP, side="right")))
        part = data[base:ends[upto - 1]]
        power, inverse = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * power[:len(part)], out=sums[1:])
        low, high = starts[at:upto] - base, ends[at:upto] - base
        found[at:upto] = mix((sums[high] - sums[low]) * inverse[low])
        at = upto
    for span in np.flatnonzero(ends - starts > LONGEST_SUM):
        text = data[starts[span]:ends[span]].tobytes()
        found[span] = int.from_bytes(hashlib.blake2b(text.lower() if codes is LOWER_CODES else text, digest_size=8).digest())
    return found


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter sequence is one run, none gives none."""
    size = min(size, len(words))
    if size == 0:
        return words
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for place in range(size):
        runs = runs * np.uint64(_BASE) + words[place:len(words) - size + 1 + place]
    return mix(runs)


def row_groups(offsets: np.ndarray, limit: int = STEP):
    """Consecutive row ranges of at most ``limit`` bytes (or a single longer row)."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, min(upto, rows)
        at = upto
