"""Token ids of whole text columns from a table of already encoded chunks.

Natural text repeats its words.  A text is cut where no token can cross, each
distinct chunk is encoded once, and the texts' ids are gathered from the
table with numpy.  Chunks are found by 64-bit hashes, and their bytes compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from siltwave.llm.textbytes import row_groups, span_hashes

MOST_CHUNKS = 1_000_000  # kept by a Python worker; beyond it the table starts anew

Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``data[s:s + n]`` for all starts and lengths."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def _room(array: np.ndarray, used: int, more: int) -> np.ndarray:
    """The array, or a copy of its used part that has room for more."""
    return array if used + more <= len(array) else np.concatenate([array[:used], np.empty(max(more, used), array.dtype)])


def _row_starts(offsets: np.ndarray) -> np.ndarray:
    return np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])


Spans = tuple[np.ndarray, np.ndarray, np.ndarray]  # the chunks' starts and ends, and where each was cut off


def space_led_chunks(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Spans for byte-level BPE with the usual split pattern, where " word" is one unit.

    A cut comes before a space that precedes anything but white space.  Lead
    bytes of characters among which there is white space count as such.
    """
    follows = np.ones(256, dtype=bool)
    follows[:0x21] = False
    follows[[0x85, 0xA0, 0xC2, 0xE1, 0xE2, 0xE3]] = False
    cut = np.zeros(len(data), dtype=bool)
    cut[:-1] = (data[:-1] == 0x20) & follows[data[1:]]
    ends = offsets[1:][offsets[1:] > offsets[:-1]]
    cut[ends - 1] = False
    cut[_row_starts(offsets)] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))[:len(starts)], starts


def space_split_chunks(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Spans for piece vocabularies that mark word starts; a cut replaces one space.

    Runs of spaces (or of the mark that stands for them) stay whole, as pieces
    may cover several.
    """
    space = data == 0x20
    cut = space.copy()
    cut[1:] &= ~space[:-1] & (data[:-1] != 0x81)
    first = _row_starts(offsets)
    cut[first] = False
    opens = cut.copy()
    opens[first] = True
    at = np.flatnonzero(opens)
    starts = at + cut[at]
    return starts, np.append(at[1:], len(data))[:len(at)], at


class ChunkTable:
    """Ids of the chunks seen so far by a Python worker.

    Chunk hashes lie in an open-addressing table, so a batch of chunks is
    looked up with a few vector operations.
    """

    def __init__(self, encode: Encoder, split, most: int = MOST_CHUNKS):
        self.encode, self.split, self.most = encode, split, most
        self.shift = 64 - (4 * most - 1).bit_length()
        self._clear()

    def _clear(self) -> None:
        self.slots = np.zeros(1 << (64 - self.shift), np.uint64)  # 0: free
        self.rows = np.zeros(len(self.slots), np.int32)
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids, self.used, self.chunks = np.empty(0, np.int32), 0, 0
        self.spelling, self.spelled = np.empty(0, np.uint8), 0  # the chunks' own bytes
        self.spelling_starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int32)

    def _walk(self, keys: np.ndarray, found: np.ndarray, new_rows: np.ndarray | None = None) -> None:
        """Set ``found`` to each key's row; put absent keys in free slots if ``new_rows`` has theirs."""
        open_, at = np.arange(len(keys)), (keys >> np.uint64(self.shift)).astype(np.int64)
        while len(open_):
            if new_rows is not None:
                free = self.slots[at] == 0
                self.slots[at[free]] = keys[open_[free]]  # of several keys, the last stays
                won = free & (self.slots[at] == keys[open_])
                self.rows[at[won]] = new_rows[open_[won]]
            held = self.slots[at]
            hit = held == keys[open_]
            found[open_[hit]] = self.rows[at[hit]]
            onward = ~hit & (held != 0)
            open_, at = open_[onward], (at[onward] + 1) % len(self.slots)

    def _append(self, texts: list[bytes]) -> np.ndarray:
        """Encode chunks and return their rows."""
        ids, lengths = self.encode([t.decode() for t in texts])
        written, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int32)
        self.ids, self.spelling = _room(self.ids, self.used, len(ids)), _room(self.spelling, self.spelled, len(written))
        for name in ("starts", "lengths", "spelling_starts", "sizes"):
            setattr(self, name, _room(getattr(self, name), self.chunks, len(texts)))
        new = slice(self.chunks, self.chunks + len(texts))
        self.ids[self.used:self.used + len(ids)] = ids
        self.spelling[self.spelled:self.spelled + len(written)] = written
        self.starts[new], self.lengths[new] = self.used + np.cumsum(lengths) - lengths, lengths
        self.spelling_starts[new], self.sizes[new] = self.spelled + np.cumsum(sizes) - sizes, sizes
        self.used, self.spelled, self.chunks = self.used + len(ids), self.spelled + len(written), new.stop
        return np.arange(new.start, new.stop, dtype=np.int32)

    def _differ(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Chunks that only share the hash of the row found for them."""
        other = self.sizes[found] != sizes
        alike = np.flatnonzero(~other & (sizes > 0))
        own, theirs = (gather(bytes_, at[alike], sizes[alike]) for bytes_, at in ((data, starts), (self.spelling, self.spelling_starts[found])))
        if not np.array_equal(own, theirs):
            ends = np.cumsum(sizes[alike])
            other[alike] = np.add.reduceat((own != theirs).astype(np.int64), ends - sizes[alike]) > 0
        return np.flatnonzero(other)

    def places(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every chunk its row in the table, and for every text its first chunk."""
        starts, ends, cuts = self.split(data, offsets)
        hashes = np.maximum(span_hashes(data, starts, ends), np.uint64(1))
        if self.chunks + len(hashes) > 2 * self.most:
            self._clear()
        if 2 * len(hashes) > len(self.slots):  # a single very long text
            self.shift = 64 - (4 * len(hashes)).bit_length()
            self._clear()
        found = np.full(len(hashes), -1, np.int32)
        self._walk(hashes, found)
        absent = np.flatnonzero(found < 0)
        if len(absent):
            keys, first, every = np.unique(hashes[absent], return_index=True, return_inverse=True)
            rows = self._append([data[a:b].tobytes() for a, b in zip(starts[absent[first]], ends[absent[first]])])
            self._walk(keys, np.empty(len(keys), np.int32), rows)
            found[absent] = rows[every]
        differ = self._differ(data, starts, ends - starts, found)
        if len(differ):
            found[differ] = self._append([data[a:b].tobytes() for a, b in zip(starts[differ], ends[differ])])
        return found, np.searchsorted(cuts, offsets)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of ids of each text."""
        found = []
        for low, high in row_groups(offsets):
            base = offsets[low]
            at, rows = self.places(data[base:offsets[high]], offsets[low:high + 1] - base)
            found.append(np.diff(np.append(0, np.cumsum(self.lengths[at]))[rows]))
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def texts(self, data: np.ndarray, offsets: np.ndarray):
        """Groups of texts in order: their ids one after another, and the offset of each text's ids."""
        for low, high in row_groups(offsets):
            base = offsets[low]
            at, rows = self.places(data[base:offsets[high]], offsets[low:high + 1] - base)
            lengths = self.lengths[at]
            yield gather(self.ids, self.starts[at], lengths), np.append(0, np.cumsum(lengths))[rows]
