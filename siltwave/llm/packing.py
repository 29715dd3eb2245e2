"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.llm.textbytes import utf8
from siltwave.llm.tokens import byte_level_table

GROUP_PIECES = 50_000


def document_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids): every document's ids, cut only if they exceed a sequence.

    The first piece of a long document takes the remainder, so all others are
    full.  ``ids`` are little-endian unsigned 32-bit numbers, null unless asked for.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, special = byte_level_table(vocabulary)
        names = [s.encode() for s in special]
        for batch in batches:
            data, offsets = utf8(batch["text"])
            documents, at = batch["doc_id"].to_pylist(), 0
            for ids, places in chunks.texts(data, offsets):
                out = []
                for a, b in zip(places, places[1:]):
                    own = ids[a:b]
                    if names and any(n in data[offsets[at]:offsets[at + 1]].tobytes() for n in names):
                        own = _with_special(batch["text"][at].as_py(), chunks, special)
                    own = np.append(own, end_id).astype("<u4")
                    first = len(own) % capacity or capacity
                    edges = [0, *range(first, len(own) + 1, capacity)]
                    for piece, (low, high) in enumerate(zip(edges, edges[1:])):
                        part = own[low:high].tobytes()
                        out.append((documents[at], piece, low, high - low, zlib.crc32(part), part if with_ids else None))
                    at += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _PIECE_TYPES)], names=_PIECE_NAMES)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, _PIECES)


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
_PIECE_NAMES = [c.split()[0] for c in _PIECES.split(", ")]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _with_special(text: str, chunks, special: dict[str, int]) -> np.ndarray:
    """Ids of a text in which names of special tokens stand for those tokens."""
    for name, number in special.items():
        before, found, after = text.partition(name)
        if found:
            return np.concatenate([_with_special(before, chunks, special), [number], _with_special(after, chunks, special)])
    return np.concatenate([np.empty(0, np.int64), *(ids for ids, _ in chunks.texts(*utf8(pa.array([text]))))])


class Bins:
    """Bins of one capacity, found by the room they have left."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.items: list[list[int]] = []
        self.room: list[int] = []

    def fit_best(self) -> None:
        """Place items from the largest down, each into the bin it fills best."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0  # bit r is set while a bin has room r
        for item in np.argsort(-self.sizes, kind="stable").tolist():
            size = int(self.sizes[item])
            fits = rooms >> size
            if fits:
                room = size + (fits & -fits).bit_length() - 1
                bin_ = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
                self.items[bin_].append(item)
            else:
                room, bin_ = self.capacity, len(self.items)
                self.items.append([item])
                self.room.append(0)
            self.room[bin_] = room = room - size
            if room:
                by_room[room].append(bin_)
                rooms |= 1 << room

    def search(self) -> None:
        """Move and exchange documents between underfull bins so that fuller bins gain, until none can.

        The emptiest bins give: an item moves to a bin with room for it, or
        changes places with one or two smaller items of a bin whose room
        covers the difference.  Each step increases the sum of squared fills,
        so the search ends; bins that run empty are dropped.
        """
        while self._pass():
            pass

    def _pass(self) -> bool:
        """Let every underfull bin give once; whether any bin ran empty or full."""
        open_before = sum(1 for b, r in enumerate(self.room) if r and self.items[b])
        givers = sorted((b for b, r in enumerate(self.room) if r and self.items[b]), key=lambda b: -self.room[b])
        takers = {b: self._offers(b) for b in givers}
        for giver in givers:
            if takers.pop(giver, None) is None:
                continue  # filled up meanwhile
            gained = True
            while gained and self.items[giver] and takers:
                gained = False
                for item in sorted(self.items[giver], key=lambda i: -self.sizes[i]):
                    found = self._best_exchange(giver, int(self.sizes[item]), takers)
                    if found:
                        taker, back = found
                        self._exchange(giver, item, taker, back)
                        if self.room[taker]:
                            takers[taker] = self._offers(taker)
                        else:
                            takers.pop(taker)
                        gained = True
                        break
        return sum(1 for b, r in enumerate(self.room) if r and self.items[b]) < open_before

    def _offers(self, bin_: int) -> list[tuple[int, tuple[int, ...]]]:
        """What a bin could give back: nothing, one item or two, by total size.

        Items of one size are alike, and few different sizes fit in a bin.
        """
        alike: dict[int, list[int]] = {}
        for item in self.items[bin_]:
            alike.setdefault(int(self.sizes[item]), []).append(item)
        some = [item for items in alike.values() for item in items[:2]]
        pairs = [(a, b) for n, a in enumerate(some) for b in some[n + 1:]]
        return sorted((int(sum(self.sizes[i] for i in back)), back) for back in [(), *((i,) for i in some), *pairs])

    def _best_exchange(self, giver: int, size: int, takers: dict) -> tuple[int, tuple[int, ...]] | None:
        """The exchange that moves most to a bin at least as full as the giver afterwards."""
        best, found = 0, None
        for taker, offers in takers.items():
            if min(size, self.room[taker]) <= best or self.room[taker] > self.room[giver]:
                continue
            for back_size, back in offers:
                gain = size - back_size
                if gain <= best:
                    break
                if gain <= self.room[taker]:
                    best, found = gain, (taker, back)
                    break
            if best == min(size, self.room[taker]) == size:
                break
        return found

    def _exchange(self, giver: int, item: int, taker: int, back: tuple[int, ...]) -> None:
        gain = int(self.sizes[item]) - int(sum(self.sizes[i] for i in back))
        self.items[giver] = [i for i in self.items[giver] if i != item] + list(back)
        self.items[taker] = [i for i in self.items[taker] if i not in back] + [item]
        self.room[giver] += gain
        self.room[taker] -= gain


def place_pieces(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, in as few bins as the search finds."""
    bins = Bins(sizes, capacity)
    bins.fit_best()
    bins.search()
    numbers, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for number, items in enumerate(b for b in bins.items if b):
        lengths = sizes[items]
        numbers[items], offsets[items] = number, np.cumsum(lengths) - lengths
    return numbers, offsets


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` ids.

    Each document is its ids by the byte-level vocabulary file plus ``end_id``;
    a null or empty text is the end id alone, and repeated rows are packed each
    on their own.  Pieces are dealt out to groups of about ``GROUP_PIECES``,
    and every group is packed best-fit first and then improved by a local
    search of moves and exchanges.  Returns document_pieces' columns with
    sequence_id and the piece's offset in its sequence.
    """
    pieces = document_pieces(documents, vocabulary, capacity, end_id, with_ids).checkpoint()
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def packed(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        numbers, offsets = place_pieces(np.asarray(group["length"]), capacity)
        number = group["part"][0].as_py()
        return (group.drop_columns("part").append_column("sequence_id", pa.array(numbers * groups + number))
                .append_column("offset", pa.array(offsets)))

    # Rows are numbered, as many may repeat a doc_id; the checkpoint keeps the numbers the same.
    return (pieces.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("part").applyInArrow(packed, _PIECES + ", sequence_id long, offset long"))
