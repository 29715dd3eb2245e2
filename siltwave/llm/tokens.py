"""Encoders that fill a ChunkTable, by the tokenizer libraries and by merging pieces here."""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

from siltwave.llm.chunks import ChunkTable, gather, space_led_chunks, space_split_chunks

MARK = "▁"  # stands for a space in piece vocabularies
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_CHUNK = 200
_NONE = np.int64(1 << 62)


def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths


@lru_cache(maxsize=4)
def piece_library(model: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model)


def library_pieces(model: str):
    """Encode chunks with the sentencepiece library, which marks the start of each as a word's."""
    library = piece_library(model)
    mark = [library.piece_to_id(MARK)]
    return lambda texts: _flat([ids or mark for ids in library.encode(texts, num_threads=1)])


@lru_cache(maxsize=4)
def library_piece_table(model: str) -> ChunkTable:
    return ChunkTable(library_pieces(model), space_split_chunks)


class PieceMerger:
    """Encodes text with a merge-type piece vocabulary and decodes ids.

    Symbols start as characters.  The adjacent pair whose joined piece has the
    best score merges first, the leftmost of equals, until no pair is a piece.
    Characters outside the vocabulary become their UTF-8 byte pieces.
    """

    def __init__(self, model: str):
        self.library = library = piece_library(model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        byte = [library.is_byte(i) for i in range(size)]
        if not all(library.piece_to_id(f"<0x{b:02X}>") != library.unk_id() for b in range(256)):
            raise ValueError("the vocabulary needs a piece for every byte")
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.codes = {p: i for i, p in enumerate(pieces) if not special[i] and not byte[i]}
        self.size = size
        self.characters = np.full(0x110000, -1, np.int64)
        for p, i in self.codes.items():
            if len(p) == 1:
                self.characters[ord(p)] = i
        joins = {}
        for p, i in self.codes.items():
            for cut in range(1, len(p)):
                if (left := self.codes.get(p[:cut])) is not None and (right := self.codes.get(p[cut:])) is not None:
                    joins[left * size + right] = i
        ranks = np.unique([-library.get_score(i) for i in range(size)], return_inverse=True)[1]
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[k] for k in self.pairs], np.int64)
        self.ranks = ranks[self.joined]
        self.rank_of = {int(k): (int(r), int(j)) for k, r, j in zip(self.pairs, self.ranks, self.joined)}
        spelled = [b"" if special[i] else bytes([int(p[3:5], 16)]) if byte[i] else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.spelling = table(spelled)

    def _look(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair among those that join to a piece, or -1."""
        key = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, at, -1)

    def _agenda(self, symbols: list[int]) -> list[int]:
        """Merge one long chunk with a priority queue of pairs."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            to = after[at]
            if to < len(symbols) and symbols[at] >= 0 and symbols[to] >= 0:
                key = symbols[at] * self.size + symbols[to]
                if key in self.rank_of:
                    heapq.heappush(agenda, (self.rank_of[key][0], at, to, key))

        gone = -0x110001
        for at in range(len(symbols) - 1):
            offer(at)
        while agenda:
            _, at, to, key = heapq.heappop(agenda)
            if symbols[at] == gone or after[at] != to or symbols[at] * self.size + symbols[to] != key:
                continue  # one of the two has merged meanwhile
            symbols[at], symbols[to] = self.rank_of[key][1], gone
            after[at] = after[to]
            if after[at] < len(symbols):
                before[after[at]] = at
            offer(at)
            if before[at] >= 0:
                offer(before[at])
        return [s for s in symbols if s != gone]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks one after another, and how many each has; each chunk starts a word."""
        marked = [MARK + t.replace(" ", MARK) for t in texts]
        points = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in marked])
        known = self.characters[points]
        symbols = np.where(known >= 0, known, -1 - points)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        long = np.bincount(owner, minlength=len(texts)) > LONG_CHUNK
        for chunk in np.flatnonzero(long):
            merged = np.array(self._agenda(symbols[owner == chunk].tolist()), np.int64)
            done.append((np.full(len(merged), chunk), merged))
        symbols, owner = symbols[~long[owner]], owner[~long[owner]]
        # The agendas of all other chunks advance together, a merge each.
        pair = np.full(len(symbols), -1)
        pair[:-1] = np.where(owner[1:] == owner[:-1], self._look(symbols[:-1], symbols[1:]), -1)
        while len(symbols):
            order = np.where(pair >= 0, self.ranks[pair] * np.int64(1 << 32) + np.arange(len(symbols)), _NONE)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(order, first)
            if (best == _NONE).any():
                still = np.repeat(best != _NONE, np.diff(np.append(first, len(symbols))))
                done.append((owner[~still], symbols[~still]))
                owner, symbols, pair = owner[still], symbols[still], pair[still]
                if not len(symbols):
                    break
                best = best[best != _NONE]
                # Positions move left by what was taken out before them.
                best = (np.cumsum(still) - 1)[best & np.int64((1 << 32) - 1)]
            else:
                best = best & np.int64((1 << 32) - 1)
            symbols[best] = self.joined[pair[best]]
            keep = np.ones(len(symbols), bool)
            keep[best + 1] = False
            at = best - np.arange(len(best))
            owner, symbols, pair = owner[keep], symbols[keep], pair[keep]
            for left in (at[at > 0] - 1, at):
                right = np.minimum(left + 1, len(symbols) - 1)
                pair[left] = np.where((owner[left] == owner[right]) & (left < right), self._look(symbols[left], symbols[right]), -1)
        owner, symbols = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (list(zip(*done)) or [(), ()]))
        order = np.argsort(owner, kind="stable")
        return self._spell_out(owner[order], symbols[order], len(texts))

    def _spell_out(self, owner: np.ndarray, symbols: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the pieces of their bytes."""
        outside = np.flatnonzero(symbols < 0)
        if len(outside):
            spelled = [chr(-1 - s).encode() for s in symbols[outside].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[outside] = [len(b) for b in spelled]
            at = np.repeat(symbols < 0, times)
            owner, symbols = np.repeat(owner, times), np.repeat(symbols, times)
            symbols[at] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbols.astype(np.int32), np.bincount(owner, minlength=texts)

    def checked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``encode``, compared with the library's ids; a difference is an error."""
        ids, lengths = self.encode(texts)
        theirs, sizes = _flat([x or [int(self.characters[ord(MARK)])] for x in self.library.encode(texts, num_threads=1)])
        if not (np.array_equal(lengths, sizes) and np.array_equal(ids, theirs)):
            raise ValueError("merged pieces differ from the sentencepiece library's")
        return ids, lengths

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the text that the ids spell, without the space before the first word."""
        return spell(self.spelling, ids).removeprefix(b" ")


def table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte strings as one array with their starts and lengths."""
    lengths = np.array([len(e) for e in entries], np.int64)
    return np.frombuffer(b"".join(entries), np.uint8), np.cumsum(lengths) - lengths, lengths


def spell(entries: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray) -> bytes:
    data, starts, lengths = entries
    return gather(data, starts[ids], lengths[ids]).tobytes()


@lru_cache(maxsize=2)
def piece_merger(model: str) -> PieceMerger:
    return PieceMerger(model)


@lru_cache(maxsize=2)
def merged_piece_table(model: str) -> ChunkTable:
    return ChunkTable(piece_merger(model).checked, space_split_chunks)


@lru_cache(maxsize=2)
def byte_level_table(vocabulary: str) -> tuple[ChunkTable, dict[str, int]]:
    """Chunks of a byte-level BPE vocabulary file in JSON, and its special tokens.

    The file lists merges in the order of their ids, so its entries are the
    ranks that the faster tiktoken library merges by, with equal ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        parts = json.load(file)
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    letters = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in letters]
    byte_of = {chr(b): b for b in letters} | {chr(256 + n): b for n, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in parts["model"]["vocab"].items() if piece not in special}
    library = tiktoken.Encoding("bytes", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return ChunkTable(lambda texts: _flat([library.encode_ordinary(t) for t in texts]), space_led_chunks), special
