"""Passages that documents share, found by chaining common word runs and aligning along the chains.

Seeds are hashed runs of words.  One in SHARE is kept, chosen by its hash
alone, so that changed words nearby do not matter; any stretch of SPACING keeps
one.  Every seed points to the first document that has it, and to the earlier
one in which the longest run of the same words follows if that run is longer.  So a passage in very many documents costs each one a few anchors, not
a pair with all others, and is found even if older texts hold parts of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltwave.llm.steps import few_rows, settled, unused
from siltwave.llm.textbytes import LOWER_CODES, mix, row_groups, shingles, span_hashes, utf8, word_spans

SEED_WORDS, SHARE, SPACING = 3, 4, 16
GAP_COST = 0.03  # score lost per word between two anchors, against SEED_WORDS for an anchor
MARGIN = 50  # words around a chain in which a passage may still go on
LONGEST_BREAK = 8  # words that may differ in one place
FOLLOWING = np.array([0, 1, 2, 3, 5, 9, 16, 30, 46])  # cuts the words after a seed into eight groups, a byte of its key each
LONG_RUN = 9  # common words after a seed that make a chain of it alone


def _text_words(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = utf8(column)
    for low, high in row_groups(offsets):
        part, rows = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        starts, ends, first = word_spans(part, rows)
        hashes = span_hashes(part, starts, ends, LOWER_CODES)
        for a, b in zip(first, first[1:]):
            yield hashes[a:b]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(seed, following, doc_id, place): hashes in the lowest part of their range, and the smallest of every window of SPACING.

    The more words follow two equal seeds alike, the more leading bytes of ``following`` are equal.
    """
    for batch in few_rows(batches):
        docs, seeds, places, following = [], [], [], []
        for doc_id, words in zip(batch["doc_id"].to_pylist(), _text_words(batch["text"])):
            if len(words) < SEED_WORDS or doc_id is None:
                continue
            runs = mix(shingles(words, SEED_WORDS))
            windows = np.lib.stride_tricks.sliding_window_view(runs, min(SPACING, len(runs)))
            kept = runs < np.uint64((1 << 64) // SHARE)
            kept[windows.argmin(axis=1) + np.arange(len(windows))] = True
            at = np.flatnonzero(kept)
            docs.append(np.full(len(at), doc_id))
            seeds.append(runs[at].view(np.int64))
            places.append(at.astype(np.int32))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words)])
            groups = np.diff(sums[np.minimum(at[:, None] + SEED_WORDS + FOLLOWING, len(words))], axis=1)
            following.append((mix(groups) >> np.uint64(56)).astype(np.uint8).view(">u8").ravel().astype(np.uint64).view(np.int64))
        if docs:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (seeds, following, docs, places)],
                                             names=["seed", "following", "doc_id", "place"])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, first_doc_id, place, other) of seeds sorted by seed, following, doc_id and place.

    In this order the earlier document with the longest common run is the
    nearest one with a smaller doc_id on either side.  ``waiting`` holds the
    rows that have not met one on the right; their doc_ids ascend.
    """
    found: list[tuple[int, int, int, int]] = []
    waiting: list[tuple] = []
    seed = None

    def alike(a: int, b: int) -> int:
        return 8 - ((a ^ b).bit_length() + 7) // 8

    def link(row: tuple, first: tuple, *nearest: tuple | None) -> None:
        following, doc_id, place = row
        least = alike(following, first[0]) if first[1] < doc_id else -1
        if least >= 0:
            found.append((doc_id, first[1], place, first[2]))
        groups, _, other = max(((alike(following, n[0]), -n[1], n) for n in nearest if n), default=(-1, 0, None))
        if groups > least:
            found.append((doc_id, other[1], place, other[2]))
            run = int(FOLLOWING[groups])
            if run >= LONG_RUN:
                found.append((doc_id, other[1], place + run, other[2] + run))

    def close(least: int | None = None, right: tuple | None = None) -> None:
        while waiting and (least is None or waiting[-1][0][1] > least):
            row, first, left = waiting.pop()
            link(row, first, left, right)

    def taken() -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "first_doc_id", "place", "other"])
        found.clear()
        return batch

    for batch in batches:
        unsigned = {"following", "first_following"}
        columns = [np.asarray(batch[c]).view(np.uint64 if c in unsigned else batch[c].type.to_pandas_dtype()).tolist()
                   for c in ("seed", "following", "doc_id", "place", "first_following", "first_doc_id", "first_place")]
        for own, following, doc_id, place, *first in zip(*columns):
            row = (following, doc_id, place)
            if own != seed:
                close()
                seed, head = own, None
            if head and head[0] == following and head[1] < doc_id:
                link(row, first, head)  # no other can share more words
                continue
            if not head or head[0] != following:
                head = row
            close(doc_id, row)
            left = waiting[-1] if waiting else None
            if left:  # rows of the same document have the same nearest one before them
                left = left[2] if left[0][1] == doc_id else left[0]
            waiting.append((row, first, left))
        yield taken()
    close()
    yield taken()


def chain_anchors(anchors: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split anchors (place, other place) into chains that ascend in both places.

    A chain's score is SEED_WORDS per anchor less GAP_COST per word skipped on
    either side.  As that cost adds up along both axes, the best predecessor of
    an anchor is a maximum over a prefix of the other places, which a Fenwick
    tree gives in logarithmic time.
    """
    anchors = sorted(anchors, key=lambda x: (x[0], -x[1]))
    ranks = {j: n for n, j in enumerate(sorted({j for _, j in anchors}), 1)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    scores, previous = [], []
    for n, (i, j) in enumerate(anchors):
        best, at = (0.0, -1), ranks[j] - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - GAP_COST * (i + j)
        joins = best[1] >= 0 and gain > 0
        scores.append(SEED_WORDS + (gain if joins else 0))
        previous.append(best[1] if joins else -1)
        entry, at = (scores[n] + GAP_COST * (i + j), n), ranks[j]
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    chains, used = [], set()
    for n in sorted(range(len(anchors)), key=lambda n: -scores[n]):
        chain = []
        while n >= 0 and n not in used:
            used.add(n)
            chain.append(anchors[n])
            n = previous[n]
        if chain:
            chains.append(chain[::-1])
    return chains


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def align(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Equal blocks (place, other place, length) of two word sequences, in order, along a chain of anchors."""
    blocks: list[tuple[int, int, int]] = []

    def between(i: int, j: int, to_i: int, to_j: int) -> None:
        found = SequenceMatcher(None, a[i:to_i].tolist(), b[j:to_j].tolist(), autojunk=False).get_matching_blocks()
        blocks.extend((i + x, j + y, size) for x, y, size in found if size)

    i = j = 0
    for at, other in [*chain, (len(a), len(b))]:
        if at < i or other < j:
            continue  # inside a block that is already there
        if at > i and other > j:
            back = _common_start(a[i:at][::-1], b[j:other][::-1])
            between(i, j, at - back, other - back)
            at, other = at - back, other - back
        size = _common_start(a[at:], b[other:])
        if size:
            blocks.append((at, other, size))
        i, j = at + size, other + size
    return blocks


def passages(blocks: list[tuple[int, int, int]], least_words: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """(start, end, other start, other end, share of equal words) of the long and similar stretches of an alignment."""
    found, run = [], []
    for block in [*blocks, None]:
        if run and (block is None or max(block[0] - run[-1][0] - run[-1][2], block[1] - run[-1][1] - run[-1][2]) > LONGEST_BREAK):
            while run:  # drop short blocks at the ends until the stretch is similar enough
                (i, j, _), (x, y, size) = run[0], run[-1]
                equal, longest = sum(b[2] for b in run), max(x + size - i, y + size - j)
                if equal >= similarity * longest:
                    if x + size - i >= least_words:
                        found.append((i, x + size, j, y + size, equal / longest))
                    break
                run = run[1:] if run[0][2] < run[-1][2] else run[:-1]
            run = []
        if block:
            run.append(block)
    return found


def shared_passages(documents: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """(doc_id, start, end, first_doc_id, first_start, first_end, similarity) of passages that an earlier document has.

    Places count words from 0; ``end`` is exclusive.  A passage has at least
    ``least_words`` words, of which ``similarity`` are equal in order.  Each is
    reported against the documents with the smallest doc_id that have its
    seeds, which themselves stay free of it, and against earlier ones that share
    longer runs of it.  Null, blank and short texts share
    nothing, nor do rows without a doc_id or with the same one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = texts.mapInArrow(_seeds, "seed long, following long, doc_id long, place int")
    ordered = Window.partitionBy("seed").orderBy("following", "doc_id", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    repeated = (seeds.select("*", F.min(F.struct("doc_id", "place", "following")).over(ordered).alias("first"), F.max("doc_id").over(ordered).alias("last"))
                .where("first.doc_id < last").select("seed", "following", "doc_id", "place", *[F.col(f"first.{c}").alias(f"first_{c}") for c in ("following", "doc_id", "place")]))
    anchors = (repeated.mapInArrow(_anchors, "doc_id long, first_doc_id long, place int, other int").groupBy("doc_id", "first_doc_id")
               .agg(F.collect_set(F.struct("place", "other")).alias("anchors")).where(F.size("anchors") > 1))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, other, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "first_doc_id", "anchors"))):
                for chain in chain_anchors([(f["place"], f["other"]) for f in found]):
                    if len(chain) > 1:
                        low, high = [max(0, x - MARGIN) for x in chain[0]], [x + SEED_WORDS + MARGIN for x in chain[-1]]
                        rows.append((doc_id, other, low[0], high[0], low[1], high[1], np.array(chain, np.int32).tobytes()))
            types = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in enumerate(types)],
                                             names=["doc_id", "first_doc_id", "low", "high", "first_low", "first_high", "chain"])

    chains = settled(anchors.mapInArrow(chained, "doc_id long, first_doc_id long, low int, high int, first_low int, first_high int, chain binary"), "chains")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = batch["text"].fill_null("").dictionary_encode()  # a text comes once for each of its chains
            rows, words = np.argsort(texts.indices, kind="stable"), [b""] * batch.num_rows
            ends = np.cumsum(np.bincount(texts.indices, minlength=len(texts.dictionary)))
            low, high = (np.asarray(batch[c]) for c in ("_low", "_high"))
            for own, start, end in zip(_text_words(texts.dictionary), [0, *ends], ends):
                for row in rows[start:end]:
                    words[row] = own[low[row]:high[row]].tobytes()
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in [*keys, "own"]), pa.array(words, pa.binary())], names=[*keys, "own", "cut"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = []
            for r in batch.to_pylist():
                chain = np.frombuffer(r["chain"], np.int32).reshape(-1, 2) - [r["low"], r["first_low"]]
                blocks = align(np.frombuffer(r["words"], np.uint64), np.frombuffer(r["first_words"], np.uint64), [tuple(c) for c in chain.tolist()])
                rows += [(r["doc_id"], r["low"] + i, r["low"] + x, r["first_doc_id"], r["first_low"] + j, r["first_low"] + y, alike)
                         for i, x, j, y, alike in passages(blocks, least_words, similarity)]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in enumerate(types)], names=names)

    names = ["doc_id", "start", "end", "first_doc_id", "first_start", "first_end", "similarity"]
    keys = chains.columns
    # Both documents of a chain give the words around it, from one pass over the texts.
    sides = [chains.select(*keys, F.lit(own).alias("own"), F.col(doc).alias("_doc"), F.col(low).alias("_low"), F.col(high).alias("_high"))
             for own, doc, low, high in ((True, "doc_id", "low", "high"), (False, "first_doc_id", "first_low", "first_high"))]
    wanted = sides[0].unionByName(sides[1]).join(texts.toDF("_doc", "text"), "_doc").select(*keys, "own", "_low", "_high", "text")
    words = wanted.mapInArrow(cut, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chains.schema) + ", own boolean, cut binary")
    pairs = words.groupBy(*keys).agg(F.max(F.when(F.col("own"), F.col("cut"))).alias("words"),
                                     F.max(F.when(~F.col("own"), F.col("cut"))).alias("first_words"))
    return pairs.mapInArrow(aligned, "doc_id long, start int, end int, first_doc_id long, first_start int, first_end int, similarity double").distinct()


def cut_passages(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` without the words that ``found`` (doc_id, start, end) lists.

    White space before a cut stays, all other text is unchanged.  A document
    that loses its last word is dropped; one that had none is kept.
    """
    columns, listed = documents.columns, unused(documents, "spans")
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias(listed))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts, stays = batch["text"].to_pylist(), np.ones(batch.num_rows, bool)
            for row, spans in enumerate(batch[listed].to_pylist()):
                if not spans or texts[row] is None:
                    continue
                data, offsets = utf8(pa.array([texts[row]]))
                starts, ends, _ = word_spans(data, offsets)
                keep, left = np.ones(len(data), bool), np.ones(len(starts), bool)
                for span in spans:
                    low, high = span["start"], min(span["end"], len(starts))
                    if low < high:
                        keep[starts[low]:ends[high - 1]] = False
                        left[low:high] = False
                texts[row], stays[row] = data[keep].tobytes().decode(), left.any()
            out = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in columns]
            yield pa.RecordBatch.from_arrays(out, names=columns).filter(pa.array(stays))

    return documents.join(spans, "doc_id", "left").select(*columns, listed).mapInArrow(kept, documents.schema)
