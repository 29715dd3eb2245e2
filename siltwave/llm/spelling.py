"""Groups of spelling variants: rare words that are one edit away from a much commoner one.

The vocabulary is a sorted list.  Words next to each other share a prefix, and
so do whole ranges of the list; a row of the edit matrix is computed once for
each prefix, kept to the three cells that one edit can reach, and a range is
skipped as soon as its prefix is more than one edit away.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.llm.chunks import gather

RUNS = re.compile("[a-zÀ-ÿ]+")
MOST_COUNTED = 500_000  # distinct words that a task counts before it hands them on
RANGE_WORDS, RANGES = 5_000, 2_000  # a range of the sorted list has at most so many words, or this share of all
QUERIES = 10_000  # words compared with a range at a time


def count_words(documents: DataFrame, least_characters: int = 6) -> DataFrame:
    """(word, n) of all runs of A to Z and U+00C0 to U+00FF in whole texts, A to Z as lower case.

    A null text has no words, and shorter ones than ``least_characters`` are left out.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            words = [w for w in found if len(w) >= least_characters]
            batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch["text"].drop_null().cast(pa.binary()):
                found.update(RUNS.findall(text.as_py().lower().decode()))  # bytes know no case beyond A to Z
                if len(found) > MOST_COUNTED:
                    yield taken()
        yield taken()

    return documents.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Words:
    """Words as code points that can be read column by column; 0 stands beyond the end."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.points = np.append(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.uint32(0))

    def at(self, rows: np.ndarray, place: int) -> np.ndarray:
        inside = (self.lengths[rows] > place) & (place >= 0)
        return np.where(inside, self.points[np.where(inside, self.starts[rows] + place, -1)], 0)


def scan(queries: list[str], words: list[str], firm: np.ndarray, prefixes: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) that are exactly one edit apart, as places in both lists.

    ``words`` are distinct and sorted.  The first ``firm`` code points of each
    query must be equal in both.  With ``prefixes``, ``words`` are prefixes, and
    the pairs are those in which the prefix can still lead to such a word, or to
    the query itself.
    """
    asked, listed = _Words(queries), _Words(words)
    every, found = np.arange(len(words)), []
    opens = np.ones(len(words), bool)  # words that begin a range with a prefix of its own
    opens[1:] = False
    query = np.arange(len(queries))
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(words))
    # Edits between the prefix and as many code points of the query, one fewer and one more; 2 stands for all above 1.
    row = np.tile(np.array([[2], [0], [1]], np.int8), len(queries))
    depth = 0
    while len(query) and len(words):
        ended = listed.lengths[low] == depth
        if prefixes:
            done = ended
        else:
            beyond = asked.lengths[query] - depth + 1
            done = ended & (beyond >= 0) & (beyond <= 2)
            done[done] = row[beyond[done], np.flatnonzero(done)] == 1
        found.append((query[done], low[done]))

        column = listed.at(every, depth)
        opens[1:] |= column[1:] != column[:-1]
        edges = np.append(np.flatnonzero(opens), len(words))
        first = np.searchsorted(edges, low) + ended
        children = np.searchsorted(edges, high) - first
        parent = np.repeat(np.arange(len(query)), children)
        at = gather(np.arange(len(edges)), first, children)
        query, low, high, before = query[parent], edges[at], edges[at + 1], row[:, parent]

        point = column[low]
        near = [asked.at(query, depth + shift) for shift in (-1, 0, 1)]
        row = np.empty_like(before)
        row[0] = np.minimum(before[0] + (near[0] != point), before[1] + 1)
        row[1] = np.minimum(np.minimum(before[1] + (near[1] != point), before[2] + 1), row[0] + 1)
        row[2] = np.minimum(before[2] + (near[2] != point), row[1] + 1)
        for shift in range(3):
            row[shift][asked.lengths[query] < depth + shift] = 2
        stays = (row.min(axis=0) <= 1) & ((firm[query] <= depth) | (near[1] == point))
        query, low, high, row = query[stays], low[stays], high[stays], np.minimum(row[:, stays], 2)
        depth += 1
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def _firm(words: list[str], backward: bool) -> np.ndarray:
    """Code points that one edit leaves equal at the start of a word, or else at its end."""
    rest = np.array([len(w) for w in words], np.int64) - 1
    return rest - rest // 2 if backward else rest // 2


def _large_prefixes(words: DataFrame, most: int) -> set[str]:
    """Prefixes that more than ``most`` words have: for each length no more than the words hold ``most``."""
    found, depth, step = set(), 0, 3
    while True:
        place = F.explode(F.sequence(F.lit(depth + 1), F.lit(depth + step))).alias("place")
        prefixes = words.where(F.length("key") > depth).select("key", place).where(F.length("key") >= F.col("place"))
        rows = prefixes.groupBy(F.expr("substring(key, 1, place)").alias("prefix")).count().where(F.col("count") > most).collect()
        found |= {r.prefix for r in rows}
        if not any(len(r.prefix) == depth + step for r in rows):
            return found
        depth += step


def _near(vocabulary: DataFrame, most: int, backward: bool) -> DataFrame:
    """(word, near, near_n) of the pairs whose edit lies in the second half, or ``backward`` in the first.

    The sorted list is cut at prefixes into ranges of at most ``most`` words.
    Every word visits the ranges whose prefix it is within one edit of.
    """
    words = vocabulary.select((F.reverse("word") if backward else F.col("word")).alias("key"), "n")
    large = _large_prefixes(words, most)

    def range_of(word: str) -> str:
        return next((word[:n] for n in range(1, len(word)) if word[:n] not in large), word)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(range_of, batch["key"].to_pylist()), pa.string()), batch["key"], batch["n"]],
                                             names=["range", "key", "n"])

    listed = words.mapInArrow(placed, "range string, key string, n long")
    ranges = sorted(r.range for r in listed.select("range").distinct().collect())  # one for each letter after a large prefix

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES):
                keys = batch["key"].slice(at, QUERIES)
                query, to = scan(keys.to_pylist(), ranges, _firm(keys.to_pylist(), backward), prefixes=True)
                yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.string()).take(pa.array(to)), keys.take(pa.array(query))], names=["range", "key"])

    def compared(asking: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("key")
        names, out = members["key"].to_pylist(), []
        for at in range(0, len(asking), QUERIES):
            keys = asking["key"].slice(at, QUERIES)
            query, near = scan(keys.to_pylist(), names, _firm(keys.to_pylist(), backward))
            out.append(pa.table([keys.take(pa.array(query)), members["key"].take(pa.array(near)), members["n"].take(pa.array(near))],
                                names=["word", "near", "near_n"]))
        return pa.concat_tables(out) if out else members.select(["key", "key", "n"]).slice(0, 0).rename_columns(["word", "near", "near_n"])

    pairs = words.select("key").mapInArrow(sent, "range string, key string").groupBy("range").cogroup(listed.groupBy("range")).applyInArrow(
        compared, "word string, near string, near_n long")
    if not backward:
        return pairs
    forward = F.expr("substring(word, 1, (length(word) - 1) div 2) = substring(near, 1, (length(word) - 1) div 2)")
    return pairs.select(F.reverse("word").alias("word"), F.reverse("near").alias("near"), "near_n").where(~forward)


def spelling_variants(counts: DataFrame, least: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the words (word, n) that occur ``least`` times or more.

    Two words are near if inserting, deleting or replacing one code point
    turns one into the other; n_near counts them.  ``form`` is the commonest
    near word, the first in code-point order of equals, if it is at least
    ``ratio`` (2 or more) times as common as the word, else null, and ``root``
    is where following forms ends.  Words have two code points or more; an
    empty table gives no rows.
    """
    vocabulary = counts.where((F.col("n") >= least) & (F.length("word") > 1)).select("word", "n").checkpoint()
    size, commonest = vocabulary.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    most = max(RANGE_WORDS, size // RANGES)
    near = _near(vocabulary, most, False).unionByName(_near(vocabulary, most, True)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    formed = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()

    # Every step multiplies the count, which bounds a chain's length; each join doubles the steps taken.
    roots, steps, reach = formed.where("form is not null").select("word", F.col("form").alias("root")), 1, least
    while reach * ratio ** (steps + 1) <= commonest:
        onward = roots.toDF("root", "next")
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        steps *= 2
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
