"""Near-duplicate documents by an inverted join of MinHash signatures.

A signature has one minimum per coordinate.  Every distinct shingle set is
posted under its coordinate-value pairs; two sets similar enough agree in most
coordinates, so they meet under one of the rarer pairs of both.  Sets that
agree often enough are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwave.llm.components import connected_components
from siltwave.llm.steps import few_rows, settled
from siltwave.llm.textbytes import LOWER_CODES, mix, row_groups, shingles, span_hashes, utf8, word_spans

COORDINATES = 32
BLOCK_SETS = 200
COLUMNS = 1 << 13  # shingles that sets are compared by at a time
MISSED = 1e-6  # share of links at the threshold itself that a match threshold may miss
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def match_threshold(percent: int) -> int:
    """Most agreeing coordinates that sets of this similarity fall short of with a chance below ``MISSED``."""
    p, chance, least = percent / 100, 0.0, 0
    while chance + (now := math.comb(COORDINATES, least) * p ** least * (1 - p) ** (COORDINATES - least)) < MISSED:
        chance, least = chance + now, least + 1
    return max(1, least)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order."""
    data, offsets = utf8(column)
    for low, high in row_groups(offsets):
        part, rows = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        starts, ends, first = word_spans(part, rows)
        hashes = span_hashes(part, starts, ends, LOWER_CODES)
        for a, b in zip(first, first[1:]):
            yield np.unique(shingles(hashes[a:b], words))


def _set_id(found: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found))).astype(np.int64)[0])


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, signature); the last two are null for a text without words."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sizes, ids, signatures = [], [], []
            for found in shingle_sets(batch["text"], words):
                sizes.append(len(found))
                ids.append(_set_id(found) if len(found) else None)
                signatures.append((mix(found) * _FACTORS[:, None] >> np.uint64(32)).min(axis=1).astype(np.uint32).view(np.int32)
                                  if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(signatures, pa.list_(pa.int32()))],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "signature"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketched, "doc_id long, text_hash long, n_shingles long, set_id long, signature array<int>")


def _matches(a: str, b: str) -> Column:
    """Coordinates in which two signatures agree."""
    return sum((F.col(a)[i] == F.col(b)[i]).cast("int") for i in range(COORDINATES))


def _postings(sets: DataFrame, least: int) -> DataFrame:
    """(token, set_id, weight) of the pairs under which sets with ``least`` common ones must meet.

    A set's shared pairs are ordered from the rarest; all but the last
    ``least - 1`` suffice.  So a pair that very many texts have in common, such
    as one from a notice they all carry, is skipped unless a text has little else.
    """
    tokens = sets.select("set_id", F.posexplode("signature")).select(
        "set_id", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col") + F.lit(1 << 31)).alias("token"))
    shared = tokens.groupBy("token").count().where("count > 1")
    own = (tokens.join(shared, "token").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("own"))
           .where(F.size("own") >= least))
    weight = F.aggregate("own", F.lit(0).cast("long"), lambda total, x: total + x["count"])
    return own.select("set_id", weight.alias("weight"), F.slice("own", F.lit(1), F.size("own") - least + 1)["token"].alias("prefix"))


def common_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each of the left sets has in common with each of the right ones, as products of 0-1 matrices."""
    flat = [np.concatenate(sets) for sets in (left, right)]
    rows = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right)]
    both = np.intersect1d(*flat)
    found = np.zeros((len(left), len(right)), np.int64)
    if not len(both):
        return found
    places = []
    for side in (0, 1):
        at = np.minimum(np.searchsorted(both, flat[side]), len(both) - 1)
        kept = both[at] == flat[side]
        at, row = at[kept], rows[side][kept]
        order = np.argsort(at, kind="stable")
        places.append((at[order], row[order]))
    for start in range(0, len(both), COLUMNS):
        parts = []
        for sets, (at, row) in zip((left, right), places):
            low, high = np.searchsorted(at, [start, start + COLUMNS])
            parts.append(np.zeros((len(sets), min(COLUMNS, len(both) - start)), np.float32))
            parts[-1][row[low:high], at[low:high] - start] = 1
        found += (parts[0] @ parts[1].T).astype(np.int64)
    return found


def _alike(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    common = common_sizes(left, right)
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    return 100 * common >= percent * (sizes - common)


def _linked(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(members.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(members.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(confirmed, "a long, b long"))


def _blocks(sets: DataFrame, by: str, name: str) -> DataFrame:
    """Rows of about ``BLOCK_SETS`` sets with the same value of ``by``: their ids and shingles."""
    counts = sets.groupBy(by).agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    return (sets.join(counts, by).groupBy(by, F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block"))
            .agg(F.collect_list(F.struct("set_id", "shingles")).alias(name)).select(by, name))


def _linked_to_group(askers: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """A link (a, b) from each asker (set_id, shingles, component) to a member of that component, where there is one.

    Both sides meet in blocks, so no pair is ever a row.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for asking, members in zip(batch["asking"], batch["members"]):
                ids = [[s["set_id"].as_py() for s in side] for side in (asking, members)]
                alike = _alike(*([np.frombuffer(s["shingles"].as_buffer(), np.uint64) for s in side] for side in (asking, members)), percent)
                for row in np.flatnonzero(alike.any(axis=1)):
                    a.append(ids[0][row])
                    b.append(ids[1][alike[row].argmax()])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (_blocks(askers, "component", "asking").join(_blocks(groups, "component", "members"), "component")
            .select("asking", "members").mapInArrow(compared, "a long, b long"))


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links in a symmetric matrix as connect the same rows."""
    links, left = [], np.ones(len(alike), bool)
    for start in range(len(alike)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            row = reached.pop()
            new = np.flatnonzero(alike[row] & left)
            left[new] = False
            links += [(row, int(n)) for n in new]
            reached += new.tolist()
    return links


def _linked_among(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what similarity connects among the sets (set_id, top) with the same ``top``.

    Every two blocks of sets meet in one task, so no pair is ever a row.
    """
    blocks = sets.groupBy("top").agg(F.count("*").alias("sets")).where("sets > 1").select("top", F.ceil(F.col("sets") / BLOCK_SETS).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    met = (sets.join(blocks, "top").select("set_id", "top", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
           .select("set_id", "top", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def connected(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        links = np.array(spanning_links(_alike(found, found, percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return met.join(members, "set_id").groupBy("top", "low", "high").applyInArrow(connected, "a long, b long")


def _linkable(members: DataFrame, percent: int) -> DataFrame:
    """(set_id, size, shared) of the sets that could be linked with another, ``shared`` counting shingles that others have too."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [np.frombuffer(x.as_buffer(), np.int64) for x in part["shingles"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.asarray(part["set_id"]), [len(f) for f in found])), pa.array(np.concatenate(found))],
                    names=["set_id", "shingle"])

    alone = (members.mapInArrow(listed, "set_id long, shingle long").groupBy("shingle")
             .agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id")).where("sets = 1").groupBy("set_id").agg(F.count("*").alias("alone")))
    size = F.octet_length("shingles") / 8
    return (members.select("set_id", size.cast("long").alias("size")).join(alone, "set_id", "left")
            .withColumn("shared", F.col("size") - F.coalesce("alone", F.lit(0))).where(100 * F.col("shared") >= percent * F.col("size"))
            .select("set_id", "size", "shared"))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_hash) of every document.

    Two documents are linked if their sets of distinct ``words``-word shingles
    share at least ``percent`` per cent of their union; A to Z count as lower
    case, and a shorter text is one shingle.  component_id is the smallest
    doc_id that links lead to; ``kept`` marks it.  A null, empty or blank text
    has no shingles and is linked with nothing.  Rows that repeat a doc_id are
    returned as often; text_hash, Spark's xxhash64 of the text, tells them apart.

    Equal sets count once.  Under every coordinate-value pair, each set is
    first compared with the most typical one only, so a large group of near
    copies costs one comparison per member.  Afterwards only sets outside that
    one's component are compared with its members, block by block, and with
    each other.
    """
    least = match_threshold(percent)
    sketches = _sketches(documents, words).checkpoint()
    sets = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    prefixes = _postings(sets, least).join(sets, "set_id").checkpoint()

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = list(shingle_sets(batch["text"], words))
            ids = pa.array([_set_id(f) if len(f) else None for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array([f.tobytes() for f in found], pa.binary())], names=["set_id", "shingles"])

    needed = documents.select("doc_id", "text").join(prefixes.select("doc_id"), "doc_id", "left_semi")
    members = (needed.select("text").mapInArrow(with_shingles, "set_id long, shingles binary")
               .join(prefixes.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]).checkpoint())

    posted = prefixes.select("set_id", "weight", F.explode("prefix").alias("token"))
    typical = posted.groupBy("token").agg(F.max(F.struct("weight", "set_id")).alias("top"), F.count("*").alias("sets")).where("sets > 1")
    signature = prefixes.select("set_id", "signature")
    stars = (posted.join(typical, "token").where("set_id != top.set_id").select(F.col("set_id").alias("a"), F.col("top.set_id").alias("b")).distinct()
             .join(signature.toDF("a", "left"), "a").join(signature.toDF("b", "right"), "b")
             .where(_matches("left", "right") >= least).select("a", "b").checkpoint())
    links = _linked(stars, members, percent).checkpoint()

    # What is still apart: sets outside the component that the typical one is in.
    # A set with too many shingles of its own cannot be linked with any.
    component = connected_components(links).withColumnRenamed("node", "set_id")
    placed = (prefixes.join(_linkable(members, percent), "set_id").join(component, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id"))
              .select("set_id", "component", F.explode("prefix").alias("token")))
    leading = typical.select("token", F.col("top.set_id").alias("set_id")).join(component, "set_id", "left").select(
        "token", F.col("set_id").alias("top"), F.coalesce("component", "set_id").alias("leading"))
    placed = placed.join(leading, "token").where("component != leading").select("set_id", "top", "leading").distinct().checkpoint()
    whole = members.join(component, "set_id").select("set_id", "shingles", "component")
    askers = placed.select("set_id", F.col("leading").alias("component")).distinct().join(members, "set_id")
    to_leading = _linked_to_group(askers, whole.unionByName(
        members.join(component, "set_id", "left_anti").withColumn("component", F.col("set_id"))), percent)

    # Sets that are apart from the same typical one may be linked with each other.
    more = to_leading.unionByName(_linked_among(placed.select("set_id", "top"), members, percent))

    # Groups and copies may be large: what is joined with them is written first, so that Spark can split them.
    component = settled(connected_components(links.unionByName(more)).withColumnRenamed("node", "set_id").join(sets.select("set_id", "doc_id"), "set_id"), "components")
    smallest = settled(component.groupBy("component").agg(F.min("doc_id").alias("smallest")), "smallest")
    linked = settled(component.join(smallest, "component").select("set_id", "smallest"), "linked")
    copied = sketches.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("set_id is not null and copies > 1")
    copied = settled(copied.select("set_id", "first"), "copied")
    component_id = F.coalesce("smallest", "first", "doc_id")
    return (sketches.join(linked, "set_id", "left").join(copied, "set_id", "left").withColumn("component_id", component_id)
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "text_hash"))
