"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows are leaves.  Each group of rows has a binary hash tree, and the trees'
roots have one above them.  The trees are stored as records that lead from a
digest to the digests up to BITS levels below it, so a tree over any number of
rows is built, and descended again, in a few steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltwave.operators.scan import ordered_scan
from siltwave.sources.workspace import new_folder

BITS = 8  # levels of a record; a leaf's rank has one digit of so many bits for each record on its path
PATH = "array<struct<before:string,after:string>>"


def content_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values, each preceded by its length in bytes; a null is a dash."""
    def field(column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path of its siblings."""
    return F.aggregate(path, leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def _levels(children: list[str], levels: int) -> list[list[str]]:
    """The nodes of every level from ``children`` up; the last node of a level may stand alone."""
    found = [children]
    for _ in range(levels):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[n:n + 2]).encode()).hexdigest() for n in range(0, len(below), 2)])
    return found


def _siblings(children: list[str], levels: int, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What stands before and after the path to each selected child, from the top level down."""
    before, after = (np.zeros((len(selected), levels), "S64") for _ in range(2))
    for height, nodes in enumerate(_levels(children, levels)[:levels]):
        nodes = np.array([*nodes, "", ""], "S64")  # a node without a sibling has an empty one
        own = selected >> height
        other, right = nodes[np.minimum(own ^ 1, len(nodes) - 1)], own & 1 == 1
        before[right, levels - 1 - height], after[~right, levels - 1 - height] = other[right], other[~right]
    return before, after


def _paths(above: pa.Scalar, before: np.ndarray, after: np.ndarray) -> pa.Array:
    """Each row's siblings, after those that its whole record has in common."""
    rows, sides = len(before), []
    for name, own in (("before", before), ("after", after)):
        common = np.array([level[name] for level in above.as_py()], "S64")
        sides.append(pa.array(np.hstack([np.tile(common, (rows, 1)), own]).ravel()).cast(pa.string()))
    offsets = np.arange(rows + 1, dtype=np.int32) * (len(sides[0]) // max(rows, 1))
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(sides, ["before", "after"]))


def _record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [_levels(children, levels)[-1][0] for children, levels in zip(batch["children"].to_pylist(), batch["levels"].to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], names=[*batch.schema.names, "digest"])


def _build(nodes: DataFrame, height: int, folder: str) -> DataFrame:
    """Write the records of all trees and return each tree's root (tree, digest).

    nodes: (tree, place, left, digest), ``left`` being the levels above; ``height`` is the greatest of them.
    """
    spark, roots = nodes.sparkSession, []
    for step in range(max(1, -(-height // BITS))):
        levels = F.least("left", F.lit(BITS))
        (nodes.groupBy("tree", F.shiftright("place", BITS).alias("place"), levels.alias("levels"), (F.col("left") - levels).alias("left"))
         .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda node: node["digest"]).alias("children"))
         .mapInArrow(_record, "tree long, place long, levels int, left int, children array<string>, digest string")
         .write.parquet(f"{folder}/step={step}"))
        written = spark.read.parquet(f"{folder}/step={step}")
        roots.append(written.where("left = 0").select("tree", "digest"))
        nodes = written.where("left > 0").select("tree", "place", "left", "digest")
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return every


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All children of each node, with the siblings that the way to them leaves out."""
    for batch in batches:
        for row, children in enumerate(batch["children"].to_pylist()):
            levels, place, left = (batch[c][row].as_py() for c in ("levels", "place", "left"))
            at = np.arange(len(children))
            same = [pa.array([batch[c][row].as_py()] * len(at), batch[c].type) for c in ("tree", "subroot")]
            yield pa.RecordBatch.from_arrays(
                [same[0], pa.array((place << levels) + at), pa.array(np.full(len(at), left - levels, np.int32)), pa.array(children), same[1],
                 _paths(batch["path"][row], *_siblings(children, levels, at))],
                names=["tree", "place", "left", "digest", "subroot", "path"])


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole path of each requested leaf below the given nodes."""
    for batch in batches:
        for row, children in enumerate(batch["children"].to_pylist()):
            leaves = batch["leaves"][row].values
            paths = _paths(batch["path"][row], *_siblings(children, batch["levels"][row].as_py(), np.asarray(leaves.field("digit"))))
            subroot = pa.array([batch["subroot"][row].as_py()] * len(leaves), pa.string())
            yield pa.RecordBatch.from_arrays([*(leaves.field(c) for c in ("doc_id", "leaf", "claim")), subroot, paths],
                                             names=["doc_id", "leaf", "claim", "subroot", "path"])


def _height(count: str) -> Column:
    """Levels above so many leaves."""
    return F.when(F.col(count) > 1, F.length(F.bin(F.col(count) - 1))).otherwise(0).cast("int")


def inclusion_proofs(leaves: DataFrame) -> DataFrame:
    """(doc_id, leaf, claim, subroot, root, path) of every row of ``leaves`` (doc_id, lang, leaf, claim).

    The leaves of a lang, null included, ascend by doc_id, equal ones by leaf;
    pairs of nodes are hashed level by level up to the lang's ``subroot``, and
    the subroots, ordered by lang, likewise to ``root``.  ``path`` holds what
    stands before and after a leaf's ancestors on each level, leaf first, so
    ``fold(leaf, path)`` is the root.  ``claim`` is returned as it is: the
    digest that someone holds for the row and wants checked.  Repeated rows
    are leaves of their own; an empty table gives no rows.
    """
    spark, folder = leaves.sparkSession, new_folder(leaves.sparkSession, "manifest")
    ranked = ordered_scan(leaves.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "leaf", "claim", F.lit(1).alias("one")),
                          ["lang", "doc_id", "leaf"], [("rank", "one", "sum_before")])
    ranked.drop("one").write.parquet(f"{folder}/ranked")
    ranked = spark.read.parquet(f"{folder}/ranked")
    trees = ranked.groupBy("lang").agg(F.min("rank").alias("first"), F.count("*").alias("leaves"), F.lit(1).alias("one"))
    # Written: while the trees are few, Spark then joins them without moving the leaves.
    ordered_scan(trees, ["lang"], [("tree", "one", "sum_before")]).drop("one").withColumn("left", _height("leaves")).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    count, height = trees.agg(F.count("*"), F.coalesce(F.max("left"), F.lit(0))).first()
    leaves = ranked.join(trees.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "tree", (F.col("rank") - F.col("first")).alias("place"), "left", "doc_id", "leaf", "claim")

    subroots = _build(leaves.select("tree", "place", "left", F.col("leaf").alias("digest")), height, f"{folder}/records/trees")
    above = max(count - 1, 0).bit_length()
    top = _build(subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(above).alias("left"), "digest"),
                 above, f"{folder}/records/top").first()
    root = top["digest"] if top else None

    def records(part: str) -> DataFrame:
        # Equal content has one digest and one record, wherever it stands.
        return spark.read.parquet(f"{folder}/records/{part}").select("digest", "levels", "children").dropDuplicates(["digest"])

    nodes = "tree long, place long, left int, digest string, subroot string, path " + PATH
    frontier = spark.createDataFrame([(-1, 0, above, root, None, [])] if top else [], nodes)
    for _ in range(max(1, -(-above // BITS))):
        frontier = frontier.join(records("top"), "digest").mapInArrow(_descend, nodes)
    frontier = frontier.select(F.col("place").alias("tree"), "digest", "path").join(trees.select("tree", "left"), "tree").select(
        "tree", F.lit(0).cast("long").alias("place"), "left", "digest", F.col("digest").alias("subroot"), "path")
    for _ in range(max(0, -(-height // BITS) - 1)):
        frontier = frontier.where(F.col("left") > BITS).join(records("trees"), "digest").mapInArrow(_descend, nodes).unionByName(
            frontier.where(F.col("left") <= BITS)).checkpoint()
    requests = leaves.groupBy("tree", F.shiftright("place", BITS).alias("place")).agg(
        F.collect_list(F.struct(F.col("place").bitwiseAND((1 << BITS) - 1).alias("digit"), "doc_id", "leaf", "claim")).alias("leaves"))
    proofs = frontier.join(requests, ["tree", "place"]).join(records("trees"), "digest").mapInArrow(
        _prove, f"doc_id long, leaf string, claim string, subroot string, path {PATH}")
    return proofs.select("doc_id", "leaf", "claim", "subroot", F.lit(root).alias("root"), F.reverse("path").alias("path"))


def check_claims(proofs: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of the rows of inclusion_proofs.

    A claim is verified if it leads to the root along the row's path.
    proof_sha256 is the digest of the siblings on that path, leaf first.
    """
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    folded = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           fold(F.col("claim"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
