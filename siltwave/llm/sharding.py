"""Balanced shards of a document table by k-d tree partitioning.

The tree splits the documents' metadata space.  Each node is cut across its
widest dimension at the point that divides its bytes in the right proportion,
until a leaf holds one shard's bytes.  Cut points are weighted medians found by
narrowing a histogram; every pass is one grouped aggregate over all rows, and
the driver sees a bounded number of bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ("length", "source", "lang", "first")
VALUE_BITS, TIE_BITS, STEP_BITS = 20, 28, 12
BUCKET_ROWS = 50_000


def _groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: its bytes over all copies and its coordinates from 0 to 1."""
    groups = docs.groupBy("digest", "text_crc32", "size").agg(
        F.sum("size").alias("weight"), F.min("source").alias("source"), F.min("lang").alias("lang"), F.min("doc_id").alias("first"))
    spread = groups.agg(F.min("first").alias("low"), F.max("first").alias("high"), F.max("size").alias("longest")).first()
    low, high = spread["low"] or 0, spread["high"] or 0
    places = {
        "length": F.log(F.col("size")) / F.log(F.lit(max(2, spread["longest"] or 2))),
        "first": F.coalesce((F.col("first") - low) / F.lit(float(max(1, high - low))), F.lit(0.0)),
        **{c: F.crc32(F.coalesce(c, F.lit(""))) / F.lit(2.0 ** 32) for c in ("source", "lang")},
    }
    # A key orders by the coordinate first and by the text's digest among ties,
    # so a cut can pass between any two texts.
    tie = F.pmod("digest", F.lit(1 << TIE_BITS))
    steps = (1 << VALUE_BITS) - 1
    return groups.select("digest", "text_crc32", "size", "weight", *[
        (F.floor(places[d] * steps) * F.lit(1 << TIE_BITS) + tie).alias(d) for d in DIMENSIONS])


def _cuts(rows: DataFrame, wanted: dict[int, tuple[str, float]]) -> dict[int, int]:
    """For each node, the key of its dimension below which the wanted bytes lie."""
    shift = VALUE_BITS + TIE_BITS
    state = {node: (0, 0.0) for node in wanted}  # start of the open range, bytes before it
    key = _by_node({node: F.col(d) for node, (d, _) in wanted.items()})
    while shift > 0:
        shift = max(0, shift - STEP_BITS)
        width = 1 << (shift + STEP_BITS)
        start = _by_node({node: F.lit(low) for node, (low, _) in state.items()})
        inside = rows.where(F.col("node").isin(list(wanted))).withColumn("at", key - start).where((F.col("at") >= 0) & (F.col("at") < width))
        bins = inside.groupBy("node", F.shiftright("at", shift).alias("bin")).agg(F.sum("weight").alias("weight")).collect()
        for node, (low, before) in state.items():
            for b in sorted((b for b in bins if b["node"] == node), key=lambda b: b["bin"]):
                last, after = low + (b["bin"] << shift), before + b["weight"]
                if after >= wanted[node][1]:
                    break
                before = after
            else:
                continue
            # At the finest step, cut on the nearer side of the text that crosses.
            nearer = shift == 0 and after - wanted[node][1] < wanted[node][1] - before
            state[node] = (last + 1 if nearer else last, before)
    return {node: low for node, (low, _) in state.items()}


def _by_node(values: dict[int, Column]) -> Column:
    choice = F.lit(None).cast("long")
    for node, value in values.items():
        choice = F.when(F.col("node") == node, value).otherwise(choice)
    return choice


def kd_tree_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document, the shards near equal in bytes.

    ``size`` is the text's UTF-8 length plus one; a null text is empty.  All
    copies of a text share a shard.  Only a text whose copies together exceed
    a shard's bytes makes its shard larger than the others.  Null metadata
    counts as empty.  ``slot`` numbers a shard's rows from 0 without gaps;
    repeated rows get slots of their own.  With fewer distinct texts than
    shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("digest")).checkpoint()
    groups = _groups(rows).withColumn("node", F.lit(0)).checkpoint()
    holds, free = {0: shards}, 1
    while any(n > 1 for n in holds.values()):
        extent = [F.max(d) - F.min(d) for d in DIMENSIONS]
        nodes = groups.groupBy("node").agg(
            F.sum("weight").alias("weight"), *[e.alias(d) for e, d in zip(extent, DIMENSIONS)]).collect()
        splits = {n["node"]: (max(DIMENSIONS, key=lambda d: n[d]), n["weight"] * (holds[n["node"]] // 2) / holds[n["node"]])
                  for n in nodes if holds[n["node"]] > 1}
        cuts = _cuts(groups, splits)
        moves = F.col("node")
        for node in [n for n, count in holds.items() if count > 1]:
            left = holds[node] // 2
            holds[free], holds[node] = holds[node] - left, left
            if node in cuts:
                moves = F.when((F.col("node") == node) & (F.col(splits[node][0]) >= cuts[node]), free).otherwise(moves)
            free += 1
        groups = groups.withColumn("node", moves).checkpoint()
    placed = rows.join(groups.select("digest", "text_crc32", "size", F.col("node").cast("int").alias("shard")),
                       ["digest", "text_crc32", "size"])
    # Slots are numbered inside buckets of a shard and shifted by the buckets before.
    buckets = max(1, rows.count() // (shards * BUCKET_ROWS))
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "bucket").count()
              .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "digest")
    return (placed.withColumn("place", F.row_number().over(inside)).join(starts, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))
