"""Nearest-vector searches over tables of embeddings.

Both searches take a table of (id, vector) rows and a condition that picks the
query rows, and compare packed blocks of vectors with matrix products inside
Spark tasks.  Only packed blocks and short top lists are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltwave.llm.hilbert import hilbert_keys

BLOCK_ROWS = 2048
CURVES = 4
PROJECTED_DIMS = 8
REACH = 0.2

_TOP_SCHEMA = "query_id long, vec_id long, score {}, part int"


def usable_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows whose vector has only finite components.

    Null ids, null or empty vectors and vectors that hold a null, NaN or
    infinite component are left out.
    """
    values = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return values.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _runs(batches: Iterator[pa.RecordBatch], by: list[str], rows: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of up to ``rows`` rows with equal ``by`` columns."""
    held: list[pa.RecordBatch] = []
    count, key = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [np.asarray(batch[c]) for c in by]
        changed = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1 if by else []
        for low, high in zip([0, *changed], [*changed, batch.num_rows]):
            now = tuple(k[low] for k in keys)
            if held and now != key:
                yield pa.Table.from_batches(held)
                held, count = [], 0
            key = now
            while low < high:
                take = min(high - low, rows - count)
                held.append(batch.slice(low, take))
                low, count = low + take, count + take
                if count == rows:
                    yield pa.Table.from_batches(held)
                    held, count = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _top_rows(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int, slack: float, exact) -> tuple:
    """Each query's k best columns of a score tile; ties go to the smaller id.

    ``slack`` widens the cut for rounded scores; ``exact`` then gives the final
    scores of the rows kept.
    """
    own = queries[:, None] == ids[None, :]
    scores[own] = -np.inf
    cut = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    row, col = np.nonzero((scores >= cut[:, None] - slack) & ~own)
    final = exact(row, col, scores)
    order = np.lexsort((ids[col], -final, row))
    row, col, final = row[order], col[order], final[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    best = place < k
    return queries[row[best]], ids[col[best]], final[best]


def _merged(tops: DataFrame, k: int) -> DataFrame:
    """Merge top lists in a tree: within groups of tiles, then over all of a query's groups."""
    order = [F.col("score").desc(), F.col("vec_id")]
    groups = Window.partitionBy("query_id", "part").orderBy(*order)
    whole = Window.partitionBy("query_id").orderBy(*order)
    return (tops.withColumn("place", F.row_number().over(groups)).where(F.col("place") <= k)
            .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def exact_top_k(df: DataFrame, is_query: Column, k: int, scale: int = 1024,
                vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k rows with the largest integer inner product.

    Components become ``floor(scale * x)``.  Packed tiles of query rows meet
    packed shards of all rows; a tile's matrix product is cut to k rows per
    query at once and the lists are merged in a tree.  The number of products
    is queries times rows, as any exact search without an index needs.

    Vectors that are null, empty or hold null or non-finite components take no
    part; vectors of another length than the query's are not compared with it.
    A row is never its own neighbour; repeated ids are left out with it.  Ties
    go to the smaller id.  An empty table gives an empty result.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, ["size"], BLOCK_ROWS):
            table = table.sort_by("vec_id").combine_chunks()
            cells = np.floor(_matrix(table["vector"].chunk(0)) * scale)
            ids = np.asarray(table["vec_id"]).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "size": pa.array([cells.shape[1]], pa.int32()), "part": pa.array([int(ids[0] % 64)], pa.int32()),
                "ids": pa.array([ids.tobytes()], pa.binary()), "cells": pa.array([cells.tobytes()], pa.binary())})

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                left, right = (np.frombuffer(row[c]).reshape(-1, row["size"]) for c in ("query_cells", "cells"))
                if np.abs(left).max() * np.abs(right).max() * row["size"] < 2.0 ** 53:
                    scores = left @ right.T  # whole numbers this small are exact in doubles
                else:
                    scores = (left.astype(np.int64) @ right.T.astype(np.int64))
                top = _top_rows(queries, ids, scores.astype(object) if scores.dtype == np.int64 and np.abs(scores).max() > 2 ** 53
                                else scores.astype(np.float64), k, 0, lambda r, c, s: s[r, c])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(top[0]), pa.array(top[1]), pa.array(top[2].astype(np.int64)),
                     pa.array(np.full(len(top[0]), row["part"], np.int32))], names=["query_id", "vec_id", "score", "part"])

    # A row that comes twice would take two of the k places, and a query that does, half of its own.
    vectors = usable_vectors(df, vec_id, vector).distinct().withColumn("size", F.size("vector"))
    schema = "size int, part int, ids binary, cells binary"
    shards = vectors.sortWithinPartitions("size").mapInArrow(packed, schema)
    queries = df.where(is_query)
    queries = usable_vectors(queries, vec_id, vector).distinct().withColumn("size", F.size("vector"))
    # Fewer, fuller tiles: the query rows are a small part of every input split.
    slots = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (queries.repartition("size", F.pmod(F.xxhash64("vec_id"), F.lit(slots))).sortWithinPartitions("size")
             .mapInArrow(packed, schema)
             .select("size", F.col("ids").alias("query_ids"), F.col("cells").alias("query_cells")).checkpoint())
    # Every tile goes to every slot; a shard of rows goes to one slot.
    pairs = (shards.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
             .join(tiles.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")))), ["size", "slot"]))
    return _merged(pairs.mapInArrow(multiplied, _TOP_SCHEMA.format("long")), k)


def curve_neighbours(df: DataFrame, is_query: Column, k: int, curves: int = CURVES, reach: float = REACH,
                     vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k nearest rows by cosine among its neighbours on Hilbert curves.

    Every curve orders all vectors by the Hilbert key of a random projection,
    shifted by a random offset.  The order is range-partitioned and cut into
    blocks; a query is compared with the blocks within ``reach`` (a share of
    the table) on either side of its own, at least one.  The curves' lists are
    merged and ranked by the cosine of the original vectors in double
    precision.  ``reach`` sets recall against work: clustered vectors need a
    small share, nearly isotropic ones a large one.

    Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do those of a length other than the commonest.  Equal
    vectors are indexed k + 1 times at most, by smallest id: no query can list
    more of them.  Ties go to the smaller id; a row is never its own neighbour.
    """
    spark = df.sparkSession
    vectors = usable_vectors(df, vec_id, vector).where(F.exists("vector", lambda x: x != 0))
    queries = usable_vectors(df.where(is_query), vec_id, vector).select("vec_id").distinct().withColumn("asks", F.lit(True))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    indexed = (vectors.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
               .select("vec_id", "vector", F.lit(False).alias("asks")))
    asking = vectors.join(queries, "vec_id").distinct().select("vec_id", "vector", "asks")
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = sizes["size"]
    projected = min(PROJECTED_DIMS, dims)
    bits = min(8, 63 // projected)
    draws = np.random.default_rng(11)
    planes = [np.linalg.qr(draws.normal(size=(dims, projected)))[0] for _ in range(curves)]
    shifts = draws.random((curves, projected)) / (1 << (bits // 2))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _matrix(batch["vector"])
            units = units / np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            for curve, (plane, shift) in enumerate(zip(planes, shifts)):
                # The projected components of unit vectors are close to normal;
                # a logistic squeeze spreads them over the grid.
                spread = 1 / (1 + np.exp(-1.7 * np.sqrt(dims) * (units @ plane)))
                cells = np.clip((spread + shift) / (1 + shift) * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(units), curve, np.int32)), pa.array(hilbert_keys(cells, bits)),
                     *batch.select(["vec_id", "vector", "asks"]).columns], names=["curve", "key", "vec_id", "vector", "asks"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, ["curve"], BLOCK_ROWS):
            table = table.combine_chunks()
            values, ids = _matrix(table["vector"].chunk(0)), np.asarray(table["vec_id"]).astype(np.int64)
            asks = np.asarray(table["asks"]).astype(bool)
            yield pa.RecordBatch.from_pydict({
                "curve": pa.array([table["curve"][0].as_py()], pa.int32()),
                "key": pa.array([table["key"][0].as_py()], pa.int64()), "first": pa.array([int(ids[0])], pa.int64()),
                "ids": pa.array([ids[~asks].tobytes()], pa.binary()), "cells": pa.array([values[~asks].tobytes()], pa.binary()),
                "query_ids": pa.array([ids[asks].tobytes()], pa.binary()), "query_cells": pa.array([values[asks].tobytes()], pa.binary())})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                left, right = (np.frombuffer(row[c]).reshape(-1, dims) for c in ("query_cells", "cells"))
                # Scaling by the largest component keeps squares within range.
                left, right = (m / np.abs(m).max(axis=1, keepdims=True) for m in (left, right))
                left, right = (m / np.sqrt((m * m).sum(axis=1, keepdims=True)) for m in (left, right))
                top = _top_rows(asked, ids, left @ right.T, k, 1e-12, lambda r, c, s: (left[r] * right[c]).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, top), pa.array(np.full(len(top[0]), row["curve"], np.int32))],
                    names=["query_id", "vec_id", "score", "part"])

    points = indexed.unionByName(asking).where(F.size("vector") == dims)
    order = ["curve", "key", "vec_id", "asks"]
    blocks = (points.mapInArrow(keyed, "curve int, key long, vec_id long, vector array<double>, asks boolean")
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(packed, "curve int, key long, first long, ids binary, cells binary, query_ids binary, query_cells binary")
              .checkpoint())
    # Blocks are numbered along each curve by their first keys alone.
    along = Window.partitionBy("curve").orderBy("key", "first", F.col("half"))
    numbers = (blocks.select("curve", "key", "first", F.xxhash64("ids", "query_ids").alias("half"))
               .withColumn("block", F.row_number().over(along)).withColumn("blocks", F.count("*").over(Window.partitionBy("curve"))))
    numbered = blocks.withColumn("half", F.xxhash64("ids", "query_ids")).join(numbers, ["curve", "key", "first", "half"])
    side = F.greatest(F.lit(1), F.ceil(F.col("blocks") * reach)).cast("int")
    asked = (numbered.where(F.length("query_ids") > 0)
             .select("curve", "query_ids", "query_cells", F.explode(F.sequence(F.col("block") - side, F.col("block") + side)).alias("block")))
    shards = numbered.where(F.length("ids") > 0).select("curve", "block", "ids", "cells")
    found = asked.join(shards, ["curve", "block"]).mapInArrow(compared, _TOP_SCHEMA.format("double"))
    return _merged(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.min("part").alias("part")), k)
