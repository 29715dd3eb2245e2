"""Lines that many documents carry, such as menus, notices and footers, found and taken out of all of them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.sources.workspace import new_folder

BLANKS = " \t\n\x0b\x0c\r"


def line_keys(lines: pa.Array) -> pa.Array:
    """What makes lines the same: white space at both ends and the case of A to Z do not count."""
    return pc.ascii_lower(pc.ascii_trim(lines, BLANKS))


def _keyed(least_characters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, text_digest, place, key): a row for each line, the key as half of its SHA-256."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pc.split_pattern(batch["text"], "\n")
            first, keys = np.asarray(lines.offsets), line_keys(lines.flatten())
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            long = np.flatnonzero(np.asarray(pc.utf8_length(keys)) >= least_characters)
            place, owner = (long - (first - first[0])[owner[long]]).astype(np.int32), pa.array(owner[long])
            digests = [hashlib.sha256(k).digest()[:16] for k in keys.cast(pa.binary()).take(pa.array(long)).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(owner), batch["text_digest"].take(owner), pa.array(place), pa.array(digests, pa.binary())],
                                             names=["doc_id", "text_digest", "place", "key"])

    return keyed


def drop_repeated_lines(documents: DataFrame, least_documents: int = 10, least_characters: int = 1) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): every document without the lines that many documents have.

    A line goes if its key has ``least_characters`` code points or more and
    ``least_documents`` different doc_ids have it; rows without a doc_id count
    as one.  The others stay as they were, in order, and n_lines counts the
    lines before.  A null or empty text is one empty line.  Repeated rows are
    all returned, and other columns are not read.

    Only digests of lines and the places of dropped ones are shuffled.  The
    repeated keys and the places are written first, so that Spark knows their
    size: it broadcasts them while they are small, and splits a key that a
    large share of all lines has once they are not.
    """
    spark, folder = documents.sparkSession, new_folder(documents.sparkSession, "repeated-lines")
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("text_digest"), text.alias("text"))
    lines = texts.mapInArrow(_keyed(least_characters), "doc_id long, text_digest binary, place int, key binary")

    (lines.select("key", "doc_id").distinct().groupBy("key").count().where(F.col("count") >= least_documents)
     .select("key").write.parquet(f"{folder}/keys"))
    (lines.join(spark.read.parquet(f"{folder}/keys"), "key", "left_semi").groupBy("doc_id", "text_digest")
     .agg(F.collect_set("place").alias("dropped")).write.parquet(f"{folder}/places"))

    places = spark.read.parquet(f"{folder}/places").toDF("_doc_id", "_digest", "dropped")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_digest") == F.col("_digest"))
    placed = texts.select("doc_id", "text_digest", F.split("text", "\n").alias("lines")).join(places, same, "left")
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, "dropped"), lambda place: F.get("lines", place))
    return placed.select("doc_id", F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
                         F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
