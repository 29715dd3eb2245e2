"""Token counts remembered by content, so that no text is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from siltwave.llm.steps import settled
from siltwave.llm.textbytes import utf8
from siltwave.llm.tokens import library_piece_table

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def tokenizer_version(model: str) -> str:
    with open(model, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(digest, n_tokens) stored for a tokenizer; a cache that does not exist yet is empty."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    # Two jobs may have stored the same text.
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, cache: str, model: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text, without begin or end tokens.

    Texts are known by the SHA-256 of their bytes (a null text is empty) and
    counts by that and the digest of the tokenizer's file, so a new vocabulary
    never reuses old counts.  Only distinct texts that the Parquet table
    ``cache`` lacks are encoded, by the sentencepiece library, and appended to
    it.  Repeated rows are all returned.
    """
    spark, version = documents.sparkSession, tokenizer_version(model)
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                             F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = library_piece_table(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["digest"], pa.array(chunks.counts(*utf8(batch["text"])), pa.int64())], names=["digest", "n_tokens"])

    known = cached_counts(spark, cache, version)
    misses = keyed.join(known, "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    (misses.mapInArrow(counted, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(version))
     .write.mode("append").parquet(cache))
    # One text may be a large share of all rows; Spark splits it in a join with a written table only.
    counts = settled(keyed.select("digest").distinct().join(cached_counts(spark, cache, version), "digest"), "counts")
    return (keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(counts, "digest").select("doc_id", "n_bytes", "n_tokens"))
