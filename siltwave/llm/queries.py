"""Named corpus jobs over a folder of tables: each reads its whole table and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltwave.llm import encoding, lines, near_duplicates, packing, passages, sharding, token_cache, toxicity, vectors, warc
from siltwave.sources.workspace import new_folder


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(spark.read.parquet(f"{folder}/documents.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, linked at 85 per cent of common three-word shingles."""
    return near_duplicates.near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document by a model that has not seen the labels of a fifth of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return toxicity.score_toxicity(documents, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by cosine of every fiftieth embedding, found along Hilbert curves."""
    return vectors.curve_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest integer inner products of every hundredth embedding with all others."""
    return vectors.exact_top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0, 10)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    return encoding.encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), _tokenizer("piece_bpe_32k.model"), digests=True)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards of near equal bytes."""
    shards = sharding.kd_tree_shards(spark.read.parquet(f"{folder}/documents.parquet"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold, read back after they were written."""
    archives = new_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return warc.read_archives(spark, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in training sequences of 1024 ids."""
    packed = packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), _tokenizer("byte_bpe_50k.json"), with_ids=False)
    return packed.drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4096 tokens."""
    counts = token_cache.count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), new_folder(spark, "token-counts"),
                                      _tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document without the lines that ten documents or more have."""
    kept = lines.drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
