"""Results of one step that later steps read."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from siltwave.sources.workspace import new_folder

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a folder of its own and read back.

    The table outlives lost executors, Spark knows its size when it plans a
    join, and the shuffle files behind it are released at once.
    """
    spark = df.sparkSession
    folder, before = new_folder(spark, purpose), spark.conf.get(RELEASE)
    spark.conf.set(RELEASE, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(RELEASE, before)
    return spark.read.schema(df.schema).parquet(folder)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that what a task makes of whole texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
