"""Ordered scans over a table too large for one task.

A window with an ORDER BY and no PARTITION BY runs in a single task.  Here
the rows are range-partitioned on the order, the assignment is fixed with a
reliable checkpoint, each range is scanned on its own, and a tiny window over
one summary row per range supplies what earlier (or later) ranges carry in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNB = Window.unboundedPreceding


def ordered_scan(df: DataFrame, order: list[str], specs, ranges: int | None = None) -> DataFrame:
    """Add one column per spec computed over all rows in `order`.

    specs: (output, source, kind) with kind
      'last_before' - the nearest earlier non-null source,
      'first_after' - the nearest later non-null source,
      'sum_before'  - the sum of source over all earlier rows (0 for the first).
    The order must be unique.  ranges defaults to the shuffle partition count.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in order])
                .withColumn("_p", F.spark_partition_id()).checkpoint(eager=True))
    key = F.struct(*[F.col(c) for c in order])
    asc = [F.col(c).asc() for c in order]
    desc = [F.col(c).desc() for c in order]

    summary_aggs, local_cols = [], []
    for out, src, kind in specs:
        if kind == "last_before":
            summary_aggs.append(F.max_by(src, F.when(F.col(src).isNotNull(), key)).alias(f"_s_{out}"))
            w = Window.partitionBy("_p").orderBy(*asc).rowsBetween(UNB, -1)
            local_cols.append(F.last(src, ignorenulls=True).over(w).alias(f"_l_{out}"))
        elif kind == "first_after":
            summary_aggs.append(F.min_by(src, F.when(F.col(src).isNotNull(), key)).alias(f"_s_{out}"))
            w = Window.partitionBy("_p").orderBy(*desc).rowsBetween(UNB, -1)
            local_cols.append(F.last(src, ignorenulls=True).over(w).alias(f"_l_{out}"))
        elif kind == "sum_before":
            summary_aggs.append(F.sum(src).alias(f"_s_{out}"))
            w = Window.partitionBy("_p").orderBy(*asc).rowsBetween(UNB, -1)
            local_cols.append(F.coalesce(F.sum(src).over(w), F.lit(0)).alias(f"_l_{out}"))
        else:
            raise ValueError(f"unknown scan kind {kind!r}")

    per_range = ranged.groupBy("_p").agg(*summary_aggs)
    carry_cols = []
    for out, _, kind in specs:
        if kind == "first_after":
            w = Window.orderBy(F.col("_p").desc()).rowsBetween(UNB, -1)
            carry_cols.append(F.last(f"_s_{out}", ignorenulls=True).over(w).alias(f"_c_{out}"))
        elif kind == "last_before":
            w = Window.orderBy("_p").rowsBetween(UNB, -1)
            carry_cols.append(F.last(f"_s_{out}", ignorenulls=True).over(w).alias(f"_c_{out}"))
        else:
            w = Window.orderBy("_p").rowsBetween(UNB, -1)
            carry_cols.append(F.coalesce(F.sum(f"_s_{out}").over(w), F.lit(0)).alias(f"_c_{out}"))
    carries = per_range.select("_p", *carry_cols)

    local = ranged.select("*", *local_cols)
    joined = local.join(F.broadcast(carries), "_p", "left")
    outs = []
    for out, _, kind in specs:
        if kind == "sum_before":
            outs.append((F.col(f"_l_{out}") + F.col(f"_c_{out}")).alias(out))
        else:
            outs.append(F.coalesce(F.col(f"_l_{out}"), F.col(f"_c_{out}")).alias(out))
    return joined.select(*df.columns, *outs)
