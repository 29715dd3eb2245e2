"""Aggregates over repaired wide rows: bucket means, the latest row per device, and name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.functions.paths import name_is_safe
from siltwave.functions.timefmt import day_bucket, interval_label
from siltwave.operators.wide import SensorFrame, restrict_to_present


def bucket_means(frame: SensorFrame, bucket: str = "hourly_interval", stage: str = "r") -> DataFrame:
    """Mean of each sensor column per (device, bucket), as cells.

    Nulls are skipped and default zeros count.  With the hour bucket the
    grouping keys contain the chunk partitioning of the wide rows, so the
    aggregate runs without another exchange.
    """
    n = len(frame.names)
    df = frame.df
    if bucket == "day":
        df = df.withColumn("day", day_bucket("devicetimestamp"))
    means = df.groupBy("devicename", "deviceid", bucket).agg(
        *[F.avg(frame.col(i, stage)).alias(f"_m{i}") for i in range(n)])
    return _mean_cells(means, frame, bucket)


def _mean_cells(means: DataFrame, frame: SensorFrame, bucket: str) -> DataFrame:
    """Per-bucket rows with `_m{i}` columns to one cell per present sensor."""
    n = len(frame.names)
    entries = [F.struct(F.lit(frame.names[i]).alias("sensordescription"), F.col(f"_m{i}").alias("mean"))
               for i in range(n)]
    cells = means.select("devicename", "deviceid", bucket, F.inline(F.array(*entries)))
    return restrict_to_present(cells, frame.present)


def _labelled(cells: DataFrame) -> DataFrame:
    return cells.select("devicename", "deviceid", "hourly_interval",
                        interval_label("hourly_interval").alias("label"), "sensordescription", "mean")


def hourly_means(frame: SensorFrame) -> DataFrame:
    """(devicename, deviceid, hourly_interval, label, sensordescription, mean)."""
    return _labelled(bucket_means(frame, "hourly_interval"))


def hours_with_latest(frame: SensorFrame, stage: str = "r") -> DataFrame:
    """One row per device and hour: each sensor's mean (`_m{i}`), whether it has a reading (`_h{i}`) and the latest wide row (`_row`).

    The hourly means, the latest row per device and the sensor columns that
    exist all follow from it, so a job that needs them reads the repaired
    rows once.  It holds one row per device-hour, far fewer than the wide rows.
    """
    n = len(frame.names)
    payload = F.struct(F.col("devicename"), F.col("devicetimestamp"), F.col("hourly_interval"),
                       *[F.col(frame.col(i, stage)) for i in range(n)])
    return frame.df.groupBy("devicename", "deviceid", "hourly_interval").agg(
        *[F.avg(frame.col(i, stage)).alias(f"_m{i}") for i in range(n)],
        *[F.max(F.col(frame.col(i)).isNotNull()).alias(f"_h{i}") for i in range(n)],
        F.max_by(payload, "devicetimestamp").alias("_row"))


def columns_with_readings(hours: DataFrame, frame: SensorFrame) -> list[int]:
    """The sensor columns that have a reading anywhere in an hours_with_latest table, from one row of flags."""
    flags = hours.agg(*[F.max(f"_h{i}") for i in range(len(frame.names))]).first()
    return [i for i, has in enumerate(flags) if has]


def hourly_extremes(frame: SensorFrame, stage: str = "r") -> DataFrame:
    """(devicename, deviceid, hourly_interval, label, sensordescription, minimum, mean, maximum, cells).

    The spread of each sensor's cleaned cells in an hour next to its mean,
    for dashboards that show ranges.  cells counts the non-null cells that
    the three statistics summarise.  Like the means, the aggregate runs inside
    the chunk partitioning of the wide rows.
    """
    n = len(frame.names)
    stats = frame.df.groupBy("devicename", "deviceid", "hourly_interval").agg(
        *[F.struct(F.min(frame.col(i, stage)).alias("minimum"), F.avg(frame.col(i, stage)).alias("mean"),
                   F.max(frame.col(i, stage)).alias("maximum"), F.count(frame.col(i, stage)).alias("cells"))
          .alias(f"_s{i}") for i in range(n)])
    entries = [F.struct(F.lit(frame.names[i]).alias("sensordescription"), F.col(f"_s{i}").alias("_s"))
               for i in range(n)]
    cells = stats.select("devicename", "deviceid", "hourly_interval", F.inline(F.array(*entries)))
    cells = restrict_to_present(cells, frame.present)
    return cells.select("devicename", "deviceid", "hourly_interval", interval_label("hourly_interval").alias("label"),
                        "sensordescription", "_s.minimum", "_s.mean", "_s.maximum", "_s.cells")


def daily_means(frame: SensorFrame) -> DataFrame:
    """(devicename, deviceid, day, sensordescription, mean)."""
    return bucket_means(frame, "day").select("devicename", "deviceid", "day", "sensordescription", "mean")


def live_rows(frame: SensorFrame, stage: str = "r") -> SensorFrame:
    """Each device's wide row with the greatest shifted time.

    A grouped arg-max: partial aggregation keeps one candidate per device
    and task before the exchange, so a busy device costs one row per task.
    """
    n = len(frame.names)
    payload = F.struct(*[F.col(c) for c in ["devicename", "devicetimestamp", "hourly_interval"]],
                       *[F.col(frame.col(i, stage)).alias(frame.col(i, stage)) for i in range(n)])
    latest = (frame.df.groupBy("deviceid").agg(F.max_by(payload, "devicetimestamp").alias("_row"))
                  .select("deviceid", "_row.*"))
    return frame.with_df(latest)


def live_state(frame: SensorFrame, stage: str = "r") -> DataFrame:
    """(devicename, deviceid, devicetimestamp, sensordescription, value) of each device's latest row."""
    live = live_rows(frame, stage)
    return live.cells(stage, keys=["devicename", "deviceid", "devicetimestamp"])


def last_writer_wins(df: DataFrame, keys: list[str], payload: list[str], order: str = "deviceid") -> DataFrame:
    """Per key, the whole payload of the row with the greatest `order` (the highest device id)."""
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in payload])
    return (df.groupBy(*keys).agg(F.max_by(packed, order).alias("_w"))
              .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [order] + payload]))


def name_winners(usable: DataFrame) -> DataFrame:
    """Per device name with readings: the highest device id and how many ids share it."""
    return (usable.where(F.col("devicename").isNotNull())
                  .groupBy("devicename")
                  .agg(F.max("deviceid").alias("winner"), F.count_distinct("deviceid").alias("ids")))


def safe_names_only(df: DataFrame) -> DataFrame:
    return df.where(name_is_safe("devicename"))
