"""Data-quality reports over the sources and the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltwave.functions.timefmt import day_bucket, hour_bucket, hours, micros, shift_timestamp
from siltwave.operators.scan import ordered_scan
from siltwave.operators.wide import SensorFrame

UNB = Window.unboundedPreceding


def unsafe_device_names(devices: DataFrame) -> DataFrame:
    """Devices whose name is null or holds '/', so they cannot be a path segment."""
    name = F.col("devicename")
    reason = F.when(name.isNull(), "null").when(name.contains("/"), "slash")
    return devices.select("deviceid", "devicename", reason.alias("reason")).where(F.col("reason").isNotNull())


def sensor_catalog_check(sensors: DataFrame) -> DataFrame:
    """Catalogue rows whose description is null, duplicated, or equal to another up to case and outer spaces."""
    desc = F.col("sensordescription")
    norm = F.lower(F.regexp_replace(desc, r"^\s+|\s+$", ""))
    df = sensors.select("sensorid", "sensordescription", norm.alias("_norm"))
    exact = F.count(F.lit(1)).over(Window.partitionBy("sensordescription"))
    loose = F.count(F.lit(1)).over(Window.partitionBy("_norm"))
    issue = (F.when(desc.isNull(), "null")
              .when(exact > 1, "duplicate")
              .when(loose > exact, "near_duplicate"))
    return (df.select("sensorid", "sensordescription", issue.alias("issue"))
              .where(F.col("issue").isNotNull()))


def name_collisions(devices: DataFrame) -> DataFrame:
    """Names held by two or more device ids, with the ascending ids and the winning (largest) id."""
    return (devices.where(F.col("devicename").isNotNull())
                   .groupBy("devicename")
                   .agg(F.array_sort(F.collect_list("deviceid")).alias("ids"), F.max("deviceid").alias("winner"),
                        F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") >= 2).select("devicename", "ids", "winner"))


def duplicate_messages(devicedata: DataFrame) -> DataFrame:
    """Device and device time sent under two or more message ids."""
    return (devicedata.where(F.col("deviceid").isNotNull() & F.col("devicetimestamp").isNotNull())
                      .groupBy("deviceid", "devicetimestamp")
                      .agg(F.count(F.lit(1)).alias("messages"), F.min("dataid").alias("first_dataid"),
                           F.max("dataid").alias("last_dataid"))
                      .where(F.col("messages") >= 2))


def duplicate_cells(complete: DataFrame) -> DataFrame:
    """Cells given under two or more readingids, and the value the pivot keeps.

    One exchange on the cell key, then three local aggregates: copies of
    a reading collapse, values are counted, and the smallest readingid's
    value is kept.
    """
    cell = ["deviceid", "devicetimestamp", "sensordescription"]
    rows = complete.select(*cell, "readingid", "value").repartition(*cell)
    per_reading = rows.groupBy(*cell, "readingid").agg(F.first("value").alias("value"))
    per_value = per_reading.groupBy(*cell, "value").agg(F.count(F.lit(1)).alias("_n"),
                                                        F.min("readingid").alias("_first"))
    return (per_value.groupBy(*cell)
                     .agg(F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("distinct_values"),
                          F.min_by("value", "_first").alias("chosen"))
                     .where(F.col("readings") >= 2)
                     .select(*cell, F.col("readings").cast("bigint").alias("readings"),
                             F.col("distinct_values").cast("bigint").alias("distinct_values"), "chosen"))


def late_messages(devicedata: DataFrame, chunk_hours: int = 24) -> DataFrame:
    """Messages stored after a later-timed message of the same device, and by how much.

    For each message, the latest device time among the device's messages
    with a strictly earlier receivedat.  Messages are cut into chunks of
    receivedat; a running maximum inside each chunk is completed by the
    maximum of all earlier chunks, taken from a per-chunk summary, so no
    task holds a whole device.
    """
    df = (devicedata.where(F.col("deviceid").isNotNull() & F.col("devicetimestamp").isNotNull())
                    .select("dataid", "deviceid", "devicetimestamp", "receivedat",
                            micros("receivedat").alias("_r"), micros("devicetimestamp").alias("_t")))
    df = df.withColumn("_chunk", F.floor(F.col("_r") / F.lit(chunk_hours * 3600 * 1000000)))
    inside = Window.partitionBy("deviceid", "_chunk").orderBy("_r").rangeBetween(UNB, -1)
    df = df.withColumn("_prior", F.max("_t").over(inside))
    summary = df.groupBy("deviceid", "_chunk").agg(F.max("_t").alias("_cmax"))
    earlier = Window.partitionBy("deviceid").orderBy("_chunk").rowsBetween(UNB, -1)
    carry = summary.select("deviceid", "_chunk", F.max("_cmax").over(earlier).alias("_carry"))
    df = df.join(carry, ["deviceid", "_chunk"], "left")
    prior = F.greatest(F.col("_prior"), F.col("_carry"))
    return (df.where(prior > F.col("_t"))
              .select("dataid", "deviceid", "devicetimestamp", "receivedat",
                      (prior - F.col("_t")).cast("bigint").alias("lateness_us")))


def device_hour_counts(sensordata: DataFrame, devicedata: DataFrame, shift_hours: int = 8) -> DataFrame:
    """Messages, readings and empty values per device and shifted hour, known devices or not.

    Readings are first reduced per message inside the join's own
    partitioning on dataid, so only one row per message is shuffled.
    """
    msgs = (devicedata.where(F.col("deviceid").isNotNull() & F.col("devicetimestamp").isNotNull())
                      .select("dataid", "deviceid",
                              hour_bucket(shift_timestamp("devicetimestamp", shift_hours)).alias("hourly_interval")))
    joined = sensordata.select("dataid", "value").join(msgs, "dataid", "inner")
    empty = F.col("value").isNull() | F.isnan("value")
    per_message = joined.groupBy("dataid", "deviceid", "hourly_interval").agg(
        F.count(F.lit(1)).alias("_r"), F.count(F.when(empty, 1)).alias("_e"))
    return (per_message.groupBy("deviceid", "hourly_interval")
                       .agg(F.count(F.lit(1)).alias("messages"), F.sum("_r").cast("bigint").alias("readings"),
                            F.sum("_e").cast("bigint").alias("empty_values")))


def out_of_range_counts(complete: DataFrame, rules, shift_hours: int = 8) -> DataFrame:
    """Ruled readings per device, sensor and shifted day, with how many fall below or above the range."""
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    desc = F.col("sensordescription")
    for name, a, b in rules:
        lo = F.when(desc == F.lit(name), F.lit(a)).otherwise(lo)
        hi = F.when(desc == F.lit(name), F.lit(b)).otherwise(hi)
    df = (complete.where(desc.isin([n for n, _, _ in rules]))
                  .select("deviceid", "sensordescription", "value", lo.alias("_lo"), hi.alias("_hi"),
                          day_bucket(shift_timestamp("devicetimestamp", shift_hours)).alias("day")))
    return (df.groupBy("deviceid", "sensordescription", "day")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count(F.when(F.col("value") < F.col("_lo"), 1)).alias("below"),
                   F.count(F.when(F.col("value") > F.col("_hi"), 1)).alias("above")))


def approx_daily_percentiles(complete: DataFrame, shift_hours: int = 8, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of raw values per device, sensor and day."""
    df = complete.select("deviceid", "sensordescription", "value",
                         day_bucket(shift_timestamp("devicetimestamp", shift_hours)).alias("day"))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (df.groupBy("deviceid", "sensordescription", "day")
              .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
              .select("deviceid", "sensordescription", "day", "n",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_hourly_distinct_devices(devicedata: DataFrame, shift_hours: int = 8, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct reporting devices per shifted hour (HyperLogLog++)."""
    df = (devicedata.where(F.col("deviceid").isNotNull() & F.col("devicetimestamp").isNotNull())
                    .select("deviceid", hour_bucket(shift_timestamp("devicetimestamp", shift_hours))
                            .alias("hourly_interval")))
    return (df.groupBy("hourly_interval")
              .agg(F.approx_count_distinct("deviceid", rsd).cast("double").alias("devices")))


def hourly_gaps(frame: SensorFrame) -> DataFrame:
    """Whole hours strictly between a device's first and last reporting hour with no wide row."""
    hours_seen = frame.df.select("deviceid", "hourly_interval").distinct()
    bounds = hours_seen.groupBy("deviceid").agg(F.min("hourly_interval").alias("_a"),
                                                F.max("hourly_interval").alias("_z"))
    one = hours(1)
    candidates = (bounds.where(F.col("_z") >= F.col("_a") + hours(2))
                        .select("deviceid", F.explode(F.sequence(F.col("_a") + one, F.col("_z") - one, one))
                                .alias("hourly_interval")))
    return candidates.join(hours_seen, ["deviceid", "hourly_interval"], "left_anti")


def fill_audit(frame: SensorFrame) -> DataFrame:
    """Per device and sensor column: cells, cells with a reading, cells the backward fill filled, cells left empty.

    Needs the raw (`_v`) and backward-filled (`_b`) columns.
    """
    n = len(frame.names)
    aggs = [F.count(F.lit(1)).alias("cells")]
    for i in range(n):
        aggs += [F.count(frame.col(i, "v")).alias(f"_g{i}"), F.count(frame.col(i, "b")).alias(f"_k{i}")]
    per_device = frame.df.groupBy("deviceid").agg(*aggs)
    entries = [F.struct(F.lit(frame.names[i]).alias("sensordescription"),
                        F.col(f"_g{i}").alias("given"),
                        (F.col(f"_k{i}") - F.col(f"_g{i}")).alias("filled"),
                        (F.col("cells") - F.col(f"_k{i}")).alias("left")) for i in range(n)]
    cells = per_device.select("deviceid", "cells", F.inline(F.array(*entries)))
    from siltwave.operators.wide import restrict_to_present
    return restrict_to_present(cells, frame.present).select(
        "deviceid", "sensordescription", "cells", "given", "filled", "left")


def repair_audit(frame: SensorFrame) -> DataFrame:
    """Every ruled cell the repair replaced: its backward-filled content, its final value, and why."""
    ruled = frame.ruled()
    if not ruled:
        return frame.df.sparkSession.createDataFrame(
            [], "devicename string, deviceid bigint, devicetimestamp timestamp_ntz, sensordescription string, "
                "before double, after double, reason string")
    entries = []
    for i, lo, hi in ruled:
        b = F.col(frame.col(i, "b"))
        reason = F.when(b.isNull(), "missing").when(b < F.lit(lo), "below").when(b > F.lit(hi), "above")
        entries.append(F.struct(F.lit(frame.names[i]).alias("sensordescription"), b.alias("before"),
                                F.col(frame.col(i, "r")).alias("after"), reason.alias("reason")))
    cells = (frame.df.select("devicename", "deviceid", "devicetimestamp", F.inline(F.array(*entries)))
                     .where(F.col("reason").isNotNull()))
    from siltwave.operators.wide import restrict_to_present
    return restrict_to_present(cells, frame.present).select(
        "devicename", "deviceid", "devicetimestamp", "sensordescription", "before", "after", "reason")


def series_order(frame: SensorFrame) -> DataFrame:
    """Position of each wide row in (devicename, deviceid, time) order, from 1 without gaps.

    Positions are offsets plus a row number inside each chunk: chunk sizes
    are summed over earlier chunks of the device, and device totals over
    earlier devices by a distributed ordered scan.
    """
    df = frame.df.select("devicename", "deviceid", "devicetimestamp", frame.chunk)
    per_chunk = df.groupBy("devicename", "deviceid", frame.chunk).agg(F.count(F.lit(1)).alias("_n"))
    in_device = Window.partitionBy("deviceid").orderBy(frame.chunk).rowsBetween(UNB, -1)
    per_chunk = per_chunk.withColumn("_co", F.coalesce(F.sum("_n").over(in_device), F.lit(0)))
    per_device = per_chunk.groupBy("devicename", "deviceid").agg(F.sum("_n").alias("_dn"))
    per_device = ordered_scan(per_device, ["devicename", "deviceid"], [("_do", "_dn", "sum_before")]).select(
        "deviceid", "_do")
    offsets = per_chunk.join(per_device, "deviceid").select("deviceid", frame.chunk, (F.col("_co") + F.col("_do"))
                                                             .alias("_off"))
    inside = Window.partitionBy("deviceid", frame.chunk).orderBy("devicetimestamp")
    return (df.join(offsets, ["deviceid", frame.chunk])
              .select("devicename", "deviceid", "devicetimestamp",
                      (F.col("_off") + F.row_number().over(inside)).cast("bigint").alias("position")))


def stale_documents(published: DataFrame, devices: DataFrame, root: str = "Tanks") -> DataFrame:
    """Live and hourly documents whose device name matches no registered device."""
    live = F.regexp_extract("path", rf"(?s)^{root}/(.*)/LiveData$", 1)
    hourly = F.regexp_extract("path", rf"(?s)^{root}/(.*)/HourlyData/.*$", 1)
    is_live = F.col("path").rlike(rf"(?s)^{root}/.*/LiveData$")
    is_hourly = F.col("path").rlike(rf"(?s)^{root}/.*/HourlyData/.*$")
    cands = (published.select("path", F.when(is_live, live).when(is_hourly, hourly).alias("devicename"),
                              (is_live | is_hourly).alias("_c"))
                      .where("_c").select("path", "devicename"))
    names = devices.where(F.col("devicename").isNotNull()).select("devicename")
    return cands.join(names, "devicename", "left_anti").select("path", "devicename")


def sensor_coverage(frame: SensorFrame) -> DataFrame:
    """Per device, sensor and shifted day: the device's wide rows and how many carry a reading of the sensor.

    Only sensors the device reported at least once are listed, so a probe
    that stops reporting shows as a falling share rather than vanishing.
    """
    n = len(frame.names)
    per_day = (frame.df.withColumn("day", day_bucket("devicetimestamp"))
                       .groupBy("devicename", "deviceid", "day")
                       .agg(F.count(F.lit(1)).alias("rows"), *[F.count(frame.col(i, "v")).alias(f"_g{i}")
                                                               for i in range(n)]))
    entries = [F.struct(F.lit(frame.names[i]).alias("sensordescription"), F.col(f"_g{i}").alias("with_reading"))
               for i in range(n)]
    cells = per_day.select("devicename", "deviceid", "day", "rows", F.inline(F.array(*entries)))
    total = F.sum("with_reading").over(Window.partitionBy("deviceid", "sensordescription"))
    return (cells.withColumn("_t", total).where(F.col("_t") > 0)
                 .select("devicename", "deviceid", "day", "sensordescription", "rows", "with_reading",
                         (F.col("with_reading") / F.col("rows")).alias("share")))


def delivery_delay(devicedata: DataFrame, shift_hours: int = 8, accuracy: int = 10000) -> DataFrame:
    """Per device and shifted day: messages, approximate median and exact maximum delivery delay in seconds."""
    df = (devicedata.where(F.col("deviceid").isNotNull() & F.col("devicetimestamp").isNotNull())
                    .select("deviceid", day_bucket(shift_timestamp("devicetimestamp", shift_hours)).alias("day"),
                            ((micros("receivedat") - micros("devicetimestamp")) / F.lit(1e6)).alias("_d")))
    return (df.groupBy("deviceid", "day")
              .agg(F.count(F.lit(1)).alias("messages"), F.percentile_approx("_d", 0.5, accuracy).alias("p50_delay_s"),
                   F.max("_d").alias("max_delay_s")))


def publish_lag(usable: DataFrame, published: DataFrame, root: str = "Tanks") -> DataFrame:
    """Per device name with readings: its latest hour with readings, its latest published hour, and the gap in hours.

    Published hours come from parseable labels of documents at
    root/{name}/HourlyData/{label}; names without any give a null lag.
    """
    from siltwave.functions.timefmt import parse_label

    name = F.regexp_extract("path", rf"(?s)^{root}/(.*)/HourlyData/[^/]*$", 1)
    label = F.regexp_extract("path", rf"(?s)^{root}/.*/HourlyData/([^/]*)$", 1)
    pub = (published.where(F.col("body").isNotNull() & F.col("path").rlike(rf"(?s)^{root}/.*/HourlyData/[^/]*$"))
                    .select(name.alias("devicename"), parse_label(label).alias("_h"))
                    .groupBy("devicename").agg(F.max("_h").alias("last_published_hour")))
    seen = (usable.groupBy("devicename").agg(F.max("hourly_interval").alias("last_reading_hour")))
    gap = F.timestamp_diff("HOUR", F.col("last_published_hour"), F.col("last_reading_hour"))
    return (seen.join(pub, "devicename", "left")
                .select("devicename", "last_reading_hour", "last_published_hour", gap.alias("lag_hours")))
