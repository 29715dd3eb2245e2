"""Reports on single probes: spells of impossible readings, and bias and drift against the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siltwave.functions.timefmt import micros
from siltwave.operators.readings import range_mask_column

SERIES = ["deviceid", "sensordescription"]
HOUR_MICROS = 3_600_000_000


def _masked(cells: DataFrame, rules) -> DataFrame:
    """Adds `_valid`: the value, or null where a ruled sensor's cell lies outside its range."""
    return cells.withColumn("_valid", range_mask_column(F.col("sensordescription"), F.col("value"), rules))


def fault_episodes(cells: DataFrame, rules) -> DataFrame:
    """Longest runs of successive out-of-range cells of each ruled sensor of each device.

    Out-of-range cells belong to one run exactly when the same in-range cell
    comes next after them, so a run is a group keyed by its recovery time.
    That time is searched inside the hour first and then among the first
    in-range times of later hours, so no task has to hold a whole series.
    The runs of an hour are summed up before that, so cells are read once.
    """
    ruled = _masked(cells.where(F.col("sensordescription").isin([name for name, _, _ in rules])), rules)
    ruled = ruled.withColumn("_ok", F.when(F.col("_valid").isNotNull(), F.col("devicetimestamp")))
    hour = [*SERIES, "hourly_interval"]
    # Backwards in time, as a frame that looks ahead costs the square of its rows.
    later_hours = Window.partitionBy(*SERIES).orderBy(F.desc("hourly_interval")).rowsBetween(Window.unboundedPreceding, -1)
    rest_of_hour = Window.partitionBy(*hour).orderBy(F.desc("devicetimestamp"))
    fault = F.col("_valid").isNull()
    runs = (ruled.withColumn("_next", F.when(fault, F.last("_ok", ignorenulls=True).over(rest_of_hour)))
                 .groupBy("devicename", *hour, fault.alias("_fault"), "_next")
                 .agg(F.min("devicetimestamp").alias("started"), F.max("devicetimestamp").alias("ended"),
                      F.count("*").alias("readings"), F.min("value").alias("lowest"), F.max("value").alias("highest")))
    run = F.struct("devicename", "_next", "started", "ended", "readings", "lowest", "highest")
    hours = (runs.groupBy(*hour)
                 .agg(F.min(F.when(~F.col("_fault"), F.col("started"))).alias("_first"), F.collect_list(F.when(F.col("_fault"), run)).alias("_runs"))
                 .withColumn("_later", F.min("_first").over(later_hours)))
    return (hours.select(*SERIES, "_later", F.inline("_runs"))
                  .groupBy("devicename", *SERIES, F.coalesce("_next", "_later").alias("recovered"))
                  .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                       F.sum("readings").alias("readings"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
                  .select("devicename", *SERIES, "started", "ended", "recovered", "readings", "lowest", "highest"))


def probe_calibration(cells: DataFrame, rules) -> DataFrame:
    """Mean deviation of each probe from the fleet's hourly median, and its least-squares slope per day.

    Only hours in which at least two devices have a valid level of the sensor
    count.  The median is taken over one level per device and hour.
    """
    levels = (_masked(cells, rules).groupBy(*SERIES, "hourly_interval").agg(F.avg("_valid").alias("_level"))
              .where(F.col("_level").isNotNull()))
    fleet = Window.partitionBy("sensordescription", "hourly_interval")
    compared = (levels.withColumn("_devices", F.count("*").over(fleet))
                      .withColumn("_deviation", F.col("_level") - F.median("_level").over(fleet))
                      .where("_devices >= 2"))
    # Hours are counted from the probe's first one: small numbers keep the slope exact.
    hour = micros("hourly_interval") / F.lit(HOUR_MICROS)
    numbered = compared.withColumn("_hour", hour - F.min(hour).over(Window.partitionBy(*SERIES)))
    return numbered.groupBy(*SERIES).agg(
        F.count("*").alias("hours"), F.avg("_deviation").alias("bias"),
        (F.regr_slope("_deviation", "_hour") * 24).alias("drift"))
