"""Statistics over the history of all sensors: how they move together, which values are usual and what comes next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.functions.timefmt import day_bucket, ntz_literal
from siltwave.operators.readings import range_mask_column
from siltwave.operators.scan import ordered_scan
from siltwave.operators.wide import KEYS, pivot_first

FENCE = 3  # interquartile ranges between a quartile and the end of the suggested range
TOLERANCE = 1e-9  # relative distance from a bound that still counts as inside
TAIL = 0.05  # share of daily levels expected below, and above, a forecast's range


def _finite(cells: DataFrame) -> DataFrame:
    return cells.where(F.abs("value") < float("inf"))


def valid_cells(usable: DataFrame, rules, keys=KEYS) -> DataFrame:
    """Finite cells of the pivot, without those of ruled sensors outside their range."""
    valid = range_mask_column(F.col("sensordescription"), F.col("value"), rules)
    return _finite(pivot_first(usable, keys)).where(valid.isNotNull())


def daily_levels(usable: DataFrame, rules) -> DataFrame:
    """Mean of the valid cells of every device, sensor and day.

    Readings are dealt by these three, so that cells and means are found
    without a further shuffle.
    """
    series = ["deviceid", "sensordescription", "day"]
    dealt = (usable.select("deviceid", "sensordescription", day_bucket("devicetimestamp").alias("day"), "devicetimestamp", "value", "readingid")
             .repartition(*series))
    return valid_cells(dealt, rules, ["deviceid", "day", "devicetimestamp"]).groupBy(*series).agg(F.avg("value").alias("level"))


def sensor_correlations(usable: DataFrame, rules) -> DataFrame:
    """Pearson's coefficient of every two sensors of a device over the times at which both have a valid value.

    It is null if one of them never changes in those times.  Readings are
    shuffled once, by device and time, so a busy device is spread over all
    tasks; a time holds at most one cell per sensor of the catalogue, and its
    pairs are summed up before the next shuffle.
    """
    cell = F.struct("sensordescription", "value")
    together = (valid_cells(usable.repartition("deviceid", "devicetimestamp"), rules)
                .groupBy("deviceid", "devicetimestamp").agg(F.array_sort(F.collect_list(cell)).alias("cells")))
    pairs = (together.select("deviceid", "cells", F.posexplode("cells").alias("at", "a"))
             .select("deviceid", "a", F.explode(F.slice("cells", F.col("at") + 2, F.size("cells"))).alias("b"))
             .select("deviceid", F.col("a.sensordescription").alias("sensor_a"), F.col("b.sensordescription").alias("sensor_b"),
                     F.col("a.value").alias("x"), F.col("b.value").alias("y")))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # corr() itself divides by zero where a sensor never changes.
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (pairs.groupBy("deviceid", "sensor_a", "sensor_b").agg(F.count("*").alias("pairs"), F.when(varies, correlation).alias("correlation"))
            .withColumn("correlation", F.when(F.abs("correlation") > 1, F.signum("correlation")).otherwise(F.col("correlation"))))


def suggested_ranges(usable: DataFrame) -> DataFrame:
    """Range of usual values of every sensor: its quartiles, widened by FENCE times their distance, and the cells outside.

    Quartiles are exact.  Equal values are counted together, and their places
    in the sensor's order come from a distributed scan, so that no task has to
    hold all values of a common sensor.
    """
    counts = _finite(pivot_first(usable)).groupBy("sensordescription", "value").agg(F.count("*").alias("cells"))
    placed = ordered_scan(counts, ["sensordescription", "value"], [("before", "cells", "sum_before")])
    # One row per description of the catalogue: small enough to broadcast.
    totals = placed.groupBy("sensordescription").agg(F.min("before").alias("start"), F.sum("cells").alias("readings"))

    def quartile(k: int):
        reached = F.col("before") - F.col("start") + F.col("cells") >= F.ceil(F.col("readings") * k / 4)
        return F.min(F.when(reached, F.col("value")))

    quartiles = (placed.join(F.broadcast(totals), "sensordescription").groupBy("sensordescription", "readings")
                 .agg(quartile(1).alias("q1"), quartile(3).alias("q3")))
    width = FENCE * (F.col("q3") - F.col("q1"))
    ranges = quartiles.select("sensordescription", "readings", (F.col("q1") - width).alias("low"), (F.col("q3") + width).alias("high"))
    below = F.col("value") < F.col("low") - TOLERANCE * F.abs("low")
    above = F.col("value") > F.col("high") + TOLERANCE * F.abs("high")
    return (placed.join(F.broadcast(ranges), "sensordescription").groupBy("sensordescription", "readings", "low", "high")
            .agg(F.sum(F.when(below | above, F.col("cells")).otherwise(0)).alias("outside")))


def sensor_forecast(usable: DataFrame, rules, start, days: int = 7) -> DataFrame:
    """Expected daily level of every sensor of every device for ``days`` days from ``start``, from earlier days alone.

    A level is the mean of a day's valid cells.  The forecast is the median of
    the earlier levels, so that single spikes do not move it.  If days are
    alike, the next of n levels falls between two of them, k places apart in
    their order, with a chance of k / (n + 1); the range ends at the places
    that leave TAIL on either side.  A series too short for that takes the usual
    deviations of the same sensor on other devices, but at least its own span.
    """
    earlier = usable.where(F.col("devicetimestamp") < ntz_literal(start))
    # A series holds one level a day.
    series = (daily_levels(earlier, rules).groupBy("deviceid", "sensordescription")
              .agg(F.array_sort(F.collect_list("level")).alias("levels"), F.median("level").alias("forecast"))
              .withColumn("n", F.size("levels")).withColumn("long", F.floor((F.col("n") + 1) * TAIL) >= 1))
    deviation = F.explode(F.transform("levels", lambda level: level - F.col("forecast"))).alias("deviation")
    usual = (series.where("long").select("sensordescription", deviation).groupBy("sensordescription")
             .agg(F.percentile_approx("deviation", [TAIL, 1 - TAIL]).alias("usual")))
    place = F.when(F.col("long"), F.floor((F.col("n") + 1) * TAIL)).otherwise(1).cast("int")
    own = [F.element_at("levels", place), F.element_at("levels", -place)]
    other = [F.when(~F.col("long"), F.col("forecast") + F.get("usual", F.lit(side))) for side in (0, 1)]
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    return (series.join(usual, "sensordescription", "left")
            .select("deviceid", "sensordescription", "forecast", F.least(own[0], other[0]).alias("low"), F.greatest(own[1], other[1]).alias("high"), ahead)
            .select("deviceid", "sensordescription", (day_bucket(ntz_literal(start)) + F.make_dt_interval(days=F.col("ahead"))).alias("day"),
                    "forecast", "low", "high"))
