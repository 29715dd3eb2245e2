"""Hourly means as they stood when their hour closed, next to what later arrivals made of them.

Works on long cells, so the plan does not grow with the number of sensors.  A
cell (one device, shifted time and sensor) keeps the value of its smallest
readingid and may thus change when another reading arrives: each such version
counts for the closes of the hours from ``since`` until before ``until``.

In an hour a cell fills the empty rows before it, so it weighs as many rows as
lie since the cell before.  Only two values come from other hours: the next
cell of the series fills the rows after the last cell, and the last valid one
before the hour repairs cells that no valid one precedes.  For every close
both are found among the versions that counted then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltwave.config import Settings
from siltwave.functions.timefmt import hour_bucket, hours
from siltwave.operators.readings import range_mask_column

HOUR = ["deviceid", "hourly_interval"]
SERIES = ["deviceid", "sensordescription"]
LEVELS = 27  # 2^27 hours hold all years from 1 to 9999


def cell_versions(usable: DataFrame) -> DataFrame:
    """Every value a cell has held; usable has the shifted time of arrival in ``arrived``."""
    arrivals = Window.partitionBy(*HOUR, "devicetimestamp", "sensordescription").orderBy("arrived", "readingid")
    smallest = F.min("readingid").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    first_close = hour_bucket(F.col("arrived") - F.make_dt_interval(secs=F.lit(0.000001)))
    taken = (usable.repartition(*HOUR).withColumn("smallest", smallest).where("smallest is null or readingid < smallest")
             .withColumn("since", first_close))
    return taken.withColumn("until", F.lead("since").over(arrivals)).select(
        "devicename", *HOUR, "devicetimestamp", "sensordescription", "value", "since", "until")


def _masked(settings: Settings, value: str = "value") -> Column:
    return range_mask_column(F.col("sensordescription"), F.col(value), settings.rules)


def _ruled(settings: Settings) -> Column:
    return F.col("sensordescription").isin([name for name, _, _ in settings.rules])


def _within_hours(cells: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Per device and hour its number of rows; per sensor too, the sum and weight of what the hour's own cells decide."""
    ranked = cells.withColumn("row", F.dense_rank().over(Window.partitionBy(*HOUR).orderBy("devicetimestamp")))
    series = Window.partitionBy(*HOUR, "sensordescription").orderBy("devicetimestamp")
    repaired = F.last(_masked(settings), ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weighed = ranked.withColumn("weight", F.col("row") - F.lag("row", 1, 0).over(series)).withColumn("repaired", repaired)
    time, valid = F.col("devicetimestamp"), _masked(settings).isNotNull()
    parts = weighed.groupBy(*HOUR, "sensordescription").agg(
        F.sum(F.col("weight") * F.col("repaired")).alias("total"), F.sum("weight").alias("covered"),
        F.sum(F.when(F.col("repaired").isNull(), F.col("weight"))).alias("unsettled"),
        F.min_by("value", time).alias("first"), F.max_by("value", F.when(valid, time)).alias("last_valid"))
    return ranked.groupBy("devicename", *HOUR).agg(F.max("row").alias("rows")), parts


def _mean(settings: Settings) -> Column:
    """Mean of an hour's final cells from its parts, the next cell after it and the last valid one before it."""
    earlier = F.coalesce("carried", F.lit(float(settings.default)))
    after = F.when(_ruled(settings), F.coalesce(_masked(settings, "following"), "last_valid", earlier)).otherwise(F.col("following"))
    covered, unsettled = F.coalesce("covered", F.lit(0)), F.coalesce("unsettled", F.lit(0))
    trailing = F.when(after.isNotNull(), F.col("rows") - covered).otherwise(0)
    total = (F.coalesce("total", F.lit(0.0)) + F.when(unsettled > 0, unsettled * earlier).otherwise(0.0)
             + F.when(trailing > 0, trailing * after).otherwise(0.0))
    return F.when(covered + trailing > 0, total / (covered + trailing))


def _number(hour: Column) -> Column:
    return F.datediff(hour.cast("date"), F.lit("0001-01-01").cast("date")).cast("long") * 24 + F.hour(hour)


def _levels(blocks) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), blocks)


def _block(number: Column, level: Column) -> Column:
    return F.struct(level.alias("level"), F.call_function("shiftright", number, level).alias("block"))


def _blocks(first: Column, end: Column) -> Column:
    """The fewest aligned blocks of 2^level hours that make up the hours from first until before end."""
    def at(level):
        low = _block(first + F.call_function("shiftleft", F.lit(1), level) - 1, level)
        high, before = _block(end, level), _block(end - F.call_function("shiftleft", F.lit(1), level), level)
        inside = low["block"] < high["block"]
        return F.array(F.when(inside & (low["block"] % 2 == 1), low), F.when(inside & (high["block"] % 2 == 1), before))
    return F.array_compact(F.flatten(_levels(at)))


def _for_a_while(versions: DataFrame, settings: Settings, wanted: DataFrame) -> DataFrame:
    """Per wanted hour and sensor: the last valid earlier and the first later cell among versions that count for some closes only.

    Those are values replaced since, and cells whose device clock ran ahead.
    Their spans are cut into aligned blocks, so that hours meet them by equal
    keys, however long the spans.
    """
    hour, cell = F.col("hourly_interval"), F.struct("devicetimestamp", "value")
    replaced = F.when(F.col("until").isNotNull() & _ruled(settings) & _masked(settings).isNotNull(), F.struct(
        F.greatest(hour + hours(1), F.col("since")).alias("first"), F.col("until").alias("end"), cell.alias("earlier"), F.lit(None).cast(
            "struct<devicetimestamp:timestamp_ntz,value:double>").alias("later")))
    ahead = F.struct(F.col("since").alias("first"), F.least(hour, "until").alias("end"), F.lit(None).cast(
        "struct<devicetimestamp:timestamp_ntz,value:double>").alias("earlier"), cell.alias("later"))
    spans = (versions.select(*SERIES, F.inline(F.array_compact(F.array(replaced, ahead)))).where("first < end")
             .groupBy(*SERIES, _number(F.col("first")).alias("first"), _number(F.col("end")).alias("end"))
             .agg(F.max("earlier").alias("earlier"), F.min("later").alias("later")))
    blocks = (spans.select(*SERIES, "earlier", "later", F.inline(_blocks(F.col("first"), F.col("end"))))
              .groupBy(*SERIES, "level", "block").agg(F.max("earlier").alias("earlier"), F.min("later").alias("later")))
    number = _number(hour)
    return (wanted.select(*HOUR, F.inline(_levels(lambda level: _block(number, level)))).join(blocks, ["deviceid", "level", "block"])
            .groupBy(*HOUR, "sensordescription").agg(F.max("earlier").alias("earlier"), F.min("later").alias("later")))


def _means_now(grid: DataFrame, versions: DataFrame, settings: Settings) -> DataFrame:
    _, parts = _within_hours(versions.where("until is null"), settings)
    before = Window.partitionBy(*SERIES).orderBy("hourly_interval").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*SERIES).orderBy(F.desc("hourly_interval")).rowsBetween(Window.unboundedPreceding, -1)
    return (grid.join(parts, [*HOUR, "sensordescription"], "left")
            .withColumn("carried", F.last("last_valid", ignorenulls=True).over(before))
            .withColumn("following", F.last("first", ignorenulls=True).over(after))
            .select("devicename", *HOUR, "sensordescription", _mean(settings).alias("mean_now")))


def _means_at_close(grid: DataFrame, versions: DataFrame, settings: Settings) -> DataFrame:
    hour = F.col("hourly_interval")
    rows, parts = _within_hours(versions.where((F.col("since") <= hour) & (F.col("until").isNull() | (F.col("until") > hour))), settings)
    # Valid cells that were never replaced: from the first close that saw them on, the latest counts.
    lasting = (versions.where(F.col("until").isNull() & _ruled(settings) & _masked(settings).isNotNull())
               .groupBy(*SERIES, F.greatest(hour + hours(1), F.col("since")).alias("hourly_interval"))
               .agg(F.max(F.struct("devicetimestamp", "value")).alias("lasting")))
    upto = Window.partitionBy(*SERIES).orderBy("hourly_interval").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = (grid.select(*HOUR, "sensordescription", F.lit(True).alias("wanted")).unionByName(lasting, allowMissingColumns=True)
              .withColumn("lasting", F.max("lasting").over(upto)).where("wanted").drop("wanted"))
    key = [*HOUR, "sensordescription"]
    found = (wanted.join(rows.drop("devicename"), HOUR).join(parts, key, "left")
             .join(_for_a_while(versions, settings, rows), key, "left"))
    return (found.withColumn("carried", F.greatest("lasting", "earlier")["value"]).withColumn("following", F.col("later.value"))
            .select(*key, _mean(settings).alias("mean_at_close")))


def revised_hours(usable: DataFrame, names: tuple[str, ...], settings: Settings = Settings()) -> DataFrame:
    """Each device's hourly mean per sensor at the hour's close and now.

    usable: complete readings with the shifted time of arrival in ``arrived``;
    names: the catalogue's descriptions.  mean_at_close is null where the hour
    had no rows at its close, or the sensor no reading on any device.  The
    versions are computed once, into a reliable checkpoint.
    """
    versions = cell_versions(usable).checkpoint()
    rows = versions.where("until is null").groupBy("devicename", *HOUR).agg(F.count_distinct("devicetimestamp").alias("rows"))
    known = versions.groupBy("sensordescription").agg(F.min("since").alias("known"))  # at most one row per description
    columns = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    grid = rows.withColumn("sensordescription", F.explode(columns)).join(F.broadcast(known), "sensordescription")
    closed = _means_at_close(grid.where("known <= hourly_interval").drop("rows"), versions, settings)
    return _means_now(grid, versions, settings).join(closed, [*HOUR, "sensordescription"], "left").select(
        "devicename", *HOUR, "sensordescription", "mean_at_close", "mean_now")
