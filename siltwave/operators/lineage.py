"""Where each cleaned value comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.config import Settings
from siltwave.operators import fill
from siltwave.operators.wide import catalogue_descriptions, restrict_to_present, to_wide

READING = "struct<value:double,devicetimestamp:timestamp_ntz,readingid:bigint>"


def value_lineage(usable: DataFrame, sensors: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every cleaned cell with the reading its value was taken from.

    The fills and the repair move whole readings (value, time and id)
    instead of bare values, so each cell ends up with its own source.
    origin is 'own', 'later' or 'earlier' by the source's time, 'default'
    where the repair found no valid value, and 'none' for empty cells.
    """
    reading = F.struct("value", "devicetimestamp", "readingid")
    frame = to_wide(usable.withColumn("value", reading), catalogue_descriptions(sensors), settings)
    if not frame.names:
        return usable.select("deviceid", "devicetimestamp", "sensordescription", "value", F.lit("").alias("origin"),
                             F.col("devicetimestamp").alias("sourcetime"), "readingid").where(F.lit(False))
    default = F.struct(F.lit(float(settings.default)).alias("value"),
                       F.lit(None).cast("timestamp_ntz").alias("devicetimestamp"),
                       F.lit(None).cast("bigint").alias("readingid"))
    frame = fill.apply_range_rules(frame, value_of=lambda c: c["value"], default=default)
    entries = [F.struct(F.lit(name).alias("sensordescription"), F.col(frame.col(i, "r")).cast(READING).alias("_cell"))
               for i, name in enumerate(frame.names)]
    cells = restrict_to_present(frame.df.select("deviceid", "devicetimestamp", F.inline(F.array(*entries))), frame.present)
    source = F.col("_cell.devicetimestamp")
    origin = (F.when(F.col("_cell").isNull(), "none").when(source.isNull(), "default")
               .when(source == F.col("devicetimestamp"), "own")
               .when(source > F.col("devicetimestamp"), "later").otherwise("earlier"))
    return cells.select("deviceid", "devicetimestamp", "sensordescription", F.col("_cell.value").alias("value"),
                        origin.alias("origin"), source.alias("sourcetime"), F.col("_cell.readingid").alias("readingid"))
