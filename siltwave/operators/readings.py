"""Long-form readings: the joins of the four relations and the row filters on them.

A long reading is one sensordata row with its sensor description, its
message's device and time, and its device's name.  sensordata is by far the
largest relation; sensors and devices are dimensions and are broadcast when
Spark's size statistics allow it, while sensordata meets devicedata in a
shuffle join on dataid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltwave.config import DEFAULT_DEVICES, Settings
from siltwave.functions.numeric import nan_to_null
from siltwave.functions.timefmt import hour_bucket, ntz_literal, shift_timestamp
from siltwave.sources.tables import SourceTables

LONG_COLUMNS = ["devicename", "deviceid", "sensordescription", "value", "devicetimestamp", "readingid"]
REQUIRED = ["devicename", "devicetimestamp", "sensordescription", "value"]


def _arrival(df: DataFrame) -> list[str]:
    """Columns that tell newly arrived rows (``fresh``) or the time of arrival (``arrived``) are carried along where there are any."""
    return [c for c in ("fresh", "arrived") if c in df.columns]


def join_sensors(sensordata: DataFrame, sensors: DataFrame) -> DataFrame:
    """Each reading with its sensor description; unknown sensor ids drop out."""
    return (sensordata.join(sensors.select("sensorid", "sensordescription"), "sensorid", "inner")
            .select("readingid", "dataid", "sensorid", "value", "sensordescription", *_arrival(sensordata)))


def join_devicedata(sensordata: DataFrame, devicedata: DataFrame) -> DataFrame:
    """Each reading with its message's device id and device time; orphans drop out."""
    return (sensordata.join(devicedata.select("dataid", "deviceid", "devicetimestamp"), "dataid", "inner")
            .select("readingid", "dataid", "sensorid", "value", "deviceid", "devicetimestamp"))


def join_devices(devicedata: DataFrame, devices: DataFrame) -> DataFrame:
    """Each message with its device's name; unknown and null device ids drop out."""
    return (devicedata.join(devices.select("deviceid", "devicename"), "deviceid", "inner")
            .select("dataid", "deviceid", "devicetimestamp", "devicename", *_arrival(devicedata)))


def project_readings(tables: SourceTables) -> DataFrame:
    """All devices' long readings; NaN values read as null, nothing else is filtered.

    A task looks its readings up among its messages, of which there are far
    fewer, so it need not hold and sort the readings.
    """
    messages = join_devices(tables.devicedata, tables.devices).hint("shuffle_hash")
    readings = join_sensors(tables.sensordata, tables.sensors)
    joined = readings.join(messages, "dataid", "inner")
    return joined.select(
        "devicename", "deviceid", "sensordescription",
        nan_to_null("value").alias("value"), "devicetimestamp", "readingid", *_arrival(joined))


def device_filter(df: DataFrame, ids=DEFAULT_DEVICES) -> DataFrame:
    """Rows of the listed devices; Catalyst pushes the predicate down to the scans."""
    if ids is None:
        return df
    return df.where(F.col("deviceid").isin([int(i) for i in ids]))


def since_filter(df: DataFrame, since=None) -> DataFrame:
    """Rows strictly after `since` on the unshifted device clock; no bound when None."""
    if since is None:
        return df
    return df.where(F.col("devicetimestamp") > ntz_literal(since))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Readings with a device name, time, sensor description and value (NaN counts as missing)."""
    cond = None
    for c in REQUIRED:
        test = nan_to_null(F.col(c)).isNotNull() if c == "value" else F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond)


def range_mask_column(description, value, rules) -> F.Column:
    """The value, or null when a ruled sensor's reading lies outside its range."""
    masked = value
    for name, lo, hi in rules:
        masked = F.when((description == F.lit(name)) & ~value.between(F.lit(lo), F.lit(hi)),
                        F.lit(None).cast("double")).otherwise(masked)
    return masked


def range_mask(df: DataFrame, rules=None) -> DataFrame:
    """Adds `masked`: out-of-range ruled readings become null, bounds are valid."""
    rules = Settings().rules if rules is None else rules
    return df.withColumn("masked", range_mask_column(F.col("sensordescription"), F.col("value"), rules))


def usable_readings(tables: SourceTables, settings: Settings = Settings(), since=None) -> DataFrame:
    """Complete long readings of the selected devices, on the shifted clock.

    devicetimestamp is replaced by the shifted time and hourly_interval is its
    hour.  The device and time filters are applied before the shift so that
    they reach the Parquet scan.
    """
    df = drop_incomplete(since_filter(device_filter(project_readings(tables), settings.devices), since))
    shifted = shift_timestamp("devicetimestamp", settings.shift_hours)
    return (df.withColumn("devicetimestamp", shifted)
              .withColumn("hourly_interval", hour_bucket("devicetimestamp")))


REJECT_REASONS = ("no_message", "unknown_sensor", "no_device", "no_time", "no_name", "no_description", "no_value")


def rejected_readings(tables: SourceTables) -> DataFrame:
    """Every sensordata row that cannot become a usable reading, with the first reason that applies."""
    return classify_rejects(tables.sensordata, tables)


def classify_rejects(sensordata: DataFrame, tables: SourceTables) -> DataFrame:
    """Reasons for the given readings against the dimension and message tables (also used on streams)."""
    sens = tables.sensors.select("sensorid", "sensordescription", F.lit(True).alias("_has_sensor"))
    devs = tables.devices.select("deviceid", "devicename", F.lit(True).alias("_has_device"))
    # Devices meet the messages first: readings without a message have no device id to be dealt by.
    msgs = (tables.devicedata.select("dataid", "deviceid", "devicetimestamp", F.lit(True).alias("_has_msg"))
            .join(devs, "deviceid", "left").drop("deviceid"))
    df = sensordata.join(msgs, "dataid", "left").join(sens, "sensorid", "left")
    reason = (F.when(F.col("_has_msg").isNull(), "no_message")
               .when(F.col("_has_sensor").isNull(), "unknown_sensor")
               .when(F.col("_has_device").isNull(), "no_device")
               .when(F.col("devicetimestamp").isNull(), "no_time")
               .when(F.col("devicename").isNull(), "no_name")
               .when(F.col("sensordescription").isNull(), "no_description")
               .when(nan_to_null("value").isNull(), "no_value"))
    return (df.select("readingid", "dataid", reason.alias("reason"))
              .where(F.col("reason").isNotNull()))


def distinct_rows(sensordata: DataFrame) -> DataFrame:
    """Identical repeated rows removed; null equals null and NaN equals NaN."""
    return sensordata.select("readingid", "dataid", "sensorid", "value").distinct()
