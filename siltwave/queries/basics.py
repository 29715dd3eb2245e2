"""Time, number and path functions applied to the source tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from siltwave.functions import numeric, paths, timefmt
from siltwave.sources.tables import read_parquet_table
from siltwave.queries.sql_parts import label, round1


def shift_timestamp(spark, folder):
    """Each message time moved forward by the fixed publication offset."""
    dd = read_parquet_table(spark, folder, "devicedata")
    return dd.select("dataid", timefmt.shift_timestamp("devicetimestamp").alias("shifted"))


SHIFT_TIMESTAMP_SQL = "SELECT dataid, devicetimestamp + INTERVAL 8 HOUR AS shifted FROM devicedata"


def hour_bucket(spark, folder):
    """The hour bucket of each shifted message time."""
    dd = read_parquet_table(spark, folder, "devicedata")
    return dd.select("dataid", timefmt.hour_bucket(timefmt.shift_timestamp("devicetimestamp")).alias("hourly_interval"))


HOUR_BUCKET_SQL = "SELECT dataid, date_trunc('hour', devicetimestamp + INTERVAL 8 HOUR) AS hourly_interval FROM devicedata"


def interval_label(spark, folder):
    """The document label of every hour bucket that holds a message."""
    dd = read_parquet_table(spark, folder, "devicedata").where(F.col("devicetimestamp").isNotNull())
    hours = dd.select(timefmt.hour_bucket(timefmt.shift_timestamp("devicetimestamp")).alias("hourly_interval"))
    return hours.distinct().select("hourly_interval", timefmt.interval_label("hourly_interval").alias("label"))


INTERVAL_LABEL_SQL = f"""
WITH h AS (SELECT DISTINCT date_trunc('hour', devicetimestamp + INTERVAL 8 HOUR) AS hourly_interval
           FROM devicedata WHERE devicetimestamp IS NOT NULL)
SELECT hourly_interval, {label('hourly_interval')} AS label FROM h"""


def iso_timestamp(spark, folder):
    """Shifted message times as ISO 8601 text."""
    dd = read_parquet_table(spark, folder, "devicedata")
    return dd.select("dataid", timefmt.iso_timestamp(timefmt.shift_timestamp("devicetimestamp")).alias("iso"))


ISO_TIMESTAMP_SQL = """
WITH s AS (SELECT dataid, devicetimestamp + INTERVAL 8 HOUR AS t FROM devicedata)
SELECT dataid,
       CASE WHEN t IS NULL THEN NULL
            WHEN epoch_us(t) % 1000000 = 0 THEN strftime(t, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(t, '%Y-%m-%dT%H:%M:%S') || '.' || lpad(CAST(epoch_us(t) % 1000000 AS VARCHAR), 6, '0')
       END AS iso
FROM s"""


def round_values(spark, folder):
    """Every distinct reading's value rounded as documents publish it."""
    sd = read_parquet_table(spark, folder, "sensordata").select("readingid", "value").distinct()
    return sd.select("readingid", "value", numeric.round_half_even("value", 1).alias("rounded"))


ROUND_VALUES_SQL = f"SELECT DISTINCT readingid, value, {round1('value')} AS rounded FROM sensordata"


def document_path(spark, folder):
    """Each device's live document path and hourly prefix; unusable names give null."""
    dev = read_parquet_table(spark, folder, "devices")
    return dev.select("deviceid", paths.document_path("devicename", kind="live").alias("live_path"),
                      paths.document_path("devicename", kind="hourly_prefix").alias("hourly_prefix"))


DOCUMENT_PATH_SQL = """
SELECT deviceid,
       CASE WHEN devicename IS NULL OR contains(devicename, '/') THEN NULL ELSE 'Tanks/' || devicename || '/LiveData' END
         AS live_path,
       CASE WHEN devicename IS NULL OR contains(devicename, '/') THEN NULL ELSE 'Tanks/' || devicename || '/HourlyData' END
         AS hourly_prefix
FROM devices"""
