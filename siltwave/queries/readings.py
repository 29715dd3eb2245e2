"""Joins of the source relations and the row filters on long readings."""

from __future__ import annotations

from siltwave.operators import readings as ops
from siltwave.queries.sql_parts import COMPLETE_CTE, DEVICE_LIST, LONG_READINGS_CTE, RULES_CTE
from siltwave.sources.tables import SourceTables, read_parquet_table

SINCE = "2025-04-15 00:00:00"


def _tables(spark, folder) -> SourceTables:
    return SourceTables.from_parquet(spark, folder)


def project_readings(spark, folder):
    """All devices' long readings: name, id, sensor, value and unshifted time."""
    return ops.project_readings(_tables(spark, folder))


PROJECT_READINGS_SQL = f"WITH {LONG_READINGS_CTE} SELECT * FROM long_readings"


def device_filter(spark, folder):
    """Long readings of the default device allow-list."""
    return ops.device_filter(ops.project_readings(_tables(spark, folder)))


DEVICE_FILTER_SQL = f"WITH {LONG_READINGS_CTE} SELECT * FROM long_readings WHERE deviceid IN ({DEVICE_LIST})"


def since_filter(spark, folder):
    """Long readings strictly after a fixed time on the device clock."""
    return ops.since_filter(ops.project_readings(_tables(spark, folder)), SINCE)


SINCE_FILTER_SQL = (f"WITH {LONG_READINGS_CTE} SELECT * FROM long_readings "
                    f"WHERE devicetimestamp > TIMESTAMP '{SINCE}'")


def drop_incomplete(spark, folder):
    """Long readings with a name, time, description and value."""
    return ops.drop_incomplete(ops.project_readings(_tables(spark, folder)))


DROP_INCOMPLETE_SQL = f"WITH {LONG_READINGS_CTE}, {COMPLETE_CTE} SELECT * FROM complete"


def range_mask(spark, folder):
    """Complete readings with out-of-range ruled values masked to null."""
    df = ops.range_mask(ops.drop_incomplete(ops.project_readings(_tables(spark, folder))))
    return df.select("readingid", "deviceid", "sensordescription", "value", "masked")


RANGE_MASK_SQL = f"""WITH {LONG_READINGS_CTE}, {COMPLETE_CTE}, {RULES_CTE}
SELECT c.readingid, c.deviceid, c.sensordescription, c.value,
       CASE WHEN r.lo IS NOT NULL AND NOT (c.value BETWEEN r.lo AND r.hi) THEN NULL ELSE c.value END AS masked
FROM complete c LEFT JOIN rules r ON r.sensordescription = c.sensordescription"""


def join_sensors(spark, folder):
    """Readings with their sensor description."""
    t = _tables(spark, folder)
    return ops.join_sensors(t.sensordata, t.sensors)


JOIN_SENSORS_SQL = """SELECT sd.readingid, sd.dataid, sd.sensorid, sd.value, s.sensordescription
FROM sensordata sd JOIN sensors s ON s.sensorid = sd.sensorid"""


def join_devicedata(spark, folder):
    """Readings with their message's device and time."""
    t = _tables(spark, folder)
    return ops.join_devicedata(t.sensordata, t.devicedata)


JOIN_DEVICEDATA_SQL = """SELECT sd.readingid, sd.dataid, sd.sensorid, sd.value, dd.deviceid, dd.devicetimestamp
FROM sensordata sd JOIN devicedata dd ON dd.dataid = sd.dataid"""


def join_devices(spark, folder):
    """Messages with their device's name."""
    t = _tables(spark, folder)
    return ops.join_devices(t.devicedata, t.devices)


JOIN_DEVICES_SQL = """SELECT dd.dataid, dd.deviceid, dd.devicetimestamp, d.devicename
FROM devicedata dd JOIN devices d ON d.deviceid = dd.deviceid"""


def distinct_rows(spark, folder):
    """sensordata without its identical repeated rows."""
    return ops.distinct_rows(read_parquet_table(spark, folder, "sensordata"))


DISTINCT_ROWS_SQL = "SELECT DISTINCT readingid, dataid, sensorid, value FROM sensordata"


def rejected_readings(spark, folder):
    """Readings that cannot be used, each with the first reason that applies, written as a quarantine table."""
    from siltwave.plans.outputs import write_quarantine
    from siltwave.sources.workspace import new_folder
    return write_quarantine(_tables(spark, folder), new_folder(spark, "rejected_readings"))


REJECTED_READINGS_SQL = """
WITH j AS (
  SELECT sd.readingid, sd.dataid, sd.value, dd.dataid AS m, dd.devicetimestamp, s.sensorid AS k,
         s.sensordescription, d.deviceid AS dv, d.devicename
  FROM sensordata sd
  LEFT JOIN devicedata dd ON dd.dataid = sd.dataid
  LEFT JOIN sensors s ON s.sensorid = sd.sensorid
  LEFT JOIN devices d ON d.deviceid = dd.deviceid)
SELECT readingid, dataid, reason FROM (
  SELECT readingid, dataid,
         CASE WHEN m IS NULL THEN 'no_message' WHEN k IS NULL THEN 'unknown_sensor' WHEN dv IS NULL THEN 'no_device'
              WHEN devicetimestamp IS NULL THEN 'no_time' WHEN devicename IS NULL THEN 'no_name'
              WHEN sensordescription IS NULL THEN 'no_description' WHEN value IS NULL OR isnan(value) THEN 'no_value'
         END AS reason
  FROM j) WHERE reason IS NOT NULL"""
