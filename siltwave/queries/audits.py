"""Data-quality reports on devices, sensors, messages and readings."""

from __future__ import annotations

from siltwave.config import RANGE_RULES
from siltwave.operators import audits, readings
from siltwave.queries.sql_parts import COMPLETE_CTE, LONG_READINGS_CTE, RULES_CTE, usable_ctes
from siltwave.sources.tables import SourceTables, read_parquet_table


def _complete(spark, folder):
    return readings.drop_incomplete(readings.project_readings(SourceTables.from_parquet(spark, folder)))


def unsafe_device_names(spark, folder):
    """Devices whose names cannot be a document path segment."""
    return audits.unsafe_device_names(read_parquet_table(spark, folder, "devices"))


UNSAFE_DEVICE_NAMES_SQL = """
SELECT deviceid, devicename, CASE WHEN devicename IS NULL THEN 'null' ELSE 'slash' END AS reason
FROM devices WHERE devicename IS NULL OR contains(devicename, '/')"""


def sensor_catalog_check(spark, folder):
    """Catalogue descriptions that are missing, duplicated or near-duplicated."""
    return audits.sensor_catalog_check(read_parquet_table(spark, folder, "sensors"))


SENSOR_CATALOG_CHECK_SQL = r"""
WITH s AS (SELECT sensorid, sensordescription,
                  lower(regexp_replace(sensordescription, '^\s+|\s+$', '', 'g')) AS norm FROM sensors),
c AS (SELECT *, count(*) OVER (PARTITION BY sensordescription) AS n_exact,
             count(*) OVER (PARTITION BY norm) AS n_norm FROM s)
SELECT sensorid, sensordescription,
       CASE WHEN sensordescription IS NULL THEN 'null' WHEN n_exact > 1 THEN 'duplicate' ELSE 'near_duplicate' END AS issue
FROM c WHERE sensordescription IS NULL OR n_exact > 1 OR n_norm > n_exact"""


def name_collisions(spark, folder):
    """Names held by several device ids, and the id that wins."""
    return audits.name_collisions(read_parquet_table(spark, folder, "devices"))


NAME_COLLISIONS_SQL = """
SELECT devicename, list_sort(list(deviceid)) AS ids, max(deviceid) AS winner
FROM devices WHERE devicename IS NOT NULL GROUP BY devicename HAVING count(*) >= 2"""


def duplicate_messages(spark, folder):
    """Device times sent under several message ids."""
    return audits.duplicate_messages(read_parquet_table(spark, folder, "devicedata"))


DUPLICATE_MESSAGES_SQL = """
SELECT deviceid, devicetimestamp, count(*) AS messages, min(dataid) AS first_dataid, max(dataid) AS last_dataid
FROM devicedata WHERE deviceid IS NOT NULL AND devicetimestamp IS NOT NULL
GROUP BY deviceid, devicetimestamp HAVING count(*) >= 2"""


def duplicate_cells(spark, folder):
    """Cells given under several readingids, and the value the pivot keeps."""
    return audits.duplicate_cells(_complete(spark, folder))


DUPLICATE_CELLS_SQL = f"""WITH {LONG_READINGS_CTE}, {COMPLETE_CTE},
r AS (SELECT DISTINCT deviceid, devicetimestamp, sensordescription, readingid, value FROM complete)
SELECT deviceid, devicetimestamp, sensordescription, count(*) AS readings, count(DISTINCT value) AS distinct_values,
       arg_min(value, readingid) AS chosen
FROM r GROUP BY deviceid, devicetimestamp, sensordescription HAVING count(*) >= 2"""


def late_messages(spark, folder):
    """Messages stored after a later-timed message of the same device."""
    return audits.late_messages(read_parquet_table(spark, folder, "devicedata"))


LATE_MESSAGES_SQL = """
WITH m AS (SELECT * FROM devicedata WHERE deviceid IS NOT NULL AND devicetimestamp IS NOT NULL),
p AS (SELECT a.dataid, max(b.devicetimestamp) AS prior
      FROM m a JOIN m b ON b.deviceid = a.deviceid AND b.receivedat < a.receivedat
                      AND b.devicetimestamp > a.devicetimestamp
      GROUP BY a.dataid)
SELECT m.dataid, m.deviceid, m.devicetimestamp, m.receivedat,
       epoch_us(p.prior) - epoch_us(m.devicetimestamp) AS lateness_us
FROM m JOIN p ON p.dataid = m.dataid"""


def device_hour_counts(spark, folder):
    """Messages, readings and empty values per device and shifted hour."""
    return audits.device_hour_counts(read_parquet_table(spark, folder, "sensordata"),
                                     read_parquet_table(spark, folder, "devicedata"))


DEVICE_HOUR_COUNTS_SQL = """
SELECT dd.deviceid, date_trunc('hour', dd.devicetimestamp + INTERVAL 8 HOUR) AS hourly_interval,
       count(DISTINCT sd.dataid) AS messages, count(*) AS readings,
       count(*) FILTER (WHERE sd.value IS NULL OR isnan(sd.value)) AS empty_values
FROM sensordata sd JOIN devicedata dd ON dd.dataid = sd.dataid
WHERE dd.deviceid IS NOT NULL AND dd.devicetimestamp IS NOT NULL
GROUP BY ALL"""


def out_of_range_counts(spark, folder):
    """Ruled readings below or above their range, per device, sensor and shifted day."""
    return audits.out_of_range_counts(_complete(spark, folder), RANGE_RULES)


OUT_OF_RANGE_COUNTS_SQL = f"""WITH {LONG_READINGS_CTE}, {COMPLETE_CTE}, {RULES_CTE}
SELECT c.deviceid, c.sensordescription, date_trunc('day', c.devicetimestamp + INTERVAL 8 HOUR) AS day,
       count(*) AS readings, count(*) FILTER (WHERE c.value < r.lo) AS below,
       count(*) FILTER (WHERE c.value > r.hi) AS above
FROM complete c JOIN rules r ON r.sensordescription = c.sensordescription GROUP BY ALL"""


def approx_daily_percentiles(spark, folder):
    """Approximate median and 95th percentile of raw readings per device, sensor and shifted day."""
    return audits.approx_daily_percentiles(_complete(spark, folder))


def approx_hourly_distinct_devices(spark, folder):
    """Approximate number of distinct reporting devices per shifted hour."""
    return audits.approx_hourly_distinct_devices(read_parquet_table(spark, folder, "devicedata"))


def stale_documents(spark, folder):
    """Published live and hourly documents of names no device has."""
    return audits.stale_documents(read_parquet_table(spark, folder, "published"),
                                  read_parquet_table(spark, folder, "devices"))


STALE_DOCUMENTS_SQL = r"""
WITH c AS (
  SELECT path,
         CASE WHEN regexp_matches(path, '^Tanks/(.*)/LiveData$', 's')
              THEN regexp_extract(path, '^Tanks/(.*)/LiveData$', 1, 's')
              ELSE regexp_extract(path, '^Tanks/(.*)/HourlyData/.*$', 1, 's') END AS devicename
  FROM published
  WHERE regexp_matches(path, '^Tanks/(.*)/LiveData$', 's') OR regexp_matches(path, '^Tanks/(.*)/HourlyData/.*$', 's'))
SELECT path, devicename FROM c
WHERE devicename NOT IN (SELECT devicename FROM devices WHERE devicename IS NOT NULL)"""


def sensor_coverage(spark, folder):
    """Per device, sensor and shifted day, the share of the device's rows carrying that sensor (all devices)."""
    from siltwave.config import Settings
    from siltwave.operators.wide import wide_readings
    return audits.sensor_coverage(wide_readings(SourceTables.from_parquet(spark, folder), Settings(devices=None)))


SENSOR_COVERAGE_SQL = f"""WITH {usable_ctes(all_devices=True)},
rows_ AS (SELECT devicename, deviceid, date_trunc('day', t) AS day, count(*) AS rows FROM wide_rows GROUP BY ALL),
got AS (SELECT deviceid, date_trunc('day', t) AS day, sensordescription, count(*) AS with_reading
        FROM cells GROUP BY ALL),
reported AS (SELECT DISTINCT deviceid, sensordescription FROM cells)
SELECT r.devicename, r.deviceid, r.day, p.sensordescription, r.rows, COALESCE(g.with_reading, 0) AS with_reading,
       COALESCE(g.with_reading, 0) / r.rows AS share
FROM rows_ r JOIN reported p ON p.deviceid = r.deviceid
LEFT JOIN got g ON g.deviceid = r.deviceid AND g.day = r.day AND g.sensordescription = p.sensordescription"""


def delivery_delay(spark, folder):
    """Per device and shifted day, how late messages were stored after their device time."""
    return audits.delivery_delay(read_parquet_table(spark, folder, "devicedata"))


def publish_lag(spark, folder):
    """Per device name with readings, how far the published hourly documents trail its readings."""
    from siltwave.config import Settings
    tables = SourceTables.from_parquet(spark, folder)
    return audits.publish_lag(readings.usable_readings(tables, Settings(devices=None)),
                              read_parquet_table(spark, folder, "published"))


PUBLISH_LAG_SQL = f"""WITH {usable_ctes(all_devices=True)},
pub AS (SELECT regexp_extract(path, '^Tanks/(.*)/HourlyData/[^/]*$', 1, 's') AS devicename,
               CASE WHEN regexp_matches(split_part(regexp_extract(path, '^Tanks/.*/HourlyData/([^/]*)$', 1, 's'), ' - ', 1),
                                        '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                    THEN try_strptime(split_part(regexp_extract(path, '^Tanks/.*/HourlyData/([^/]*)$', 1, 's'), ' - ', 1),
                                      '%Y-%m-%dT%H:%M:%S') END AS h
        FROM published WHERE body IS NOT NULL AND regexp_matches(path, '^Tanks/.*/HourlyData/[^/]*$', 's')),
p AS (SELECT devicename, max(h) AS last_published_hour FROM pub GROUP BY ALL),
s AS (SELECT devicename, max(date_trunc('hour', t)) AS last_reading_hour FROM usable GROUP BY ALL)
SELECT s.devicename, s.last_reading_hour, p.last_published_hour,
       date_diff('hour', p.last_published_hour, s.last_reading_hour) AS lag_hours
FROM s LEFT JOIN p ON p.devicename = s.devicename"""
