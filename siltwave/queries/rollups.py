"""Hourly and daily means, the live state, and the documents built from them."""

from __future__ import annotations

from pyspark.sql import functions as F

from siltwave.config import Settings
from siltwave.operators import readings, rollups
from siltwave.operators import documents as docs
from siltwave.plans import cleaning, outputs
from siltwave.sources.workspace import new_folder
from siltwave.queries.sql_parts import COMPLETE_CTE, LONG_READINGS_CTE, filled_ctes, label, round1
from siltwave.sources.tables import SourceTables

DEVICE = Settings()
GLOBAL = Settings(scope="global")
ALL_DEVICES = Settings(devices=None)


def _tables(spark, folder) -> SourceTables:
    return SourceTables.from_parquet(spark, folder)


def hourly_means(spark, folder, settings=DEVICE):
    """Each device's cleaned hourly mean per sensor, with the document label of the hour, written as a table."""
    return outputs.write_hourly_table(_tables(spark, folder), new_folder(spark, "hourly_means"), settings)


def _hourly_sql(scope="device", all_devices=False):
    return f"""WITH {filled_ctes(scope, all_devices)}
SELECT devicename, deviceid, hourly_interval, {label('hourly_interval')} AS label, sensordescription, avg(r) AS mean
FROM rep GROUP BY devicename, deviceid, hourly_interval, sensordescription"""


HOURLY_MEANS_SQL = _hourly_sql()


def hourly_means_global(spark, folder):
    """Hourly means with fills crossing device boundaries."""
    return hourly_means(spark, folder, GLOBAL)


HOURLY_MEANS_GLOBAL_SQL = _hourly_sql("global")


def hourly_means_all_devices(spark, folder):
    """Hourly means of every device, not only the allow-list."""
    return hourly_means(spark, folder, ALL_DEVICES)


HOURLY_MEANS_ALL_DEVICES_SQL = _hourly_sql(all_devices=True)


def hourly_extremes(spark, folder):
    """Each device's hourly minimum, mean and maximum per sensor over the cleaned cells."""
    return rollups.hourly_extremes(cleaning.repaired(_tables(spark, folder), ALL_DEVICES))


HOURLY_EXTREMES_SQL = f"""WITH {filled_ctes('device', all_devices=True)}
SELECT devicename, deviceid, hourly_interval, {label('hourly_interval')} AS label, sensordescription,
       min(r) AS minimum, avg(r) AS mean, max(r) AS maximum, count(r) AS cells
FROM rep GROUP BY devicename, deviceid, hourly_interval, sensordescription"""


def daily_means(spark, folder):
    """Each device's cleaned daily mean per sensor."""
    return rollups.daily_means(cleaning.repaired(_tables(spark, folder), DEVICE))


DAILY_MEANS_SQL = f"""WITH {filled_ctes('device')}
SELECT devicename, deviceid, date_trunc('day', t) AS day, sensordescription, avg(r) AS mean
FROM rep GROUP BY devicename, deviceid, date_trunc('day', t), sensordescription"""


def live_state(spark, folder, settings=DEVICE):
    """Each device's latest repaired row, one cell per sensor column, written as a table."""
    return outputs.write_live_table(_tables(spark, folder), new_folder(spark, "live_state"), settings)


def _live_sql(scope="device"):
    return f"""WITH {filled_ctes(scope)},
latest AS (SELECT deviceid, max(t) AS t FROM rep GROUP BY deviceid)
SELECT r.devicename, r.deviceid, r.t AS devicetimestamp, r.sensordescription, r.r AS value
FROM rep r JOIN latest l ON l.deviceid = r.deviceid AND l.t = r.t"""


LIVE_STATE_SQL = _live_sql()


def live_state_global(spark, folder):
    """The latest row per device with fills crossing device boundaries."""
    return live_state(spark, folder, GLOBAL)


LIVE_STATE_GLOBAL_SQL = _live_sql("global")


def hourly_documents(spark, folder):
    """Per device name and hour label, the winning device's map of sensor means."""
    return docs.hourly_documents(cleaning.hourly_means(_tables(spark, folder), DEVICE))


def live_documents(spark, folder):
    """Per device name, the winning device's map of latest values."""
    return docs.live_documents(cleaning.live_state(_tables(spark, folder), DEVICE))


def serialize_documents(spark, folder, settings=DEVICE):
    """Store paths and JSON bodies of all hourly and live documents."""
    return cleaning.documents(_tables(spark, folder), settings)


def documents_sql(scope: str = "device", touched: str | None = None) -> str:
    """DuckDB statement for (path, body) of the hourly and live documents.

    touched, if given, is a SQL condition on deviceid restricting the
    recomputed devices.
    """
    restrict = f"WHERE {touched}" if touched else ""
    return f"""WITH {filled_ctes(scope)},
rep2 AS (SELECT * FROM rep {restrict}),
hm AS (SELECT devicename, deviceid, hourly_interval, sensordescription, avg(r) AS mean
       FROM rep2 GROUP BY ALL),
hw AS (SELECT devicename, hourly_interval, max(deviceid) AS deviceid FROM hm GROUP BY ALL),
hd AS (SELECT 'Tanks/' || h.devicename || '/HourlyData/' || {label('h.hourly_interval')} AS path,
              '{{' || COALESCE(string_agg(CASE WHEN h.mean IS NOT NULL THEN to_json(h.sensordescription)::VARCHAR
                  || ':' || CAST({round1('h.mean')} AS VARCHAR) END, ',' ORDER BY h.sensordescription), '') || '}}' AS body
       FROM hm h JOIN hw w ON w.devicename = h.devicename AND w.hourly_interval = h.hourly_interval
                            AND w.deviceid = h.deviceid
       WHERE NOT contains(h.devicename, '/')
       GROUP BY h.devicename, h.hourly_interval),
latest AS (SELECT deviceid, max(t) AS t FROM rep2 GROUP BY deviceid),
lv AS (SELECT r.devicename, r.deviceid, r.sensordescription, r.r AS value
       FROM rep2 r JOIN latest l ON l.deviceid = r.deviceid AND l.t = r.t),
lw AS (SELECT devicename, max(deviceid) AS deviceid FROM lv GROUP BY ALL),
ld AS (SELECT 'Tanks/' || v.devicename || '/LiveData' AS path,
              '{{' || COALESCE(string_agg(CASE WHEN v.value IS NOT NULL THEN to_json(v.sensordescription)::VARCHAR
                  || ':' || CAST({round1('v.value')} AS VARCHAR) END, ',' ORDER BY v.sensordescription), '') || '}}' AS body
       FROM lv v JOIN lw w ON w.devicename = v.devicename AND w.deviceid = v.deviceid
       WHERE NOT contains(v.devicename, '/')
       GROUP BY v.devicename)
SELECT path, body FROM hd UNION ALL SELECT path, body FROM ld"""


SERIALIZE_DOCUMENTS_SQL = documents_sql()


def last_writer_wins(spark, folder):
    """Per device name with readings, the device id whose documents survive."""
    return rollups.name_winners(readings.drop_incomplete(readings.project_readings(_tables(spark, folder))))


LAST_WRITER_WINS_SQL = f"""WITH {LONG_READINGS_CTE}, {COMPLETE_CTE}
SELECT devicename, max(deviceid) AS winner, count(DISTINCT deviceid) AS ids FROM complete GROUP BY devicename"""
