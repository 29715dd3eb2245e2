"""Probe maintenance and analysis: faults, calibration, the source of cleaned values, and published history."""

from __future__ import annotations

from siltwave.config import RANGE_RULES, Settings
from siltwave.operators import history, lineage, probes
from siltwave.operators.readings import usable_readings
from siltwave.operators.wide import pivot_by_hour
from siltwave.queries.sql_parts import AHEAD, BEHIND, RULES_CTE, filled_ctes, usable_ctes
from siltwave.sources.tables import SourceTables, read_parquet_table
from siltwave.sources.workspace import new_folder


def _all_cells(spark, folder):
    return pivot_by_hour(usable_readings(SourceTables.from_parquet(spark, folder), Settings(devices=None)))


def fault_episodes(spark, folder):
    """Spells in which a soil sensor delivered only out-of-range readings, with their recovery."""
    return probes.fault_episodes(_all_cells(spark, folder), RANGE_RULES)


FAULT_EPISODES_SQL = f"""WITH {usable_ctes(all_devices=True)}, {RULES_CTE},
s AS (SELECT c.*, c.value BETWEEN r.lo AND r.hi AS ok FROM cells c JOIN rules r USING (sensordescription)),
n AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY deviceid, sensordescription ORDER BY t) AS good_before FROM s),
good AS (SELECT deviceid, sensordescription, good_before, t FROM n WHERE ok)
SELECT n.devicename, n.deviceid, n.sensordescription, min(n.t) AS started, max(n.t) AS ended,
       any_value(g.t) AS recovered, count(*) AS readings, min(n.value) AS lowest, max(n.value) AS highest
FROM n LEFT JOIN good g ON g.deviceid = n.deviceid AND g.sensordescription = n.sensordescription
                       AND g.good_before = n.good_before + 1
WHERE NOT n.ok GROUP BY n.devicename, n.deviceid, n.sensordescription, n.good_before"""


def probe_calibration(spark, folder):
    """Bias and drift of every probe against the median of all devices in the same hours."""
    return probes.probe_calibration(_all_cells(spark, folder), RANGE_RULES)


PROBE_CALIBRATION_SQL = f"""WITH {usable_ctes(all_devices=True)}, {RULES_CTE},
levels AS (SELECT c.deviceid, c.sensordescription, date_trunc('hour', c.t) AS h, avg(c.value) AS level
           FROM cells c LEFT JOIN rules r USING (sensordescription)
           WHERE r.lo IS NULL OR c.value BETWEEN r.lo AND r.hi GROUP BY ALL),
fleet AS (SELECT sensordescription, h, median(level) AS middle FROM levels GROUP BY ALL HAVING count(*) >= 2),
d AS (SELECT l.deviceid, l.sensordescription, l.level - f.middle AS deviation,
             date_diff('hour', TIMESTAMP '2025-03-01', l.h) / 24.0 AS day
      FROM levels l JOIN fleet f ON f.sensordescription = l.sensordescription AND f.h = l.h)
SELECT deviceid, sensordescription, count(*) AS hours, avg(deviation) AS bias,
       CASE WHEN count(*) > 1 THEN regr_slope(deviation, day) END AS drift
FROM d GROUP BY ALL"""


def value_lineage(spark, folder):
    """Every cleaned value with the reading it comes from."""
    tables = SourceTables.from_parquet(spark, folder)
    return lineage.value_lineage(usable_readings(tables), tables.sensors)


_SERIES = "OVER (PARTITION BY deviceid, sensordescription ORDER BY t {frame})"

VALUE_LINEAGE_SQL = f"""WITH {filled_ctes('device')},
filled AS (SELECT *, first_value(CASE WHEN value IS NOT NULL THEN t END IGNORE NULLS) {_SERIES.format(frame=AHEAD)} AS bt
           FROM rep),
traced AS (SELECT *, CASE WHEN lo IS NULL THEN bt ELSE
                  last_value(CASE WHEN b BETWEEN lo AND hi THEN bt END IGNORE NULLS) {_SERIES.format(frame=BEHIND)} END AS st
           FROM filled),
kept AS (SELECT deviceid, t, sensordescription, min(readingid) AS readingid FROM usable GROUP BY ALL)
SELECT x.deviceid, x.t AS devicetimestamp, x.sensordescription, x.r AS value,
       CASE WHEN x.r IS NULL THEN 'none' WHEN st IS NULL THEN 'default' WHEN st = x.t THEN 'own'
            WHEN st > x.t THEN 'later' ELSE 'earlier' END AS origin,
       st AS sourcetime, k.readingid
FROM traced x LEFT JOIN kept k ON k.deviceid = x.deviceid AND k.sensordescription = x.sensordescription AND k.t = st"""


def published_history(spark, folder):
    """Published values as a flat table; documents that cannot be loaded go to a quarantine table with the reason."""
    documents = history.read_documents(read_parquet_table(spark, folder, "published"))
    history.unreadable_documents(documents).write.parquet(new_folder(spark, "published_history") + "/quarantine")
    return history.published_values(documents)
