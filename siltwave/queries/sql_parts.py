"""Common table expressions shared by the DuckDB statements of the queries."""

from __future__ import annotations

from siltwave.config import DEFAULT_DEVICES, RANGE_RULES

DEVICE_LIST = ", ".join(str(d) for d in DEFAULT_DEVICES)

RULES_CTE = "rules(sensordescription, lo, hi) AS (VALUES " + ", ".join(
    f"('{n}', {lo}, {hi})" for n, lo, hi in RANGE_RULES) + ")"

LONG_READINGS_CTE = """messages AS (
  SELECT dataid, deviceid, devicename, devicetimestamp FROM devicedata INNER JOIN devices USING (deviceid)),
measured AS (
  SELECT dataid, readingid, sensordescription, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM sensordata INNER JOIN sensors USING (sensorid)),
long_readings AS (
  SELECT devicename, deviceid, sensordescription, value, devicetimestamp, readingid
  FROM measured INNER JOIN messages USING (dataid))"""

COMPLETE_CTE = """complete AS (
  SELECT * FROM long_readings
  WHERE devicename IS NOT NULL AND devicetimestamp IS NOT NULL AND sensordescription IS NOT NULL AND value IS NOT NULL)"""


def usable_ctes(all_devices: bool = False) -> str:
    """long_readings, usable (shifted clock), cells (pivot), wide_rows, columns_, grid (every cell)."""
    where = "" if all_devices else f"deviceid IN ({DEVICE_LIST}) AND "
    return f"""{LONG_READINGS_CTE},
usable AS (
  SELECT devicename, deviceid, sensordescription, value, devicetimestamp + INTERVAL 8 HOUR AS t, readingid
  FROM long_readings
  WHERE {where}devicename IS NOT NULL AND devicetimestamp IS NOT NULL
    AND sensordescription IS NOT NULL AND value IS NOT NULL),
cells AS (
  SELECT devicename, deviceid, t, sensordescription, arg_min(value, readingid) AS value
  FROM usable GROUP BY devicename, deviceid, t, sensordescription),
wide_rows AS (SELECT DISTINCT devicename, deviceid, t FROM cells),
columns_ AS (SELECT DISTINCT sensordescription FROM cells),
grid AS (
  SELECT r.devicename, r.deviceid, r.t, date_trunc('hour', r.t) AS hourly_interval, c.sensordescription, x.value
  FROM wide_rows r JOIN columns_ c ON TRUE
  LEFT JOIN cells x ON x.deviceid = r.deviceid AND x.t = r.t AND x.sensordescription = c.sensordescription)"""


def _over(scope: str, frame: str) -> str:
    if scope == "global":
        return f"OVER (PARTITION BY g.sensordescription ORDER BY g.devicename, g.deviceid, g.t {frame})"
    return f"OVER (PARTITION BY g.deviceid, g.sensordescription ORDER BY g.t {frame})"


AHEAD = "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
BEHIND = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def filled_ctes(scope: str = "device", all_devices: bool = False) -> str:
    """usable_ctes, then bf (backward filled `b`), ff (forward filled `f`) and rep (final `r`)."""
    return f"""{usable_ctes(all_devices)},
bf AS (SELECT g.*, COALESCE(g.value, first_value(g.value IGNORE NULLS) {_over(scope, AHEAD)}) AS b FROM grid g),
ff AS (SELECT g.*, COALESCE(g.value, last_value(g.value IGNORE NULLS) {_over(scope, BEHIND)}) AS f FROM grid g),
{RULES_CTE},
rep AS (
  SELECT g.*, r.lo, r.hi,
         CASE WHEN r.lo IS NULL THEN g.b
              ELSE COALESCE(last_value(CASE WHEN g.b BETWEEN r.lo AND r.hi THEN g.b END IGNORE NULLS)
                            {_over(scope, BEHIND)}, 0.0) END AS r
  FROM bf g LEFT JOIN rules r ON r.sensordescription = g.sensordescription)"""


LABEL_EXPR = ("strftime({h}, '%Y-%m-%dT%H:%M:%S') || ' - ' || strftime({h} + INTERVAL 1 HOUR, '%H:%M:%S')")


def label(h: str) -> str:
    return LABEL_EXPR.format(h=h)


def round1(x: str) -> str:
    """Half-even rounding of the exact binary value to one decimal."""
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL ELSE printf('%.1f', {x})::DOUBLE END"
