"""Pivot, gap fills and range repair, as one row per wide-row cell."""

from __future__ import annotations

from siltwave.config import Settings
from siltwave.operators import audits, fill, readings, wide
from siltwave.plans import cleaning
from siltwave.queries.sql_parts import RULES_CTE, filled_ctes, usable_ctes
from siltwave.sources.tables import SourceTables

DEVICE = Settings()
GLOBAL = Settings(scope="global")
CELL_KEYS = ["devicename", "deviceid", "devicetimestamp", "hourly_interval"]
CELL_SELECT = ("SELECT devicename, deviceid, t AS devicetimestamp, hourly_interval, sensordescription, {v} AS value "
               "FROM {src}")


def _tables(spark, folder) -> SourceTables:
    return SourceTables.from_parquet(spark, folder)


def _frame(spark, folder, settings=DEVICE) -> wide.SensorFrame:
    return wide.wide_readings(_tables(spark, folder), settings)


def pivot_first(spark, folder):
    """One cell per device, shifted time and description, keeping the smallest readingid's value."""
    return wide.pivot_first(readings.usable_readings(_tables(spark, folder), DEVICE))


PIVOT_FIRST_SQL = f"""WITH {usable_ctes()}
SELECT devicename, deviceid, t AS devicetimestamp, date_trunc('hour', t) AS hourly_interval, sensordescription, value
FROM cells"""


def sensor_columns(spark, folder):
    """The wide table's sensor columns, whether a rule covers each, and their usable reading counts."""
    return wide.sensor_columns(readings.usable_readings(_tables(spark, folder), DEVICE), DEVICE.rules)


SENSOR_COLUMNS_SQL = f"""WITH {usable_ctes()}, {RULES_CTE}
SELECT u.sensordescription, bool_or(r.lo IS NOT NULL) AS ruled, count(*) AS readings
FROM usable u LEFT JOIN rules r ON r.sensordescription = u.sensordescription GROUP BY u.sensordescription"""


def backward_fill(spark, folder, settings=DEVICE):
    """Each empty cell takes the device's next value of its column."""
    return fill.backward_fill(_frame(spark, folder, settings)).cells("b", CELL_KEYS)


BACKWARD_FILL_SQL = f"WITH {filled_ctes('device')} " + CELL_SELECT.format(v="b", src="bf")


def backward_fill_global(spark, folder):
    """Backward fill over all devices as one series ordered by name, id and time."""
    return backward_fill(spark, folder, GLOBAL)


BACKWARD_FILL_GLOBAL_SQL = f"WITH {filled_ctes('global')} " + CELL_SELECT.format(v="b", src="bf")


def forward_fill(spark, folder, settings=DEVICE):
    """Each empty cell takes the device's previous value of its column."""
    return fill.forward_fill(_frame(spark, folder, settings)).cells("f", CELL_KEYS)


FORWARD_FILL_SQL = f"WITH {filled_ctes('device')} " + CELL_SELECT.format(v="f", src="ff")


def forward_fill_global(spark, folder):
    """Forward fill over all devices as one series."""
    return forward_fill(spark, folder, GLOBAL)


FORWARD_FILL_GLOBAL_SQL = f"WITH {filled_ctes('global')} " + CELL_SELECT.format(v="f", src="ff")


def apply_range_rules(spark, folder, settings=DEVICE):
    """Backward fill, then repair of every ruled soil column against its range."""
    return cleaning.repaired(_tables(spark, folder), settings).cells("r", CELL_KEYS)


APPLY_RANGE_RULES_SQL = f"WITH {filled_ctes('device')} " + CELL_SELECT.format(v="r", src="rep")


def apply_range_rules_global(spark, folder):
    """The repair with both steps crossing device boundaries."""
    return apply_range_rules(spark, folder, GLOBAL)


APPLY_RANGE_RULES_GLOBAL_SQL = f"WITH {filled_ctes('global')} " + CELL_SELECT.format(v="r", src="rep")


def range_repair(spark, folder):
    """The Soil - PH column alone, repaired after the backward fill."""
    frame = _frame(spark, folder)
    ph = [i for i, n in enumerate(frame.names) if n == "Soil - PH"]
    rep = fill.apply_range_rules(frame, indices=set(ph))
    cells = rep.cells("r", ["devicename", "deviceid", "devicetimestamp"], indices=ph)
    return cells.select("devicename", "deviceid", "devicetimestamp", "value")


RANGE_REPAIR_SQL = (f"WITH {filled_ctes('device')} SELECT devicename, deviceid, t AS devicetimestamp, r AS value "
                    "FROM rep WHERE sensordescription = 'Soil - PH'")


def null_default(spark, folder):
    """Ruled cells as pivoted, empty ones reading 0."""
    frame = fill.null_default(_frame(spark, folder))
    return frame.cells("z", CELL_KEYS, indices=[i for i, _, _ in frame.ruled()])


NULL_DEFAULT_SQL = f"""WITH {usable_ctes()}, {RULES_CTE}
SELECT devicename, deviceid, t AS devicetimestamp, hourly_interval, g.sensordescription, COALESCE(value, 0.0) AS value
FROM grid g JOIN rules r ON r.sensordescription = g.sensordescription"""


def series_order(spark, folder):
    """Position of each wide row in (name, id, time) order."""
    return audits.series_order(_frame(spark, folder))


SERIES_ORDER_SQL = f"""WITH {usable_ctes()}
SELECT devicename, deviceid, t AS devicetimestamp, row_number() OVER (ORDER BY devicename, deviceid, t) AS position
FROM wide_rows"""


def fill_audit(spark, folder):
    """Per device and column: cells with readings, filled by the backward fill, or left empty."""
    return audits.fill_audit(fill.backward_fill(_frame(spark, folder), target="b"))


FILL_AUDIT_SQL = f"""WITH {filled_ctes('device')}
SELECT deviceid, sensordescription, count(*) AS cells, count(value) AS given, count(b) - count(value) AS filled,
       count(*) - count(b) AS "left"
FROM bf GROUP BY deviceid, sensordescription"""


def repair_audit(spark, folder):
    """Ruled cells the repair replaced, with before, after and reason."""
    return audits.repair_audit(cleaning.repaired(_tables(spark, folder)))


REPAIR_AUDIT_SQL = f"""WITH {filled_ctes('device')}
SELECT devicename, deviceid, t AS devicetimestamp, sensordescription, b AS before, r AS after,
       CASE WHEN b IS NULL THEN 'missing' WHEN b < lo THEN 'below' ELSE 'above' END AS reason
FROM rep WHERE lo IS NOT NULL AND (b IS NULL OR b < lo OR b > hi)"""


def hourly_gaps(spark, folder):
    """Hours between a device's first and last reporting hour with no readings."""
    return audits.hourly_gaps(_frame(spark, folder))


HOURLY_GAPS_SQL = f"""WITH {usable_ctes()},
hours_ AS (SELECT DISTINCT deviceid, date_trunc('hour', t) AS h FROM wide_rows),
b AS (SELECT deviceid, min(h) AS a, max(h) AS z FROM hours_ GROUP BY deviceid),
c AS (SELECT deviceid, unnest(generate_series(a + INTERVAL 1 HOUR, z - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h
      FROM b WHERE z >= a + INTERVAL 2 HOUR)
SELECT c.deviceid, c.h AS hourly_interval FROM c ANTI JOIN hours_ x ON x.deviceid = c.deviceid AND x.h = c.h"""
