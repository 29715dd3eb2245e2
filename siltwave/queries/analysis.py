"""Analysis of the sensors: correlations, usual ranges, forecasts, and how late messages revised the hourly means."""

from __future__ import annotations

from siltwave.config import RANGE_RULES, Settings
from siltwave.functions.timefmt import shift_timestamp
from siltwave.operators import hindsight, statistics
from siltwave.operators.readings import usable_readings
from siltwave.operators.wide import catalogue_descriptions
from siltwave.queries.sql_parts import RULES_CTE, usable_ctes
from siltwave.sources.tables import SourceTables

FORECAST_START = "2025-05-25 00:00:00"


def _all_readings(spark, folder):
    return usable_readings(SourceTables.from_parquet(spark, folder), Settings(devices=None))


def sensor_correlations(spark, folder):
    """How closely each two sensors of a device move together, to find probes that only repeat another."""
    return statistics.sensor_correlations(_all_readings(spark, folder), RANGE_RULES)


SENSOR_CORRELATIONS_SQL = f"""WITH {usable_ctes(all_devices=True)}, {RULES_CTE},
valid AS (SELECT deviceid, t, sensordescription, value FROM cells LEFT JOIN rules USING (sensordescription)
          WHERE isfinite(value) AND (lo IS NULL OR value BETWEEN lo AND hi))
SELECT deviceid, a.sensordescription AS sensor_a, b.sensordescription AS sensor_b, count(*) AS pairs,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM valid a JOIN valid b USING (deviceid, t) WHERE a.sensordescription < b.sensordescription GROUP BY ALL"""


def suggested_ranges(spark, folder):
    """A valid range for every sensor from its own history, for sensors that have no range rule yet."""
    return statistics.suggested_ranges(_all_readings(spark, folder))


SUGGESTED_RANGES_SQL = f"""WITH {usable_ctes(all_devices=True)},
placed AS (SELECT sensordescription, value, row_number() OVER (PARTITION BY sensordescription ORDER BY value) AS place,
                  count(*) OVER (PARTITION BY sensordescription) AS n FROM cells WHERE isfinite(value)),
quartiles AS (SELECT sensordescription, n, max(value) FILTER (WHERE place = ceil(n / 4)) AS q1,
                     max(value) FILTER (WHERE place = ceil(3 * n / 4)) AS q3 FROM placed GROUP BY ALL),
ranges AS (SELECT sensordescription, n, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM quartiles)
SELECT sensordescription, r.n AS readings, low, high,
       count(*) FILTER (WHERE value < low - 1e-9 * abs(low) OR value > high + 1e-9 * abs(high)) AS outside
FROM placed JOIN ranges r USING (sensordescription) GROUP BY ALL"""


def sensor_forecast(spark, folder, start=FORECAST_START):
    """Every device's daily sensor levels for a week, each with a range that holds nine of ten, to plan watering and fertilising."""
    return statistics.sensor_forecast(_all_readings(spark, folder), RANGE_RULES, start)


def revised_hours(spark, folder):
    """Each hourly mean as it stood when its hour closed and as it is now, to tell how far fresh figures can be trusted."""
    tables = SourceTables.from_parquet(spark, folder)
    arrived = tables.devicedata.withColumn("arrived", shift_timestamp("receivedat"))
    return hindsight.revised_hours(usable_readings(tables.with_devicedata(arrived)), catalogue_descriptions(tables.sensors))
