"""Small hand-made source tables with known cleaned results.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from siltwave.sources.tables import SCHEMAS, SourceTables

PH, TEMP, HUM = "Soil - PH", "Soil - Temperature", "Air - Humidity"


def t(h, m, day=1):
    return dt.datetime(2024, 1, day, h, m)


def golden_rows():
    """Three devices (11 outside the allow-list), three sensors, seven messages and an orphan reading."""
    devices = [(7, "Tank-A"), (8, "Tank-B"), (11, "Tank-X")]
    sensors = [(1, PH), (2, TEMP), (3, HUM)]
    messages = [(1, 7, t(15, 10)), (2, 7, t(15, 40)), (3, 7, t(16, 0)), (4, 8, t(15, 20)),
                (5, 8, t(15, 50)), (6, 11, t(15, 30)), (7, 8, t(17, 0))]
    readings = [(1, 1, 15.0), (1, 2, 20.0), (1, 3, 50.0), (1, 42, 5.0),
                (2, 1, 6.5), (2, 1, 9.0), (2, 3, 50.5),
                (3, 1, 14.0), (3, 2, 99.0),
                (4, 1, -1.0), (4, 2, -10.0), (4, 3, 70.0),
                (5, 1, 7.0), (5, 2, 25.0),
                (6, 1, 7.0),
                (7, 1, None),
                (99, 1, 5.0)]
    return devices, sensors, messages, readings


def make_tables(spark, devices, sensors, messages, readings) -> SourceTables:
    """Source tables from plain tuples; readingid follows the listed order, receivedat equals the device time."""
    dd = [(i, d, ts, ts) for i, d, ts in messages]
    sd = [(n + 1, dataid, sensorid, value) for n, (dataid, sensorid, value) in enumerate(readings)]
    return SourceTables(
        spark.createDataFrame(devices, SCHEMAS["devices"]),
        spark.createDataFrame(sensors, SCHEMAS["sensors"]),
        spark.createDataFrame(dd, SCHEMAS["devicedata"]),
        spark.createDataFrame(sd, SCHEMAS["sensordata"]),
    )


def golden_tables(spark) -> SourceTables:
    return make_tables(spark, *golden_rows())
