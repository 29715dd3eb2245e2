import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fixtures import HUM, PH, TEMP, golden_tables, make_tables, t
from siltwave.config import RANGE_RULES, Settings
from siltwave.plans import cleaning

DEVICE, GLOBAL = Settings(), Settings(scope="global")
KEYS = ["devicename", "deviceid", "devicetimestamp", "hourly_interval"]


def cells(frame):
    rows = frame.cells("r", KEYS).collect()
    return {(r.devicename, r.devicetimestamp, r.sensordescription): r.value for r in rows}


def bodies(docs):
    return {r.path: json.loads(r.body) for r in docs.collect()}


@pytest.mark.parametrize("settings, a_hum_midnight, b_ph_first", [(DEVICE, None, 0.0), (GLOBAL, 70.0, 14.0)])
def test_repaired_rows(spark, settings, a_hum_midnight, b_ph_first):
    got = cells(cleaning.repaired(golden_tables(spark), settings))
    expected = {
        ("Tank-A", t(23, 10), HUM): 50.0, ("Tank-A", t(23, 10), PH): 0.0, ("Tank-A", t(23, 10), TEMP): 20.0,
        ("Tank-A", t(23, 40), HUM): 50.5, ("Tank-A", t(23, 40), PH): 6.5, ("Tank-A", t(23, 40), TEMP): 20.0,
        ("Tank-A", t(0, 0, 2), HUM): a_hum_midnight, ("Tank-A", t(0, 0, 2), PH): 14.0,
        ("Tank-A", t(0, 0, 2), TEMP): 20.0,
        ("Tank-B", t(23, 20), HUM): 70.0, ("Tank-B", t(23, 20), PH): b_ph_first, ("Tank-B", t(23, 20), TEMP): -10.0,
        ("Tank-B", t(23, 50), HUM): None, ("Tank-B", t(23, 50), PH): 7.0, ("Tank-B", t(23, 50), TEMP): 25.0,
    }
    assert got == expected


@pytest.mark.parametrize("settings, a_hum, b_ph", [(DEVICE, None, 3.5), (GLOBAL, 70.0, 10.5)])
def test_documents(spark, settings, a_hum, b_ph):
    got = bodies(cleaning.documents(golden_tables(spark), settings))
    a0 = {PH: 14.0, TEMP: 20.0}
    if a_hum is not None:
        a0[HUM] = a_hum
    assert got == {
        "Tanks/Tank-A/HourlyData/2024-01-01T23:00:00 - 00:00:00": {HUM: 50.2, PH: 3.2, TEMP: 20.0},
        "Tanks/Tank-A/HourlyData/2024-01-02T00:00:00 - 01:00:00": a0,
        "Tanks/Tank-B/HourlyData/2024-01-01T23:00:00 - 00:00:00": {HUM: 70.0, PH: b_ph, TEMP: 7.5},
        "Tanks/Tank-A/LiveData": a0,
        "Tanks/Tank-B/LiveData": {PH: 7.0, TEMP: 25.0},
    }


def test_hourly_means_table(spark):
    rows = cleaning.hourly_means(golden_tables(spark)).where(F.col("devicename") == "Tank-B").collect()
    means = {r.sensordescription: r.mean for r in rows}
    assert means == {HUM: 70.0, PH: 3.5, TEMP: 7.5}
    assert {r.label for r in rows} == {"2024-01-01T23:00:00 - 00:00:00"}


def test_range_rules_series(spark):
    # One made-up device whose seven ruled sensors each read lo-1, lo, hi+1, hi, then nothing;
    # humidity keeps the fifth message's row alive.  Device 8 only ever reads invalid PH.
    sensors = [(i + 1, name) for i, (name, _, _) in enumerate(RANGE_RULES)] + [(99, HUM)]
    messages = [(k + 1, 7, t(10, k)) for k in range(5)] + [(10, 8, t(10, 0)), (11, 8, t(10, 1))]
    readings = []
    for i, (name, lo, hi) in enumerate(RANGE_RULES):
        for k, v in enumerate([lo - 1, lo, hi + 1, hi]):
            readings.append((k + 1, i + 1, v))
    readings += [(5, 99, 1.0), (10, 2, -5.0), (11, 2, 99.0)]
    tables = make_tables(spark, [(7, "Dev"), (8, "Bad")], sensors, messages, readings)
    got = cells(cleaning.repaired(tables, DEVICE))
    for name, lo, hi in RANGE_RULES:
        series = [got[("Dev", t(18, k), name)] for k in range(5)]
        assert series == [0.0, lo, lo, hi, hi], name
    assert [got[("Bad", t(18, k), "Soil - PH")] for k in range(2)] == [0.0, 0.0]
    assert got[("Bad", t(18, 0), "Soil - Temperature")] == 0.0


def test_shared_name_highest_id_wins(spark):
    # Made-up devices 7 and 9 share a name; 9's reading is older but its documents win.
    tables = make_tables(spark, [(7, "Tank-A"), (9, "Tank-A")], [(1, PH)],
                         [(1, 9, t(15, 10)), (2, 7, t(15, 20))], [(1, 1, 8.0), (2, 1, 6.0)])
    frame = cleaning.repaired(tables, DEVICE)
    assert frame.df.count() == 2
    assert cleaning.live_state(tables).count() == 2
    assert cleaning.hourly_means(tables).count() == 2
    assert bodies(cleaning.documents(tables)) == {
        "Tanks/Tank-A/HourlyData/2024-01-01T23:00:00 - 00:00:00": {PH: 8.0},
        "Tanks/Tank-A/LiveData": {PH: 8.0}}


def test_high_water_mark_from_keys(spark):
    from siltwave.functions.timefmt import parse_label

    # The made-up tree of device keys: five keys, two valid.
    keys = ["2024-01-01T23:00:00 - 00:00:00", "junk", "2024-01-02T00:00:00", "2024-13-01T00:00:00 - 01:00:00",
            "2024-01-03 05:00:00 - 06:00:00"]
    df = spark.createDataFrame([(k,) for k in keys], "childkey string")
    assert df.agg(F.max(parse_label("childkey")).alias("m")).first().m == dt.datetime(2024, 1, 2)
    none = spark.createDataFrame([("junk",)], "childkey string")
    assert none.agg(F.max(parse_label("childkey")).alias("m")).first().m is None
