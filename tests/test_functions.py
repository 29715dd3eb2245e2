import datetime as dt

import pytest

from siltwave.functions import numeric, timefmt


def test_rounding_matches_python_round(spark):
    values = [0.05, 0.15, 0.25, 0.35, 0.45, 0.75, -0.25, 1022.95, -0.04, 2.675, 1e20, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(numeric.round_half_even("v", 1).alias("r")).collect()]
    assert got[:8] == [0.1, 0.1, 0.2, 0.3, 0.5, 0.8, -0.2, 1023.0]
    assert got[8:11] == [round(v, 1) for v in values[8:11]]
    assert got[11] is None and got[12] is None


def test_rounding_on_many_doubles(spark):
    import random

    rng = random.Random(7)
    values = [rng.uniform(-500, 1500) for _ in range(3000)] + [round(rng.uniform(-50, 50), 2) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(numeric.round_half_even("v", 1).alias("r")).collect()]
    assert got == [round(v, 1) for v in values]


@pytest.fixture()
def times(spark):
    rows = [(dt.datetime(2025, 3, 9, 2, 30, 0, 123000),), (dt.datetime(2025, 3, 1, 16, 0),),
            (dt.datetime(2025, 12, 31, 20, 15, 59),), (None,)]
    return spark.createDataFrame(rows, "t timestamp_ntz")


def test_time_functions_ignore_the_session_zone(spark, times):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = times.select(
            timefmt.shift_timestamp("t").alias("s"),
            timefmt.hour_bucket(timefmt.shift_timestamp("t")).alias("h"),
            timefmt.interval_label(timefmt.hour_bucket(timefmt.shift_timestamp("t"))).alias("label"),
            timefmt.iso_timestamp("t").alias("iso"),
            timefmt.day_bucket("t").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[0].s == dt.datetime(2025, 3, 9, 10, 30, 0, 123000)
    assert out[0].h == dt.datetime(2025, 3, 9, 10, 0)
    assert out[0].iso == "2025-03-09T02:30:00.123000"
    assert out[0].d == dt.datetime(2025, 3, 9)
    assert out[1].label == "2025-03-02T00:00:00 - 01:00:00"
    assert out[1].iso == "2025-03-01T16:00:00"
    assert out[2].label == "2026-01-01T04:00:00 - 05:00:00"
    assert out[3].s is None and out[3].iso is None and out[3].label is None


def test_parse_label(spark):
    labels = ["2024-01-01T23:00:00 - 00:00:00", "junk", "2024-01-02T00:00:00", "2024-13-01T00:00:00 - 01:00:00",
              "2024-01-03 05:00:00 - 06:00:00", "2024-02-30T00:00:00 - 01:00:00", "2024-02-29T10:00:00 - x", None]
    df = spark.createDataFrame([(v,) for v in labels], "label string")
    got = [r.s for r in df.select(timefmt.parse_label("label").alias("s")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 23), None, dt.datetime(2024, 1, 2), None, None, None,
                   dt.datetime(2024, 2, 29, 10), None]
