"""Hourly means at the close of their hour, against a plain recompute with the messages that had arrived by then."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fixtures import PH, TEMP
from siltwave.config import DEFAULT_DEVICES, RANGE_RULES
from siltwave.operators.readings import usable_readings
from siltwave.plans import cleaning
from siltwave.queries.analysis import revised_hours
from siltwave.sources.tables import SCHEMAS, SourceTables

HOUR = dt.timedelta(hours=1)
RULES = {name: (lo, hi) for name, lo, hi in RANGE_RULES}


def mean_of_hour(readings, device, hour):
    """{sensor: mean} of one device-hour from (deviceid, time, sensor, value, readingid) rows."""
    cells = {}
    for d, time, sensor, value, _ in sorted(readings, key=lambda r: -r[4]):
        if d == device:
            cells[time, sensor] = value
    times, means = sorted({t for t, _ in cells}), {}
    if not any(hour <= t < hour + HOUR for t in times):
        return {}
    for sensor in {r[2] for r in readings}:
        filled, following = {}, None
        for t in reversed(times):
            following = filled[t] = cells.get((t, sensor), following)
        if sensor in RULES:
            last, (lo, hi) = 0.0, RULES[sensor]
            for t in times:
                last = filled[t] = filled[t] if filled[t] is not None and lo <= filled[t] <= hi else last
        own = [v for t, v in filled.items() if v is not None and hour <= t < hour + HOUR]
        means[sensor] = sum(own) / len(own) if own else None
    return means


def check(result, tables, every=1):
    """The result against plain recomputes, which read all history for each hour: every n-th hour is compared at its close."""
    arrived = tables.devicedata.withColumn("arrived", F.col("receivedat") + F.make_dt_interval(hours=F.lit(8)))
    rows = [(r.arrived, (r.deviceid, r.devicetimestamp, r.sensordescription, r.value, r.readingid))
            for r in usable_readings(tables.with_devicedata(arrived)).collect()]
    got = defaultdict(dict)
    for r in result.collect():
        assert r.sensordescription not in got[r.deviceid, r.hourly_interval]
        got[r.deviceid, r.hourly_interval][r.sensordescription] = (r.mean_at_close, r.mean_now)
    everything = {(r.deviceid, r.hourly_interval, r.sensordescription): r.mean for r in cleaning.hourly_means(tables).collect()}
    assert everything.keys() == {(*hour, s) for hour, sensors in got.items() for s in sensors}
    for (device, hour, sensor), mean in everything.items():
        assert got[device, hour][sensor][1] == pytest.approx(mean), (device, hour, sensor)
    revised = 0
    for (device, hour), sensors in sorted(got.items())[::every]:
        closed = mean_of_hour([r for at, r in rows if at <= hour + HOUR], device, hour)
        for sensor, (at_close, now) in sensors.items():
            assert at_close == pytest.approx(closed.get(sensor)), (device, hour, sensor)
            revised += at_close != now
    return revised


def test_odd_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert check(revised_hours(spark, folder), SourceTables.from_parquet(spark, folder), every=25) > 0


@pytest.mark.parametrize("seed", range(3))
def test_late_replaced_and_early_readings(spark, scratch, seed):
    """Made-up messages: many late, many retransmitted with smaller ids, and some from clocks that run ahead."""
    import random
    rng, start = random.Random(seed), dt.datetime(2025, 3, 1)
    messages, readings = [], []
    for dataid in range(160):
        time = start + dt.timedelta(minutes=20 * rng.randrange(60))
        delay = rng.choice([0, 0, 1, 40, 60, 300, 900, -90, -400])
        messages.append((dataid, rng.choice(DEFAULT_DEVICES[:2]), time, time + dt.timedelta(minutes=delay)))
        readings += [(dataid, s, rng.choice([5.0, 7.0, 9.5, 99.0, -50.0])) for s in (1, 2, 3) if rng.random() < 0.5]
    ids = rng.sample(range(10_000), len(readings))
    content = {"devices": [(7, "a"), (8, "b")], "sensors": [(1, PH), (2, TEMP), (3, "Air"), (4, "Silent")], "devicedata": messages,
               "sensordata": [(i, *r) for i, r in zip(ids, readings)]}
    for name, rows in content.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert check(revised_hours(spark, scratch), SourceTables.from_parquet(spark, scratch)) > 0


def test_empty_tables(spark, scratch):
    for name in ("devices", "sensors", "devicedata", "sensordata"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert revised_hours(spark, scratch).collect() == []
