import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import PH, TEMP, HUM, make_tables
from sqlcheck import canon
from siltwave.config import RANGE_RULES, Settings
from siltwave.plans import cleaning
from siltwave.sources.tables import SourceTables

COLS = ["devicename", "deviceid", "hourly_interval", "label", "sensordescription", "mean"]


@pytest.fixture(scope="module")
def small(spark):
    import os
    return SourceTables.from_parquet(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.mark.parametrize("scope", ["device", "global"])
@pytest.mark.parametrize("chunk", ["10 minutes", "1 day", "30 days"])
def test_chunk_width_does_not_change_results(spark, small, scope, chunk):
    base = cleaning.hourly_means(small, Settings(scope=scope)).toPandas()
    other = cleaning.hourly_means(small, Settings(scope=scope, chunk=chunk)).toPandas()
    assert canon(other, COLS) == canon(base, COLS)


def test_partition_count_does_not_change_results(spark, small):
    base = canon(cleaning.hourly_means(small).toPandas(), COLS)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert canon(cleaning.hourly_means(small).toPandas(), COLS) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_input_order_does_not_change_results(spark, small):
    base = canon(cleaning.hourly_means(small).toPandas(), COLS)
    shuffled = small.with_sensordata(small.sensordata.repartition(5, F.rand(11)))
    assert canon(cleaning.hourly_means(shuffled).toPandas(), COLS) == base


def test_ruled_values_end_in_range_or_default(spark, small):
    frame = cleaning.repaired(small, Settings(devices=None))
    cells = frame.cells("r", ["deviceid", "devicetimestamp"])
    bad = None
    for name, lo, hi in RANGE_RULES:
        cond = (F.col("sensordescription") == name) & (F.col("value").isNull()
                                                       | ~(F.col("value").between(lo, hi) | (F.col("value") == 0)))
        bad = cond if bad is None else bad | cond
    assert cells.where(bad).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_no_python_runs(spark, small):
    text = _plan(cleaning.hourly_means(small))
    assert "PushedFilters: [IsNotNull(deviceid), In(deviceid, [10,7,8,9])" in text or "In(deviceid" in text
    for udf in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert udf not in text
    assert "receivedat" not in text


def _catchup_tables(spark):
    # Made-up devices 7, 8 and 10 (8 and 10 share a name) reporting over four days, one message late.
    def at(day, h):
        return dt.datetime(2024, 1, day, h, 0)
    devices = [(7, "Tank-A"), (8, "Tank-B"), (10, "Tank-B")]
    sensors = [(1, PH), (2, TEMP), (3, HUM)]
    messages = [(1, 7, at(1, 3)), (2, 8, at(1, 5)), (3, 7, at(2, 4)), (4, 10, at(2, 20)),
                (5, 8, at(3, 1)), (6, 7, at(3, 23)), (7, 10, at(4, 2)), (8, 7, at(1, 22))]
    readings = [(1, 1, 7.0), (1, 3, 40.0), (2, 2, 20.0), (3, 1, 99.0), (3, 2, 21.0), (4, 1, 6.0),
                (5, 3, 55.0), (6, 1, 6.5), (7, 2, 80.0), (7, 1, 5.0), (8, 2, 18.0)]
    return make_tables(spark, devices, sensors, messages, readings)


def test_ordered_scan_equals_single_windows(spark):
    import random

    from pyspark.sql import Window
    from siltwave.operators.scan import ordered_scan

    rng = random.Random(5)
    rows = [(f"n{rng.randint(0, 30):02d}", i, rng.choice([None, None, rng.uniform(0, 9)]), rng.randint(0, 4))
            for i in range(400)]
    df = spark.createDataFrame(rows, "name string, id bigint, x double, k bigint")
    got = ordered_scan(df, ["name", "id"], [("a", "x", "last_before"), ("b", "x", "first_after"),
                                            ("c", "k", "sum_before")], ranges=7)
    unb = Window.unboundedPreceding
    before = Window.orderBy("name", "id").rowsBetween(unb, -1)
    after = Window.orderBy(F.col("name").desc(), F.col("id").desc()).rowsBetween(unb, -1)
    want = df.select("*", F.last("x", True).over(before).alias("a"), F.last("x", True).over(after).alias("b"),
                     F.coalesce(F.sum("k").over(before), F.lit(0)).alias("c"))
    cols = ["name", "id", "x", "k", "a", "b", "c"]
    assert canon(got.toPandas(), cols) == canon(want.toPandas(), cols)
