import datetime as dt

from fixtures import HUM, PH, TEMP, make_tables, t
from pyspark.sql import functions as F
from siltwave.config import RANGE_RULES, Settings
from siltwave.operators import statistics
from siltwave.operators.readings import usable_readings
from siltwave.queries import analysis
from siltwave.sources.tables import SourceTables

INF = float("inf")


def readings(spark, values):
    """Made-up readings of one device: a message a minute, each with one value per sensor."""
    messages = [(n, 20, t(1, n)) for n in range(len(values))]
    rows = [(n, sensor, value) for n, row in enumerate(values) for sensor, value in enumerate(row, 1) if value is not None]
    tables = make_tables(spark, [(20, "Bed")], [(1, PH), (2, HUM), (3, TEMP)], messages, rows)
    return usable_readings(tables, Settings(devices=None))


def test_correlations_skip_invalid_values_and_constant_sensors(spark):
    values = [(1.0, 10.0, 5.0), (2.0, 8.0, 5.0), (3.0, 6.0, 5.0), (99.0, 50.0, None), (4.0, INF, 5.0), (7.0, None, None)]
    got = {(r.sensor_a, r.sensor_b): (r.pairs, r.correlation and round(r.correlation, 9))
           for r in statistics.sensor_correlations(readings(spark, values), RANGE_RULES).collect()}
    assert got == {(HUM, PH): (3, -1.0), (HUM, TEMP): (3, None), (PH, TEMP): (4, None)}


def test_ranges_come_from_exact_quartiles(spark):
    # PH: 1, 2, 2, 3, 900 have their quartiles at places 2 and 4; humidity has one value; temperature is infinite.
    values = [(2.0, 7.0, INF), (900.0, None, None), (1.0, None, None), (3.0, None, None), (2.0, None, None)]
    got = {tuple(r) for r in statistics.suggested_ranges(readings(spark, values)).collect()}
    assert got == {(PH, 5, -1.0, 6.0, 1), (HUM, 1, 7.0, 7.0, 0)}


def test_no_readings(spark):
    empty = readings(spark, [(1.0, 1.0, 1.0)]).where("false")
    assert statistics.sensor_correlations(empty, RANGE_RULES).isEmpty()
    assert statistics.suggested_ranges(empty).isEmpty()
    assert statistics.sensor_forecast(empty, RANGE_RULES, "2024-01-05").isEmpty()


def test_forecast_of_short_series(spark):
    # Made-up levels 4, 6 and 9 on three days; the reading on the first day of the forecast must not count.
    messages = [(n, 20, t(1, 0, day=n)) for n in range(1, 5)]
    tables = make_tables(spark, [(20, "Bed")], [(1, PH)], messages, [(1, 1, 9.0), (2, 1, 4.0), (3, 1, 6.0), (4, 1, 1.0)])
    got = statistics.sensor_forecast(usable_readings(tables, Settings(devices=None)), RANGE_RULES, "2024-01-04", days=2)
    assert sorted(tuple(r) for r in got.collect()) == [(20, PH, dt.datetime(2024, 1, d), 6.0, 4.0, 9.0) for d in (4, 5)]


def test_forecast_against_the_days_that_followed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    forecast = analysis.sensor_forecast(spark, folder).toPandas()
    assert forecast.notna().all(axis=None) and (forecast.low <= forecast.forecast).all() and (forecast.forecast <= forecast.high).all()
    usable = usable_readings(SourceTables.from_parquet(spark, folder), Settings(devices=None))
    levels = (statistics.valid_cells(usable, RANGE_RULES).groupBy("deviceid", "sensordescription", F.date_trunc("day", "devicetimestamp").cast("timestamp_ntz").alias("day"))
              .agg(F.avg("value").alias("level")).toPandas())
    earlier = levels[levels.day < analysis.FORECAST_START].groupby(["deviceid", "sensordescription"])["level"].mean().rename("mean")
    held_out = forecast.merge(levels).merge(earlier.reset_index())
    assert len(held_out) >= 400 and 0.84 <= held_out.level.between(held_out.low, held_out.high).mean() <= 0.96
    errors = held_out.assign(own=(held_out.level - held_out.forecast).abs(), plain=(held_out.level - held_out["mean"]).abs())
    by_sensor = errors.groupby("sensordescription").agg(own=("own", "mean"), plain=("plain", "mean"), rows=("own", "size"))
    common = by_sensor[by_sensor.rows >= 60]
    assert len(common) and (common.own <= 1.1 * common.plain).all()


def test_levels_need_no_shuffle_after_the_cells(spark, capsys):
    levels = statistics.daily_levels(readings(spark, [(1.0, 10.0, 5.0), (3.0, None, 99.0)]), RANGE_RULES)
    levels.explain()
    after_dealing = capsys.readouterr().out.split("REPARTITION_BY_COL")[0]
    assert after_dealing.count("Exchange") == 1
    assert {(r.sensordescription, r.level) for r in levels.collect()} == {(PH, 2.0), (HUM, 10.0), (TEMP, 5.0)}
