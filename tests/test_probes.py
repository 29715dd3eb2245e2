import datetime as dt

from fixtures import HUM, PH, make_tables, t
from siltwave.config import RANGE_RULES, Settings
from siltwave.operators import lineage, probes
from siltwave.operators.readings import usable_readings
from siltwave.operators.wide import pivot_by_hour, pivot_first

EVERY = Settings(devices=None)


def cells(tables):
    return pivot_first(usable_readings(tables, EVERY))


def test_fault_episodes_cross_hours_and_mix_sides(spark):
    # Made-up PH series of one device: bad, good, bad (below), bad (above, two hours later), good on the bound, bad.
    values = [(t(1, 0), 99.0), (t(1, 5), 7.0), (t(1, 10), -1.0), (t(3, 0), 15.0), (t(5, 0), 14.0), (t(5, 1), 14.5)]
    tables = make_tables(spark, [(20, "Bed")], [(1, PH), (2, HUM)],
                         [(i + 1, 20, when) for i, (when, _) in enumerate(values)] + [(50, 20, t(4, 0))],
                         [(i + 1, 1, value) for i, (_, value) in enumerate(values)] + [(50, 2, 500.0)])
    got = sorted(tuple(r)[3:] for r in probes.fault_episodes(cells(tables), RANGE_RULES).collect())
    assert got == [(t(9, 0), t(9, 0), t(9, 5), 1, 99.0, 99.0), (t(9, 10), t(11, 0), t(13, 0), 2, -1.0, 15.0),
                   (t(13, 1), t(13, 1), None, 1, 14.5, 14.5)]


def test_calibration_against_the_median(spark):
    # Made-up humidity: device 3 reads 2 above the others, then 3 above an hour later; device 4 is alone in its hour.
    rows = [(1, t(1, 0), 10.0), (2, t(1, 1), 10.0), (3, t(1, 2), 12.0), (1, t(2, 0), 20.0), (2, t(2, 0), 20.0),
            (3, t(2, 0), 23.0), (4, t(9, 0), 5.0)]
    tables = make_tables(spark, [(i, f"D{i}") for i in range(1, 5)], [(1, HUM)],
                         [(n, device, when) for n, (device, when, _) in enumerate(rows)],
                         [(n, 1, value) for n, (_, _, value) in enumerate(rows)])
    got = {r.deviceid: (r.hours, round(r.bias, 9), round(r.drift, 9))
           for r in probes.probe_calibration(cells(tables), RANGE_RULES).collect()}
    assert got == {1: (2, 0.0, 0.0), 2: (2, 0.0, 0.0), 3: (2, 2.5, 24.0)}


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_fault_episodes_read_their_cells_once(spark, capsys):
    made = cells(make_tables(spark, [(20, "Bed")], [(1, PH)], [(1, 20, t(1, 0))], [(1, 1, 99.0)]))
    assert plan(probes.fault_episodes(made, RANGE_RULES), capsys).count("Scan ") == plan(made, capsys).count("Scan ")


def test_hourly_levels_need_no_shuffle_of_their_own(spark, capsys):
    usable = usable_readings(make_tables(spark, [(20, "Bed")], [(1, PH)], [(1, 20, t(1, 0))], [(1, 1, 9.0)]), EVERY)
    made = pivot_by_hour(usable)
    # One shuffle compares the devices of an hour, one the hours of a device.
    assert plan(probes.probe_calibration(made, RANGE_RULES), capsys).count("Exchange hash") == plan(made, capsys).count("Exchange hash") + 2


def test_lineage_names_every_origin(spark):
    # Made-up PH: invalid first, then missing (filled from the next message), valid, invalid; humidity ends early.
    tables = make_tables(spark, [(7, "Dev")], [(1, PH), (2, HUM)], [(k, 7, t(1, k)) for k in range(1, 5)],
                         [(1, 1, -3.0), (1, 2, 40.0), (2, 2, 41.0), (3, 1, 6.0), (4, 1, 90.0)])
    got = {(r.sensordescription, r.devicetimestamp.minute): (r.value, r.origin, r.readingid)
           for r in lineage.value_lineage(usable_readings(tables), tables.sensors).collect()}
    assert got == {(PH, 1): (0.0, "default", None), (PH, 2): (6.0, "later", 4), (PH, 3): (6.0, "own", 4),
                   (PH, 4): (6.0, "earlier", 4), (HUM, 1): (40.0, "own", 2), (HUM, 2): (41.0, "own", 3),
                   (HUM, 3): (None, "none", None), (HUM, 4): (None, "none", None)}
