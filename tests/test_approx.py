import numpy as np
import pandas as pd
import pytest

from siltwave.queries import audits
from siltwave.sources.tables import jdbc_options


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def _rank_ok(values, got, q):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    ranks = np.nonzero(v == got)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_daily_percentiles_within_rank_tolerance(spark, folder):
    from sqlcheck import duck
    from siltwave.queries.readings import DROP_INCOMPLETE_SQL

    got = audits.approx_daily_percentiles(spark, folder).toPandas()
    raw = duck(folder).execute(DROP_INCOMPLETE_SQL).df()
    raw["day"] = (raw["devicetimestamp"] + pd.Timedelta(hours=8)).dt.floor("D")
    groups = {k: g["value"].to_numpy() for k, g in raw.groupby(["deviceid", "sensordescription", "day"])}
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = groups[(r.deviceid, r.sensordescription, r.day)]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


def test_hourly_distinct_devices_within_five_percent(spark, folder):
    got = audits.approx_hourly_distinct_devices(spark, folder).toPandas()
    dd = pd.read_parquet(f"{folder}/devicedata.parquet").dropna(subset=["deviceid", "devicetimestamp"])
    dd["h"] = (dd["devicetimestamp"] + pd.Timedelta(hours=8)).dt.floor("h")
    exact = dd.groupby("h")["deviceid"].nunique()
    assert len(got) == len(exact)
    for r in got.itertuples():
        assert abs(r.devices - exact[r.hourly_interval]) <= 0.05 * exact[r.hourly_interval]


def test_delivery_delay(spark, folder):
    got = audits.delivery_delay(spark, folder).toPandas()
    dd = pd.read_parquet(f"{folder}/devicedata.parquet").dropna(subset=["deviceid", "devicetimestamp"])
    dd["day"] = (dd["devicetimestamp"] + pd.Timedelta(hours=8)).dt.floor("D")
    dd["d"] = (dd["receivedat"] - dd["devicetimestamp"]).dt.total_seconds()
    groups = {k: g["d"].to_numpy() for k, g in dd.groupby(["deviceid", "day"])}
    assert len(groups) == len(got)
    for r in got.itertuples():
        vals = groups[(r.deviceid, r.day)]
        assert r.messages == len(vals)
        assert abs(r.max_delay_s - vals.max()) < 1e-6
        assert _rank_ok(np.round(vals, 6), round(r.p50_delay_s, 6), 0.5)


def test_jdbc_scan_splits_the_key_range():
    opts = jdbc_options("jdbc:postgresql://db/x", "devicedata", "devicedata", "dataid", 1, 1000, 16,
                        {"user": "reader"})
    assert opts["partitionColumn"] == "dataid" and opts["numPartitions"] == "16"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "1000")
    assert opts["customSchema"].startswith("dataid BIGINT") and opts["preferTimestampNTZ"] == "true"
    single = jdbc_options("jdbc:postgresql://db/x", "devices", "devices")
    assert "partitionColumn" not in single
