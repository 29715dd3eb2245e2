"""How documents are computed: one read of the readings, and values that follow the sensor catalogue."""

import datetime as dt
import json

from siltwave import Settings
from siltwave.plans import cleaning
from siltwave.sources.tables import SCHEMAS, SourceTables


def tables(spark, readings):
    """Two devices that share a name, one message each, and a catalogue with a ruled sensor that never reports."""
    noon = dt.datetime(2025, 3, 1, 12)
    return SourceTables(
        spark.createDataFrame([(7, "bed"), (8, "bed")], SCHEMAS["devices"]),
        spark.createDataFrame([(1, "Zinc"), (2, "Air"), (3, "Soil - PH")], SCHEMAS["sensors"]),
        spark.createDataFrame([(1, 7, noon, noon), (2, 8, noon, noon)], SCHEMAS["devicedata"]),
        spark.createDataFrame(readings, SCHEMAS["sensordata"]))


def test_documents_need_no_second_read_of_the_readings(spark, data_dir):
    docs = cleaning.documents(SourceTables.from_parquet(spark, f"{data_dir}/sf0.001"))
    assert docs.inputFiles() == [] and not docs.isEmpty()


def test_documents_hold_the_sensors_that_report_in_order(spark):
    docs = cleaning.documents(tables(spark, [(1, 1, 1, 5.0), (2, 2, 1, 2.26), (3, 2, 2, 1.0)]))
    bodies = {r.path: r.body for r in docs.collect()}
    assert len(bodies) == 2 and {p.split("/")[2] for p in bodies} == {"HourlyData", "LiveData"}
    assert all(list(json.loads(b).items()) == [("Air", 1.0), ("Zinc", 2.3)] for b in bodies.values())


def test_no_readings_give_no_documents(spark):
    assert cleaning.documents(tables(spark, []), Settings()).isEmpty()
