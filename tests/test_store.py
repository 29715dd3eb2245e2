"""The document store and the batch log keep only complete writes."""

import datetime as dt

import pytest

from siltwave.functions.timefmt import parse_label

WHEN = dt.datetime(2025, 3, 1)


def tree(store):
    return {r.path: r.body for r in store.read().collect()}


def test_labels_must_match_exactly(spark):
    labels = ["2025-03-02T23:59:59 - 00:00:00", "2025-03-02T23:59:60 - 00:00:00", "2025-03-02T23:00:00\n - 00:00:00"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in labels], "l string").select(parse_label("l")).collect()]
    assert got == [dt.datetime(2025, 3, 2, 23, 59, 59), None, None]
