"""Vector searches against brute force, and web archives there and back."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from siltwave.llm.vectors import curve_neighbours, exact_top_k
from siltwave.llm.warc import archive_records, parse_record, read_archives, record, write_archives


@pytest.fixture(scope="module")
def vectors(spark):
    draws = np.random.default_rng(2)
    rows = [(n, draws.normal(size=8).tolist()) for n in range(300)]
    rows += [(n, rows[10][1]) for n in range(300, 340)]  # one vector many times
    odd = [(900, None), (901, []), (902, [math.nan] * 8), (903, [None] * 8), (904, [math.inf] * 8)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_products_equal_brute_force(vectors):
    rows, table = vectors
    table = table.unionByName(table.where("vec_id in (50, 51)"))  # rows that come twice count once
    cells = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_top_k(table, F.col("vec_id") % 50 == 0, 7).collect()}
    want = {}
    for q in range(0, 340, 50):
        scores = sorted((-sum(a * b for a, b in zip(cells[q], cells[i])), i) for i in cells if i != q)[:7]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert got == want


def test_curves_find_nearly_all_neighbours(vectors):
    rows, table = vectors
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    got = {(r.query_id, r.vec_id) for r in curve_neighbours(table, F.col("vec_id") % 10 == 0, 5).collect()}
    want = {(q, i) for q in range(0, 340, 10) for _, i in sorted((-round(float(units[q] @ units[i]), 12), i) for i in units if i != q)[:5]}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)
    assert curve_neighbours(table.limit(0), F.lit(True), 5).count() == 0


def test_archives_return_what_was_written(spark, scratch):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x" * 100_000)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    got = {r.page_id: (r.url, r.record_type, r.refers_to, r.payload and bytes(r.payload).decode(), r.payload_bytes)
           for r in read_archives(spark, f"{scratch}/archives").collect()}
    assert got == {1: ("http://a/ b", "revisit", 2, None, 10 - 1), 2: (None, "response", None, "<p>é</p>", 9), 3: ("http://c", "revisit", 4, None, 0),
                   4: ("http://d", "response", None, b"", 0), 5: ("http://e", "response", None, "x" * 100_000, 100_000)}


def test_damage_is_reported():
    raw = record(1, None, b"text", None, "2025-01-01T00:00:00Z")
    assert parse_record(raw)["payload"] == b"text"
    for damaged in (raw[:-5], raw.replace(b"text\r\n", b"tent\r\n"), raw.replace(b"WARC-Date", b"WARC-Data")):
        with pytest.raises(ValueError):
            parse_record(damaged)
    with pytest.raises(ValueError):
        list(archive_records(b"\x28\xb5\x2f\xfd rest"))
