"""Capture files and silences on small inputs built here; the pages are made up for the tests."""

import datetime as dt

from pyspark.sql import types as T

from quotemill.operators.silences import silences
from quotemill.session import new_run_dir
from quotemill.sources.captures import RESPONSE, read_captures, write_captures
from quotemill.streaming import captures

T0 = dt.datetime(2025, 5, 5, 9, 0, 0, 123456)


def capture(page_id, body, stated=None, url="https://a.test/ü?q=1"):
    size = stated if stated is not None else None if body is None else len(body)
    return (page_id, url, T0, 200, None, size, body)


def test_captures_survive_and_damaged_ones_are_told_apart(spark):
    bodies = ["<p>plain</p>", "", " \r\n\n\x00\t日本 🙂  \x1e", None, '{"page_id": 7}\n{"x"'] + ["é" * 9]
    rows = [capture(n, None if b is None else b.encode()) for n, b in enumerate(bodies)]
    cut = "naïve ü".encode()[:-1]  # ends within a character
    rows += [capture(20, cut, 99), capture(21, b"", 5)]
    root = new_run_dir(spark, "test-captures")
    write_captures(spark.createDataFrame(rows, T.StructType([*RESPONSE.fields, T.StructField("body", T.BinaryType())])).coalesce(1), root)
    got = {r.page_id: r for r in read_captures(spark.read, root).collect()}
    assert {n: got[n].html for n in range(len(bodies))} == dict(enumerate(bodies))
    assert {n for n, r in got.items() if r.damaged} == {20, 21} and got[20].html is None and got[20].body_bytes == 99
    assert got[0].fetched_at == T0 and got[0].url == rows[0][1] and got[0].content_type is None


def test_silences_open_closed_and_without_a_good_page(spark):
    at = lambda minutes: dt.datetime(2025, 5, 5, 23) + dt.timedelta(minutes=minutes)
    rows = [
        ("a", 1, at(0), "ok"), ("a", 2, at(0), "ok"), ("a", 3, at(30), "no_table"), ("a", 4, at(90), "http_error"), ("a", 5, at(200), "ok"),
        ("b", 6, at(10), "no_html"), ("c", 7, at(150), "ok"), ("c", 8, at(210), "ok"),
    ]
    got = sorted(tuple(r) for r in silences(spark.createDataFrame(rows, "url string, page_id long, fetched_at timestamp_ntz, status string")).collect())
    assert got == [("a", at(0), at(60), at(200), 2, 2, "http_error"), ("b", at(10), at(70), None, None, 1, "no_html")]
