"""Sinks, publishing jobs and streams on small inputs built here."""

import datetime as dt
import uuid

import pytest

from quotemill.plans import snapshots
from quotemill.sources.tables import PAGES_SCHEMA

WATCH = ["corn", "wheat", "soybeans", "sugar", "coffee", "cocoa", "rice"]
T0 = dt.datetime(2025, 5, 5, 9, 0, 0, 250000)


def snapshot_rows(n, price=10.0):
    ts = dt.datetime(2025, 5, 5, 9, 0, 0)
    return [
        (f"Corn\n\nUSd/Bu #{i}", price + i, "0.1", 0.01, "1%", None, "", "2%", "May/05", ts) for i in range(n)
    ]


def page(page_id, minutes, html, url="https://a.test/q", status=200):
    return (page_id, url, T0 + dt.timedelta(minutes=minutes), status, "text/html", html)


# A made-up quote page: one agricultural table with three watchlist rows.
GOOD = (
    "<h2>Agricultural</h2><table><tr><th>Agricultural</th><th>Price</th><th>%</th></tr>"
    "<tr><td>Corn\n\nUSd/Bu</td><td>1,204.50</td><td>-0.27%</td></tr>"
    "<tr><td>Wheat</td><td>$5.10</td><td>1.5%</td></tr>"
    "<tr><td>Rice</td><td>0</td><td>n/a</td></tr>"
    "<tr><td>Rice</td><td>0</td><td>n/a</td></tr></table>"
)
NO_TABLE = "<html><body><p>Maintenance</p></body></html>"


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


# A made-up page with a metals table after the agricultural one.
TWO_SECTORS = GOOD + (
    "<h2>Metals</h2><table><tr><th>Metals</th><th>Price</th></tr>"
    "<tr><td>Gold</td><td>3,300.5</td></tr><tr><td>Silver</td><td>33.1</td></tr></table>"
)


def test_repeated_pages_are_kept_once_and_others_are_not_shuffled(spark):
    pages = pages_df(spark, [page(1, 0, GOOD), page(1, 0, GOOD), page(2, 5, None), page(3, 9, "")])
    single = snapshots.single_pages(pages)
    assert sorted((r.page_id, r.html) for r in single.collect()) == [(1, GOOD), (2, None), (3, "")]
    plan = single._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


# A made-up page whose table has a header row and no data row.
HEADER_ONLY = "<table><tr><th>Commodity</th><th>Price</th></tr></table>"


def _stored(spark, rows):
    from quotemill.sources.tables import STORED_SCHEMA

    names = [f.name for f in STORED_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STORED_SCHEMA)
