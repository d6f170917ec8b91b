"""Price bands, steady stretches, watchlist indexes and change feeds against plain Python."""

import datetime as dt
import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from quotemill.functions.text import label_unit, name_key
from quotemill.plans import changes, page_queries, price_levels
from quotemill.session import new_run_dir
from quotemill.sources.tables import STORED_SCHEMA

DAY = dt.date(2025, 5, 5)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_price_bands_lie_within_their_ranks(spark, data_dir):
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{data_dir}/stored_quotes.parquet")
    series = defaultdict(list)
    for r in stored.select(name_key("commodity").alias("k"), label_unit("commodity").alias("u"), "price", "timestamp").collect():
        if r.k is not None and r.timestamp and r.price and r.price > 0:
            series[r.k, r.u].append((r.timestamp.date(), r.price))
    want = {(*k, d, w) for k, points in series.items() for d, _ in points for w in (7, 28)}
    got = price_levels.price_bands(spark, data_dir).collect()
    assert {(r.name_key, r.unit, r.day, r.window_days) for r in got} == want and len(got) == len(want)
    for r in got:
        x = sorted(p for d, p in series[r.name_key, r.unit] if r.day - dt.timedelta(days=r.window_days) < d <= r.day)
        assert r.n == len(x)
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank = lambda s: min(len(x), max(1, math.ceil(round(s * len(x), 9))))
            assert value in x and x[rank(q - 0.01) - 1] <= value <= x[rank(q + 0.01) - 1]


def test_new_days_leave_old_summaries_alone(spark):
    path = new_run_dir(spark, "test-summaries")
    quotes = lambda days, price: spark.createDataFrame([("Corn", price, dt.datetime(2025, 5, d)) for d in days], "commodity string, price double, timestamp timestamp_ntz")
    price_levels.add_days(quotes([1, 2], 5.0), path)
    price_levels.add_days(quotes([2, 3], 7.0), path)
    got = {r.day.day: (r.n, r.p10, r.p90) for r in price_levels.bands(spark.read.parquet(path), [3]).collect()}
    assert got == {1: (1, 5.0, 5.0), 2: (2, 5.0, 7.0), 3: (3, 5.0, 7.0)}


def test_stretches_have_the_least_cost_of_all():
    rng = random.Random(3)
    for _ in range(60):
        x = np.array([rng.choice([0, 0.2, 0.5]) + rng.gauss(0, 0.05) for _ in range(rng.randint(1, 9))])

        def cost(begins):
            return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + 0.02 for a, b in zip(begins, [*begins[1:], len(x)]))

        ways = [(0, *c) for k in range(len(x)) for c in itertools.combinations(range(1, len(x)), k)]
        assert cost(price_levels.cuts(x, 0.02)) <= min(map(cost, ways)) + 1e-9


def test_stretches_of_a_series(spark):
    rows = [("corn", None, DAY + dt.timedelta(days=2 * n), 10.0 if n < 5 else 20.0) for n in range(8)] + [("rice", "USD/T", DAY, 3.0)]
    got = price_levels.steady_stretches(spark.createDataFrame(rows, "name_key string, unit string, day date, price double")).orderBy("name_key", "first_day").collect()
    assert [(r.name_key, r.unit, (r.first_day - DAY).days, (r.last_day - DAY).days, r.points) for r in got] == [("corn", None, 0, 8, 5), ("corn", None, 10, 14, 3), ("rice", "USD/T", 0, 0, 1)]
    assert [round(r.level, 9) for r in got] == [10, 20, 3] and got[0].step is None and round(got[1].step, 9) == 1 and got[2].step is None


def test_applying_the_changes_gives_every_snapshot(spark, data_dir):
    times = {r.page_id: r.fetched_at for r in spark.read.parquet(f"{data_dir}/quote_pages.parquet").select("page_id", "fetched_at").collect()}
    rows = page_queries.ingest_rows(spark, data_dir).select("url", "page_id", "row_idx", name_key("commodity").alias("k"), label_unit("commodity").alias("u"), "price", "change").collect()
    pages = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r.row_idx):
        pages[r.url, r.page_id].setdefault((r.k, r.u), (r.price, r.change))
    feed = defaultdict(list)
    for r in changes.quote_change_feed(spark, data_dir).collect():
        feed[r.page_id].append(r)
    held, before = defaultdict(dict), {}
    for url, page_id in sorted(pages, key=lambda p: (times[p[1]], p[1])):
        for r in feed.pop(page_id, []):
            key = (r.name_key, r.unit)
            assert r.prev_page_id == before.get(url) and (r.kind == "added") == (key not in held[url])
            assert r.kind == "added" or (r.old_price, r.old_change) == held[url][key]
            assert r.kind != "changed" or (r.price, r.change) != held[url][key]
            if r.kind == "dropped":
                del held[url][key]
            else:
                held[url][key] = (r.price, r.change)
        assert held[url] == pages[url, page_id]
        before[url] = page_id
    assert not feed and before
