"""Market queries against plain Python over the rows that they start from."""

import statistics

import pytest

from quotemill.functions.text import label_unit, name_key
from quotemill.plans import feed_queries
from quotemill.sources.tables import FEED_SCHEMA


@pytest.fixture(params=["sf_mid", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def keyed(df):
    return df.withColumns({"name": name_key("commodity"), "unit": label_unit("commodity")}).collect()


def test_schema_drift_reconciles_the_first_table(spark, monkeypatch):
    row = lambda capture, captured, headers, cells, table=0: (capture, "s", captured, table, 0, headers, cells)
    rows = [
        row(1, "2025-05-05 10:00:00", ["Name"], ["a", "b"]),
        row(2, None, ["Name", "col_1"], ["a", "b"]),  # the time stands on another table's row
        row(2, "2025-05-05 11:00:00", ["Other"], ["a"], 1),
        row(3, "2025-05-05 12:00:00", ["Name"], ["a"]),
        row(4, "no time", ["Price"], ["a"]),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    monkeypatch.setattr(feed_queries, "feed_of", lambda *_: feed)
    assert [tuple(r) for r in feed_queries.schema_drift(spark, "").collect()] == [("s", 3, 2, ["name"], ["name", "col_1"])]
