"""Status reports agree with the queries whose results they describe."""

import pytest
from pyspark.sql import functions as F

from quotemill.plans import feed_queries, stored_queries


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_feed_tables_and_their_quotes(spark, folder):
    status = {(r["capture_id"], r["table_idx"]): r for r in feed_queries.feed_table_status(spark, folder).collect()}
    quotes = feed_queries.feed_ingest(spark, folder).groupBy("capture_id", "table_idx").count().collect()
    assert {(r["capture_id"], r["table_idx"]): r["count"] for r in quotes} == {k: r["ingested_rows"] for k, r in status.items() if r["status"] == "ok"}
    assert all((r["ingested_rows"] > 0) == (r["status"] == "ok") for r in status.values())


def test_stored_snapshots_and_what_their_report_shows(spark, folder):
    status = stored_queries.report_status(spark, folder).collect()
    shown = {r["snapshot_id"]: r["count"] for r in stored_queries.report_refresh(spark, folder).groupBy("snapshot_id").count().collect()}
    assert {r["snapshot_id"]: r["shown_rows"] for r in status if r["status"] != "empty"} == shown
    assert len(status) == stored_queries.quote_count(spark, folder).count() and {r["status"] for r in status} <= {"watchlist", "all", "empty"}


def test_schema_drift_does_not_depend_on_row_order(spark, folder, monkeypatch):
    rows = lambda: sorted(map(repr, feed_queries.schema_drift(spark, folder).collect()))
    want, feed_of = rows(), feed_queries.feed_of
    monkeypatch.setattr(feed_queries, "feed_of", lambda s, d: feed_of(s, d).orderBy(F.xxhash64("capture_id", "row_idx", "captured")))
    assert rows() == want
