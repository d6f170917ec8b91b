"""Dashboard rows against a plain two-step formulation: scope the rows, then join back their newest time."""

import pytest
from pyspark.sql import functions as F
from quotemill.operators.clean import clamp, positive
from tests.compare import _key, _norm


def _two_step(kept):
    latest = kept.groupBy("snapshot_id").agg(F.max("timestamp").alias("latest"))
    return kept.join(latest, "snapshot_id")


def _rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


@pytest.fixture(params=["sf_mid", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ingest_statistics_per_page(spark, sf_mid):
    from quotemill.plans import page_queries as pq

    rows = pq.ingest_rows(spark, sf_mid).toPandas()
    got = pq.ingest_statistics(spark, sf_mid).toPandas().set_index("page_id").sort_index()
    assert len(got) == rows["page_id"].nunique() > 0
    g = rows.groupby("page_id")
    assert (got["total_commodities"] == g.size()).all()
    assert (got["max_price"] - g["price"].max()).abs().max() < 1e-9
    assert (got["min_price"] - g["price"].min()).abs().max() < 1e-9
    assert (got["average_price"].isna() == g["price"].mean().isna()).all()
    assert (got["average_price"] - g["price"].mean()).abs().max() < 1e-9
    assert (got["positive_changes"] == g["change"].apply(lambda c: int((c > 0).sum()))).all()
    assert (got["negative_changes"] == g["change"].apply(lambda c: int((c < 0).sum()))).all()
