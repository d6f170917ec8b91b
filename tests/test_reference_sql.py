"""Spark plans against the same results stated in DuckDB SQL, on the mid-size tables and the odd rows."""

import pytest

from quotemill.plans import feed_queries, stored_queries
from tests.compare import assert_same, duck


def test_price_spread_on_large_tables(spark, data_root):
    """The mid-size tables have no hour quoted by two sources; the large ones do."""
    d = data_root + "/sf0.1"
    assert duck(d).execute(f"SELECT count(*) FROM ({stored_queries.PRICE_SPREAD_SQL})").fetchone()[0] > 0
    assert_same(stored_queries.price_spread(spark, d), duck(d), stored_queries.PRICE_SPREAD_SQL)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_capture_times_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = feed_queries.parse_timestamp(spark, d)
    assert_same(got, duck(d), feed_queries.CAPTURE_TIME_SQL, ["capture_id", "captured", "timestamp"])
