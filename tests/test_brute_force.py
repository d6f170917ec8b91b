"""Spark page and feed plans against the plain-Python rules of tests/brute.py."""

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from quotemill.plans import feed_queries, page_queries
from tests import brute


def _pages(data_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT page_id, url, http_status, html FROM read_parquet('{os.path.join(data_dir, 'quote_pages.parquet')}')"
    ).fetchall()
    return rows


def _watch(data_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT term FROM read_parquet('{os.path.join(data_dir, 'watch_terms.parquet')}') WHERE list_name = 'agri'"
    ).fetchall()
    return {r[0].strip().lower() for r in rows}


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)
    return a == b


def _same_rows(got, want):
    assert set(got) == set(want), f"keys differ: {sorted(set(got) ^ set(want))[:5]}"
    for k in want:
        g, w = got[k], want[k]
        for field in ("commodity", "price", "change", "extras"):
            assert _close(g[field], w[field]), f"{k} {field}: spark {g[field]!r} python {w[field]!r}"


def _is_error(status):
    return status is not None and 400 <= status <= 599


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def test_package_ingest_and_status(spark, data_dir):
    watch = _watch(data_dir)
    want_rows, want_status, want_choice = {}, {}, {}
    for page_id, _url, status, html in _pages(data_dir):
        if _is_error(status):
            want_status[page_id] = "http_error"
            continue
        if html is None or not html.strip():
            want_status[page_id] = "no_html"
            continue
        st, idx, rows = brute.package_page(html, watch)
        want_status[page_id] = st
        if idx is not None:
            want_choice[page_id] = idx
        for r in rows:
            want_rows[(page_id, r["row_idx"])] = r
    got = {
        (r.page_id, r.row_idx): {
            "commodity": r.commodity,
            "price": r.price,
            "change": r.change,
            "extras": [(e.name, e.value) for e in r.extras],
        }
        for r in page_queries.ingest_rows(spark, data_dir).collect()
    }
    _same_rows(got, want_rows)
    status = {r.page_id: r.status for r in page_queries.snapshot_status(spark, data_dir).collect()}
    assert status == want_status
    choice = {r.page_id: r.table_idx for r in page_queries.select_best_score(spark, data_dir).collect()}
    assert choice == {k: v for k, v in want_choice.items()}


def test_script_ingest(spark, data_dir):
    want = {}
    for page_id, _url, status, html in _pages(data_dir):
        if _is_error(status) or html is None:
            continue
        _idx, rows = brute.script_page(html)
        for r in rows:
            want[(page_id, r["row_idx"])] = r
    got = {
        (r.page_id, r.row_idx): {
            "commodity": r.commodity,
            "price": r.price,
            "change": r.change,
            "extras": [(e.name, e.value) for e in r.extras],
        }
        for r in page_queries.ingest_rows_script(spark, data_dir).collect()
    }
    _same_rows(got, want)


def test_rows_named_by_their_headers(spark, data_dir):
    want = {}
    for page_id, _url, status, html in _pages(data_dir):
        tables = [] if _is_error(status) or not html else brute.extract_tables(html)
        if (idx := brute.best_score(tables)) is None:
            continue
        table = tables[idx]
        rows, headers = brute.data_rows(table), table["header_texts"]
        width = max(map(len, rows), default=len(headers))
        for n, row in enumerate(rows):
            named = [(h, brute.cell(row, i)) for i, h in enumerate(brute.reconcile(headers, width))]
            want[page_id, n] = (idx, named, width == len(headers))
    found = page_queries.rows_to_columns(spark, data_dir).collect()
    got = {(r.page_id, r.row_idx): (r.table_idx, [tuple(f) for f in r.fields], r.script_ok) for r in found}
    assert got == want and len(found) == len(want)


def _snapshots(data_dir):
    """Quote rows of every page that gives a snapshot, and those that a chart shows."""
    watch = _watch(data_dir)
    for page_id, _url, status, html in _pages(data_dir):
        if not _is_error(status) and html and (rows := brute.package_page(html, watch)[2]):
            yield page_id, rows, [r for r in rows if brute.name_key(r["commodity"]) in watch] or rows


def test_chart_series(spark, data_dir):
    prices, changes = {}, {}
    for page_id, _, shown in _snapshots(data_dir):
        for point, r in enumerate(shown, 1):
            prices[page_id, r["row_idx"]] = (point, r["commodity"], r["price"])
            change = r["change"]
            label = None if change is None else f"{Decimal(repr(change * 100)).quantize(Decimal('0.01'), ROUND_HALF_UP) + 0}%"
            changes[page_id, r["row_idx"]] = (r["commodity"], label, "up" if change and change > 0 else "not_up")
    found = page_queries.price_series(spark, data_dir).collect()
    assert {(r.page_id, r.row_idx): (r.point, r.commodity, r.price) for r in found} == prices and len(found) == len(prices)
    found = page_queries.change_series(spark, data_dir).collect()
    zero = {"-0.00%": "0.00%"}
    assert {(r.page_id, r.row_idx): (r.commodity, zero.get(r.change_label, r.change_label), r.direction) for r in found} == changes


def test_display_pages_of_ten_rows(spark, data_dir):
    want = {(p, r["row_idx"]): (n, n // 10, n < 5) for p, rows, _ in _snapshots(data_dir) for n, r in enumerate(rows)}
    found = page_queries.table_page(spark, data_dir).collect()
    assert {(r.page_id, r.row_idx): (r.position, r.table_page, r.preview) for r in found} == want and len(found) == len(want)


def test_columns_that_feed_tables_lack(spark, data_dir):
    con = duckdb.connect()
    tables = con.execute(
        f"SELECT capture_id, table_idx, any_value(headers), max(len(cells)) FROM read_parquet('{os.path.join(data_dir, 'feed_rows.parquet')}') GROUP BY 1, 2"
    ).fetchall()
    want = {}
    for capture_id, table_idx, headers, width in tables:
        package = brute.package_roles(brute.package_names(brute.reconcile(headers, width)))
        script = brute.script_roles(brute.script_names(headers))
        names = ["commodity", "price", "change"]
        lacks = lambda roles: [n for n, at in zip(names, roles) if at is None]
        want[capture_id, table_idx] = (lacks(package), [n for n in lacks(script) if n != "commodity"])
    found = feed_queries.add_missing_columns(spark, data_dir).collect()
    assert {(r.capture_id, r.table_idx): (r.added, r.added_script) for r in found} == want and len(found) == len(want)


def _feed(data_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT capture_id, table_idx, row_idx, headers, cells, captured "
        f"FROM read_parquet('{os.path.join(data_dir, 'feed_rows.parquet')}')"
    ).fetchall()
    tables = {}
    for capture_id, table_idx, row_idx, headers, cells, captured in rows:
        tables.setdefault((capture_id, table_idx), []).append((row_idx, list(headers), list(cells), captured))
    return tables


def test_feed_clean_quotes(spark, data_dir):
    want = {}
    for (capture_id, table_idx), rows in _feed(data_dir).items():
        width = max(len(r[2]) for r in rows)
        names = brute.package_names(brute.reconcile(rows[0][1], width))
        roles = brute.package_roles(names)
        c, p, x = roles
        out = []
        for row_idx, _headers, cells, captured in rows:
            cells = cells + [None] * (width - len(cells))
            commodity = brute.cell(cells, c)
            if commodity is None:
                continue
            price = brute.price_package(brute.cell(cells, p))
            out.append(
                {
                    "row_idx": row_idx,
                    "commodity": commodity,
                    "price": price if price is not None and price > 0 else None,
                    "change": brute.clamp(brute.change_package(brute.cell(cells, x))),
                    "extras": brute.extras(cells, names, roles),
                    "timestamp": brute.capture_time(captured) or "now",
                }
            )
        for r in brute.dedup(out, brute._frozen):
            want[(capture_id, table_idx, r["row_idx"])] = r
    got = {
        (r.capture_id, r.table_idx, r.row_idx): {
            "commodity": r.commodity,
            "price": r.price,
            "change": r.change,
            "extras": [(e.name, e.value) for e in r.extras],
        }
        for r in feed_queries.clean_quotes(spark, data_dir).collect()
    }
    _same_rows(got, want)
