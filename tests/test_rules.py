"""Value, header, role and selection rules on small rows built here, odd ones included."""

import pytest
from pyspark.sql import functions as F

from quotemill.functions.text import label_name, label_unit, normalize_names
from quotemill.operators import clean
from quotemill.operators import headers as hdr
from quotemill.operators.select import best_score, header_fallback


def one(spark, value, expr, type_name="string"):
    df = spark.createDataFrame([(value,)], f"x {type_name}")
    return df.select(expr(F.col("x")).alias("y")).first().y


PRICE_CASES = [
    # text, script rule, package rule (package keeps only positive prices)
    ("1,204.50", 1204.5, 1204.5),
    ("$12.50", None, 12.5),
    ("0", 0.0, None),
    ("-3", -3.0, None),
    ("n/a", None, None),
    ("", None, None),
    (None, 0.0, None),
    ("(12.5)", None, 12.5),
    ("1e3", 1000.0, 13.0),
    ("1.234,56", 1.23456, 1.23456),
    ("10-12", None, None),
    (" 7.5 ", 7.5, 7.5),
    ("Infinity", None, None),
    ("NaN", None, None),
    ("1d", None, 1.0),
]


@pytest.mark.parametrize("text,script,package", PRICE_CASES)
def test_price_rules(spark, text, script, package):
    assert one(spark, text, clean.price_script) == script
    assert one(spark, text, lambda c: clean.positive(clean.price_package(c))) == package


CHANGE_CASES = [
    # text, script change, package change (clamped)
    ("1.50%", 0.015, 0.015),
    ("1.5", 0.015, 0.015),
    ("-0.25%", -0.0025, -0.0025),
    ("250.00%", 2.5, 1.0),
    ("-1,200.00%", None, -1.0),
    ("n/a", None, 0.0),
    ("", None, 0.0),
    (None, 0.0, 0.0),
]


@pytest.mark.parametrize("text,script,package", CHANGE_CASES)
def test_change_rules(spark, text, script, package):
    got_script = one(spark, text, clean.change_script)
    got_package = one(spark, text, lambda c: clean.clamp(clean.change_package(c)))
    assert got_script == pytest.approx(script) if script is not None else got_script is None
    assert got_package == pytest.approx(package)


def test_unclamped_package_change(spark):
    assert one(spark, "-1,200.00%", clean.change_package) == pytest.approx(-12.0)
    assert one(spark, None, clean.change_package) is None


TIME_CASES = [
    ("2025-05-18 08:26:03", "2025-05-18 08:26:03"),
    (" 2025-05-18T08:26:03Z ", "2025-05-18 08:26:03"),
    ("2025-05-18 08:26:03.123456", "2025-05-18 08:26:03.123456"),
    ("18/05/2025 08:26", "2025-05-18 08:26:00"),
    ("31/02/2025 08:26", None),
    ("2025-05-18", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", TIME_CASES)
def test_capture_time(spark, text, want):
    got = one(spark, text, clean.capture_time)
    assert (str(got) if got is not None else None) == want


LABELS = [
    ("Corn\n\nUSd/Bu", "Corn", "USd/Bu"),
    ("Palladium \n\n USD/t oz.", "Palladium", "USD/t oz."),
    ("Gold", "Gold", None),
    ("Steel\nCNY/T", "Steel", "CNY/T"),
    ("Oat\n\n", "Oat", None),
    (" Rice ", "Rice", None),
]


@pytest.mark.parametrize("label,name,unit", LABELS)
def test_split_label(spark, label, name, unit):
    assert one(spark, label, label_name) == name
    assert one(spark, label, label_unit) == unit


def arr(spark, values, expr):
    df = spark.createDataFrame([(values,)], "x array<string>")
    return df.select(expr(F.col("x")).alias("y")).first().y


def test_normalize_names(spark):
    got = arr(spark, [" Last Price ", "%Chg", "YoY", "%"], lambda c: normalize_names(c, True))
    assert got == ["last_price", "percentchg", "yoy", "percent"]
    got = arr(spark, [" Last Price ", "%Chg"], lambda c: normalize_names(c, False))
    assert got == ["last_price", "%chg"]


@pytest.mark.parametrize(
    "headers,width,want",
    [
        (["A", "B"], 3, ["A", "B", "col_2"]),
        (["A", "B", "C"], 2, ["A", "B"]),
        ([], 2, ["col_0", "col_1"]),
        ([], 0, []),
        (["A", "B", "C"], 3, ["A", "B", "C"]),
    ],
)
def test_reconcile(spark, headers, width, want):
    df = spark.createDataFrame([(headers, width)], "h array<string>, w int")
    assert df.select(hdr.reconcile(F.col("h"), F.col("w")).alias("y")).first().y == want


def roles(spark, headers, rule, names):
    df = spark.createDataFrame([(headers,)], "h array<string>")
    r = df.select(rule(names(F.col("h"))).alias("r")).first().r
    return (r.commodity_pos, r.price_pos, r.change_pos)


ROLE_CASES = [
    # headers, script roles, package roles
    (["Grains", "Price", "%"], (0, 1, 2), (0, 1, 2)),
    (["Item", "Last Price", "Chg"], (0, 1, 2), (0, 1, 2)),
    (["Name", "Bid Price", "Ask Price"], (0, 2, None), (0, 1, None)),
    (["Name", "Price", "Chg", "%Chg"], (0, 1, 3), (0, 1, 2)),
    (["Rank", "Product", "Price"], (1, 2, None), (0, 2, None)),
    (["Price", "Change"], (None, 0, 1), (0, None, 1)),
    (["Price Change"], (None, None, 0), (0, None, None)),
    ([], (None, None, None), (None, None, None)),
]


@pytest.mark.parametrize("headers,script,package", ROLE_CASES)
def test_roles(spark, headers, script, package):
    assert roles(spark, headers, hdr.script_roles, hdr.script_names) == script
    assert roles(spark, headers, hdr.package_roles, hdr.package_names) == package


def test_label_first_column(spark):
    assert arr(spark, ["Grains", "Price"], hdr.label_first_column) == ["commodity", "Price"]
    assert arr(spark, ["Product Name", "Price"], hdr.label_first_column) == ["Product Name", "Price"]
    assert arr(spark, [], hdr.label_first_column) == []


SELECTION_CASES = [
    # (scores, flagged) in table order -> chosen index
    ([1, 5, 5], [False, False, False], 1),
    ([7, 2], [False, True], 1),
    ([7, 2, 3], [False, True, False], 2),
    ([7, 1], [False, True], None),
    ([7, 0], [False, True], 0),
    ([0, 1], [False, False], None),
    ([], [], None),
]


@pytest.mark.parametrize("scores,flags,want", SELECTION_CASES)
def test_best_score(spark, scores, flags, want):
    rows = [(i, f, s) for i, (s, f) in enumerate(zip(scores, flags))]
    df = spark.createDataFrame([(rows,)], "t array<struct<table_idx:int,flagged:boolean,score:bigint>>")
    assert df.select(best_score(F.col("t")).alias("c")).first().c.table_idx == want


def _table(idx, headers, rows):
    return (idx, "", headers, [(cells, "<tr>" + "".join(cells).lower(), None) for cells in rows])


TABLE_TYPE = (
    "t array<struct<table_idx:int,heading:string,header_texts:array<string>,"
    "rows:array<struct<cells:array<string>,markup:string,sym:string>>>>"
)


def test_header_fallback(spark):
    popcorn = _table(0, ["Name"], [["Popcorn"]])
    more = _table(1, ["Name"], [["Corn"], ["Wheat"]])
    df = spark.createDataFrame([([popcorn, more],)], TABLE_TYPE)
    c = df.select(header_fallback(F.col("t"), ["corn", "wheat"]).alias("c")).first().c
    assert (c.table_idx, c.rule) == (0, "term")
    last_price = _table(0, ["Last Price"], [["Gold"]])
    price = _table(1, [" x ", "PRICE"], [["Tin"]])
    df = spark.createDataFrame([([last_price, price],)], TABLE_TYPE)
    c = df.select(header_fallback(F.col("t"), ["corn"]).alias("c")).first().c
    assert (c.table_idx, c.rule) == (1, "header")
    df = spark.createDataFrame([([last_price],)], TABLE_TYPE)
    c = df.select(header_fallback(F.col("t"), ["corn"]).alias("c")).first().c
    assert c.table_idx is None


def test_dedup_array_keeps_first_and_order(spark):
    rows = [(3, "b", 1.0), (0, "a", None), (1, "b", 1.0), (2, "a", None), (4, "c", 2.0)]
    df = spark.createDataFrame([(rows,)], "x array<struct<row_idx:int,k:string,v:double>>")
    out = df.select(clean.dedup_array(F.col("x"), ["k", "v"]).alias("y")).first().y
    assert [r.row_idx for r in out] == [0, 1, 4]
