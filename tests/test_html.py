"""Table extraction rules on hand-written pages, and render-then-extract round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.functions.html_tables import extract_tables


def test_no_html():
    assert extract_tables(None) == []
    assert extract_tables("") == []
    assert extract_tables("<html><body><p>Down for maintenance</p></body></html>") == []


def test_script_comment_and_style_are_text():
    page = (
        "<script>var t = '<table><tr><td>corn</td></tr></table>';</script>"
        "<!-- <table><tr><td>wheat</td></tr></table> -->"
        "<style>table { color: red }</style><p>no tables</p>"
    )
    assert extract_tables(page) == []


def test_cells_entities_and_whitespace():
    page = "<TABLE><TR><TH> Name <TH>Price</TR><tr><td>Corn&nbsp;\n\n<div>USd/Bu</div></td><td> 1,204.50 </td></tr></table>"
    (t,) = extract_tables(page)
    assert t["header_texts"] == ["Name", "Price"]
    assert t["rows"][1]["cells"] == ["Corn\xa0\n\nUSd/Bu", "1,204.50"]
    assert extract_tables("<table><tr><td>a &amp; b</td></tr></table>")[0]["rows"][0]["cells"] == ["a & b"]


def test_unclosed_cells_and_rows():
    page = "<table><tr><th>A<th>B<tr><td>1<td>2<tr><td>3</table>"
    (t,) = extract_tables(page)
    assert [r["cells"] for r in t["rows"]] == [[], ["1", "2"], ["3"]]
    assert t["header_texts"] == ["A", "B"]


def test_th_in_body_rows_and_first_row_of_td():
    page = "<table><tr><td>first</td></tr><tr><th>Corn</th><td>1</td></tr></table>"
    (t,) = extract_tables(page)
    assert t["header_texts"] == ["Corn"]
    assert [r["cells"] for r in t["rows"]] == [["first"], ["1"]]


def test_nested_tables_count_in_both():
    page = "<table><tr><th>H</th></tr><tr><td>x<table><tr><td>inner</td></tr></table></td><td>y</td></tr></table>"
    outer, inner = extract_tables(page)
    assert (outer["table_idx"], inner["table_idx"]) == (0, 1)
    assert [r["cells"] for r in outer["rows"]] == [[], ["xinner", "inner", "y"], ["inner"]]
    assert [r["cells"] for r in inner["rows"]] == [["inner"]]


def test_heading_is_nearest_earlier_h2_or_h3_anywhere():
    page = (
        "<h2>Energy</h2><div><h3> Softs &amp; Grains </h3></div>"
        "<section><table><tr><td>a</td></tr></table></section><h2>Later</h2>"
        "<table><tr><td>b</td></tr></table>"
    )
    a, b = extract_tables(page)
    assert a["heading"] == "softs & grains"
    assert b["heading"] == "later"
    assert extract_tables("<table></table>")[0]["heading"] == ""


def test_markup_and_symbol():
    page = '<table><tr data-sym="S047" class="Q"><td>Corn</td></tr></table>'
    (t,) = extract_tables(page)
    assert t["rows"][0]["markup"] == '<tr data-sym="s047" class="q"><td>corn</td></tr>'
    assert t["rows"][0]["sym"] == "S047"


def test_header_only_table():
    (t,) = extract_tables("<table><tr><th>Name</th><th>Price</th></tr></table>")
    assert t["header_texts"] == ["Name", "Price"]
    assert [r["cells"] for r in t["rows"]] == [[]]


TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="<>&"), max_size=12)


def render(headers, rows) -> str:
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<html><body><h2>Section</h2><table><tr>{head}</tr>{body}</table></body></html>"


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXT, max_size=5), st.lists(st.lists(TEXT, min_size=1, max_size=5), max_size=6))
def test_render_then_extract_is_identity(headers, rows):
    (t,) = extract_tables(render(headers, rows))
    assert t["header_texts"] == [h.strip() for h in headers]
    assert [r["cells"] for r in t["rows"][1:]] == [[c.strip() for c in r] for r in rows]
    assert t["heading"] == "section"
