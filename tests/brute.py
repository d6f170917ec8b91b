"""Plain-Python versions of the page and feed rules, row by row, to check the Spark plans.

Slow and single-process on purpose: they restate each rule as directly as
possible, with none of the array or aggregate machinery of the library.
"""

from __future__ import annotations

import math
import re

from quotemill.functions.html_tables import extract_tables

TERMS = ["corn", "wheat", "soybeans", "sugar", "coffee", "cocoa", "rice"]
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SIGNED = re.compile(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$")
BREAK = re.compile(r"\s*[\r\n]\s*")


ISO_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$")
DAY_FIRST = re.compile(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$")


def capture_time(text):
    """Parsed capture time, or None."""
    import datetime as dt

    if text is None:
        return None
    s = text.strip()
    try:
        if ISO_TIME.match(s):
            return dt.datetime.fromisoformat(s.rstrip("Z").replace("T", " "))
        if DAY_FIRST.match(s):
            return dt.datetime.strptime(s, "%d/%m/%Y %H:%M")
    except ValueError:
        return None
    return None


def num(text, pattern=DECIMAL):
    if text is None or not pattern.match(text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def name_key(label):
    if label is None:
        return None
    return BREAK.split(label, 1)[0].strip().lower()


def price_package(t):
    return None if t is None else num(re.sub(r"[^0-9.\-]", "", t), SIGNED)


def price_script(t):
    return 0.0 if t is None else num(t.replace(",", "").strip())


def change_package(t):
    if t is None:
        return None
    v = num(t.replace("%", "").replace(",", "").strip())
    return None if v is None else v / 100


def change_script(t):
    if t is None:
        return 0.0
    v = num(t.replace("%", "").strip())
    return None if v is None else v / 100


def clamp(v):
    return min(max(0.0 if v is None else v, -1.0), 1.0)


def package_names(headers):
    return [h.strip().replace(" ", "_").replace("%", "percent").lower() for h in headers]


def script_names(headers):
    return [h.strip().replace(" ", "_").lower() for h in headers]


def package_roles(names):
    if not names:
        return None, None, None
    role = []
    for n in names:
        if any(k in n for k in ("commodity", "name", "item")):
            role.append("c")
        elif "price" in n:
            role.append("p")
        elif any(k in n for k in ("change", "chg", "percent")):
            role.append("x")
        else:
            role.append(None)
    if "c" in role:
        c = role.index("c")
        skip = None
    else:
        c, skip = 0, 0

    def first(code):
        for i, r in enumerate(role):
            if r == code and i != skip:
                return i
        return None

    return c, first("p"), first("x")


def script_roles(names):
    if not names:
        return None, None, None
    c = p = x = None
    for i, n in enumerate(names):
        if any(k in n for k in ("commodity", "name", "energy")) or n in ("item", "product"):
            c = i
        if "price" in n:
            p = i
        if "change" in n or "chg" in n or n == "%":
            x = i
    if c is None:
        c = 0
    price = None if p == x else p
    com = None if c in (p, x) else c
    return com, price, x


def reconcile(header_texts, width):
    return [header_texts[i] if i < len(header_texts) else f"col_{i}" for i in range(width)]


def best_score(tables, terms=TERMS):
    leader, lead_score = None, 0
    for t in tables:
        score = sum(1 for r in t["rows"] for term in terms if term in r["markup"])
        flagged = "agricult" in t["heading"] or "soft" in t["heading"]
        if (flagged and score > 0) or score > lead_score:
            leader, lead_score = t["table_idx"], score
    return leader if leader is not None and lead_score >= 2 else None


def header_fallback(tables, terms=TERMS):
    for t in tables:
        if any(term in c.lower() for r in t["rows"] for c in r["cells"] for term in terms):
            return t["table_idx"]
    for t in tables:
        if any(h.lower() == "price" for h in t["header_texts"]):
            return t["table_idx"]
    return None


def data_rows(table):
    return [r["cells"] for r in table["rows"][1:] if r["cells"]]


def cell(cells, pos):
    return cells[pos] if pos is not None and pos < len(cells) else None


def dedup(rows, key):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["row_idx"]):
        k = key(r)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _frozen(r):
    return (r["commodity"], r["price"], r["change"], r.get("timestamp"), tuple(r["extras"]))


def extras(cells, names, roles):
    return [(n, cell(cells, i)) for i, n in enumerate(names) if i not in roles]


def package_page(html, watch):
    """(status-ish, chosen table, quote rows) of one page by the package rules."""
    tables = extract_tables(html)
    if not tables:
        return "no_table", None, []
    idx = best_score(tables)
    if idx is None:
        return "no_match", None, []
    t = tables[idx]
    rows = data_rows(t)
    width = max((len(r) for r in rows), default=len(t["header_texts"]))
    names = package_names(reconcile(t["header_texts"], width))
    roles = package_roles(names)
    c, p, x = roles
    hits = sum(1 for r in rows if name_key(cell(r, c)) in watch)
    if not rows or c is None or hits < 2:
        return "invalid", idx, []
    out = []
    for i, r in enumerate(rows):
        commodity = cell(r, c)
        if commodity is None:
            continue
        price = price_package(cell(r, p))
        out.append(
            {
                "row_idx": i,
                "commodity": commodity,
                "price": price if price is not None and price > 0 else None,
                "change": clamp(change_package(cell(r, x))),
                "extras": extras(r, names, roles),
            }
        )
    out = dedup(out, _frozen)
    return ("ok" if out else "empty"), idx, out


def script_page(html):
    tables = extract_tables(html)
    idx = header_fallback(tables) if tables else None
    if idx is None:
        return None, []
    t = tables[idx]
    rows = data_rows(t)
    headers = t["header_texts"]
    if rows and max(len(r) for r in rows) != len(headers):
        return idx, []
    names = script_names(headers)
    roles = script_roles(names)
    c, p, x = roles
    if c is None:
        return idx, []
    out = []
    for i, r in enumerate(rows):
        filled = [("0" if v is None else v) for v in (r + [None] * (len(headers) - len(r)))]
        out.append(
            {
                "row_idx": i,
                "commodity": filled[c],
                "price": 0.0 if p is None else price_script(filled[p]),
                "change": 0.0 if x is None else change_script(filled[x]),
                "extras": extras(filled, names, roles),
            }
        )
    return idx, dedup(out, _frozen)
