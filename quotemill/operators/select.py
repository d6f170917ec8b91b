"""Choosing the quote table of a page, by the package and by the script rule.

Both rules run over the page's array of tables on the page's own row, so
no shuffle on page_id is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.text import let
from quotemill.operators.extract import heading_flag, term_array, term_score

MIN_BEST_SCORE = 2


def scored_tables(tables: Column, terms: list[str] | Column, use_headings: bool | Column = True) -> Column:
    """table_idx, flagged and score of every table of a page; no table is flagged unless ``use_headings``."""
    return F.transform(
        tables,
        lambda t: F.struct(
            t["table_idx"].alias("table_idx"),
            (heading_flag(t["heading"]) & F.lit(use_headings)).alias("flagged"),
            term_score(t["rows"], terms).alias("score"),
        ),
    )


def best_score(scored: Column, min_score: int = MIN_BEST_SCORE) -> Column:
    """struct(table_idx, score) of the package choice, null fields when none.

    Tables are scanned in order; one takes the lead when its heading is
    flagged and it scores above 0, or when it scores strictly above the
    leader.  The final leader needs at least ``min_score``.
    """
    start = F.struct(F.lit(None).cast("int").alias("table_idx"), F.lit(0).cast("long").alias("score"))
    leader = F.aggregate(
        scored,
        start,
        lambda acc, t: F.when(
            (t["flagged"] & (t["score"] > 0)) | (t["score"] > acc["score"]),
            F.struct(t["table_idx"].alias("table_idx"), t["score"].alias("score")),
        ).otherwise(acc),
    )

    def final(lead: Column) -> Column:
        ok = lead["table_idx"].isNotNull() & (lead["score"] >= min_score)
        return F.struct(
            F.when(ok, lead["table_idx"]).alias("table_idx"),
            F.when(ok, lead["score"]).alias("score"),
        )

    return let(leader, final)


def _term_in_cells(rows: Column, terms: list[str]) -> Column:
    t = term_array(terms)
    return F.exists(
        rows,
        lambda r: F.exists(
            r["cells"], lambda c: F.exists(t, lambda x: F.lower(c).contains(x))
        ),
    )


def first_term_table(tables: Column, terms: list[str]) -> Column:
    """Smallest table_idx with a td cell (any row) containing a term, else null."""
    hits = F.filter(tables, lambda t: _term_in_cells(t["rows"], terms))
    return F.get(hits, 0)["table_idx"]


def first_price_header_table(tables: Column) -> Column:
    """Smallest table_idx with a th whose lower-cased text is exactly 'price', else null."""
    hits = F.filter(
        tables, lambda t: F.exists(t["header_texts"], lambda h: F.lower(h) == "price")
    )
    return F.get(hits, 0)["table_idx"]


def header_fallback(tables: Column, terms: list[str]) -> Column:
    """struct(table_idx, rule) of the script choice: term table, else 'price' header table."""
    term = first_term_table(tables, terms)
    header = first_price_header_table(tables)
    return F.struct(
        F.coalesce(term, header).alias("table_idx"),
        F.when(term.isNotNull(), F.lit("term")).when(header.isNotNull(), F.lit("header")).alias("rule"),
    )
