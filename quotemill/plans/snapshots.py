"""Captured pages to quote snapshots, by the package and by the script rules.

Plan shape: scan -> parse (one Python pass per page) -> per-page array
expressions (choose a table, reconcile headers, map roles, validate) ->
explode the chosen table's rows -> typed quote columns -> one grouped
aggregate that removes rows equal after parsing, and page copies with them.
Only the compact quote rows cross the single shuffle; page bodies never do.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import let, name_key
from quotemill.operators import clean, headers as hdr
from quotemill.operators.extract import DEFAULT_TERMS, data_rows, parse_pages, term_array
from quotemill.operators.select import best_score, header_fallback, scored_tables
from quotemill.session import new_run_dir

MIN_WATCH_ROWS = 2

QUOTE_COLUMNS = ["page_id", "url", "row_idx", "commodity", "price", "change", "timestamp", "extras"]


def is_error(status: Column) -> Column:
    return F.coalesce(status.between(400, 599), F.lit(False))


def single_pages(pages: DataFrame) -> DataFrame:
    """Every page once, with only the bodies of repeated pages shuffled.

    The ids that repeat are written to a table of their own first.  Spark knows its size,
    and joins pages with it where they are read if it is small.
    """
    spark = pages.sparkSession
    path = new_run_dir(spark, "repeated-pages")
    pages.groupBy("page_id").agg(F.count("*").alias("n")).where("n > 1").select("page_id").write.parquet(path)
    repeated = spark.read.schema("page_id long").parquet(path)
    copies = pages.join(repeated, "page_id", "left_semi").dropDuplicates(["page_id"])
    return pages.join(repeated, "page_id", "left_anti").unionByName(copies).select(*pages.columns)


def scan(pages: DataFrame) -> DataFrame:
    """Pages that are not error responses (status null or outside 400-599)."""
    return pages.where(~is_error(F.col("http_status")))


# Page columns the parse passes through; Catalyst cannot prune columns
# through the Python step, so unused ones are dropped before it.
PAGE_INPUT_COLUMNS = ["page_id", "url", "fetched_at", "http_status", "html"]


def parsed_pages(pages: DataFrame, keep_html: bool = False) -> DataFrame:
    """All pages with their tables; error responses are not parsed and have no tables."""
    pages = pages.select(*PAGE_INPUT_COLUMNS).withColumn("no_body", F.coalesce(F.col("html") == "", F.lit(True)))
    cols = [c for c in pages.columns]
    gated = pages.select(
        *[
            F.when(~is_error(F.col("http_status")), F.col("html")).alias("html") if c == "html" else c
            for c in cols
        ]
    )
    out = parse_pages(gated, keep_html=keep_html)
    return out.withColumn("error", is_error(F.col("http_status")))


def watch_hits(rows: Column, commodity_pos: Column, watch: list[str] | Column) -> Column:
    """Number of data rows whose commodity cell's name, lower-cased, is a watchlist term."""
    w = term_array(watch)
    return F.size(
        F.filter(
            rows,
            lambda r: F.coalesce(
                F.array_contains(w, name_key(clean.cell_at(r, commodity_pos))), F.lit(False)
            ),
        )
    ).cast("long")


def _page_fields(names: list[str]) -> list[Column]:
    return [F.col("p")[n].alias(n) for n in names]


def with_page_struct(parsed: DataFrame, p: Column, names: list[str]) -> DataFrame:
    """Attach the per-page struct ``p`` and spread its fields, dropping ``tables``.

    ``p`` is produced by a one-row explode: filters later placed on its
    fields (by callers, or inferred by Spark for an explode of ``quotes``)
    cannot be pushed below a generator, so the per-page expression is
    evaluated exactly once per page.
    """
    keep = [c for c in parsed.columns if c != "tables"]
    one = parsed.select(*keep, F.explode(F.array(p)).alias("p"))
    return one.select(*keep, *_page_fields(names))


def _empty(type_name: str) -> Column:
    return F.array().cast(type_name)

PACKAGE_FIELDS = [
    "n_tables", "chosen", "rows", "header_texts", "width", "headers", "names", "roles",
    "data_rows", "watch_rows", "passed", "has_commodity", "quotes",
]

QUOTE_VALUES = ["commodity", "price", "change", "timestamp", "extras"]


def package_pages(
    parsed: DataFrame, watch: list[str] | Column, score_terms: list[str] | Column = DEFAULT_TERMS, use_headings: bool | Column = True
) -> DataFrame:
    """One row per page with the package choice, its reconciled table and validation."""
    return with_page_struct(parsed, package_struct(watch, score_terms, use_headings), PACKAGE_FIELDS)


LISTS = "array<struct<list_name:string,terms:array<string>>>"


def package_pages_by_list(parsed: DataFrame, lists: dict[str, list[str]]) -> DataFrame:
    """One row per page and watchlist (``list_name``), with the table that the list's own terms choose.

    Section headings speak for tables of the agricultural list alone.  The lists are rows
    beside each page, so pages are parsed once and the plan does not grow with the lists.
    """
    rows = json.dumps([{"list_name": name, "terms": terms} for name, terms in lists.items()])
    listed = parsed.select("*", F.explode(F.from_json(F.lit(rows), LISTS)).alias("list")).select(*parsed.columns, "list.*")
    return package_pages(listed, F.col("terms"), F.col("terms"), F.col("list_name") == "agri")


def package_struct(
    watch: list[str] | Column, score_terms: list[str] | Column = DEFAULT_TERMS, use_headings: bool | Column = True
) -> Column:
    """Per-page package result as one struct over the page's ``tables`` column.

    Adds: n_tables, chosen (struct table_idx, score), rows (data-row cells),
    header_texts, width, headers, names, roles, data_rows, watch_rows,
    passed, has_commodity (some row has a commodity cell).  All are built in
    one expression whose intermediates are bound once.
    """
    tables = F.col("tables")

    def with_table(chosen):
        table = F.get(tables, chosen["table_idx"])
        return let(
            F.struct(
                F.coalesce(data_rows(table["rows"]), _empty("array<array<string>>")).alias("rows"),
                F.coalesce(table["header_texts"], _empty("array<string>")).alias("header_texts"),
            ),
            lambda t: let(
                hdr.table_width(t["rows"], t["header_texts"]),
                lambda width: let(
                    hdr.reconcile(t["header_texts"], width),
                    lambda headers: let(
                        hdr.package_names(headers),
                        lambda names: let(
                            hdr.package_roles(names),
                            lambda roles: _package_fields(chosen, t, width, headers, names, roles, watch),
                        ),
                    ),
                ),
            ),
        )

    return let(best_score(scored_tables(tables, score_terms, use_headings)), with_table)


def _package_fields(chosen, t, width, headers, names, roles, watch) -> Column:
    cpos = roles["commodity_pos"]
    rows = t["rows"]
    data = F.size(rows).cast("long")
    hits = watch_hits(rows, cpos, watch)
    passed = chosen["table_idx"].isNotNull() & (data >= 1) & cpos.isNotNull() & (hits >= MIN_WATCH_ROWS)
    return F.struct(
        F.size(F.col("tables")).alias("n_tables"),
        chosen.alias("chosen"),
        rows.alias("rows"),
        t["header_texts"].alias("header_texts"),
        width.alias("width"),
        headers.alias("headers"),
        names.alias("names"),
        roles.alias("roles"),
        data.alias("data_rows"),
        hits.alias("watch_rows"),
        passed.alias("passed"),
        F.exists(rows, lambda r: clean.cell_at(r, cpos).isNotNull()).alias("has_commodity"),
        F.when(passed, package_rows(rows, names, roles)).otherwise(_empty(QUOTE_ARRAY)).alias("quotes"),
    )


QUOTE_ARRAY = (
    "array<struct<row_idx:int,commodity:string,price:double,change:double,"
    "timestamp:timestamp_ntz,extras:array<struct<name:string,value:string>>>>"
)


def _typed_row(i: Column, q: dict[str, Column]) -> Column:
    return F.struct(
        i.cast("int").alias("row_idx"),
        q["commodity"].alias("commodity"),
        q["price"].alias("price"),
        q["change"].alias("change"),
        clean.whole_second(F.col("fetched_at")).alias("timestamp"),
        q["extras"].alias("extras"),
    )


def package_rows(rows: Column, names: Column, roles: Column) -> Column:
    """Cleaned, de-duplicated quote rows of one table by the package rules."""
    typed = F.transform(rows, lambda cells, i: _typed_row(i, clean.package_quote(cells, names, roles)))
    kept = F.filter(typed, lambda r: r["commodity"].isNotNull())
    return clean.dedup_array(kept, QUOTE_VALUES)


def script_rows(rows: Column, header_texts: Column, names: Column, roles: Column) -> Column:
    """Cleaned, de-duplicated quote rows of one table by the script rules."""
    typed = F.transform(
        rows,
        lambda cells, i: _typed_row(
            i, clean.script_quote(clean.fill_zero(hdr.pad(cells, F.size(header_texts))), names, roles)
        ),
    )
    return clean.dedup_array(typed, QUOTE_VALUES)


def package_status(frame: Column | None = None) -> Column:
    """First reason a page gives no snapshot, or 'ok'."""
    return (
        F.when(F.col("error"), F.lit("http_error"))
        .when(F.col("blank"), F.lit("no_html"))
        .when(F.col("n_tables") == 0, F.lit("no_table"))
        .when(F.col("chosen.table_idx").isNull(), F.lit("no_match"))
        .when(~F.col("passed"), F.lit("invalid"))
        .when(~F.col("has_commodity"), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


STATUS_MESSAGES = {
    "ok": "snapshot produced",
    "http_error": "the fetch returned an HTTP error status",
    "no_html": "the response has no body",
    "no_table": "the page holds no table",
    "no_match": "no table scores enough watchlist terms",
    "invalid": "the chosen table lacks data rows, a commodity column or two watchlist commodities",
    "empty": "no rows are left after cleaning",
}


def status_message(status: Column) -> Column:
    out = F.lit(None).cast("string")
    expr = None
    for k, v in STATUS_MESSAGES.items():
        expr = (F.when(status == k, F.lit(v)) if expr is None else expr.when(status == k, F.lit(v)))
    return expr.otherwise(out)


def explode_quotes(frame: DataFrame) -> DataFrame:
    """One row per quote of each page's ``quotes`` array; page copies count once."""
    rows = frame.select("page_id", "url", F.explode("quotes").alias("q")).select("page_id", "url", "q.*")
    return rows.dropDuplicates(["page_id", "row_idx"]).select(*QUOTE_COLUMNS)


def package_quotes(frame: DataFrame) -> DataFrame:
    """Cleaned quote rows of the pages that pass validation (package rules)."""
    return explode_quotes(frame)


def ingest(pages: DataFrame, watch: list[str]) -> DataFrame:
    """Package-rule quote rows of every page, one per surviving (page_id, row_idx)."""
    return package_quotes(package_pages(parsed_pages(pages), watch))


SCRIPT_FIELDS = [
    "n_tables", "chosen", "rows", "header_texts", "width", "script_ok", "names", "roles", "quotes",
]


def script_pages(parsed: DataFrame, terms: list[str] = DEFAULT_TERMS) -> DataFrame:
    """One row per page with the script choice and its table."""
    return with_page_struct(parsed, script_struct(terms), SCRIPT_FIELDS)


def script_struct(terms: list[str] = DEFAULT_TERMS) -> Column:
    """Per-page script result as one struct over the page's ``tables`` column.

    Adds: n_tables, chosen (struct table_idx, rule), rows, header_texts,
    width (widest data row), script_ok, names, roles.
    """
    tables = F.col("tables")

    def with_table(chosen):
        table = F.get(tables, chosen["table_idx"])
        return let(
            F.struct(
                F.coalesce(data_rows(table["rows"]), _empty("array<array<string>>")).alias("rows"),
                F.coalesce(table["header_texts"], _empty("array<string>")).alias("header_texts"),
            ),
            lambda t: let(
                hdr.script_names(t["header_texts"]),
                lambda names: let(
                    hdr.script_roles(names), lambda roles: _script_fields(chosen, t, names, roles)
                ),
            ),
        )

    return let(header_fallback(tables, terms), with_table)


def _script_fields(chosen, t, names, roles) -> Column:
    rows = t["rows"]
    width = F.aggregate(rows, F.lit(0), lambda acc, r: F.greatest(acc, F.size(r)))
    script_ok = (F.size(rows) == 0) | (width == F.size(t["header_texts"]))
    ok = chosen["table_idx"].isNotNull() & script_ok & roles["commodity_pos"].isNotNull()
    return F.struct(
        F.size(F.col("tables")).alias("n_tables"),
        chosen.alias("chosen"),
        rows.alias("rows"),
        t["header_texts"].alias("header_texts"),
        width.alias("width"),
        script_ok.alias("script_ok"),
        names.alias("names"),
        roles.alias("roles"),
        F.when(ok, script_rows(rows, t["header_texts"], names, roles))
        .otherwise(_empty(QUOTE_ARRAY))
        .alias("quotes"),
    )


def script_quotes(frame: DataFrame) -> DataFrame:
    """Cleaned quote rows of the script choice (no validation)."""
    return explode_quotes(frame)


def ingest_script(pages: DataFrame, terms: list[str] = DEFAULT_TERMS) -> DataFrame:
    return script_quotes(script_pages(parsed_pages(pages), terms))
