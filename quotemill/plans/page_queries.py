"""Queries over captured quote pages: extraction, selection, snapshots and status.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.text import name_key
from quotemill.operators import clean
from quotemill.operators import headers as hdr
from quotemill.operators.ordered import max_before, previous_in_order
from quotemill.operators.extract import DEFAULT_TERMS, data_rows, explode_tables, heading_flag, term_score
from quotemill.operators.select import best_score, first_term_table, header_fallback, scored_tables
from quotemill.operators.stats import snapshot_statistics
from quotemill.plans import snapshots as snap
from quotemill.session import ensure_checkpoint_dir
from quotemill.sources.tables import read_pages, read_terms, table_path, watchlist


def pages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, table_path(data_dir, "quote_pages"))


def watch_of(spark: SparkSession, data_dir: str, list_name: str = "agri") -> list[str]:
    return watchlist(read_terms(spark, table_path(data_dir, "watch_terms")), list_name)


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per table of every non-error page (page copies not yet removed)."""
    return explode_tables(snap.parsed_pages(pages_of(spark, data_dir)), "page_id")


# -- scans and extraction -------------------------------------------------


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured pages, each fetch once, without error responses."""
    return snap.single_pages(snap.scan(pages_of(spark, data_dir)))


def html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = explode_tables(snap.parsed_pages(snap.single_pages(snap.scan(pages_of(spark, data_dir)))), "page_id")
    rows = F.transform("rows", lambda r: F.struct(r["cells"].alias("cells"), r["markup"].alias("markup")))
    return t.select("page_id", "table_idx", "heading", "header_texts", rows.alias("rows"))


def table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir).select("page_id", "table_idx", F.posexplode("header_texts").alias("pos", "header"))
    return t.select("page_id", "table_idx", F.col("pos").cast("int").alias("pos"), "header").dropDuplicates(
        ["page_id", "table_idx", "pos"]
    )


def table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir).select(
        "page_id", "table_idx", F.posexplode(data_rows(F.col("rows"))).alias("row_idx", "cells")
    )
    return t.select("page_id", "table_idx", F.col("row_idx").cast("int").alias("row_idx"), "cells").dropDuplicates(
        ["page_id", "table_idx", "row_idx"]
    )


def table_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir).select("page_id", "table_idx", "heading")
    return t.withColumn("flagged", heading_flag(F.col("heading"))).dropDuplicates(["page_id", "table_idx"])


def table_term_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return t.select("page_id", "table_idx", term_score(F.col("rows"), DEFAULT_TERMS).alias("score")).dropDuplicates(
        ["page_id", "table_idx"]
    )


# -- table choice ---------------------------------------------------------


def _page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.parsed_pages(pages_of(spark, data_dir)).select("page_id", "tables")


def select_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _page_tables(spark, data_dir)
    out = p.select("page_id", first_term_table(F.col("tables"), DEFAULT_TERMS).alias("table_idx"))
    return out.where(F.col("table_idx").isNotNull()).dropDuplicates(["page_id"])


def select_header_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _page_tables(spark, data_dir)
    out = p.select("page_id", header_fallback(F.col("tables"), DEFAULT_TERMS).alias("c")).select("page_id", "c.*")
    return out.where(F.col("table_idx").isNotNull()).dropDuplicates(["page_id"])


def select_best_score(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _page_tables(spark, data_dir)
    choice = best_score(scored_tables(F.col("tables"), DEFAULT_TERMS))
    out = p.select("page_id", F.explode(F.array(choice)).alias("c")).select("page_id", "c.*")
    return out.where(F.col("table_idx").isNotNull()).dropDuplicates(["page_id"])


# -- headers and roles per table -------------------------------------------


def _reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir).select("page_id", "table_idx", "header_texts", data_rows(F.col("rows")).alias("data"))
    t = t.withColumn("width", hdr.table_width(F.col("data"), F.col("header_texts")))
    return t.withColumn("headers", hdr.reconcile(F.col("header_texts"), F.col("width")))


def reconcile_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconciled(spark, data_dir).select("page_id", "table_idx", "width", "headers").dropDuplicates(
        ["page_id", "table_idx"]
    )


def label_first_column(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reconciled(spark, data_dir)
    return r.select("page_id", "table_idx", hdr.label_first_column(F.col("headers")).alias("headers")).dropDuplicates(
        ["page_id", "table_idx"]
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reconciled(spark, data_dir)
    return r.select(
        "page_id",
        "table_idx",
        hdr.package_names(F.col("headers")).alias("names"),
        hdr.script_names(F.col("header_texts")).alias("names_script"),
    ).dropDuplicates(["page_id", "table_idx"])


def map_roles_script(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir).select(
        "page_id", "table_idx", hdr.script_roles(hdr.script_names(F.col("header_texts"))).alias("r")
    )
    return t.select("page_id", "table_idx", "r.*").dropDuplicates(["page_id", "table_idx"])


def map_roles_package(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reconciled(spark, data_dir)
    t = r.select("page_id", "table_idx", hdr.package_roles(hdr.package_names(F.col("headers"))).alias("r"))
    return t.select("page_id", "table_idx", "r.*").dropDuplicates(["page_id", "table_idx"])


def stamp_capture_time(spark: SparkSession, data_dir: str) -> DataFrame:
    p = snap.scan(pages_of(spark, data_dir))
    return p.select("page_id", clean.whole_second("fetched_at").alias("timestamp")).dropDuplicates(["page_id"])


# -- chosen table, validation, snapshots ------------------------------------


def package_frame(spark: SparkSession, data_dir: str, list_name: str = "agri") -> DataFrame:
    """Per-page package frame over every page, error responses included."""
    return snap.package_pages(snap.parsed_pages(pages_of(spark, data_dir)), watch_of(spark, data_dir, list_name))


def rows_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    f = package_frame(spark, data_dir)
    chosen = F.col("chosen.table_idx")
    script_ok = F.col("width") == F.size("header_texts")
    rows = f.select(
        "page_id",
        chosen.alias("table_idx"),
        script_ok.alias("script_ok"),
        "headers",
        F.posexplode(F.when(chosen.isNotNull(), F.col("rows"))).alias("row_idx", "cells"),
    )
    return rows.select(
        "page_id",
        "table_idx",
        F.col("row_idx").cast("int").alias("row_idx"),
        F.transform(
            F.col("headers"), lambda h, i: F.struct(h.alias("name"), F.get(F.col("cells"), i).alias("value"))
        ).alias("fields"),
        "script_ok",
    ).dropDuplicates(["page_id", "row_idx"])


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    f = package_frame(spark, data_dir)
    out = f.where(F.col("chosen.table_idx").isNotNull()).select(
        "page_id", F.col("chosen.table_idx").alias("table_idx"), "data_rows", "watch_rows", "passed"
    )
    return out.dropDuplicates(["page_id"])


def ingest_rows(spark: SparkSession, data_dir: str, list_name: str = "agri") -> DataFrame:
    """Package-rule quote rows of every page (the snapshot rows)."""
    return snap.package_quotes(package_frame(spark, data_dir, list_name))


def ingest_rows_script(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.script_quotes(snap.script_pages(snap.parsed_pages(pages_of(spark, data_dir)), DEFAULT_TERMS))


def status_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page: url, fetched_at, http_status, status, rows."""
    f = package_frame(spark, data_dir)
    out = f.select(
        "page_id",
        "url",
        "fetched_at",
        "http_status",
        snap.package_status().alias("status"),
        F.size("quotes").cast("long").alias("rows"),
        "no_body",
    )
    return out.dropDuplicates(["page_id"])


def snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    s = status_frame(spark, data_dir)
    return s.select("page_id", "status", "rows", snap.status_message(F.col("status")).alias("message"))


def profile_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script and package choice and row count per page, from one parse of each page."""
    pages = snap.scan(pages_of(spark, data_dir)).where(F.col("html").isNotNull())
    parsed = snap.parsed_pages(pages)
    both = parsed.select(
        "page_id",
        snap.package_struct(watch_of(spark, data_dir)).alias("pkg"),
        snap.script_struct(DEFAULT_TERMS).alias("scr"),
    )
    out = both.select(
        "page_id",
        F.col("scr.chosen.table_idx").alias("script_table_idx"),
        F.col("pkg.chosen.table_idx").alias("package_table_idx"),
        F.size("scr.quotes").cast("long").alias("script_rows"),
        F.size("pkg.quotes").cast("long").alias("package_rows"),
    )
    same = F.coalesce(F.col("script_table_idx") == F.col("package_table_idx"), F.lit(False))
    return out.withColumn("same_table", same).dropDuplicates(["page_id"])


# -- snapshots and their report series -----------------------------------------


def _shown_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the quotes a chart shows: the watchlist rows if any, else all, in row order.

    Decided inside each page's own quote array, so no window or shuffle by
    page is needed; ``point`` is the 1-based position among shown rows.
    """
    from quotemill.operators.report import on_watchlist

    watch = watch_of(spark, data_dir)
    f = package_frame(spark, data_dir).select("page_id", "quotes")
    hits = F.filter("quotes", lambda q: on_watchlist(q["commodity"], watch))
    shown = F.when(F.size(hits) > 0, hits).otherwise(F.col("quotes"))
    rows = f.select("page_id", F.posexplode(shown).alias("pos", "q"))
    rows = rows.select("page_id", (F.col("pos") + 1).cast("int").alias("point"), "q.*")
    return rows.dropDuplicates(["page_id", "row_idx"])


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shown_quotes(spark, data_dir).select("page_id", "row_idx", "point", "commodity", "price")


def change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    from quotemill.operators.report import change_label, direction

    shown = _shown_quotes(spark, data_dir)
    return shown.select(
        "page_id",
        "row_idx",
        "commodity",
        "change",
        change_label(F.col("change")).alias("change_label"),
        direction(F.col("change")).alias("direction"),
    )


def display_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from quotemill.operators.report import number_text, title_case

    q = ingest_rows(spark, data_dir)
    dash = F.lit("-")
    fixed = F.array(
        F.struct(F.lit("Commodity").alias("label"), F.coalesce(F.col("commodity"), dash).alias("value")),
        F.struct(F.lit("Price").alias("label"), F.coalesce(number_text(F.col("price")), dash).alias("value")),
        F.struct(F.lit("Change").alias("label"), F.coalesce(number_text(F.col("change")), dash).alias("value")),
        F.struct(
            F.lit("Timestamp").alias("label"),
            F.coalesce(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"), dash).alias("value"),
        ),
    )
    extra = F.transform(
        "extras",
        lambda e: F.struct(title_case(e["name"]).alias("label"), F.coalesce(e["value"], dash).alias("value")),
    )
    return q.select("page_id", "row_idx", F.concat(fixed, extra).alias("cells"))


def table_page(spark: SparkSession, data_dir: str, size: int = 10, preview: int = 5) -> DataFrame:
    """Display page of ten rows and preview flag of every snapshot row, from its position in the page's array."""
    f = package_frame(spark, data_dir).select("page_id", "quotes")
    rows = f.select("page_id", F.posexplode("quotes").alias("position", "q"))
    rows = rows.select("page_id", F.col("q.row_idx").alias("row_idx"), F.col("position").cast("int").alias("position"))
    rows = rows.dropDuplicates(["page_id", "row_idx"])
    return rows.withColumns(
        {
            "table_page": F.floor(F.col("position") / size).cast("int"),
            "preview": F.col("position") < preview,
        }
    )


# -- fetch health --------------------------------------------------------------


def capture_gaps(spark: SparkSession, data_dir: str, max_gap_minutes: float = 60.0) -> DataFrame:
    ok = status_frame(spark, data_dir).where(F.col("status") == "ok").select("url", "page_id", "fetched_at")
    pairs = previous_in_order(ok, ["url"], ["fetched_at", "page_id"], ["page_id", "fetched_at"], F.to_date("fetched_at"))
    micros = F.unix_micros(F.col("fetched_at").cast("timestamp")) - F.unix_micros(
        F.col("prev_fetched_at").cast("timestamp")
    )
    pairs = pairs.withColumn("gap_minutes", micros / 60e6)
    return pairs.where(F.col("gap_minutes") > max_gap_minutes).select(
        "url", "prev_page_id", "page_id", "prev_fetched_at", "fetched_at", "gap_minutes"
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    s = status_frame(spark, data_dir)
    out = s.groupBy("url", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") == "http_error").alias("errors"),
        F.count_if(F.col("no_body")).alias("no_body"),
        F.count_if(F.col("status") == "ok").alias("ok"),
    )
    return out.withColumn("ok_rate", F.col("ok") / F.col("pages"))


def duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-identical bodies per url, grouped on a SHA-256 digest so bodies never cross a shuffle."""
    p = pages_of(spark, data_dir).where(F.col("html").isNotNull() & (F.col("html") != ""))
    p = p.select("url", "page_id", "fetched_at", F.sha2("html", 256).alias("digest"), F.length("html").alias("n"))
    p = p.dropDuplicates(["page_id"])
    g = p.groupBy("url", "digest", "n").agg(
        F.min("page_id").alias("first_page_id"),
        F.array_sort(F.collect_list("page_id")).alias("page_ids"),
        F.count(F.lit(1)).alias("copies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return g.where(F.col("copies") >= 2).select(
        "url", "first_page_id", "page_ids", "copies", "first_fetched_at", "last_fetched_at"
    )


LATE_PAGE_BLOCK = 1_000_000


def late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched before a page of the same url that arrived earlier (smaller page_id)."""
    p = pages_of(spark, data_dir).select("page_id", "url", "fetched_at").dropDuplicates(["page_id"])
    block = F.floor(F.col("page_id") / LATE_PAGE_BLOCK)
    p = max_before(p, ["url"], "page_id", "fetched_at", block, "lead_fetched_at")
    late = p.where(F.col("lead_fetched_at") > F.col("fetched_at"))
    secs = (
        F.unix_micros(F.col("lead_fetched_at").cast("timestamp")) - F.unix_micros(F.col("fetched_at").cast("timestamp"))
    ) / 1e6
    return late.withColumn("lateness_seconds", secs).select(
        "page_id", "url", "fetched_at", "lead_fetched_at", "lateness_seconds"
    )


def ingest_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six snapshot statistics of every page that produced a snapshot."""
    return snapshot_statistics(ingest_rows(spark, data_dir), ["page_id", "url", "timestamp"])


# -- label identities and table sectors -----------------------------------------


def _named_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """url, page_id, table_idx, heading, sym and the script-rule commodity name of every data row."""
    from quotemill.operators.extract import data_rows_with_sym

    parsed = snap.parsed_pages(pages_of(spark, data_dir))
    t = parsed.select("url", "page_id", F.explode("tables").alias("t")).select("url", "page_id", "t.*")
    t = t.withColumn("cpos", hdr.script_roles(hdr.script_names(F.col("header_texts")))["commodity_pos"])
    rows = t.select("url", "page_id", "table_idx", "heading", "cpos", F.explode(data_rows_with_sym(F.col("rows"))).alias("r"))
    return rows.select(
        "url", "page_id", "table_idx", "heading", F.col("r.sym").alias("sym"),
        name_key(clean.cell_at(F.col("r.cells"), F.col("cpos"))).alias("name_key"),
    )


def commodity_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label variants linked by a shared (url, data-sym) form one identity: the smallest name."""
    from quotemill.operators.identity import components

    rows = _named_rows(spark, data_dir)
    usable = F.col("sym").isNotNull() & F.col("name_key").isNotNull() & (F.col("name_key") != "") & ~F.col(
        "name_key"
    ).rlike("^[0-9]+$")
    edges = rows.where(usable).select(F.col("name_key").alias("node"), F.concat_ws("\u0001", "url", "sym").alias("grp"))
    comp = components(edges)
    members = comp.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    return comp.join(members, "label").select(
        F.col("node").alias("name_key"), F.col("label").alias("identity"), "members"
    )


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector of every table: learned from tables under a sector heading, applied to all.

    Fitting and scoring read their input several times; the compact
    per-table frame (ids, heading, names) is checkpointed to the shared
    checkpoint folder first, so pages are parsed once and a lost executor
    never sends the model back to the HTML.
    """
    from quotemill.operators.sectors import train_and_label

    rows = _named_rows(spark, data_dir)
    tables = rows.groupBy("page_id", "table_idx").agg(
        F.first("heading").alias("heading"), F.collect_list("name_key").alias("names")
    )
    ensure_checkpoint_dir(spark)
    return train_and_label(tables.checkpoint())


# -- reference SQL (DuckDB, tables registered as views under their names) --------------

PAGE_SCAN_SQL = """SELECT DISTINCT * FROM quote_pages
    WHERE http_status IS NULL OR http_status NOT BETWEEN 400 AND 599"""

STAMP_CAPTURE_TIME_SQL = """SELECT DISTINCT page_id, date_trunc('second', fetched_at) AS timestamp
    FROM quote_pages WHERE http_status IS NULL OR http_status NOT BETWEEN 400 AND 599"""

LATE_PAGES_SQL = """WITH p AS (SELECT DISTINCT page_id, url, fetched_at FROM quote_pages),
    w AS (SELECT *, max(fetched_at) OVER (PARTITION BY url ORDER BY page_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_fetched_at FROM p)
    SELECT page_id, url, fetched_at, lead_fetched_at,
        (epoch_us(lead_fetched_at) - epoch_us(fetched_at)) / 1e6 AS lateness_seconds
    FROM w WHERE lead_fetched_at > fetched_at"""

DUPLICATE_PAGES_SQL = """WITH p AS (SELECT DISTINCT page_id, url, fetched_at, html FROM quote_pages
        WHERE html IS NOT NULL AND html <> '')
    SELECT url, min(page_id) AS first_page_id, list_sort(list(page_id)) AS page_ids, count(*) AS copies,
        min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM p GROUP BY url, html HAVING count(*) >= 2"""
