"""Queries over the tabular feed: one input row per data row of a quote table.

A table is (capture_id, table_idx).  Its width and headers come from one
grouped aggregate (combined map-side) joined back to the rows; the join
leaves the rows clustered by table, so the later per-table de-duplication
aggregates need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.text import name_key, strip
from quotemill.operators import clean
from quotemill.operators import headers as hdr
from quotemill.operators.ordered import previous_in_order
from quotemill.operators.stats import six_statistics
from quotemill.session import ensure_checkpoint_dir, new_run_dir
from quotemill.sources.tables import read_feed, read_terms, table_path, watchlist

TABLE = ["capture_id", "table_idx"]
RECORD = ["capture_id", "table_idx", "row_idx"]
MIN_WATCH_ROWS = 2
HEAVY_SHARE = 0.01


def feed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "feed_rows"))


def watch_of(spark: SparkSession, data_dir: str, list_name: str = "agri") -> list[str]:
    return watchlist(read_terms(spark, table_path(data_dir, "watch_terms")), list_name)


def stripped(feed: DataFrame) -> DataFrame:
    """Cell and header texts with leading and trailing whitespace removed."""
    return feed.withColumns(
        {"cells": F.transform("cells", lambda c: strip(c)), "headers": F.transform("headers", lambda h: strip(h))}
    )


def with_tables(feed: DataFrame) -> DataFrame:
    """Rows joined with their table's width, reconciled headers, names and roles.

    Adds width, rheaders (reconciled), names, roles (package), snames and
    sroles (script, over the headers as they are).
    """
    info = feed.groupBy(*TABLE).agg(
        F.max(F.size("cells")).alias("width"), F.max("headers").alias("theaders")
    )
    info = info.withColumn("rheaders", hdr.reconcile(F.col("theaders"), F.col("width")))
    info = info.withColumn("names", hdr.package_names(F.col("rheaders")))
    info = info.withColumn("roles", hdr.package_roles(F.col("names")))
    info = info.withColumn("snames", hdr.script_names(F.col("theaders")))
    info = info.withColumn("sroles", hdr.script_roles(F.col("snames")))
    return feed.join(info.drop("theaders"), TABLE)


def records(feed: DataFrame) -> DataFrame:
    """Each record once, with its table's columns (whole copies removed after the join)."""
    return with_tables(feed).dropDuplicates(RECORD)


def _cell(role: str, roles: str = "roles") -> Column:
    return clean.cell_at(F.col("cells"), F.col(roles)[f"{role}_pos"])


# -- per-table column reports --------------------------------------------------


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = with_tables(feed_of(spark, data_dir)).dropDuplicates(TABLE)
    return t.select(
        *TABLE,
        hdr.missing_roles(F.col("roles"), ["commodity", "price", "change"]).alias("added"),
        hdr.missing_roles(F.col("sroles"), ["price", "change"]).alias("added_script"),
    )


def fill_nulls_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(feed_of(spark, data_dir))
    return r.select(*RECORD, clean.fill_zero(hdr.pad(F.col("cells"), F.col("width"))).alias("filled"))


def drop_null_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(feed_of(spark, data_dir)).withColumn("commodity", _cell("commodity"))
    return r.where(F.col("commodity").isNotNull()).select(*RECORD, "commodity")


def parse_price_script(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(feed_of(spark, data_dir)).withColumn("price_text", _cell("price"))
    return r.select(*RECORD, "price_text", clean.price_script(F.col("price_text")).alias("price"))


def parse_price_package(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(feed_of(spark, data_dir)).withColumn("price_text", _cell("price"))
    return r.select(*RECORD, "price_text", clean.price_package(F.col("price_text")).alias("price"))


def null_invalid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(feed_of(spark, data_dir)).withColumn("price_text", _cell("price"))
    r = r.withColumn("price", clean.positive(clean.price_package(F.col("price_text"))))
    return r.select(*RECORD, "price_text", "price", F.col("price").isNull().alias("invalid"))


def parse_change(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(feed_of(spark, data_dir)).withColumn("change_text", _cell("change"))
    return r.select(
        *RECORD,
        "change_text",
        clean.change_package(F.col("change_text")).alias("change"),
        clean.change_script(F.col("change_text")).alias("change_script"),
    )


def clamp_change(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(feed_of(spark, data_dir)).withColumn("change_text", _cell("change"))
    return r.select(*RECORD, "change_text", clean.clamp(clean.change_package(F.col("change_text"))).alias("change"))


def parse_timestamp(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    f = feed_of(spark, data_dir).select("capture_id", "captured").distinct()
    ts = clean.capture_time(F.col("captured"))
    return f.select(
        "capture_id",
        "captured",
        ts.alias("timestamp"),
        F.coalesce(ts, clean.clock(now)).alias("timestamp_package"),
    )


# -- cleaning ------------------------------------------------------------------


def package_typed(r: DataFrame, now=None) -> DataFrame:
    """Typed package columns per record; rows without a commodity cell dropped."""
    cells = hdr.pad(F.col("cells"), F.col("width"))
    q = clean.package_quote(cells, F.col("names"), F.col("roles"))
    out = r.select(
        *RECORD,
        "source",
        q["commodity"].alias("commodity"),
        q["price"].alias("price"),
        q["change"].alias("change"),
        F.coalesce(clean.capture_time(F.col("captured")), clean.clock(now)).alias("timestamp"),
        q["extras"].alias("extras"),
    )
    return out.where(F.col("commodity").isNotNull())


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    r = records(feed_of(spark, data_dir))
    cells = hdr.pad(F.col("cells"), F.col("width"))
    q = clean.package_quote(cells, F.col("names"), F.col("roles"))
    keyed = r.select(
        *RECORD,
        q["commodity"].alias("commodity"),
        q["price"].alias("price"),
        q["change"].alias("change"),
        F.transform(q["extras"], lambda e: e["value"]).alias("others"),
    )
    out = keyed.groupBy(*TABLE, "commodity", "price", "change", "others").agg(F.min("row_idx").alias("row_idx"))
    return out.select(*RECORD)


QUOTE_COLUMNS = ["capture_id", "table_idx", "row_idx", "commodity", "price", "change", "timestamp", "extras"]


def clean_quotes(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Package cleaning of every feed table.

    Whole copies of a record need no separate pass: they are equal in every
    value and in row_idx, so the grouped de-duplication folds them too.
    """
    typed = package_typed(with_tables(feed_of(spark, data_dir)), now)
    return clean.dedup(typed, TABLE).select(*QUOTE_COLUMNS)


def clean_quotes_script(spark: SparkSession, data_dir: str) -> DataFrame:
    r = with_tables(feed_of(spark, data_dir))
    r = r.where(F.col("width") == F.size("headers"))
    filled = clean.fill_zero(hdr.pad(F.col("cells"), F.col("width")))
    q = clean.script_quote(filled, F.col("snames"), F.col("sroles"))
    typed = r.where(F.col("sroles.commodity_pos").isNotNull()).select(
        *RECORD,
        q["commodity"].alias("commodity"),
        q["price"].alias("price"),
        q["change"].alias("change"),
        clean.capture_time(F.col("captured")).alias("timestamp"),
        q["extras"].alias("extras"),
    )
    return clean.dedup(typed, TABLE).select(*QUOTE_COLUMNS)


def validated_tables(r: DataFrame, watch: list[str]) -> DataFrame:
    """Per table: data_rows, watch_rows (distinct records, copies counted once) and passed."""
    cpos = F.col("roles.commodity_pos")
    commodity = clean.cell_at(F.col("cells"), cpos)
    hit = F.coalesce(name_key(commodity).isin(watch), F.lit(False)) if watch else F.lit(False)
    per = r.groupBy(*TABLE).agg(
        F.count_distinct("row_idx").alias("data_rows"),
        F.count_distinct(F.when(hit, F.col("row_idx"))).alias("watch_rows"),
        F.max(cpos.isNotNull()).alias("has_commodity_column"),
    )
    passed = (F.col("data_rows") >= 1) & F.col("has_commodity_column") & (F.col("watch_rows") >= MIN_WATCH_ROWS)
    return per.withColumn("passed", passed)


def feed_ingest(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Write the quotes of every accepted feed table, and the status of the others, and read the quotes back."""
    root = new_run_dir(spark, "feed-ingest")
    ingested_quotes(spark, data_dir, now).write.parquet(f"{root}/quotes")
    feed_table_status(spark, data_dir).where("status != 'ok'").write.parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/quotes")


def ingested_quotes(spark: SparkSession, data_dir: str, now=None, timed_only: bool = False) -> DataFrame:
    """Typed quotes of the feed tables that pass validation; ``timed_only`` leaves out rows whose capture time does not parse."""
    watch = watch_of(spark, data_dir)
    r = with_tables(stripped(feed_of(spark, data_dir)))
    ok = validated_tables(r, watch).where("passed").select(*TABLE)
    r = r.join(ok, TABLE, "left_semi")
    typed = package_typed(r.where(clean.capture_time(F.col("captured")).isNotNull()) if timed_only else r, now)
    out = clean.dedup(typed, TABLE)
    return out.select("capture_id", "source", "table_idx", "row_idx", *QUOTE_COLUMNS[3:])


def feed_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed table: its validation counts, whether it was ingested, and with how many rows."""
    feed = feed_of(spark, data_dir)
    filled = F.when(F.size("cells") > 0, F.col("row_idx"))
    tables = feed.groupBy(*TABLE).agg(F.count_distinct(filled).alias("data_rows"))
    checked = validated_tables(with_tables(stripped(feed)), watch_of(spark, data_dir)).select(*TABLE, "watch_rows")
    rows = ingested_quotes(spark, data_dir).groupBy(*TABLE).agg(F.count("*").alias("ingested_rows"))
    found = tables.join(checked, TABLE, "left").join(rows, TABLE, "left").fillna(0, ["watch_rows", "ingested_rows"])
    status = F.when(F.col("data_rows") == 0, "no_data").when(F.col("watch_rows") < MIN_WATCH_ROWS, "few_matches").otherwise("ok")
    return found.select(*TABLE, "data_rows", "watch_rows", status.alias("status"), "ingested_rows")


def feed_snapshot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    r = with_tables(stripped(feed_of(spark, data_dir)))
    cells = hdr.pad(F.col("cells"), F.col("width"))
    q = clean.package_quote(cells, F.col("names"), F.col("roles"))
    typed = r.select("capture_id", q["commodity"].alias("commodity"), q["price"].alias("price"), q["change"].alias("change"))
    typed = typed.where(F.col("commodity").isNotNull()).distinct()
    return typed.groupBy("capture_id").agg(*six_statistics())


# -- layout tracking -----------------------------------------------------------


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = feed_of(spark, data_dir).select(*TABLE, "source", "headers").distinct()
    return t.groupBy("headers").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_distinct("capture_id").alias("captures"),
        F.count_distinct("source").alias("sources"),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures whose first table is laid out unlike that of the source's previous capture.

    A capture's time is the earliest that any of its rows carries.
    """
    first = F.col("table_idx") == 0
    caps = feed_of(spark, data_dir).groupBy("source", "capture_id").agg(
        F.min(clean.capture_time(F.col("captured"))).alias("ts"),
        F.max(F.when(first, F.size("cells"))).alias("width"),
        F.min(F.when(first, F.struct("row_idx", "headers"))).alias("top"),
    )
    caps = caps.where(F.col("ts").isNotNull() & F.col("top").isNotNull())
    caps = caps.select("source", "capture_id", "ts", hdr.package_names(hdr.reconcile(F.col("top.headers"), F.col("width"))).alias("names"))
    caps = previous_in_order(caps, ["source"], ["ts", "capture_id"], ["capture_id", "names"], F.to_date("ts"))
    changed = F.col("prev_capture_id").isNotNull() & ~F.col("names").eqNullSafe(F.col("prev_names"))
    return caps.where(changed).select("source", "capture_id", "prev_capture_id", "names", "prev_names")


def heavy_commodities(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Names making up at least ``share`` of all counted feed rows.

    Counts are exact: a grouped count combines map-side, so even a name
    holding a third of all rows costs one partial count per map task.
    """
    r = records(feed_of(spark, data_dir)).withColumn("c", _cell("commodity")).where(F.col("c").isNotNull())
    counts = r.groupBy(name_key("c").alias("name_key")).agg(F.count(F.lit(1)).alias("n"))
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint()  # one row per name, read for the total and again for the result
    total = counts.agg(F.sum("n")).first()[0] or 0
    out = counts.where(F.col("n") >= F.lit(share * total)).select("name_key", F.col("n").cast("double").alias("rows_est"))
    return out


# -- reference SQL (DuckDB, tables registered as views under their names) --------------

HEADER_VARIANTS_SQL = """WITH t AS (SELECT DISTINCT capture_id, table_idx, source, headers FROM feed_rows)
    SELECT headers, count(*) AS tables, count(DISTINCT capture_id) AS captures,
        count(DISTINCT source) AS sources FROM t GROUP BY headers"""

FILL_NULLS_ZERO_SQL = """WITH r AS (SELECT DISTINCT capture_id, table_idx, row_idx, cells FROM feed_rows),
    w AS (SELECT capture_id, table_idx, max(len(cells)) AS width FROM feed_rows GROUP BY 1, 2)
    SELECT capture_id, table_idx, row_idx,
        list_transform(range(width), lambda i: coalesce(cells[i + 1], '0')) AS filled
    FROM r JOIN w USING (capture_id, table_idx)"""

# Capture times only: the package column also depends on the clock it is given.
CAPTURE_TIME_SQL = r"""WITH c AS (
        SELECT DISTINCT capture_id, captured,
            regexp_replace(captured, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s
        FROM feed_rows)
    SELECT capture_id, captured,
        CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
                THEN try_cast(replace(regexp_replace(s, 'Z$', ''), 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                THEN try_strptime(s, '%d/%m/%Y %H:%M')
        END AS timestamp
    FROM c"""
