"""Queries over stored snapshots: statistics, watchlist reports and price analytics.

Each public function takes ``(spark, data_dir)`` and returns a lazy
DataFrame.  Per-key "pick the row with the greatest ..." rules use
``max(struct(...))`` aggregates, which combine map-side, instead of
windows that would need a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotemill.functions.text import label_name, label_unit, name_key, strip
from quotemill.operators import report as rep
from quotemill.operators import stats as st
from quotemill.operators.clean import clamp, positive
from quotemill.operators.extract import DEFAULT_TERMS
from quotemill.operators.ordered import previous_in_order
from quotemill.sources.tables import (
    STORED_COLUMNS,
    read_stored,
    read_terms,
    table_path,
    watchlist,
)

JUMP_THRESHOLD = 0.2
STALE_DAYS = 7
TOP_MOVERS = 5
SPREAD_MIN_SOURCES = 2


def stored_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored(spark, table_path(data_dir, "stored_quotes"))


def watch_of(spark: SparkSession, data_dir: str, list_name: str = "agri") -> list[str]:
    return watchlist(read_terms(spark, table_path(data_dir, "watch_terms")), list_name)


# -- per-snapshot statistics -------------------------------------------------


def quote_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_of(spark, data_dir).groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("total_commodities"))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_of(spark, data_dir).groupBy("snapshot_id").agg(
        F.avg("price").alias("average_price"), F.max("price").alias("max_price"), F.min("price").alias("min_price")
    )


def mover_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_of(spark, data_dir).groupBy("snapshot_id").agg(
        F.count_if(F.col("change") > 0).alias("positive_changes"),
        F.count_if(F.col("change") < 0).alias("negative_changes"),
    )


def snapshot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.snapshot_statistics(stored_of(spark, data_dir), ["snapshot_id"])


def unit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    q = stored_of(spark, data_dir).withColumn("unit", label_unit("commodity"))
    return st.snapshot_statistics(q, ["snapshot_id", "unit"])


def watchlist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    watch = watch_of(spark, data_dir)
    q = stored_of(spark, data_dir)
    out = q.groupBy("snapshot_id").agg(
        F.count_if(rep.on_watchlist(F.col("commodity"), watch)).alias("watch_rows"),
        F.count_if(rep.on_watchlist_label(F.col("commodity"), watch)).alias("watch_rows_label"),
    )
    return out.withColumn("low", F.col("watch_rows") < 1)


def invalid_price_count(spark: SparkSession, data_dir: str) -> DataFrame:
    q = stored_of(spark, data_dir)
    invalid = F.col("price").isNull() | (F.col("price") <= 0)
    return q.groupBy("snapshot_id").agg(F.count_if(invalid).alias("invalid_prices"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.describe(stored_of(spark, data_dir), ["snapshot_id"], ["price", "change"])


# -- watchlist scope and reports ----------------------------------------------

REPORT_COLUMNS = ["snapshot_id", "source", "commodity", "price", "change", "timestamp"]


def watchlist_filter(spark: SparkSession, data_dir: str, list_name: str = "agri") -> DataFrame:
    watch = watch_of(spark, data_dir, list_name)
    q = stored_of(spark, data_dir)
    return q.where(rep.on_watchlist(F.col("commodity"), watch)).select(*REPORT_COLUMNS)


def watchlist_or_all(spark: SparkSession, data_dir: str) -> DataFrame:
    watch = watch_of(spark, data_dir)
    q = stored_of(spark, data_dir).select(*REPORT_COLUMNS)
    return rep.watchlist_or_all(q, ["snapshot_id"], watch)


def last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    watch = watch_of(spark, data_dir)
    per = rep.scope_per_snapshot(stored_of(spark, data_dir), ["snapshot_id"], watch)
    return per.select("snapshot_id", rep.freshness(F.col("latest")).alias("last_updated"))


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package dashboard rows: typed values re-validated, cleaned, scoped and labelled."""
    watch = watch_of(spark, data_dir)
    q = stored_of(spark, data_dir).select(*REPORT_COLUMNS, *[c for c in STORED_COLUMNS if c not in REPORT_COLUMNS])
    q = q.withColumns({"price": positive(F.col("price")), "change": clamp(F.col("change"))})
    q = q.where(F.col("commodity").isNotNull()).distinct()
    out = rep.watchlist_or_all(q.select(*REPORT_COLUMNS), ["snapshot_id"], watch, with_latest=True)
    return out.select(
        *REPORT_COLUMNS,
        rep.change_label(F.col("change")).alias("change_label"),
        rep.direction(F.col("change")).alias("direction"),
        "scope",
        rep.freshness(F.col("latest")).alias("last_updated"),
    )


def report_refresh_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script dashboard rows: stored values kept, whole-row duplicates dropped, scoped."""
    q = stored_of(spark, data_dir).distinct().where(F.col("commodity").isNotNull()).select(*REPORT_COLUMNS)
    out = rep.watchlist_or_all(q, ["snapshot_id"], DEFAULT_TERMS, with_latest=True)
    prefix = F.when(F.col("scope") == "watchlist", F.lit("Agricultural")).otherwise(F.lit("All"))
    return out.select(
        *REPORT_COLUMNS,
        rep.change_label(F.col("change")).alias("change_label"),
        rep.direction(F.col("change")).alias("direction"),
        prefix.alias("title_prefix"),
        rep.freshness(F.col("latest"), None).alias("last_updated"),
    )


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    q = stored_of(spark, data_dir).select("commodity").where(F.col("commodity").isNotNull()).distinct()
    return q.select("commodity", label_name("commodity").alias("name"), label_unit("commodity").alias("unit"))


# -- price analytics ------------------------------------------------------------


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored rows with a commodity, a timestamp and a positive price, keyed by name and unit."""
    q = stored_of(spark, data_dir).distinct()
    q = q.where(F.col("commodity").isNotNull() & F.col("timestamp").isNotNull() & (F.col("price") > 0))
    return q.withColumns({"name_key": name_key("commodity"), "unit": label_unit("commodity")})


SERIES = ["source", "name_key", "unit"]


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    q = valid_points(spark, data_dir)
    point = q.groupBy(*SERIES, "timestamp").agg(F.max(F.struct("snapshot_id", "price")).alias("w"))
    point = point.select(*SERIES, "timestamp", F.col("w.price").alias("price"))
    # Day buckets keep a long series from landing whole in one window task.
    out = previous_in_order(point, SERIES, ["timestamp"], ["price"], F.to_date("timestamp"))
    return out.withColumn("pct_from_prev", F.col("price") / F.col("prev_price") - 1)


def price_jumps(spark: SparkSession, data_dir: str, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    h = price_history(spark, data_dir)
    return h.where((F.col("pct_from_prev") > threshold) | (F.col("pct_from_prev") < -threshold))


def latest_quote_per_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    q = valid_points(spark, data_dir)
    # Rows tied on (timestamp, snapshot_id, price) fall back to the larger known change.
    tie = F.coalesce(F.col("change"), F.lit(float("-inf"))).alias("tie")
    best = F.max(F.struct("timestamp", "snapshot_id", "price", tie, "source", "change")).alias("b")
    out = q.groupBy("name_key", "unit").agg(best, F.count_distinct("source").alias("sources"))
    return out.select(
        "name_key", "unit", "b.source", "b.snapshot_id", "b.timestamp", "b.price", "b.change", "sources"
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    q = valid_points(spark, data_dir).withColumn("day", F.to_date("timestamp"))
    order = F.struct("timestamp", "snapshot_id", "price")
    out = q.groupBy(*SERIES, "day").agg(
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("quotes"),
    )
    return out.select(
        *SERIES, "day", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "quotes"
    )


def price_spread(spark: SparkSession, data_dir: str, min_sources: int = SPREAD_MIN_SOURCES) -> DataFrame:
    q = valid_points(spark, data_dir).withColumn(
        "hour", F.date_trunc("hour", "timestamp").cast("timestamp_ntz")
    )
    per_source = q.groupBy("name_key", "unit", "hour", "source").agg(
        F.max(F.struct("timestamp", "snapshot_id", "price")).alias("b")
    )
    out = per_source.groupBy("name_key", "unit", "hour").agg(
        F.count(F.lit(1)).alias("sources"),
        F.min("b.price").alias("min_price"),
        F.max("b.price").alias("max_price"),
    )
    out = out.where(F.col("sources") >= min_sources)
    return out.withColumn("spread", (F.col("max_price") - F.col("min_price")) / F.col("min_price"))


def top_movers(spark: SparkSession, data_dir: str, k: int = TOP_MOVERS) -> DataFrame:
    """Top-k gainers and losers per snapshot.

    ``rank() <= k`` over a window lets Spark insert a partial group limit
    before the shuffle, so each snapshot ships at most k rows per side and
    map task.
    """
    q = stored_of(spark, data_dir).distinct()
    q = q.where(F.col("commodity").isNotNull() & F.col("change").isNotNull() & (F.col("change") != 0))
    q = q.withColumn("side", F.when(F.col("change") > 0, F.lit("gainer")).otherwise(F.lit("loser")))
    key = F.when(F.col("side") == "gainer", -F.col("change")).otherwise(F.col("change"))
    w = Window.partitionBy("snapshot_id", "side").orderBy(key, F.col("commodity"))
    ranked = q.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return ranked.select("snapshot_id", "side", F.col("rank").cast("int").alias("rank"), "commodity", "change", "price")


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def stale_quotes(spark: SparkSession, data_dir: str, days: int = STALE_DAYS) -> DataFrame:
    q = stored_of(spark, data_dir).where(F.col("timestamp").isNotNull())
    m = F.regexp_extract(F.lower(strip("date")), r"^([a-z]{3})/([0-9]{1,2})$", 1)
    d = F.regexp_extract(F.lower(strip("date")), r"^([a-z]{3})/([0-9]{1,2})$", 2)
    month = F.array_position(F.array(*[F.lit(x) for x in MONTHS]), m)
    cap = F.to_date("timestamp")
    year = F.year("timestamp")

    def on(y):
        text = F.format_string("%04d-%02d-%02d", y, month, d.try_cast("int"))
        return F.when((month > 0) & (d != ""), text.try_cast("date"))

    this_year = on(year)
    quote_date = F.when(this_year > cap, on(year - 1)).otherwise(this_year)
    out = q.withColumn("quote_date", quote_date).where(F.col("quote_date").isNotNull())
    out = out.withColumn("age_days", F.datediff(cap, F.col("quote_date")).cast("int"))
    return out.where(F.col("age_days") > days).select(
        "snapshot_id", "source", "commodity", "date", "quote_date", "age_days"
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots and sources quoting each watch term.

    The terms are broadcast into the join when their count is within the
    watchlist bound (else the join shuffles); the stored side is reduced to
    distinct (name_key, snapshot_id, source) first.
    """
    terms = read_terms(spark, table_path(data_dir, "watch_terms"))
    keyed = terms.withColumn("key", F.lower(strip("term")))
    q = stored_of(spark, data_dir).where(F.col("commodity").isNotNull())
    q = q.select(name_key("commodity").alias("key"), "snapshot_id", "source").distinct()
    hits = q.join(keyed.select("key").distinct(), "key")
    per_key = hits.groupBy("key").agg(
        F.count_distinct("snapshot_id").alias("snapshots"), F.count_distinct("source").alias("sources")
    )
    out = keyed.join(per_key, "key", "left")
    return out.select(
        "term_id",
        "list_name",
        "term",
        F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
        F.coalesce("sources", F.lit(0)).cast("long").alias("sources"),
    )


def approx_distinct_commodities(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    q = stored_of(spark, data_dir).where(F.col("commodity").isNotNull() & F.col("timestamp").isNotNull())
    q = q.select("source", F.to_date("timestamp").alias("day"), name_key("commodity").alias("name_key"))
    out = q.groupBy("source", "day").agg(F.approx_count_distinct("name_key", rsd).alias("n"))
    return out.select("source", "day", F.col("n").cast("double").alias("distinct_names"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    q = stored_of(spark, data_dir).where(F.col("commodity").isNotNull() & (F.col("price") > 0))
    q = q.select(name_key("commodity").alias("name_key"), label_unit("commodity").alias("unit"), "price")
    out = q.groupBy("name_key", "unit").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return out.select(
        "name_key", "unit", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99")
    )


def report_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the package dashboard can show of every stored snapshot, and the message it gives."""
    shown = report_refresh(spark, data_dir).groupBy("snapshot_id").agg(F.count("*").alias("shown_rows"), F.max("scope").alias("status"))
    found = stored_of(spark, data_dir).select("snapshot_id").distinct().join(shown, "snapshot_id", "left")
    found = found.fillna({"shown_rows": 0, "status": "empty"})
    status = F.col("status")
    message = (
        F.when(status == "empty", "Failed to process commodity data. Check logs for details.")
        .when(status == "all", "No agricultural commodities found, showing all available data.").otherwise("")
    )
    return found.select("snapshot_id", status.alias("status"), "shown_rows", message.alias("message"))


# -- reference SQL (DuckDB, tables registered as views under their names) --------------
#
# The same results stated in SQL, used by the tests to check the Spark
# plans.  NaN prices and changes are read as NULL first, as the readers do.

_STORED = """(SELECT * REPLACE (
        CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
        CASE WHEN isnan(change) THEN NULL ELSE change END AS change)
    FROM stored_quotes)"""

_NAME = r"lower(regexp_replace(regexp_extract(commodity, '^([^\r\n]*)', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))"
_UNIT = (
    r"nullif(regexp_replace(regexp_extract(commodity, '(?s)[\s\p{Z}]*[\r\n][\s\p{Z}]*(.*)$', 1),"
    r" '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')"
)

QUOTE_COUNT_SQL = f"SELECT snapshot_id, count(*) AS total_commodities FROM {_STORED} GROUP BY 1"

PRICE_STATS_SQL = f"""SELECT snapshot_id, avg(price) AS average_price, max(price) AS max_price,
    min(price) AS min_price FROM {_STORED} GROUP BY 1"""

MOVER_COUNTS_SQL = f"""SELECT snapshot_id, count(*) FILTER (WHERE change > 0) AS positive_changes,
    count(*) FILTER (WHERE change < 0) AS negative_changes FROM {_STORED} GROUP BY 1"""

SNAPSHOT_STATISTICS_SQL = f"""SELECT snapshot_id, count(*) AS total_commodities, avg(price) AS average_price,
    max(price) AS max_price, min(price) AS min_price,
    count(*) FILTER (WHERE change > 0) AS positive_changes,
    count(*) FILTER (WHERE change < 0) AS negative_changes
    FROM {_STORED} GROUP BY 1"""

UNIT_STATISTICS_SQL = f"""SELECT snapshot_id, {_UNIT} AS unit, count(*) AS total_commodities,
    avg(price) AS average_price, max(price) AS max_price, min(price) AS min_price,
    count(*) FILTER (WHERE change > 0) AS positive_changes,
    count(*) FILTER (WHERE change < 0) AS negative_changes
    FROM {_STORED} GROUP BY 1, 2"""

INVALID_PRICE_COUNT_SQL = f"""SELECT snapshot_id,
    count(*) FILTER (WHERE price IS NULL OR price <= 0) AS invalid_prices FROM {_STORED} GROUP BY 1"""

_AGRI = r"(SELECT DISTINCT lower(regexp_replace(term, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS t FROM watch_terms WHERE list_name = 'agri')"

WATCHLIST_COUNT_SQL = f"""SELECT snapshot_id,
    count(*) FILTER (WHERE {_NAME} IN {_AGRI}) AS watch_rows,
    count(*) FILTER (WHERE lower(commodity) IN {_AGRI}) AS watch_rows_label,
    count(*) FILTER (WHERE {_NAME} IN {_AGRI}) < 1 AS low
    FROM {_STORED} GROUP BY 1"""

WATCHLIST_FILTER_SQL = f"""SELECT snapshot_id, source, commodity, price, change, timestamp
    FROM {_STORED} WHERE commodity IS NOT NULL AND {_NAME} IN {_AGRI}"""

SPLIT_LABEL_SQL = f"""SELECT DISTINCT commodity,
    regexp_replace(regexp_extract(commodity, '^([^\\r\\n]*)', 1), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS name,
    {_UNIT} AS unit
    FROM stored_quotes WHERE commodity IS NOT NULL"""

_VALID = f"""(SELECT DISTINCT * FROM {_STORED}) AS v
    WHERE commodity IS NOT NULL AND timestamp IS NOT NULL AND price > 0"""

DAILY_PRICE_BARS_SQL = f"""SELECT source, {_NAME} AS name_key, {_UNIT} AS unit, CAST(timestamp AS DATE) AS day,
    arg_min(price, (timestamp, snapshot_id, price)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (timestamp, snapshot_id, price)) AS close, count(*) AS quotes
    FROM {_VALID} GROUP BY 1, 2, 3, 4"""

LATEST_QUOTE_PER_COMMODITY_SQL = f"""SELECT {_NAME} AS name_key, {_UNIT} AS unit,
    arg_max(source, (timestamp, snapshot_id, price, coalesce(change, '-infinity'::DOUBLE))) AS source,
    arg_max(snapshot_id, (timestamp, snapshot_id, price)) AS snapshot_id,
    max(timestamp) AS timestamp,
    arg_max(price, (timestamp, snapshot_id, price)) AS price,
    arg_max({{'c': change}}, (timestamp, snapshot_id, price, coalesce(change, '-infinity'::DOUBLE))).c AS change,
    count(DISTINCT source) AS sources
    FROM {_VALID} GROUP BY 1, 2"""

PRICE_HISTORY_SQL = f"""WITH p AS (
    SELECT source, {_NAME} AS name_key, {_UNIT} AS unit, timestamp,
        arg_max(price, (snapshot_id, price)) AS price
    FROM {_VALID} GROUP BY 1, 2, 3, 4)
    SELECT *, lag(price) OVER (PARTITION BY source, name_key, unit ORDER BY timestamp) AS prev_price,
        price / lag(price) OVER (PARTITION BY source, name_key, unit ORDER BY timestamp) - 1 AS pct_from_prev
    FROM p"""

TOP_MOVERS_SQL = f"""WITH q AS (
    SELECT DISTINCT * FROM {_STORED} AS s WHERE commodity IS NOT NULL AND change IS NOT NULL AND change <> 0),
    r AS (SELECT snapshot_id, CASE WHEN change > 0 THEN 'gainer' ELSE 'loser' END AS side,
        rank() OVER (PARTITION BY snapshot_id, change > 0
            ORDER BY CASE WHEN change > 0 THEN -change ELSE change END, commodity COLLATE "C") AS rank,
        commodity, change, price FROM q)
    SELECT * FROM r WHERE rank <= 5"""

DESCRIBE_COLUMNS_SQL = f"""SELECT snapshot_id, 'price' AS "column", count(price) AS count, avg(price) AS mean,
        CASE WHEN count(price) >= 2 THEN stddev_samp(price) END AS std, min(price) AS min,
        quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
        quantile_cont(price, 0.75) AS p75, max(price) AS max
    FROM {_STORED} GROUP BY 1
    UNION ALL
    SELECT snapshot_id, 'change', count(change), avg(change),
        CASE WHEN count(change) >= 2 THEN stddev_samp(change) END, min(change),
        quantile_cont(change, 0.25), quantile_cont(change, 0.5), quantile_cont(change, 0.75), max(change)
    FROM {_STORED} GROUP BY 1"""

WATCHLIST_COVERAGE_SQL = rf"""WITH k AS (
        SELECT DISTINCT {_NAME} AS key, snapshot_id, source FROM {_STORED} WHERE commodity IS NOT NULL)
    SELECT w.term_id, w.list_name, w.term, count(DISTINCT k.snapshot_id) AS snapshots,
        count(DISTINCT k.source) AS sources
    FROM watch_terms w LEFT JOIN k ON k.key = lower(regexp_replace(w.term, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))
    GROUP BY 1, 2, 3"""

PRICE_JUMPS_SQL = f"""SELECT * FROM ({PRICE_HISTORY_SQL}) AS h
    WHERE pct_from_prev > {JUMP_THRESHOLD} OR pct_from_prev < -{JUMP_THRESHOLD}"""

WATCHLIST_OR_ALL_SQL = f"""WITH s AS (
        SELECT snapshot_id, source, commodity, price, change, timestamp,
            coalesce(commodity IS NOT NULL AND {_NAME} IN {_AGRI}, false) AS hit
        FROM {_STORED}),
    h AS (SELECT *, bool_or(hit) OVER (PARTITION BY snapshot_id) AS any_hit FROM s)
    SELECT snapshot_id, source, commodity, price, change, timestamp,
        CASE WHEN any_hit THEN 'watchlist' ELSE 'all' END AS scope
    FROM h WHERE hit OR NOT any_hit"""

LAST_UPDATED_SQL = f"""SELECT snapshot_id,
    coalesce('Last Updated: ' || strftime(max(timestamp), '%Y-%m-%d %H:%M:%S'), 'Unknown') AS last_updated
    FROM ({WATCHLIST_OR_ALL_SQL}) AS k GROUP BY 1"""

PRICE_SPREAD_SQL = f"""WITH b AS (
        SELECT {_NAME} AS name_key, {_UNIT} AS unit, date_trunc('hour', timestamp) AS hour, source,
            arg_max(price, (timestamp, snapshot_id, price)) AS price
        FROM {_VALID} GROUP BY 1, 2, 3, 4)
    SELECT name_key, unit, hour, count(*) AS sources, min(price) AS min_price, max(price) AS max_price,
        (max(price) - min(price)) / min(price) AS spread
    FROM b GROUP BY 1, 2, 3 HAVING count(*) >= {SPREAD_MIN_SOURCES}"""

_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"

STALE_QUOTES_SQL = rf"""WITH s AS (
        SELECT snapshot_id, source, commodity, date, CAST(timestamp AS DATE) AS cap, year(timestamp) AS y,
            regexp_extract(lower(regexp_replace(date, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')),
                '^([a-z]{{3}})/([0-9]{{1,2}})$', ['m', 'd']) AS md
        FROM stored_quotes WHERE timestamp IS NOT NULL),
    p AS (SELECT *, list_position({_MONTH_LIST}, md.m) AS mon, try_cast(md.d AS INTEGER) AS dd
        FROM s WHERE md.m <> ''),
    q AS (SELECT *, try_cast(printf('%04d-%02d-%02d', y, mon, dd) AS DATE) AS this_year,
            try_cast(printf('%04d-%02d-%02d', y - 1, mon, dd) AS DATE) AS year_before
        FROM p WHERE mon IS NOT NULL),
    r AS (SELECT *, CASE WHEN this_year > cap THEN year_before ELSE this_year END AS quote_date FROM q)
    SELECT snapshot_id, source, commodity, date, quote_date, CAST(cap - quote_date AS INTEGER) AS age_days
    FROM r WHERE quote_date IS NOT NULL AND cap - quote_date > {STALE_DAYS}"""
