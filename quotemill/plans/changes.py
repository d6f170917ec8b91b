"""What changed from one snapshot of a url to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.text import label_unit, name_key
from quotemill.operators.ordered import previous_in_order
from quotemill.plans.page_queries import package_frame


def snapshot_changes(pages: DataFrame) -> DataFrame:
    """Quotes added, dropped or changed by each page, compared with its url's page before.

    ``pages`` has (url, page_id, fetched_at, quotes); pages without quotes are no snapshots.  Each page
    carries the quotes of the one before along, so pages are parsed once and never joined with each other.
    """
    quotes = F.transform(
        "quotes",
        lambda q: F.struct(name_key(q["commodity"]).alias("name_key"), label_unit(q["commodity"]).alias("unit"), q["row_idx"].alias("row_idx"), q["price"].alias("price"), q["change"].alias("change")),
    )
    pages = pages.where(F.size("quotes") > 0).select("url", "page_id", "fetched_at", quotes.alias("quotes")).dropDuplicates(["page_id"])
    pairs = previous_in_order(pages, ["url"], ["fetched_at", "page_id"], ["page_id", "quotes"], F.to_date("fetched_at"))
    sided = lambda name, new: F.transform(name, lambda q: F.struct(F.lit(new).alias("new"), q.alias("q")))
    both = F.concat(sided("quotes", True), F.coalesce(sided("prev_quotes", False), F.array()))
    rows = pairs.select("url", "page_id", "prev_page_id", F.explode(both).alias("r")).select("url", "page_id", "prev_page_id", "r.new", "r.q.*")
    # Of several quotes with one label, the first of the page counts.
    first = lambda side: F.min(F.when(side, F.struct("row_idx", "price", "change")))
    found = rows.groupBy("url", "page_id", "prev_page_id", "name_key", "unit").agg(first(F.col("new")).alias("now"), first(~F.col("new")).alias("old"))
    differs = ~(F.col("now.price").eqNullSafe(F.col("old.price")) & F.col("now.change").eqNullSafe(F.col("old.change")))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("now").isNull(), "dropped").when(differs, "changed")
    return found.withColumn("kind", kind).where("kind is not null").select(
        "url", "page_id", "prev_page_id", "name_key", "unit", "kind",
        F.col("old.price").alias("old_price"), F.col("now.price").alias("price"), F.col("old.change").alias("old_change"), F.col("now.change").alias("change"),
    )


def quote_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change between the consecutive snapshots of each url."""
    return snapshot_changes(package_frame(spark, data_dir))
