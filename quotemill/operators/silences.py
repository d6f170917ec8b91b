"""Times in which a url gave no good page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.ordered import previous_in_order

#: Two refresh intervals.
MAX_SILENCE = dt.timedelta(minutes=60)
FOREVER = dt.datetime(9999, 12, 31)


def silences(pages: DataFrame, longest: dt.timedelta = MAX_SILENCE) -> DataFrame:
    """A row for each silence of a url longer than ``longest``.

    ``pages`` has one row (url, page_id, fetched_at, status) per page; good ones have the status
    'ok'.  A silence begins with a good page, or with the url's first page, and ends with the next
    good one.  One that goes on lasts until the last page of any url, so it shows without a further
    page of its own.  Days cut the work on a url that holds a large share of all pages.
    """
    pages = pages.select("url", "page_id", "fetched_at", "status")
    good = F.col("status") == "ok"
    # A url's first page counts like a good one without an id, and every url has one at the end of time.
    ends = pages.groupBy("url").agg(F.min("fetched_at").alias("first"))
    ends = ends.select("url", F.explode(F.array("first", F.lit(FOREVER).cast("timestamp_ntz"))).alias("fetched_at"), F.lit(None).cast("long").alias("page_id"))
    marks = pages.where(good).select("url", "fetched_at", "page_id").unionByName(ends)
    marks = marks.groupBy("url", "fetched_at").agg(F.max("page_id").alias("last_page_id"))
    after = previous_in_order(marks, ["url"], ["fetched_at"], ["fetched_at", "last_page_id"], F.to_date("fetched_at"))
    found = after.where("prev_fetched_at is not null").select(
        "url",
        F.col("prev_fetched_at").alias("silent_since"),
        F.when(F.col("fetched_at") < F.lit(FOREVER).cast("timestamp_ntz"), F.col("fetched_at")).alias("resolved_at"),
        F.col("prev_last_page_id").alias("last_page_id"),
    )
    now = pages.agg(F.max("fetched_at").alias("now"))
    raised = F.col("silent_since") + F.lit(longest)
    found = (
        found.join(F.broadcast(now))  # one row
        .withColumn("raised_at", raised.cast("timestamp_ntz"))
        .withColumn("until", F.coalesce("resolved_at", "now"))
        .where(F.col("until") > F.col("raised_at"))
    )
    days = F.explode(F.sequence(F.to_date("silent_since"), F.to_date("until"))).alias("day")
    bad = pages.where(~good).withColumn("day", F.to_date("fetched_at"))
    within = (F.col("fetched_at") >= F.col("silent_since")) & (F.col("resolved_at").isNull() | (F.col("fetched_at") < F.col("resolved_at")))
    failed = (
        found.select("url", "silent_since", "resolved_at", days).join(bad, ["url", "day"]).where(within)
        .groupBy("url", "silent_since")
        .agg(F.count("*").alias("failed_pages"), F.max(F.struct("fetched_at", "page_id", "status"))["status"].alias("last_reason"))
    )
    return found.join(failed, ["url", "silent_since"], "left").select(
        "url", "silent_since", "raised_at", "resolved_at", "last_page_id", F.coalesce("failed_pages", F.lit(0)).cast("long").alias("failed_pages"), "last_reason"
    )
